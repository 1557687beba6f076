"""The employee models: staging, dimension, headcount marts, KPIs, serving.

Raw listing rows -> ``stage_employees`` (clean, stamp) -> ``dim_employees``
(required fields, one row per name and phone) -> the headcount marts and the
KPI row. Serving queries read the marts with a full sort key, so ties at a
top-k cut are broken the same way every time.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import clean_phone, clean_text
from rollbook.operators.dedupe import keep_latest

STG_COLUMNS = ("employee_name", "job_title", "office", "address", "phone_digits",
               "transformed_at")
DIM_KEYS = ("employee_name", "phone_digits")
REQUIRED = ("employee_name", "job_title", "office", "phone_digits")
MIN_PHONE_DIGITS = 10


def _ts(run_ts: Column | str | dt.datetime) -> Column:
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.lit(run_ts).cast("timestamp")


def stage_employees(raw: DataFrame, run_ts: Column | str | dt.datetime,
                    phone_mode: str = "digits", carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw listings (``name, title, office, address, phone``).

    Text fields are trimmed and blank ones become null; the phone becomes its
    digits (see ``clean_phone``). ``transformed_at`` is one timestamp for the
    whole refresh, passed in rather than read from the clock per query, so
    every mart of one refresh shows the same time. No row is dropped.
    ``carry`` names extra raw columns to keep (for ordering duplicates).
    """
    return raw.select(
        clean_text(F.col("name")).alias("employee_name"),
        clean_text(F.col("title")).alias("job_title"),
        clean_text(F.col("office")).alias("office"),
        clean_text(F.col("address")).alias("address"),
        clean_phone(F.col("phone"), phone_mode).alias("phone_digits"),
        _ts(run_ts).alias("transformed_at"),
        *carry)


def valid_employees(stg: DataFrame, min_digits: int = MIN_PHONE_DIGITS) -> DataFrame:
    """Staged rows with name, title, office and phone present and at least
    ``min_digits`` phone characters. Address is optional."""
    cond = F.length("phone_digits") >= min_digits
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return stg.where(cond)


def dim_employees(stg: DataFrame, newest_first: tuple[Column, ...] = (),
                  by: Sequence[str] = ()) -> DataFrame:
    """One row per (employee_name, phone_digits) among the valid rows, within
    each group of the ``by`` columns (none: the whole input).

    The filter runs before the dedupe, so an invalid listing never displaces
    a valid one. The newest ``transformed_at`` wins, then ``newest_first``
    (for example the time a listing was observed), then job title, office and
    address ascending with nulls last, so the winner never depends on the
    order rows arrive in.
    """
    order = [F.col("transformed_at").desc(), *newest_first,
             F.col("job_title").asc_nulls_last(), F.col("office").asc_nulls_last(),
             F.col("address").asc_nulls_last()]
    return (keep_latest(valid_employees(stg), (*by, *DIM_KEYS), order)
            .select(*by, *STG_COLUMNS))


def headcount_by_office(dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per office: employees, distinct job titles, first and last stamp.

    Counting distinct titles per office groups by (office, title) first, and
    both levels aggregate partially before their shuffle, so an office with a
    large share of all rows still sends one row per title from each task.
    """
    return (dim.groupBy(*by, "office")
            .agg(F.count("*").alias("employee_count"),
                 F.count_distinct("job_title").alias("distinct_job_titles"),
                 F.min("transformed_at").alias("first_seen_at"),
                 F.max("transformed_at").alias("last_refreshed_at")))


def headcount_by_title(dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per job title: employees, distinct offices, first and last stamp."""
    return (dim.groupBy(*by, "job_title")
            .agg(F.count("*").alias("employee_count"),
                 F.count_distinct("office").alias("office_count"),
                 F.min("transformed_at").alias("first_seen_at"),
                 F.max("transformed_at").alias("last_refreshed_at")))


def dashboard_kpis(dim: DataFrame, by: Sequence[str] = (), groups: Mapping[str, int] | None = None) -> DataFrame:
    """Exactly one row (per ``by`` group): totals, distinct counts, mean phone
    length, refresh time. Without ``by``, empty input gives four zeros and two
    nulls. Distinct counts are exact and ignore nulls.

    Every distinct count makes Spark copy all rows once more. A caller that has
    counted the offices and job titles, as the rows of the headcount marts, gives
    them in ``groups`` by column name."""
    def distinct(column: str) -> Column:
        if groups and column in groups:
            return F.coalesce(F.max(F.lit(groups[column]).cast("long")), F.lit(0).cast("long"))
        return F.count_distinct(column)

    return dim.groupBy(*by).agg(
        F.count("*").alias("total_employees"),
        distinct("office").alias("distinct_offices"),
        distinct("job_title").alias("distinct_job_titles"),
        F.count_distinct("address").alias("distinct_addresses"),
        F.round(F.avg(F.length("phone_digits")), 1).cast("double").alias("avg_phone_digits_length"),
        F.max("transformed_at").alias("data_refreshed_at"))


def by_headcount(mart: DataFrame, key: str) -> DataFrame:
    """A headcount mart read largest group first, ties by ``key`` ascending
    with nulls last, so the order is the same on every read."""
    return mart.orderBy(F.desc("employee_count"), F.col(key).asc_nulls_last())


def top_k(df: DataFrame, key: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows of largest ``employee_count`` (per ``by`` group); ties
    broken by ``key`` ascending, nulls last, so the cut is deterministic.

    Without ``by`` this is a global top-k (``TakeOrderedAndProject``: each
    task keeps its own k, one task merges them). With ``by`` a rank filter
    keeps k rows per group, and Spark limits each group before the shuffle.
    """
    order = [F.desc("employee_count"), F.col(key).asc_nulls_last()]
    if not by:
        return df.orderBy(*order).limit(k).select(key, "employee_count")
    ranked = df.withColumn("rank", F.row_number().over(
        Window.partitionBy(*by).orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int"), key, "employee_count"))


def top_offices(by_office: DataFrame, k: int = 25, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` largest offices; ties broken by office name."""
    return top_k(by_office, "office", k, by)


def top_titles(by_title: DataFrame, k: int = 15, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` commonest job titles; ties broken by title."""
    return top_k(by_title, "job_title", k, by)


def employee_sample(dim: DataFrame, n: int = 200) -> DataFrame:
    """``n`` employees for a directory preview, in key order."""
    return (dim.orderBy("employee_name", "phone_digits").limit(n)
            .select("employee_name", "job_title", "office", "phone_digits"))


def kpi_header(kpis: DataFrame) -> DataFrame:
    """The KPI row as display text: counts with thousands separators, the
    refresh time to the second."""
    return kpis.limit(1).select(
        F.format_number("total_employees", 0).alias("employees"),
        F.format_number("distinct_offices", 0).alias("offices"),
        F.format_number("distinct_job_titles", 0).alias("job_titles"),
        F.date_format("data_refreshed_at", "yyyy-MM-dd HH:mm:ss").alias("refreshed"))
