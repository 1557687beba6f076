"""Directory pages: extraction status, raw listings and other embedded arrays.

All functions take a DataFrame of pages (``page_id``, ``snapshot_id``,
``status_code``, ``html``) and work the same on a batch or a streaming one.
Each page is handled on its own, so these plans are narrow: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.embedded import (OFFICE, PERSON, array_elements, array_start, as_text,
                                          listing_fields, parse_array, payload, typed)

STATUSES = ("ok", "fetch_error", "no_marker", "no_array", "malformed")


def fetch_failed(pages: DataFrame) -> Column:
    return (F.col("html").isNull() | F.col("status_code").isNull()
            | (F.col("status_code") >= 400))


def parse_pages(pages: DataFrame, value_name: str = "employees",
                element: T.DataType = PERSON) -> DataFrame:
    """Adds ``status`` and the parsed array ``_items`` (null unless 'ok').

    Status, in order: 'fetch_error' (no html, no status code, or HTTP 400 and
    above), 'no_marker', 'no_array' (no ``[`` after the marker),
    'malformed' (the text from that ``[`` is not a complete JSON array),
    else 'ok'. The html column is dropped once parsed.
    """
    failed = fetch_failed(pages)
    start = array_start(F.col("html"), value_name)
    staged = (pages
              .withColumn("_failed", failed)
              .withColumn("_start", F.when(~F.col("_failed"), start))
              .withColumn("_text", typed(payload(F.col("html"), F.col("_start"))))
              .withColumn("_items", parse_array(F.col("_text"), element)))
    status = (F.when(F.col("_failed"), "fetch_error")
              .when(F.col("_start").isNull(), "no_marker")
              .when(F.col("_start") == 0, "no_array")
              .when(F.col("_items").isNull(), "malformed")
              .otherwise("ok"))
    return (staged.withColumn("status", status)
            .drop("html", "_failed", "_start", "_text"))


def extraction_status(pages: DataFrame, value_name: str = "employees") -> DataFrame:
    """One row per page: its extraction status and record count (0 unless ok)."""
    parsed = parse_pages(pages, value_name)
    return parsed.select(
        "page_id", "snapshot_id", "status",
        F.when(F.col("status") == "ok", F.size("_items")).otherwise(0)
        .cast("long").alias("records"))


def page_listings(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw listing rows of the 'ok' pages of ``parse_pages``, in array order.
    ``carry`` names page columns to keep on every row.

    Only 'ok' pages have an array, so their status is not asked for: Spark would
    parse each page once for that filter and again for its rows. The outer
    explode stops it from doing so to find out whether the array is empty."""
    return (parsed
            .select("snapshot_id", "page_id", *carry,
                    F.posexplode_outer("_items").alias("record_pos", "_p"))
            .where(F.col("record_pos").isNotNull())  # pages with an empty array or none
            .select("snapshot_id", "page_id", F.col("record_pos").cast("int"),
                    *listing_fields(F.col("_p")), *carry))


def ingest_pages(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every element of each page's employees array as a raw listing row."""
    return page_listings(parse_pages(pages), carry)


def extract_offices(pages: DataFrame) -> DataFrame:
    """Every element of each page's offices array: its position and name."""
    parsed = parse_pages(pages, "offices", OFFICE)
    return (parsed.where(F.col("status") == "ok")
            .select("page_id", "snapshot_id",
                    F.posexplode_outer("_items").alias("office_pos", "_o"))
            .where(F.col("office_pos").isNotNull())
            .select("page_id", "snapshot_id", F.col("office_pos").cast("int"),
                    as_text(F.col("_o")["sname"]).alias("name")))


def embedded_value_elements(pages: DataFrame, value_name: str = "employees") -> DataFrame:
    """Any named embedded array, one row per element as JSON text.

    Numbers keep their digits, and an object that repeats a key comes back as
    it is.
    """
    start = F.when(~fetch_failed(pages), array_start(F.col("html"), value_name))
    staged = pages.select("page_id", typed(payload(F.col("html"), start)).alias("_text"))
    return (staged.select("page_id", F.posexplode(array_elements(F.col("_text"))).alias("element_pos", "element"))
            .select("page_id", F.col("element_pos").cast("int"), "element"))
