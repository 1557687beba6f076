"""Data-quality checks: each returns the offending rows, or counts them.

A check passes when it finds nothing. ``quality_report`` runs the directory's
standing assertions over the published tables as one small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def null_violations(df: DataFrame, col: str) -> DataFrame:
    """The rows without a value in ``col``."""
    return df.where(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Values of ``col`` found more than once (within each ``by`` group), with
    ``occurrences``. Nulls are not values, so repeated nulls are not reported."""
    return (df.where(F.col(col).isNotNull()).groupBy(*by, col)
            .agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def grain_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations found more than once, with ``occurrences``. Nulls
    form a group of their own, so two rows with a null key collide."""
    return (df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1))


# The standing assertions: relation -> (not-null columns, unique columns,
# composite grains).
STANDARD_CHECKS = {
    "dim_employees": (("employee_name", "job_title", "office", "phone_digits"), (),
                      (("employee_name", "phone_digits"),)),
    "employees_deduped": (("employee_name",), (), ()),
    "mart_headcount_by_office": (("office",), ("office",), ()),
    "mart_headcount_by_title": (("job_title",), ("job_title",), ()),
}


def quality_report(tables: Mapping[str, DataFrame],
                   checks: Mapping[str, tuple] = STANDARD_CHECKS,
                   by: Sequence[str] = ()) -> DataFrame:
    """One row per assertion: relation, check name, columns, failures, passed.

    The not-null checks of a table share one scan (``count_if`` per column);
    each uniqueness or grain check is one aggregation. ``by`` names columns
    (a snapshot id, say) within which keys must be unique.
    """
    parts = []
    for relation, (not_null, unique, grains) in checks.items():
        df = tables[relation]
        if not_null:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
            parts.append(counts.select(F.explode(F.array(*[
                F.struct(F.lit(relation).alias("relation"), F.lit("not_null").alias("check_name"),
                         F.lit(c).alias("key_columns"), F.col(c).alias("failures"))
                for c in not_null])).alias("r")).select("r.*"))
        for c in unique:
            parts.append(unique_violations(df, c, by).agg(F.count("*").alias("failures")).select(
                F.lit(relation).alias("relation"), F.lit("unique").alias("check_name"),
                F.lit(c).alias("key_columns"), "failures"))
        for keys in grains:
            parts.append(grain_violations(df, (*by, *keys)).agg(F.count("*").alias("failures")).select(
                F.lit(relation).alias("relation"), F.lit("unique_grain").alias("check_name"),
                F.lit(",".join(keys)).alias("key_columns"), "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def null_report(spark: SparkSession, measured: Mapping[str, Mapping[str, int]],
                checks: Mapping[str, tuple] = STANDARD_CHECKS) -> DataFrame:
    """The not-null assertions of ``quality_report`` from what a publish counted while it wrote.

    ``measured`` has the counts of ``rollbook.plans.publish.write_measured`` by relation.
    """
    rows = [(relation, "not_null", column, measured[relation][f"null {column}"], measured[relation][f"null {column}"] == 0)
            for relation, (columns, _, _) in checks.items() for column in columns]
    return spark.createDataFrame(
        rows, "relation string, check_name string, key_columns string, failures bigint, passed boolean")
