"""Readers for records dropped as plain files (JSON and CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.embedded import JSON_OPTIONS, PERSON
from rollbook.sources.csv_drop import COLUMNS, parse_csv_lines
from rollbook.sources.json_drop import classify_lines, json_listings
from rollbook.sources.text_files import array_parts, numbered_lines


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = PERSON,
                      multi_line: bool = False) -> DataFrame:
    """Person records from JSON files as raw listing rows.

    Files split across tasks, whether they are JSON Lines or, with
    ``multi_line=True``, each hold one JSON array. ``schema=None`` infers the
    nested schema, and another schema than the default is read as declared; both
    take Spark's reading of numbers. Text that is not JSON stops the read;
    to set such lines aside instead, use ``rollbook.sources.json_drop`` on them.
    """
    if schema is PERSON:
        bodies = array_parts(spark, path) if multi_line else spark.read.text(path).withColumnRenamed("value", "body")
    else:
        reader = spark.read.options(**{**JSON_OPTIONS, "mode": "FAILFAST"}).option("multiLine", multi_line)
        bodies = (reader.schema(schema) if schema else reader).json(path).select(F.to_json(F.struct("*")).alias("body"))
    lines = classify_lines(bodies.select(F.lit(0).alias("snapshot_id"), F.lit(0).alias("line_no"), "body"))
    unreadable = F.raise_error(F.concat(F.lit("not a JSON record or array: "), F.left("body", F.lit(200))))
    kind = F.when(F.col("kind").isin("invalid", "scalar"), unreadable).otherwise(F.col("kind"))
    return json_listings(lines.withColumn("kind", kind)).drop("snapshot_id", "line_no", "item_pos")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw listing rows from CSV files with the five-column header.

    Quoted fields may hold line breaks. A file is still read by many tasks: its
    lines are numbered across the splits, and ``rollbook.sources.csv_drop`` works
    out which of them start a record. A malformed record stops the read; for a
    quarantine instead, use that module on the numbered lines.
    """
    lines = numbered_lines(spark, path).withColumnRenamed("file", "snapshot_id")
    malformed = F.raise_error(F.concat_ws(" ", F.lit("malformed CSV record:"), "reason", F.lit("in line"), "line_no",
                                          F.lit("of"), "snapshot_id")).cast("boolean")
    return (parse_csv_lines(lines, quoted_cr=True)
            .where(F.when(F.col("reason").isNotNull(), malformed).otherwise(True)).select(*COLUMNS))
