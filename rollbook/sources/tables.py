"""Declared schemas of the directory's landing tables, and their readers.

Reading with a declared schema skips inference, keeps types stable across
files, and lets Parquet prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The landing table whose rows are listings already.
LISTINGS_TABLE = "staff_records"

RAW_LISTINGS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("office", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DIRECTORY_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

RECORD_JSON = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

CSV_LINES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SNAPSHOT_MANIFESTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

OFFICES = T.StructType([
    T.StructField("office_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    LISTINGS_TABLE: RAW_LISTINGS,
    "directory_pages": DIRECTORY_PAGES,
    "record_json": RECORD_JSON,
    "csv_lines": CSV_LINES,
    "snapshot_manifests": SNAPSHOT_MANIFESTS,
    "offices": OFFICES,
}

def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
