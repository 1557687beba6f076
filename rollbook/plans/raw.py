"""Raw listing rows of a snapshot, whichever route it landed through.

The manifest's ``source`` names the landing table: ``records`` rows are
listings already; ``pages``, ``json`` and ``csv`` are parsed by their
sources. Every route yields the same raw columns plus ``listed_at``, the time
the listing was seen when the route records one.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.publish import new_version
from rollbook.plans.snapshots import current_snapshot
from rollbook.session import scratch_root
from rollbook.sources.csv_drop import ingest_csv_lines
from rollbook.sources.json_drop import ingest_json_lines
from rollbook.sources.pages import ingest_pages
from rollbook.sources.tables import LISTINGS_TABLE, read_table, table_path

RAW_COLUMNS = ("snapshot_id", "name", "title", "office", "address", "phone", "listed_at")
RAW_SCHEMA = ("snapshot_id bigint, name string, title string, office string, address string, "
              "phone string, listed_at timestamp")
SOURCES = {"records": LISTINGS_TABLE, "pages": "directory_pages", "json": "record_json", "csv": "csv_lines"}


def _listings(landed: DataFrame, source: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw listings of rows of a landing table; ``carry`` names columns of theirs to keep."""
    if source == "records":
        out = landed.withColumn("listed_at", F.col("observed_at"))
    elif source == "pages":
        out = ingest_pages(landed, carry=("fetched_at", *carry)).withColumnRenamed("fetched_at", "listed_at")
    elif source == "json":
        out = ingest_json_lines(landed, carry).withColumn("listed_at", F.lit(None).cast("timestamp"))
    else:
        out = ingest_csv_lines(landed).withColumn("listed_at", F.lit(None).cast("timestamp"))
    return out.select(*RAW_COLUMNS, *carry)


def snapshot_listings(spark: SparkSession, base_dir: str, snapshot_id: int,
                      source: str) -> DataFrame:
    """Raw listings of one snapshot from the landing table its source names."""
    if source not in SOURCES:
        raise ValueError(f"unknown snapshot source {source!r}")
    # A literal filter reaches the Parquet scan, so only the snapshot's row groups are read.
    return _listings(read_table(spark, base_dir, SOURCES[source]).where(F.col("snapshot_id") == F.lit(snapshot_id)),
                     source)


def _unit_listings(spark: SparkSession, base_dir: str, source: str, units: list[str] | None) -> DataFrame:
    """Raw listings with the ``unit`` they come from, of some units or (None) of all."""
    name = "snapshot_id" if source == "csv" else "_metadata.file_path"
    landed = read_table(spark, base_dir, SOURCES[source])
    if units is not None:
        # Spark only opens the files that the filter names.
        landed = landed.where(F.col(name).isin([int(u) for u in units] if source == "csv" else units))
    if source == "csv":
        return _listings(landed, source).withColumn("unit", F.col("snapshot_id").cast("string"))
    return _listings(landed.withColumn("unit", F.col(name)), source, ("unit",))


def _landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source``, ``unit`` (the file) and ``signature`` of every landing file. No content is read."""
    found = None
    for source, table in SOURCES.items():
        files = spark.read.format("binaryFile").load(table_path(base_dir, table)).select(
            F.lit(source).alias("source"), F.col("_metadata.file_path").alias("unit"),
            F.concat_ws(":", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time")).alias("signature"))
        found = files if found is None else found.unionByName(files)
    return found


def _csv_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """A CSV drop's lines may lie in several landing files, and a record may go on in
    the next one, so the unit is the drop; its signature is that of its files."""
    parts = read_table(spark, base_dir, SOURCES["csv"]).select(
        F.col("snapshot_id").cast("string").alias("unit"), F.concat_ws(
            ":", "_metadata.file_path", "_metadata.file_size",
            F.unix_micros("_metadata.file_modification_time")).alias("file")).distinct()
    return parts.groupBy("unit").agg(F.sha2(F.array_join(F.sort_array(F.collect_set("file")), "\n"), 256)
                                     .alias("signature")).withColumn("source", F.lit("csv"))


INDEX_SCHEMA = "source string, unit string, signature string, parse string"


def _latest_index(spark: SparkSession, root: str) -> tuple[str | None, DataFrame]:
    """The files that the newest index covers, as one hash, and its rows."""
    try:
        indexes = spark.read.schema(f"{INDEX_SCHEMA}, files string, version string").parquet(f"{root}/index")
        newest = indexes.agg(F.max(F.struct("version", "files")).alias("n")).first()["n"]
    except AnalysisException:
        newest = None  # nothing stored yet, or cleaned away
    if newest is None:
        return None, spark.createDataFrame([], INDEX_SCHEMA)
    rows = indexes.where(F.col("version") == newest["version"])
    return newest["files"], rows.select("source", "unit", "signature", "parse")


def stored_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listings of every snapshot of every route, each landing file parsed once.

    Parsed rows are kept under the shared scratch folder, and an index says which
    parse holds each file's rows. A new or changed file is parsed and added; rows
    of files that are gone, or of their old versions, are left out. All models and
    reports read the same rows, so extractions never run twice and a lost executor
    re-reads rows instead of parsing.
    """
    root = f"{scratch_root(spark)}/rollbook/listings/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"
    files = _landed_files(spark, base_dir)
    # An order-free sum of hashes: the file list stays on the executors.
    landed = files.agg(F.concat_ws(":", F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)")))).first()[0]
    known, index = _latest_index(spark, root)
    if known != landed:
        units = files.where("source <> 'csv'").unionByName(_csv_units(spark, base_dir))
        indexed = units.join(index, ["source", "unit", "signature"], "left")
        version = new_version()
        for source in SOURCES:
            every = indexed.where(F.col("source") == source)
            changed = [row["unit"] for row in every.where("parse is null").select("unit").collect()]
            if changed:
                # Not partitioned by snapshot: the models read every snapshot, and one
                # file per task keeps the file count independent of the snapshot count.
                (_unit_listings(spark, base_dir, source, None if len(changed) == every.count() else changed)
                 .write.parquet(f"{root}/rows/parse={version}-{source}"))
        # Named only now, so an interrupted parse is never read.
        (indexed.withColumn("parse", F.coalesce("parse", F.concat(F.lit(f"{version}-"), "source")))
         .withColumn("files", F.lit(landed)).coalesce(1).write.parquet(f"{root}/index/version={version}"))
        index = _latest_index(spark, root)[1]
    if index.isEmpty():
        return spark.createDataFrame([], RAW_SCHEMA)
    rows = spark.read.schema(f"{RAW_SCHEMA}, unit string, parse string").parquet(f"{root}/rows")
    return rows.join(index.select("unit", "parse"), ["unit", "parse"]).select(*RAW_COLUMNS)


def current_listings(spark: SparkSession, base_dir: str):
    """(current manifest row or None, raw listings of the current snapshot).

    The current snapshot is one row, so reading it on the driver costs one
    tiny action and turns the snapshot into a literal that prunes the scan.
    """
    manifests = read_table(spark, base_dir, "snapshot_manifests")
    current = current_snapshot(manifests).first()
    if current is None:
        return None, spark.createDataFrame([], RAW_SCHEMA)
    return current, snapshot_listings(spark, base_dir, current["snapshot_id"], current["source"])
