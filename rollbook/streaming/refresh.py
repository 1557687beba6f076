"""Refresh the employee models whenever a newer snapshot is announced.

Manifests arrive as a file stream. A manifest carries no rows, only the news
that a snapshot is complete, so the stream keeps no aggregation state: each
micro-batch appends the manifests it received, works out the current
snapshot from every manifest seen so far (latest ``run_ts``, then id) and
rebuilds the models only when that snapshot is newer than the last one
published. Replays and manifests that arrive late change nothing, and a
replayed batch overwrites its own log entry.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.load import SnapshotRefused, refresh
from rollbook.plans.raw import snapshot_listings
from rollbook.plans.snapshots import current_snapshot
from rollbook.sources.tables import SNAPSHOT_MANIFESTS, table_path
from rollbook.streaming.pages import stream_path

PUBLISHED_SCHEMA = ("snapshot_id bigint, source string, run_ts timestamp, version string, "
                    "dim_path string, kpis_path string, batch_id bigint")


def read_manifest_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SNAPSHOT_MANIFESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def read_published(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every refresh this stream published, one row each."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{state_dir}/published")


def _last_published(spark: SparkSession, state_dir: str, batch_id: int):
    """(run_ts, snapshot_id) of the newest refresh published by an earlier batch."""
    try:
        done = read_published(spark, state_dir).where(F.col("batch_id") < batch_id)
        return done.agg(F.max(F.struct("run_ts", "snapshot_id")).alias("m")).first()["m"]
    except AnalysisException:
        return None


def _batch_handler(base_dir: str, state_dir: str, phone_mode: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{state_dir}/received/batch_id={batch_id}")
        received = spark.read.schema(SNAPSHOT_MANIFESTS).parquet(f"{state_dir}/received")
        current = current_snapshot(received).first()
        if current is None:
            return
        last = _last_published(spark, state_dir, batch_id)
        if last is not None and (last["run_ts"], last["snapshot_id"]) >= (
                current["run_ts"], current["snapshot_id"]):
            return
        raw = snapshot_listings(spark, base_dir, current["snapshot_id"], current["source"])
        try:
            result = refresh(raw, F.lit(current["run_ts"]), phone_mode)
        except SnapshotRefused:
            return  # the published models stay; a later snapshot is judged anew
        (spark.createDataFrame(
            [(current["snapshot_id"], current["source"], current["run_ts"], result.version,
              result.paths["dim_employees"], result.paths["mart_dashboard_kpis"], batch_id)],
            PUBLISHED_SCHEMA)
         .write.mode("overwrite").parquet(f"{state_dir}/published/batch_id={batch_id}"))
    return handle


def start_refresh_on_arrival(manifests: DataFrame, base_dir: str, state_dir: str,
                             checkpoint: str, phone_mode: str = "digits",
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``base_dir`` holds the landing tables the manifests name."""
    writer = (manifests.writeStream.foreachBatch(_batch_handler(base_dir, state_dir, phone_mode))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def manifests_path(base_dir: str) -> str:
    return table_path(base_dir, "snapshot_manifests")
