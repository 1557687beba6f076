"""Publishing: versioned table writes behind views that switch together.

Overwriting a table in place loses the old rows if the write fails half way, and
views that are repointed one by one can show a mixture of two refreshes. Instead
every publish writes new version folders, and one commit record then names the
version of all tables of the refresh. The public views never change: each reads
the version that the newest record names for it, so a refresh appears whole or not
at all. Catalog schemas (``raw``, ``staging``, ``mart``) are created on first use,
with their location under the shared scratch folder.

Old versions are removed by ``expire_versions``. A reader that needs one for
longer than a query takes a lease on it first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.session import scratch_root

LAYERS = ("raw", "staging", "mart")
COMMITS = "model string, version string"
LEASES = "model string, version string, until timestamp"

# Model -> version -> folder, of what this process wrote; nothing else is ever removed.
_written: dict[str, dict[str, str]] = {}


def new_version() -> str:
    """A sortable, unique version label: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def layer_name(layer: str | None, default: str = "default") -> str:
    """The schema a model lands in: the trimmed custom layer, else the default."""
    name = (layer or "").strip()
    return (name or default).lower()


def warehouse(spark: SparkSession) -> str:
    return f"{scratch_root(spark)}/rollbook/warehouse"


def ensure_layer(spark: SparkSession, layer: str) -> str:
    schema = layer_name(layer)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` "
              f"LOCATION '{warehouse(spark)}/{schema}.db'")
    return schema


def table_version_path(spark: SparkSession, layer: str, name: str, version: str) -> str:
    return f"{warehouse(spark)}/{layer_name(layer)}/{name}/version={version}"


def write_version(df: DataFrame, layer: str, name: str, version: str,
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of ``layer.name``; fails if it exists.

    With ``partition_by``, rows are first gathered by those columns, so the
    number of files follows the size of the data and not the number of tasks.
    Adaptive execution splits a large group over several tasks.
    """
    path = table_version_path(df.sparkSession, layer, name, version)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    _written.setdefault(f"{layer_name(layer)}.{name}", {})[version] = path
    return path


def write_measured(df: DataFrame, layer: str, name: str, version: str) -> tuple[str, dict[str, int]]:
    """``write_version``, and what was written: ``rows`` and the nulls of every column.

    The rows are counted as they pass, so no check has to read the table again.
    """
    seen = Observation()
    nulls = [F.count_if(F.col(column).isNull()).alias(f"null {column}") for column in df.columns]
    path = write_version(df.observe(seen, F.count(F.lit(1)).alias("rows"), *nulls), layer, name, version)
    return path, seen.get


def _commits(spark: SparkSession) -> str:
    return f"{warehouse(spark)}/commits"


def commit(spark: SparkSession, version: str, tables: Mapping[str, Sequence[str]]) -> None:
    """Publish the written ``version`` of all ``tables`` at once.

    ``tables`` maps ``layer.name`` to the columns that its view shows.
    """
    record = spark.createDataFrame([(name, version) for name in tables], COMMITS)
    record.coalesce(1).write.mode("append").parquet(_commits(spark))  # one file: all of it appears, or nothing
    for name, columns in tables.items():
        layer, table = name.split(".")
        shown = ", ".join(f"`{column}`" for column in columns)
        # The same text each time: only the first publish of a table adds a view.
        spark.sql(f"CREATE OR REPLACE VIEW `{ensure_layer(spark, layer)}`.`{table}` AS "
                  f"SELECT {shown} FROM parquet.`{warehouse(spark)}/{layer}/{table}` WHERE version = "
                  f"(SELECT max(version) FROM parquet.`{_commits(spark)}` WHERE model = '{name}')")


def publish_tables(tables: Mapping[str, tuple[str, DataFrame]], version: str | None = None
                   ) -> dict[str, str]:
    """Write every ``name -> (layer, df)`` as a version, then commit them together.

    Returns ``name -> written path``. A failed write raises before the commit,
    so a refresh is all or nothing for its readers.
    """
    version = version or new_version()
    paths = {name: write_version(df, layer, name, version) for name, (layer, df) in tables.items()}
    if tables:
        commit(next(iter(tables.values()))[1].sparkSession, version,
               {f"{layer_name(layer)}.{name}": df.columns for name, (layer, df) in tables.items()})
    return paths


def current_versions(spark: SparkSession) -> dict[str, str]:
    """The committed version of every published table (``layer.name``)."""
    try:
        commits = spark.read.schema(COMMITS).parquet(_commits(spark))
    except AnalysisException:
        return {}  # nothing published yet
    return {row["model"]: row["version"] for row in commits.groupBy("model").agg(F.max("version").alias("version")).collect()}


def lease(spark: SparkSession, models: Iterable[str], hours: float = 24) -> dict[str, DataFrame]:
    """The current version of ``models`` (``layer.name``), all of one moment and kept for ``hours``.

    Unlike the views, these tables do not move on when a refresh is published.
    """
    current = current_versions(spark)
    held = {name: current[name] for name in models}
    until = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=hours)
    spark.createDataFrame([(*item, until) for item in held.items()], LEASES).coalesce(1).write.mode(
        "append").parquet(f"{warehouse(spark)}/leases")
    return {name: spark.read.parquet(table_version_path(spark, *name.split("."), version))
            for name, version in held.items()}


def _remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def expire_versions(spark: SparkSession, in_use: Iterable[str] = ()) -> DataFrame:
    """Remove versions that this process wrote and nobody needs; list all it wrote.

    A version stays while it is the current one of its table or newer (a refresh
    may be about to commit it), while a lease on it runs, or when ``in_use`` names
    it. Versions written by other processes are theirs to remove. One row per
    version: ``model``, ``version``, ``path``, ``reason`` it stayed (null: removed).
    """
    current, named = current_versions(spark), set(in_use)
    try:
        leases = spark.read.schema(LEASES).parquet(f"{warehouse(spark)}/leases").where("until > current_timestamp()")
        leased = {(row["model"], row["version"]) for row in leases.select("model", "version").distinct().collect()}
    except AnalysisException:
        leased = set()  # no lease was ever taken
    rows = []
    for model, versions in _written.items():
        for version, path in sorted(versions.items()):
            newest = current.get(model)
            reason = ("current" if version == newest else "not committed" if newest is None or version > newest
                      else "leased" if (model, version) in leased else "in use" if version in named else None)
            if reason is None:
                _remove_folder(spark, path)
                del versions[version]
            rows.append((model, version, path, reason))
    return spark.createDataFrame(rows, "model string, version string, path string, reason string")


def snapshot_manifest(snapshot_ids: DataFrame, source: str, path: str) -> DataFrame:
    """Manifest rows for snapshots whose raw rows are written at ``path``.

    ``snapshot_ids`` has ``snapshot_id`` and, optionally, ``run_ts``; a
    missing run time becomes the publish time.
    """
    now = F.current_timestamp()
    has_ts = "run_ts" in snapshot_ids.columns
    return snapshot_ids.select(
        F.col("snapshot_id").cast("long"),
        F.lit(source).alias("source"),
        F.concat(F.lit(path + "/snapshot_id="), F.col("snapshot_id").cast("string")).alias("path"),
        (F.coalesce(F.col("run_ts"), now) if has_ts else now).alias("run_ts"),
        now.alias("arrived_at"))
