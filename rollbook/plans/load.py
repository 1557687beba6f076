"""Composed jobs: a full refresh of the employee models, and ingest-and-publish.

``refresh`` builds every model from one snapshot of raw listings: staging and
the dimension (each written once, then read back so that later models neither
parse the listings again nor repeat the dedupe), the legacy alias, both
headcount marts and the KPI row, published together.

``publish_snapshots`` is the tail of every ingest route: quarantine, raw
rows as a new snapshot version, a gate that refuses snapshots without rows
or with an all-null required column, and manifests written only after the
rows they announce.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.plans import models
from rollbook.plans.publish import commit, new_version, snapshot_manifest, warehouse, write_measured, write_version

REQUIRED_RAW = ("name", "title", "office", "phone")


class SnapshotRefused(ValueError):
    """The snapshot would empty the marts, so nothing was published."""


@dataclass
class Refresh:
    """The stored models of one refresh, by name: where they were written, and the
    rows and nulls counted on the way."""
    tables: dict[str, DataFrame]
    paths: dict[str, str]
    version: str
    measured: dict[str, dict[str, int]]


def build_models(raw: DataFrame, run_ts: Column | str | dt.datetime,
                 phone_mode: str = "digits", by: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The models as lazy DataFrames (nothing is written).

    ``raw`` is one snapshot, or several with ``by=("snapshot_id",)`` to build
    every snapshot's models side by side in one plan.
    """
    stg = models.stage_employees(raw, run_ts, phone_mode, carry=(*by, "listed_at"))
    dim = models.dim_employees(stg, newest_first=(F.col("listed_at").desc_nulls_last(),), by=by)
    return {
        "stg_employees": stg.select(*by, *models.STG_COLUMNS),
        "dim_employees": dim,
        "employees_deduped": dim,
        "mart_headcount_by_office": models.headcount_by_office(dim, by),
        "mart_headcount_by_title": models.headcount_by_title(dim, by),
        "mart_dashboard_kpis": models.dashboard_kpis(dim, by),
    }


def refresh(raw: DataFrame, run_ts: Column | str | dt.datetime, phone_mode: str = "digits",
            version: str | None = None) -> Refresh:
    """Build and publish all models of one snapshot, or nothing.

    Each model is computed from the written copy of the one before. A snapshot
    without a single valid employee (no rows, or a required column that is
    null throughout) raises ``SnapshotRefused`` and
    the published models stay. All views switch together, after every table is written.
    """
    spark = raw.sparkSession
    version = version or new_version()
    stg = models.stage_employees(raw, run_ts, phone_mode, carry=("listed_at",))
    measured, paths, shown = {}, {}, {}

    def written(df: DataFrame, layer: str, name: str, columns: Sequence[str] = ()) -> DataFrame:
        paths[name], measured[name] = write_measured(df, layer, name, version)
        shown[f"{layer}.{name}"] = columns or df.columns
        return spark.read.schema(df.schema).parquet(paths[name])

    stg = written(stg, "staging", "stg_employees", models.STG_COLUMNS)
    dim = written(models.dim_employees(stg, newest_first=(F.col("listed_at").desc_nulls_last(),)),
                  "mart", "dim_employees")
    if not measured["dim_employees"]["rows"]:
        raise SnapshotRefused("the snapshot has no valid employee")
    written(models.headcount_by_office(dim), "mart", "mart_headcount_by_office")
    written(models.headcount_by_title(dim), "mart", "mart_headcount_by_title")
    groups = {"office": measured["mart_headcount_by_office"]["rows"],
              "job_title": measured["mart_headcount_by_title"]["rows"]}
    written(models.dashboard_kpis(dim, groups=groups), "mart", "mart_dashboard_kpis")
    commit(spark, version, shown)
    # The dimension's former name shows the same rows.
    spark.sql("CREATE OR REPLACE VIEW mart.employees_deduped AS SELECT * FROM mart.dim_employees")
    paths["employees_deduped"], measured["employees_deduped"] = paths["dim_employees"], measured["dim_employees"]
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    tables["stg_employees"] = stg.select(*models.STG_COLUMNS)
    return Refresh(tables, paths, version, measured)


@dataclass
class Ingest:
    """Outcome of one ingest: every extracted row, and what was published."""
    rows: DataFrame
    checks: DataFrame
    raw_path: str
    manifest_path: str
    quarantine_paths: dict[str, str] = field(default_factory=dict)


def snapshot_checks(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per input snapshot: row count, non-null counts and whether to publish.

    A snapshot is refused when it has no rows or when any of name, title,
    office or phone is null on every row: publishing it would empty the
    marts, which is worse than showing the previous snapshot.
    """
    counts = rows.groupBy("snapshot_id").agg(
        F.count("*").alias("rows"), *[F.count(c).alias(f"{c}_values") for c in REQUIRED_RAW])
    checked = snapshots.join(counts, "snapshot_id", "left").fillna(0)
    empty_cols = F.concat_ws(",", *[F.when(F.col(f"{c}_values") == 0, F.lit(c))
                                    for c in REQUIRED_RAW])
    reason = (F.when(F.col("rows") == 0, F.lit("no_rows"))
              .when(empty_cols != "", F.concat(F.lit("all_null:"), empty_cols)))
    return checked.withColumn("refused", reason).withColumn("publish", reason.isNull())


def publish_snapshots(rows: DataFrame, snapshots: DataFrame, source: str,
                      quarantine: dict[str, DataFrame] | None = None,
                      version: str | None = None) -> Ingest:
    """Write quarantine and raw rows as a new version, then the manifests.

    ``rows`` are raw listing rows with ``snapshot_id``; ``snapshots`` lists
    the input snapshots (with ``run_ts`` when known). Raw rows are written
    once, partitioned by snapshot; the gate and the returned rows read the
    written copy, so nothing is computed twice and a lost executor cannot
    change what was published. Only accepted snapshots get a manifest, and
    only after their rows are written.
    """
    spark = rows.sparkSession
    version = version or new_version()
    q_paths = {name: write_version(df, "raw", name, version)
               for name, df in (quarantine or {}).items()}
    raw_path = write_version(rows, "raw", f"{source}_listings", version,
                             partition_by=("snapshot_id",))
    stored = spark.read.schema(rows.schema).parquet(raw_path).select(*rows.columns)
    checks = snapshot_checks(stored, snapshots)
    manifest_path = f"{warehouse(spark)}/raw/snapshot_manifests/version={version}"
    accepted = checks.where("publish")
    snapshot_manifest(accepted, source, raw_path).write.mode("errorifexists").parquet(manifest_path)
    return Ingest(stored, checks, raw_path, manifest_path, q_paths)
