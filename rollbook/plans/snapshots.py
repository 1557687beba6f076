"""Snapshot manifests: which snapshot is current, and which manifests are late.

A manifest announces that a snapshot's rows have landed. Manifests can be
replayed and can arrive after a newer snapshot's, so the current snapshot is
decided by ``run_ts`` (then ``snapshot_id``), never by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _per_snapshot(manifests: DataFrame) -> DataFrame:
    """One row per snapshot: its manifest fields and how many rows announce it.

    ``snapshot_id``, ``source``, ``path`` and ``run_ts`` agree on all rows of a
    snapshot, so any row's values stand for the snapshot. Partial aggregation
    keeps a much-replayed snapshot from piling up in one task.
    """
    return (manifests.groupBy("snapshot_id")
            .agg(F.min("source").alias("source"), F.min("path").alias("path"),
                 F.min("run_ts").alias("run_ts"), F.count("*").alias("received"),
                 F.min("arrived_at").alias("first_arrived_at")))


def snapshot_run_times(manifests: DataFrame) -> DataFrame:
    """``snapshot_id, run_ts``: one row per announced snapshot."""
    return manifests.groupBy("snapshot_id").agg(F.min("run_ts").alias("run_ts"))


def current_snapshot(manifests: DataFrame) -> DataFrame:
    """At most one row: the snapshot with the latest ``run_ts``, ties to the
    larger ``snapshot_id``, with its source, path and number of manifest rows.
    """
    snaps = _per_snapshot(manifests)
    best = snaps.agg(F.max_by(F.struct("snapshot_id", "source", "path", "run_ts", "received"),
                              F.struct("run_ts", "snapshot_id")).alias("s"))
    return (best.select("s.*").where(F.col("snapshot_id").isNotNull())
            .select("snapshot_id", "source", "path", "run_ts", "received"))


def late_manifests(manifests: DataFrame) -> DataFrame:
    """Manifest rows that a refresh must not act on, with ``kind``.

    In arrival order (``arrived_at``, then ``snapshot_id``), a row is a
    'replay' when an earlier row names the same snapshot, else 'stale' when an
    earlier row names a snapshot with a later ``run_ts`` (or an equal one and
    a larger id). Copies sharing ``arrived_at`` count as one row followed by
    replays.

    Replays are counted per (snapshot, arrival) with partial aggregation.
    Staleness only depends on each snapshot's first arrival (a replay arrives
    after the first row of its own snapshot), so the one ordered scan runs
    over one row per snapshot, not over every manifest row.
    """
    arrivals = (manifests.groupBy("snapshot_id", "arrived_at")
                .agg(F.min("source").alias("source"), F.min("run_ts").alias("run_ts"),
                     F.count("*").alias("copies")))
    by_snapshot = Window.partitionBy("snapshot_id")
    arrivals = arrivals.withColumn(
        "is_first", F.col("arrived_at") == F.min("arrived_at").over(by_snapshot))
    replays = (arrivals
               .withColumn("n", F.col("copies") - F.col("is_first").cast("long"))
               .where(F.col("n") > 0)
               .select("snapshot_id", "source", "run_ts", "arrived_at",
                       F.explode(F.array_repeat(F.lit("replay"), F.col("n").cast("int")))
                       .alias("kind")))
    in_arrival = (Window.orderBy("arrived_at", "snapshot_id")
                  .rowsBetween(Window.unboundedPreceding, -1))
    firsts = arrivals.where("is_first")
    stale = (firsts
             .withColumn("newest_before", F.max(F.struct("run_ts", "snapshot_id")).over(in_arrival))
             .where(F.col("newest_before") > F.struct("run_ts", "snapshot_id"))
             .select("snapshot_id", "source", "run_ts", "arrived_at", F.lit("stale").alias("kind")))
    return replays.unionByName(stale)


# DuckDB SQL stating the same results over a view named snapshot_manifests,
# for tests.
# The current snapshot: latest run time, ties to the larger id.
CURRENT_SNAPSHOT_SQL = """
SELECT snapshot_id, min(source) AS source, min(path) AS path, min(run_ts) AS run_ts,
       count(*) AS received
FROM snapshot_manifests
GROUP BY snapshot_id
ORDER BY run_ts DESC, snapshot_id DESC
LIMIT 1
"""

# Replays and stale manifests, in arrival order; copies sharing an arrival
# time are one row followed by replays.
LATE_MANIFESTS_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY arrived_at, snapshot_id) AS seq
  FROM snapshot_manifests
), marked AS (
  SELECT o.*,
         EXISTS (SELECT 1 FROM ordered p WHERE p.seq < o.seq
                 AND p.snapshot_id = o.snapshot_id) AS is_replay,
         EXISTS (SELECT 1 FROM ordered p WHERE p.seq < o.seq
                 AND (p.run_ts > o.run_ts
                      OR (p.run_ts = o.run_ts AND p.snapshot_id > o.snapshot_id))) AS is_stale
  FROM ordered o
)
SELECT snapshot_id, source, run_ts, arrived_at,
       CASE WHEN is_replay THEN 'replay' ELSE 'stale' END AS kind
FROM marked
WHERE is_replay OR is_stale
"""
