import datetime as dt
import os

import duckdb
import pyarrow.parquet as pq

from rollbook import jobs
from rollbook.plans import snapshots


def duck(table_dir, sql):
    con = duckdb.connect()
    con.register("snapshot_manifests",
                 pq.read_table(os.path.join(table_dir, "snapshot_manifests.parquet")))
    return [tuple(naive_utc(v) for v in r) for r in con.execute(sql).fetchall()]


def naive_utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def test_current_snapshot(spark, table_dir):
    got = jobs.current_snapshot(spark, table_dir)
    assert got.columns == ["snapshot_id", "source", "path", "run_ts", "received"]
    want = duck(table_dir, snapshots.CURRENT_SNAPSHOT_SQL)
    assert [tuple(r) for r in got.collect()] == want


def test_late_manifests(spark, table_dir):
    got = jobs.late_manifests(spark, table_dir)
    assert got.columns == ["snapshot_id", "source", "run_ts", "arrived_at", "kind"]
    want = duck(table_dir, snapshots.LATE_MANIFESTS_SQL)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_manifest_edge_cases(spark):
    # Made-up manifests for the test: a replay with an equal copy, a late
    # arrival, and a tie on run time broken by id.
    rows = [
        (1, "records", "p1", "2025-01-06 00:00:00", "2025-01-06 01:00:00"),
        (2, "records", "p2", "2025-01-13 00:00:00", "2025-01-13 01:00:00"),
        (2, "records", "p2", "2025-01-13 00:00:00", "2025-01-13 01:00:00"),
        (3, "pages", "p3", "2025-01-10 00:00:00", "2025-01-20 01:00:00"),
        (1, "records", "p1", "2025-01-06 00:00:00", "2025-01-21 01:00:00"),
        (4, "csv", "p4", "2025-01-13 00:00:00", "2025-01-23 01:00:00"),
        (5, "json", "p5", "2025-01-13 00:00:00", "2025-01-22 01:00:00"),
    ]
    df = spark.createDataFrame(rows, "snapshot_id bigint, source string, path string, "
                                     "run_ts string, arrived_at string").selectExpr(
        "snapshot_id", "source", "path", "cast(run_ts as timestamp) run_ts",
        "cast(arrived_at as timestamp) arrived_at")
    current = snapshots.current_snapshot(df).collect()
    assert [(r.snapshot_id, r.received) for r in current] == [(5, 1)]
    late = sorted((r.snapshot_id, r.kind) for r in snapshots.late_manifests(df).collect())
    assert late == [(1, "replay"), (2, "replay"), (3, "stale"), (4, "stale")]
    assert snapshots.current_snapshot(df.limit(0)).collect() == []
