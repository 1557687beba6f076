"""Streams over landing pages and manifests: split into several batches and
restarted from the checkpoint, they must end with exactly the batch results."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollbook import jobs
from rollbook.sources.tables import read_table
from rollbook.streaming import refresh as refresh_stream


def land(pages, folder, parity):
    """Append the pages of one page_id parity to ``folder`` as three files."""
    (pages.where(F.col("page_id") % 2 == parity).repartition(3)
     .write.mode("append").parquet(folder))


def rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_stream_jobs_match_batch(spark, table_dir):
    assert rows(jobs.stream_ingest_pages(spark, table_dir)) == rows(
        jobs.ingest_directory_pages(spark, table_dir))
    assert rows(jobs.stream_extraction_status(spark, table_dir)) == rows(
        jobs.extraction_status(spark, table_dir))


def land_manifests(manifests, folder, arrivals):
    """Write each arrival (copies sharing ``arrived_at`` together) as its own
    file, in arrival order, so one trigger takes one arrival."""
    os.makedirs(folder, exist_ok=True)
    for n, arrived in enumerate(arrivals):
        mask = pc.equal(manifests["arrived_at"], arrived)
        pq.write_table(manifests.filter(mask), f"{folder}/{arrived.value:020d}-{n:04d}.parquet")
        time.sleep(0.02)


def test_refresh_stream_publishes_only_when_current_moves(spark, table_dir):
    run = tempfile.mkdtemp(prefix="stream-refresh-", dir=os.environ.get("TMPDIR", "/tmp"))
    landing, state, checkpoint = f"{run}/landing", f"{run}/state", f"{run}/checkpoint"
    manifests = pq.read_table(os.path.join(table_dir, "snapshot_manifests.parquet"))
    arrivals = sorted(set(manifests["arrived_at"]), key=lambda a: a.value)

    # The rule, replayed arrival by arrival: publish when the latest
    # (run_ts, snapshot_id) seen so far is newer than the last published.
    want, seen, last = [], [], None
    for arrived in arrivals:
        seen += [(r["run_ts"], r["snapshot_id"]) for r in manifests.to_pylist()
                 if r["arrived_at"] == arrived.as_py()]
        best = max(seen)
        if last is None or best > last:
            want.append(best[1])
            last = best

    half = len(arrivals) // 2
    land_manifests(manifests, landing, arrivals[:half])
    first = refresh_stream.read_manifest_stream(spark, landing, max_files_per_trigger=1)
    refresh_stream.start_refresh_on_arrival(first, table_dir, state, checkpoint).awaitTermination()
    land_manifests(manifests, landing, arrivals[half:])
    rest = refresh_stream.read_manifest_stream(spark, landing, max_files_per_trigger=1)
    refresh_stream.start_refresh_on_arrival(rest, table_dir, state, checkpoint).awaitTermination()

    published = sorted(refresh_stream.read_published(spark, state).collect(),
                       key=lambda r: r["batch_id"])
    assert [r["snapshot_id"] for r in published] == want
