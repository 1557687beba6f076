"""Sharding by fixed virtual slots.

A document's id hashes it into one of a fixed number of slots, and a small map
says which shard holds each slot. Only the map changes when data grows or
shards are added, so documents never need hashing anew, and rebalancing moves
whole slots. Maps are stored with a version number; older versions stay
readable, so a reader can finish on the map it began with.

The first map deals the slots, largest first, to the shard with the fewest
bytes. ``rebalanced`` edits a map: it moves slots only from shards above the
mean size to shards below it.

Defined results: a null text has no bytes; documents without an id are hashed
by their text; repeated ids share a slot. Shard sizes differ by at most one
slot's bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.store import read_corpus
from rollbook.session import new_run_dir

SLOTS = 4096
SHARDS = 8


def virtual_slot(slots: int = SLOTS) -> Column:
    return F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
                  .otherwise(F.xxhash64("doc_id")), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes of every used slot; at most one row per slot reaches the caller."""
    return {r["virtual_slot"]: r["bytes"] for r in
            records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def first_map(load: Mapping[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A slot-to-shard map with near-equal bytes per shard."""
    heap = [(0, 0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-load.get(s, 0), s)):
        size, count, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (size + load.get(slot, 0), count + 1, shard))
    return placed


def rebalanced(placed: Mapping[int, int], load: Mapping[int, int], shards: int) -> dict[int, int]:
    """``placed`` edited for ``shards`` shards and the present ``load``, moving few slots."""
    size = dict.fromkeys(range(shards), 0)
    orphans = []
    for slot, shard in placed.items():
        if shard in size:
            size[shard] += load.get(slot, 0)
        else:
            orphans.append(slot)
    mean = sum(load.get(s, 0) for s in placed) / shards
    moved = dict(placed)
    for slot in sorted(placed, key=lambda s: (-load.get(s, 0), s)):
        shard, bytes_ = moved[slot], load.get(slot, 0)
        if shard in size and size[shard] - bytes_ >= mean and bytes_:
            size[shard] -= bytes_
            orphans.append(slot)
    for slot in sorted(orphans, key=lambda s: (-load.get(s, 0), s)):
        shard = min(size, key=lambda s: (size[s], s))
        moved[slot] = shard
        size[shard] += load.get(slot, 0)
    return moved


def save_map(spark: SparkSession, placed: Mapping[int, int], path: str, version: int) -> DataFrame:
    """Store one version of a map under ``path``; an existing version is never replaced."""
    spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{path}/version={version}")
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored map: the given version, or the latest."""
    maps = spark.read.option("basePath", path).parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("virtual_slot", "shard")


def with_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, a gapless position in the shard.

    Positions are counted within virtual slots and moved by the rows of the
    shard's earlier slots, so no shard is ever sorted as a whole.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = F.broadcast(  # one row per virtual slot
        counts.join(F.broadcast(slot_map), "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("in_slot", in_slot).join(starts, "virtual_slot")
            .withColumn("slot", (F.col("start") + F.col("in_slot") - 1).cast("long"))
            .drop("in_slot", "start"))


def sharded(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Every document's shard under a new, stored map with near-equal bytes per shard."""
    spark = docs.sparkSession
    records = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(slots).alias("virtual_slot"))
    placed = first_map(slot_bytes(records), shards, slots)
    return with_shards(records, save_map(spark, placed, new_run_dir(spark, "slot-map"), 1))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of ``documents`` with near-equal bytes, and each document's place."""
    return sharded(read_corpus(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
