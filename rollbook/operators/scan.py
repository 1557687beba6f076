"""Ordered scans of a two-state machine, distributed by blocks.

Some line formats carry state from one line to the next: a CSV line either
starts a new record or continues a quoted field opened on an earlier line.
Given, for every line, its exit state when entered closed and when entered
open, the entry state of each line is a prefix composition of those
functions. Over two states every such function is a constant, the identity
or a swap, so a composition is "the last constant, then the parity of the
swaps after it": a running ``last`` and a running ``sum``, both window
aggregates.

A group (one file) may be very large, so it is never sorted in one task.
Lines are cut into blocks of consecutive positions; each block is scanned on
its own under both possible entry states, the small table of per-block
functions is scanned per group, and each line then picks the trajectory of
its block's real entry state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 18


def _odd(n: Column) -> Column:
    return (n % 2) == 1


def compose_entries(df: DataFrame, partition_cols: list[str], order_col: str,
                    exit_closed: str, exit_open: str, prefix: str) -> DataFrame:
    """Entry state of each row under both initial states of its partition.

    ``exit_closed``/``exit_open`` name boolean columns: the row's exit state
    (True = open) when entered closed or open. Adds ``{prefix}c`` and
    ``{prefix}o``: the row's entry state when the partition starts closed or
    open.
    """
    fc, fo = F.col(exit_closed), F.col(exit_open)
    before = (Window.partitionBy(*partition_cols).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    swaps = f"{prefix}swaps"
    last_const = f"{prefix}const"
    staged = df.withColumn(
        swaps, F.coalesce(F.sum((fc & ~fo).cast("long")).over(before), F.lit(0)))
    staged = staged.withColumn(last_const, F.last(
        F.when(fc == fo, F.struct(fc.alias("v"), F.col(swaps).alias("s"))),
        ignorenulls=True).over(before))
    lc, n = F.col(last_const), F.col(swaps)

    def entry(initial: bool) -> Column:
        return (F.when(lc.isNotNull(), lc["v"] != _odd(n - lc["s"]))
                .otherwise(F.lit(initial) != _odd(n)))

    return (staged.withColumn(f"{prefix}c", entry(False))
            .withColumn(f"{prefix}o", entry(True))
            .drop(swaps, last_const))


def scan_records(lines: DataFrame, group_col: str, pos_col: str,
                 exit_closed: Column, exit_open: Column, skip: Column,
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Entry/exit state and record start of every line of every group.

    ``lines`` has exactly one row per (group, position); positions are dense
    from 1 within a group. A record starts at a line entered closed that ``skip``
    does not drop; lines entered open continue the latest record start.
    Adds ``entry_open``, ``exit_open``, ``rec_start`` and, per group,
    ``end_open`` (the group's last line ends open) and ``last_start`` (the
    group's last record start).
    """
    w_line = Window.partitionBy(group_col, "_block").orderBy(pos_col)
    upto = w_line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The per-line states are computed before the shuffle: the lines feed both
    # the block table and the final join, which reuse this one exchange, so
    # the (possibly costly) state expressions run once per line.
    staged = (lines
              .withColumn("_block", F.floor((F.col(pos_col) - 1) / block_size))
              .withColumn("_fc", exit_closed)
              .withColumn("_fo", exit_open)
              .withColumn("_skip", skip)
              .repartition(group_col, "_block"))
    staged = compose_entries(staged, [group_col, "_block"], pos_col, "_fc", "_fo", "_e")
    for h in ("c", "o"):
        entry = F.col(f"_e{h}")
        staged = (staged
                  .withColumn(f"_x{h}", F.when(entry, F.col("_fo")).otherwise(F.col("_fc")))
                  .withColumn(f"_rs{h}", F.max(F.when(~entry & ~F.col("_skip"), F.col(pos_col)))
                              .over(upto)))
    blocks = (staged.groupBy(group_col, "_block")
              .agg(F.max_by(F.struct("_xc", "_xo"), F.col(pos_col)).alias("_last"),
                   F.max("_rsc").alias("_bsc"), F.max("_rso").alias("_bso"))
              .select(group_col, "_block", F.col("_last._xc").alias("_bfc"),
                      F.col("_last._xo").alias("_bfo"), "_bsc", "_bso"))
    blocks = compose_entries(blocks, [group_col], "_block", "_bfc", "_bfo", "_g")
    w_block = Window.partitionBy(group_col).orderBy("_block")
    whole = w_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (blocks
              .withColumn("_bentry", F.col("_gc"))
              .withColumn("_bstart", F.when(F.col("_bentry"), F.col("_bso")).otherwise(F.col("_bsc")))
              .withColumn("_bexit", F.when(F.col("_bentry"), F.col("_bfo")).otherwise(F.col("_bfc")))
              .withColumn("_carry", F.max("_bstart").over(
                  w_block.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("end_open", F.last("_bexit").over(whole))
              .withColumn("last_start", F.max("_bstart").over(whole))
              .select(group_col, "_block", "_bentry", "_carry", "end_open", "last_start"))
    joined = staged.join(blocks, [group_col, "_block"])
    entry_open = F.when(F.col("_bentry"), F.col("_eo")).otherwise(F.col("_ec"))
    local_start = F.when(F.col("_bentry"), F.col("_rso")).otherwise(F.col("_rsc"))
    return (joined
            .withColumn("entry_open", entry_open)
            .withColumn("exit_open", F.when(F.col("entry_open"), F.col("_fo")).otherwise(F.col("_fc")))
            .withColumn("rec_start", F.coalesce(local_start, F.col("_carry")))
            .drop("_block", "_fc", "_fo", "_ec", "_eo", "_xc", "_xo", "_rsc", "_rso",
                  "_bentry", "_carry"))
