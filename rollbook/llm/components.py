"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.store import stored


def _star(pairs: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``pairs`` has ``a`` and ``b``. Minima are combined before the shuffle, so a
    node with very many neighbours costs one row per task, not its whole list.
    """
    if only_smaller:
        around = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        around = pairs.union(pairs.select("b", "a"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = around.join(least, "a")
    moved = near.where("b > a" if not only_smaller else "b <> least").select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    if only_smaller:
        moved = moved.union(least.select("a", "least"))
    return moved.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``a`` and ``b``: every linked node that is not the smallest of its component, and that node.

    ``links`` holds undirected links as columns ``a`` and ``b`` (long). Large-
    and small-star steps alternate until nothing changes; the number of rounds
    grows with the logarithm of the graph, not with the length of its chains.
    """
    pairs, state = stored(links.where("a <> b").distinct(), "links"), None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return pairs
        state = found
        pairs = stored(_star(_star(pairs, False), True), "links")
