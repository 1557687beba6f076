"""Exact top-k inner-product search with M-trees.

Largest inner product becomes nearest neighbour by one more coordinate that
gives every vector the same length; queries have zero there. Vectors are dealt
to shards around pivot vectors, and each shard holds an M-tree: pages of
vectors and of subtrees, each with its distance to the parent's routing vector
and, for subtrees, a covering radius. The search takes the most promising page
first. Stored distances and the triangle inequality rule out entries before
their distance is computed, and the search of a shard ends when no page can
hold a better vector.

A query first searches the shard it lies in. Its k-th best score there rules
out shards whose covering radius cannot reach that far; only the others are
searched then. Shards around a popular pivot are split, and queries meet a shard
in blocks of bounded size, so no task holds more than its share.

Vectors are used as integers, ``floor(scale * x)`` of each component, so scores
are exact as long as they stay below 2**53.

Defined results: vectors that are null, or hold null or non-finite components,
and vectors without an id take no part; shorter vectors count as padded with
zeros; repeated ids are rows of their own; ties go to the smaller id.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.store import read_corpus, stored

SCALE = 256
TOP = 5
SHARD_VECTORS = 65_536
BLOCK_QUERIES = 16_384
PAGE = 1_024
FANOUT = 8
SLACK = 1e-9  # relative, on squared distances; keeps rounding from pruning a tie


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """The vector as integers, or null if it cannot take part."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, width))
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that brings them all to the squared length ``longest``."""
    rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
    return np.c_[vectors, rest]


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(axis=1))


class MTree:
    """A paged metric tree over the rows of ``points``.

    A node is ``(is_leaf, entries, to_parent, radii, children)``: rows of
    ``points`` (its vectors, or its subtrees' routing vectors), their distances
    to the routing vector of this node, and each subtree's radius and node.
    """

    def __init__(self, points: np.ndarray):
        self.points, self._rng = points, np.random.default_rng(5)
        self.top = 0
        self.root = self._build(np.arange(len(points)), self.top)

    def _build(self, rows: np.ndarray, routing: int):
        points = self.points
        if len(rows) > PAGE:
            chosen = self._rng.choice(rows, FANOUT, replace=False)
            near = np.argmin(np.stack([_distances(points[rows], points[c]) for c in chosen]), axis=0)
            parts = [(c, rows[near == i]) for i, c in enumerate(chosen) if (near == i).any()]
            if len(parts) == 1:  # equal vectors: any even split will do
                parts = [(part[0], part) for part in np.array_split(rows, -(-len(rows) // PAGE))]
            entries = np.array([c for c, _ in parts])
            radii = np.array([_distances(points[part], points[c]).max() for c, part in parts])
            return (False, entries, _distances(points[entries], points[routing]), radii,
                    [self._build(part, c) for c, part in parts])
        return True, rows, _distances(points[rows], points[routing]), None, None

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, own: int, reach: float) -> list[tuple]:
        """The best ``(score, -id, row)`` of the tree, within distance ``reach`` of the query.

        ``own`` is a row that does not count, or -1.
        """
        points, best = self.points, []  # best: a heap with the worst on top
        pending = [(0.0, 0, _distances(points[self.top:self.top + 1], query)[0], self.root)]
        pushed = 1
        length = (query ** 2).sum() + (points[0] ** 2).sum()

        while pending:
            bound, _, to_routing, (is_leaf, entries, to_parent, radii, children) = heapq.heappop(pending)
            if bound > reach:
                break
            apart = np.abs(to_routing - to_parent)
            if is_leaf:
                entries = entries[apart <= reach]
                scores = points[entries] @ query
                if len(best) == k:
                    near = scores >= best[0][0]
                elif len(scores) > k + 1:  # one row may be the query's own
                    near = scores >= np.partition(scores, -k - 1)[-k - 1]
                else:
                    near = slice(None)
                entries, scores = entries[near], scores[near]
                for score, row in zip(scores.tolist(), entries.tolist(), strict=True):
                    if row != own:
                        item = (score, -ids[row], row)
                        if len(best) < k:
                            heapq.heappush(best, item)
                        elif item > best[0]:
                            heapq.heapreplace(best, item)
                if len(best) == k:
                    reach = min(reach, np.sqrt(max(length - 2 * best[0][0], 0) + SLACK * length))
            else:
                open_ = np.flatnonzero(apart - radii <= reach)
                distances = _distances(points[entries[open_]], query)
                for i, distance, lower in zip(open_, distances, distances - radii[open_], strict=True):
                    if lower <= reach:
                        heapq.heappush(pending, (max(bound, lower), pushed, distance, children[i]))
                        pushed += 1
        return best


FOUND = "query long, query_id long, row long, vec_id long, score long"


def _search_all(data: pd.DataFrame, queries: pd.DataFrame, width: int, longest: float, k: int) -> pd.DataFrame:
    """The ``k`` best rows of ``data`` for each query; ``queries`` may have a ``reach``."""
    columns = [c.split()[0] for c in FOUND.split(", ")]
    if data.empty or queries.empty:
        return pd.DataFrame(columns=columns)
    data = data.reset_index(drop=True)
    tree = MTree(_lifted(_matrix(data["vector"], width), longest))
    ids, rows = data["vec_id"].to_numpy(), data["row"].to_numpy()
    place = {row: i for i, row in enumerate(rows.tolist())}
    reaches = queries["reach"] if "reach" in queries else np.full(len(queries), np.inf)
    vectors = np.c_[_matrix(queries["vector"], width), np.zeros(len(queries))]
    found = [(query, query_id, rows[at], ids[at], int(score))
             for query, query_id, vector, reach in zip(queries["row"], queries["vec_id"], vectors, reaches,
                                                       strict=True)
             for score, _, at in tree.search(vector, k, ids, place.get(query, -1), reach)]
    return pd.DataFrame(found, columns=columns)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows where ``is_query`` holds.
    """
    spark = vectors.sparkSession
    rows = stored(
        vectors.select("vec_id", is_query.alias("is_query"), quantised(F.col("embedding"), scale).alias("vector"))
        .where("vec_id is not null and vector is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    total, width, longest, n_queries = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squares), F.count_if("is_query")).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    # At most one pivot per shard is collected.
    n_pivots = max(-(-total // SHARD_VECTORS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    pivots = _matrix(rows.orderBy(F.xxhash64("row")).limit(n_pivots).select("vector").toPandas()["vector"], width)
    lifted_pivots = _lifted(pivots, longest)

    @F.pandas_udf("int")
    def nearest_pivot(part: pd.Series) -> pd.Series:
        points = _lifted(_matrix(part, width), longest)
        return pd.Series((points @ lifted_pivots.T).argmax(axis=1).astype(np.int32))

    placed = stored(rows.withColumn("pivot", nearest_pivot("vector")), "placed")
    parts = {r["pivot"]: -(-r["count"] // SHARD_VECTORS) for r in placed.groupBy("pivot").count().collect()}
    split = F.array(*[F.lit(parts.get(p, 1)) for p in range(len(pivots))])
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), F.get(split, F.col("pivot"))).cast("int"))

    def at_home(data: pd.DataFrame) -> pd.DataFrame:
        return _search_all(data, data[data["is_query"]], width, longest, k)

    home = stored(placed.groupBy("pivot", "part").applyInPandas(at_home, FOUND), "home-results")

    # How far each shard reaches from its pivot, and how far each query has to look.
    @F.pandas_udf("double")
    def from_pivot(part: pd.Series, pivot: pd.Series) -> pd.Series:
        return pd.Series(_distances(_lifted(_matrix(part, width), longest), lifted_pivots[pivot.to_numpy()]))

    shards = placed.groupBy("pivot", "part").agg(
        F.max(from_pivot("vector", "pivot")).alias("radius")).collect()  # one row per shard
    shard_pivot, shard_part = (np.array([s[c] for s in shards]) for c in ("pivot", "part"))
    radius = np.array([s["radius"] for s in shards])
    kth = home.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    queries = placed.where("is_query").join(kth, F.col("row") == F.col("query"), "left")

    @F.pandas_udf("reach double, shards array<struct<pivot: int, part: int>>")
    def worth_searching(part: pd.Series, best: pd.Series, pivot: pd.Series, own: pd.Series) -> pd.DataFrame:
        vectors = np.c_[_matrix(part, width), np.zeros(len(part))]
        length = (vectors ** 2).sum(axis=1) + longest
        reach = np.sqrt(np.maximum(length - 2 * best.astype(float).to_numpy(), 0) + SLACK * length)
        reach = np.where(np.isnan(reach), np.inf, reach)
        away = np.sqrt(np.maximum(length[:, None] - 2 * vectors @ lifted_pivots.T, 0))[:, shard_pivot]
        take = away - radius <= (reach * (1 + SLACK) + SLACK)[:, None]
        take &= (shard_pivot != pivot.to_numpy()[:, None]) | (shard_part != own.to_numpy()[:, None])
        return pd.DataFrame({"reach": reach, "shards": [
            [{"pivot": int(shard_pivot[s]), "part": int(shard_part[s])} for s in np.flatnonzero(t)] for t in take]})

    blocks = -(-n_queries // BLOCK_QUERIES)
    sent = (queries.withColumn("go", worth_searching("vector", "kth", "pivot", "part"))
            .select("row", "vec_id", "vector", "go.reach", F.explode("go.shards").alias("shard"),
                    F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"))
            .select("row", "vec_id", "vector", "reach", "shard.pivot", "shard.part", "block"))
    # Aliased, so that the two sides of the cogroup have columns of their own.
    data = placed.select(*[F.col(c).alias(c) for c in ("row", "vec_id", "vector", "pivot", "part")],
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    away = data.groupBy("pivot", "part", "block").cogroup(sent.groupBy("pivot", "part", "block")).applyInPandas(
        lambda d, q: _search_all(d, q, width, longest, k), FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return (home.unionByName(away).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best rows of ``embeddings`` for every row whose id is divisible by 50."""
    return top_inner_products(read_corpus(spark, sf_dir, "embeddings"),
                              F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))
