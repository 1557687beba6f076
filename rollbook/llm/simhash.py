"""Near-duplicate groups by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has one bit per bit of a 64-bit hash, set if it is set in most of
the document's word shingles. Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Finding the links is a join of all distinct fingerprints by Hamming distance. A
vantage-point tree splits them by their distance to chosen fingerprints. By the
triangle inequality two fingerprints within ``max_bits`` of each other differ
by at most that much in their distance to a vantage point, so a link can only
cross a split close to its boundary. Fingerprints that close to the boundary on
the inner side are copied to the outer side; then every link lies whole in some
leaf. The upper tree is fitted on a bounded sample and deals the leaves out to
tasks. Leaves that are still too large for one task are split again, each by a
sample of its own, level by level until all fit. Each task splits its leaf further in
the same way and compares the rest pair by pair. A poor sample makes leaves uneven
but loses no link.

Many fingerprints within a few bits of each other cannot be split that way. A
large leaf that no vantage point divides is linked by shared values halfway between two
fingerprints instead, so its work grows with its size and not with the square.

Defined results: texts without words (or null) have fingerprint zero and are
linked like any other; repeated rows are linked; a group's id is its smallest
document id, null only if no document of it has one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.components import component_roots
from rollbook.llm.memo import in_groups
from rollbook.llm.store import read_corpus, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SAMPLE = 20_000  # fingerprints the upper tree is fitted on
LEAF = 2_048     # fingerprints compared pair by pair
CROWD = 65_536   # fingerprints that one task may get
CROWD_SAMPLE = 1_000  # fingerprints that a further split of a leaf is fitted on
SEED = 42


def _fingerprints(texts: list[str], width: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    hashes, counts = [], []
    for text in texts:
        words = text.encode().lower().split()  # bytes: ASCII letters and white space only
        if len(words) <= width:
            shingles = [b" ".join(words)] if words else []
        else:
            joined, ends, at = b" ".join(words), [], -1
            for word in words:
                at += len(word) + 1
                ends.append(at)
            starts = [0, *[e + 1 for e in ends[:-width]]]
            shingles = [joined[s:e] for s, e in zip(starts, ends[width - 1:], strict=True)]
        counts.append(len(shingles))
        hashes += [xxh64_intdigest(s, SEED) for s in shingles]
    sizes = np.array(counts)
    result = np.zeros(len(texts), dtype="<u8")
    some = sizes > 0
    if some.any():
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        starts = np.r_[0, np.cumsum(sizes[some])[:-1]]
        most = 2 * np.add.reduceat(bits, starts, axis=0, dtype=np.int64) > sizes[some][:, None]
        result[some] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
    return result


def fingerprint_column(width: int = SHINGLE_WORDS):
    """A column function: the fingerprint of a text column, as a signed long."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        parts = [_fingerprints(group, width) for group in in_groups(texts)]
        return pd.Series(np.concatenate(parts).view("<i8") if parts else [], dtype="int64")

    return fingerprint


def _split(points: np.ndarray, max_bits: int, rng) -> tuple[int, int] | None:
    """A vantage point and radius that halve ``points`` with few close to the boundary."""
    best = None
    for point in rng.choice(points, 6):
        histogram = np.bincount(np.bitwise_count(points ^ point), minlength=65)
        inner = np.cumsum(histogram)
        near = inner - np.r_[np.zeros(max_bits, dtype=int), inner[:-max_bits]]
        largest = np.maximum(inner, len(points) - inner + near)
        radius = int(np.argmin(largest))
        if best is None or largest[radius] < best[0]:
            best = largest[radius], int(point), radius
    return best[1:] if best[0] < 0.9 * len(points) else None


def _sides(points: np.ndarray, vantage: int, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points inside the radius, and of those outside or close to it."""
    distance = np.bitwise_count(points ^ np.uint64(vantage)).astype(np.int64)
    return distance <= radius, distance > radius - max_bits


def fit_tree(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[int, int, int, int]]:
    """Nodes as (vantage, radius, inner node, outer node); a leaf has inner node -1."""
    rng, nodes = np.random.default_rng(SEED), []
    weight = total / max(len(sample), 1)

    def grow(points: np.ndarray) -> int:
        at = len(nodes)
        nodes.append((0, 0, -1, -1))
        split = _split(points, max_bits, rng) if len(points) * weight > 2 * LEAF and len(points) > 8 else None
        if split:
            inside, outside = _sides(points, *split, max_bits)
            nodes[at] = (*split, grow(points[inside]), grow(points[outside]))
        return at

    grow(sample)
    return nodes


def _leaves(nodes: list[tuple[int, int, int, int]], max_bits: int):
    vantage = np.array([n[0] for n in nodes], dtype=np.uint64)
    radius, inner, outer = (np.array([n[k] for n in nodes], dtype=np.int64) for k in (1, 2, 3))

    @F.pandas_udf("array<int>")
    def leaves(fingerprints: pd.Series) -> pd.Series:
        points = fingerprints.to_numpy().view(np.uint64)
        row, node, done = np.arange(len(points)), np.zeros(len(points), dtype=np.int64), []
        while len(row):
            at_leaf = inner[node] < 0
            done.append((row[at_leaf], node[at_leaf]))
            row, node = row[~at_leaf], node[~at_leaf]
            distance = np.bitwise_count(points[row] ^ vantage[node]).astype(np.int64)
            inside, outside = distance <= radius[node], distance > radius[node] - max_bits
            row, node = (np.r_[row[inside], row[outside]],
                         np.r_[inner[node[inside]], outer[node[outside]]])
        row, node = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(row, kind="stable")
        return pd.Series(np.split(node[order], np.searchsorted(row[order], np.arange(1, len(points)))))

    return leaves


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest member of each member's group, after linking ``a`` to ``b``.

    Only the pointers of smallest members are lowered: a group moves as a whole.
    """
    while True:
        one, other = group[a], group[b]
        apart = one != other
        if not apart.any():
            return group
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(group, np.maximum(one, other), np.minimum(one, other))
        while (group != group[group]).any():
            group = group[group]


def linked(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct point the smallest one linked to it, directly or by others here."""
    points = np.unique(points)
    group = np.arange(len(points))
    rng = np.random.default_rng(SEED)
    todo = [np.arange(len(points))]
    while todo:
        part = todo.pop()
        split = _split(points[part], max_bits, rng) if len(part) > LEAF else None
        if split:
            inside, outside = _sides(points[part], *split, max_bits)
            todo += [part[inside], part[outside]]
            continue
        for at in range(0, len(part), LEAF):
            rows = part[at:at + LEAF]
            for other in range(at, len(part), LEAF):
                columns = part[other:other + LEAF]
                near = np.bitwise_count(points[rows][:, None] ^ points[columns]) <= max_bits
                a, b = np.nonzero(near)
                group = _joined(group, rows[a], columns[b])
    return np.stack([points, points[group]])


def halfway_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` as in ``fingerprint_links``, found without comparing pairs.

    Two fingerprints within ``max_bits`` share a value that is at most half of
    it, rounded down, from one and half of it, rounded up, from the other. All
    that meet at a value are linked to one on the nearer side. How many can meet
    depends on ``max_bits`` alone.
    """
    flips = [sum(1 << bit for bit in bits)
             for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), n)]
    flips = np.array(flips, dtype=np.uint64).view(np.int64).tolist()
    halfway = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    nearer = F.when(F.bit_count("flip") <= max_bits // 2, F.col("fingerprint"))
    return (fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
            .select(F.col("fingerprint").alias("a"), F.min(nearer).over(halfway).alias("b")).where("a <> b"))


def spread(leaves: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame | None]:
    """``fingerprint`` and ``leaf`` in leaves that each fit one task, and in those that can't be split."""
    def split(leaf: pd.DataFrame) -> pd.DataFrame:
        found = _split(leaf["fingerprint"].to_numpy().view(np.uint64), max_bits, np.random.default_rng(SEED))
        vantage, radius = found or (0, None)
        return pd.DataFrame({"leaf": leaf["leaf"][:1], "vantage": np.array([vantage], np.uint64).view(np.int64),
                             "radius": pd.array([radius], "Int32")})

    fitting, dense = None, None
    by_hash = Window.partitionBy("leaf").orderBy(F.xxhash64("fingerprint"))
    while True:
        crowds = stored(leaves.groupBy("leaf").count().where(F.col("count") > CROWD).select("leaf"), "crowded-leaves")
        fits = leaves.join(crowds, "leaf", "left_anti").select("fingerprint", "leaf")
        fitting = fits if fitting is None else fitting.union(fits)
        if crowds.isEmpty():
            return fitting, dense
        crowded = leaves.join(crowds, "leaf", "left_semi")
        sample = crowded.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= CROWD_SAMPLE)
        splits = stored(sample.select("fingerprint", "leaf").groupBy("leaf").applyInPandas(
            split, "leaf long, vantage long, radius int"), "leaf-splits")
        cut = crowded.join(splits, "leaf")
        whole = cut.where("radius is null").select("fingerprint", "leaf")
        dense = whole if dense is None else dense.union(whole)
        distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
        sides = F.array_compact(F.array(F.when(distance <= F.col("radius"), F.xxhash64("leaf", F.lit("inner"))),
                                        F.when(distance > F.col("radius") - max_bits, F.xxhash64("leaf", F.lit("outer")))))
        leaves = stored(cut.where("radius is not null").select("fingerprint", F.explode(sides).alias("leaf")), "leaves")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``max_bits``."""
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()
    nodes = fit_tree(sample["fingerprint"].to_numpy().astype(np.int64).view(np.uint64),
                     fingerprints.count(), max_bits)

    def links(leaf: pd.DataFrame) -> pd.DataFrame:
        found = linked(leaf["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame(found[:, found[0] != found[1]].view(np.int64).T, columns=["a", "b"])

    leaves = stored(fingerprints.select("fingerprint", F.explode(
        _leaves(nodes, max_bits)("fingerprint").cast("array<long>")).alias("leaf")), "leaves")
    fitting, dense = spread(leaves, max_bits)
    found = fitting.groupBy("leaf").applyInPandas(links, "a long, b long")
    return found if dense is None else found.union(halfway_links(dense, max_bits))


def near_duplicate_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint`` and ``first``, the first row of its group, for each distinct fingerprint.

    ``rows`` has ``fingerprint``, ``doc_id`` and a unique ``row``. ``first`` is a
    struct with ``doc_id`` and ``row``: the smallest id, then the smallest row.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    distinct = stored(rows.groupBy("fingerprint").agg(first), "fingerprints")
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), max_bits))
    placed = (distinct.join(roots, F.col("fingerprint") == F.col("a"), "left")
              .select("fingerprint", F.coalesce("b", "fingerprint").alias("root"), "first"))
    groups = placed.groupBy("root").agg(F.min("first").alias("first"))
    return stored(placed.drop("first").join(groups, "root").select("fingerprint", "first"), "groups")


def fingerprinted(docs: DataFrame, *keep: str, width: int = SHINGLE_WORDS) -> DataFrame:
    return stored(docs.select(*keep, F.monotonically_increasing_id().alias("row"),
                              fingerprint_column(width)(F.coalesce("text", F.lit(""))).alias("fingerprint")),
                  "fingerprinted")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every document."""
    rows = fingerprinted(docs, "doc_id", width=width)
    return rows.join(near_duplicate_groups(rows, max_bits), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every group, with the columns it came with."""
    numbered = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    rows = fingerprinted(numbered, "doc_id", "doc", width=width)
    kept = near_duplicate_groups(rows.drop("doc"), max_bits).select(F.col("first.row").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``documents`` whose fingerprints of three-word shingles differ in at most two bits."""
    return near_duplicates(read_corpus(spark, sf_dir, "documents"))
