"""Merkle manifest of a dataset: one root, and a proof for every row.

The leaves of a tree, in order, are hashed in runs of ``FANOUT``; their digests
again, until one remains. A row's proof lists, level by level, the digests before
and after its own node in its run, so anyone who holds the root can check the row
without the rest of the dataset.

The leaves are dealt into aligned partitions of ``FANOUT ** LEVELS``, which each
hash their own subtree. Then the partitions exchange roots like the wires of a
butterfly: in round r a partition gets the nodes of its run from one partner under
each of them, and hashes the parent itself. Every partition so learns all digests
of its upper proof on the way up, and no pass back down is needed. The last
node of a level may stand over fewer partitions; those then serve several partners.

The roots of the trees are the leaves of one more tree, in the trees' order.

Defined results: leaves with equal keys are ordered by digest, so repeated rows
are leaves of their own; null fields are leaves' data like any other; an empty
dataset gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.places import placed
from rollbook.llm.store import stored

FANOUT = 8
LEVELS = 4  # hashed within a partition, which so holds 4,096 leaves at most
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Column) -> Column:
    """SHA-256, in lowercase hex, of an array's texts joined without a separator."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf(*fields: Column | str) -> Column:
    """Digest of a row's fields, each written with its length so that none can pass for another."""
    def written(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(F.array(*map(written, fields)))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: digest(F.slice(nodes, i * FANOUT + 1, FANOUT)))


def _step(run: Column, place: Column) -> Column:
    """One level of a proof: the digests before and after the node at ``place`` of its run."""
    return F.struct(F.array_join(F.slice(run, F.lit(1), place), "").alias("before"),
                    F.array_join(F.slice(run, place + 2, FANOUT), "").alias("after"))


def _floor(number: Column, unit: int) -> Column:
    return F.floor(number / unit).cast("long")


def _exchanged(partitions: DataFrame, unit: int) -> DataFrame:
    """One round: ``node`` covered ``unit`` partitions of its tree, and now covers ``FANOUT`` times as many.

    Each partition sends its node to one partner under every node of its run,
    itself included. In a tree that has one node left, it sends only to itself.
    """
    number, count = F.col("number"), F.col("partitions")
    mine, offset = _floor(number, unit), number % unit
    under = lambda node: F.least(F.lit(unit), count - node * unit)
    first = mine - mine % FANOUT
    run = F.sequence(first, F.least(first + FANOUT - 1, _floor(count - 1, unit)))
    partners = F.flatten(F.transform(run, lambda node: F.when(offset < under(node), F.transform(
        F.sequence(offset, under(node) - 1, under(mine)), lambda at: node * unit + at)).otherwise(F.array())))
    sent = partitions.select("tree", "number", "partitions", "node", "proof", mine.alias("place"),
                             F.explode(partners).alias("partner"))
    own = F.col("number") == F.col("partner")
    received = sent.groupBy("tree", "partner").agg(
        F.first("partitions").alias("partitions"),
        F.sort_array(F.collect_list(F.struct("place", "node")))["node"].alias("run"),
        F.first(F.when(own, F.col("proof")), ignorenulls=True).alias("proof"))
    place = (_floor(F.col("partner"), unit) % FANOUT).cast("int")
    alone = F.col("partitions") <= unit
    return received.select(
        "tree", F.col("partner").alias("number"), "partitions",
        F.when(alone, F.col("run")[0]).otherwise(digest(F.col("run"))).alias("node"),
        F.when(alone, F.col("proof")).otherwise(
            F.concat("proof", F.array(_step(F.col("run"), place)))).alias("proof"))


def with_proofs(leaves: DataFrame, order: list[Column], label: str) -> DataFrame:
    """``leaves`` with ``root``, their tree's, and ``proof``, an array of ``before`` and ``after``.

    ``leaves`` has ``tree``, ``digest`` and ``row`` with whatever else is to be kept.
    """
    rows = placed(leaves, "tree", [*order, F.col("digest")], f"{label}-leaves")
    size = FANOUT ** LEVELS
    held = rows.groupBy("tree", _floor(F.col("place"), size).alias("number")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("leaves"))
    counts = rows.groupBy(F.col("tree").alias("_tree")).agg(
        (_floor(F.max("place"), size) + 1).alias("partitions"))
    held = (held.join(counts, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
            .withColumn("level0", F.col("leaves.digest")))
    for level in range(1, LEVELS + 1):
        below = F.col(f"level{level - 1}")
        held = held.withColumn(f"level{level}", F.when(
            (F.col("partitions") > 1) | (F.size(below) > 1), _parents(below)))
    levels = [f"level{level}" for level in range(LEVELS + 1)]
    held = stored(held, f"{label}-partitions")

    proof = F.array().cast("array<struct<before: string, after: string>>")
    tops = held.select("tree", "number", "partitions", F.coalesce(*reversed(levels))[0].alias("node"),
                       proof.alias("proof"))
    unit, most = 1, held.agg(F.max("partitions")).first()[0] or 1
    while unit < most:
        tops, unit = _exchanged(tops, unit), unit * FANOUT
    tops = tops.select(F.col("tree").alias("_tree"), F.col("number").alias("_number"),
                       F.col("node").alias("root"), "proof")

    def local(place: Column) -> Column:
        steps = []
        for level in range(LEVELS):
            at = _floor(place, FANOUT ** level).cast("int")
            run = F.slice(F.col(levels[level]), at - at % FANOUT + 1, FANOUT)
            steps.append(F.when(F.col(levels[level + 1]).isNotNull(), _step(run, at % FANOUT)))
        return F.array_compact(F.array(*steps))

    proved = F.transform("leaves", lambda leaf, i: F.struct(
        leaf["digest"].alias("digest"), F.concat(local(i), "proof").alias("proof"), leaf["row"].alias("row")))
    return (held.join(tops, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("number") == F.col("_number")))
            .select("tree", "root", F.explode(proved).alias("leaf")).select("tree", "root", "leaf.*"))


def manifest(docs: DataFrame, *keep: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and the ``keep`` columns of every document.

    There is one tree per ``lang``, its leaves by ``doc_id``; ``subroot`` is its root,
    and ``root`` that of the dataset.
    """
    leaves = docs.select(F.col("lang").alias("tree"), leaf(*LEAF_FIELDS).alias("digest"),
                         F.struct("doc_id", *keep).alias("row"))
    proved = with_proofs(leaves, [F.col("row.doc_id")], "manifest")
    subroots = (proved.groupBy("tree").agg(F.first("root").alias("digest"))
                .select(F.lit(0).alias("tree"), "digest", F.struct(F.col("tree").alias("lang")).alias("row")))
    upper = stored(with_proofs(subroots, [F.col("row.lang")], "manifest-roots")
                   .select("row.lang", F.col("root").alias("_root"), F.col("proof").alias("_proof")), "manifest-upper")
    return (proved.join(upper, F.col("tree").eqNullSafe(F.col("lang")))
            .select("row.doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                    F.col("_root").alias("root"), F.concat("proof", "_proof").alias("proof"),
                    *[F.col("row")[name].alias(name) for name in leaves.schema["row"].dataType.names[1:]]))


def proof_digest(proof: Column) -> Column:
    """Digest of a proof's digests, in order."""
    return digest(F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def folded(leaf_digest: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf_digest, lambda node, step: digest(F.array(step["before"], node, step["after"])))
