"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of user
and assistant turns. Turns may be kept, given the user's or assistant's role, deleted
or inserted empty, each at a cost; blank and repeated turns must go, and a truncated
turn that stays costs extra. Among the cheapest repairs the one whose edits read
first in the alphabet (Delete, Insert, Keep, Rerole) is taken.

Every turn is one symbol of its role and fault. What a run of symbols can cost is a
min-plus matrix: for each pair of states before and after it, the cheapest cost and
the edits, kept as a rope. Conversations share most of their runs, so the distinct
symbol sequences are compressed with Re-Pair (frequent pairs become rules, again and
again) and each rule's matrix is computed once, from the two of its pair.

A conversation may have any number of turns. It is cut into blocks, which are
diagnosed and rewritten in parallel; a task that joins a conversation's blocks
streams over them and never holds their texts together.

Defined results: turns are ordered by number (null first), then role and text; a null
role or text counts as empty; repeated rows are repeated turns; rows without a
conversation id form one conversation; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.memo import in_groups
from rollbook.llm.places import placed
from rollbook.llm.store import stored

BLOCK = 1000  # turns
SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# States of a conversation read so far: empty, after a system, a user and an assistant turn.
STATES = range(4)
MOVES = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
SOUND = (0, 3)
LEGAL = ("su", "ua", "au")
COUNTS = {"blank": "b", "duplicate": "d", "truncated": "SUAO"}


class Rope:
    """A text as the two it is joined from; written out only when it is needed."""

    __slots__ = ("left", "right", "written")

    def __init__(self, left: Rope | None = None, right: Rope | None = None, written: str | None = None):
        self.left, self.right, self.written = left, right, written

    @property
    def text(self) -> str:
        if self.written is None:
            parts, todo = [], [self]
            while todo:
                rope = todo.pop()
                if rope.written is None:
                    todo += (rope.right, rope.left)
                else:
                    parts.append(rope.written)
            self.written = "".join(parts)
            self.left = self.right = None
        return self.written


# For each state before, the cheapest cost and edits for each state after.
Matrix = list[dict[int, tuple[int, Rope]]]


def _offer(row: dict[int, tuple[int, Rope]], after: int, cost: int, edits: Rope) -> None:
    """Take an edit sequence if it is cheaper, or as cheap and earlier in the alphabet.

    Equally cheap edits of the same turns never begin one another, so this choice
    still holds when more edits follow.
    """
    known = row.get(after)
    if known is None or cost < known[0] or (cost == known[0] and edits.text < known[1].text):
        row[after] = cost, edits


def product(first: Matrix, second: Matrix) -> Matrix:
    out: Matrix = []
    for row in first:
        out.append(best := {})
        for middle, (cost, edits) in row.items():
            for after, (more, rest) in second[middle].items():
                _offer(best, after, cost + more, Rope(edits, rest))
    return out


def _inserts() -> Matrix:
    """Any number of inserted turns, none included."""
    one: Matrix = [{state: (0, Rope(written=""))} for state in STATES]
    for role in "ua":
        for before, after in MOVES[role].items():
            _offer(one[before], after, INSERT, Rope(written="I"))
    return product(product(one, one), one)


INSERTS = _inserts()


def _symbol(symbol: str) -> Matrix:
    """One turn, after any inserted ones. Upper case marks a truncated turn."""
    matrix: Matrix = [{state: (DELETE, Rope(written="D"))} for state in STATES]
    extra = TRUNCATED if symbol.isupper() else 0
    if symbol not in "bd":
        for role in "ua":
            for before, after in MOVES[role].items():
                _offer(matrix[before], after, REROLE + extra, Rope(written="R"))
        for before, after in MOVES.get(symbol.lower(), {}).items():
            _offer(matrix[before], after, KEEP + extra, Rope(written="K"))
    return product(INSERTS, matrix)


SYMBOLS = {symbol: _symbol(symbol) for symbol in "bdsuaoSUAO"}


def frequent_pairs(texts: list[str]) -> tuple[list[str], dict[str, str]]:
    """The texts with repeated pairs of symbols replaced, and the rules: new symbol -> its pair."""
    whole, rules = "\n".join(texts), {}
    unused = map(chr, chain(range(0x100, 0xD800), range(0xE000, 0x110000)))
    before = -1
    while before < len(rules):
        before = len(rules)
        codes = np.frombuffer(whole.encode("utf-32-le"), "<u4").astype(np.uint64)
        inside = (codes[:-1] != ord("\n")) & (codes[1:] != ord("\n"))
        pairs, times = np.unique((codes[:-1] << np.uint64(32) | codes[1:])[inside], return_counts=True)
        for pair in pairs[np.argsort(-times, kind="stable")[:(times > 1).sum()]].tolist():
            both = chr(pair >> 32) + chr(pair & 0xFFFFFFFF)
            if whole.count(both) > 1:  # earlier rules may have used it up
                symbol = next(unused)
                rules[symbol], whole = both, whole.replace(both, symbol)
    return whole.split("\n"), rules


def matrices(texts: Iterable[str]) -> dict[str, Matrix]:
    """The matrix of every distinct text of symbols."""
    found = {}
    for group in in_groups(dict.fromkeys(texts), 200_000):
        short, rules = frequent_pairs(group)
        known = dict(SYMBOLS)
        for symbol, pair in rules.items():  # a rule is made after those it uses
            known[symbol] = product(known[pair[0]], known[pair[1]])
        for text, symbols in zip(group, short, strict=True):
            matrix = known[symbols[0]]
            for symbol in symbols[1:]:
                matrix = product(matrix, known[symbol])
            found[text] = matrix
    return found


def cheapest(matrix: Matrix) -> tuple[int, str]:
    """Cost and edits of the best way from nothing to a sound conversation."""
    ends = product(matrix, INSERTS)[0]
    return min((cost, edits.text) for state, (cost, edits) in ends.items() if state in SOUND)


def _edited(edits: str, sizes: list[int]) -> Iterator[list[dict]]:
    """For each block, its new turns: the ``row`` they come from and the ``role`` they get, either or none."""
    left = len(edits) - edits.count("D")
    at = 0
    for block, size in enumerate(sizes):
        turns, row = [], 0
        while at < len(edits) and (row < size or block == len(sizes) - 1):
            edit = edits[at]
            at += 1
            if edit != "D":
                role = None if edit == "K" else "user" if left % 2 == 0 else "assistant"
                turns.append({"row": None if edit == "I" else row, "role": role})
                left -= 1
            row += edit != "I"
        yield turns


PLAN = ("number long, edits array<struct<row: int, role: string>>, cost long, audit string, "
        "blank long, duplicate long, truncated long, illegal long")


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every block; the first block of a conversation also carries what holds for all of it."""
    def finished(conversation, sizes, matrix, counts):
        cost, audit = cheapest(matrix)
        whole = {"cost": cost, "audit": audit, **counts}
        for number, turns in enumerate(_edited(audit, sizes)):
            yield {"conv_id": conversation, "number": number, "edits": turns, **whole}
            whole = {}

    def rows(first):
        current = None
        for batch in chain([first], batches):
            blocks = batch.to_pylist()
            known = matrices(block["symbols"] for block in blocks)
            for block in blocks:
                symbols, roles = block["symbols"], block["roles"]
                if block["number"] == 0:
                    if current:
                        yield from finished(*current)
                    current, last = (block["conv_id"], [], None, dict.fromkeys([*COUNTS, "illegal"], 0)), ""
                conversation, sizes, matrix, counts = current
                sizes.append(len(symbols))
                for name, marks in COUNTS.items():
                    counts[name] += sum(map(symbols.count, marks))
                roles = last + roles
                counts["illegal"] += sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
                last = roles[-1]
                matrix = known[symbols] if matrix is None else product(matrix, known[symbols])
                current = conversation, sizes, matrix, counts
        if current:
            yield from finished(*current)

    first = next(batches, None)
    if first is not None:
        long = pa.int64()
        yield from _batches(rows(first), pa.schema([
            ("conv_id", first.schema.field("conv_id").type), ("number", long),
            ("edits", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))), ("cost", long),
            ("audit", pa.string()), ("blank", long), ("duplicate", long), ("truncated", long), ("illegal", long)]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's blocks, joined by line breaks."""
    def rows(first):
        current = None
        for batch in chain([first], batches):
            for block in batch.to_pylist():
                if block["number"] == 0:
                    if current:
                        yield {"conv_id": current[0], "repaired_sha256": current[1].hexdigest()}
                    current, started = (block["conv_id"], hashlib.sha256()), False
                if block["lines"] is not None:
                    current[1].update(("\n" * started + block["lines"]).encode())
                    started = True
        if current:
            yield {"conv_id": current[0], "repaired_sha256": current[1].hexdigest()}

    first = next(batches, None)
    if first is not None:
        yield from _batches(rows(first), pa.schema([
            ("conv_id", first.schema.field("conv_id").type), ("repaired_sha256", pa.string())]))


def _joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on ``keys``, in which nulls are equal."""
    right = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(right, same, "left").drop(*[f"_{key}" for key in keys])


def _in_order(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "number")


def repaired(turns: DataFrame) -> DataFrame:
    """The repaired conversations in blocks: ``conv_id``, ``number`` and ``turns`` of ``role`` and ``text``.

    The first block of each also has ``cost``, ``audit`` (the edits' initials) and the
    numbers of ``blank``, ``duplicate`` and ``truncated`` turns, of ``illegal`` role
    changes and of turn numbers missing in between (``gaps``), all before the repair.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    rows = placed(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")),
                  "conv_id", [F.col("turn"), F.left("role", F.lit(50)), F.left("text", F.lit(50)), F.sha2("text", 256)],
                  "conversation-turns")
    number = F.floor(F.col("place") / BLOCK).cast("long").alias("number")
    trimmed = F.rtrim("text", F.lit(SPACES))
    # Of turns that say the same, the first is no duplicate.
    fresh = (rows.where(trimmed != "").groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
             .groupBy("conv_id", number).agg(F.collect_set("place").alias("fresh")))
    initial = F.left("role", F.lit(1))
    blocks = rows.groupBy("conv_id", number).agg(F.sort_array(F.collect_list(F.struct(
        "place", "role", "text", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut")))).alias("rows"))
    symbol = lambda fresh: lambda row: (
        F.when(row["blank"], "b").when(~F.array_contains(fresh, row["place"]), "d")
        .when(row["cut"], F.upper(row["initial"])).otherwise(row["initial"]))
    blocks = stored(
        _joined(blocks, fresh, "conv_id", "number").select(
            "conv_id", "number", "rows", F.array_join("rows.initial", "").alias("roles"),
            F.array_join(F.transform("rows", symbol(F.coalesce("fresh", F.array().cast("array<long>")))), "")
            .alias("symbols")), "conversation-blocks")

    plans = stored(_in_order(blocks.select("conv_id", "number", "roles", "symbols"))
                   .mapInArrow(_planned, f"conv_id {id_type}, {PLAN}"), "conversation-edits")
    spans = rows.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.lit(0).cast("long").alias("number"))
    old = lambda edit: F.get("rows", edit["row"])
    return (_joined(_joined(blocks, plans, "conv_id", "number"), spans, "conv_id", "number")
            .select("conv_id", "number", F.transform("edits", lambda edit: F.struct(
                F.coalesce(edit["role"], old(edit)["role"]).alias("role"),
                F.coalesce(old(edit)["text"], F.lit("")).alias("text"))).alias("turns"),
                "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


def repair_report(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``conv_id`` of ``conversations``: what was wrong, the edits, and a digest of the result.

    ``blocks`` is the result of ``repaired``. A conversation without turns has
    nothing wrong and an empty result.
    """
    id_type = blocks.schema["conv_id"].dataType.simpleString()
    blocks = stored(blocks, "conversation-repaired")
    lines = F.when(F.size("turns") > 0, F.array_join(F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n"))
    digests = _in_order(blocks.select("conv_id", "number", lines.alias("lines"))).mapInArrow(
        _digests, f"conv_id {id_type}, repaired_sha256 string")
    whole = blocks.where("number = 0")
    every = conversations.select("conv_id").distinct()
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return (_joined(_joined(every, whole, "conv_id"), digests, "conv_id")
            .select("conv_id", *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
