"""Packing documents into fixed-length sequences along a space-filling curve.

Documents that share a sequence should be alike. Each document's token counts
are hashed into a vector and projected to a few dimensions, the point's place
on a Hilbert curve is the document's key, and documents are range-sorted by
that key. Neighbours on the curve are close in the projected space, so filling
sequences in that order puts similar documents together. The documents follow
each other without gaps and are cut wherever a sequence is full, so only the
last sequence needs padding.

The order is computed on narrow rows (key and length). A document's start in
the whole stream is its start in its range partition plus the lengths of the
partitions before, so nothing is sorted or summed in one task.

Defined results: a null or empty text is a document with only its end token;
repeated or null ids are packed row by row; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.memo import BARE_UNITS, UnitMemo, in_groups
from rollbook.llm.store import read_corpus, stored
from rollbook.llm.word_bpe import WordBpe

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
DIMENSIONS = 4
UNUSUAL = re.compile("[\x1c-\x1f\u0250-\U0010ffff]")
BITS = 8  # of each dimension; the key has DIMENSIONS * BITS


@lru_cache(maxsize=2)
def _memo(path: str) -> UnitMemo:
    return UnitMemo(WordBpe(path).encode)


def _words(text: str) -> list[str]:
    """The text's units. Lower case is all the tokenizer sees, and fewer units are new in it.

    Not every text may be lowered first: combining characters compose differently then, and
    special strings are told by their case. A few control characters split texts in Python only.
    """
    unusual = "<|" in text or UNUSUAL.search(text)
    return BARE_UNITS.findall(text) if unusual else text.lower().split()


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """A fixed random direction for each of 65,536 hashed token ids."""
    return np.random.default_rng(7).choice(
        np.array([-1, 1], dtype=np.float32), size=(65_536, DIMENSIONS))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each integer point (rows, ``bits`` bits a coordinate) on the Hilbert curve.

    Follows Skilling's transform of coordinates into the transposed index.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_keys(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents whose (non-empty) id lists lie end to end in ``ids``."""
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    directions, hashed = _directions(), ids & 0xFFFF
    sums = np.stack([np.add.reduceat(directions[:, d][hashed], starts) for d in range(DIMENSIONS)], axis=1)
    place = np.tanh(2 * sums / lengths[:, None])  # of the mean direction, spread over -1 to 1
    return hilbert_keys(((place + 1) / 2 * ((1 << BITS) - 1)).round().astype(np.int64), BITS)


def _tokenized(path: str):
    @F.pandas_udf("curve long, doc_tokens long, ids binary")
    def tokenize(texts: pd.Series) -> pd.DataFrame:
        end = np.array([END_ID], dtype="<u4").tobytes()
        keys, lengths, ids = [], [], []
        for group in in_groups(texts):
            encoded = [b"".join(v) + end for v in _memo(path).values(
                [_words(t) for t in group])]
            sizes = np.array([len(e) // 4 for e in encoded], dtype=np.int64)
            keys.append(curve_keys(np.frombuffer(b"".join(encoded), dtype="<u4"), sizes))
            lengths.append(sizes)
            ids += encoded
        if not ids:
            return pd.DataFrame({"curve": [], "doc_tokens": [], "ids": []})
        return pd.DataFrame({"curve": np.concatenate(keys), "doc_tokens": np.concatenate(lengths), "ids": ids})

    return tokenize


def _stream_starts(lengths: DataFrame) -> DataFrame:
    """``row`` and ``position``, where each document starts in the sorted stream."""
    spark = lengths.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Stored, so that the ranges are drawn once and every later step sees the same.
    ranged = stored(lengths.repartitionByRange(parts, "curve", "row")
                    .withColumn("part", F.spark_partition_id()), "curve-order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
               .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    in_part = Window.partitionBy("part").orderBy("curve", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.withColumn("inside", F.coalesce(F.sum("doc_tokens").over(in_part), F.lit(0)))
            .join(F.broadcast(offsets), "part")  # one row per partition
            .select("row", (F.col("offset") + F.col("inside")).alias("position")))


def _cut(length: int, with_ids: bool):
    """The pieces of a document that starts at ``position`` of the stream."""
    @F.pandas_udf("array<struct<start: long, length: long, ids_crc32: long, "
                  f"sequence_id: long, offset: long{', ids: binary' if with_ids else ''}>>")
    def cut(ids: pd.Series, position: pd.Series) -> pd.Series:
        def pieces(data: bytes, at: int) -> list[dict]:
            found, start, total = [], 0, len(data) // 4
            while start < total:
                offset = (at + start) % length
                size = min(length - offset, total - start)
                held = memoryview(data)[4 * start:4 * (start + size)]
                piece = {"start": start, "length": size, "ids_crc32": crc32(held),
                         "sequence_id": (at + start) // length, "offset": offset}
                found.append(piece | {"ids": bytes(held)} if with_ids else piece)
                start += size
            return found

        return pd.Series([pieces(i, p) for i, p in zip(ids, position, strict=True)])

    return cut


def packed(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS,
           with_ids: bool = False) -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    ``with_ids`` adds the ids themselves, as little-endian 32-bit integers in one
    binary value: a sequence is its pieces' ``ids``, joined by ``offset``.
    """
    tokens = stored(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                    _tokenized(tokenizer_path)(F.coalesce("text", F.lit(""))).alias("t"))
        .select("doc_id", "row", "t.*"), "tokens")
    starts = _stream_starts(tokens.select("row", "curve", "doc_tokens"))
    # Both sides grow with the corpus, so neither is broadcast.
    return (tokens.join(starts.hint("merge"), "row")
            .select("doc_id", "doc_tokens", F.explode(_cut(length, with_ids)("ids", "position")).alias("p"))
            .select("doc_id", "p.start", "p.length", "p.ids_crc32", "doc_tokens",
                    "p.sequence_id", "p.offset", *["p.ids"] * with_ids))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` in sequences of 2,048 tokens, similar documents side by side."""
    return packed(read_corpus(spark, sf_dir, "documents"),
                  os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
