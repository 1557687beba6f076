"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text beyond ``chunk_chars`` is cut into blocks that different tasks encode.
Each chunk is a block and some text after it, so neighbouring chunks overlap.
Encoding a chunk alone can go wrong near its ends, so two chunks are spliced
where both have a token boundary at the same offset and the boundary is
stable: a visible character stands before it and white space after it. No
token of the tokenizer spans such a place, whatever lies around it, so the
spliced count is that of the whole text. If an overlap holds no such place,
the documents concerned are encoded again with wider overlaps, until the
overlap reaches the end of the text, where nothing remains to be spliced.

Suits byte-level BPE tokenizers whose split pattern attaches white space only
to what follows it. Special strings inside texts are read as the tokenizer
library does by default.

Defined results: a null text counts as empty (no bytes, no tokens); repeated
or null ids give one row per input row.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.memo import SPACED_UNITS, UnitMemo, in_groups
from rollbook.llm.store import read_corpus, stored
from rollbook.llm.word_bpe import WordBpe

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 512
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512


@lru_cache(maxsize=2)
def _memo(path: str) -> UnitMemo:
    bpe = WordBpe(path)
    return UnitMemo(lambda units: (len(ids) // 4 for ids in bpe.encode(units)))


def _text_counter(path: str):
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        memo = _memo(path)
        return pd.Series([sum(v) for group in in_groups(texts)
                          for v in memo.values([SPACED_UNITS.findall(t) for t in group])],
                         dtype="int64")

    return count


def _chunk_counter(path: str, block: int):
    """Tokens of a chunk, and tokens up to each stable boundary of its two overlaps.

    ``overlap`` is how far this chunk reaches into the next block, and
    ``before`` how far the previous chunk reaches into this one.
    """

    def ends(text: str, before: int) -> dict:
        units = SPACED_UNITS.findall(text)
        values = _memo(path).values([units])[0]
        at = tokens = 0
        head, tail = [], []
        for i, (unit, n) in enumerate(zip(units, values, strict=True)):
            if i:  # a boundary between two units
                if at < before:
                    head.append((at, tokens))
                if at > block:
                    tail.append((at - block, tokens))
            at += len(unit)
            tokens += n
        return {"tokens": tokens,
                "head_at": [a for a, _ in head], "head_tokens": [n for _, n in head],
                "tail_at": [a for a, _ in tail], "tail_tokens": [n for _, n in tail]}

    @F.pandas_udf("tokens long, head_at array<long>, head_tokens array<long>, "
                  "tail_at array<long>, tail_tokens array<long>")
    def count(texts: pd.Series, before: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ends(t, b) for t, b in zip(texts, before, strict=True)])

    return count


def _spliced(texts: DataFrame, path: str, block: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of long texts; null where some overlap could not be spliced."""
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    more = -(-overlap // block)
    chunks = (
        texts.select("key", F.size(blocks).alias("n_blocks"), blocks.alias("blocks"))
        .select("key", "n_blocks", "blocks", F.explode(F.sequence(F.lit(1), F.col("n_blocks"))).alias("i"))
        .select("key", "n_blocks", "i", F.concat(
            F.get("blocks", F.col("i") - 1),
            F.substring(F.array_join(F.slice("blocks", F.col("i") + 1, more), ""), 1, overlap)
        ).alias("chunk"))
        .repartition("key", "i"))
    encoded = chunks.select("key", "i", "n_blocks", _chunk_counter(path, block)(
        "chunk", F.when(F.col("i") > 1, overlap).otherwise(0)).alias("c"))
    # A chunk whose overlap reaches the end of the text needs no later chunk.
    last = F.col("i") + more >= F.col("n_blocks")
    last = F.when(F.lit(overlap < block), F.col("i") == F.col("n_blocks")).otherwise(last)
    following = F.lead("c").over(Window.partitionBy("key").orderBy("i"))
    spliced = (
        encoded.withColumn("next", following).withColumn("last", last)
        .withColumn("common", F.array_min(F.array_intersect("c.tail_at", "next.head_at")))
        .withColumn("upto", F.when(F.col("last"), F.col("c.tokens")).otherwise(
            F.get("c.tail_tokens", (F.array_position("c.tail_at", F.col("common")) - 1).cast("int"))))
        .withColumn("skip", F.when(F.col("last"), 0).otherwise(
            F.get("next.head_tokens", (F.array_position("next.head_at", F.col("common")) - 1).cast("int"))))
        .withColumn("first_last", F.min(F.when(F.col("last"), F.col("i"))).over(
            Window.partitionBy("key"))))
    return (spliced.where(F.col("i") <= F.col("first_last")).groupBy("key")
            .agg(F.when(F.bool_and(F.col("upto").isNotNull()),
                        F.sum(F.col("upto") - F.col("skip"))).alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    short = texts.where(~is_long).select(
        "doc_id", n_bytes, _text_counter(tokenizer_path)("text").alias("n_tokens"))
    # Equal texts have equal counts, so a long text is known by its digest.
    long_docs = texts.where(is_long).withColumn("key", F.sha2("text", 256))
    rows = stored(long_docs.select("doc_id", n_bytes, "key"), "long-texts")
    if rows.isEmpty():
        return short
    open_texts = long_docs.select("key", "text").dropDuplicates(["key"])
    overlap, done = min(overlap_chars, chunk_chars - 1), None
    while True:
        found = stored(_spliced(open_texts, tokenizer_path, chunk_chars, overlap), "long-counts")
        counted = found.where("n_tokens is not null")
        done = counted if done is None else done.unionByName(counted)
        failed = found.where("n_tokens is null").select("key")
        if failed.isEmpty():
            break
        open_texts = open_texts.join(failed, "key", "left_semi")
        overlap = max(overlap * 8, chunk_chars) // chunk_chars * chunk_chars
    return short.unionByName(rows.join(done, "key").select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(read_corpus(spark, sf_dir, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > MAX_TOKENS)
