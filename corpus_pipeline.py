"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept, and the
folder with the other tables; its result is written and read again before the
next stage. Documents that fail the quality rules or score as toxic go, one
document of every near-duplicate group stays, and the rest is packed into
sequences of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm import packing
from rollbook.llm.quality_rules import keep_good_documents
from rollbook.llm.simhash import without_near_duplicates
from rollbook.llm.store import read_corpus, stored
from rollbook.llm.toxicity import without_toxic_documents


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic_documents(docs, read_corpus(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
