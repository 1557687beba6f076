"""Shared storage for intermediate results.

A stored table cuts the lineage: an executor that is lost later re-reads
files instead of recomputing everything before them. It also gives Spark the
table's true size, so joins broadcast it only when it is really small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch storage and read it back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]
