"""Keep one row per key: the newest, with explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                row_num: str = "row_num") -> DataFrame:
    """Rows ranked first per ``keys`` by ``order_by``.

    ``order_by`` lists sort expressions, newest first, ending in tie-breaks
    that make the winner unique. A ``row_number() = 1`` filter lets Spark
    plan a group limit on both sides of the shuffle, so each task sends at
    most one row per key and a hot key cannot flood one reducer.

    The rows are sorted by a hash of the keys first, which changes no group:
    most rows are then told apart by one number instead of several texts.
    """
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return (df.withColumn(row_num, F.row_number().over(w))
            .where(F.col(row_num) == 1)
            .drop(row_num))
