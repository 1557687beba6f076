"""Places of rows within ordered groups of any size.

A window over a group would sort it in one task. Here Spark sorts the table by
range, so a large group spans several tasks; each task numbers its own rows, and
the rows that earlier tasks hold of the group are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.store import stored


def placed(rows: DataFrame, group: str, order: list[Column], label: str) -> DataFrame:
    """``rows``, stored, with ``place``: 0, 1, 2 and so on in each ``group`` by ``order``.

    A null group is a group of its own. The sort keys are sampled to find the
    ranges, so they must be short.
    """
    keys = [F.col(group), *order]
    numbered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                      .withColumn("_row", F.monotonically_increasing_id()), label)
    # The number's upper bits are the task's, in the order of the ranges.
    numbered = numbered.withColumn("_task", F.shiftright("_row", 33))
    earlier = Window.partitionBy("_group").orderBy("_of_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = stored(numbered.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_of_task"))
                   .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
                   .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))), f"{label}-spans")
    return (numbered.join(spans, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_of_task")))
            .withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_row", "_task", "_group", "_of_task", "_first", "_rows", "_before"))
