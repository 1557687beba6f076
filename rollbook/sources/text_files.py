"""Text files of any size as numbered lines, read by many tasks.

A task reads one split of a file and can't know how many lines come before it. So
the lines are written once with their place in the split, the splits are counted,
and each line's number is its place plus the lines of the earlier splits. Other running
totals over a file, such as its open brackets, are found the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.session import new_run_dir


def stored_pieces(spark: SparkSession, path: str, separator: str = "\n") -> DataFrame:
    """The text between separators: ``file``, ``split``, ``at`` (ascending in the split) and ``text``."""
    out = new_run_dir(spark, "text-pieces")
    (spark.read.text(path, lineSep=separator)
     .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))
     .write.parquet(out))
    return spark.read.parquet(out)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``line_no`` from 1 and ``line`` of every line; only LF ends a line."""
    pieces = stored_pieces(spark, path)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (pieces.groupBy("file", "split").agg(F.min("at").alias("_first"), F.count("*").alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    return (pieces.join(splits, ["file", "split"])
            .select("file", (F.col("_before") + F.col("at") - F.col("_first") + 1).alias("line_no"),
                    F.col("text").alias("line")))


def _with_total(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """``pieces``, stored, with the sum of ``value`` over the earlier pieces of their file."""
    pieces = pieces.withColumn("_value", value)
    place = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (pieces.groupBy("file", "split").agg(F.sum("_value").alias("_sum"))
              .select("file", "split", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    out = new_run_dir(pieces.sparkSession, "text-totals")
    (pieces.join(splits, ["file", "split"])
     .withColumn(name, F.col("_before") + F.coalesce(F.sum("_value").over(place), F.lit(0)))
     .drop("_value", "_before").write.parquet(out))
    return pieces.sparkSession.read.parquet(out)


def array_parts(spark: SparkSession, path: str) -> DataFrame:
    """JSON files that each hold one array, as many small arrays: ``file``, ``part`` and ``body``.

    Each part holds one object of the array (the last part: what follows the last
    object), and what else lies before it. The files are cut at every ``}``. Whether one closes
    an object of the array depends on all text before it: on the number of quotes,
    which tells strings from the rest, and on the brackets open outside strings.
    Both are running totals, so a single file, or a single line, is read by many tasks.
    A file that is not one JSON array has a part that isn't either.
    """
    pieces = stored_pieces(spark, path, "}")
    plain = F.regexp_replace("text", r"(?s)\\.", "")
    count = lambda text, marks: F.length(text) - F.length(F.translate(text, marks, ""))

    def opened(text: Column) -> Column:
        outside = F.regexp_replace(text, r'"[^"]*+(?:"|\z)', "")
        return count(outside, "[{") - count(outside, "]}")

    last = pieces.groupBy("file").agg(F.max("at").alias("_last"))
    marks = pieces.join(last, "file").select(
        "file", "split", "at", (F.col("at") == F.col("_last")).alias("last"), (count(plain, '"') % 2).alias("quotes"),
        opened(plain).alias("outside"), opened(F.concat(F.lit('"'), plain)).alias("inside"))
    marks = _with_total(marks, F.col("quotes"), "quotes_before")
    closes = ((F.col("quotes_before") + F.col("quotes")) % 2 == 0) & ~F.col("last")
    brackets = (F.when(F.col("quotes_before") % 2 == 0, F.col("outside")).otherwise(F.col("inside"))
                - closes.cast("int"))
    marks = _with_total(marks.select("file", "split", "at", "last", closes.alias("closes"), brackets.alias("brackets")),
                        F.col("brackets"), "brackets_before")
    ends = F.col("closes") & (F.col("brackets_before") + F.col("brackets") == 1)
    marks = _with_total(marks, ends.cast("int"), "part")
    parts = (pieces.join(marks.select("file", "at", "part", "last"), ["file", "at"]).groupBy("file", "part")
             .agg(F.sort_array(F.collect_list(F.struct("at", "text")))["text"].alias("texts"), F.max("last").alias("last")))
    # A first element of 0 lets the comma before an object, or the final bracket, stand where JSON wants it.
    return parts.select("file", "part", F.concat(
        F.when(F.col("part") == 0, "").otherwise("[0"), F.array_join("texts", "}"),
        F.when(F.col("last"), "").otherwise("}]")).alias("body"))
