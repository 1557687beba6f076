"""Chat formatting with one training example per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
context and only its text is trained on. The loss mask is a span of code points
in the formatted string. A conversation that does not end with a reply gets one
more example that holds all of it and trains on nothing, so no turn is lost.

Turns are written between control strings. Texts and roles may hold such
strings themselves (or those of other chat templates), so a backslash is put
inside each one, and backslashes are doubled; ``unescaped`` undoes both.

Everything is built from DataFrame functions. The text of an example grows with
the turns before it; that is the format's nature.

Defined results: turns are ordered by number, then role and text; repeated rows
are turns of their own; a null text or role counts as empty, and only the role
``assistant`` is trained on; rows without a conversation id form one
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# The first character of a control string, here or in common chat templates.
CONTROL_START = r"(<(?=\||/?s>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL_START, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``example``, ``formatted``, ``loss_start`` and ``loss_length``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``example`` is the
    place of the example's last turn, from 0. Without a trained reply the loss
    length is 0.
    """
    text = F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(OPEN), escaped(F.coalesce("role", F.lit(""))), F.lit(MIDDLE))
    trained = F.coalesce(F.col("role") == "assistant", F.lit(False))
    written = turns.select("conv_id", F.struct(
        "turn", "role", text.alias("text"), trained.alias("trained"),
        F.concat(head, escaped(text), F.lit(CLOSE)).alias("all"),
        F.length(head).alias("head_length")).alias("t"))
    talks = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return (
        talks.select("conv_id", "turns", F.posexplode("turns").alias("example", "t"))
        .where(F.col("t.trained") | (F.col("example") == F.size("turns") - 1))
        .select("conv_id", "example", "t", F.array_join(
            F.slice(F.col("turns.all"), F.lit(1), F.col("example") + 1), "").alias("formatted"))
        .select("conv_id", "example", "formatted",
                (F.length("formatted") - F.length("t.all") + F.col("t.head_length")).alias("loss_start"),
                F.when(F.col("t.trained"), F.length("t.all") - F.col("t.head_length") - len(CLOSE))
                .otherwise(0).alias("loss_length")))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of ``role`` and ``text``."""
    parts = F.array_remove(F.split(formatted, rf"\Q{CLOSE}\E"), "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(OPEN) + 1, 2**31 - 1), MIDDLE, 1)).alias("role"),
        unescaped(F.substring_index(p, MIDDLE, -1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples say when read back."""
    reply = unescaped(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", reply.alias("text"))))["text"],
                     "").alias("loss"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"))
    turns = F.transform(parsed_turns(F.col("whole")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", "loss", "formatted_chars", turns.alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
