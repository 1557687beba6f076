"""Quality rules whose cutoffs provably spare good documents.

Every document gets a few measures (symbols per word, repeated lines, repeated
three-word windows, mean word length). A rule rejects documents whose measure
exceeds a cutoff. The cutoff is not set by hand: labelled documents are the
holdout on which each candidate of a fixed grid is tested. A candidate may be
used in a stratum (a language) only if an exact binomial test shows that the
rule rejects at most its share of ``max_false_rejection`` of that stratum's
good documents. The tests are corrected for their number (Bonferroni), so with
probability ``1 - error`` the promise holds in every stratum at once. Among the
proven candidates the one that removes most bad documents is taken; where none
is proven, or none helps, the rule stays off in that stratum.

Everything is built from DataFrame functions.

Defined results: a null text has no words and fails the base rules; a null
language is a stratum of its own; repeated document ids are judged row by row;
a document labelled both good and bad counts as good; without labels only the
base rules apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.store import bind, read_corpus, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
ERROR = 0.05

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Rule name -> (measure, candidate cutoffs). A document is rejected above the cutoff.
RULES: dict[str, tuple[Column | str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / n_words", (0.05, 0.1, 0.2, 0.4, 0.8, 1.6)),
    "repeated_lines": ("n_dup_lines / n_lines", (0.1, 0.2, 0.3, 0.4, 0.5, 0.7)),
    "repeated_words": ("n_repeat_words / n_words", (0.1, 0.15, 0.2, 0.3, 0.4)),
    "long_words": ("word_chars / n_words", (5.5, 6.0, 6.5, 7.0, 8.0, 10.0)),
    "short_words": ("-word_chars / n_words", (-4.75, -4.5, -4.25, -4.0, -3.5, -3.0)),
}


def _repeated_words(words: Column) -> Column:
    """Words lying in a three-word window that occurs at least twice."""
    windows = F.when(F.size(words) > 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def covered(by_hash: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(by_hash, a)["h"] == b["h"], F.lit(False))
        twice = F.filter(by_hash, lambda w, i: same(i - 1, w) | same(i + 1, w))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

    # Most documents repeat nothing, which a set of the hashes tells cheaply.
    return bind(windows, lambda hs: F.when(
        F.size(F.array_distinct(hs)) < F.size(hs),
        bind(F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
             covered)).otherwise(0))


def measures(text: Column) -> Column:
    """The struct of one text's measures."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE))
    as_long = lambda c, name: c.cast("long").alias(name)
    return bind(F.struct(words.alias("words"), lines.alias("lines")), lambda t: F.struct(
        as_long(F.size(t["words"]), "n_words"),
        as_long(F.length(F.array_join(t["words"], "")), "word_chars"),
        as_long(F.regexp_count(text, F.lit(SYMBOLS)), "n_symbols"),
        as_long(F.size(t["lines"]), "n_lines"),
        as_long(F.size(t["lines"]) - F.size(F.array_distinct(t["lines"])), "n_dup_lines"),
        as_long(F.coalesce(_repeated_words(t["words"]), F.lit(0)), "n_repeat_words")))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact; 1 where k is at or above the mean.

    The terms are summed downwards from k relative to the largest one, in
    logarithms, so large n neither underflows nor needs a table of factorials.
    """
    steps = F.sequence(F.lit(1).cast("long"), k)
    log_choose = F.aggregate(steps, F.lit(0.0), lambda s, j: s + F.log((n - k + j) / j))
    sums = F.aggregate(
        steps, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda s, j: bind(s["term"] * (k - j + 1) * (1 - p) / ((n - k + j) * p),
                          lambda t: F.struct(t.alias("term"), (s["sum"] + t).alias("sum"))))["sum"]
    tail = F.exp(log_choose + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)) + F.log(sums))
    return (F.when(k >= n * p, 1.0)
            .when(k == 0, F.exp(n * F.log(F.lit(1 - p))))
            .otherwise(tail))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str,
                max_false_rejection: float = MAX_FALSE_REJECTION,
                error: float = ERROR) -> DataFrame:
    """One row per stratum with the proven cutoff of every rule (null: rule off).

    ``measured`` has the measures, ``doc_id`` and ``stratum``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad).
    """
    known = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.max("quality").alias("good")))
    grid = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(float(c)).alias("cutoff"),
                 (F.expr(measure) > c).cast("long").alias("hit"))
        for rule, (measure, cutoffs) in RULES.items() for c in cutoffs])
    counts = stored(
        measured.where(~base_failed()).join(known, "doc_id")
        .select(F.col(stratum).alias("stratum"), "good", F.explode(grid).alias("g"))
        .groupBy("stratum", F.col("g.rule").alias("rule"), F.col("g.cutoff").alias("cutoff"))
        .agg(F.count_if(F.col("good") == 1).alias("n_good"),
             F.sum(F.when(F.col("good") == 1, F.col("g.hit")).otherwise(0)).alias("good_hit"),
             F.sum(F.when(F.col("good") == 0, F.col("g.hit")).otherwise(0)).alias("bad_hit")),
        "quality-counts")
    tests = max(counts.count(), 1)
    proven = (binomial_cdf(F.col("good_hit"), F.col("n_good"), max_false_rejection / len(RULES))
              <= error / tests)
    gain = F.col("bad_hit") - F.col("good_hit")
    chosen = counts.where(proven & (gain > 0))
    return chosen.groupBy("stratum").agg(*[
        F.max(F.when(F.col("rule") == rule, F.struct(gain.alias("gain"), "cutoff")))["cutoff"]
        .alias(f"max_{rule}") for rule in RULES])


def judged(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    exceeds = F.lit(False)
    for rule, (measure, _) in RULES.items():
        exceeds = exceeds | F.coalesce(F.expr(measure) > F.col(f"max_{rule}"), F.lit(False))
    return (measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("stratum")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~exceeds)
            .drop("stratum", *[f"max_{rule}" for rule in RULES]))


def _with_measures(docs: DataFrame, *keep: Column) -> DataFrame:
    return docs.select(*keep, F.col("lang").alias("lang_group"), measures(F.col("text")).alias("m")
                       ).select("*", "m.*").drop("m")


def _verdicts(measured: DataFrame, labels: DataFrame) -> DataFrame:
    cutoffs = stored(fit_cutoffs(measured, labels, "lang_group"), "quality-cutoffs")
    return judged(measured, cutoffs, "lang_group")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and the verdict of every document of ``documents``."""
    measured = stored(_with_measures(read_corpus(spark, sf_dir, "documents"), F.col("doc_id")),
                      "quality-measures")
    return _verdicts(measured, read_corpus(spark, sf_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns they came with.

    The documents are stored once beside their measures, so texts are measured
    once and never shuffled.
    """
    measured = stored(_with_measures(docs, F.col("doc_id"), F.struct("*").alias("doc")),
                      "quality-documents")
    return _verdicts(measured, labels).where("kept").select("doc.*")
