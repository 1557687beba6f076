"""Toxicity scores from the nearest labelled documents.

A bounded sample of labelled documents is the set of examples. Terms are all words
of their texts and the words' beginnings, which catch inflected forms. A term's
TF-IDF weight also counts how far its share differs between toxic and clean
examples, in either direction (delta TF-IDF), so a few telling words are not
drowned by a long neutral text. No term is left out.

A text is compared with the examples by exact TF-IDF cosine. The examples' terms
are an inverted index whose postings are cut into blocks of examples, each with
its largest weight. These give an upper bound for every block, blocks are
scored from the highest bound down, and the search ends when no remaining block
can hold a nearer example. Terms that many examples share are kept as full rows
instead of postings; their part of the cosine comes from one matrix product for
many texts, and the bounds start from it. The nearest examples vote with their similarity as
weight, against the toxic share of the whole sample as a prior. They are also
returned as evidence. A text that is itself an example finds itself among them, so
judge the scores by documents whose labels were held back.

Only the text decides a score. Defined results: texts that share no term with
any example, empty and null ones included, score the toxic share of the sample;
of equally near examples those with smaller ids vote; repeated ids are scored row
by row, and as an example count once, with their first text in string order;
conflicting labels count as toxic; if all labels agree, so does every score, and
without labels every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.store import read_corpus, stored

EXAMPLES = 2_000     # labelled documents used at most
BEGINNING = 4        # letters of a word's beginning
SMOOTHING = 10.0     # examples of average toxicity added to every term's counts
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5   # of the toxic share of the sample, in similarities
BLOCK = 64           # examples per block of the index
COMMON = 1 / 32      # share of the examples from which on a term is kept as a full row
TEXTS = 256          # texts scored at once

EDGE = re.compile(r"^\W+|\W+$")


def word_terms(word: str) -> tuple[str, str]:
    """A word without surrounding punctuation, and its beginning (marked by a star); empty if there is none."""
    word = word.lower()
    if not word.isalnum():
        word = EDGE.sub("", word)
    return word, word[:BEGINNING] + "*" if len(word) > BEGINNING else ""


def term_counts(text: str) -> dict[str, int]:
    """How often each term occurs in a text."""
    found = Counter()
    for word, times in Counter(text.split()).items():
        for term in word_terms(word):
            found[term] += times
    found.pop("", None)
    return found


class KnownTerms(dict):
    """For words, the numbers of their terms in a model, -1 for none; kept up to a bound on their number."""

    def __init__(self, numbers: dict[str, int], most: int = 500_000):
        super().__init__()
        self._numbers, self._most = numbers, most

    def __missing__(self, word: str) -> tuple[int, int]:
        whole, beginning = word_terms(word)
        if len(self) >= self._most:
            self.clear()
        self[word] = found = self._numbers.get(whole, -1), self._numbers.get(beginning, -1)
        return found

    def counted(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text, ascending, and how often each occurs."""
        words = Counter(text.split())
        found = np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int64, 2 * len(words))
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), 2)
        known = found >= 0
        terms, at = np.unique(found[known], return_inverse=True)
        return terms, np.bincount(at, times[known], minlength=len(terms)).astype(np.int64)


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, as many as its size, one range after the other."""
    ends = np.cumsum(sizes)
    found = np.repeat(begin - ends + sizes, sizes)
    found += np.arange(len(found))
    return found


class BlockIndex:
    """An inverted index over example vectors with each block's largest weight per term.

    ``example``, ``term`` and ``weight`` list all entries of the vectors.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, n_examples: int, n_terms: int):
        # Examples that share their commonest and then their heaviest term share blocks,
        # which keeps bounds tight: the first tells languages apart.
        common = np.bincount(term, minlength=n_terms)
        leading = []
        for value in (common[term], weight):
            first = np.full(n_examples, -1, dtype=np.int64)
            rising = np.lexsort((term, value))
            first[example[rising]] = term[rising]  # the last one written is the largest
            leading.append(first)
        self.order = np.lexsort((leading[1], leading[0]))
        place = np.empty(n_examples, dtype=np.int64)
        place[self.order] = np.arange(n_examples)
        example, self.blocks = place[example], -(-n_examples // BLOCK)
        self.block_of = np.arange(n_examples) // BLOCK

        # Terms of many examples have a row of weights; the others are at -1.
        frequent = common >= COMMON * n_examples
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        dense = frequent[term]
        self.rows = np.zeros((frequent.sum(), n_examples))
        self.rows[self.row[term[dense]], example[dense]] = weight[dense]

        example, term, weight = example[~dense], term[~dense], weight[~dense]
        by_term = np.lexsort((example, term))
        self.example, self.weight = example[by_term], weight[by_term]
        # A cell holds the postings of one term in one block.
        keys, starts = np.unique(term[by_term] * self.blocks + self.example // BLOCK, return_index=True)
        self.starts = np.append(starts, len(by_term))
        self.most = np.maximum.reduceat(self.weight, starts) if len(starts) else np.zeros(0)
        self.block = keys % self.blocks
        self.cells = np.searchsorted(keys // self.blocks, np.arange(n_terms + 1))

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, given as terms and weights, the numbers and cosines of its ``k`` nearest examples.

        Only examples that share a term count; ties go to smaller numbers.
        """
        heads = np.zeros((len(texts), len(self.rows)))
        for head, (terms, weights) in zip(heads, texts, strict=True):
            frequent = self.row[terms] >= 0
            head[self.row[terms[frequent]]] = weights[frequent]
        for sums, (terms, weights) in zip(heads @ self.rows, texts, strict=True):
            rare = self.row[terms] < 0
            yield self._nearest(sums, terms[rare], weights[rare], k)

    def _nearest(self, begun: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int):
        sizes = self.cells[terms + 1] - self.cells[terms]
        cells = _ranges(self.cells[terms], sizes)
        weights, block = np.repeat(weights, sizes), self.block[cells]
        bounds = (np.maximum.reduceat(begun, np.arange(0, len(begun), BLOCK))
                  + np.bincount(block, weights * self.most[cells], minlength=self.blocks))
        turn = np.empty(self.blocks, dtype=np.int64)
        turn[np.argsort(-bounds, kind="stable")] = np.arange(self.blocks)
        bounds = np.sort(bounds)[::-1] + 1e-9  # rounding must not hide a tie
        cell_turn, example_turn = turn[block], turn[self.block_of]
        examples, cosines, worst = np.zeros(0, dtype=np.int64), np.zeros(0), 0.0
        at, step = 0, 8
        while at < self.blocks and bounds[at] >= worst:
            now = np.flatnonzero((cell_turn >= at) & (cell_turn < at + step))
            begin = self.starts[cells[now]]
            sizes = self.starts[cells[now] + 1] - begin
            postings = _ranges(begin, sizes)
            sums = begun + np.bincount(self.example[postings], self.weight[postings] * np.repeat(weights[now], sizes),
                                       minlength=len(begun))
            sums = np.round(sums, 12)  # equal texts get equal cosines
            hit = np.flatnonzero((example_turn >= at) & (example_turn < at + step) & (sums > 0) & (sums >= worst))
            at, step = at + step, 4 * step
            if len(hit) > k:
                hit = hit[sums[hit] >= np.partition(sums[hit], -k)[-k]]
            examples = np.concatenate([examples, self.order[hit]])
            cosines = np.concatenate([cosines, sums[hit]])
            best = np.lexsort((examples, -cosines))[:k]
            examples, cosines = examples[best], cosines[best]
            if len(best) == k:
                worst = cosines[-1]
        return examples, cosines


class ToxicityModel:
    """Examples, their index and the vote. Its size is bounded by the sample.

    ``examples`` are ids (ascending), labels, and the terms and counts of each text.
    """

    def __init__(self, ids: list[int], labels: list[int], terms: list[list[str]], counts: list[list[int]]):
        self.ids, self.labels = ids, np.array(labels, dtype=np.float64)
        n, n_toxic = len(ids), self.labels.sum()
        self.share, self.index, self.terms = float(n_toxic / n) if n else 0.0, None, []
        if not 0 < n_toxic < n:
            return
        example = np.repeat(np.arange(n), [len(t) for t in terms])
        term, names = pd.factorize(np.array(list(chain.from_iterable(terms)), dtype=object))
        self.terms = names.tolist()
        both = np.bincount(term, minlength=len(self.terms))
        toxic = np.bincount(term, self.labels[example], minlength=len(self.terms))
        lean = (np.log(toxic / self.share + SMOOTHING)
                - np.log((both - toxic) / (1 - self.share) + SMOOTHING))
        self.idf = (np.log((1 + n) / (1 + both)) + 1) * np.abs(lean)
        vectors = [self.vector(*part) for part in zip(
            np.split(term, np.cumsum([len(t) for t in terms])[:-1]), counts, strict=True)]
        self.index = BlockIndex(example, term, np.concatenate(vectors), n, len(self.terms))

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weights of a text's terms, as a vector of length 1."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / (np.sqrt((weights ** 2).sum()) or 1.0)

    def known_terms(self) -> KnownTerms:
        return KnownTerms({term: i for i, term in enumerate(self.terms)})

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[dict]]]:
        """Score and evidence of texts, given as terms and counts."""
        if self.index is None:
            yield from ((self.share, []) for _ in texts)
            return
        for at in range(0, len(texts), TEXTS):
            vectors = [(terms, self.vector(terms, counts)) for terms, counts in texts[at:at + TEXTS]]
            for near, cosines in self.index.nearest(vectors, NEIGHBOURS):
                votes = PRIOR_WEIGHT * self.share + float(cosines @ self.labels[near])
                yield min(votes / (PRIOR_WEIGHT + float(cosines.sum())), 1.0), [
                    {"doc_id": self.ids[e], "similarity": c, "toxic": int(self.labels[e])}
                    for e, c in zip(near[:3].tolist(), cosines[:3].tolist(), strict=True)]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from at most ``EXAMPLES`` rows of ``labels`` (``doc_id``, ``toxic``)."""
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    texts = stored(  # the sample's size is bounded, so it may be broadcast
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "examples")

    @F.pandas_udf("terms array<string>, counts array<long>")
    def counted_terms(part: pd.Series) -> pd.DataFrame:
        counts = [term_counts(text) for text in part]
        return pd.DataFrame({"terms": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]})

    found = (texts.select("doc_id", "toxic", counted_terms("text").alias("t"))
             .select("doc_id", "toxic", "t.terms", "t.counts").toPandas().sort_values("doc_id"))
    return ToxicityModel(*(found[c].tolist() for c in ("doc_id", "toxic", "terms", "counts")))


def toxicity_column(model: ToxicityModel):
    """A column function: score and evidence of a text column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = model.known_terms()
        for texts in parts:
            yield pd.DataFrame(model.scores([known.counted(t) for t in texts]), columns=["score", "evidence"])

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for testing: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_training_part(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and evidence of every document, learned from the labels not held out."""
    docs = read_corpus(spark, sf_dir, "documents")
    model = fit_on_training_part(docs, read_corpus(spark, sf_dir, "labels"))
    return (docs.select("doc_id", toxicity_column(model)(F.coalesce("text", F.lit(""))).alias("t"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "t.score",
                    (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence"))


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half, with the columns they came with."""
    score = toxicity_column(fit_on_training_part(docs, labels))
    return (docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
            .select("doc", score("text").alias("t")).where("t.score < 0.5").select("doc.*"))
