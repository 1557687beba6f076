"""Operators that judge, score, fingerprint and tokenise texts, against brute force."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import piece_merges, quality_rules, simhash, token_counts, toxicity
from rollbook.llm.components import component_roots

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts, some deliberately broken.
ODD = [None, "", " \n\t ", "one", "two words", "a a a a a a", "A b\x0bc\x85d é #*$", "x" * 5000,
       "same line\nsame line\n\nsame line", "日本語 テキスト 😀", "foo<|endoftext|>bar <|ENDOFTEXT|>", "<s> </s> ▁▁ a  b \x00"]


def prose(n, seed, words="the of and cat sat on mat dog ran far home tree blue Red.".split()):
    return " ".join(random.Random(seed).choices(words, k=n))


def table(spark, texts):
    """Documents with an extra column whose name clashes with a measure."""
    return spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_words long")


def test_measures_match_counting(spark):
    texts = [*ODD, prose(300, 1), prose(40, 2) + "\n" + prose(40, 2)]
    rows = table(spark, texts).select("doc_id", quality_rules.measures(F.col("text")).alias("m"))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.m.n_words, row.m.word_chars, row.m.n_symbols, row.m.n_dup_lines, row.m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered)), text[:40]


def test_binomial_bound_is_exact(spark):
    from math import comb
    cases = [(k, n) for n in (1, 50, 400) for k in range(0, 8) if k <= n]
    got = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality_rules.binomial_cdf(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for r in got:
        want = sum(comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(1.0 if r.k >= r.n * 0.05 else want, rel=1e-9)


def test_rules_reject_bad_documents_only_where_proven(spark):
    words = [f"w{i}" for i in range(3000)]
    good = [prose(80, i, words) for i in range(1500)]
    bad = [re.sub(r"(\w+ )", r"\1# ", prose(80, i, words)) for i in range(40)]
    docs = table(spark, good + bad + [None])
    labels = docs.select("doc_id", (F.col("doc_id") < 1500).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()}
    assert kept == set(range(1500))
    assert quality_rules.keep_good_documents(docs, labels).columns == docs.columns
    few = quality_rules.keep_good_documents(docs, labels.where("doc_id % 50 = 0"))
    assert few.count() == 1540  # too few labels to prove anything: only the base rules hold
    assert quality_rules.keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.parametrize("chunk,overlap", [(40, 8), (97, 5), (70_000, 512)])
def test_token_counts_equal_whole_text_encoding(spark, chunk, overlap):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    library = Tokenizer.from_file(path)
    texts = [*ODD, prose(200, 3), " " * 500, "x" * 100 + " " + "y" * 300, prose(200, 3)]
    got = {r.doc_id: r for r in token_counts.count_tokens(table(spark, texts), path, chunk, overlap).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].n_bytes == len((text or "").encode())
        assert got[i].n_tokens == len(library.encode(text or "", add_special_tokens=False))


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_merges.MODEL)
    library = piece_merges._encoder(path)[0].processor
    draw = random.Random(4)
    texts = [t or "" for t in ODD] + ["abab" * 400] + [
        "".join(draw.choices("aeinrst ▁\né日0<", k=draw.randint(1, 200))) for _ in range(1500)]
    for text, ids in zip(texts, piece_merges.encode_texts(path, texts), strict=True):
        assert ids.tolist() == library.encode(text)


def test_piece_columns_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_merges.MODEL)
    texts = [t for t in ODD if t and "▁" not in t]
    ids = table(spark, texts).select("doc_id", piece_merges.encode_column(path)("text").alias("ids"))
    for r in ids.select("doc_id", piece_merges.decode_column(path)("ids").alias("text")).collect():
        assert r.text == texts[r.doc_id]


def _brute_groups(points, max_bits):
    group = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if (int(a) ^ int(points[j])).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_linked_fingerprints_match_brute_force(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 32)
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 8, dtype=np.uint64)
    points = np.unique(np.array([int(s) ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64)))
                                 for s in np.repeat(seeds, 60)], dtype=np.uint64))
    found, smallest = simhash.linked(points, 2)
    want = _brute_groups(found, 2)
    pairs = set(zip(smallest.tolist(), want, strict=True))
    assert len(pairs) == len(set(smallest.tolist())) == len(set(want))


def test_links_across_a_split_keep_earlier_ones(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 4)
    monkeypatch.setattr(simhash, "_split", lambda *_: (0x0F, 7))
    chain = np.array([0x3C, 0xC3, 0xF0, 0xF3, 0xFC], dtype=np.uint64)
    assert set(simhash.linked(chain, 2)[1].tolist()) == {0x3C}


def test_groups_that_no_split_divides_are_whole(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 32)
    monkeypatch.setattr(simhash, "_split", lambda *_: None)
    for seed in range(5):
        points = np.random.default_rng(seed).integers(0, 2**14, 300).astype(np.uint64)
        found, smallest = simhash.linked(points, 2)
        pairs = set(zip(smallest.tolist(), _brute_groups(found, 2), strict=True))
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_no_task_gets_a_crowded_leaf_whole(spark, monkeypatch, max_bits):
    search = simhash.linked

    def bounded(points, max_bits):
        assert len(points) <= 100
        return search(points, max_bits)

    monkeypatch.setattr(simhash, "LEAF", 32)
    monkeypatch.setattr(simhash, "CROWD", 100, raising=False)
    monkeypatch.setattr(simhash, "_split", lambda *_: None)
    monkeypatch.setattr(simhash, "linked", bounded)
    points = np.unique(np.random.default_rng(1).integers(0, 2**14, 300))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(p),) for p in points], "fingerprint long"), max_bits)
    root = {r.a: r.b for r in component_roots(links).collect()}
    pairs = set(zip([root.get(int(p), int(p)) for p in points], _brute_groups(points, max_bits), strict=True))
    assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


def test_large_leaves_are_split_until_they_fit(spark, monkeypatch):
    search = simhash.linked

    def bounded(points, max_bits):
        assert len(points) <= 300
        return search(points, max_bits)

    monkeypatch.setattr(simhash, "SAMPLE", 40)  # far too few for the upper tree
    monkeypatch.setattr(simhash, "CROWD_SAMPLE", 100)
    monkeypatch.setattr(simhash, "LEAF", 32)
    monkeypatch.setattr(simhash, "CROWD", 300)
    monkeypatch.setattr(simhash, "linked", bounded)
    rng = np.random.default_rng(7)
    seeds = rng.integers(0, 2**64, 1200, dtype=np.uint64)
    near = seeds[:400] ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))
    points = np.unique(np.r_[seeds, near, near[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))])
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    fitting, dense = simhash.spread(table.withColumn("leaf", F.lit(0).cast("long")), 2)
    assert dense.isEmpty() and fitting.select("fingerprint").distinct().count() == len(points)
    root = {r.a: r.b for r in component_roots(simhash.fingerprint_links(table, 2)).collect()}
    pairs = set(zip([root.get(int(p), int(p)) for p in points.view(np.int64)], _brute_groups(points, 2), strict=True))
    assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


def test_one_document_of_each_group_stays(spark):
    long = prose(400, 5, [f"w{i}" for i in range(500)])
    texts = [long, long.upper(), long + " end", None, "", prose(300, 6, [f"v{i}" for i in range(500)])]
    docs = table(spark, texts).union(table(spark, [long]))  # a repeated row
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == 0 and groups[3] == groups[4] == 3 and groups[5] == 5
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def brute_force_score(model, labelled, text):
    """The score of ``text``, from the cosine with every example."""
    known = model.known_terms()

    def vector(text):
        terms, counts = known.counted(text)
        return dict(zip(terms.tolist(), model.vector(terms, counts).tolist(), strict=True))

    query = vector(text)
    near = sorted((-sum(w * other.get(t, 0.0) for t, w in query.items()), doc_id, label)
                  for doc_id, other, label in ((i, vector(t), label) for i, t, label in labelled))
    near = [(-c, label) for c, _, label in near[:toxicity.NEIGHBOURS] if c < 0]
    prior = toxicity.PRIOR_WEIGHT * model.share
    return (prior + sum(c * label for c, label in near)) / (toxicity.PRIOR_WEIGHT + sum(c for c, _ in near))


def test_toxicity_scores_match_brute_force():
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfklm" for b in ("a", "ero", "inti") for c in ("n", "rs", "stig")]
    labelled = []
    for i in range(300):
        label = int(rng.random() < 0.2)
        # "grumblefork" is a made-up insult.
        text = " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randrange(1, 60)))
        labelled.append((i * 3, text + " grumblefork" * label, label))
    counts = [toxicity.term_counts(text) for _, text, _ in labelled]
    model = toxicity.ToxicityModel([i for i, _, _ in labelled], [x for _, _, x in labelled],
                                   [list(c) for c in counts], [list(c.values()) for c in counts])
    assert model.index.blocks > 1
    for text in [*(t for _, t, _ in labelled[:60]), "", "unseen", "grumblefork", "bans " * 500]:
        [(score, evidence)] = model.scores([model.known_terms().counted(text)])
        assert score == pytest.approx(brute_force_score(model, labelled, text)), text[:40]
        assert [e["similarity"] for e in evidence] == sorted((e["similarity"] for e in evidence), reverse=True)


def test_equally_near_examples_vote_by_id():
    index = toxicity.BlockIndex(np.arange(500), np.zeros(500, dtype=np.int64), np.ones(500), 500, 1)
    near, cosines = next(index.nearest([(np.array([0]), np.array([1.0]))], 15))
    assert near.tolist() == list(range(15)) and set(cosines.tolist()) == {1.0}


def test_toxic_words_are_learned_from_labels(spark):
    rude = ["grumblefork", "snarkwaffle"]  # made-up insults
    texts = [prose(60, i) + (" " + rude[i % 2] if i % 5 == 0 else "") for i in range(400)] + [None, ""]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    kept = {r.doc_id for r in toxicity.without_toxic_documents(docs, labels).collect()}
    assert kept == {i for i in range(402) if i % 5 or i >= 400}
    assert toxicity.without_toxic_documents(docs, labels.limit(0)).count() == len(texts)
    assert toxicity.without_toxic_documents(docs.limit(0), labels).count() == 0
    repeated = docs.union(docs)
    assert toxicity.without_toxic_documents(repeated, labels).count() == 2 * len(kept)
