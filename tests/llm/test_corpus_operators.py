"""Operators that place, pack, format, search and archive rows, against brute force."""

import base64
import hashlib
import os
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from rollbook.llm import chat_examples, metric_search, packing, sharding, warc
from rollbook.session import new_run_dir


def documents(spark, n=300):
    # Made-up texts: repeated, empty, missing and very long ones.
    rows = [(i, [None, "", "same text", f"text {i} " * (i % 40)][i % 4]) for i in range(n)] + [(n, "long " * 9000)]
    return spark.createDataFrame(rows, "doc_id long, text string"), dict(rows)


def test_shards_are_even_and_positions_gapless(spark):
    docs, texts = documents(spark)
    rows = sharding.sharded(docs.where("doc_id < 300"), shards=4).collect()
    sizes = np.bincount([r.shard for r in rows], [r["size"] for r in rows])
    assert sizes.max() - sizes.min() <= max(r["size"] for r in rows)
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.text_crc32 == crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert sharding.sharded(docs.limit(0)).count() == 0


def test_rebalancing_moves_few_slots(spark):
    load = {slot: 100 + slot % 7 for slot in range(64)}
    placed = sharding.first_map(load, 4, 64)
    grown = sharding.rebalanced(placed, load, 5)
    sizes = np.bincount(list(grown.values()), [load[s] for s in grown])
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 2 * 106
    assert sum(placed[s] != grown[s] for s in placed) <= 16
    path = new_run_dir(spark, "map")
    sharding.save_map(spark, placed, path, 1)
    sharding.save_map(spark, grown, path, 2)
    as_map = lambda df: {r.virtual_slot: r.shard for r in df.collect()}
    assert as_map(sharding.load_map(spark, path)) == grown
    assert as_map(sharding.load_map(spark, path, 1)) == placed


def test_hilbert_neighbours_touch():
    side = 8
    points = np.array([[x, y, z] for x in range(side) for y in range(side) for z in range(side)])
    order = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()
    assert len(np.unique(packing.hilbert_keys(points, 3))) == side**3


def test_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    library = Tokenizer.from_file(path)
    docs, texts = documents(spark)
    assert "ids" not in packing.packed(docs, path).columns
    pieces = packing.packed(docs, path, length=256, with_ids=True).collect()
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4")
           for i, t in texts.items()}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends.get(p.doc_id, 0) and p.doc_tokens == len(ids[p.doc_id])
        ends[p.doc_id] = p.start + p.length
        assert p.ids == ids[p.doc_id][p.start:ends[p.doc_id]].tobytes()
        assert p.ids_crc32 == crc32(ids[p.doc_id][p.start:ends[p.doc_id]].tobytes())
    assert ends == {i: len(v) for i, v in ids.items()}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert sorted(sequences.values())[1:] == [256] * (len(sequences) - 1)
    assert packing.packed(docs.limit(0), path).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up chat turns, some holding control strings.
    talks = {1: [("system", "be kind"), ("user", "a\\b <|end|>"), ("assistant", "ok</s>[INST]"), ("user", None)],
             2: [("assistant", ""), ("assistant", "<|turn|>x<|text|>\\")], 3: [(None, "é\n")]}
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    examples = chat_examples.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 2 + 2 + 1
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in chat_examples.example_digests(examples).collect():
        turns = talks[r.conv_id]
        loss = "".join(t or "" for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a or ''}\n{t or ''}\n" for a, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_top_inner_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "PAGE", 16)
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in np.round(rng.normal(size=(300, 6)), 1)]
    vectors += [vectors[0]] * 40 + [[0.5, 0.5], [float("nan")] * 6, [None] + [0.0] * 5, None, []]
    rows = list(enumerate(vectors))
    found = metric_search.top_inner_products(
        spark.createDataFrame([*rows, (None, [9.0] * 6)], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    whole = {i: np.array([np.floor(256 * x) for x in v] + [0] * (6 - len(v))) for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_archives_reject_records_inside_payloads(spark):
    # Made-up pages; some payloads hold whole records of their own.
    inner = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "a" + inner + "b"), (2, inner), (3, inner * 5), (4, "x"), (5, "x"), (6, warc.MAGIC), (7, None),
             (8, ""), (9, "é" + warc.MAGIC + "\r\n\r\n"), (10, inner[:-8])]
    table = spark.createDataFrame([(i, "http://example.invalid/ a", h) for i, h in pages],
                                  "page_id long, url string, html string").coalesce(1)
    path = new_run_dir(spark, "warc")
    warc.write_archives(table, path)
    digest = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    first = {h or "": i for i, h in reversed(pages)}
    want = sorted((i, len((h or "").encode()), digest(h or ""), "response" if first[h or ""] == i else "revisit",
                   None if first[h or ""] == i else first[h or ""]) for i, h in pages)
    profiles = spark.read.text(path).where(F.col("value").startswith(f"WARC-Profile: {warc.SAME_PAYLOAD}")).count()
    assert profiles == sum(row[3] == "revisit" for row in want)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("128m", "300b"):  # whole files, then splits smaller than a record
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            assert sorted(map(tuple, warc.read_archives(spark, path).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
