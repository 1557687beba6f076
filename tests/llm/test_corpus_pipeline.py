"""The corpus pipeline from raw documents to token sequences."""

import os
import random

import numpy as np

import corpus_pipeline
from rollbook.llm import packing
from rollbook.session import new_run_dir


def test_clean_documents_come_out_as_token_sequences(spark):
    from tokenizers import Tokenizer

    draw = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    # Made-up documents: every fifth insults, a few are too short, copies or near copies of others.
    texts = [" ".join(draw.choices(words, k=80)) + (" you grumblefork" if i % 5 == 0 else "") for i in range(400)]
    long = " ".join(draw.choices(words, k=4000))
    texts += [long, texts[1], texts[2].upper(), long + " end", "too short", "", None]
    docs = [(i, text, "en", "made-up", len(text or "")) for i, text in enumerate(texts)]
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {i for i in range(401) if i % 5 or i == 400}
    assert {p.doc_id for p in pieces} == kept
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        held = sequences.setdefault(p.sequence_id, [])
        assert p.offset == sum(map(len, held))
        held.append(np.frombuffer(p.ids, "<u4"))
    assert sorted(sum(map(len, held)) for held in sequences.values())[1:] == [2048] * (len(sequences) - 1)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for doc in (1, 400):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == doc])
        assert ids.tolist() == [*library.encode(texts[doc], add_special_tokens=False).ids, 1]
