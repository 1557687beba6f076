"""Ids of words merged in bulk, against the tokenizer library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollbook.llm.memo import UnitMemo
from rollbook.llm.word_bpe import WordBpe


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", [""]), ("byte_bpe_50k.json", ["", " "])])
def test_units_have_the_library_ids(name, spaces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    words = ["Word", "déjà", "İstanbul", "ſtill", "Ǆ", "it's", "x²", "a1b", "naïve", "日本", "ét"]
    endings = ["", ".", "!?", "###", ".%%%", "'s", "')", "<|", "|>", "\\]", "^-", "_", "`~"]
    units = [space + word + end for space in spaces for word in words for end in endings]
    whole = Tokenizer.from_file(path).encode_batch(units, add_special_tokens=False)
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in whole]
    assert list(WordBpe(path).encode(units)) == want


def test_memo_survives_a_failed_encoding_and_forgetting():
    def lengths(units):
        calls.append(units)
        if "bad" in units:
            raise ValueError("made-up failure")
        return map(len, units)

    calls = []
    memo = UnitMemo(lengths, max_bytes=600)
    assert memo.values([["a", "bb", "a"], []]) == [[1, 2, 1], []]
    with pytest.raises(ValueError):
        memo.values([["ccc", "bad"]])
    assert memo.values([["ccc", "a"], ["dddd"]]) == [[3, 1], [4]]
    assert memo.values([["a", "bb"]]) == [[1, 2]]
    assert calls == [["a", "bb"], ["ccc", "bad"], ["ccc", "a", "dddd"], ["a", "bb"]]
