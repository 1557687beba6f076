"""Ids of text units under a tokenizer file with byte-level BPE.

Plain words, which are most units, are merged in bulk from the file's own merge
list. Everything else (digits, symbols, special strings, letters outside the
Latin blocks) goes through the tokenizer library. Both give the same ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np

from rollbook.llm.merge_rounds import MergeTable

# Symbols after a word are encoded apart from it. Apostrophes can start an ending
# of the word itself, and special strings are written with <, | and >.
_SYMBOLS = re.escape("!\"#$%&()*+,-./:;=?@[\\]^_`{}~")
# Letters below U+0250 are single code points that normalisation keeps.
_LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
PLAIN_WORD = re.compile(f"( ?[{_LETTERS}]+)([{_SYMBOLS}]{{0,3}})")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """Encodes lists of units: words, with at most one space before them.

    Tokenizers that drop white space take their words without it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.lower = "Lowercase" in json.dumps(settings["normalizer"])
        letters = _byte_letters()
        self.symbols = np.array([vocabulary[c] for c in letters], dtype=np.int32)
        self.last_symbols = np.array([vocabulary[c + end] for c in letters], dtype=np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = MergeTable(((vocabulary[a], vocabulary[b], rank) for rank, (a, b) in enumerate(merges)),
                                [vocabulary[a + b] for a, b in merges], max(vocabulary.values()) + 1)
        self.endings = {"": b""}  # at most three symbols each, so there are few

    def _by_library(self, units: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for at in range(0, len(units), 2000)
                for e in self.tokenizer.encode_batch_fast(units[at:at + 2000], add_special_tokens=False)]

    def encode(self, units: list[str]) -> Iterator[bytes]:
        """The ids of each unit as little-endian 32-bit integers."""
        words, others, plan = [], [], []
        for unit in units:
            plain = PLAIN_WORD.fullmatch(unit.lower() if self.lower else unit)
            if plain:
                word, ending = plain.groups()
                if ending not in self.endings:
                    self.endings[ending] = self._by_library([ending])[0]
                words.append(word.encode())
                plan.append(self.endings[ending])
            else:
                others.append(unit)
                plan.append(None)
        merged, rest = self._merged(words), iter(self._by_library(others))
        for ending in plan:
            yield next(rest) if ending is None else next(merged) + ending

    def _merged(self, words: list[bytes], at_once: int = 20_000) -> Iterator[bytes]:
        for start in range(0, len(words), at_once):
            part = words[start:start + at_once]
            lengths = np.fromiter(map(len, part), dtype=np.int64, count=len(part))
            data = np.frombuffer(b"".join(part), dtype=np.uint8)
            symbols, last = self.symbols[data], np.cumsum(lengths) - 1
            symbols[last] = self.last_symbols[data[last]]
            word, _, ids = self.table.merge(symbols, lengths)
            ends = (4 * np.searchsorted(word, np.arange(len(part) + 1))).tolist()
            data = ids.astype("<u4").tobytes()
            yield from (data[a:b] for a, b in zip(ends, ends[1:]))
