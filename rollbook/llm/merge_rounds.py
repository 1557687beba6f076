"""Byte-pair merging of many words at once.

All words lie end to end in one flat numpy array of symbols. In each round every
word finds its best-ranked neighbouring pair (a segmented minimum), all words
merge their leftmost such pairs at once, and the array is compacted. Rounds go
on until no word has a pair left.

Tokenizers merge one pair at a time. Merging every occurrence of a pair in one
round gives the same symbols only if the new symbol cannot form a better-ranked
pair with a neighbour. Where the merge table does not rule that out, only the
leftmost occurrence in each word is merged per round.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Which pairs of symbols merge, how early, and into what."""

    def __init__(self, pairs: Iterable[tuple[int, int, int]], merged: list[int], width: int):
        """``pairs`` are (left, right, rank), ``merged`` the new symbol of each rank;
        all symbols are below ``width``. A negative symbol merges with nothing."""
        self.width = width
        table = sorted((left * width + right, rank) for left, right, rank in pairs)
        self.keys = np.array([k for k, _ in table], dtype=np.int64)
        self.ranks_of_keys = np.array([r for _, r in table], dtype=np.int32)
        self.merged = np.array(merged, dtype=np.int32)
        # The best rank a pair with a given symbol can have, against the symbol's own.
        best = np.full(width, NO_RANK, dtype=np.int32)
        np.minimum.at(best, self.keys // width, self.ranks_of_keys)
        np.minimum.at(best, self.keys % width, self.ranks_of_keys)
        self.all_at_once = best[self.merged] > np.arange(len(merged))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks_of_keys[at], NO_RANK)

    def merge(self, symbol: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge words of ``lengths`` (all positive) symbols.

        Returns the word, the first original position and the symbol of each result.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(symbol))
        same = word[1:] == word[:-1]
        rank = np.full(len(symbol), NO_RANK, dtype=np.int32)  # of the pair (i, i + 1)
        rank[:-1][same] = self._ranks(symbol[:-1][same], symbol[1:][same])
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            finished = best == NO_RANK
            if finished.any():
                done.append((word[finished], at[finished], symbol[finished]))
                live = ~finished
                word, at, symbol, rank, best = (a[live] for a in (word, at, symbol, rank, best))
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == best)
            # Overlapping hits are neighbours; every second one of a run can merge.
            run = np.r_[True, np.diff(hits) != 1]
            first_of_run = np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))
            take = (np.arange(len(hits)) - first_of_run) % 2 == 0
            leftmost = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
            hits = hits[leftmost | (take & self.all_at_once[rank[hits]])]
            symbol[hits] = self.merged[rank[hits]]
            stay = np.ones(len(symbol), dtype=bool)
            stay[hits + 1] = False
            hits = (np.cumsum(stay) - 1)[hits]
            word, at, symbol, rank = word[stay], at[stay], symbol[stay], rank[stay]
            # Only pairs beside a merged symbol have changed.
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            rank[changed] = NO_RANK
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._ranks(symbol[changed], symbol[changed + 1])
        word, at, symbol = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(at, kind="stable")
        return word[order], at[order], symbol[order]
