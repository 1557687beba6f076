"""Encoding texts unit by unit, remembering units already encoded.

Tokenizers never merge across certain places, such as the point between a
visible character and the white space after it. A text cut at those places can
be encoded unit by unit, and most units of a corpus repeat.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

# Unicode's White_Space characters, as a regular expression class.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPACED_UNITS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
BARE_UNITS = re.compile(f"[^{SPACES}]+")


class _Numbers(dict):
    """Numbers units in the order they are first asked for."""

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        return number


class UnitMemo:
    """Values of text units, computed in bulk and kept up to a memory bound.

    Forgetting never changes a result; a forgotten unit is encoded again.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], max_bytes: int = 160_000_000):
        self._encode, self._max = encode, max_bytes
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._values, self._used = _Numbers(), [], 0

    def values(self, texts: Sequence[list[str]]) -> list[list]:
        """For each text, given as its units, the list of their values."""
        # Units without a value are left over from an encoding that failed.
        if self._used > self._max or len(self._numbers) != len(self._values):
            self._forget()
        number = self._numbers.__getitem__
        numbered = [list(map(number, units)) for units in texts]
        fresh = list(islice(reversed(self._numbers), len(self._numbers) - len(self._values)))[::-1]
        if fresh:
            self._values.extend(self._encode(fresh))
            self._used += sum(map(len, fresh)) * 2 + 240 * len(fresh)
        value = self._values.__getitem__
        return [list(map(value, numbers)) for numbers in numbered]


def in_groups(texts: Iterable[str], max_chars: int = 500_000) -> Iterable[list[str]]:
    """Consecutive texts in lists of about ``max_chars`` characters, to bound memory."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= max_chars:
            yield group
            group, size = [], 0
    if group:
        yield group
