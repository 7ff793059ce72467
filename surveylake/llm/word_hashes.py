"""Hashes of words and of runs of words, for many texts at a time.

A range of numbers is hashed as a polynomial.  With the sums of all its leading parts at
hand, the hash of any range is one subtraction and one product, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from surveylake.llm.dart_minhash import mixed

LETTER_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
NUMBERS_AT_ONCE = 1 << 20
BYTES_AT_ONCE = 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(others: bytes) -> np.ndarray:
    """Which bytes belong to words, when ``others`` do not."""
    inside = np.ones(256, bool)
    inside[list(others)] = False
    return inside


# Digits, letters after lower-casing, and all that is not ASCII.
LETTERS_AND_DIGITS = byte_class(bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123)))


class Words(NamedTuple):
    """Words in the order of the texts: number of the text, first byte and end in ``data``, and hash."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(count, factor, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers))
    return both[0], both[1]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """The hash of ``values[start:end]`` for every range; starts and ends both ascend."""
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(int(np.searchsorted(end, start[at] + NUMBERS_AT_ONCE, "right")), at + 1)
        first, last = int(start[at]), int(end[stop - 1])
        up, back = _powers(base, 1 << max(20, (last - first - 1).bit_length()))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum((values[first:last].astype(np.uint64) + np.uint64(1)) * up[: last - first], out=sums[1:])
        begin = start[at:stop] - first
        hashes[at:stop] = (sums[end[at:stop] - first] - sums[begin]) * back[begin]
        at = stop
    return mixed(hashes)


def find_words(texts: list[bytes | None], inside: np.ndarray) -> Words:
    """Words of lower-cased texts; ``inside`` says which bytes belong to them, and a line feed must not."""
    texts = [text or b"" for text in texts]
    data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(inside[data], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), start, "right")
    return Words(data, text, start, end, range_hashes(data, start, end, LETTER_BASE))


def run_hashes(words: Words, count: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``count`` words that stay in one text, and the hashes of these runs."""
    first = np.arange(max(len(words.text) - count + 1, 0))
    first = first[words.text[first] == words.text[first + count - 1]]
    return first, range_hashes(words.hash, first, first + count, WORD_BASE)


def portions(frame: pd.DataFrame, column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of ``frame`` in parts of about ``BYTES_AT_ONCE`` of text; a longer text is a part of its own."""
    part = frame[column].str.len().fillna(0).cumsum() // BYTES_AT_ONCE
    for _, rows in frame.groupby(part.to_numpy(), sort=True):
        yield rows.reset_index(drop=True)
