"""Find stretches of a text that repeat the same words over and over.

A run has a smallest period; its words are cut into equal parts by their Lyndon roots, each
of which is the longest Lyndon word from its place on, under the usual order of words or the
reverse one.  Every such root is a candidate: it is extended to the right by the longest
common extension of its start and its end, and to the left by the same on the reversed text.

Both extensions are read from suffix trees, built word by word (Ukkonen).  A tour of a tree
visits the suffixes in order; the length that two of them share is the depth of their lowest
common ancestor, which is the least depth between them on the tour, looked up in a sparse
table.

Words of a run stand in windows that occur more than once.  Trees are built only over
stretches of such windows, of which ordinary texts have next to none.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.dart_minhash import mixed

LEAST_WORDS = 24
LEAST_PERIODS = 3
# A run of LEAST_WORDS and LEAST_PERIODS holds a second copy of each of its windows of this length.
WINDOW = LEAST_WORDS // LEAST_PERIODS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


class SuffixTree:
    """All suffixes of ``words`` (numbers from 0)."""

    def __init__(self, words: list[int]):
        text, size = [*words, -1], len(words) + 1
        begin, end, link, child = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for at, word in enumerate(text):
            waiting += 1
            last = 0
            while waiting:
                if not length:
                    edge = at
                below = child[node].get(text[edge])
                if below is None:
                    child[node][text[edge]] = len(begin)
                    begin.append(at), end.append(size), link.append(0), child.append(None)
                    if last:
                        link[last] = node
                    last = 0
                else:
                    span = (end[below] if end[below] <= at else at + 1) - begin[below]
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[begin[below] + length] == word:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    # The edge is parted: the upper half keeps its place, the new leaf hangs below it.
                    middle = len(begin)
                    begin += [begin[below], at]
                    end += [begin[below] + length, size]
                    link += [0, 0]
                    child += [{text[begin[below] + length]: below, word: middle + 1}, None]
                    child[node][text[edge]] = middle
                    begin[below] += length
                    if last:
                        link[last] = middle
                    last = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.size, self.begin, self.end, self.child = size, begin, end, child

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order (words falling if asked for), and the depth at which each parts from the one before."""
        begin, end, child = self.begin, self.end, self.child
        order, shared, stack, least = [], [], [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            least = min(least, above)
            depth = above + end[node] - begin[node]
            if child[node] is None:
                order.append(self.size - depth)
                shared.append(least)
                least = depth
                continue
            # The end of the text (-1) comes before every word in both orders.
            words = sorted(child[node], key=(lambda w: (w >= 0, -w)) if falling else None)
            stack += [(child[node][word], depth) for word in reversed(words)]
        return np.array(order), np.array(shared)


class CommonExtensions:
    """How many words two suffixes share, in constant time."""

    def __init__(self, order: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [shared.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(order):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for one in np.unique(level):
            at = level == one
            found[at] = np.minimum(self.least[one][low[at]], self.least[one][high[at] - (1 << one)])
        return found


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every suffix the next one that comes earlier in order: there its longest Lyndon word ends."""
    ranks, found, open_ = rank.tolist(), [0] * len(rank), []
    for at, value in enumerate(ranks):
        while open_ and ranks[open_[-1]] > value:
            found[open_.pop()] = at
        open_.append(at)
    return np.array(found)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs of at least two periods, ordered by start and period."""
    size = len(words)
    if size < 2:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(words.tolist())
    order, shared = tree.tour()
    ahead = CommonExtensions(order, shared)
    falling = np.empty(size + 1, np.int64)
    falling[tree.tour(falling=True)[0]] = np.arange(size + 1)
    del tree
    behind = CommonExtensions(*SuffixTree(words[::-1].tolist()).tour())
    found = []
    for rank in (ahead.rank, falling):
        start = np.arange(size)
        stop = _next_smaller(rank)[:size]
        period = stop - start
        right = stop + ahead(start, stop)
        left = start - behind(size - start, size - stop)
        run = right - left >= 2 * period
        found.append(np.stack([left, period, right - left], axis=1)[run])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def _repeated_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that can hold a run: every window of ``WINDOW`` words in them occurs again in the text."""
    if len(words) < LEAST_WORDS:
        return []
    size = len(words) - WINDOW + 1
    hashes = np.zeros(size, np.uint64)
    for step in range(WINDOW):
        hashes = mixed(hashes + words[step : step + size].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(size, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
    return [(a, b + WINDOW - 1) for a, b in zip(edges[::2], edges[1::2]) if b - a + WINDOW - 1 >= LEAST_WORDS]


def long_runs(words: np.ndarray) -> np.ndarray:
    """Runs of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods: start, length and period."""
    found = [np.zeros((0, 3), np.int64)]
    for start, stop in _repeated_stretches(words):
        found.append(find_runs(words[start:stop]) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]


def _collapse(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = WORD.findall(text or "")
        numbers: dict[str, int] = {}
        runs = long_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
        if len(runs):
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = [word for word, gone in zip(words, np.cumsum(dropped)) if not gone]
        else:
            kept = words
        rows.append((len(words), [tuple(map(int, run)) for run in runs], " ".join(kept)))
    return pd.DataFrame(rows, columns=["n_words", "runs", "kept"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Texts with every run cut down to its first period.

    A run is a stretch of words with a smallest period of which it holds at least
    ``LEAST_PERIODS``, and at least ``LEAST_WORDS`` words, and that cannot be extended.  Runs
    may overlap.  Returns for every row of ``documents`` (``doc_id``, ``text``) its
    ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length`` in words, from 0, and
    ``period``; by start, then period) and ``kept``, the other words joined by one space.

    Null and empty texts have no words, no runs and an empty ``kept``.  Rows do not affect
    each other, so repeated rows get the same result.
    """
    collapse = F.pandas_udf(_collapse, "n_words bigint, runs array<struct<start:int, length:int, period:int>>, kept string")
    return documents.select("doc_id", collapse("text").alias("r")).select("doc_id", "r.*")
