"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text, ordered by its end.
Dynamic programming over the ends keeps the best score and, instead of the path, only
its number of pieces.  Ties go as in the tokenizer: of equal scores, the piece that
starts first wins.  A character that no piece covers costs a penalty below the worst
piece and counts as its UTF-8 bytes.

No piece holds a space mark after another character, or a newline, so a text is counted
word by word, and words seen before are looked up.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000
PIECE_FILE = "piece_bpe_32k.model"

Vocabulary = tuple[tuple[str, float], ...]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Pieces and scores of a piece model, without control and byte pieces; by default of the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in normal)


class PieceCounter(dict):
    """Number of pieces per word; remembers words up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.pieces = dict(vocabulary)
        inner = [piece for piece in self.pieces if "\n" in piece or MARK in piece.lstrip(MARK)]
        if inner:
            raise ValueError(f"pieces that reach over a word's start: {inner[:3]}")
        self.single = {piece for piece in self.pieces if len(piece) == 1}
        self.unknown = min(self.pieces.values()) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.words = re.compile(f"{MARK}+[^{MARK}\\n]*|[^{MARK}\\n]+|\\n")

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self._count(word) if self.single.issuperset(word) else self._count_with_unknown(word)
        return count

    def _count(self, word: str) -> int:
        """Every character is a piece, so every end is reached."""
        best, count, at = [0.0] * (len(word) + 1), [0] * (len(word) + 1), -1
        for last, (length, score) in self.matches.iter(word):
            start = last + 1 - length
            found = best[start] + score
            if last != at or found > best[last + 1]:
                best[last + 1], count[last + 1], at = found, count[start] + 1, last
        return count[-1]

    def _count_with_unknown(self, word: str) -> int:
        matches: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self.matches.iter(word):
            matches[last].append(match)
        best, count = [0.0], [0]
        for last, char in enumerate(word):
            steps = [(best[last + 1 - length] + score, count[last + 1 - length] + 1) for length, score in matches[last]]
            if char not in self.single:
                steps.append((best[last] + self.unknown, count[last] + len(char.encode("utf-8", "replace"))))
            score, pieces = max(steps, key=lambda step: step[0])
            best.append(score)
            count.append(pieces)
        return count[-1]

    def of(self, text: str | None) -> int:
        """Tokens of a text, with the space mark that tokenizers put first; none for a null or empty text."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words.findall(MARK + text.replace(" ", MARK))))


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: Vocabulary) -> PieceCounter:
    """Kept by a Python worker from task to task."""
    return PieceCounter(vocabulary)


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of a whole text; 0 if it is null or empty."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.of(text) for text in texts], dtype="int64")

    return counted(text)
