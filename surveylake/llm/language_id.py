"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram is bound from the vectors of
its letters, each rolled by its place, so that order matters; a text is the sum of its
n-grams.  A language's prototype is the sum of the normalised vectors of its texts, and a
text takes the language whose prototype has the largest cosine with it.  What all
languages have in common is subtracted first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
GRAM = 3
TEXTS_PER_LANGUAGE = 2_000
CHARS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 256
GRAMS_AT_ONCE = 8_192
UNKNOWN = "und"


class TextVectors:
    """Sums of n-gram vectors; the same letters get the same vectors on every machine."""

    def __init__(self, dimensions: int = DIMENSIONS, gram: int = GRAM):
        self.dimensions, self.gram = dimensions, gram
        self.is_letter = np.zeros(0x110000, bool)
        self.known = np.zeros(0x110000, bool)
        self.letters = {32: self._letter(32)}

    def _letter(self, code: int) -> np.ndarray:
        return np.random.default_rng([self.dimensions, code]).choice(np.float32([-1, 1]), self.dimensions)

    def _codes(self, text: str) -> np.ndarray:
        """Code points in lower case; each run of other characters than letters is one space."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        for code in np.unique(codes[~self.known[codes]]) if not self.known[codes].all() else ():
            self.known[code], self.is_letter[code] = True, chr(code).isalpha()
        letter = self.is_letter[codes]
        codes = np.where(letter, codes, 32)
        return codes[letter | np.append(True, letter[:-1])]

    def _bound(self, grams: np.ndarray) -> np.ndarray:
        """One vector for each n-gram of code points."""
        vectors = np.ones((len(grams), self.dimensions), np.float32)
        for place in range(self.gram):
            codes, at = np.unique(grams[:, place], return_inverse=True)
            for code in codes:
                if code not in self.letters:
                    self.letters[code] = self._letter(int(code))
            vectors *= np.roll(np.stack([self.letters[code] for code in codes]), self.gram - 1 - place, axis=1)[at]
        return vectors

    def _sum(self, texts: list[str]) -> np.ndarray:
        owners, keys = [], []
        for owner, text in enumerate(texts):
            codes = self._codes(text).astype(np.int64)
            count = len(codes) - self.gram + 1
            if count > 0:
                keys.append(sum(codes[place : place + count] << 21 * (self.gram - 1 - place) for place in range(self.gram)))
                owners.append(np.full(count, owner))
        if not keys:
            return np.zeros((len(texts), self.dimensions), np.float32)
        at, grams = pd.factorize(np.concatenate(keys))
        owners, sums = np.concatenate(owners), np.zeros((len(texts), self.dimensions), np.float32)
        places = np.stack([grams >> 21 * (self.gram - 1 - place) & 0x1FFFFF for place in range(self.gram)], axis=1)
        # A text in a script of many letters has nearly as many n-grams as letters, each with a vector.
        order = np.argsort(at, kind="stable")
        bounds = np.searchsorted(at[order], np.arange(0, len(grams) + GRAMS_AT_ONCE, GRAMS_AT_ONCE))
        for start, first, last in zip(range(0, len(grams), GRAMS_AT_ONCE), bounds, bounds[1:]):
            bound, some = self._bound(places[start : start + GRAMS_AT_ONCE]), order[first:last]
            counts = np.bincount(owners[some] * len(bound) + at[some] - start, minlength=len(texts) * len(bound))
            sums += counts.reshape(len(texts), -1).astype(np.float32) @ bound
        return sums

    def of(self, texts: list[str | None]) -> np.ndarray:
        """One vector per text, zero for texts without letters; long texts are summed piece by piece."""
        sums = np.zeros((len(texts), self.dimensions), np.float32)
        owners, pieces, chars = [], [], 0
        for owner, text in enumerate(texts):
            for start in range(0, len(text or ""), CHARS_AT_ONCE):
                piece = text[start : start + CHARS_AT_ONCE]
                if pieces and (chars + len(piece) > CHARS_AT_ONCE or len(pieces) == TEXTS_AT_ONCE):
                    np.add.at(sums, owners, self._sum(pieces))
                    owners, pieces, chars = [], [], 0
                owners.append(owner)
                pieces.append(piece)
                chars += len(piece)
        if pieces:
            np.add.at(sums, owners, self._sum(pieces))
        return sums


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_prototypes(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A prototype per language from ``doc_id``, ``text`` and ``lang``; null languages and texts are left out.

    A language with more than ``per_language`` texts gives about that many, chosen by a hash of the id.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count().select("lang", (F.lit(float(per_language)) / F.col("count")).alias("part"))
    drawn = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("part") * 1_000_000)

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, sums = TextVectors(), {}
        for batch in batches:
            units = _unit(vectors.of(batch["text"].tolist()))
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + units[rows].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": list(sums.values())})

    parts = drawn.select("lang", "text").mapInPandas(partial_sums, "lang string, total array<double>")
    totals = (
        parts.select("lang", F.posexplode("total").alias("place", "value"))
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("total"))
    )
    # One vector per language.
    return {row["lang"]: np.array(row["total"], np.float32) for row in totals.orderBy("lang").collect()}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang`` and ``score`` (cosine with its prototype, 0 to 1) of a text.

    A text that is null or has no letter gets the language ``und`` and score 0, as does
    every text if there are no prototypes.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    known = _unit(np.stack(list(prototypes.values()))) if prototypes else np.zeros((0, DIMENSIONS), np.float32)
    common = known.mean(axis=0) if len(known) > 1 else np.zeros(DIMENSIONS, np.float32)
    centred = _unit(known - common)

    @F.pandas_udf("lang string, score double")
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = TextVectors()
        for texts in batches:
            sums = vectors.of(texts.tolist())
            blank = np.array([not any(map(str.isalpha, text or "")) for text in texts], bool)
            if not len(centred):
                blank[:] = True
            units = _unit(sums)
            near = np.hstack([_unit(units - common) @ centred.T, np.full((len(texts), 1), -2, np.float32)])
            best = np.where(blank, len(centred), near.argmax(axis=1))
            score = np.where(blank, 0, near[np.arange(len(best)), best])
            yield pd.DataFrame({"lang": names[best], "score": np.clip(score, 0, 1).astype(float)})

    return compare(text)
