"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled texts are a mixture: a known share of them, the class prior, is toxic too.
The risk on clean texts is therefore estimated as the risk of calling unlabelled texts
clean, less the part that the toxic ones among them cause.  That difference cannot truly
be negative; where it becomes so, the classifier has begun to overfit, and the step goes
the other way (the non-negative estimator).

Features say which words, and which first letters of words, occur in a text.  Several
linear classifiers are trained, each in a task of its own on its own bounded sample, and
their scores are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.tables import stored

MEMBERS = 3
TOXIC_TEXTS = 4_000
UNLABELLED_TEXTS = 12_000
FEATURES = 3_000
PREFIXES = (4, 5)
STEPS = 300
CACHED_WORDS = 500_000
# Features of fewer texts in the sample are not looked at.
LEAST_TEXTS = 5
# Pull towards zero, shared among the toxic texts: the fewer there are, the less each feature counts.
DECAY = 0.02

WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word itself and its first letters, marked as such."""
    return [word, *[f"{word[:n]}-" for n in PREFIXES if len(word) >= n]]


def text_features(text: str | None) -> set[str]:
    return {feature for word in set(WORD.findall((text or "").lower())) for feature in word_features(word)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) that minimise the non-negative risk with logistic loss."""
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_toxic, at_unlabelled = toxic @ weights, unlabelled @ weights
        clean_risk = np.logaddexp(0, at_unlabelled).mean() - prior * np.logaddexp(0, at_toxic).mean()
        called_toxic = _sigmoid(at_toxic)
        clean = unlabelled.T @ _sigmoid(at_unlabelled) / len(unlabelled) - prior * (toxic.T @ called_toxic) / len(toxic)
        found = prior * (toxic.T @ (called_toxic - 1)) / len(toxic)
        slope = (found + clean if clean_risk >= 0 else -clean) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _chosen_features(samples: DataFrame) -> list[str]:
    """The features whose share differs most between toxic and unlabelled texts, against the spread by chance."""
    sizes = samples.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("others")).first()
    counts = samples.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("others")
    ).where(F.col("toxic") + F.col("others") >= LEAST_TEXTS)
    shares = F.col("toxic") / max(sizes["toxic"], 1), F.col("others") / max(sizes["others"], 1)
    chance = F.sqrt((shares[0] + shares[1]) / 2 + 1 / max(min(sizes), 1))
    return [row["feature"] for row in counts.orderBy(F.desc(F.abs(shares[0] - shares[1]) / chance), "feature").limit(FEATURES).collect()]


def _fit_member(rows: pd.DataFrame, features: int, prior: float, decay: float) -> np.ndarray:
    toxic = rows["toxic"].to_numpy(bool)
    if not toxic.any() or toxic.all():
        return np.append(np.zeros(features), np.log(prior / (1 - prior)))
    table = np.zeros((len(rows), features), np.float32)
    for row, places in enumerate(rows["places"]):
        table[row, places] = 1
    return fit_non_negative(table[toxic], table[~toxic], prior, decay=decay / toxic.sum())


def fit(documents: DataFrame, labels: DataFrame, decay: float = DECAY) -> list[dict[str, float]]:
    """Classifiers from the texts that ``labels`` calls toxic and a sample of all ``documents``.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    About ``TOXIC_TEXTS`` and ``UNLABELLED_TEXTS`` texts at most are looked at, chosen by a
    hash of the id.  Every member learns from all these toxic texts and from a part of the
    unlabelled ones of its own.  A member sees which of ``FEATURES`` features a text has,
    so long texts need no more room than short ones.  Labels other than toxic serve for the
    class prior only; a document with several labels is toxic if one says so.  Rows that
    repeat an id count as often as they stand.  Without a toxic text every score is the prior.
    """
    documents = documents.select("doc_id", "text")
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = labels.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    prior = min(max((known["toxic"] or 0) / max(known["n"], 1), 0.001), 0.5)
    total = documents.count()

    def drawn(frame: DataFrame, most: int, of: int) -> DataFrame:
        return frame.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * most / max(of, 1))

    # As many ids as TOXIC_TEXTS says.
    toxic = documents.join(F.broadcast(drawn(labels.where("toxic = 1"), TOXIC_TEXTS, known["toxic"] or 0).select("doc_id")), "doc_id")
    sample = toxic.withColumn("toxic", F.lit(True)).union(drawn(documents, UNLABELLED_TEXTS, total).withColumn("toxic", F.lit(False)))
    found = F.pandas_udf(lambda texts: texts.map(lambda text: sorted(text_features(text))), "array<string>")
    samples = stored(sample.select("doc_id", "toxic", found("text").alias("features")), "toxicity_samples")
    chosen = _chosen_features(samples)
    place = {feature: i for i, feature in enumerate(chosen)}
    places = F.pandas_udf(lambda features: features.map(lambda row: [place[f] for f in row if f in place]), "array<int>")
    own = F.array(F.pmod(F.xxhash64("doc_id", F.lit("member")), F.lit(MEMBERS)))
    members = (
        samples.select("toxic", places("features").alias("places"), F.explode(F.when(F.col("toxic"), F.sequence(F.lit(0), F.lit(MEMBERS - 1))).otherwise(own)).alias("member"))
        .groupBy("member")
        .applyInPandas(
            lambda key, rows: pd.DataFrame({"member": key[0], "weights": [_fit_member(rows, len(place), prior, decay)]}), "member bigint, weights array<double>"
        )
    )
    names = [*chosen, ""]
    # FEATURES + 1 numbers per member.
    return [dict(zip(names, row["weights"])) for row in members.orderBy("member").collect()] or [{"": float(np.log(prior / (1 - prior)))}]


def score(text: Column, models: list[dict[str, float]]) -> Column:
    """Toxicity of a whole text from 0 to 1; a null or empty text has the score of one without words."""
    names = sorted({f for model in models for f in model} - {""})
    place = {f: i for i, f in enumerate(names)}
    weights = np.array([[model.get(f, 0.0) for model in models] for f in names]).reshape(len(names), len(models))
    bias = np.array([model.get("", 0.0) for model in models])

    class Places(dict):
        """Features of a word that the models know; words are remembered up to a bound."""

        def __missing__(self, word: str) -> tuple[int, ...]:
            if len(self) >= CACHED_WORDS:
                self.clear()
            found = self[word] = tuple(place[f] for f in word_features(word) if f in place)
            return found

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places = Places()
        for texts in batches:
            sums = np.tile(bias, (len(texts), 1))
            for row, text in enumerate(texts):
                found = set().union(*map(places.__getitem__, set(WORD.findall((text or "").lower()))))
                if found:
                    sums[row] += weights[list(found)].sum(axis=0)
            yield pd.Series(_sigmoid(sums).mean(axis=1))

    return scored(text)
