"""Find license wordings in texts by the diagonals on which they line up.

Every run of ``RUN`` words of a text is hashed and looked up among the runs of the
templates.  A hit says where in the text the template would have to begin: its diagonal.
Runs of one occurrence vote for the same diagonal, or for neighbouring ones where words were
added or left out, so that diagonals close to each other are merged.  What gathers enough
votes is then compared with the text word by word.  A template of fewer words than a run,
such as the name of a license, is one run of its own length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.llm.tables import row_key, stored
from surveylake.llm.word_hashes import LETTERS_AND_DIGITS, LOWER, find_words, portions, run_hashes

RUN = 5
# Words that may be missing or added between two parts of one occurrence.
DRIFT = 8
# Share of a template's runs that must vote before it is compared, and of its words that must stand in place.
VOTES = 0.25
IN_PLACE = 0.8
BROADCAST_PLACES = 2_000_000

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPAN = "array<struct<template:int, start:int, stop:int, share:double>>"


def template_words(text: str | bytes | None) -> list[bytes]:
    """Words as they are compared: digits, letters (A-Z in lower case) and anything beyond ASCII."""
    data = text.encode() if isinstance(text, str) else text or b""
    return WORD.findall(LOWER[np.frombuffer(data, np.uint8)].tobytes())


def _rolling(lengths: list[int]):
    @F.arrow_udf("struct<words:int, runs:array<bigint>>")
    def hashes(texts: pa.Array) -> pa.Array:
        """The runs of all ``lengths`` from every word on, one length after the other; a run past the end is 0."""
        counts, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in portions(pd.DataFrame({"text": texts.to_pylist()})):
            words = find_words(list(part["text"]), LETTERS_AND_DIGITS)
            count = np.bincount(words.text, minlength=len(part))
            runs = np.zeros(len(lengths) * len(words.text), np.int64)
            # The part of a text begins where those of the texts before it end.
            before = (np.cumsum(count) - count)[words.text]
            place = before * (len(lengths) - 1) + np.arange(len(words.text))
            for row, length in enumerate(lengths):
                first, hashed = run_hashes(words, length)
                runs[place[first] + row * count[words.text[first]]] = hashed.view(np.int64)
            counts.append(count)
            values.append(runs)
        counts = np.concatenate(counts)
        ends = np.append(0, np.cumsum(counts * len(lengths))).astype(np.int32)
        runs = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))
        return pa.StructArray.from_arrays([pa.array(counts.astype(np.int32)), runs], ["words", "runs"])

    # Otherwise filters on the runs are pushed below the function, which then runs twice.
    return hashes.asNondeterministic()


def _drop_worse(spans: list[tuple]) -> list[tuple]:
    """Where wordings of different templates lie over each other, the ones that fit less well go."""
    kept: list[tuple] = []
    for span in sorted(spans, key=lambda s: (-s[3], s[1] - s[2], s)):
        if not any(span[1] < other[2] and other[1] < span[2] and span[3] < other[3] for other in kept):
            kept.append(span)
    return sorted(kept, key=lambda s: (s[1], s[0]))


def _compare(wordings: list[list[bytes]], whole: set[int]):
    @F.pandas_udf(f"n_words bigint, spans {SPAN}")
    def compare(texts: pd.Series, candidates: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, candidates):
            words, exact, loose = template_words(text), [], []
            for place in places if places is not None else ():
                template, wording = place["template"], wordings[place["template"]]
                equal = np.zeros(len(wording), bool)
                for diagonal in place["diagonals"]:
                    low, high = max(0, -diagonal), min(len(wording), len(words) - diagonal)
                    equal[low:high] |= [a == b for a, b in zip(wording[low:high], words[diagonal + low : diagonal + high])]
                share = float(equal.mean())
                if share >= (1 if template in whole else IN_PLACE):
                    (exact if template in whole else loose).append((template, int(place["start"]), int(place["stop"]), share))
            rows.append((len(words), sorted(exact, key=lambda s: s[1]) + _drop_worse(loose)))
        return pd.DataFrame(rows, columns=["n_words", "spans"])

    return compare


def find_wordings(documents: DataFrame, phrases: Sequence[tuple[str, str]], templates: Sequence[tuple[str, str]]) -> DataFrame:
    """Where texts hold ``phrases`` word for word, and ``templates`` with few changes.

    Both are pairs of a label and a wording.  Returns for every row of ``documents``
    (``doc_id``, ``text``) its ``doc_id``, ``n_words`` and ``spans``: arrays of ``label``,
    ``phrase`` (true for phrases), ``start`` and ``stop`` (words, from 0) and ``share`` (of
    the wording's words that stand in place).  All places of a phrase are listed, also
    overlapping ones.

    Null and empty texts have no words and no spans, and a wording without words is never
    found.  Rows that repeat or share an id each get their own result.
    """
    labelled = [(label, template_words(text), True) for label, text in phrases]
    labelled += [(label, template_words(text), False) for label, text in templates]
    labelled = [(label, words, phrase) for label, words, phrase in labelled if words]
    size = [len(words) if phrase else min(RUN, len(words)) for _, words, phrase in labelled]
    lengths = sorted(set(size)) or [RUN]
    runs = []
    for number, (_, words, phrase) in enumerate(labelled):
        found = find_words([b" ".join(words)], LETTERS_AND_DIGITS)
        first, hashed = run_hashes(found, size[number])
        need = max(1, int(np.ceil(VOTES * len(first))))
        runs += [
            (int(h), number, int(at), size[number], 0 if phrase else DRIFT, need)
            for at, h in zip(first, hashed.view(np.int64))
        ]
    spark = documents.sparkSession
    # As many rows as the templates have words.
    index = spark.createDataFrame(runs, "hash bigint, template int, at int, length int, drift int, need int")

    keyed = documents.select("doc_id", F.col("text").cast("binary").alias("text"), row_key("doc_id", "text").alias("key"))
    rolled = keyed.select("key", _rolling(lengths)("text").alias("r")).select("key", F.col("r.words").alias("n"), F.col("r.runs").alias("runs"))
    places = rolled.select("key", "n", F.posexplode("runs").alias("place", "hash"))
    hits = places.join(F.broadcast(index), "hash").withColumn("place", F.expr("CAST(place % n AS INT)"))
    diagonals = hits.groupBy("key", "template", "drift", "need", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("start"), F.max(F.col("place") + F.col("length")).alias("stop")
    )
    # One text's diagonals of one template are never more than its words.
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift")
    merged = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("group", F.sum("apart").over(along))
        .groupBy("key", "template", "group", "need")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("stop").alias("stop"), F.collect_list("diagonal").alias("diagonals"))
        .where("votes >= need")
    )
    candidates = stored(
        merged.groupBy("key").agg(F.collect_list(F.struct("template", "start", "stop", "diagonals")).alias("places")), "license_places"
    )
    held = candidates.agg(F.sum(F.expr("aggregate(places, 0L, (n, p) -> n + size(p.diagonals))"))).first()[0] or 0
    compared = keyed.join(F.broadcast(candidates) if held <= BROADCAST_PLACES else candidates, "key", "left").select(
        "doc_id", _compare([words for _, words, _ in labelled], {i for i, x in enumerate(labelled) if x[2]})("text", "places").alias("found")
    )
    names = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(phrase).alias("phrase")) for label, _, phrase in labelled])
    spans = F.transform("found.spans", lambda s: F.struct(
        names[s.template].label.alias("label"), names[s.template].phrase.alias("phrase"), s.start.alias("start"), s.stop.alias("stop"), s.share.alias("share")
    )) if labelled else F.expr("CAST(array() AS array<struct<label:string, phrase:boolean, start:int, stop:int, share:double>>)")
    return compared.select("doc_id", "found.n_words", spans.alias("spans"))
