"""Phrases whose words stand together more often than chance would have it, per language.

Every run of words has a fingerprint, taken from prefix polynomials over the words of a
text.  Runs are counted by fingerprint, together with a pointer to one text that holds the
run; only phrases that turn out frequent are read from their text, where the fingerprint
is computed again.

A phrase cannot be more frequent than its parts.  Runs of one more word are therefore
counted only where both parts are frequent, which a bit map of fixed size tells; what it
lets through too much is counted exactly and dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.llm.dart_minhash import mixed
from surveylake.llm.tables import row_key, stored
from surveylake.llm.word_hashes import Words, byte_class, find_words, run_hashes

LONGEST = 5
FREQUENT_FROM = 100
FIRST = 2_000
UNKNOWN = "und"
COUNTED_AT_ONCE = 1 << 20
FILTER_BITS = 1 << 26
BITMAP = 1 << 15
BROADCAST_PHRASES = 500_000
RANKED_APART = 64

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
IN_WORDS = byte_class(b" \t" + PIECE_ENDS)
ENDS_PIECE = ~byte_class(PIECE_ENDS)
RUNS = pa.schema({"size": pa.int32(), "print": pa.int64(), "check": pa.int16(), "lang": pa.string(), "times": pa.int64(), "document": pa.int64()})


def _language_hashes(names) -> np.ndarray:
    return pd.util.hash_array(np.array(names, object), categorize=False)


def _within_pieces(words: Words) -> Words:
    """The same words, with the number of their piece in place of that of their text."""
    # Texts are joined by line feeds, which end pieces.
    return words._replace(text=np.searchsorted(np.flatnonzero(ENDS_PIECE[words.data]), words.start))


def _fingerprints(words: Words, count: int, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and fingerprints of runs; those of different languages differ."""
    first, hashed = run_hashes(words, count)
    return first, mixed(hashed ^ language[first])


def _maybe(filter_bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = fingerprints % np.uint64(FILTER_BITS)
    return (filter_bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _portions(batch: pa.RecordBatch) -> Iterator[pd.DataFrame]:
    """The rows of ``batch`` in parts of about ``COUNTED_AT_ONCE`` bytes of text; only one part at a time is copied."""
    part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // COUNTED_AT_ONCE
    for at, stop in pairwise(np.flatnonzero(np.diff(part, prepend=-1, append=-1))):
        yield batch.slice(at, stop - at).to_pandas()


def _count_runs(count: int, filter_bits: np.ndarray | None):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in _portions(batch)):
            found = find_words(list(rows["text"]), IN_WORDS)
            codes, names = pd.factorize(rows["lang"])
            language = _language_hashes(names)[codes[found.text]]
            pieces = _within_pieces(found)
            first, prints = _fingerprints(pieces, count, language)
            if filter_bits is not None:
                shorter, of = _fingerprints(pieces, count - 1, language)
                frequent = np.zeros(len(found.text), bool)
                frequent[shorter] = _maybe(filter_bits, of)
                both = frequent[first] & frequent[first + 1]
                first, prints = first[both], prints[both]
            prints, at, times = np.unique(prints, return_index=True, return_counts=True)
            at = first[at]
            yield pa.RecordBatch.from_pydict({
                "size": np.full(len(at), count), "print": prints.view(np.int64), "check": _checks(found, at, count),
                "lang": pa.array(names, pa.string()).take(pa.array(codes[found.text[at]])), "times": times,
                "document": rows["document"].to_numpy()[found.text[at]],
            }, RUNS)
            if count == 1:
                words, none = np.bincount(codes[found.text], minlength=len(names)), np.zeros(len(names), np.int64)
                yield pa.RecordBatch.from_pydict({"size": none, "print": none, "check": none, "lang": names, "times": words, "document": none}, RUNS)

    return counted


def _checks(words: Words, first: np.ndarray, count: int) -> np.ndarray:
    """A second, short hash of the runs from ``first`` on, which tells apart runs that share a fingerprint by chance."""
    check = np.zeros(len(first), np.uint64)
    for step in range(count):
        check = mixed(check + words.hash[first + step])
    return (check >> np.uint64(48)).astype(np.uint16).view(np.int16)


def _filter_of(frequent: DataFrame) -> np.ndarray:
    """A bit map over all fingerprints in ``frequent``, of ``FILTER_BITS`` bits whatever their number."""
    place = F.pmod(F.col("print"), F.lit(FILTER_BITS))
    maps = frequent.groupBy(F.expr(f"pmod(print, {FILTER_BITS}) DIV {BITMAP}").alias("map")).agg(F.bitmap_construct_agg(place % BITMAP).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():
        found[row["map"] * BITMAP // 8 :][: BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return found


def _read_phrases(longest: int):
    part = "struct<words:int, first:bigint, rest:bigint>"

    @F.pandas_udf(f"array<struct<print:bigint, phrase:string, cuts:array<{part}>>>")
    def read(texts: pd.Series, langs: pd.Series, wanted: pd.Series) -> pd.Series:
        """The phrases of a text that have the ``wanted`` fingerprints, and the fingerprints of their parts."""
        phrases = []
        for text, lang, prints in zip(texts, langs, wanted):
            found = find_words([text], IN_WORDS)
            pieces, language = _within_pieces(found), np.full(len(found.text), _language_hashes([lang])[0], np.uint64)
            runs = {}
            for count in range(1, longest + 1):
                runs[count] = np.zeros(len(found.text), np.int64)
                first, hashed = _fingerprints(pieces, count, language)
                runs[count][first] = hashed.view(np.int64)
            rows = []
            for count in range(2, longest + 1):
                at = np.flatnonzero(np.isin(runs[count], prints))
                _, once = np.unique(runs[count][at], return_index=True)
                for first in at[once]:
                    words = [found.data[a:b].tobytes().decode() for a, b in zip(found.start[first : first + count], found.end[first : first + count])]
                    cuts = [{"words": k, "first": int(runs[k][first]), "rest": int(runs[count - k][first + k])} for k in range(1, count)]
                    rows.append({"print": int(runs[count][first]), "phrase": " ".join(words), "cuts": cuts})
            phrases.append(rows)
        return pd.Series(phrases, index=texts.index)

    return read


def find_collocations(documents: DataFrame, frequent_from: int = FREQUENT_FROM, longest: int = LONGEST, first: int = FIRST) -> DataFrame:
    """The ``first`` best phrases of every language, of two to ``longest`` words.

    ``documents`` has ``text`` and ``lang``, and ``doc_id``, which only tells rows apart.
    Words are parted by spaces and tabs, phrases do not reach over punctuation or line
    ends, and A-Z count as lower case.  Returns ``lang``, ``rank``, ``phrase``, ``a`` (its
    occurrences, overlapping ones included), ``l`` and ``r`` (those of its two parts), ``n``
    (words of the language) and ``score``, a thousand times the ratio of ``a`` to what
    chance would give.  The cut into parts that gives the lowest score counts; of equal
    ones the earliest.  A phrase goes if some longer one is as frequent.  Ties in score
    are ranked by ``a``, then by the phrase.

    A null language is ``und``.  Null and empty texts have no words.  Repeated rows count
    as often as they stand in the table.
    """
    texts = documents.select(
        F.col("text").cast("binary").alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.xxhash64(row_key("doc_id", "lang", "text")).alias("document")
    ).where("text IS NOT NULL")
    levels, known = [], None
    for count in range(1, longest + 1):
        runs = texts.mapInArrow(_count_runs(count, known), "size int, print bigint, check smallint, lang string, times bigint, document bigint")
        counted = runs.groupBy("size", "print", "check", "lang").agg(F.sum("times").alias("a"), F.min("document").alias("document"))
        levels.append(stored(counted.where(F.col("a") >= frequent_from), "frequent_phrases"))
        if count < longest:
            known = _filter_of(levels[-1].where("size > 0"))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    phrases = levels[1] if longest > 1 else levels[0].limit(0)
    for level in levels[2:]:
        phrases = phrases.union(level)

    wanted = phrases.groupBy("document").agg(F.collect_list("print").alias("wanted"))
    if phrases.count() <= BROADCAST_PHRASES:
        wanted = F.broadcast(wanted)
    read = texts.join(wanted, "document").select("lang", F.explode(_read_phrases(longest)("text", "lang", "wanted")).alias("p"))
    read = stored(read.select("lang", "p.*").dropDuplicates(["print"]).join(phrases.select("print", "a"), "print"), "phrases")

    # A phrase inside any longer one that is as frequent is also inside one of a single word more.
    longer = read.select("a", F.explode(F.array(F.col("cuts")[F.size("cuts") - 1]["first"], F.col("cuts")[0]["rest"])).alias("print"))
    longer = longer.groupBy("print").agg(F.max("a").alias("longer"))
    alone = read.join(longer, "print", "left").where("longer IS NULL OR longer < a").select("print", "lang", "phrase", "a", "cuts")
    part = counts.where("size > 0").select("print", F.col("a").alias("part"))
    words = F.broadcast(levels[0].where("size = 0").select("lang", F.col("a").alias("n")))
    cut = (
        alone.select("print", "lang", "phrase", "a", F.inline("cuts"))
        .join(part.select(F.col("print").alias("first"), F.col("part").alias("l")), "first")
        .join(part.select(F.col("print").alias("rest"), F.col("part").alias("r")), "rest")
        .join(words, "lang")
        .withColumn("score", F.expr(
            "(1000BD * CAST(a AS DECIMAL(15)) * CAST(n AS DECIMAL(17))) DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))"
        ))
    )
    lowest = F.row_number().over(Window.partitionBy("print").orderBy("score", "words"))
    scored = cut.withColumn("cut", lowest).where("cut = 1").drop("cut", "words", "first", "rest")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranked in parts first, so that no task sorts all phrases of a language.
    apart = scored.withColumn("part", F.pmod("print", F.lit(RANKED_APART)))
    apart = apart.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= first)
    ranked = apart.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(F.col("rank") <= first)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
