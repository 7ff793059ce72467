"""Find benchmark passages inside documents by winnowed fingerprints.

A passage of ``WINDOW`` consecutive words that an item and a document share must
be found, wherever it starts.  Winnowing gives that guarantee cheaply: every
window keeps only the smallest hash of its ``GRAM``-word grams, so neighbouring
windows mostly keep the same one and few hashes per document remain.  Two equal
windows keep the same gram at the same place, so a shared fingerprint says where
the whole window would lie, and comparing the words there settles the match.

Items of fewer than ``WINDOW`` words (but not none) count as one window of their
own length.

Documents are cut into overlapping pieces before anything is exploded, so a very
long text never stands in one array of fingerprints.  The benchmark side is
broadcast in blocks of at most ``BLOCK_WINDOWS`` windows; a larger benchmark means
more blocks, each against all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
GRAM = 4
PIECE = 96
BLOCK_WINDOWS = 200_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The low bits of a gram's hash hold its place in the piece, counted from the end,
# so that the smallest value is also the rightmost of equal grams.
PLACE_BITS = 9
LAST_PLACE = (1 << PLACE_BITS) - 1


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, also where ``use`` needs it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _gram_size(window: int) -> int:
    return min(GRAM, window)


def _merged(values: Column, count: int, merge) -> Column:
    """``merge`` over every run of ``count`` neighbours, in the place of its first; the last ``count - 1`` places are void."""

    def shifted(array: Column, by: int) -> Column:
        return F.slice(array, by + 1, PIECE + WINDOW)

    def double(array: Column, have: int) -> Column:
        if have == count:
            return array
        step = min(have, count - have)
        return once(array, lambda a: double(F.zip_with(a, shifted(a, step), merge), have + step))

    return double(values, 1)


def _grams(piece: Column, size: int) -> Column:
    """A hash for each run of ``size`` words that also holds the run's place."""

    def placed(gram: Column, index: Column) -> Column:
        return F.shiftleft(F.shiftright(gram, PLACE_BITS), PLACE_BITS) + (LAST_PLACE - 1 - index)

    grams = _merged(piece, size, lambda x, y: F.xxhash64(x, y)) if size > 1 else F.transform(piece, lambda word: F.xxhash64(word))
    return F.transform(F.slice(grams, 1, F.size(piece) - size + 1), placed)


def _smallest(piece: Column, window: int) -> Column:
    """The smallest gram of every window of a piece; null if the piece is shorter than a window."""
    size = min(GRAM, window)
    smallest = _merged(_grams(piece, size), window - size + 1, lambda x, y: F.least(x, y))
    return F.when(F.size(piece) >= window, F.slice(smallest, 1, F.size(piece) - window + 1))


def _pieces(table: DataFrame, keep: list[str], window: int) -> DataFrame:
    """One row per piece; every window of the text lies whole in at least one piece."""

    def cut(text_words: Column) -> Column:
        size = F.size(text_words)
        starts = F.sequence(F.lit(0), F.greatest(size - window, F.lit(0)), F.lit(PIECE))
        return F.transform(
            starts,
            lambda s: F.struct(size.alias("n_words"), s.alias("base"), F.slice(text_words, s + 1, PIECE + window - 1).alias("piece")),
        )

    return table.select(*keep, F.explode(once(words(F.col("text")), cut)).alias("part")).select(*keep, "part.*")


def window_lengths(items: DataFrame, window: int = WINDOW) -> list[int]:
    """The lengths of the items' windows: ``window`` and those of shorter items, so at most ``window`` values."""
    sizes = items.select(F.least(F.size(words(F.col("text"))), F.lit(window)).alias("size")).distinct()
    return sorted(row["size"] for row in sizes.collect() if row["size"])


def item_windows(items: DataFrame, lengths: list[int], window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark with their fingerprint and the items that hold them.

    Columns: ``length`` of the window in words, ``print``, ``offset`` of the printed
    gram in the window, ``window`` (its words) and ``items`` (their ids as strings).
    """
    pieces = _pieces(items.select(F.col("item_id").cast("string").alias("item"), "text"), ["item"], window)
    found = []
    for length in lengths:
        whole = pieces.where(F.col("n_words") >= window if length == window else F.col("n_words") == length)
        rows = whole.select("item", "piece", F.posexplode(_smallest(F.col("piece"), length)).alias("start", "least"))
        place = LAST_PLACE - F.col("least").bitwiseAND(LAST_PLACE)
        found.append(
            rows.select(
                F.lit(length).alias("length"),
                F.shiftright("least", PLACE_BITS).alias("print"),
                (place - F.col("start") - 1).cast("int").alias("offset"),
                F.slice("piece", F.col("start") + 1, length).alias("window"),
                "item",
            )
        )
    return reduce(DataFrame.union, found).groupBy("length", "print", "offset", "window").agg(F.collect_set("item").alias("items"))


def _document_prints(documents: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """Winnowed fingerprints of each piece; every document also has one row with a null print."""
    pieces = _pieces(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), ["doc_id", "text_hash"], window)
    kept = [F.when(F.col("base") == 0, F.array(F.lit(None).cast("bigint"))), *[_smallest(F.col("piece"), length) for length in lengths]]
    empty = F.array().cast("array<bigint>")
    least = F.explode(F.array_distinct(F.concat(*[F.coalesce(k, empty) for k in kept])))
    return pieces.select("doc_id", "text_hash", "n_words", "base", "piece", least.alias("least")).select(
        "doc_id", "text_hash", "n_words", "base", "piece",
        F.shiftright("least", PLACE_BITS).alias("print"),
        (LAST_PLACE - F.col("least").bitwiseAND(LAST_PLACE)).cast("int").alias("place"),
    )


def _covered(spans: Column) -> Column:
    """Words covered by the spans ``(start, stop)``, overlaps counted once."""
    zero = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.array_sort(spans),
        zero,
        lambda acc, s: F.struct(
            (acc["total"] + F.greatest(s["stop"] - F.greatest(s["start"], acc["reach"]), F.lit(0))).alias("total"),
            F.greatest(s["stop"], acc["reach"]).alias("reach"),
        ),
        lambda acc: acc["total"],
    )


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the words inside benchmark windows and the items they come from.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Returns ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``n_words``, ``n_hit``, ``items`` (sorted ids as strings).

    A null or empty text has no words and no hits.  Rows that repeat both ``doc_id``
    and text give one row.  Without items, or with items of no words, nothing is hit.
    """
    lengths = window_lengths(items, window)
    if lengths:
        windows = item_windows(items, lengths, window)
    else:
        windows = items.sparkSession.createDataFrame([], "length int, print bigint, offset int, window array<string>, items array<string>")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS)) if lengths else 1
    prints = _document_prints(documents, lengths, window)
    start = F.col("place") - F.col("offset")
    facts = []
    for block in range(blocks):
        part = windows.where(F.pmod("print", F.lit(blocks)) == block)
        joined = prints.join(F.broadcast(part), "print", "left")
        hit = F.col("items").isNotNull() & (start >= 1) & (F.slice("piece", F.greatest(start, F.lit(1)), F.col("length")) == F.col("window"))
        facts.append(
            joined.where(F.col("print").isNull() | hit).select(
                "doc_id", "text_hash", "n_words", "items",
                F.when(hit, F.struct((F.col("base") + start - 1).alias("start"), (F.col("base") + start - 1 + F.col("length")).alias("stop"))).alias("span"),
            )
        )
    return (
        reduce(DataFrame.union, facts)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("doc_id", "text_hash", "n_words", _covered(F.col("spans")).alias("n_hit"), "items")
    )
