"""Remove passages that already stand earlier in the collection, to the byte.

A byte goes if a string of ``SPAN`` bytes around it also starts earlier: in a document of
smaller id, or further up in the same one.  Whether two such strings are equal is decided
by sorting suffixes, as a suffix array does, but only suffixes that may repeat are sorted.

Every string of ``SPAN`` bytes is filed under the smallest hash among its short grams, its
anchor.  Equal strings have equal anchors at the same place, so an anchor that occurs once
settles all strings filed under it.  Under the other anchors, suffixes are sorted in two
ways (deep-shallow sorting): multikey quicksort splits them by eight bytes at a time down
to a shallow depth, and the groups that still agree go into blind tries, which branch where
a suffix first differs from the group's first one.

An anchor of more than ``SORTED_TOGETHER`` strings, as in a notice that every other document
carries, is sorted in blocks of about that many.  Strings that are the earliest of their block
are then compared by digest between blocks, of which each holds a string at most once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.dart_minhash import mixed
from surveylake.llm.tables import stored

SPAN = 100
GRAM = 32
SHALLOW = 16
SORTED_TOGETHER = 100_000
STRINGS_OF_CONTEXT = 50_000
SUFFIXES_AT_ONCE = 60_000
STRINGS_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 500
PLACE_BITS = 30
BROADCAST_DOCUMENTS = 1_000_000
BASE = 0x9E3779B97F4A7C15


def _text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def anchors(data: np.ndarray, span: int = SPAN, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The anchors of a text: hash, place, and first and last start of the strings filed under each."""
    strings = len(data) - span + 1
    if strings < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    parts = []
    for at in range(0, strings, STRINGS_AT_ONCE):
        hashes, place, first = _anchors_of_part(data[at : at + STRINGS_AT_ONCE + span - 1], span, gram)
        parts.append((hashes, place + at, first + at))
    hashes, place, first = map(np.concatenate, zip(*parts))
    new = np.append(True, place[1:] != place[:-1])
    first = first[new]
    return hashes[new], place[new], first, np.append(first[1:], strings) - 1


def shared_anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of a text, with neighbours of the same hash as one, of place -1.

    In repetitive text, such as a line of dashes, nearly every string has an anchor of its own;
    together they need no more room than the text.
    """
    hashes, place, first, last = anchors(data)
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    begin = first[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(first) else first
    part = (first - begin) // STRINGS_OF_CONTEXT
    at = np.flatnonzero(new | (np.append(0, part[:-1])[: len(part)] != part))
    many = np.diff(np.append(at, len(hashes))) > 1
    return hashes[at], np.where(many, -1, place[at]), first[at], last[np.append(at[1:], len(hashes)) - 1] if len(at) else last


def _anchors_of_part(data: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, ...]:
    hashes, have = data.astype(np.uint64) + np.uint64(1), 1
    single = hashes
    for bit in bin(gram)[3:]:
        power = np.uint64(pow(BASE, have, 1 << 64))
        hashes, have = hashes[:-have] * power + hashes[have:], have * 2
        if bit == "1":
            hashes, have = hashes[:-1] * np.uint64(BASE) + single[have : have + len(hashes) - 1], have + 1
    hashes = mixed(hashes)
    least = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    have, wanted = 1, span - gram + 1
    while have < wanted:
        step = min(have, wanted - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return hashes[place[first]].view(np.int64), place[first], first


def _split(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and keys, and the number of the finer group for each place in that order."""
    order = np.lexsort((*keys[::-1], group))
    new = np.zeros(len(order), bool)
    for values in (group, *keys):
        sorted_values = values[order]
        new[1:] |= sorted_values[1:] != sorted_values[:-1]
    return order, np.cumsum(new)


def equal_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, span: int = SPAN) -> np.ndarray:
    """For each suffix, one suffix of its group with the same first ``span`` bytes, the same for all equal ones."""
    same = np.arange(len(starts))
    active = same

    def alone(order: np.ndarray, finer: np.ndarray) -> np.ndarray:
        return np.bincount(finer)[finer] == 1

    for depth in range(0, SHALLOW, 8):
        words = np.lib.stride_tricks.sliding_window_view(data, 8)[starts[active] + depth].copy().view(np.uint64)[:, 0]
        order, finer = _split(group, words)
        many = ~alone(order, finer)
        active, group = active[order][many], finer[many]
    suffixes = np.lib.stride_tricks.sliding_window_view(data, span)
    while len(active):
        order, group = _split(group)
        active = active[order]
        leader = active[np.searchsorted(group, group)]
        differs = suffixes[starts[active]] != suffixes[starts[leader]]
        branch = differs.argmax(axis=1)
        equal = ~differs[np.arange(len(active)), branch]
        same[active[equal]] = leader[equal]
        active, leader, branch, group = active[~equal], leader[~equal], branch[~equal], group[~equal]
        if len(active):
            order, finer = _split(group, branch, data[starts[active] + branch])
            many = ~alone(order, finer)
            active, group = active[order][many], finer[many]
    return same


def _find_anchors(texts: pd.Series) -> pd.DataFrame:
    found = [shared_anchors(_text_bytes(text)) for text in texts]
    return pd.DataFrame({
        "hash": [x[0] for x in found], "first": [x[2] for x in found], "strings": [x[3] - x[2] + 1 for x in found], "again": [x[1] < 0 for x in found],
    })


def _cut_contexts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The contexts of a few texts at a time, since they are several times as long as the texts."""
    for texts, wanted in batches:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            yield _contexts(texts[at : at + TEXTS_AT_ONCE], wanted[at : at + TEXTS_AT_ONCE])


def _contexts(texts: pd.Series, wanted: pd.Series) -> pd.DataFrame:
    """What the strings under the wanted anchors (known by their first start) cover."""
    cut = []
    for text, firsts in zip(texts, wanted):
        data = _text_bytes(text)
        found = shared_anchors(data)
        hashes, place, first, last = (values[np.isin(found[2], firsts)] for values in found)
        data = data.tobytes()
        cut.append((hashes, place.astype(np.int32), first.astype(np.int32), [data[a : b + SPAN] for a, b in zip(first, last)]))
    return pd.DataFrame(cut, columns=["hash", "place", "first", "context"])


def _anchor_places(context: bytes) -> np.ndarray:
    """How far from its start each string of a context has its anchor."""
    _, place, first = _anchors_of_part(np.frombuffer(context, np.uint8), SPAN, GRAM)
    starts = np.arange(len(context) - SPAN + 1)
    return place[np.searchsorted(first, starts, "right") - 1] - starts


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings that stand earlier, as runs of their starts; of parted anchors also the other strings, with their text."""
    data = np.frombuffer(b"".join(rows["context"]), np.uint8)
    length = rows["context"].str.len().to_numpy()
    count = length - SPAN + 1
    row = np.repeat(np.arange(len(rows)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    starts = (np.cumsum(length) - length)[row] + step
    first, place = rows["first"].to_numpy(), rows["place"].to_numpy()
    _, anchor = np.unique(rows["hash"].to_numpy(), return_inverse=True)
    # Equal strings have their anchor at the same distance.
    distance = (place - first)[row] - step
    for many in np.flatnonzero(place < 0):
        distance[row == many] = _anchor_places(rows["context"].iloc[many])
    same = equal_suffixes(data, starts, anchor[row] * SPAN + distance)
    order = np.lexsort((first[row] + step, rows["text_hash"].to_numpy()[row], rows["doc_id"].to_numpy()[row], same))
    leads = np.append(True, same[order[1:]] != same[order[:-1]])
    earliest = np.empty(len(order), np.int64)
    earliest[order] = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    # A row that repeats id and text has its strings at the same place, which is not a later one.
    later = np.zeros(len(order), bool)
    for values in (first[row] + step, rows["text_hash"].to_numpy()[row], rows["doc_id"].to_numpy()[row]):
        later |= values != values[earliest]

    def runs(strings: np.ndarray, with_text: bool) -> pd.DataFrame:
        next_in_row = np.append(row[1:] == row[:-1], False)
        begins = np.flatnonzero(strings & ~(np.append(False, strings[:-1]) & np.append(False, next_in_row[:-1])))
        ends = np.flatnonzero(strings & ~(np.append(strings[1:], False) & next_in_row))
        return pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy()[row[begins]], "text_hash": rows["text_hash"].to_numpy()[row[begins]],
            "start": first[row[begins]] + step[begins], "stop": first[row[ends]] + step[ends] + SPAN,
            "text": [data[a : b + SPAN].tobytes() for a, b in zip(starts[begins], starts[ends])] if with_text else None,
        })

    return pd.concat([runs(later, False), runs(~later & rows["parted"].to_numpy(bool)[row], True)], ignore_index=True)


def _sort_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rest: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        rest.append(batch)
        size += int(batch["context"].str.len().sum()) - (SPAN - 1) * len(batch)
        if size >= SUFFIXES_AT_ONCE:
            rows = pd.concat(rest, ignore_index=True)
            last = (rows["hash"] == rows["hash"].iloc[-1]) & (rows["block"] == rows["block"].iloc[-1])
            if not last.all():
                yield _repeats(rows[~last].reset_index(drop=True))
                rows = rows[last]
            rest, size = [rows], int(rows["context"].str.len().sum()) - (SPAN - 1) * len(rows)
    if rest:
        yield _repeats(pd.concat(rest, ignore_index=True))


def _keep_rest(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, copy, runs in zip(texts, copies, spans):
        data = _text_bytes(text)
        gone = np.zeros(len(data) + 1, np.int32)
        if copy and len(data) >= SPAN:
            runs = [{"start": 0, "stop": len(data)}]
        for run in runs if runs is not None else ():
            gone[run["start"]] += 1
            gone[run["stop"]] -= 1
        removed = np.cumsum(gone[:-1]) > 0
        begins = int((removed & ~np.append(False, removed[:-1])[: len(removed)]).sum())
        rows.append((len(data), int(removed.sum()), begins, data[~removed].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_spans(documents: DataFrame) -> DataFrame:
    """Whole texts without the bytes that repeat an earlier string of ``SPAN`` bytes.

    ``documents`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the other bytes.  A cut
    may fall inside a character, so ``kept`` is binary.

    A null text is empty; texts shorter than ``SPAN`` stay whole.  Strings are compared on
    the input, not on what is left.  Rows that share an id but not the text are ordered by
    a hash of the text; a null id comes first.  Rows that repeat both id and text are one
    document and get the same result.
    """
    order = F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id")
    # A second hash keeps different texts apart that share the first one by chance.
    keyed = documents.select(
        order, F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit("text"), "text").alias("check")
    )
    key = ["doc_id", "text_hash"]

    # Of equal texts only the first can hold anything new.
    first = keyed.groupBy("text_hash", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id <> last_id")
    copies = stored(keyed.select(*key, "check").join(first, ["text_hash", "check"]).where("doc_id <> first_id").select(*key).distinct(), "copied_texts")
    originals = keyed.join(_small(copies), key, "left_anti")
    find = F.pandas_udf(_find_anchors, "hash array<bigint>, first array<int>, strings array<int>, again array<boolean>")
    found = stored(originals.select("doc_id", find("text").alias("a")).select("doc_id", F.arrays_zip("a.hash", "a.first", "a.strings", "a.again").alias("a")), "anchors")
    filed = found.select("doc_id", F.inline("a"))
    shared = stored(
        filed.groupBy("hash").agg(F.count("*").alias("places"), F.sum("strings").alias("strings"), F.max("again").alias("again")).where("places > 1 OR again"),
        "shared_anchors",
    )
    wanted = filed.join(shared.select("hash"), "hash").groupBy("doc_id").agg(F.collect_set("first").alias("wanted"))
    cut = F.pandas_udf(_cut_contexts, "hash array<bigint>, place array<int>, first array<int>, context array<binary>")
    crowded = _small(shared.where(F.col("strings") > SORTED_TOGETHER).select("hash", F.ceil(F.col("strings") / SORTED_TOGETHER).alias("blocks")))
    contexts = (
        originals.join(wanted, "doc_id")
        .select(*key, cut("text", "wanted").alias("c"))
        .select(*key, F.inline(F.arrays_zip("c.hash", "c.place", "c.first", "c.context")))
        .join(crowded, "hash", "left")
        .withColumns({"parted": F.col("blocks").isNotNull(), "block": F.coalesce(F.pmod(F.xxhash64(*key, "first"), F.col("blocks")), F.lit(0))})
    )
    compared = stored(
        contexts.repartition("hash", "block").sortWithinPartitions("hash", "block")
        .select(*key, "hash", "block", "parted", "place", "first", "context")
        .mapInPandas(_sort_anchors, "doc_id bigint, text_hash bigint, start int, stop int, text binary"),
        "compared_strings",
    )
    repeats = compared.where("text IS NULL").drop("text").union(_repeats_between_blocks(compared.where("text IS NOT NULL")))
    spans = repeats.groupBy(*key).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    known = stored(copies.withColumn("copy", F.lit(True)).join(spans, key, "full"), "repeats")
    touched = _small(known.select(*key))
    keep = F.pandas_udf(_keep_rest, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    # Texts without repeats need not move.
    whole = keyed.join(touched, key, "left_anti").withColumns({"copy": F.lit(False), "spans": F.lit(None).cast(known.schema["spans"].dataType)})
    cut_up = keyed.join(touched, key, "left_semi").join(known, key).select(*keyed.columns, F.coalesce("copy", F.lit(False)).alias("copy"), "spans")
    return (
        whole.unionByName(cut_up)
        .select("id", keep("text", "copy", "spans").alias("r"))
        .select(F.col("id").alias("doc_id"), "r.*")
    )


def _small(table: DataFrame) -> DataFrame:
    """Ask for a broadcast if the stored table has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_DOCUMENTS else table


def _repeats_between_blocks(runs: DataFrame) -> DataFrame:
    """Strings that an earlier place in another block holds too; within a block all strings differ."""
    strings = runs.select(
        "doc_id", "text_hash", F.col("start").alias("first"), F.posexplode(F.transform(
            F.sequence(F.lit(1), F.octet_length("text") - SPAN + 1), lambda at: F.unhex(F.md5(F.substring(F.col("text"), at, F.lit(SPAN))))
        )).alias("step", "digest"),
    ).select("digest", "doc_id", "text_hash", (F.col("first") + F.col("step")).alias("start"))
    place = F.struct("doc_id", "text_hash", "start")
    first = strings.groupBy("digest").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest <> latest")
    return strings.join(first, "digest").where(place != F.col("earliest")).select("doc_id", "text_hash", "start", (F.col("start") + SPAN).alias("stop"))
