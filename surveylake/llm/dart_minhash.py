"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of shingles.  Darts are thrown at the plane of weight and
rank over every shingle, one per unit of area on average and the same ones for every
document.  A document keeps the darts under its weights; each coordinate of its signature
is the kept dart of lowest rank among those that belong to the coordinate.  Two signatures
agree in a coordinate with a probability equal to the weighted Jaccard similarity.  Only
ranks low enough to fill all coordinates are looked at, so the work is that of reading the
shingles once, whatever the length of the signature.

Documents that agree in all coordinates of a band meet in a bucket.  Texts with the same
shingles are joined beforehand, and a bucket returns the links that connect its documents,
not all pairs.  Links are then confirmed on the shingles themselves.  Where a bucket's
documents are still apart after that, all pairs between them are compared on their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.components import connected_components
from surveylake.llm.tables import stored
from surveylake.llm.winnowing import words

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
COORDINATES = BANDS * ROWS
# Darts expected up to the rank at which nearly every coordinate has one.
DARTS_LOOKED_AT = int(COORDINATES * (math.log(COORDINATES) + 2))
CELLS_AT_ONCE = 1_000_000
# Agreement of two signatures has a spread of about 0.036; links are looked for this far below the similarity.
ESTIMATE_MARGIN = 0.13

# Up to how many darts hit a cell of area one, by cumulated probability.
DARTS_UPTO = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fraction(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def signatures(owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, sets: int, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` dart ids for each of ``sets`` weighted sets.

    ``owners`` says to which set an element belongs; each set has an element of positive weight.
    """
    total = np.bincount(owners, weights, sets)
    best = np.zeros((sets, coordinates), np.uint64)
    darts = coordinates * (math.log(coordinates) + 2)
    open_sets = np.ones(sets, bool)
    while open_sets.any():
        rank_limit = darts / total
        use = open_sets[owners]
        owner, element, weight = owners[use], elements[use], weights[use]
        high, wide = np.ceil(weight).astype(np.int64), np.ceil(rank_limit[owner]).astype(np.int64)
        cells = high * wide
        at = np.repeat(np.arange(len(cells)), cells)
        cell = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
        low_weight, low_rank = cell // wide[at], cell % wide[at]
        seed = mixed(element[at] + low_weight.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + low_rank.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        count = np.searchsorted(DARTS_UPTO, _fraction(mixed(seed ^ np.uint64(0xA5A5A5A5)))).astype(np.int64)
        hit = np.repeat(np.arange(len(at)), count)
        number = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
        dart = mixed(seed[hit] + (number + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        rank = low_rank[hit] + _fraction(mixed(dart + np.uint64(1)))
        row = at[hit]
        kept = (rank < rank_limit[owner[row]]) & (low_weight[hit] + _fraction(mixed(dart + np.uint64(2))) < weight[row])
        dart, rank, set_of = dart[kept], rank[kept], owner[row[kept]]
        place = set_of * coordinates + (mixed(dart + np.uint64(3)) % np.uint64(coordinates)).astype(np.int64)
        order = np.argsort(-rank, kind="stable")
        filled = np.zeros(sets * coordinates, bool)
        filled[place] = True
        best.reshape(-1)[place[order]] = dart[order]
        open_sets &= ~filled.reshape(sets, coordinates).all(axis=1)
        darts *= 2
    return best


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Distinct runs of ``size`` word hashes; a shorter text is one shingle."""
    hashes = np.asarray(hashes, np.int64).view(np.uint64)
    size = min(size, len(hashes))
    if not size:
        return hashes
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for place in range(size):
        runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + len(runs)])
    return np.unique(runs)


def _sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        sets = [shingles(hashes) for hashes in texts]
        digests = [int(np.bitwise_xor.reduce(mixed(s)) ^ np.uint64(len(s))) if len(s) else None for s in sets]
        bands, sketches = [None] * len(sets), [None] * len(sets)
        todo = [i for i, s in enumerate(sets) if len(s)]
        while todo:
            part, size = [], 0
            while todo and (not part or size + len(sets[todo[-1]]) <= CELLS_AT_ONCE):
                part.append(todo.pop())
                size += len(sets[part[-1]]) + DARTS_LOOKED_AT
            elements = np.concatenate([sets[i] for i in part])
            owners = np.repeat(np.arange(len(part)), [len(sets[i]) for i in part])
            found = signatures(owners, elements, np.ones(len(elements)), len(part))
            keys = np.zeros((len(part), BANDS), np.uint64)
            for row in range(ROWS):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
            for i, key, signature in zip(part, keys.view(np.int64), found.astype(np.uint8)):
                bands[i], sketches[i] = key, signature.tobytes()
        yield pd.DataFrame({
            "digest": pd.array([None if d is None else d - 2**63 for d in digests], "Int64"),
            "shingles": [len(s) for s in sets], "bands": bands, "sketch": sketches,
        })


def _tree(nodes: np.ndarray, sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect a bucket's documents wherever pairs agree in at least ``least`` of their coordinates."""
    tree, group = [], np.arange(len(nodes))
    for at in range(1, len(nodes)):
        agree = (sketches[:at] == sketches[at]).mean(axis=1)
        near = np.flatnonzero(agree >= least)
        near = near[np.argsort(-agree[near], kind="stable")]
        groups, first = np.unique(group[near], return_index=True)
        tree += [(int(nodes[at]), int(nodes[near[i]])) for i in first]
        if len(groups):
            group[np.isin(group[: at + 1], groups).nonzero()[0]] = groups[0]
            group[at] = groups[0]
    return tree


def _missing(
    nodes: np.ndarray, sketches: np.ndarray, keys: np.ndarray, components: np.ndarray, bands: np.ndarray, sets: np.ndarray, least: float, similarity: float
) -> list[tuple[int, int]]:
    """Links that connect a bucket's components wherever two of their documents are similar.

    Pairs are looked at if their signatures agree in ``least`` of their coordinates, each in the first bucket it shares.
    """
    group = np.unique(components, return_inverse=True)[1]
    bands, sets = np.stack(bands), [s.view(np.uint64) for s in sets]
    sizes = np.array([len(s) for s in sets])
    band = int((bands[0] == keys[0]).argmax())
    links, done = [], np.zeros(len(nodes), bool)
    # Every pair of different components has a document outside the largest one.
    for at in np.flatnonzero(group != np.bincount(group).argmax()):
        done[at] = True
        near = np.flatnonzero((group != group[at]) & ~done)
        near = near[(sketches[near] == sketches[at]).mean(axis=1) >= least]
        near = near[~(bands[near, :band] == bands[at, :band]).any(axis=1)]
        if not len(near):
            continue
        others = np.concatenate([sets[i] for i in near])
        place = np.minimum(np.searchsorted(sets[at], others), sizes[at] - 1)
        both = np.add.reduceat((sets[at][place] == others).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        near = near[both / (sizes[at] + sizes[near] - both) >= similarity]
        groups, first = np.unique(group[near], return_index=True)
        links += [(int(nodes[at]), int(nodes[near[i]])) for i in first]
        group[np.isin(group, groups)] = group[at]
    return links


def _bucket_links(search: Callable[..., list[tuple[int, int]]], *columns: str):
    """Applies ``search`` to the nodes, the sketches and the further ``columns`` of each bucket."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows["key"] == rows["key"].iloc[-1]
            rest = rows[last]
            yield from linked(rows[~last])
        if rest is not None:
            yield from linked(rest)

    def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        keys, nodes = rows["key"].to_numpy(), rows["node"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
        cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        given = [nodes, sketches, *(rows[column].to_numpy() for column in columns)]
        found = [pair for a, b in zip(cuts, np.append(cuts[1:], len(keys))) for pair in search(*(values[a:b] for values in given))]
        yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return link


def _shingle_sets(texts: pd.Series) -> pd.Series:
    return texts.map(lambda hashes: shingles(hashes).view(np.int64))


def _similarity(one: pd.Series, other: pd.Series) -> pd.Series:
    def of(x: np.ndarray, y: np.ndarray) -> float:
        x, y = shingles(x), shingles(y)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both / (len(x) + len(y) - both)

    return pd.Series([of(x, y) for x, y in zip(one, other)], dtype=float)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of documents that links between similar texts connect.

    ``documents`` has ``doc_id`` and ``text``.  Two texts are linked if their sets of
    five-word shingles have a Jaccard similarity of ``similarity`` or more; a text of fewer
    words is one shingle.  Returns ``doc_id``, ``text_hash`` (xxhash64 of the text),
    ``class_id``, the smallest id of the class, and ``kept``, true for one text per class.

    Words are compared without case and punctuation.  A null or empty text, or one without
    words, is a class of its own.  Rows that repeat both id and text are in one class and
    share ``kept``.  An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketch = F.pandas_udf(_sketch, "digest bigint, shingles int, bands array<bigint>, sketch binary")
    sketched = stored(
        documents.select("doc_id", "text_hash", sketch(_word_hashes(F.col("text"))).alias("s")).select("doc_id", "text_hash", "s.*"), "sketches"
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = stored(
        sketched.where("digest IS NOT NULL")
        .groupBy(F.col("digest").alias("node"))
        .agg(F.min(order).alias("first"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "distinct_sketches",
    )
    least = similarity - ESTIMATE_MARGIN
    members = stored(_bucket_members(nodes), "bucket_members")
    links = stored(_candidate_links(members, nodes, least), "candidate_links")
    components = connected_components(_confirmed(links, nodes, documents, similarity))
    missing = stored(_missing_links(members, components, nodes, documents, least, similarity), "missing_links")
    if not missing.isEmpty():
        components = connected_components(components.toDF("a", "b").union(missing))
    classes = nodes.select("node", "first").join(components, "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    first = classes.groupBy("component").agg(F.min("first").alias("kept"))
    of_node = classes.join(first, "component").select(F.col("node").alias("digest"), "kept")
    return sketched.join(of_node, "digest", "left").select(
        "doc_id",
        "text_hash",
        F.when(F.col("kept").isNull(), F.col("doc_id")).otherwise(F.col("kept.doc_id")).alias("class_id"),
        (F.col("kept").isNull() | (F.col("kept") == order)).alias("kept"),
    )


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """``key`` and ``node`` of the buckets with more than one document."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    return keys.join(shared, "key").select("key", "node")


def _candidate_links(members: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """``a`` and ``b``: links between documents of a bucket whose signatures agree in ``least`` of their coordinates."""
    return _found(members.join(nodes.select("node", "sketch"), "node"), lambda *bucket: _tree(*bucket, least))


def _missing_links(members: DataFrame, components: DataFrame, nodes: DataFrame, documents: DataFrame, least: float, similarity: float) -> DataFrame:
    """``a`` and ``b``: links between similar documents of a bucket that are in different components."""
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stored(placed.join(apart.select("key"), "key").select("key", "node", "component"), "members_apart")
    texts = _texts(placed.select("node").distinct(), nodes, documents)
    sets = stored(texts.select("node", F.pandas_udf(_shingle_sets, "array<bigint>")(_word_hashes(F.col("text"))).alias("shingles")), "shingles_apart")
    rows = placed.join(nodes.select("node", "sketch", "bands"), "node").join(sets, "node")
    return _found(rows, lambda *bucket: _missing(*bucket, least, similarity), "key", "component", "bands", "shingles")


def _found(members: DataFrame, search: Callable[..., list[tuple[int, int]]], *columns: str) -> DataFrame:
    """The distinct links that ``search`` finds in the buckets."""
    return (
        members.repartition("key")
        .sortWithinPartitions("key", "node")
        .select("node", "sketch", *{"key": None, **dict.fromkeys(columns)})
        .mapInPandas(_bucket_links(search, *columns), "a bigint, b bigint")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _texts(wanted: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the ``wanted`` nodes."""
    wanted = nodes.join(wanted, "node").select("node", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return documents.join(wanted, same).select("node", "text").dropDuplicates(["node"])


def _confirmed(links: DataFrame, nodes: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Links whose texts are as similar as asked for."""
    linked = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    texts = stored(_texts(linked, nodes, documents), "linked_texts")
    similar = F.pandas_udf(_similarity, "double")(_word_hashes(F.col("text_a")), _word_hashes(F.col("text_b")))
    return (
        links.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .where(similar >= similarity)
        .select("a", "b")
    )
