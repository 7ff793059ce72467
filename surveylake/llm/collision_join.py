"""Find all pairs of vectors with a high cosine by counting collisions of projections.

Each vector is projected on many random lines.  The projections of two vectors with
cosine ``least`` or more differ by a normal amount of known spread, so they collide, that
is, lie within a window around each other, with a known probability.  Pairs that collide
on enough lines are candidates and are verified with their exact cosine.  How many lines
are enough follows from the recall asked for.

Vectors are dealt into blocks of bounded size, and every two blocks meet in one task.  There
they are sorted by their first projection, and only a window around each vector is searched.
Blocks grow to megabytes, so that few copies of them travel; a task handles pairs a tile at
a time, so its memory does not depend on how many there are.  Equal vectors are joined
beforehand.  Two blocks return link counts and enough links to keep their vectors
connected, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.components import connected_components
from surveylake.llm.tables import stored

LEAST_COSINE = 0.95
LINES = 32
MISSED = 1e-7
# Numbers in the vectors of a block, in those of the pairs checked at once, and rows of the two sides of a tile.
BLOCK_VALUES = 1 << 21
CHECKED_VALUES = 1 << 22
TILE, ACROSS = 256, 4_096
# Half a window in spreads of a projection difference, and in the byte steps that hold projections.
WINDOW_SPREADS = 2.0
WINDOW_STEPS = 20


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def lines_for(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, LINES))


def spread(least: float) -> float:
    """Spread of a projection difference between unit vectors whose cosine is ``least``."""
    return math.sqrt(2 - 2 * least)


def collisions_needed(missed: float = MISSED, lines: int = LINES) -> int:
    """The largest count that a pair at the least cosine reaches but for a share ``missed``."""
    hit = math.erf(WINDOW_SPREADS / math.sqrt(2))
    below = 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * hit**count * (1 - hit) ** (lines - count)
        if below > missed:
            return count
    return lines


def farthest(least: float, missed: float = MISSED, lines: int = LINES) -> float:
    """Squared distance of all projections that a pair at the least cosine exceeds in a share ``missed`` (Wilson-Hilferty)."""
    part = 2 / (9 * lines)
    return spread(least) ** 2 * lines * (1 - part + NormalDist().inv_cdf(1 - missed) * math.sqrt(part)) ** 3


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``left`` and ``right`` whose cosine is at least ``least``, a tile at a time.

    Both hold unit vectors sorted by their first projection.  If they are the same array, each pair comes once.
    """
    lines, step = lines_for(left.shape[1]), spread(least) * WINDOW_SPREADS / WINDOW_STEPS
    a, b = left @ lines, right @ lines
    # Projections are held as bytes that wrap around: far ones may collide too, near ones always do.
    steps_a, steps_b = (np.floor(x / step).astype(np.int64).astype(np.uint8) for x in (a, b))
    needed, window, reach = collisions_needed(), np.uint8(WINDOW_STEPS + 1), 6 * spread(least)
    # One product of these gives squared distances, which rule out most pairs before collisions are counted.
    ones_a, ones_b = np.ones((len(a), 1)), np.ones((len(b), 1))
    wide_a = np.hstack([-2 * a, (a * a).sum(1, keepdims=True), ones_a]).astype(np.float32)
    wide_b = np.hstack([b, ones_b, (b * b).sum(1, keepdims=True)]).astype(np.float32)
    limit, at_once = np.float32(farthest(least)), max(1, CHECKED_VALUES // left.shape[1])
    for start in range(0, len(left), TILE):
        tile = a[start : start + TILE, 0]
        first, last = np.searchsorted(b[:, 0], [tile[0] - reach, tile[-1] + reach])
        for across in range(max(first, start) if left is right else first, last, ACROSS):
            near = wide_a[start : start + TILE] @ wide_b[across : min(across + ACROSS, last)].T <= limit
            i, j = np.divmod(np.flatnonzero(near), near.shape[1])
            i, j = i + start, j + across
            if left is right:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), at_once):
                p, q = i[at : at + at_once], j[at : at + at_once]
                often = ((steps_a[p] + window - steps_b[q]) <= 2 * window).sum(1) >= needed
                p, q = p[often], q[often]
                linked = np.einsum("ij,ij->i", left[p], right[q]) >= least
                if linked.any():
                    yield p[linked], q[linked]


def _smallest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every number below ``count`` the smallest one that links ``(a, b)`` reach."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _pack_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The vectors of a block, sorted by their first projection, as one row of bytes."""
    data = np.stack(rows["vector"].to_list()).astype(np.float64)
    order = np.argsort(unit_rows(data) @ lines_for(data.shape[1])[:, 0])
    data, short = data[order], data[order].astype(np.float32)
    return pd.DataFrame({
        "size": [data.shape[1]], "block": [rows["block"].iloc[0]],
        "nodes": [rows["node"].to_numpy(np.int64)[order].tobytes()],
        "copies": [rows["copies"].to_numpy(np.int64)[order].tobytes()],
        # Single precision where it holds the same numbers.
        "data": [(short if (short == data).all() else data).tobytes()],
    })


def _compare(least: float):
    def unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes, copies = np.frombuffer(row.nodes, np.int64), np.frombuffer(row.copies, np.int64)
        data = np.frombuffer(row.data, f"f{len(row.data) // (len(nodes) * row.size)}").astype(np.float64)
        return nodes, copies, unit_rows(data.reshape(len(nodes), -1))

    def compared(one, other) -> pd.DataFrame:
        nodes, copies, a = unpacked(one)
        b, offset = a, 0
        if other is not one:
            nodes_b, copies_b, b = unpacked(other)
            nodes, copies, offset = np.concatenate([nodes, nodes_b]), np.concatenate([copies, copies_b]), len(a)
        links, reached = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i, j in linked_pairs(a, b, least):
            j = j + offset
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            apart = reached[i] != reached[j]
            if apart.any():
                reached = _smallest_reached(len(nodes), reached[i[apart]], reached[j[apart]])[reached]
        some = links > 0
        return pd.DataFrame({"node": nodes[some], "links": links[some], "reached": nodes[reached[some]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.alone:
                    yield compared(row, row)
                elif waiting is None:
                    waiting = row
                else:
                    yield compared(waiting, row)
                    waiting = None

    return compare


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors with cosine ``least`` or more, and what they connect.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns for each row ``vec_id``,
    ``n_links`` (other rows it is linked with) and ``component_id``, the smallest id that
    links reach.

    Vectors that are null, empty or zero, or hold a null or a value that is not finite,
    link with nothing, nor do vectors of different length with each other.  Rows that
    repeat an id are rows of their own; an empty table gives an empty result.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    vector = F.when(usable, F.transform(value, lambda x: x.cast("double")))
    rows = vectors.select("vec_id", vector.alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = stored(
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .select("*", F.size("vector").alias("size")),
        "distinct_vectors",
    )
    # Hashes deal the vectors of one length evenly into as many blocks as they fill.
    filled = distinct.groupBy("size").agg(F.ceil(F.count("*") * F.col("size") / BLOCK_VALUES).alias("blocks"))
    blocks = stored(
        distinct.join(F.broadcast(filled), "size")
        .withColumn("block", F.expr("pmod(node, blocks)"))
        .groupBy("size", "block")
        .applyInPandas(_pack_block, "size int, block bigint, nodes binary, copies binary, data binary"),
        "vector_blocks",
    )
    # Only these few columns are paired: a block stands for thousands of vectors.
    edges = blocks.select("size", "block")
    pairs = edges.join(edges.toDF("size", "other"), "size").where("block <= other")
    sides = stored(
        pairs.select(
            "size",
            F.expr("other * (other + 1) DIV 2 + block").alias("pair"),
            (F.col("block") == F.col("other")).alias("alone"),
            F.explode(F.array_distinct(F.array("block", "other"))).alias("block"),
        ),
        "block_pairs",
    )
    tasks = max(1, pairs.count())
    found = stored(
        blocks.join(F.broadcast(sides), ["size", "block"])
        # Pairs of one length are numbered without gaps: each is a task of its own.
        .repartitionById(tasks, F.expr(f"int(pmod(pair, {tasks}))"))
        .sortWithinPartitions("size", "pair")
        .select("alone", "size", "nodes", "copies", "data")
        .mapInPandas(_compare(least), "node bigint, links bigint, reached bigint"),
        "vector_links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    connected = connected_components(found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    of_node = distinct.select("node", "copies").join(links, "node", "left").join(connected, "node", "left")
    of_node = of_node.withColumn("component", F.coalesce("component", "node"))
    joined = rows.select("vec_id", "node").join(of_node, "node", "left")
    smallest = joined.where("node IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    return joined.join(smallest, "component", "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"),
    )
