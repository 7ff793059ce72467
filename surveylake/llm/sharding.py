"""A uniform shuffle of a table into shards of exact sizes.

Every input partition learns how many of its rows go to every shard before any
row moves.  The counts are drawn from the multivariate hypergeometric law, so they
are those of a uniform permutation of all rows, and each shard gets exactly its
size.  Rows are permuted inside their partition, dealt to shards by these counts,
exchanged, and permuted again inside the shard.

The partitions have to stay as they are between counting and dealing, so the
permuted rows are written to the session's shared folder first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.llm.tables import stored

# monotonically_increasing_id() holds the partition above these bits and the row's place below.
PLACE_BITS = 33
ROWS_PER_CELL = 50_000
# The sampler takes fewer than 10**9 rows at a time; larger tables are dealt in strata of partitions.
STRATUM_ROWS = 900_000_000


def _sizes(rows: int, shards: int) -> np.ndarray:
    return np.array([(rows + shards - 1 - shard) // shards for shard in range(shards)])


def draw_counts(partition_rows: list[int], shards: int, seed: int) -> list[np.ndarray]:
    """How many rows of each partition go to each shard; shard totals differ by at most one."""
    random = np.random.default_rng(seed)
    counts, dealt, at = [], 0, 0
    while at < len(partition_rows):
        end, stratum = at + 1, partition_rows[at]
        while end < len(partition_rows) and stratum + partition_rows[end] <= STRATUM_ROWS:
            stratum += partition_rows[end]
            end += 1
        left = _sizes(dealt + stratum, shards) - _sizes(dealt, shards)
        for rows in partition_rows[at:end]:
            drawn = random.multivariate_hypergeometric(left, rows, method="marginals")
            left = left - drawn
            counts.append(drawn)
        dealt, at = dealt + stratum, end
    return counts


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows in random order over ``shards`` shards whose row counts differ by at most one.

    Returns ``row`` (a struct of the input's columns, whatever their names), ``shard``
    from 0 and ``slot``, the row's place in its shard, gapless from 0.  Null values,
    empty texts and repeated rows are rows like any other.  An empty table gives an
    empty result; with fewer rows than shards, the last shards stay empty.
    """
    spark = rows.sparkSession
    permuted = stored(
        rows.select(F.struct("*").alias("row"), F.rand(seed).alias("draw"))
        .sortWithinPartitions("draw")
        .select("row", F.monotonically_increasing_id().alias("place")),
        "permuted_rows",
    )
    block = F.shiftright("place", PLACE_BITS)
    # One row per input partition.
    blocks = permuted.groupBy(block.alias("block")).count().orderBy("block").collect()
    counts = draw_counts([b["count"] for b in blocks], shards, seed)
    cuts = spark.createDataFrame(
        [(b["block"], np.cumsum(c)[:-1].tolist()) for b, c in zip(blocks, counts)], "block bigint, cuts array<bigint>"
    )
    total = sum(b["count"] for b in blocks)
    cells = max(1, -(-total // (shards * ROWS_PER_CELL)))
    place = F.col("place") - F.shiftleft(F.col("block"), PLACE_BITS)
    again = F.xxhash64(F.lit(seed), "place")
    dealt = (
        permuted.withColumn("block", block)
        .join(F.broadcast(cuts), "block")
        .select(
            "row",
            "place",
            F.size(F.filter("cuts", lambda cut: cut <= place)).alias("shard"),
            again.alias("again"),
            F.pmod(again, F.lit(cells)).alias("cell"),
        )
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    in_cell = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("again", "place"))
    return (
        dealt.withColumn("in_cell", in_cell)
        .join(F.broadcast(offsets), ["shard", "cell"])
        .select("row", "shard", (F.col("offset") + F.col("in_cell") - 1).alias("slot"))
    )
