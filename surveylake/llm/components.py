"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that ``links`` (``a``, ``b``) joins to another.

    Each round hangs the larger neighbours of every node on its smallest neighbour, then
    does the same with the smaller ones, until all nodes hang on the smallest of their
    component.  The rounds grow with the logarithm of the number of nodes, and no node's
    neighbours are gathered in one place.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = both.join(least, "node").where("other > node").select(
            F.col("other").alias("node"), F.least("least", "node").alias("other")
        )
        hung = stored(hung.distinct(), "hung_links")
        least = hung.groupBy("node").agg(F.min("other").alias("least"))
        moved = hung.join(least, "node").where("other <> least").select("other", "least")
        links = stored(moved.union(least).distinct().toDF("high", "low"), "links")
