"""Mix sources to target weights, each to its word budget.

A source's budget is filled in whole passes over the source plus a selection of
its documents.  The selection is fitted on the number of documents of each exact
length: every length first gives its even share, then a bounded knapsack over the
lengths fills what is left of the budget to the word, if the lengths allow it.
Which documents of a length are taken is decided by a seeded hash of the document.

Only counts per source and length are gathered in one place.  A length may be as
common as one likes: its documents are ranked in parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylake.llm.tables import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
RANKED_TOGETHER = 10_000
KNAPSACK_DOCUMENTS = 4
BROADCAST_LENGTHS = 1_000_000


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def draw(seed: int) -> Column:
    """A seeded hash of a document, the same in every run and for rows that repeat both id and text."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take of every source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source; the
    excess goes to the others by weight.  With sources in the order in which they
    fill up, the common level of words per unit of weight follows from running sums.
    """
    total = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limits = total.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full_before) / open_weight
    return (
        limits.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select(
            "source",
            "source_size",
            F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"),
        )
    )


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come near to ``budget`` from below.

    All but the last few documents' worth of the budget goes to the sizes in even
    shares; a knapsack over the documents left fills the rest.
    """
    words = int((sizes * counts).sum())
    if budget >= words:
        return counts.copy()
    even = max(0, budget - KNAPSACK_DOCUMENTS * int(sizes.max())) / words
    shares = np.floor(np.cumsum(counts) * even).astype(np.int64)
    taken = np.minimum(np.diff(shares, prepend=0), counts)
    rest = budget - int((sizes * taken).sum())
    # Bit s of `reached` says whether documents not yet taken can add s words.
    wanted, reached, steps = (1 << (rest + 1)) - 1, 1, []
    for i in np.argsort(-sizes, kind="stable"):
        if counts[i] == taken[i] or sizes[i] > rest:
            continue
        left, chunk = int(counts[i] - taken[i]), 1
        left = min(left, rest // int(sizes[i]))
        while left and not reached >> rest & 1:
            chunk = min(chunk, left)
            steps.append((i, chunk, reached))
            reached |= reached << chunk * int(sizes[i]) & wanted
            left, chunk = left - chunk, chunk * 2
        if reached >> rest & 1:
            break
    at = reached.bit_length() - 1
    for i, chunk, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += chunk
            at -= chunk * int(sizes[i])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    rows["taken"] = fit_counts(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["rest"].iloc[0]))
    return rows[["source", "size", "n", "passes", "taken"]]


def plan_mix(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For every source and size: whole passes, and the last draw that is taken once more.

    ``sized`` has ``source``, ``size`` and ``draw``.  Returns ``source``, ``size``,
    ``passes`` and ``last`` (null: no document more).
    """
    passes = F.floor(F.col("target") / F.col("source_size"))
    budgets = targets.where("source_size > 0").select(
        F.col("source").alias("budget_source"),
        passes.cast("int").alias("passes"),
        F.round(F.col("target") - passes * F.col("source_size")).cast("bigint").alias("rest"),
    )
    lengths = sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    fitted = stored(
        lengths.join(budgets, F.col("source").eqNullSafe(F.col("budget_source")))
        .select("source", "size", "n", "passes", "rest")
        .groupBy("source")
        .applyInPandas(_fit_source, "source string, size bigint, n bigint, passes int, taken bigint"),
        "mix_counts",
    )

    # The last draw of a length that is taken in part: find the part of its range that holds it, then rank there.
    partly = fitted.where("taken > 0 AND taken < n").select(
        F.col("source").alias("s"), F.col("size").alias("z"), "taken", F.ceil(F.col("n") / RANKED_TOGETHER).alias("parts")
    )
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    rows = sized.join(partly, same).withColumn("part", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("parts")))
    length, part = ["source", "size"], ["source", "size", "part"]
    counts = rows.groupBy(*part, "taken").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*length).orderBy("part"))
    cut = counts.withColumn("upto", upto).where("upto >= taken AND upto - n < taken")
    cut = cut.select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"), (F.col("taken") - F.col("upto") + F.col("n")).alias("place"))
    last = (
        rows.drop("s", "z")
        .join(cut, same & (F.col("part") == F.col("p")))
        .withColumn("at", F.row_number().over(Window.partitionBy(*part).orderBy("draw")))
        .where("at = place")
        .select("s", "z", F.col("draw").alias("last"))
    )
    whole = F.when(F.col("taken") == F.col("n"), F.lit(2**63 - 1))
    return fitted.join(last, same, "left").select("source", "size", "passes", F.coalesce("last", whole).alias("last"))


def mix(documents: DataFrame, seed: int = 0, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``.  Returns ``row`` (a struct of
    all input columns), ``size`` in words, ``source_size`` and ``target`` of its source,
    and ``times``.  A source's words come near its target and no document is taken more
    than ``most`` times, rounded up.

    Null and empty texts have no words and are not taken.  Null is a source of its own,
    the last.  Rows that repeat both id and text are taken or left together.  An empty
    table gives an empty result.
    """
    sized = stored(documents.select("source", count_words(F.col("text")).alias("size"), draw(seed).alias("draw")), "mix_sizes")
    targets = stored(source_targets(sized, weights, share, most), "mix_targets")
    plan = stored(plan_mix(sized, targets), "mix_plan")
    plan = (F.broadcast(plan) if plan.count() <= BROADCAST_LENGTHS else plan).select(
        F.col("source").alias("plan_source"), F.col("size").alias("plan_size"), "passes", "last"
    )
    targets = targets.select(F.col("source").alias("target_source"), "source_size", "target")
    source = F.col("row.source")
    rows = documents.select(F.struct("*").alias("row"), count_words(F.col("text")).alias("size"), draw(seed).alias("draw"))
    once_more = F.coalesce((F.col("draw") <= F.col("last")).cast("int"), F.lit(0))
    return (
        rows.join(plan, source.eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size")), "left")
        .join(targets, source.eqNullSafe(F.col("target_source")), "left")
        .select("row", "size", "source_size", "target", (F.coalesce("passes", F.lit(0)) + once_more).alias("times"))
    )
