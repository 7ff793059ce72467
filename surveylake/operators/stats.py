"""Column statistics: outlier trims, equal-width histograms, profiles, top-k.

Statistics that parameterise a filter (mean, deviation, min, max) are one
aggregation returning one row; the filter then runs with them as literals,
so no join or cross product touches the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zscore_trim(df: DataFrame, column: str, limit: float = 3.0, positive: bool = True) -> DataFrame:
    """Rows with |z| < limit (z from the mean and population deviation of the non-NULL values;
    z = 0 when the deviation is 0), then, if ``positive``, only values above 0.  NULL values drop."""
    row = df.agg(F.avg(column).alias("m"), F.stddev_pop(column).alias("s")).collect()[0]
    x = F.col(column)
    if row["m"] is None:
        return df.where(F.lit(False))
    m, s = float(row["m"]), float(row["s"] or 0.0)
    z = F.lit(0.0) if s == 0 else (x - F.lit(m)) / F.lit(s)
    cond = x.isNotNull() & (F.abs(z) < limit)
    if positive:
        cond = cond & (x > 0)
    return df.where(cond)


def stddev_trim(df: DataFrame, column: str, limit: float = 3.0) -> DataFrame:
    """Rows with 0 < x < limit * population deviation of x (not centred on the mean)."""
    s = df.agg(F.stddev_pop(column)).collect()[0][0]
    if s is None:
        return df.where(F.lit(False))
    x = F.col(column)
    return df.where((x > 0) & (x < F.lit(limit * float(s))))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram ``(bin, lo, hi, n)`` from the minimum to the maximum of the non-NULL values.

    Bin i covers [lo, hi); the last bin also holds the maximum; empty bins
    appear with n = 0; if all values are equal there is one bin with lo = hi.
    """
    spark = df.sparkSession
    x = F.col(column)
    mm = df.agg(F.min(x).alias("mn"), F.max(x).alias("mx")).collect()[0]
    schema = "bin int, lo double, hi double, n bigint"
    if mm["mn"] is None:
        return spark.createDataFrame([], schema)
    mn, mx = float(mm["mn"]), float(mm["mx"])
    if mn == mx:
        return (
            df.where(x.isNotNull())
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(1).alias("bin"), F.lit(mn).alias("lo"), F.lit(mn).alias("hi"), "n")
        )
    w = (mx - mn) / bins
    bucket = F.least(F.floor((x - F.lit(mn)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    # Rounding can put a value on an edge into the wrong bin; the published edges decide.
    edge = lambda below: F.lit(mn) + below * F.lit(w)
    bucket = F.when((bucket > 1) & (x < edge(bucket - 1)), bucket - 1).when((bucket < bins) & (x >= edge(bucket)), bucket + 1).otherwise(bucket)
    counts = df.where(x.isNotNull()).groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lo = F.lit(mn) + (F.col("bin") - 1) * F.lit(w)
    return (
        all_bins.join(counts, "bin", "left")
        .select("bin", lo.alias("lo"), (lo + F.lit(w)).alias("hi"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def values_at_ranks(df: DataFrame, groups: list, value: str, width: float, ranks: dict) -> DataFrame:
    """Exact values of ``value`` at chosen ranks per group, and the group's ``rows``; NULL values are left out.

    ``ranks`` names each result column and gives its rank, counted from 0 at the smallest value, as an
    expression over ``rows``.  Equal values are counted first.  The counts of bins of ``width`` then tell in
    which bins the ranks lie, and only the values of these are put in order, so that no task sorts a whole group.
    """
    values = df.where(F.col(value).isNotNull()).withColumn("_bin", F.floor(F.col(value) / width))
    counted = values.groupBy(*groups, "_bin", F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*groups)
    bins = values.groupBy(*groups, "_bin").agg(F.count(F.lit(1)).alias("_in_bin")).select(
        "*", F.sum("_in_bin").over(group).alias("rows"),
        (F.sum("_in_bin").over(group.orderBy("_bin")) - F.col("_in_bin")).alias("_before"),
    )
    holds = [(F.col("_before") <= F.expr(r)) & (F.col("_before") + F.col("_in_bin") > F.expr(r)) for r in ranks.values()]
    wanted = bins.where(reduce(lambda x, y: x | y, holds))
    joined = counted.alias("a").join(wanted.alias("b"), _same([*groups, "_bin"]))
    joined = joined.select(*[F.col(f"a.{c}") for c in [*groups, "_bin", "_value", "_n"]], "rows", "_before")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*groups, "_bin").orderBy("_value"))
    at = lambda rank: F.min(F.when(F.col("_upto") > F.expr(rank), F.col("_value")))
    return joined.withColumn("_upto", upto).groupBy(*groups, "rows").agg(*[at(r).alias(n) for n, r in ranks.items()])


def _same(columns: list):
    """Join condition: these columns of ``a`` and ``b`` are equal, NULL equalling NULL."""
    return reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns])


def exact_median(df: DataFrame, groups: list, value: str, width: float) -> DataFrame:
    """Rows and exact median of ``value`` per group; NULL values are left out.  ``width`` as in ``values_at_ranks``."""
    # An odd number of rows has the same middle rank twice.
    middle = values_at_ranks(df, groups, value, width, {"_lower": "(rows - 1) DIV 2", "_upper": "rows DIV 2"})
    return middle.select(*groups, "rows", ((F.col("_lower") + F.col("_upper")) / 2).alias("median"))


def running_total(df: DataFrame, groups: list, block: str, order: str, amount: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the group's rows up to this one in ``order``.

    ``block`` is a coarser column that rises with ``order``, such as the month of a time.  Totals run inside
    each block and are shifted by the sum of the blocks before, so that no task holds a whole group.  The
    values of ``order`` must be distinct within a group.
    """
    inside = df.withColumn(name, F.sum(amount).over(Window.partitionBy(*groups, block).orderBy(order)))
    blocks = df.groupBy(*groups, block).agg(F.sum(amount).alias("_in_block"))
    earlier = F.sum("_in_block").over(Window.partitionBy(*groups).orderBy(block)) - F.col("_in_block")
    joined = inside.alias("a").join(blocks.withColumn("_earlier", earlier).alias("b"), _same([*groups, block]))
    return joined.select(*[F.col(f"a.{c}") for c in df.columns], (F.col(f"a.{name}") + F.col("_earlier")).alias(name))


def gini(df: DataFrame, groups: list, value: str, weight: str, width: int) -> DataFrame:
    """Weighted Gini coefficient per group: ``persons`` (rows), ``weight``, ``mean`` and ``gini``.

    Integer values and weights; rows without a value or with a weight that is not above 0 are left out.  The
    coefficient is NULL where the mean is not above 0.  Rows with equal values are added up first, and all sums
    are exact.  With C the weight up to and including a value, the absolute differences of all pairs add up to
    twice the sum of w * x * (2C - w - W), so that no pairs are formed.  ``width`` is the range of values that
    one task puts in order.
    """
    exact = lambda c: c.cast("decimal(20,0)")
    rows = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    values = rows.groupBy(*groups, F.col(value).alias("_x")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(weight).cast("bigint")).alias("_w")
    ).withColumn("_block", F.floor(F.col("_x") / width))
    amount = exact(F.col("_x")) * exact(F.col("_w"))
    sums = running_total(values, groups, "_block", "_x", "_w", "_upto").groupBy(*groups).agg(
        F.sum("_n").alias("persons"), F.sum("_w").alias("weight"), F.sum(amount).alias("_sum"),
        F.sum(amount * exact(2 * F.col("_upto") - F.col("_w"))).alias("_ranked"),
    )
    product = exact(F.col("weight")) * F.col("_sum")
    return sums.select(
        *groups, "persons", "weight", (F.col("_sum").cast("double") / F.col("weight")).alias("mean"),
        F.when(F.col("_sum") > 0, (F.col("_ranked") - product).cast("double") / product.cast("double")).alias("gini"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-NULL count and exact distinct count (NaN counts once)."""
    # Each column is scanned and counted per value by itself, so rows are never copied per column.
    profiles = [
        df.select(F.col(f"`{f.name}`").alias("value"))
        .groupBy("value")
        .agg(F.count("value").alias("n"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("non_null"), F.count("value").alias("n_distinct"))
        .select(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "non_null", "n_distinct")
        for f in df.schema.fields
    ]
    return reduce(DataFrame.union, profiles)


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first k rows in the given order with their rank 1..k.

    ``orderBy(...).limit(k)`` plans a per-partition top-k and a merge of at
    most k rows per partition, so no full sort or single-task shuffle of the
    input happens; the rank is computed over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
