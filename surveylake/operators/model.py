"""Model evaluation on task frames: seeded split, standardisation, logistic regression, metrics.

The split is a function of the seed and the row key only (the first eight hex
digits of an MD5), so it does not depend on partitioning or row order.
Feature statistics are one aggregation over training rows; the model is
MLlib's distributed logistic regression, whose objective with
``regParam = 1/n`` equals 0.5 * |w|^2 plus the summed log-loss (the intercept
is not penalised).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.operators.stats import values_at_ranks

KEY = ("YEAR", "SERIALNO", "SPORDER")
PROBABILITY_STEP = 0.001  # range of probabilities that one task puts in order


def key_uniform(seed: int, key=KEY) -> Column:
    """A number in [0, 1) determined by the seed and the row key."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2**32)


def split_column(seed: int = 0, test_size: float = 0.2, key=KEY) -> Column:
    return F.when(key_uniform(seed, key) < test_size, F.lit("test")).otherwise(F.lit("train"))


def fold_column(k: int = 5, seed: int = 0, key=KEY) -> Column:
    return F.floor(key_uniform(seed, key) * k).cast("int")


def feature_stats(train: DataFrame, features) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per feature over ``train`` (deviation 0 or undefined becomes 1)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).collect()[0]
    out = {}
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        out[f] = (m if m is not None else 0.0, s if (s is not None and s != 0) else 1.0)
    return out


def standardize(df: DataFrame, features, stats: dict) -> DataFrame:
    """(x - m) / s with the given training statistics; other columns pass through."""
    return df.select(
        *[((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) if c in stats else F.col(c) for c in df.columns]
    )


def fit_logistic(train: DataFrame, features, max_iter: int = 200, tol: float = 1e-8):
    """Fit 0.5*|w|^2 + summed log-loss (intercept unpenalised) with MLlib's L-BFGS."""
    n = train.count()
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(train)
    assembled = assembled.withColumn("_label", F.col("label").cast("double"))
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return lr.fit(assembled)


def predict(model, df: DataFrame, features) -> DataFrame:
    """Adds ``probability`` (of true) and ``prediction`` (probability >= 0.5)."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    scored = model.transform(assembled)
    prob = vector_to_array("probability")[1]
    keep = [c for c in df.columns]
    return scored.select(*keep, prob.alias("probability")).withColumn("prediction", F.col("probability") >= 0.5)


def fit_and_score(train: DataFrame, test: DataFrame, features) -> DataFrame:
    """Standardise with training statistics, fit on train, score test."""
    stats = feature_stats(train, features)
    model = fit_logistic(standardize(train, features, stats), features)
    return predict(model, standardize(test, features, stats), features)


def accuracy_by(scored: DataFrame, *groups) -> DataFrame:
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def group_metrics(scored: DataFrame, group: str = "grp") -> DataFrame:
    """Accuracy, selection rate, true- and false-positive rates per group."""
    pred = F.col("prediction").cast("double")
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(pred).alias("positive_rate"),
        F.avg(F.when(F.col("label"), pred)).alias("tpr"),
        F.avg(F.when(~F.col("label"), pred)).alias("fpr"),
    )


def opportunity_gap(scored: DataFrame, reference_group: int = 2, group: str = "grp") -> DataFrame:
    """True-positive rate per group and its difference to a reference group.

    The per-group table has one row per group value, so the reference rate is
    read from it with a conditional aggregate over that small table.
    """
    per = (
        scored.where(F.col("label"))
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("positives"), F.count_if("prediction").alias("true_positives"))
        .withColumn("tpr", F.col("true_positives") / F.col("positives"))
    )
    from pyspark.sql import Window

    ref = F.max(F.when(F.col(group) == reference_group, F.col("tpr"))).over(Window.partitionBy())
    return per.select(
        group, "positives", "true_positives", "tpr", (F.col("tpr") - ref).alias(f"gap_to_{reference_group}")
    )


def group_thresholds(scored: DataFrame, share: str, group: str = "grp") -> DataFrame:
    """Per group the highest probability that at least ``share`` (a decimal number as text) of its true labels
    reach or exceed.  Groups without a true label have no row."""
    rank = {"threshold": f"rows - CAST(ceil(rows * CAST('{share}' AS DECIMAL(9, 8))) AS BIGINT)"}
    return values_at_ranks(scored.where("label"), [group], "probability", PROBABILITY_STEP, rank).select(group, "threshold")


def compare_thresholds(scored: DataFrame, thresholds: DataFrame, group: str = "grp") -> DataFrame:
    """Recognised true labels and accuracy per group, at the common threshold of 0.5 and at the group's own.

    Groups without a threshold of their own keep 0.5.  There is one threshold per group, so they are
    sent to every task.
    """
    own = thresholds.select(F.col(group).alias("_group"), "threshold")
    rows = scored.join(F.broadcast(own), F.col(group).eqNullSafe(F.col("_group")), "left")
    rows = rows.withColumn("threshold", F.coalesce("threshold", F.lit(0.5)))
    share = lambda condition: F.avg(condition.cast("double"))
    before, after = F.col("probability") >= 0.5, F.col("probability") >= F.col("threshold")
    return rows.groupBy(group, "threshold").agg(
        F.count(F.lit(1)).alias("rows"),
        share(F.when(F.col("label"), before)).alias("tpr_before"), share(F.when(F.col("label"), after)).alias("tpr_after"),
        share(before == F.col("label")).alias("accuracy_before"), share(after == F.col("label")).alias("accuracy_after"),
    ).select(group, "rows", "threshold", "tpr_before", "tpr_after", "accuracy_before", "accuracy_after")


def balanced_folds(df: DataFrame, path: str, k: int = 5, seed: int = 0, key=KEY) -> DataFrame:
    """Assign each key to one of k folds so that fold sizes differ by at most one row.

    Keys are ordered by their seeded hash (a distributed range sort); each
    sorted partition numbers its rows, the per-partition row counts (one row
    per partition) give each partition's offset, and fold = global rank mod k.
    The sorted keys are written once to ``path`` so the ranks are computed
    from stable data.  Returns (key..., fold).
    """
    spark = df.sparkSession
    ordered = (
        df.select(*key, key_uniform(seed, key).alias("_u"))
        .orderBy("_u", *key)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered.write.mode("overwrite").parquet(path)
    ranked = spark.read.parquet(path)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted((r[0], r[1]) for r in ranked.groupBy(part).count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    offsets = spark.createDataFrame([(p, offset) for (p, _), offset in zip(counts, before)], "_part bigint, _offset bigint")
    rank = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return ranked.withColumn("_part", part).join(offsets, "_part").select(*key, F.pmod(rank, F.lit(k)).cast("int").alias("fold"))
