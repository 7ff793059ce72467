"""Model evaluation jobs on the income task: split, standardise, fit, fairness and shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import model as M
from surveylake.operators import tasks as T
from surveylake.plans import sql as Q
from surveylake.plans.tasks import TASK_INCOME_SQL, _persons, materialize
from surveylake.session import new_run_dir

FEATURES = T.INCOME.features
SEED = 0
TEST_SIZE = 0.2
REFERENCE_GROUP = 2
TRAIN_STATE = "06"

def _income(spark, sf_dir, carry=()) -> DataFrame:
    return T.build_task(_persons(spark, sf_dir), T.INCOME, carry=carry)


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _income(spark, sf_dir).select(*T.KEY, M.split_column(SEED, TEST_SIZE).alias("split"))


def standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Income features centred and scaled with training-row statistics."""
    task = materialize(spark, _income(spark, sf_dir).withColumn("split", M.split_column(SEED, TEST_SIZE)), "standardize")
    stats = M.feature_stats(task.where(F.col("split") == "train"), FEATURES)
    return M.standardize(task, FEATURES, stats).select(*T.KEY, "split", *FEATURES, "label", "grp")


def fit_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the training rows and score the test rows; prints the test accuracy, returns the scored rows."""
    task = materialize(spark, _income(spark, sf_dir).withColumn("split", M.split_column(SEED, TEST_SIZE)), "fit_predict")
    scored = M.fit_and_score(task.where(F.col("split") == "train"), task.where(F.col("split") == "test"), FEATURES)
    scored = materialize(spark, scored.select(*T.KEY, "label", "grp", "prediction", "probability"), "fit_predict")
    print(f"test accuracy of the income model: {test_accuracy(scored)}")
    return scored


def test_accuracy(scored: DataFrame) -> float:
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]


def opportunity_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.opportunity_gap(fit_predict(spark, sf_dir), REFERENCE_GROUP)


def group_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.group_metrics(fit_predict(spark, sf_dir))


RECOGNISED = "0.8"  # share of a group's true labels that its own threshold must recognise


def fair_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A decision threshold per race group that recognises true labels equally often, and its cost in accuracy."""
    task = materialize(spark, _income(spark, sf_dir).withColumn("split", M.split_column(SEED, TEST_SIZE)), "fair_thresholds")
    scored = M.fit_and_score(task.where(F.col("split") == "train"), task, FEATURES)
    scored = materialize(spark, scored.select("split", "label", "grp", "probability"), "fair_thresholds")
    train, test = (scored.where(F.col("split") == part) for part in ("train", "test"))
    return M.compare_thresholds(test, M.group_thresholds(train, RECOGNISED))


def shift_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on one state, report accuracy in every other state."""
    task = materialize(spark, _income(spark, sf_dir, carry=("ST",)), "shift_by_region")
    scored = M.fit_and_score(task.where(F.col("ST") == TRAIN_STATE), task.where(F.col("ST") != TRAIN_STATE), FEATURES)
    return M.accuracy_by(scored, F.col("ST").alias("st"))


def shift_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the earliest survey year, report accuracy for each later year."""
    task = materialize(spark, _income(spark, sf_dir), "shift_by_period")
    first = task.agg(F.min("YEAR")).collect()[0][0]
    scored = M.fit_and_score(task.where(F.col("YEAR") == first), task.where(F.col("YEAR") > first), FEATURES)
    return M.accuracy_by(scored, "YEAR")


def cross_validate(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """k-fold accuracy: each fold scored by a model fitted (and standardised) on the other folds."""
    base = materialize(spark, _income(spark, sf_dir), "cross_validate")
    folds = M.balanced_folds(base, new_run_dir(spark, "cross_validate") + "/folds", k, SEED)
    task = materialize(spark, base.join(folds, list(T.KEY)), "cross_validate")
    rows = []
    for fold in range(k):
        scored = M.fit_and_score(task.where(F.col("fold") != fold), task.where(F.col("fold") == fold), FEATURES)
        r = M.accuracy_by(scored).collect()
        rows.append((fold, r[0]["rows"] if r else 0, r[0]["accuracy"] if r else None))
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")


def evaluate_tasks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same model trained and tested on every preset task: test accuracy, and how much more often it
    recognises a true label in group 1 than in group 2.

    The person rows are typed and freed of repeats once, for all tasks.
    """
    columns = dict.fromkeys(c for task in T.PRESETS.values() for c in task.columns())
    persons = materialize(spark, T.typed_rows(_persons(spark, sf_dir), columns), "evaluate_tasks")
    results = []
    for name, task in T.PRESETS.items():
        rows = T.task_from_rows(persons, task).withColumn("split", M.split_column(SEED, TEST_SIZE))
        sizes = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("split") == "train").alias("train")).first()
        measured = (None, None)
        if 0 < sizes["train"] < sizes["rows"]:
            scored = M.fit_and_score(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), task.features)
            recognised = lambda grp: F.avg(F.when(F.col("label") & (F.col("grp") == grp), F.col("prediction").cast("double")))
            correct = F.avg((F.col("prediction") == F.col("label")).cast("double"))
            measured = scored.agg(correct.alias("accuracy"), (recognised(1) - recognised(REFERENCE_GROUP)).alias("gap")).first()
        results.append((f"task_{name}", sizes["rows"], sizes["rows"] - sizes["train"], *measured))
    return spark.createDataFrame(results, "task string, rows bigint, test_rows bigint, accuracy double, gap double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRAIN_TEST_SPLIT_SQL = f"""
SELECT YEAR, SERIALNO, SPORDER, {Q.split_sql(SEED, TEST_SIZE)} AS split FROM ({TASK_INCOME_SQL}) t
"""

_STATS = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)
_SCALED = ", ".join(
    f"({f} - COALESCE(m_{f}, 0.0)) / (CASE WHEN s_{f} IS NULL OR s_{f} = 0 THEN 1.0 ELSE s_{f} END) AS {f}"
    for f in FEATURES
)

STANDARDIZE_SQL = f"""
WITH t AS (SELECT *, {Q.split_sql(SEED, TEST_SIZE)} AS split FROM ({TASK_INCOME_SQL}) x),
s AS (SELECT {_STATS} FROM t WHERE split = 'train')
SELECT YEAR, SERIALNO, SPORDER, split, {_SCALED}, label, grp FROM t, s
"""
