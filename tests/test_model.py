"""Model jobs against an exact penalised logistic regression solved with NumPy (Newton's method)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveylake.operators import model as M
from surveylake.operators import tasks as T
from surveylake.plans import evaluate


def exact_fit(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """argmin 0.5*|w|^2 + sum log-loss, intercept (last weight) unpenalised."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-Xb @ w))
        grad = Xb.T @ (p - y) + reg @ w
        hess = (Xb * (p * (1 - p))[:, None]).T @ Xb + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def exact_predictions(train: pd.DataFrame, test: pd.DataFrame, features) -> np.ndarray:
    return exact_probabilities(train, test, features) >= 0.5


def exact_probabilities(train: pd.DataFrame, test: pd.DataFrame, features) -> np.ndarray:
    m = train[list(features)].mean()
    s = train[list(features)].std(ddof=0).replace(0, 1.0)
    Xtr = ((train[list(features)] - m) / s).to_numpy()
    Xte = ((test[list(features)] - m) / s).to_numpy()
    w = exact_fit(Xtr, train["label"].astype(float).to_numpy())
    return 1.0 / (1.0 + np.exp(-(np.hstack([Xte, np.ones((len(Xte), 1))]) @ w)))


@pytest.fixture(scope="module")
def income(spark, sf001):
    task = evaluate._income(spark, sf001).withColumn("split", M.split_column(0, 0.2))
    return task.toPandas()


def test_fit_predict_close_to_exact_optimum(spark, sf001, income):
    scored = evaluate.fit_predict(spark, sf001).toPandas()
    train = income[income.split == "train"]
    test = income[income.split == "test"].merge(scored[list(T.KEY) + ["prediction"]], on=list(T.KEY))
    assert len(test) == len(scored) == (income.split == "test").sum()
    exact = exact_predictions(train, test, T.INCOME.features)
    acc_exact = (exact == test["label"]).mean()
    acc_spark = (test["prediction"] == test["label"]).mean()
    assert abs(acc_exact - acc_spark) <= 0.01
    assert (exact != test["prediction"]).mean() <= 0.02


def test_fair_thresholds_close_to_exact_optimum(spark, sf001, income):
    train, test = income[income.split == "train"], income[income.split == "test"]
    scored = income.assign(p=exact_probabilities(train, income, T.INCOME.features))
    found = {r["grp"]: r for r in evaluate.fair_thresholds(spark, sf001).collect()}
    assert set(found) == set(test.grp)
    for grp, row in found.items():
        mine = scored[scored.grp == grp]
        positive = np.sort(mine[(mine.split == "train") & mine.label].p)[::-1]
        threshold = positive[(4 * len(positive) + 4) // 5 - 1] if len(positive) else 0.5
        rows = mine[mine.split == "test"]
        assert row["rows"] == len(rows) and abs(row["threshold"] - threshold) <= 0.01
        for limit, when in ((0.5, "before"), (threshold, "after")):
            assert abs(((rows.p >= limit) == rows.label).mean() - row[f"accuracy_{when}"]) <= max(0.02, 1.001 / len(rows))
            hits = rows[rows.label].p >= limit
            assert row[f"tpr_{when}"] is None if hits.empty else abs(hits.mean() - row[f"tpr_{when}"]) <= max(0.02, 1.001 / len(hits))


def test_split_share_and_stability(spark, sf001, income):
    share = (income.split == "test").mean()
    assert 0.15 < share < 0.25
    again = evaluate.train_test_split(spark, sf001).toPandas()
    merged = income[list(T.KEY) + ["split"]].merge(again, on=list(T.KEY), suffixes=("", "_2"))
    assert len(merged) == len(income) and (merged.split == merged.split_2).all()
    other = evaluate._income(spark, sf001).select(*T.KEY, M.split_column(7, 0.2).alias("split")).toPandas()
    assert (other.sort_values(list(T.KEY)).split.to_numpy() != income.sort_values(list(T.KEY)).split.to_numpy()).any()


def test_split_share_on_larger_input(spark):
    keys = spark.range(50_000).select(
        F.lit(2021).alias("YEAR"), F.concat(F.lit("2021HU"), F.col("id").cast("string")).alias("SERIALNO"),
        F.lit(1).alias("SPORDER"),
    )
    share = keys.select((M.split_column(0, 0.2) == "test").cast("double").alias("t")).agg(F.avg("t")).collect()[0][0]
    assert abs(share - 0.2) <= 0.01


def test_fairness_metrics_follow_predictions(spark, sf001):
    scored = evaluate.fit_predict(spark, sf001)
    pdf = scored.toPandas()
    gap = {r["grp"]: r for r in M.opportunity_gap(scored).collect()}
    pos = pdf[pdf.label]
    tpr = pos.groupby("grp").prediction.mean()
    for g, v in tpr.items():
        assert gap[g]["tpr"] == pytest.approx(v)
        assert gap[g]["gap_to_2"] == pytest.approx(v - tpr[2])
    metrics = {r["grp"]: r for r in M.group_metrics(scored).collect()}
    for g, part in pdf.groupby("grp"):
        assert metrics[g]["rows"] == len(part)
        assert metrics[g]["accuracy"] == pytest.approx((part.prediction == part.label).mean())
        assert metrics[g]["positive_rate"] == pytest.approx(part.prediction.mean())


def test_cross_validation_folds_are_balanced(spark, sf001):
    out = evaluate.cross_validate(spark, sf001).collect()
    sizes = [r["rows"] for r in out]
    assert len(out) == 5 and max(sizes) - min(sizes) <= 1
    total = evaluate._income(spark, sf001).count()
    assert sum(sizes) == total
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in out)


def test_shift_jobs_cover_other_groups(spark, sf001, income):
    region = evaluate.shift_by_region(spark, sf001).collect()
    assert "06" not in {r["st"] for r in region}
    period = evaluate.shift_by_period(spark, sf001).collect()
    first = income.YEAR.min()
    assert {r["YEAR"] for r in period} == set(income.YEAR.unique()) - {first}
    assert sum(r["rows"] for r in period) == (income.YEAR > first).sum()


def test_every_task_is_as_accurate_as_its_exact_optimum(spark, sf001):
    found = {r["task"]: r for r in evaluate.evaluate_tasks(spark, sf001).collect()}
    assert set(found) == {f"task_{name}" for name in T.PRESETS}
    for name, task in T.PRESETS.items():
        rows = T.build_task(spark.read.parquet(f"{sf001}/person_records.parquet"), task).withColumn("split", M.split_column(0, 0.2)).toPandas()
        train, test = rows[rows.split == "train"], rows[rows.split == "test"]
        exact = exact_predictions(train, test, task.features)
        row = found[f"task_{name}"]
        assert (row["rows"], row["test_rows"]) == (len(rows), len(test))
        assert abs((exact == test["label"]).mean() - row["accuracy"]) <= 0.01
        shares = [exact[(test.label & (test.grp == grp)).to_numpy()].mean() for grp in (1, 2)]
        assert abs(shares[0] - shares[1] - row["gap"]) <= 0.05
