"""Inequality, thresholds, code changes, street holds and layer accounts on small rows made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from surveylake.operators import dictionary as dd
from surveylake.operators import model as M
from surveylake.operators import stats
from surveylake.plans import layers, streets


def brute_gini(rows):
    total = sum(w for _, w in rows)
    mean = sum(x * w for x, w in rows) / total
    apart = sum(w * v * abs(x - y) for x, w in rows for y, v in rows)
    return apart / (2 * total * total * mean) if mean > 0 else None


def test_gini_equals_all_pairs(spark):
    rng = random.Random(5)
    groups = {
        "mixed": [(rng.choice([0, -900, 1500, rng.randrange(200_000)]), rng.randrange(1, 90)) for _ in range(300)],
        "equal": [(700, 3)] * 4,
        "debt": [(-50, 1), (20, 1)],
        None: [(1, 1), (3, 1)],
    }
    rows = [(g, x, w) for g, members in groups.items() for x, w in members]
    ignored = [("mixed", None, 5), ("mixed", 10**6, 0), ("mixed", 10**6, None), ("nobody", None, 1)]
    df = spark.createDataFrame(rows + ignored, "g string, x int, w int").repartition(5)
    for factor in (1, 10):
        got = {r["g"]: r for r in stats.gini(df.withColumn("x", F.col("x") * factor), ["g"], "x", "w", 1000).collect()}
        assert set(got) == set(groups)
        for g, members in groups.items():
            expected = brute_gini(members)
            assert got[g]["persons"] == len(members)
            assert got[g]["gini"] is None if expected is None else math.isclose(got[g]["gini"], expected, abs_tol=1e-9)


def test_running_total_crosses_blocks(spark):
    rows = [("a", i // 10, i, (-1) ** i * i) for i in range(57)] + [(None, 0, 0, 4)]
    df = spark.createDataFrame(rows, "g string, b int, i int, x int").repartition(7)
    got = {(r["g"], r["i"]): r["t"] for r in stats.running_total(df, ["g"], "b", "i", "x", "t").collect()}
    assert got[(None, 0)] == 4
    assert all(got[("a", i)] == sum((-1) ** j * j for j in range(i + 1)) for i in range(57))


@pytest.mark.parametrize("n", [1, 4, 5, 10, 35])
def test_threshold_is_the_highest_that_recognises_enough(spark, n):
    rng = random.Random(n)
    probabilities = [rng.choice([0.25, 0.5, rng.random()]) for _ in range(n)]
    rows = [(1, True, p) for p in probabilities] + [(1, False, 0.99), (2, False, 0.7)]
    df = spark.createDataFrame(rows, "grp int, label boolean, probability double")
    found = {r["grp"]: r["threshold"] for r in M.group_thresholds(df, "0.8").collect()}
    enough = [t for t in probabilities if 5 * sum(p >= t for p in probabilities) >= 4 * n]
    assert found == {1: max(enough)}


def test_thresholds_compared_per_group(spark):
    rows = [(1, True, 0.4), (1, True, 0.6), (1, False, 0.45), (None, True, 0.5), (3, False, 0.1)]
    scored = spark.createDataFrame(rows, "grp int, label boolean, probability double")
    own = spark.createDataFrame([(1, 0.4), (None, 0.9)], "grp int, threshold double")
    got = {r["grp"]: tuple(r)[1:] for r in M.compare_thresholds(scored, own).collect()}
    assert got == {1: (3, 0.4, 0.5, 1.0, 2 / 3, 2 / 3), None: (1, 0.9, 1.0, 0.0, 1.0, 0.0), 3: (1, 0.5, None, None, 1.0, 1.0)}


def test_code_changes(spark):
    def val(year, line, code, text, field="Mar", category="C"):
        return (year, line, "VAL", field, category, code, text)

    rows = [
        val(2018, 1, "01", "Married"), val(2018, 2, "2", "Widowed"), val(2018, 3, "b", "N/A"), val(2018, 4, "3", None),
        val(2020, 1, "1", " married "), val(2020, 2, "2", "Widow"), val(2020, 3, "bb", "N/A"), val(2020, 4, "3", None),
        val(2020, 5, "4", "old"), val(2020, 6, "04", "Single"), val(2020, 7, " ", "blank"), val(2020, 8, "7", "n", category="N"),
        val(2021, 1, "1", "Married", field="MAR"),
    ]
    df = spark.createDataFrame(rows, "year int, line_no int, heirarchy string, field string, category string, code string, text string")
    got = {tuple(r) for r in dd.code_changes(df).collect()}
    assert got == {
        (2020, "MAR", "2", "relabelled", "Widowed", "Widow"), (2020, "MAR", "4", "added", None, "Single"),
        (2021, "MAR", "2", "removed", "Widow", None), (2021, "MAR", "3", "removed", None, None),
        (2021, "MAR", "4", "removed", "Single", None), (2021, "MAR", "null_str", "removed", "N/A", None),
    }
    assert dd.code_changes(df.where("year = 2018")).count() == 0
    assert dd.code_changes(df.where("false")).count() == 0


def test_street_holds_over_months(spark):
    def permit(event, start, end, held, borough="Queens"):
        return (event, start, end, held, borough)

    rows = [
        permit("1", "2023-01-31T22:00:00.000", "2023-02-01T02:00:00.000", "Elm Street, OAK ROAD,, elm street "),
        permit("1", "2023-01-31T22:00:00.000", "2023-02-01T02:00:00.000", "Elm Street, OAK ROAD,, elm street "),
        permit("2", "2023-02-01T01:00:00.000", "2023-02-01T03:00:00.000", "ELM STREET", " queens"),
        permit("3", "2023-02-01T03:00:00.000", "2023-02-01T04:30:00.000", "ELM STREET"),
        permit("4", "2023-02-01T03:00:00.000", "2023-02-01T03:00:00.000", "ELM STREET"),
        permit("5", "soon", "2023-02-01T03:00:00.000", "ELM STREET"),
        permit("6", "2023-03-01T00:00:00.000", "2023-03-01T01:00:00.000", "ELM STREET", None),
        permit("7", "2023-03-01T00:00:00.000", "2023-03-01T01:00:00.000", None),
    ]
    df = spark.createDataFrame(rows, "eventid string, startdatetime string, enddatetime string, parkingheld string, borough string")
    got = {(r["borough"], r["segment"]): tuple(r)[2:] for r in streets.segment_holds(df).collect()}
    assert got == {
        ("QUEENS", "ELM STREET"): (3, 6.5, 2, dt.datetime(2023, 2, 1, 1)),
        ("QUEENS", "OAK ROAD"): (1, 4.0, 1, dt.datetime(2023, 1, 31, 22)),
        (None, "ELM STREET"): (1, 1.0, 1, dt.datetime(2023, 3, 1)),
    }


def test_account_finds_lost_and_surplus_rows(spark):
    stage = spark.createDataFrame(
        [(2021, "a", "1", "06", "40"), (2021, "a", "1", "06", "40"), (2021, "b", "1", "06", " "), (2021, "c", "1", "06", "9"),
         (2021, "d", "1", "33", "50")],
        "YEAR int, SERIALNO string, SPORDER string, ST string, AGEP string",
    )
    features = spark.createDataFrame([(2021, "a", 1), (2021, "x", 1)], "year int, serialno string, sporder int")
    got = {r["ST"]: tuple(r)[2:] for r in layers.account(stage, features).collect()}
    # raw, repeated, no_age, minors, features, unexplained
    assert got == {"06": (4, 1, 1, 1, 1, 0), "33": (1, 0, 0, 0, 0, 1), None: (0, 0, 0, 0, 0, 1)}
