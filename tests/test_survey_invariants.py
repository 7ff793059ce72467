"""Invariants of the feature tables and the approximate survey aggregates at sf0.01."""

import duckdb
from pyspark.sql import functions as F

from surveylake.operators import encode as enc
from surveylake.plans import households, survey
from surveylake.session import read_table
from tests.compare import rows_of_spark


def test_wide_table_equals_rejoined_groups(spark, sf001):
    wide = sorted(rows_of_spark(survey.silver_wide(spark, sf001)))
    joined = sorted(rows_of_spark(survey.join_aligned(spark, sf001)))
    assert wide == joined and len(wide) > 0


def test_wide_projection_has_no_shuffle(spark, sf001):
    rules = survey.rules_for(spark, sf001)
    bronze = spark.read.parquet(*[survey.bronze_load(spark, sf001).inputFiles()[0].rsplit("/year=", 1)[0]])
    plan = enc.silver_wide(bronze, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_one_hot_sums_to_one_for_known_codes(spark, sf001):
    out = survey.encode_one_hot(spark, sf001)
    rules = survey.rules_for(spark, sf001)
    for field in rules.smallcat_fields:
        keys = [n for n, f, _, _ in rules.onehot if f == field]
        total = sum(F.col("onehot")[k] for k in keys)
        known = [c for n, f, _, c in rules.onehot if f == field and c is not None]
        nulls = [n for n, f, t, _ in rules.onehot if f == field and t == "null_str"]
        cond = F.col(field).isin(known) | (F.col(field).isNull() if nulls else F.lit(False))
        bad = out.where(cond & (total != 1)).count()
        assert bad == 0, field
    assert out.select(F.size("onehot")).distinct().collect()[0][0] == len(rules.onehot)


def test_encode_groups_counts(spark, sf001):
    out = {r["table"]: r for r in survey.encode_groups(spark, sf001).collect()}
    n = survey.bronze_load(spark, sf001).count()
    assert {r["rows"] for r in out.values()} == {n}
    assert out["number"]["n_columns"] == 3 + 13 and out["largecat"]["n_columns"] == 3 + 8


def test_approx_households_within_bounds(spark, sf001):
    approx = {(r["YEAR"], r["ST"]): r for r in households.approx_households_by_state(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.execute(
        f"SELECT TRY_CAST(substr(source_file,1,4) AS INTEGER), ST, count(DISTINCT SERIALNO), count(*) "
        f"FROM '{sf001}/person_records.parquet' GROUP BY ALL").fetchall()
    assert len(exact) == len(approx)
    for y, st, hh, persons in exact:
        got = approx[(y, st)]
        assert got["persons"] == persons
        if hh < 100:
            assert got["households"] == hh
        else:
            assert abs(got["households"] - hh) <= 0.05 * hh


def test_income_quartiles_rank_error(spark, sf001):
    got = {(r["YEAR"], r["ST"]): r for r in households.income_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT TRY_CAST(substr(source_file,1,4) AS INTEGER) y, ST, SERIALNO, SPORDER, "
        f"CASE WHEN regexp_full_match(trim(PINCP), '[+-]?[0-9]+') THEN TRY_CAST(trim(PINCP) AS INTEGER) END v "
        f"FROM '{sf001}/person_records.parquet'").fetchall()
    groups = {}
    for y, st, _, _, v in rows:
        if v is not None:
            groups.setdefault((y, st), []).append(v)
    assert set(groups) == set(got)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            value = got[key][name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (key, name)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1


def test_enrich_quarantine_partition(spark, sf001):
    good = households.household_enrich(spark, sf001).count()
    quarantined = households.household_quarantine(spark, sf001)
    persons = read_table(spark, sf001, "person_records")
    distinct = persons.distinct().count()
    assert good + quarantined.count() == distinct
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {"no_household", "ambiguous_household"}


def test_enrich_tells_rows_apart_that_differ_in_the_place_of_a_null(spark, sf001, tmp_path):
    persons = read_table(spark, sf001, "person_records").limit(1)
    swapped = [persons.withColumns({"AGEP": F.lit(a), "SEX": F.lit(b)}) for a, b in (("1", None), (None, "1"), ("1", None))]
    swapped[0].union(swapped[1]).union(swapped[2]).write.parquet(f"{tmp_path}/person_records.parquet")
    read_table(spark, sf001, "household_records").write.parquet(f"{tmp_path}/household_records.parquet")
    found = households.household_enrich(spark, str(tmp_path)).count() + households.household_quarantine(spark, str(tmp_path)).count()
    assert found == 2


def test_income_median_by_education_rank_error(spark, sf001):
    got = {(r["year"], r["schl"]): r for r in survey.income_median_by_education(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT TRY_CAST(substr(source_file,1,4) AS INTEGER) y, SERIALNO, SPORDER, "
        f"CASE WHEN regexp_full_match(trim(SCHL), '[+-]?[0-9]+') THEN TRY_CAST(trim(SCHL) AS INTEGER) END s, "
        f"CASE WHEN regexp_full_match(trim(PINCP), '[+-]?[0-9]+') THEN TRY_CAST(trim(PINCP) AS INTEGER) END v, "
        f"CASE WHEN regexp_full_match(trim(AGEP), '[+-]?[0-9]+') THEN TRY_CAST(trim(AGEP) AS INTEGER) END a "
        f"FROM '{sf001}/person_records.parquet'").fetchall()
    groups = {}
    for y, _, _, s, v, a in rows:
        if a is not None and a >= 18 and v is not None:
            groups.setdefault((y, s), []).append(v)
    assert set(groups) == set(got)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[key]["median_income"]]
        assert ranks and min(abs(r - 0.5 * n) for r in ranks) <= max(1, 0.01 * n) + 1
    assert any(r["label"] for r in got.values())
