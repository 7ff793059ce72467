"""Hand-written cases for dictionary classes, encodings, cohorts and statistics.

Dictionary rows and person rows here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from surveylake.operators import dictionary as dd
from surveylake.operators import encode as enc
from surveylake.operators import stats as S
from surveylake.operators import tasks as T

DD_SCHEMA = ("year int, line_no bigint, heirarchy string, field string, category string, subtype string, "
             "name_text string, code string, text string")


def field_rows(field, codes, category="C", subtype="1", missing=False, name=True, start=1):
    rows, n = [], start
    if name:
        rows.append((2021, n, "NAME", field, category, subtype, f"{field} description", None, None))
        n += 1
    if missing:
        rows.append((2021, n, "VAL", field, category, subtype, "b", "b" * int(subtype), "N/A"))
        n += 1
    for c in codes:
        rows.append((2021, n, "VAL", field, category, subtype, c, c, f"label {c}"))
        n += 1
    return rows


def compile_rows(spark, rows):
    return {r["field"]: r for r in dd.compile_dictionary(spark.createDataFrame(rows, DD_SCHEMA)).collect()}


def test_classes(spark):
    rows = []
    start = 1
    for f, codes, kw in [
        ("one", ["1"], {}), ("two", ["1", "2"], {}), ("twob", ["1", "2"], {"missing": True}),
        ("three", ["1", "2", "3"], {}), ("ten", [str(i) for i in range(10)], {}),
        ("eleven", [str(i) for i in range(11)], {}), ("tenb", [str(i) for i in range(10)], {"missing": True}),
        ("wide", ["00001", "00002"], {"subtype": "5"}), ("num", ["0", "99"], {"category": "N"}),
        ("odd", ["1"], {"category": "X"}),
    ]:
        r = field_rows(f.upper(), codes, start=start, **kw)
        rows += r
        start += len(r)
    c = compile_rows(spark, rows)
    assert c["one"]["cardinality"] == "binary" and c["two"]["cardinality"] == "binary"
    assert c["twob"]["cardinality"] == "binary" and c["twob"]["n_codes"] == 2 and c["twob"]["has_null"] == 1
    assert c["three"]["cardinality"] == "small categorical" and c["ten"]["cardinality"] == "small categorical"
    assert c["tenb"]["cardinality"] == "small categorical"
    assert c["eleven"]["cardinality"] == "large categorical"
    assert c["wide"]["cardinality"] == "large categorical"
    assert c["num"]["cardinality"] == "number" and (c["num"]["lower_bound"], c["num"]["upper_bound"]) == (0, 99)
    assert c["odd"]["cardinality"] == "ERROR"
    assert c["twob"]["lower_bound"] == 1 and c["twob"]["codes"][0] == "null_str"


def test_dictionary_quirks(spark):
    rows = field_rows("MAR", ["1", "2", "3"])
    rows = [rows[0], rows[3], rows[1], rows[2]]  # shuffled rows; line numbers keep the order
    rows += [(2021, 10, "VAL", "NOLABEL", "C", "1", "1", "1", None), (2021, 11, "VAL", "NOLABEL", "C", "1", "2", "2", "two")]
    rows += [(2021, 12, "NAME", "NOLABEL", "C", "1", "No label", None, None)]
    rows += [(2021, 13, "VAL", "NONAME", "C", "1", "1", "1", "x")]
    rows += field_rows("REP", ["-1", "B", "bbb"], start=20)
    rows += [(2021, 30, "NAME", "REP", "C", "1", "REP description", None, None)]  # repeated NAME row
    c = compile_rows(spark, rows)
    assert c["mar"]["codes"] == ["1", "2", "3"] and c["mar"]["texts"][0] == "label 1"
    assert c["nolabel"]["texts"] == [None, "two"]
    assert "noname" not in c
    assert c["rep"]["codes"] == ["-1", "B", "null_str"] and c["rep"]["has_null"] == 1
    assert c["rep"]["lower_bound"] is None and c["rep"]["upper_bound"] is None  # position has_null holds "B"


def test_binary_rules(spark):
    rows = field_rows("MLPA", ["0", "1"], missing=True) + field_rows("SAME", ["1", "1"], start=10)
    rows += field_rows("SOLO", ["1"], missing=True, start=20)
    compiled = dd.compile_dictionary(spark.createDataFrame(rows, DD_SCHEMA))
    rules = {r["field"]: r for r in dd.binary_rules(compiled, ["mlpa", "same", "solo"]).collect()}
    assert (rules["mlpa"]["code_true"], rules["mlpa"]["code_false"]) == ("0", "1")
    assert (rules["same"]["code_true"], rules["same"]["code_false"]) == ("1", "0")
    assert (rules["solo"]["code_true"], rules["solo"]["code_false"]) == ("1", None)


def test_encodings(spark):
    rules = enc.Rules(
        onehot=(("mar_NULL", "mar", "null_str", None), ("mar_1", "mar", "1", 1), ("mar_2", "mar", "2", 2),
                ("mar_B", "mar", "B", None)),
        binary=(("mlpa", "0", "1"), ("solo", "1", None)),
        smallcat_fields=("mar",), largecat_fields=(), number_fields=(),
    )
    df = spark.createDataFrame([(1, 1, 0, 1), (2, None, 1, 2), (3, 7, None, None)], "sporder int, mar int, mlpa int, solo int")
    df = df.withColumn("year", F.lit(2021)).withColumn("serialno", F.lit("x"))
    onehot = {r["sporder"]: r for r in enc.encode_one_hot(df, rules).collect()}
    assert (onehot[1]["mar_NULL"], onehot[1]["mar_1"], onehot[1]["mar_2"], onehot[1]["mar_B"]) == (0, 1, 0, 0)
    assert (onehot[2]["mar_NULL"], onehot[2]["mar_1"], onehot[2]["mar_B"]) == (1, 0, 0)
    assert (onehot[3]["mar_NULL"], onehot[3]["mar_1"], onehot[3]["mar_2"]) == (0, 0, 0)  # unknown code: all zeros
    binary = {r["sporder"]: r for r in enc.encode_binary(df, rules).collect()}
    assert (binary[1]["mlpa"], binary[2]["mlpa"], binary[3]["mlpa"]) == (1, 0, None)
    assert (binary[1]["solo"], binary[2]["solo"]) == (1, None)


def test_alignment_check(spark):
    a = spark.createDataFrame([(2021, "s", 1), (2021, "s", 2)], "year int, serialno string, sporder int")
    b = spark.createDataFrame([(2021, "s", 1), (2021, "s", 1)], "year int, serialno string, sporder int")
    assert enc.check_alignment({"a": a, "c": a}) == 2
    with pytest.raises(enc.AlignmentError):
        enc.check_alignment({"a": a, "b": b})


PERSON = "YEAR_FILE string, SERIALNO string, SPORDER string, AGEP string, PINCP string, WKHP string, PWGTP string"


def test_income_cohort_thresholds(spark):
    ages = ["16", "17", "18", None, "35", "90"]
    incomes = ["100", "101", "50000", "50001", None, " "]
    rows = []
    for i, a in enumerate(ages):
        for j, p in enumerate(incomes):
            rows.append(("2021/1-Year/psam_p06.csv", f"2021HU{i}{j}", "1", a, p, "40", "1"))
    rows.append(("2021/1-Year/psam_p06.csv", "2021HUz", "1", "30", "60000", "0", "1"))  # zero hours
    rows.append(("2021/1-Year/psam_p06.csv", "2021HUw", "1", "30", "60000", "40", "0"))  # zero weight
    persons = spark.createDataFrame(rows, PERSON).withColumnRenamed("YEAR_FILE", "source_file")
    for c in T.INCOME.features:
        if c not in persons.columns:
            persons = persons.withColumn(c, F.lit("1"))
    out = {r["SERIALNO"]: r for r in T.build_task(persons, T.INCOME).collect()}
    kept = {k for k in out}
    expected = {f"2021HU{i}{j}" for i, a in enumerate(ages) for j, p in enumerate(incomes)
                if a is not None and int(a) > 16 and p not in (None, " ") and float(p) > 100}
    assert kept == expected
    assert out["2021HU53"]["label"] is True and out["2021HU52"]["label"] is False


def test_mobility_keeps_missing_age(spark):
    rows = [("2021/1-Year/psam_p06.csv", f"s{a}", "1", a) for a in ["18", "19", "34", "35", None]]
    persons = spark.createDataFrame(rows, "source_file string, SERIALNO string, SPORDER string, AGEP string")
    for c in T.MOBILITY.columns():
        if c not in persons.columns:
            persons = persons.withColumn(c, F.lit(None).cast("string"))
    kept = sorted(r["SERIALNO"] for r in T.build_task(persons, T.MOBILITY).collect())
    assert kept == ["s19", "s34", "sNone"]


def test_histogram_edges(spark):
    empty = spark.createDataFrame([], "x double")
    assert S.histogram(empty, "x", 5).count() == 0
    const = spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double")
    assert [tuple(r) for r in S.histogram(const, "x", 5).collect()] == [(1, 2.0, 2.0, 2)]
    vals = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "x double")
    h = {r["bin"]: r for r in S.histogram(vals, "x", 10).collect()}
    assert len(h) == 10 and h[10]["n"] == 1 and h[1]["n"] == 1 and h[2]["n"] == 1 and h[5]["n"] == 0


def test_trims_on_constant_and_null(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,), (-5.0,)], "x double")
    assert S.zscore_trim(df, "x").count() == 2
    const = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    assert S.zscore_trim(const, "x").count() == 2
    assert S.stddev_trim(const, "x").count() == 0
    profile = {r["column_name"]: r for r in S.column_profile(spark.createDataFrame(
        [(1.0, None), (float("nan"), None), (float("nan"), None)], "a double, b string")).collect()}
    assert profile["a"]["n_distinct"] == 2 and profile["b"]["non_null"] == 0 and profile["b"]["n_distinct"] == 0
