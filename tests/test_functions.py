"""The built-in scalar functions the jobs rely on, checked against DuckDB on literal inputs.

The inputs are made-up literals covering NULLs, padding, signs, leading zeros and empty values.
"""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from surveylake.functions.codes import code_double, code_int, survey_year
from surveylake.plans import sql as Q

CELLS = ["06", " 7", "-19998", "1.5", " ", "", "B", None, "+3", "2147483648", "bbb"]


def test_code_reading_matches_sql(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "cell string")
    got = [tuple(r) for r in df.select(code_int("cell"), code_double("cell")).collect()]
    con = duckdb.connect()
    want = [con.execute(f"SELECT {Q.code_int('c')}, {Q.code_double('c')} FROM (SELECT ?::VARCHAR AS c)", [c]).fetchone()
            for c in CELLS]
    assert got == [tuple(w) for w in want]


def test_string_conditional_math(spark):
    df = spark.createDataFrame([("Bronx ", 4.0, 0.0), (None, -2.5, 2.0), ("queens", None, 1.0)], "s string, a double, b double")
    out = df.select(
        F.lower("s"), F.upper(F.trim("s")), F.concat(F.lit("x_"), "s"), F.col("s").like("B%"), F.col("s").contains("ee"),
        F.coalesce("s", F.lit("?")), F.when(F.col("a") > 0, "pos").when(F.col("a") < 0, "neg"),
        F.try_divide("a", "b"), F.abs("a"), F.nullif(F.col("b"), F.lit(0.0)),
    ).collect()
    con = duckdb.connect()
    rows = [("Bronx ", 4.0, 0.0), (None, -2.5, 2.0), ("queens", None, 1.0)]
    sql = ("SELECT lower(s), upper(trim(s)), 'x_' || s, s LIKE 'B%', contains(s, 'ee'), COALESCE(s, '?'), "
           "CASE WHEN a > 0 THEN 'pos' WHEN a < 0 THEN 'neg' END, a / NULLIF(b, 0), abs(a), NULLIF(b, 0) "
           "FROM (SELECT ?::VARCHAR s, ?::DOUBLE a, ?::DOUBLE b)")
    want = [con.execute(sql, list(r)).fetchone() for r in rows]
    assert [tuple(r) for r in out] == [tuple(w) for w in want]


def test_arrays_maps_dates(spark):
    df = spark.createDataFrame([(["a", None, "c"], dt.datetime(2024, 1, 1, 5, 59, 59))], "xs array<string>, ts timestamp")
    r = df.select(
        F.size("xs"), F.get(F.col("xs"), F.lit(1)), F.get(F.col("xs"), F.lit(7)),
        F.try_element_at(F.create_map(F.lit("k"), F.lit(1)), F.lit("z")),
        F.date_trunc("hour", "ts"), F.to_date("ts"), F.date_format("ts", "yyyy-MM-dd HH:mm"),
        F.arrays_zip("xs", F.transform("xs", lambda x: F.upper(x)).alias("up")).getItem(2)["up"],
    ).collect()[0]
    assert tuple(r) == (3, None, None, None, dt.datetime(2024, 1, 1, 5), dt.date(2024, 1, 1), "2024-01-01 05:59", "C")
    exploded = df.select(F.explode("xs")).collect()
    assert [e[0] for e in exploded] == ["a", None, "c"]


@pytest.mark.parametrize("path,year", [("2021/1-Year/psam_p06.csv", 2021), ("x/1-Year", None), (None, None)])
def test_survey_year(spark, path, year):
    assert spark.createDataFrame([(path,)], "p string").select(survey_year("p")).collect()[0][0] == year
