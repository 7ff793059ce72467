"""Stage jobs: raw person rows into a string table partitioned by survey year and state.

The raw rows carry their file path (``source_file``) and load time; the
survey year is the path's first four characters.  Tables are partitioned by
(YEAR, ST).  A load replaces the whole stage table; adding missing slices
uses dynamic partition overwrite, so a restart after a stop rewrites the same
partitions instead of duplicating rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.codes import survey_year
from surveylake.plans import sql as Q
from surveylake.session import new_run_dir, read_table, work_table
from surveylake.sources.files import read_parquet, replace_table
from surveylake.sources.survey_files import read_survey_files, typed_columns
from surveylake.spec import FILE_COLUMNS, SPEC_COLUMNS

STAGE_PARTITIONS = ("YEAR", "ST")
ROW_ID = ("ST", "SERIALNO", "SPORDER")
LOADED_BEFORE = "2023-01-01 00:00:00+00:00"  # files loaded before this instant are already staged
SLICE_YEARS = (2018, 2021)
SLICE_STATES = ("06", "33", "13")


def _persons(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "person_records")


def survey_columns(df: DataFrame) -> list[str]:
    """Every survey column of a raw person frame (not the file bookkeeping columns or YEAR)."""
    return [c for c in df.columns if c not in FILE_COLUMNS and c != "YEAR"]


def stage_rows(raw: DataFrame, columns=None) -> DataFrame:
    """YEAR plus the chosen columns (default: all) as read; absent spec columns become NULL strings."""
    cols = columns if columns is not None else [c for c in raw.columns if c != "YEAR"]
    present = set(raw.columns)
    picked = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in cols]
    year = F.col("YEAR") if "YEAR" in present else survey_year().alias("YEAR")
    return raw.select(year, *picked)


def write_stage(df: DataFrame, path: str) -> None:
    """Write a stage table partitioned by (YEAR, ST), replacing only the partitions present in ``df``."""
    (
        df.hint("rebalance", *STAGE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STAGE_PARTITIONS)
        .parquet(path)
    )


def read_stage(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return read_parquet(spark, path, like.schema)


def fields_map(names) -> "F.Column":
    pairs = []
    for n in names:
        pairs += [F.lit(n), F.col(n)]
    return F.create_map(*pairs)


def load_stage(raw: DataFrame, table: str, columns=None, rebalance: bool = True) -> DataFrame:
    """Replace the stage table ``table`` by the rows of ``raw``; slices that it held before are gone.

    ``rebalance=False`` spares the shuffle where tasks already hold few slices each.
    """
    path = new_run_dir(raw.sparkSession, "stage") + "/persons"
    return replace_table(stage_rows(raw, columns), table, path, STAGE_PARTITIONS, rebalance)


def periods(stage: DataFrame) -> DataFrame:
    """Staged rows as key and a map of all other survey columns."""
    others = [c for c in survey_columns(stage) if c not in ROW_ID]
    return stage.select("YEAR", *ROW_ID, fields_map(others).alias("fields"))


def ingest_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every raw person row tagged with its survey year; a rerun replaces the table."""
    return periods(load_stage(_persons(spark, sf_dir), work_table(spark, "stage_persons")))


def ingest_projected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage only the 49 spec columns, picked by name; a rerun replaces the table."""
    return load_stage(_persons(spark, sf_dir), work_table(spark, "stage_persons_spec"), list(SPEC_COLUMNS))


def missing_slices(requested: DataFrame, stage: DataFrame) -> DataFrame:
    """Requested (YEAR, ST) slices that the stage table does not hold yet."""
    loaded = stage.select(*STAGE_PARTITIONS).distinct()
    return requested.select(*STAGE_PARTITIONS).distinct().join(loaded, list(STAGE_PARTITIONS), "left_anti")


def append_missing(source: DataFrame, stage_path: str, stage: DataFrame, requested: DataFrame = None) -> DataFrame:
    """Append every requested slice the stage table lacks; returns those slices.

    The slices are written with dynamic partition overwrite, so a run that
    stopped part way and is started again rewrites exactly the slices that
    are still missing; nothing is loaded twice.
    """
    staged = stage_rows(source)
    wanted = staged if requested is None else requested
    todo = missing_slices(wanted, stage)
    todo_rows = todo.collect()  # one row per file: a file listing, not data
    if todo_rows:
        keys = todo.sparkSession.createDataFrame(todo_rows, todo.schema)
        write_stage(staged.join(keys, list(STAGE_PARTITIONS), "left_semi"), stage_path)
    return todo.sparkSession.createDataFrame(todo_rows, todo.schema)


def ingest_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only the (year, state) files not yet staged and report the rows appended per file."""
    raw = _persons(spark, sf_dir)
    path = new_run_dir(spark, "ingest_missing") + "/persons"
    already = raw.where(F.col("loaded_at") < F.lit(LOADED_BEFORE).cast("timestamp"))
    staged_before = stage_rows(already)
    write_stage(staged_before, path)
    stage = read_stage(spark, path, staged_before)
    appended = append_missing(raw, path, stage)
    table = read_stage(spark, path, staged_before)
    return (
        table.join(appended, list(STAGE_PARTITIONS), "left_semi")
        .groupBy(*STAGE_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ingest_files(spark: SparkSession, paths_by_year: dict, table: str, columns=None) -> DataFrame:
    """Replace the stage table by the rows of person files, given per survey year.

    Files are read with their headers checked and their columns matched by name; ``columns`` (default: all)
    are kept, absent ones as NULL.  A survey file holds one state, so its rows go into the table without a shuffle.
    """
    return load_stage(read_survey_files(spark, paths_by_year), table, columns, rebalance=False)


class MissingSliceError(LookupError):
    """A requested survey year or state has no rows."""


def load_slices(raw: DataFrame, years, states) -> DataFrame:
    """Person rows of the chosen years and states, typed with overrides, columns aligned by name.

    The year and state filters reach the Parquet scan (a prefix test on the
    file path and an IN list on ST).  Requesting a year or state without rows
    raises ``MissingSliceError``.
    """
    years = [int(y) for y in years]
    states = [str(s) for s in states]
    by_year = reduce(lambda a, b: a | b, [F.col("source_file").startswith(f"{y}/") for y in years])
    rows = raw.where(by_year & F.col("ST").isin(states))
    found = rows.select(survey_year().alias("YEAR"), "ST").distinct().collect()
    have_years = {r["YEAR"] for r in found}
    have_states = {r["ST"] for r in found}
    missing = [f"year {y}" for y in years if y not in have_years] + [f"state {s}" for s in states if s not in have_states]
    if missing:
        raise MissingSliceError("no rows for " + ", ".join(missing))
    return rows.select(survey_year().alias("YEAR"), *typed_columns(survey_columns(raw)))


def survey_slice_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = _persons(spark, sf_dir)
    typed = load_slices(raw, SLICE_YEARS, SLICE_STATES)
    fixed = ["YEAR", "RT", "SERIALNO", "ST", "SPORDER", "PINCP"]
    others = [c for c in typed.columns if c not in fixed]
    return typed.select(*fixed, fields_map(others).alias("codes"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PERIOD_MAP = Q.string_map([c for c in Q.PERSON_FILE_COLUMNS if c not in ROW_ID])
_SLICE_FIXED = ("RT", "SERIALNO", "ST", "SPORDER", "PINCP")
_SLICE_MAP = "MAP([{}], [{}])".format(
    ", ".join(f"'{c}'" for c in Q.PERSON_FILE_COLUMNS if c not in _SLICE_FIXED),
    ", ".join(Q.code_int(c) for c in Q.PERSON_FILE_COLUMNS if c not in _SLICE_FIXED),
)

INGEST_PERIODS_SQL = f"SELECT {Q.year()} AS YEAR, ST, SERIALNO, SPORDER, {_PERIOD_MAP} AS fields FROM person_records"

INGEST_PROJECTED_SQL = f"SELECT {Q.year()} AS YEAR, {', '.join(Q.SPEC_LIST)} FROM person_records"

INGEST_MISSING_SQL = f"""
SELECT {Q.year()} AS YEAR, ST, count(*)::BIGINT AS rows
FROM person_records
WHERE ({Q.year()}, ST) NOT IN (SELECT ({Q.year()}, ST) FROM person_records
                                WHERE loaded_at < TIMESTAMPTZ '{LOADED_BEFORE}')
GROUP BY ALL
"""

SURVEY_SLICE_LOAD_SQL = f"""
SELECT {Q.year()} AS YEAR, RT, SERIALNO, {Q.code_int('ST')} AS ST, {Q.code_int('SPORDER')} AS SPORDER,
       {Q.code_double('PINCP')} AS PINCP, {_SLICE_MAP} AS codes
FROM person_records
WHERE {Q.year()} IN {tuple(SLICE_YEARS)} AND ST IN {Q.in_list(SLICE_STATES)}
"""
