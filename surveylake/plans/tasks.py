"""Prediction-task jobs: the eight presets, a user-defined task, vectors, decoding and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import dictionary as dd
from surveylake.operators import tasks as T
from surveylake.plans import sql as Q
from surveylake.plans.survey import CATEGORY_MAP_SQL
from surveylake.session import new_run_dir, read_table, work_table
from surveylake.sources.files import read_parquet, replace_table, write_parquet

CATEGORY_YEAR = 2018  # dictionary year of the income task's label map
DECODED = ("COW", "SCHL", "MAR", "OCCP", "POBP", "RELP", "SEX", "RAC1P")  # income features replaced by labels


def _persons(spark, sf_dir):
    return read_table(spark, sf_dir, "person_records")


def preset(name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return T.build_task(_persons(spark, sf_dir), T.PRESETS[name])

    job.__name__ = f"task_{name}"
    job.__doc__ = f"The {name.replace('_', ' ')} prediction task: key, features, label, grp."
    return job


task_income = preset("income")
task_employment = preset("employment")
task_health_insurance = preset("health_insurance")
task_public_coverage = preset("public_coverage")
task_travel_time = preset("travel_time")
task_mobility = preset("mobility")
task_employment_filtered = preset("employment_filtered")
task_poverty_ratio = preset("poverty_ratio")

# A task defined by a user rather than a preset: long working weeks among
# employed adults, grouped by sex, with a preprocess hook (drop zero weights)
# and a postprocess hook (fill missing features with -1 instead of 0).
LONG_HOURS = T.Task(
    name="long_hours",
    features=("AGEP", "SCHL", "MAR", "OCCP", "COW", "RAC1P"),
    target="WKHP",
    target_transform=lambda c: c > 40,
    cohort=lambda: (F.col("AGEP") >= 18) & (F.col("ESR") == 1),
    cohort_columns=("ESR", "PWGTP"),
    group="SEX",
    preprocess=lambda df: df.where(F.col("PWGTP") > 0),
    postprocess=lambda df, features: T.fill_missing(df, features, -1.0),
)


def task_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A user-defined task built with the same machinery as the presets."""
    return T.build_task(_persons(spark, sf_dir), LONG_HOURS)


def task_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.task_vectors(task_income(spark, sf_dir), T.INCOME.features)


def income_labels(spark: SparkSession, sf_dir: str):
    """The 2018 label map of the income features, collected (dictionary-sized)."""
    cmap = dd.category_map(read_table(spark, sf_dir, "dictionary_rows"), CATEGORY_YEAR, T.INCOME.features).collect()
    labels, null_labels = {}, {}
    for r in cmap:
        if r["code"] is None:
            null_labels[r["feature"]] = r["label"]
        else:
            labels.setdefault(r["feature"], {})[r["code"]] = r["label"]
    return labels, null_labels


def decode_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The income task with categorical codes replaced by dictionary labels."""
    labels, null_labels = income_labels(spark, sf_dir)
    unfilled = T.build_task(_persons(spark, sf_dir), T.INCOME, fill=False)
    numeric = [f for f in T.INCOME.features if f not in DECODED]
    filled = T.fill_missing(unfilled, numeric, 0.0)
    return T.decode_codes(filled, labels, null_labels, DECODED)


def encode_dummies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded income features replaced by one 0/1 column per observed label."""
    return T.encode_dummies(decode_labels(spark, sf_dir), DECODED)


def csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write features and labels as headered CSV (each with the key), read them back and rejoin.

    A rerun replaces both exported tables.
    """
    root = new_run_dir(spark, "csv_export")
    task = task_income(spark, sf_dir)
    key = list(T.KEY)
    features = key + list(T.INCOME.features)
    labels = key + ["label", "grp"]
    replace_table(task.select(*features), work_table(spark, "income_features"), f"{root}/features", file_format="csv", header=True)
    replace_table(task.select(*labels), work_table(spark, "income_labels"), f"{root}/labels", file_format="csv", header=True)
    as_text = lambda cols: ", ".join(f"`{c}` string" for c in cols)
    f_back = spark.read.schema(as_text(features)).option("header", True).csv(f"{root}/features")
    l_back = spark.read.schema(as_text(labels)).option("header", True).csv(f"{root}/labels")
    f_typed = f_back.select(
        F.col("YEAR").cast("int").alias("YEAR"), "SERIALNO", F.col("SPORDER").cast("int").alias("SPORDER"),
        *[F.col(c).cast("double").alias(c) for c in T.INCOME.features],
    )
    l_typed = l_back.select(
        F.col("YEAR").cast("int").alias("YEAR"), "SERIALNO", F.col("SPORDER").cast("int").alias("SPORDER"),
        F.col("label").cast("boolean").alias("label"), F.col("grp").cast("int").alias("grp"),
    )
    return f_typed.join(l_typed, key)


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a frame once to the workspace and read it back: later steps reuse it without recomputing."""
    path = new_run_dir(spark, job) + "/frame"
    schema = write_parquet(df, path)
    return read_parquet(spark, path, schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_INCOME = T.INCOME.features

TASK_INCOME_SQL = Q.task_sql(_INCOME, "PINCP", "PINCP > 50000",
                             "AGEP > 16 AND PINCP > 100 AND WKHP > 0 AND PWGTP >= 1", needed=("PWGTP",))
TASK_EMPLOYMENT_SQL = Q.task_sql(T.EMPLOYMENT.features, "ESR", "ESR = 1")
TASK_HEALTH_INSURANCE_SQL = Q.task_sql(T.HEALTH_INSURANCE.features, "HINS2", "HINS2 = 1")
TASK_PUBLIC_COVERAGE_SQL = Q.task_sql(T.PUBLIC_COVERAGE.features, "PUBCOV", "PUBCOV = 1", "AGEP < 65 AND PINCP <= 30000")
TASK_TRAVEL_TIME_SQL = Q.task_sql(T.TRAVEL_TIME.features, "JWMNP", "JWMNP > 20",
                                  "AGEP > 16 AND PWGTP >= 1 AND ESR = 1", needed=("PWGTP", "ESR"))
TASK_MOBILITY_SQL = Q.task_sql(T.MOBILITY.features, "MIG", "MIG = 1", "NOT COALESCE(AGEP <= 18 OR AGEP >= 35, FALSE)")
TASK_EMPLOYMENT_FILTERED_SQL = Q.task_sql(T.EMPLOYMENT_FILTERED.features, "ESR", "ESR = 1",
                                          "AGEP > 16 AND AGEP < 90 AND PWGTP >= 1", needed=("PWGTP",))
TASK_POVERTY_RATIO_SQL = Q.task_sql(T.POVERTY_RATIO.features, "POVPIP", "POVPIP < 250")

TASK_VECTORS_SQL = f"""
SELECT YEAR, SERIALNO, SPORDER, [{', '.join(_INCOME)}]::DOUBLE[] AS features, label, grp
FROM ({TASK_INCOME_SQL}) t
"""

CSV_EXPORT_SQL = TASK_INCOME_SQL

_UNFILLED_INCOME = TASK_INCOME_SQL.replace(
    ", ".join(f"COALESCE(CAST({f} AS DOUBLE), 0.0) AS {f}" for f in _INCOME),
    ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in _INCOME),
)


def _decoded(feature: str) -> str:
    by_code = f"(SELECT label FROM cmap WHERE feature = '{feature}' AND code = t.{feature})"
    null_label = f"(SELECT label FROM cmap WHERE feature = '{feature}' AND code IS NULL)"
    return (f"(CASE WHEN t.{feature} IS NULL THEN {null_label} "
            f"ELSE COALESCE({by_code}, CAST(CAST(t.{feature} AS BIGINT) AS VARCHAR)) END) AS {feature}")


DECODE_LABELS_SQL = f"""
WITH cmap AS ({CATEGORY_MAP_SQL}),
t AS ({_UNFILLED_INCOME})
SELECT YEAR, SERIALNO, SPORDER,
  {', '.join(_decoded(f) if f in DECODED else f'COALESCE(t.{f}, 0.0) AS {f}' for f in _INCOME)},
  label, grp
FROM t
"""
