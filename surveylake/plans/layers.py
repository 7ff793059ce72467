"""From raw person rows to the feature table in one job, with every row accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.codes import code_int
from surveylake.operators import dictionary as dd
from surveylake.operators import encode as enc
from surveylake.plans import sql as Q
from surveylake.plans.ingest import load_stage
from surveylake.plans.survey import RULES_YEAR, write_typed
from surveylake.session import new_run_dir, read_table, work_table
from surveylake.sources.files import read_parquet, replace_table, write_parquet

ADULT_AGE = 18
CLASSES = ("repeated", "no_age", "minors", "features")


class LostRowsError(ValueError):
    """Rows went missing, or appeared, between two layers."""


def account(stage: DataFrame, features: DataFrame) -> DataFrame:
    """Per survey year and state: the staged rows, and how many of them ended in which class.

    ``unexplained`` counts adults that the feature table lacks and rows that it holds without a staged one,
    or more than once.  Both tables meet in one aggregation by person, in which copies are already added up.
    """
    raw = stage.select(
        "YEAR", "SERIALNO", code_int("SPORDER").alias("SPORDER"), "ST", code_int("AGEP").alias("age"),
        F.lit(1).alias("staged"), F.lit(0).alias("built"),
    )
    built = features.select(
        F.col("year").alias("YEAR"), F.col("serialno").alias("SERIALNO"), F.col("sporder").alias("SPORDER"),
        F.lit(None).cast("string").alias("ST"), F.lit(None).cast("int").alias("age"), F.lit(0).alias("staged"), F.lit(1).alias("built"),
    )
    person = raw.unionByName(built).groupBy("YEAR", "SERIALNO", "SPORDER").agg(
        F.max("ST").alias("ST"), F.max("age").alias("age"), F.sum("staged").alias("staged"), F.sum("built").alias("built")
    )
    lost = (F.col("built") > 1) | (F.col("staged") == 0) | ((F.col("built") == 0) & (F.col("age") >= ADULT_AGE))
    fate = (
        F.when(lost, F.lit("unexplained")).when(F.col("built") == 1, F.lit("features"))
        .when(F.col("age").isNull(), F.lit("no_age")).otherwise(F.lit("minors"))
    )
    one = lambda name: F.count_if(F.col("fate") == name).alias(name)
    return person.withColumn("fate", fate).groupBy("YEAR", "ST").agg(
        F.sum("staged").alias("raw"), F.sum(F.greatest(F.col("staged") - 1, F.lit(0))).alias("repeated"),
        *[one(name) for name in (*CLASSES[1:], "unexplained")],
    )


def load_layers(persons: DataFrame, dictionary: DataFrame, prefix: str) -> DataFrame:
    """Replace the staged, typed and feature tables named after ``prefix``; returns the account of their rows.

    Each layer is built from the written one before it.  Raises ``LostRowsError`` if a raw row is unaccounted for.
    """
    spark = persons.sparkSession
    run = new_run_dir(spark, "layers")
    stage = load_stage(persons, work_table(spark, f"{prefix}_stage"))
    typed = write_typed(stage, work_table(spark, f"{prefix}_typed"))
    rules = enc.collect_rules(dd.compile_dictionary(dictionary.where(F.col("year") == RULES_YEAR)))
    features = replace_table(enc.silver_wide(typed, rules), work_table(spark, f"{prefix}_features"), f"{run}/features")
    schema = write_parquet(account(stage, features), f"{run}/account")
    found = read_parquet(spark, f"{run}/account", schema)
    bad = found.where((F.col("unexplained") > 0) | (F.col("raw") != sum(F.col(c) for c in CLASSES)))
    for row in bad.limit(1).collect():
        raise LostRowsError(f"rows of {row['YEAR']}, state {row['ST']}, are not accounted for: {row.asDict()}")
    return found.drop("unexplained")


def layered_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw rows to features in one job, and where the rows of each survey year and state went."""
    persons, dictionary = (read_table(spark, sf_dir, name) for name in ("person_records", "dictionary_rows"))
    return load_layers(persons, dictionary, "survey")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LAYERED_LOAD_SQL = f"""
WITH r AS (SELECT {Q.year()} AS YEAR, ST, {Q.code_int('AGEP')} AS age,
                  row_number() OVER (PARTITION BY SERIALNO, SPORDER) AS copy FROM person_records)
SELECT YEAR, ST, count(*)::BIGINT AS raw, count_if(copy > 1)::BIGINT AS repeated,
       count_if(copy = 1 AND age IS NULL)::BIGINT AS no_age, count_if(copy = 1 AND age < {ADULT_AGE})::BIGINT AS minors,
       count_if(copy = 1 AND age >= {ADULT_AGE})::BIGINT AS features
FROM r GROUP BY YEAR, ST
"""
