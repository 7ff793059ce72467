"""Household jobs: enrich persons with household columns, semi-join by key set, count checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.codes import code_int
from surveylake.operators import households as H
from surveylake.plans import sql as Q
from surveylake.plans.ingest import fields_map
from surveylake.session import new_run_dir, read_table
from surveylake.sources.files import read_parquet
from surveylake.spec import HOUSEHOLD_ONLY


class RowCountError(ValueError):
    """The enrich join lost or duplicated persons."""


def _inputs(spark, sf_dir):
    return read_table(spark, sf_dir, "person_records"), read_table(spark, sf_dir, "household_records")


def household_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write persons with household columns (partition status=ok) and the quarantine (other statuses)
    in one pass, check the person count is kept, and return the enriched persons."""
    persons, households = _inputs(spark, sf_dir)
    path = new_run_dir(spark, "household_enrich") + "/persons"
    before = Observation("persons before the join")
    enriched = H.enrich(persons, households, before=before)
    enriched.write.mode("overwrite").partitionBy("status").parquet(path)
    table = read_parquet(spark, path, enriched.schema)
    by_status = {r["status"]: r["n"] for r in table.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = before.get["persons"]
    if sum(by_status.values()) != expected:
        raise RowCountError(f"enrich kept {sum(by_status.values())} of {expected} persons")
    good = table.where(F.col("status") == H.OK)
    others = H.person_columns(persons, exclude=("SERIALNO", "SPORDER"))
    return good.select("YEAR", "SERIALNO", "SPORDER", fields_map(others).alias("person"), *HOUSEHOLD_ONLY)


def household_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persons without a unique household and the reason."""
    persons, households = _inputs(spark, sf_dir)
    return H.enrich(persons, households).where(F.col("status") != H.OK).select(
        "YEAR", "SERIALNO", "SPORDER", F.col("status").alias("reason")
    )


def semi_join_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Person rows of renter households."""
    persons, households = _inputs(spark, sf_dir)
    kept = H.semi_join(persons, H.renter_keys(households))
    others = H.person_columns(persons, exclude=("SERIALNO", "SPORDER", "ST"))
    return kept.select("YEAR", "SERIALNO", "SPORDER", "ST", "source_file", "loaded_at", fields_map(others).alias("fields"))


def household_size_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    persons, households = _inputs(spark, sf_dir)
    return H.size_mismatches(persons, households)


def approx_households_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.approx_households(read_table(spark, sf_dir, "person_records"))


def income_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.income_quartiles(read_table(spark, sf_dir, "person_records"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ENRICH_MAP = Q.string_map([c for c in Q.PERSON_FILE_COLUMNS if c not in ("SERIALNO", "SPORDER")], "p.")
_SEMI_MAP = Q.string_map([c for c in Q.PERSON_FILE_COLUMNS if c not in ("SERIALNO", "SPORDER", "ST")], "p.")

HOUSEHOLD_ENRICH_SQL = f"""
WITH p AS (SELECT DISTINCT {Q.year()} AS YEAR, * FROM person_records),
h AS (SELECT DISTINCT {Q.year()} AS YEAR, * FROM household_records),
hk AS (SELECT YEAR, SERIALNO, {', '.join(f'max({c}) AS {c}' for c in HOUSEHOLD_ONLY)}
       FROM h GROUP BY YEAR, SERIALNO HAVING count(*) = 1)
SELECT p.YEAR, p.SERIALNO, p.SPORDER, {_ENRICH_MAP} AS person, {', '.join('hk.' + c for c in HOUSEHOLD_ONLY)}
FROM p JOIN hk ON p.YEAR = hk.YEAR AND p.SERIALNO = hk.SERIALNO
"""

SEMI_JOIN_KEYS_SQL = f"""
SELECT {Q.year('p.source_file')} AS YEAR, p.SERIALNO, p.SPORDER, p.ST, p.source_file, p.loaded_at, {_SEMI_MAP} AS fields
FROM person_records p
WHERE ({Q.year('p.source_file')}, p.SERIALNO) IN (
  SELECT ({Q.year()}, SERIALNO) FROM household_records WHERE trim(TEN) = '3')
"""

HOUSEHOLD_SIZE_CHECK_SQL = f"""
WITH f AS (SELECT {Q.year()} AS YEAR, SERIALNO, count(DISTINCT SPORDER)::BIGINT AS found
           FROM person_records GROUP BY ALL),
s AS (SELECT {Q.year()} AS YEAR, SERIALNO, count(*) AS n_rows,
             min({Q.code_int('NP')}) AS lo, max({Q.code_int('NP')}) AS hi
      FROM household_records GROUP BY ALL),
j AS (SELECT COALESCE(f.YEAR, s.YEAR) AS YEAR, COALESCE(f.SERIALNO, s.SERIALNO) AS SERIALNO,
             CAST(CASE WHEN s.lo = s.hi THEN s.lo END AS INTEGER) AS stated,
             COALESCE(f.found, 0)::BIGINT AS found, s.n_rows, f.found AS f_found
      FROM f FULL JOIN s ON f.YEAR = s.YEAR AND f.SERIALNO = s.SERIALNO)
SELECT YEAR, SERIALNO, stated, found FROM j
WHERE n_rows IS NULL OR f_found IS NULL OR stated IS DISTINCT FROM found
"""


INCOME_BINS = 10


def household_income_distribution(spark: SparkSession, sf_dir: str, bins: int = INCOME_BINS) -> DataFrame:
    """Equal-width histogram of household income per survey year and state.

    Housing units only (group quarters carry no household income) and
    readable income cells only.  When a household key has several rows (a
    corrected file), the row loaded last wins.  Bin edges come from each
    group's own minimum and maximum: one small statistics row per group, so
    the per-row bin is a lookup in a table bounded by the number of groups.
    Empty bins appear with n = 0; a group whose values are all equal has one
    bin with lo = hi.
    """
    hh = H.with_year(read_table(spark, sf_dir, "household_records"))
    rows = (
        hh.where(F.trim("TYPEHUGQ") == "1")
        .select("YEAR", "ST", "SERIALNO", "loaded_at", code_int("HINCP").alias("income"))
        .groupBy("YEAR", "ST", "SERIALNO")
        .agg(F.max_by("income", F.struct("loaded_at", "income")).alias("income"))
        .where(F.col("income").isNotNull())
    )
    stats = rows.groupBy("YEAR", "ST").agg(F.min("income").alias("mn"), F.max("income").alias("mx"))
    width = (F.col("mx") - F.col("mn")).cast("double") / F.lit(bins)
    bucket = F.when(F.col("mx") == F.col("mn"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("income") - F.col("mn")) / width).cast("int") + 1, F.lit(bins))
    )
    counts = rows.join(F.broadcast(stats), ["YEAR", "ST"]).groupBy("YEAR", "ST", bucket.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    all_bins = stats.select(
        "YEAR", "ST", "mn", "mx",
        F.explode(F.when(F.col("mx") == F.col("mn"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    lo = F.col("mn").cast("double") + (F.col("bin") - 1) * width
    hi = F.when(F.col("mx") == F.col("mn"), F.col("mn").cast("double")).otherwise(lo + width)
    return all_bins.join(counts, ["YEAR", "ST", "bin"], "left").select(
        "YEAR", "ST", F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


HOUSEHOLD_INCOME_DISTRIBUTION_SQL = f"""
WITH h AS (SELECT {Q.year()} AS YEAR, ST, SERIALNO, loaded_at, {Q.code_int('HINCP')} AS income
           FROM household_records WHERE trim(TYPEHUGQ) = '1'),
r AS (SELECT YEAR, ST, SERIALNO, first(income ORDER BY loaded_at DESC, income DESC NULLS LAST) AS income
      FROM h GROUP BY ALL),
v AS (SELECT * FROM r WHERE income IS NOT NULL),
s AS (SELECT YEAR, ST, min(income) AS mn, max(income) AS mx FROM v GROUP BY ALL),
c AS (SELECT v.YEAR, v.ST,
             CASE WHEN mx = mn THEN 1 ELSE LEAST(CAST(floor((income - mn) / ((mx - mn)::DOUBLE / {INCOME_BINS})) AS INTEGER) + 1, {INCOME_BINS}) END AS bin,
             count(*)::BIGINT AS n
      FROM v JOIN s ON v.YEAR = s.YEAR AND v.ST = s.ST GROUP BY ALL),
b AS (SELECT YEAR, ST, mn, mx, unnest(CASE WHEN mx = mn THEN [1] ELSE range(1, {INCOME_BINS} + 1) END) AS bin FROM s)
SELECT b.YEAR, b.ST, CAST(b.bin AS INTEGER) AS bin,
       mn::DOUBLE + (b.bin - 1) * ((mx - mn)::DOUBLE / {INCOME_BINS}) AS lo,
       CASE WHEN mx = mn THEN mn::DOUBLE ELSE mn::DOUBLE + (b.bin - 1) * ((mx - mn)::DOUBLE / {INCOME_BINS}) + ((mx - mn)::DOUBLE / {INCOME_BINS}) END AS hi,
       COALESCE(c.n, 0)::BIGINT AS n
FROM b LEFT JOIN c ON b.YEAR = c.YEAR AND b.ST = c.ST AND b.bin = c.bin
"""
