"""Joining persons to their households, and household-level checks.

A household is identified by (YEAR, SERIALNO).  Exact repeated rows count
once on both sides.  Households are first reduced to one row per key with a
count of distinct rows (a bounded aggregate, so a hot key stays cheap); the
person join then cannot multiply rows, and persons without a unique household
are routed to a quarantine with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from surveylake.functions.codes import code_int, survey_year
from surveylake.spec import FILE_COLUMNS, HOUSEHOLD_ONLY

HOUSEHOLD_KEY = ("YEAR", "SERIALNO")
OK, NO_HOUSEHOLD, AMBIGUOUS = "ok", "no_household", "ambiguous_household"


def with_year(df: DataFrame) -> DataFrame:
    return df.select(survey_year().alias("YEAR"), *df.columns)


def unique_households(households: DataFrame, columns) -> DataFrame:
    """One row per household key: the number of distinct raw rows and, when unique, its columns."""
    distinct_rows = with_year(households).distinct()
    return distinct_rows.groupBy(*HOUSEHOLD_KEY).agg(
        F.count(F.lit(1)).alias("_n_rows"),
        F.max(F.struct(*[F.col(c) for c in columns])).alias("_h"),
    )


def row_digest(rows: DataFrame) -> Column:
    """A 64-bit hash of all cells of a row; hashes pass over nulls, so where these stand is hashed too."""
    return F.xxhash64(*rows.columns, *[F.isnull(c) for c in rows.columns])


def distinct_persons(persons: DataFrame) -> DataFrame:
    """Person rows with their year, exact repeats once, dealt and sorted by household.

    Rows repeat if (YEAR, SERIALNO, SPORDER) and a hash of all cells are equal; two different rows of one
    person would need equal 64-bit hashes to be taken for one.  Sorting by these few columns is enough to
    drop repeats and to join households, however many people there are, while a plain distinct holds, and
    compares, whole rows.
    """
    rows = with_year(persons)
    keys = [*HOUSEHOLD_KEY, "SPORDER", "_digest"]
    dealt = rows.withColumn("_digest", row_digest(rows)).repartition(*HOUSEHOLD_KEY)
    first = dealt.groupBy(*keys).agg(F.first(F.struct(*rows.columns)).alias("_row"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in rows.columns])


def enrich(persons: DataFrame, households: DataFrame, household_columns=HOUSEHOLD_ONLY, before: Observation = None) -> DataFrame:
    """Distinct persons with their household's columns and a ``status``:
    'ok', 'no_household' or 'ambiguous_household'.  Where a column name is
    shared the person's value wins, so only household-only columns are added.
    Row count equals the number of distinct persons, which ``before`` gets as ``persons``: it is counted
    ahead of the join when the result is computed."""
    person_cols = set(persons.columns)
    extra = [c for c in household_columns if c not in person_cols]
    hh = unique_households(households, extra)
    people = distinct_persons(persons)
    if before is not None:
        people = people.observe(before, F.count(F.lit(1)).alias("persons"))
    joined = people.join(hh, list(HOUSEHOLD_KEY), "left")
    status = (
        F.when(F.col("_n_rows").isNull(), F.lit(NO_HOUSEHOLD))
        .when(F.col("_n_rows") > 1, F.lit(AMBIGUOUS))
        .otherwise(F.lit(OK))
    )
    usable = F.col("_n_rows") == 1
    return joined.select(
        *[F.col(c) for c in people.columns],
        *[F.when(usable, F.col(f"_h.{c}")).alias(c) for c in extra],
        status.alias("status"),
    )


def renter_keys(households: DataFrame, tenure: str = "3") -> DataFrame:
    """Distinct household keys whose tenure code (trimmed) is ``tenure``."""
    return with_year(households).where(F.trim("TEN") == tenure).select(*HOUSEHOLD_KEY).distinct()


def semi_join(persons: DataFrame, keys: DataFrame) -> DataFrame:
    """Person rows (repeats kept) whose household key is in ``keys``; never multiplies rows."""
    return with_year(persons).join(keys, list(HOUSEHOLD_KEY), "left_semi")


def size_mismatches(persons: DataFrame, households: DataFrame) -> DataFrame:
    """Households whose stated person count differs from the persons present, or that lack one side."""
    found = (
        with_year(persons)
        .groupBy(*HOUSEHOLD_KEY)
        .agg(F.count_distinct("SPORDER").alias("found"))
    )
    stated = (
        with_year(households)
        .select(*HOUSEHOLD_KEY, code_int("NP").alias("np"))
        .groupBy(*HOUSEHOLD_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("np").alias("_lo"), F.max("np").alias("_hi"))
    )
    both = found.join(stated, list(HOUSEHOLD_KEY), "full")
    stated_np = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).cast("int")
    found_n = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    return (
        both.where(F.col("_rows").isNull() | F.col("found").isNull() | ~stated_np.eqNullSafe(found_n))
        .select(*HOUSEHOLD_KEY, stated_np.alias("stated"), found_n.alias("found"))
    )


def approx_households(persons: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct households and exact person rows per (YEAR, ST).

    Uses mergeable HLL sketches (partial per task, merged per group).  With
    ``lg_k = 14`` the relative standard error is under 1%; small groups stay in
    the sketch's exact coupon mode.
    """
    return (
        with_year(persons)
        .groupBy("YEAR", "ST")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("SERIALNO", lg_k)).cast("bigint").alias("households"),
            F.count(F.lit(1)).alias("persons"),
        )
    )


def income_quartiles(persons: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of personal income per (YEAR, ST), repeated rows counted once.

    ``percentile_approx`` keeps a bounded summary per group; rank error is at
    most n / ``accuracy``.
    """
    rows = with_year(persons).select("YEAR", "SERIALNO", "SPORDER", "ST", code_int("PINCP").alias("pincp")).distinct()
    q = F.percentile_approx("pincp", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.where(F.col("pincp").isNotNull())
        .groupBy("YEAR", "ST")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("YEAR", "ST", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("q1", "median", "q3"))])
    )


def person_columns(persons: DataFrame, exclude=()) -> list[str]:
    return [c for c in persons.columns if c not in FILE_COLUMNS and c not in exclude and c != "YEAR"]
