"""Reports on survey years, codes and incomes: what changed in the dictionary, what the codes of large
categorical fields stand for in numbers, and how unequal incomes are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.operators import dictionary as dd
from surveylake.operators import encode as enc
from surveylake.operators import stats
from surveylake.plans import sql as Q
from surveylake.plans.survey import rules_for
from surveylake.session import new_run_dir, read_table, work_table
from surveylake.sources.files import replace_table
from surveylake.spec import FILE_COLUMNS

AREA_FIELD = "puma"  # its codes are numbered within each state
INCOME_STEP = 1_000  # range of incomes that one task puts in order


def dictionary_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes that mean something else than in the previous survey year, and how many persons hold them.

    To be read before years are pooled.  ``persons`` is NULL for fields that the person rows lack.
    """
    changes = dd.code_changes(read_table(spark, sf_dir, "dictionary_rows"))
    persons = read_table(spark, sf_dir, "person_records")
    changed = {r[0] for r in changes.select("field").distinct().collect()}
    held = [c for c in persons.columns if c in changed and c not in FILE_COLUMNS]
    if not held:
        return changes.withColumn("persons", F.lit(None).cast("bigint"))
    counted = changes.join(dd.holders(persons, held), ["year", "field", "code"], "left")
    persons_held = F.when(F.col("field").isin(held), F.coalesce("persons", F.lit(0)))
    return counted.select(*changes.columns, persons_held.alias("persons"))


def category_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each code of the large categorical fields as numbers: its share of adults, their weight and mean income.

    Area codes are described per state.  The result is kept as a table; a rerun replaces it.
    """
    fields = rules_for(spark, sf_dir).largecat_fields
    adults = enc.typed_persons(read_table(spark, sf_dir, "person_records"), fields={*fields, "st", "pwgtp", "pincp"})
    table, path = work_table(spark, "category_aggregates"), new_run_dir(spark, "category_aggregates") + "/codes"
    return replace_table(describe_codes(adults, fields), table, path)


def describe_codes(adults: DataFrame, fields) -> DataFrame:
    """Rows, share of the year's rows, weight and weighted mean income per year, field and code."""
    codes = [
        F.struct(
            F.lit(f).alias("field"),
            (F.col("st") if f == AREA_FIELD else F.lit(None).cast("int")).alias("st"),
            F.col(f).alias("code"),
        )
        for f in fields
    ]
    # Both columns are needed beside the codes, where "st" names the state of an area code.
    weight, income = F.col("pwgtp").cast("bigint").alias("_weight"), F.col("pincp").cast("bigint").alias("_income")
    entries = F.array(*codes) if codes else F.array().cast("array<struct<field:string,st:int,code:int>>")
    held = adults.select("year", weight, income, F.inline(entries))
    both = F.when(F.col("_income").isNotNull(), F.col("_weight"))
    sums = held.groupBy("year", "field", "st", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_weight"), F.lit(0)).alias("weight"),
        F.try_divide(F.sum(F.col("_income") * F.col("_weight")).cast("double"), F.sum(both).cast("double")).alias("mean_income"),
    )
    of_year = F.sum("rows").over(Window.partitionBy("year", "field"))
    return sums.select("year", "field", "st", "code", "rows", (F.col("rows") / of_year).alias("share"), "weight", "mean_income")


def income_inequality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gini coefficient of adults' personal income per survey year and state, weighted to the population."""
    adults = enc.typed_persons(read_table(spark, sf_dir, "person_records"), fields=("st", "pincp", "pwgtp"))
    return stats.gini(adults, ["year", "st"], "pincp", "pwgtp", INCOME_STEP).withColumnRenamed("mean", "mean_income")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _code_sql(cell: str) -> str:
    return f"CASE WHEN trim({cell}) LIKE 'b%' THEN 'null_str' ELSE regexp_replace(trim({cell}), '^([+-]?)0+([0-9]+)$', '\\1\\2') END"


_CELLS = " UNION ALL ".join(
    f"SELECT year, '{c}' AS field, COALESCE(NULLIF({_code_sql(c)}, ''), 'null_str') AS code FROM p"
    for c in Q.PERSON_FILE_COLUMNS if c != "SERIALNO"
)

DICTIONARY_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT {Q.year()} AS year, {', '.join(Q.PERSON_FILE_COLUMNS)} FROM person_records),
held AS (SELECT year, field, code, count(*) AS n FROM ({_CELLS}) c GROUP BY ALL),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS previous FROM (SELECT DISTINCT year FROM dictionary_rows) y),
codes AS (SELECT year, upper(field) AS field, {_code_sql('code')} AS code, arg_max_null(text, line_no) AS label
          FROM dictionary_rows WHERE heirarchy = 'VAL' AND category = 'C' AND trim(code) <> '' GROUP BY ALL),
was AS (SELECT y.year, field, code, label FROM codes c JOIN years y ON c.year = y.previous),
now AS (SELECT * FROM codes WHERE year > (SELECT min(year) FROM years)),
both_years AS (
  SELECT year, field, code, was.code IS NULL AS is_new, now.code IS NULL AS is_gone, was.label AS label_before, now.label AS label_after
  FROM (SELECT *, 1 AS one FROM was) was FULL JOIN now USING (year, field, code))
SELECT b.year, b.field, b.code, CASE WHEN is_new THEN 'added' WHEN is_gone THEN 'removed' ELSE 'relabelled' END AS change,
       label_before, label_after,
       CASE WHEN b.field IN {Q.in_list(Q.PERSON_FILE_COLUMNS)} THEN COALESCE(n, 0) END::BIGINT AS persons
FROM both_years b LEFT JOIN held h ON b.year = h.year AND b.field = h.field AND b.code = h.code
WHERE is_new OR is_gone OR lower(trim(label_before)) IS DISTINCT FROM lower(trim(label_after))
"""

_FIELD_CODES = " UNION ALL ".join(
    f"SELECT year, '{f.lower()}' AS field, {'st' if f == 'PUMA' else 'NULL::INTEGER'} AS st, {f.lower()} AS code, pwgtp, pincp FROM b"
    for f in Q.SPEC_LIST
)

CATEGORY_AGGREGATES_SQL = f"""
WITH b AS ({Q.bronze_sql(Q.SPEC_LIST)}),
large AS (SELECT field FROM ({Q.compiled_sql('year = 2021')}) c WHERE cardinality = 'large categorical'),
total AS (SELECT year, count(*) AS n FROM b GROUP BY year)
SELECT c.year, field, st, code, count(*)::BIGINT AS rows, count(*) / any_value(n) AS share,
       COALESCE(sum(pwgtp), 0)::BIGINT AS weight,
       sum(pincp::DOUBLE * pwgtp) / NULLIF(sum(pwgtp) FILTER (WHERE pincp IS NOT NULL), 0) AS mean_income
FROM ({_FIELD_CODES}) c JOIN total t ON c.year = t.year
WHERE field IN (SELECT field FROM large) GROUP BY c.year, field, st, code
"""

INCOME_INEQUALITY_SQL = f"""
WITH b AS (SELECT * FROM ({Q.bronze_sql(['ST', 'PINCP', 'PWGTP'])}) x WHERE pincp IS NOT NULL AND pwgtp > 0),
pairs AS (SELECT a.year, a.st, sum(a.pwgtp::DOUBLE * c.pwgtp * abs(a.pincp::BIGINT - c.pincp)) AS apart
          FROM b a JOIN b c ON a.year = c.year AND a.st IS NOT DISTINCT FROM c.st GROUP BY ALL),
g AS (SELECT year, st, count(*)::BIGINT AS persons, sum(pwgtp)::BIGINT AS weight,
             sum(pincp::DOUBLE * pwgtp) / sum(pwgtp) AS mean_income FROM b GROUP BY ALL)
SELECT g.*, CASE WHEN mean_income > 0 THEN apart / (2.0 * weight * weight * mean_income) END AS gini
FROM g JOIN pairs p ON g.year = p.year AND g.st IS NOT DISTINCT FROM p.st
"""
