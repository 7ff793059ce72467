"""Dictionary, typed (bronze) and feature (silver) jobs over the survey tables.

Inputs: ``person_records`` (raw person rows, all strings) and
``dictionary_rows`` (the raw data dictionary with its line numbers).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.functions.codes import code_bigint, code_int, survey_year
from surveylake.operators import dictionary as dd
from surveylake.operators import encode as enc
from surveylake.plans import sql as Q
from surveylake.session import new_run_dir, read_table, work_table
from surveylake.sources.files import read_parquet, replace_table, write_bucketed, write_parquet
from surveylake.spec import BRONZE_KEY

RULES_YEAR = 2021  # the dictionary year the encoding rules come from
CATEGORY_YEAR = 2018  # the dictionary year of the income task's label map
INCOME_FEATURES = ("AGEP", "COW", "SCHL", "MAR", "OCCP", "POBP", "RELP", "WKHP", "SEX", "RAC1P")


def _dictionary(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "dictionary_rows")


def _persons(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "person_records")


def compiled_year(spark: SparkSession, sf_dir: str, year: int = RULES_YEAR) -> DataFrame:
    return dd.compile_dictionary(_dictionary(spark, sf_dir).where(F.col("year") == year))


def rules_for(spark: SparkSession, sf_dir: str, year: int = RULES_YEAR) -> enc.Rules:
    return enc.collect_rules(compiled_year(spark, sf_dir, year))


# ---------------------------------------------------------------- dictionary


def dictionary_compile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compile every year's dictionary and write the compiled table."""
    path = new_run_dir(spark, "dictionary_compile") + "/dd"
    schema = write_parquet(dd.compile_dictionary(_dictionary(spark, sf_dir)), path, ["year"])
    return read_parquet(spark, path, schema)


def _write_rules(spark, name: str, df: DataFrame) -> DataFrame:
    path = new_run_dir(spark, "rules") + f"/{name}"
    schema = write_parquet(df, path)
    return read_parquet(spark, path, schema)


def rules_smallcat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _write_rules(spark, "smallcat", dd.smallcat_rules(compiled_year(spark, sf_dir)))


def rules_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _write_rules(spark, "binary", dd.binary_rules(compiled_year(spark, sf_dir)))


def rules_largecat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _write_rules(spark, "largecat", dd.largecat_rules(compiled_year(spark, sf_dir)))


def rules_number(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _write_rules(spark, "number", dd.number_rules(compiled_year(spark, sf_dir)))


def rules_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all four rule tables from one compiled dictionary and report each spec field's class."""
    root = new_run_dir(spark, "rules_all")
    compiled_path = root + "/dd"
    cschema = write_parquet(compiled_year(spark, sf_dir), compiled_path)
    compiled = read_parquet(spark, compiled_path, cschema)
    tables = {
        "smallcat": dd.smallcat_rules(compiled),
        "binary": dd.binary_rules(compiled),
        "largecat": dd.largecat_rules(compiled),
        "number": dd.number_rules(compiled),
    }
    written = {}
    for name, df in tables.items():
        schema = write_parquet(df, f"{root}/{name}")
        written[name] = read_parquet(spark, f"{root}/{name}", schema)
    return dd.rule_classes(compiled, written["smallcat"])


def dict_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dd.audit_compiled(dd.compile_dictionary(_dictionary(spark, sf_dir)))


def dict_sentinel_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dd.sentinel_audit(_dictionary(spark, sf_dir))


def category_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dd.category_map(_dictionary(spark, sf_dir), CATEGORY_YEAR, INCOME_FEATURES)


def audit_code_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dd.code_domain_audit(_persons(spark, sf_dir), _dictionary(spark, sf_dir))


def audit_number_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Person and household numbers that the dictionary of their year does not allow."""
    dictionary = _dictionary(spark, sf_dir)
    persons = dd.number_range_audit(_persons(spark, sf_dir), dictionary, "person")
    return persons.union(dd.number_range_audit(read_table(spark, sf_dir, "household_records"), dictionary, "household"))


INCOME_AMOUNTS = ("OIP", "PAP", "RETP", "WAGP", "PERNP", "PINCP")


def adjust_income(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every person's income amounts in the dollars of the survey year's end, by the factor that the survey publishes."""
    factor = code_bigint("ADJINC") / 1_000_000  # six implied decimals
    amounts = [code_bigint(c).alias(c) for c in INCOME_AMOUNTS]
    rows = _persons(spark, sf_dir).select(
        survey_year().alias("YEAR"), "SERIALNO", code_int("SPORDER").alias("SPORDER"), factor.alias("adjinc"), *amounts
    ).distinct()
    return rows.select("YEAR", "SERIALNO", "SPORDER", "adjinc", *[(F.col(c) * F.col("adjinc")).alias(c) for c in INCOME_AMOUNTS])


def left_join_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dd.names_left_join(_dictionary(spark, sf_dir))


# ---------------------------------------------------------------- bronze


def bronze_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type the person rows by the spec, keep adults and write them as the typed table, partitioned by year.

    A rerun replaces the whole table.
    """
    return write_typed(_persons(spark, sf_dir), work_table(spark, "typed_persons"))


def write_typed(persons: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` by the typed adults among ``persons`` (raw or staged rows)."""
    path = new_run_dir(persons.sparkSession, "typed_persons") + "/persons"
    return replace_table(enc.typed_persons(persons), table, path, ["year"], rebalance=False)


def table_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the written bronze table's columns with their types and comments."""
    bronze = bronze_load(spark, sf_dir)
    rows = [
        (f.name, f.dataType.simpleString(), f.metadata.get("comment"))
        for f in bronze.schema.fields
    ]
    return spark.createDataFrame(rows, "column_name string, data_type string, comment string")


# ---------------------------------------------------------------- silver


def _bronze(spark, sf_dir, fields=None) -> DataFrame:
    return enc.typed_persons(_persons(spark, sf_dir), fields=fields)


def encode_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    rules = rules_for(spark, sf_dir)
    return enc.encode_binary(_bronze(spark, sf_dir, rules.binary_fields), rules)


def encode_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode, write the int-column table, and return it with the indicators as one map."""
    rules = rules_for(spark, sf_dir)
    path = new_run_dir(spark, "encode_one_hot") + "/smallcat"
    schema = write_parquet(enc.encode_one_hot(_bronze(spark, sf_dir, rules.smallcat_fields), rules), path)
    wide = read_parquet(spark, path, schema)
    pairs = []
    for name, *_ in rules.onehot:
        pairs += [F.lit(name), F.col(f"`{name}`")]
    return wide.select(*BRONZE_KEY, *rules.smallcat_fields, F.create_map(*pairs).alias("onehot"))


def feature_buckets(spark: SparkSession) -> int:
    """Buckets of the written feature tables: as many as the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_groups(spark, sf_dir, job: str, rules: enc.Rules) -> dict[str, DataFrame]:
    """Write the typed table once, then the four feature tables as projections of it.

    The feature tables are bucketed and sorted by the person key, so checking
    and rejoining them needs no shuffle.  They are named after the job, whose next run replaces them.
    """
    root = new_run_dir(spark, job)
    bschema = write_parquet(_bronze(spark, sf_dir), f"{root}/bronze", ["year"], rebalance=False)
    bronze = read_parquet(spark, f"{root}/bronze", bschema)
    out = {}
    for name, df in enc.encode_groups(bronze, rules).items():
        table = work_table(spark, f"{job}_{name}")
        out[name] = write_bucketed(df, table, f"{root}/{name}", BRONZE_KEY, feature_buckets(spark))
    return out


def encode_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four feature tables and report their row and column counts."""
    rules = rules_for(spark, sf_dir)
    tables = _write_groups(spark, sf_dir, "encode_groups", rules)
    rows = []
    for name, df in tables.items():
        rows.append((name, df.count(), len(df.columns)))
    return spark.createDataFrame(rows, "table string, rows bigint, n_columns int")


def silver_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full feature table as one projection of the typed rows; return it as group maps."""
    rules = rules_for(spark, sf_dir)
    path = new_run_dir(spark, "silver_wide") + "/persons"
    schema = write_parquet(enc.silver_wide(_bronze(spark, sf_dir), rules), path)
    return enc.as_group_maps(read_parquet(spark, path, schema), enc.group_column_names(rules))


def join_aligned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reassemble the four written feature tables by key, failing if the join gains or loses rows."""
    rules = rules_for(spark, sf_dir)
    tables = _write_groups(spark, sf_dir, "join_aligned", rules)
    joined = enc.join_aligned(tables, co_partitioned=True)
    return enc.as_group_maps(joined, enc.group_column_names(rules))


# ---------------------------------------------------------------- coverage

_HINS = ("hins1", "hins2", "hins3", "hins4", "hins5", "hins6", "hins7")


def _insured_rows(spark, sf_dir, extra=()) -> DataFrame:
    """Typed adult rows (only the insurance flags and ``extra`` columns) with an ``insured`` flag."""
    rules = rules_for(spark, sf_dir)
    wanted = set(_HINS) | set(extra)
    bronze = _bronze(spark, sf_dir, sorted(wanted))
    flags = dict(enc.binary_columns(rules))
    return bronze.select(*extra, insured(flags).alias("insured"))


def insured(encoded: dict) -> Column:
    """Insured when the seven encoded insurance flags sum above 0; a NULL flag makes it false."""
    total = reduce(lambda a, b: a + b, [encoded[h] for h in _HINS])
    return F.coalesce(total > 0, F.lit(False))


def coverage_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of adults with any health insurance, per state, most covered first."""
    rows = _insured_rows(spark, sf_dir, ("st",))
    return (
        rows.groupBy("st")
        .agg(F.count_if("insured").alias("s"), F.count(F.lit(1)).alias("c"))
        .withColumn("p_insured", F.col("s") / F.col("c"))
        .orderBy(F.desc("p_insured"), "st")
    )


def coverage_rate_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = _insured_rows(spark, sf_dir, ("year", "st", "pwgtp"))
    w = F.coalesce(F.col("pwgtp"), F.lit(0)).cast("bigint")
    return (
        rows.groupBy("year", "st")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(w).alias("weight"),
            F.sum(F.when(F.col("insured"), w).otherwise(F.lit(0))).cast("bigint").alias("insured_weight"),
        )
        .withColumn("p_insured", F.try_divide(F.col("insured_weight").cast("double"), F.nullif(F.col("weight"), F.lit(0))))
        .select("year", "st", "rows", "weight", "insured_weight", "p_insured")
    )


def coverage_rate_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = _insured_rows(spark, sf_dir, ("year", "rac1p"))
    return (
        rows.groupBy("year", "rac1p")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("insured").alias("insured"))
        .withColumn("p_insured", F.col("insured") / F.col("rows"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HINS_SUM = " + ".join(Q.encoded_binary(h) for h in _HINS)
_INSURED = f"COALESCE(({_HINS_SUM}) > 0, FALSE)"

DICTIONARY_COMPILE_SQL = Q.compiled_sql()

RULES_SMALLCAT_SQL = f"""
SELECT CASE WHEN c = 'null_str' THEN field || '_NULL' ELSE field || '_' || c END AS silver_column,
       field,
       CASE WHEN c = 'null_str' THEN NULL ELSE {Q.code_int('c')} END AS code,
       t AS texts
FROM (SELECT field, unnest(codes) AS c, unnest(texts) AS t
      FROM ({Q.compiled_sql('year = 2021')}) x
      WHERE cardinality = 'small categorical' AND field IN {Q.spec_fields_sql()}) e
"""

RULES_BINARY_SQL = Q.binary_rules_sql()

RULES_LARGECAT_SQL = f"""
SELECT field, codes, texts, name_text FROM ({Q.compiled_sql('year = 2021')}) c
WHERE cardinality = 'large categorical' AND field IN {Q.spec_fields_sql()}
"""

RULES_NUMBER_SQL = f"""
SELECT field, codes, texts, name_text FROM ({Q.compiled_sql('year = 2021')}) c
WHERE cardinality = 'number' AND field IN {Q.spec_fields_sql()}
"""

RULES_ALL_SQL = f"""
WITH c AS (SELECT * FROM ({Q.compiled_sql('year = 2021')}) x WHERE field IN {Q.spec_fields_sql()}),
n AS (SELECT field, sum(len(codes)) AS n FROM c WHERE cardinality = 'small categorical' GROUP BY field)
SELECT DISTINCT c.field, c.cardinality,
  (CASE WHEN c.cardinality = 'small categorical' THEN COALESCE(n.n, 0)
        WHEN c.cardinality = 'ERROR' THEN 0 ELSE 1 END)::BIGINT AS rules
FROM c LEFT JOIN n ON c.field = n.field
"""

DICT_AUDIT_SQL = f"""
SELECT year,
  count(DISTINCT field)::BIGINT AS n_fields,
  count(DISTINCT CASE WHEN len(codes) <> len(texts) THEN field END)::BIGINT AS n_len_mismatch,
  count(DISTINCT CASE WHEN lower_bound IS NULL OR upper_bound IS NULL THEN field END)::BIGINT AS n_null_bounds,
  count(DISTINCT CASE WHEN has_null NOT IN (0, 1) THEN field END)::BIGINT AS n_bad_has_null,
  COALESCE(list_sort(list(DISTINCT field) FILTER (WHERE n_codes = 0)), []::VARCHAR[]) AS no_codes
FROM ({Q.compiled_sql()}) c
GROUP BY year
"""

DICT_SENTINEL_AUDIT_SQL = f"""
SELECT year, field, min(c) AS min_code, bool_or(c = -1) AS has_minus_one, field IN {Q.spec_fields_sql()} AS in_spec
FROM (SELECT year, lower(field) AS field, {Q.code_int('code')} AS c FROM dictionary_rows WHERE heirarchy = 'VAL') v
GROUP BY year, field
HAVING min(c) < 0
"""

CATEGORY_MAP_SQL = f"""
WITH feats AS (SELECT unnest({list(INCOME_FEATURES)}::VARCHAR[]) AS feature),
r AS (SELECT * FROM dictionary_rows WHERE year = {CATEGORY_YEAR} AND field IN {Q.in_list(INCOME_FEATURES)}),
num AS (SELECT field AS feature, bool_or(category = 'N') AS is_number FROM r GROUP BY field),
kept AS (SELECT feature FROM feats LEFT JOIN num USING (feature)
         WHERE NOT COALESCE(is_number, FALSE) AND feature NOT LIKE '%PUMA%'),
m AS (SELECT field AS feature, TRY_CAST(trim(name_text) AS DOUBLE) AS code,
             first(text ORDER BY line_no DESC) AS label
      FROM r WHERE heirarchy = 'VAL' AND field IN (SELECT feature FROM kept)
      GROUP BY field, TRY_CAST(trim(name_text) AS DOUBLE))
SELECT feature, code, label FROM m
UNION ALL
SELECT feature, NULL::DOUBLE, 'N/A' FROM kept WHERE feature NOT IN (SELECT feature FROM m WHERE code IS NULL)
"""

AUDIT_CODE_DOMAIN_SQL = f"""
WITH cells AS (
  SELECT YEAR, field, trim(cell) AS code, count(*)::BIGINT AS rows
  FROM (UNPIVOT (SELECT {Q.year()} AS YEAR, {', '.join(Q.SPEC_LIST)} FROM person_records)
        ON {', '.join(Q.SPEC_LIST)} INTO NAME field VALUE cell)
  GROUP BY YEAR, field, trim(cell)),
cf AS (SELECT DISTINCT year AS YEAR, upper(field) AS field FROM dictionary_rows
       WHERE category = 'C' AND upper(field) IN {Q.in_list(Q.SPEC_LIST)}),
known AS (SELECT DISTINCT year AS YEAR, upper(field) AS field, {Q.code_int('code')} AS ci
          FROM dictionary_rows WHERE heirarchy = 'VAL')
SELECT cells.YEAR, cells.field, cells.code, cells.rows
FROM cells JOIN cf ON cells.YEAR = cf.YEAR AND cells.field = cf.field
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.YEAR = cells.YEAR AND k.field = cells.field
                  AND k.ci = {Q.code_int('cells.code')})
"""

LEFT_JOIN_NAMES_SQL = """
SELECT v.year, v.field, v.n_codes, nm.name_text
FROM (SELECT year, lower(field) AS field, count(*)::BIGINT AS n_codes FROM dictionary_rows
      WHERE heirarchy = 'VAL' GROUP BY year, lower(field)) v
LEFT JOIN (SELECT DISTINCT year, lower(field) AS field, name_text FROM dictionary_rows WHERE heirarchy = 'NAME') nm
  ON v.year = nm.year AND v.field = nm.field
"""

_BINARY_FIELDS = ("dear", "deye", "dis", "dout", "dphy", "hins1", "hins2", "hins3", "hins4", "hins5", "hins6",
                  "hins7", "mlpa", "mlpb", "nativity", "sex")

ENCODE_BINARY_SQL = f"""
WITH br AS ({Q.binary_rules_sql()}),
b AS ({Q.bronze_sql([f.upper() for f in _BINARY_FIELDS])})
SELECT year, serialno, sporder, {', '.join(Q.encoded_binary(f) + ' AS ' + f for f in _BINARY_FIELDS)} FROM b
"""

BRONZE_LOAD_SQL = Q.bronze_sql(Q.SPEC_LIST)

COVERAGE_RATE_SQL = f"""
WITH br AS ({Q.binary_rules_sql()}),
b AS ({Q.bronze_sql(['ST'] + [h.upper() for h in _HINS])})
SELECT st, count_if({_INSURED})::BIGINT AS s, count(*)::BIGINT AS c,
       count_if({_INSURED}) / count(*) AS p_insured
FROM b GROUP BY st
"""

COVERAGE_RATE_WEIGHTED_SQL = f"""
WITH br AS ({Q.binary_rules_sql()}),
b AS ({Q.bronze_sql(['ST', 'PWGTP'] + [h.upper() for h in _HINS])})
SELECT year, st, count(*)::BIGINT AS rows,
       sum(COALESCE(pwgtp, 0))::BIGINT AS weight,
       sum(CASE WHEN {_INSURED} THEN COALESCE(pwgtp, 0) ELSE 0 END)::BIGINT AS insured_weight,
       sum(CASE WHEN {_INSURED} THEN COALESCE(pwgtp, 0) ELSE 0 END) / NULLIF(sum(COALESCE(pwgtp, 0)), 0) AS p_insured
FROM b GROUP BY year, st
"""

COVERAGE_RATE_BY_GROUP_SQL = f"""
WITH br AS ({Q.binary_rules_sql()}),
b AS ({Q.bronze_sql(['RAC1P'] + [h.upper() for h in _HINS])})
SELECT year, rac1p, count(*)::BIGINT AS rows, count_if({_INSURED})::BIGINT AS insured,
       count_if({_INSURED}) / count(*) AS p_insured
FROM b GROUP BY year, rac1p
"""

_SPEC_FIELDS_LOWER = [c.lower() for c in Q.SPEC_LIST]


def _field_value(fields=_SPEC_FIELDS_LOWER) -> str:
    """The bronze value of the field a rule row names."""
    return "CASE r.field " + " ".join(f"WHEN '{f}' THEN b.{f}" for f in fields) + " END"


_FIELD_VALUE = _field_value()
_KEY = "b.year, b.serialno, b.sporder"
_RULES_2021 = f"({Q.compiled_sql('year = 2021')})"
_ONEHOT_RULES = f"""
SELECT DISTINCT field, c AS code_text,
       CASE WHEN c = 'null_str' THEN NULL ELSE {Q.code_int('c')} END AS code,
       CASE WHEN c = 'null_str' THEN field || '_NULL' ELSE field || '_' || c END AS silver_column
FROM (SELECT field, unnest(codes) AS c FROM {_RULES_2021} x
      WHERE cardinality = 'small categorical' AND field IN {Q.spec_fields_sql()}) e
"""


def _onehot_value(value: str) -> str:
    return (
        f"CASE WHEN r.code_text = 'null_str' THEN CAST(({value}) IS NULL AS INTEGER) "
        f"WHEN r.code IS NULL THEN 0 ELSE COALESCE(CAST(({value}) = r.code AS INTEGER), 0) END"
    )


_ONEHOT_VALUE = _onehot_value(_FIELD_VALUE)
_BINARY_VALUE = (
    f"CASE WHEN ({_FIELD_VALUE}) = {Q.code_int('r.code_true')} THEN 1 "
    f"WHEN ({_FIELD_VALUE}) = {Q.code_int('r.code_false')} THEN 0 END"
)
# The small categorical source fields of the 2021 rules, as the one-hot table's leading columns.
SMALLCAT_SOURCE = ("division", "drat", "eng", "mar", "mil", "msp", "paoc", "rac1p", "racnum", "region", "sch", "waob")

ENCODE_ONE_HOT_SQL = f"""
WITH r AS ({_ONEHOT_RULES}),
b AS ({Q.bronze_sql([f.upper() for f in SMALLCAT_SOURCE])}),
e AS (SELECT {_KEY}, {', '.join('b.' + f for f in SMALLCAT_SOURCE)}, r.silver_column AS k,
             {_onehot_value(_field_value(SMALLCAT_SOURCE))} AS v FROM b, r)
SELECT year, serialno, sporder, {', '.join(SMALLCAT_SOURCE)}, map_from_entries(list({{'k': k, 'v': v}})) AS onehot
FROM e GROUP BY ALL
"""

_WIDE_ENTRIES = f"""
SELECT {_KEY}, 'smallcat' AS grp, r.field AS k, {_FIELD_VALUE} AS v
FROM b, (SELECT DISTINCT field FROM r1) r
UNION ALL
SELECT {_KEY}, 'smallcat', r.silver_column, {_ONEHOT_VALUE} FROM b, r1 r
UNION ALL
SELECT {_KEY}, 'largecat', r.field, {_FIELD_VALUE}
FROM b, (SELECT DISTINCT field FROM {_RULES_2021} x WHERE cardinality = 'large categorical' AND field IN {Q.spec_fields_sql()}) r
UNION ALL
SELECT {_KEY}, 'number', r.field, {_FIELD_VALUE}
FROM b, (SELECT DISTINCT field FROM {_RULES_2021} x WHERE cardinality = 'number' AND field IN {Q.spec_fields_sql()}) r
UNION ALL
SELECT {_KEY}, 'binary', r.field, {_BINARY_VALUE} FROM b, br r
"""

SILVER_WIDE_SQL = f"""
WITH r1 AS ({_ONEHOT_RULES}),
br AS ({Q.binary_rules_sql()}),
b AS ({Q.bronze_sql(Q.SPEC_LIST)}),
m AS (SELECT year, serialno, sporder, grp, map_from_entries(list({{'k': k, 'v': v}})) AS entries
      FROM ({_WIDE_ENTRIES}) e GROUP BY ALL)
SELECT year, serialno, sporder,
       first(entries) FILTER (WHERE grp = 'smallcat') AS smallcat,
       first(entries) FILTER (WHERE grp = 'largecat') AS largecat,
       first(entries) FILTER (WHERE grp = 'number') AS number,
       first(entries) FILTER (WHERE grp = 'binary') AS binary
FROM m GROUP BY ALL
"""

JOIN_ALIGNED_SQL = SILVER_WIDE_SQL

ENCODE_GROUPS_SQL = f"""
WITH r AS ({_ONEHOT_RULES}),
c AS (SELECT * FROM {_RULES_2021} x WHERE field IN {Q.spec_fields_sql()}),
n AS (SELECT count(*)::BIGINT AS rows FROM ({Q.bronze_sql(Q.SPEC_LIST)}) b)
SELECT 'smallcat' AS "table", rows, (3 + (SELECT count(DISTINCT field) FROM r) + (SELECT count(DISTINCT silver_column) FROM r))::INTEGER AS n_columns FROM n
UNION ALL SELECT 'largecat', rows, (3 + (SELECT count(DISTINCT field) FROM c WHERE cardinality = 'large categorical'))::INTEGER FROM n
UNION ALL SELECT 'number', rows, (3 + (SELECT count(DISTINCT field) FROM c WHERE cardinality = 'number'))::INTEGER FROM n
UNION ALL SELECT 'binary', rows, (3 + (SELECT count(DISTINCT field) FROM c WHERE cardinality = 'binary'))::INTEGER FROM n
"""


# ---------------------------------------------------------------- further survey reports


def coverage_rate_by_puma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population-weighted insured share of adults per survey year, state and area code.

    Area codes are Zipf-distributed; the aggregation combines map-side first,
    so a large area never lands whole in one task.
    """
    rows = _insured_rows(spark, sf_dir, ("year", "st", "puma", "pwgtp"))
    w = F.coalesce(F.col("pwgtp"), F.lit(0)).cast("bigint")
    return (
        rows.groupBy("year", "st", "puma")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(w).alias("weight"),
            F.sum(F.when(F.col("insured"), w).otherwise(F.lit(0))).cast("bigint").alias("insured_weight"),
        )
        .withColumn("p_insured", F.try_divide(F.col("insured_weight").cast("double"), F.nullif(F.col("weight"), F.lit(0))))
    )


def income_by_education(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted mean personal income of adults per survey year and educational attainment,
    labelled from the same year's dictionary (the last line wins for a repeated code)."""
    persons = enc.typed_persons(_persons(spark, sf_dir), fields=("schl", "pincp", "pwgtp"))
    w = F.coalesce(F.col("pwgtp"), F.lit(0)).cast("bigint")
    income = persons.groupBy("year", "schl").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(F.when(F.col("pincp").isNotNull(), w)).alias("weight"),
        F.sum(F.col("pincp").cast("bigint") * w).alias("_total"),
    )
    labels = (
        _dictionary(spark, sf_dir)
        .where((F.upper("field") == "SCHL") & (F.col("heirarchy") == "VAL"))
        .select("year", F.trim("code").try_cast("int").alias("schl"), "text", "line_no")
        .where(F.col("schl").isNotNull())
        .groupBy("year", "schl")
        .agg(F.max_by("text", "line_no").alias("label"))
    )
    return income.join(labels, ["year", "schl"], "left").select(
        "year", "schl", "label", "persons", F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight"),
        F.try_divide(F.col("_total").cast("double"), F.nullif(F.col("weight"), F.lit(0)).cast("double")).alias("mean_income"),
    )


COVERAGE_RATE_BY_PUMA_SQL = f"""
WITH br AS ({Q.binary_rules_sql()}),
b AS ({Q.bronze_sql(['ST', 'PUMA', 'PWGTP'] + [h.upper() for h in _HINS])})
SELECT year, st, puma, count(*)::BIGINT AS rows,
       sum(COALESCE(pwgtp, 0))::BIGINT AS weight,
       sum(CASE WHEN {_INSURED} THEN COALESCE(pwgtp, 0) ELSE 0 END)::BIGINT AS insured_weight,
       sum(CASE WHEN {_INSURED} THEN COALESCE(pwgtp, 0) ELSE 0 END) / NULLIF(sum(COALESCE(pwgtp, 0)), 0) AS p_insured
FROM b GROUP BY year, st, puma
"""

INCOME_BY_EDUCATION_SQL = f"""
WITH b AS ({Q.bronze_sql(['SCHL', 'PINCP', 'PWGTP'])}),
lab AS (SELECT year, {Q.code_int('code')} AS schl, first(text ORDER BY line_no DESC) AS label
        FROM dictionary_rows WHERE upper(field) = 'SCHL' AND heirarchy = 'VAL' AND {Q.code_int('code')} IS NOT NULL
        GROUP BY 1, 2),
inc AS (SELECT year, schl, count(*)::BIGINT AS persons,
               sum(CASE WHEN pincp IS NOT NULL THEN COALESCE(pwgtp, 0) END) AS weight,
               sum(CAST(pincp AS BIGINT) * COALESCE(pwgtp, 0)) AS total
        FROM b GROUP BY 1, 2)
SELECT inc.year, inc.schl, lab.label, persons, COALESCE(weight, 0)::BIGINT AS weight,
       CAST(total AS DOUBLE) / NULLIF(weight, 0) AS mean_income
FROM inc LEFT JOIN lab ON inc.year = lab.year AND inc.schl = lab.schl
"""


def income_median_by_education(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median personal income of adults per survey year and educational attainment,
    labelled from the same year's dictionary.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most n / ``accuracy``), merged across tasks, so a large group never has
    to be sorted in one task.
    """
    persons = enc.typed_persons(_persons(spark, sf_dir), fields=("schl", "pincp"))
    medians = (
        persons.where(F.col("pincp").isNotNull())
        .groupBy("year", "schl")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("pincp", 0.5, accuracy).cast("double").alias("median_income"))
    )
    labels = (
        _dictionary(spark, sf_dir)
        .where((F.upper("field") == "SCHL") & (F.col("heirarchy") == "VAL"))
        .select("year", F.trim("code").try_cast("int").alias("schl"), "text", "line_no")
        .where(F.col("schl").isNotNull())
        .groupBy("year", "schl")
        .agg(F.max_by("text", "line_no").alias("label"))
    )
    return medians.join(labels, ["year", "schl"], "left").select("year", "schl", "label", "n", "median_income")


POVERTY_LINE = 100  # income-to-poverty ratio, in percent, below which a person counts as poor


def poverty_rate_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population-weighted share of persons (all ages) below the poverty line per survey year and
    state, among persons whose income-to-poverty ratio is known; repeated rows count once."""
    rows = (
        _persons(spark, sf_dir)
        .select(
            survey_year().alias("year"), "SERIALNO", code_int("SPORDER").alias("sporder"),
            code_int("ST").alias("st"), code_int("POVPIP").alias("povpip"), code_int("PWGTP").alias("pwgtp"),
        )
        .distinct()
        .where(F.col("povpip").isNotNull())
    )
    w = F.coalesce(F.col("pwgtp"), F.lit(0)).cast("bigint")
    return (
        rows.groupBy("year", "st")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.sum(w).alias("weight"),
            F.sum(F.when(F.col("povpip") < POVERTY_LINE, w).otherwise(F.lit(0))).cast("bigint").alias("poor_weight"),
        )
        .withColumn("poverty_rate", F.try_divide(F.col("poor_weight").cast("double"), F.nullif(F.col("weight"), F.lit(0))))
    )


POVERTY_RATE_WEIGHTED_SQL = f"""
WITH p AS (SELECT DISTINCT {Q.year()} AS year, SERIALNO, {Q.code_int('SPORDER')} AS sporder, {Q.code_int('ST')} AS st,
                  {Q.code_int('POVPIP')} AS povpip, {Q.code_int('PWGTP')} AS pwgtp
           FROM person_records)
SELECT year, st, count(*)::BIGINT AS persons, sum(COALESCE(pwgtp, 0))::BIGINT AS weight,
       sum(CASE WHEN povpip < {POVERTY_LINE} THEN COALESCE(pwgtp, 0) ELSE 0 END)::BIGINT AS poor_weight,
       sum(CASE WHEN povpip < {POVERTY_LINE} THEN COALESCE(pwgtp, 0) ELSE 0 END) / NULLIF(sum(COALESCE(pwgtp, 0)), 0) AS poverty_rate
FROM p WHERE povpip IS NOT NULL GROUP BY year, st
"""


def commute_mode_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted share of commuters per means of transportation to work, per survey year and state,
    labelled from the same year's dictionary.  Commuters are persons with a transportation code;
    the share is of the weighted commuters of that year and state."""
    rows = (
        _persons(spark, sf_dir)
        .select(
            survey_year().alias("year"), "SERIALNO", code_int("SPORDER").alias("sporder"), code_int("ST").alias("st"),
            code_int("JWTR").alias("jwtr"), code_int("PWGTP").alias("pwgtp"),
        )
        .distinct()
        .where(F.col("jwtr").isNotNull())
    )
    w = F.coalesce(F.col("pwgtp"), F.lit(0)).cast("bigint")
    per_mode = rows.groupBy("year", "st", "jwtr").agg(F.count(F.lit(1)).alias("commuters"), F.sum(w).alias("weight"))
    total = F.sum("weight").over(Window.partitionBy("year", "st"))
    labels = (
        _dictionary(spark, sf_dir)
        .where((F.upper("field") == "JWTR") & (F.col("heirarchy") == "VAL"))
        .select("year", F.trim("code").try_cast("int").alias("jwtr"), "text", "line_no")
        .where(F.col("jwtr").isNotNull())
        .groupBy("year", "jwtr")
        .agg(F.max_by("text", "line_no").alias("label"))
    )
    return (
        per_mode.withColumn("share", F.try_divide(F.col("weight").cast("double"), F.nullif(total, F.lit(0)).cast("double")))
        .join(labels, ["year", "jwtr"], "left")
        .select("year", "st", "jwtr", "label", "commuters", "weight", "share")
    )


COMMUTE_MODE_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT {Q.year()} AS year, SERIALNO, {Q.code_int('SPORDER')} AS sporder, {Q.code_int('ST')} AS st,
                  {Q.code_int('JWTR')} AS jwtr, {Q.code_int('PWGTP')} AS pwgtp
           FROM person_records),
m AS (SELECT year, st, jwtr, count(*)::BIGINT AS commuters, sum(COALESCE(pwgtp, 0))::BIGINT AS weight
      FROM p WHERE jwtr IS NOT NULL GROUP BY year, st, jwtr),
lab AS (SELECT year, {Q.code_int('code')} AS jwtr, first(text ORDER BY line_no DESC) AS label
        FROM dictionary_rows WHERE upper(field) = 'JWTR' AND heirarchy = 'VAL' AND {Q.code_int('code')} IS NOT NULL
        GROUP BY 1, 2)
SELECT m.year, m.st, m.jwtr, lab.label, commuters, weight,
       weight / NULLIF(sum(weight) OVER (PARTITION BY m.year, m.st), 0) AS share
FROM m LEFT JOIN lab ON m.year = lab.year AND m.jwtr = lab.jwtr
"""


def _bigint(cell: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({cell}), '[+-]?[0-9]+') THEN TRY_CAST(trim({cell}) AS BIGINT) END)"


ADJUST_INCOME_SQL = f"""
SELECT DISTINCT {Q.year()} AS YEAR, SERIALNO, {Q.code_int('SPORDER')} AS SPORDER, {_bigint('ADJINC')} / 1e6 AS adjinc,
       {', '.join(f"{_bigint(c)} * ({_bigint('ADJINC')} / 1e6) AS {c}" for c in INCOME_AMOUNTS)}
FROM person_records
"""

AUDIT_NUMBER_RANGE_SQL = f"""
WITH r AS (SELECT year AS YEAR, upper(field) AS field, {_bigint('name_text')} AS low, {_bigint('code')} AS high
           FROM dictionary_rows WHERE heirarchy = 'VAL' AND category = 'N'),
f AS (SELECT DISTINCT YEAR, field FROM r WHERE low <= high),
v AS (
  SELECT 'person' AS source, {Q.year()} AS YEAR, upper(name) AS field, cell
  FROM (UNPIVOT (SELECT * EXCLUDE (loaded_at) FROM person_records) ON COLUMNS(* EXCLUDE (source_file)) INTO NAME name VALUE cell)
  UNION ALL
  SELECT 'household', {Q.year()}, upper(name), cell
  FROM (UNPIVOT (SELECT * EXCLUDE (loaded_at) FROM household_records) ON COLUMNS(* EXCLUDE (source_file)) INTO NAME name VALUE cell)),
c AS (SELECT source, YEAR, field, {_bigint('cell')} AS x, count(*) AS n FROM v JOIN f USING (YEAR, field) WHERE {_bigint('cell')} IS NOT NULL GROUP BY ALL),
o AS (SELECT c.*, EXISTS (SELECT 1 FROM r WHERE r.YEAR = c.YEAR AND r.field = c.field AND c.x BETWEEN r.low AND r.high) AS allowed FROM c)
SELECT source, YEAR, field, sum(n)::BIGINT AS checked, (sum(n) FILTER (NOT allowed))::BIGINT AS outside,
       min(x) FILTER (NOT allowed) AS lowest, max(x) FILTER (NOT allowed) AS highest
FROM o GROUP BY ALL HAVING count_if(NOT allowed) > 0
"""
