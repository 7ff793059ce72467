"""The survey data dictionary: compile raw NAME/VAL rows, derive encoding rules, audit them.

A raw dictionary lists, per field, one ``NAME`` row (the description) and one
``VAL`` row per code or range.  File order carries meaning (which code means
"true", the bounds), so every operator keeps ``line_no`` and orders by it
inside the aggregation instead of relying on shuffle order.

The dictionary is small and does not grow with the survey data; the rule
tables derived from it are the only things this library collects to the
driver, to turn rule rows into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.codes import code_bigint, survey_year
from surveylake.spec import SPEC_COLUMNS, SPEC_FIELDS

NULL_CODE = "null_str"

# Rule classes of a compiled field.
NUMBER = "number"
BINARY = "binary"
SMALL = "small categorical"
LARGE = "large categorical"
ERROR = "ERROR"

COMPILED_COLUMNS = (
    "year", "field", "category", "codes", "texts", "has_null", "n_codes_raw", "subtype",
    "n_codes", "cardinality", "lower_bound", "upper_bound", "name_text",
)


@dataclass(frozen=True)
class Thresholds:
    """Class boundaries: a categorical field with this subtype is always large;
    otherwise up to ``binary_max`` codes is binary and up to ``small_max`` small."""

    large_subtype: str = "5"
    binary_max: int = 2
    small_max: int = 10


def normalize(rows: DataFrame) -> DataFrame:
    """Lower-case field names and turn missing-value codes (lower-case ``b...``) into ``null_str``."""
    return rows.select(
        "year", "line_no", "heirarchy",
        F.lower("field").alias("field"),
        "category", "subtype", "name_text",
        F.when(F.col("code").startswith("b"), F.lit(NULL_CODE)).otherwise(F.col("code")).alias("code"),
        "text",
    )


def classify(category, subtype, n_codes, t: Thresholds = Thresholds()):
    return (
        F.when(category == "N", F.lit(NUMBER))
        .when(
            category == "C",
            F.when(subtype == t.large_subtype, F.lit(LARGE))
            .when(n_codes <= t.binary_max, F.lit(BINARY))
            .when(n_codes <= t.small_max, F.lit(SMALL))
            .otherwise(F.lit(LARGE)),
        )
        .otherwise(F.lit(ERROR))
    )


def compile_dictionary(rows: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """One row per (year, field, description) with ordered codes and labels, class and bounds.

    A single grouped aggregation per (year, field) gathers the VAL rows as
    (line_no, code, text, category, subtype) structs, sorted, so codes and
    labels stay aligned and NULL labels keep their place, and gathers the
    distinct NAME descriptions alongside.  Fields without a VAL row or
    without a NAME row are left out; a field with two descriptions gives two
    rows.
    """
    norm = normalize(rows)
    is_val = F.col("heirarchy") == "VAL"
    entry = F.struct("line_no", "code", "text", "category", "subtype")
    grouped = norm.groupBy("year", "field").agg(
        F.array_sort(F.collect_list(F.when(is_val, entry))).alias("entries"),
        F.max(F.when(is_val & (F.col("code") == NULL_CODE), 1).otherwise(0)).cast("int").alias("has_null"),
        F.count_if(is_val).alias("n_codes_raw"),
        F.collect_set(F.when(F.col("heirarchy") == "NAME", F.col("name_text"))).alias("names"),
    )
    first = F.col("entries")[0]
    return (
        grouped.where(F.col("n_codes_raw") > 0)
        .select(
            "year", "field",
            first["category"].alias("category"),
            F.transform("entries", lambda e: e["code"]).alias("codes"),
            F.transform("entries", lambda e: e["text"]).alias("texts"),
            "has_null", "n_codes_raw",
            first["subtype"].alias("subtype"),
            F.explode("names").alias("name_text"),
        )
        .withColumn("n_codes", F.col("n_codes_raw") - F.col("has_null"))
        .withColumn("cardinality", classify(F.col("category"), F.col("subtype"), F.col("n_codes"), thresholds))
        .withColumn("lower_bound", F.trim(F.get(F.col("codes"), F.col("has_null"))).try_cast("int"))
        .withColumn("upper_bound", F.trim(F.get(F.col("codes"), F.size("codes") - 1)).try_cast("int"))
        .select(*COMPILED_COLUMNS)
    )


def spec_only(compiled: DataFrame, fields=SPEC_FIELDS) -> DataFrame:
    return compiled.where(F.col("field").isin(list(fields)))


def smallcat_rules(compiled: DataFrame, fields=SPEC_FIELDS, with_position: bool = False) -> DataFrame:
    """One one-hot rule per code of each small categorical field.

    ``silver_column`` is ``<field>_<code as written>`` (leading zeros kept) or
    ``<field>_NULL`` for the missing-value code; ``code`` is the code as an int.
    """
    sc = spec_only(compiled, fields).where(F.col("cardinality") == SMALL)
    exploded = sc.select("field", F.posexplode(F.arrays_zip("codes", "texts")).alias("pos", "entry"))
    code_text = F.col("entry.codes")
    out = exploded.select(
        F.when(code_text == NULL_CODE, F.concat(F.col("field"), F.lit("_NULL")))
        .otherwise(F.concat(F.col("field"), F.lit("_"), code_text))
        .alias("silver_column"),
        "field",
        F.when(code_text == NULL_CODE, F.lit(None)).otherwise(F.trim(code_text).try_cast("int")).alias("code"),
        F.col("entry.texts").alias("texts"),
        *([F.col("pos"), code_text.alias("code_text")] if with_position else []),
    )
    return out


def binary_rules(compiled: DataFrame, fields=SPEC_FIELDS) -> DataFrame:
    """Which code of each binary field means 1 and which means 0.

    The true code is the first code after a leading missing-value code; the
    false code is the next one (NULL if there is none, '0' if it repeats the
    true code).
    """
    b = spec_only(compiled, fields).where(F.col("cardinality") == BINARY)
    start = F.when(F.get(F.col("codes"), F.lit(0)) == NULL_CODE, F.lit(1)).otherwise(F.lit(0))
    code_true = F.get(F.col("codes"), start)
    following = F.get(F.col("codes"), start + 1)
    return b.select(
        "field", "codes", "has_null", "texts",
        code_true.alias("code_true"),
        F.when(following == code_true, F.lit("0")).otherwise(following).alias("code_false"),
    )


def largecat_rules(compiled: DataFrame, fields=SPEC_FIELDS) -> DataFrame:
    return spec_only(compiled, fields).where(F.col("cardinality") == LARGE).select("field", "codes", "texts", "name_text")


def number_rules(compiled: DataFrame, fields=SPEC_FIELDS) -> DataFrame:
    return spec_only(compiled, fields).where(F.col("cardinality") == NUMBER).select("field", "codes", "texts", "name_text")


def rule_classes(compiled: DataFrame, smallcat: DataFrame, fields=SPEC_FIELDS) -> DataFrame:
    """Per spec field: its class and how many rows it contributes to its rule table."""
    counts = smallcat.groupBy("field").agg(F.count(F.lit(1)).alias("n"))
    classes = spec_only(compiled, fields).select("field", "cardinality").distinct()
    return classes.join(counts, "field", "left").select(
        "field",
        "cardinality",
        F.when(F.col("cardinality") == SMALL, F.coalesce("n", F.lit(0)))
        .when(F.col("cardinality") == ERROR, F.lit(0))
        .otherwise(F.lit(1))
        .cast("bigint")
        .alias("rules"),
    )


def audit_compiled(compiled: DataFrame) -> DataFrame:
    """Per year: field count and counts of malformed fields; fields without codes."""
    field = F.col("field")
    return compiled.groupBy("year").agg(
        F.count_distinct(field).alias("n_fields"),
        F.count_distinct(F.when(F.size("codes") != F.size("texts"), field)).alias("n_len_mismatch"),
        F.count_distinct(F.when(F.col("lower_bound").isNull() | F.col("upper_bound").isNull(), field)).alias("n_null_bounds"),
        F.count_distinct(F.when(~F.col("has_null").isin(0, 1), field)).alias("n_bad_has_null"),
        F.array_sort(F.collect_set(F.when(F.col("n_codes") == 0, field))).alias("no_codes"),
    )


def sentinel_audit(rows: DataFrame, fields=SPEC_FIELDS) -> DataFrame:
    """Fields with negative codes, where -1 cannot safely stand for "missing"."""
    vals = rows.where(F.col("heirarchy") == "VAL").select(
        "year", F.lower("field").alias("field"), F.trim("code").try_cast("int").alias("c")
    )
    return (
        vals.groupBy("year", "field")
        .agg(F.min("c").alias("min_code"), F.bool_or(F.col("c") == -1).alias("has_minus_one"))
        .where(F.col("min_code") < 0)
        .select("year", "field", "min_code", "has_minus_one", F.col("field").isin(list(fields)).alias("in_spec"))
    )


def names_left_join(rows: DataFrame) -> DataFrame:
    """Every field that has codes, with each of its descriptions, or NULL when it has none."""
    norm = normalize(rows)
    vals = norm.where(F.col("heirarchy") == "VAL").groupBy("year", "field").agg(F.count(F.lit(1)).alias("n_codes"))
    names = norm.where(F.col("heirarchy") == "NAME").select("year", "field", "name_text").distinct()
    return vals.join(names, ["year", "field"], "left").select("year", "field", "n_codes", "name_text")


def category_map(rows: DataFrame, year: int, features) -> DataFrame:
    """feature -> numeric code -> label, for the categorical features of one dictionary year.

    Numeric features and area codes (names containing PUMA) get no entries.
    Codes that do not read as numbers (missing-value codes) fold into one NULL
    key; the last line wins for a repeated code; a feature without a NULL key
    gets the label 'N/A' for it.
    """
    spark = rows.sparkSession
    wanted = spark.createDataFrame([(f,) for f in features], "feature string")
    year_rows = rows.where((F.col("year") == year) & F.col("field").isin(list(features)))
    numeric = year_rows.groupBy(F.col("field").alias("feature")).agg(F.bool_or(F.col("category") == "N").alias("is_number"))
    kept = (
        wanted.join(numeric, "feature", "left")
        .where(~F.coalesce(F.col("is_number"), F.lit(False)) & ~F.col("feature").contains("PUMA"))
        .select("feature")
    )
    entries = (
        year_rows.where(F.col("heirarchy") == "VAL")
        .select(F.col("field").alias("feature"), F.trim("name_text").try_cast("double").alias("code"), "text", "line_no")
        .join(kept, "feature", "left_semi")
        .groupBy("feature", "code")
        .agg(F.max_by("text", "line_no").alias("label"))
    )
    has_null_key = entries.where(F.col("code").isNull()).select("feature")
    defaults = kept.join(has_null_key, "feature", "left_anti").select(
        "feature", F.lit(None).cast("double").alias("code"), F.lit("N/A").alias("label")
    )
    return entries.unionByName(defaults)


def code_domain_audit(persons: DataFrame, rows: DataFrame, columns=SPEC_COLUMNS) -> DataFrame:
    """Observed person codes that the same year's dictionary does not list, per categorical field.

    Only fields that some year's dictionary calls categorical are read.  Their
    cells are first counted per (year, field, trimmed cell), which shrinks the
    data to the code domain before any join; the dictionary side is small.
    """
    fields = rows.where(F.col("category") == "C").select(F.upper("field")).distinct().collect()
    categorical = {row[0] for row in fields}
    present = [c for c in columns if c in persons.columns and c in categorical]
    if not present:
        return persons.sparkSession.createDataFrame([], "YEAR int, field string, code string, rows bigint")
    cells = (
        persons.select(survey_year().alias("YEAR"), *present)
        .unpivot("YEAR", present, "field", "cell")
        .where(F.col("cell").isNotNull())
        .groupBy("YEAR", "field", F.trim("cell").alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dict_rows = rows.select("year", F.upper("field").alias("field"), "heirarchy", "category", "code")
    cat_fields = (
        dict_rows.where((F.col("category") == "C") & F.col("field").isin(present))
        .select(F.col("year").alias("YEAR"), "field")
        .distinct()
    )
    known = (
        dict_rows.where(F.col("heirarchy") == "VAL")
        .select(F.col("year").alias("YEAR"), "field", F.trim("code").try_cast("int").alias("code_int"))
        .where(F.col("code_int").isNotNull())
        .distinct()
    )
    observed = cells.join(cat_fields, ["YEAR", "field"]).withColumn("code_int", F.col("code").try_cast("int"))
    unknown = observed.join(known, ["YEAR", "field", "code_int"], "left_anti")
    return unknown.select("YEAR", "field", "code", F.col("rows").cast("bigint"))


def number_ranges(rows: DataFrame) -> DataFrame:
    """Allowed numbers per year and upper-case numeric field, as sorted intervals that neither overlap nor touch.

    Every ``VAL`` row allows what lies between its two ends; a row allows nothing if an end is not an integer
    or the ends are in the wrong order.
    """
    low, high = code_bigint("name_text"), code_bigint("code")
    ends = rows.where((F.col("heirarchy") == "VAL") & (F.col("category") == "N")).select(
        F.col("year").alias("YEAR"), F.upper("field").alias("field"), low.alias("low"), high.alias("high")
    ).where("low <= high")
    in_order = Window.partitionBy("YEAR", "field").orderBy("low", "high")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    islands = ends.withColumn("_apart", F.coalesce(F.col("low") - 1 > reached, F.lit(True)).cast("int"))
    islands = islands.withColumn("_island", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("YEAR", "field", "_island").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return merged.groupBy("YEAR", "field").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))


def number_range_audit(records: DataFrame, rows: DataFrame, source: str) -> DataFrame:
    """Numbers in ``records`` outside the ranges of the same year's dictionary, per year and field.

    All fields are checked in one aggregation over the records, with the ranges (as many as the dictionary
    has lines) as literals.  Cells that are not integers, and fields without any range in a year, are left out.
    """
    columns = {c.upper(): c for c in records.columns}
    ranges: dict[str, dict[int, list]] = {}
    for row in number_ranges(rows).collect():
        if row["field"] in columns:
            ranges.setdefault(row["field"], {})[row["YEAR"]] = row["ranges"]
    schema = "source string, YEAR int, field string, checked bigint, outside bigint, lowest bigint, highest bigint"
    if not ranges:
        return records.sparkSession.createDataFrame([], schema)
    year, counted = F.col("YEAR"), []
    for field, by_year in sorted(ranges.items()):
        value, allowed = F.col(field), F.lit(False)
        for one, intervals in by_year.items():
            within = F.lit(False)
            for interval in intervals:
                within = within | value.between(interval["low"], interval["high"])
            allowed = F.when(year == one, within).otherwise(allowed)
        audited = year.isin(*by_year) & value.isNotNull()
        outside = F.when(audited & ~allowed, value)
        counted.append(F.struct(
            F.lit(field).alias("field"), F.count_if(audited).alias("checked"), F.count(outside).alias("outside"),
            F.min(outside).alias("lowest"), F.max(outside).alias("highest"),
        ))
    values = records.select(survey_year().alias("YEAR"), *[code_bigint(columns[field]).alias(field) for field in sorted(ranges)])
    found = values.groupBy("YEAR").agg(F.array(*counted).alias("fields")).select("YEAR", F.inline("fields"))
    return found.where("outside > 0").select(F.lit(source).alias("source"), "YEAR", "field", "checked", "outside", "lowest", "highest")


def read_code(cell):
    """A code as it is compared between dictionaries and cells: without surrounding spaces, integers without
    leading zeros, and every missing-value code as ``null_str``."""
    text = F.trim(cell)
    return F.when(text.startswith("b"), F.lit(NULL_CODE)).otherwise(F.regexp_replace(text, "^([+-]?)0+([0-9]+)$", "$1$2"))


def code_changes(rows: DataFrame) -> DataFrame:
    """Categorical codes added, removed or relabelled since the dictionary of the year before.

    If a year lists a code twice, the last line counts.  Labels that differ only in case or surrounding spaces
    are the same.  The codes of both years meet in one aggregation, not in a join.
    """
    years = sorted(r[0] for r in rows.select("year").distinct().collect())
    following = rows.sparkSession.createDataFrame(list(zip(years, years[1:])), "year int, following int")
    listed = rows.where((F.col("heirarchy") == "VAL") & (F.col("category") == "C") & (F.trim("code") != ""))
    codes = listed.groupBy("year", F.upper("field").alias("field"), read_code(F.col("code")).alias("code")).agg(
        F.max_by("text", "line_no").alias("label")
    )
    now = codes.where(F.col("year") > years[0]) if years else codes
    now = now.select("*", F.lit(True).alias("_now"))
    before = codes.join(F.broadcast(following), "year").select(
        F.col("following").alias("year"), "field", "code", "label", F.lit(False).alias("_now")
    )
    side = lambda now, value: F.max(F.when(F.col("_now") == now, value))
    both = now.unionByName(before).groupBy("year", "field", "code").agg(
        F.bool_or("_now").alias("_is"), F.bool_or(~F.col("_now")).alias("_was"),
        side(False, F.col("label")).alias("label_before"), side(True, F.col("label")).alias("label_after"),
    )
    same = F.lower(F.trim("label_before")).eqNullSafe(F.lower(F.trim("label_after")))
    change = F.when(~F.col("_was"), F.lit("added")).when(~F.col("_is"), F.lit("removed")).when(~same, F.lit("relabelled"))
    return both.select("year", "field", "code", change.alias("change"), "label_before", "label_after").where("change IS NOT NULL")


def holders(persons: DataFrame, fields) -> DataFrame:
    """Persons per survey year, field and code, repeated rows counted once; blank cells hold ``null_str``."""
    key = [survey_year().alias("year"), "SERIALNO", "SPORDER"]
    cells = [F.coalesce(F.nullif(read_code(F.col(f)), F.lit("")), F.lit(NULL_CODE)).alias(f"code_{f}") for f in fields]
    people = persons.select(*key, *cells).distinct()
    entries = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"code_{f}").alias("code")) for f in fields]))
    return people.select("year", entries).groupBy("year", "field", "code").agg(F.count(F.lit(1)).alias("persons"))
