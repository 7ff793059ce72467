"""Typed person rows and dictionary-driven feature encoding.

The rule tables are small, so they are collected once and turned into one
``select`` of column expressions: one-hot indicators, binary 0/1 flags and
unchanged numeric and large categorical columns.  The wide feature table is a
single projection of the typed rows and needs no join or shuffle; the joined
form exists to check that the separately written groups still line up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.codes import code_int, survey_year
from surveylake.operators import dictionary as dd
from surveylake.spec import BRONZE_KEY, SPEC, spec_select

GROUPS = ("smallcat", "largecat", "number", "binary")


def typed_persons(persons: DataFrame, fields=None, adults_only: bool = True, min_age: int = 18) -> DataFrame:
    """Person rows typed by the column spec, exact repeats removed.

    Works on raw rows (the year comes from ``source_file``) and on a stage
    table (which carries ``YEAR``).

    ``fields`` narrows the projection to the spec fields a caller needs; the
    key (year, serialno, sporder) is always kept, so removing repeats of the
    narrow rows equals removing repeats of whole rows (rows sharing a key are
    copies).  Adults are rows whose age reads as at least ``min_age``.
    """
    spec = SPEC if fields is None else tuple(s for s in SPEC if s.name in set(fields) | ({"agep"} if adults_only else set()))
    year = F.col("YEAR").cast("int") if "YEAR" in persons.columns else survey_year()
    typed = persons.select(
        year.alias("year"),
        F.col("SERIALNO").alias("serialno"),
        code_int("SPORDER").alias("sporder"),
        *spec_select(spec),
    )
    if adults_only:
        typed = typed.where(F.col("agep") >= min_age)
    typed = typed.distinct()
    if fields is not None:
        keep = list(BRONZE_KEY) + [s.name for s in SPEC if s.name in set(fields)]
        typed = typed.select(*keep)
    return typed


@dataclass(frozen=True)
class Rules:
    """Encoding rules collected from the compiled dictionary (small, dictionary-sized)."""

    onehot: tuple  # (silver_column, field, code_text, code) in field order, then dictionary order
    binary: tuple  # (field, code_true, code_false) sorted by field
    smallcat_fields: tuple
    largecat_fields: tuple
    number_fields: tuple

    @property
    def binary_fields(self) -> tuple:
        return tuple(f for f, _, _ in self.binary)


def collect_rules(compiled_year: DataFrame) -> Rules:
    """Collect the rule tables of one compiled dictionary year to the driver.

    The compiled year (one row per field, dictionary-sized) is collected
    once; the four rule queries then run on that local copy as one union, so
    the rules cost one small job.
    """
    spark = compiled_year.sparkSession
    local = spark.createDataFrame(compiled_year.collect(), compiled_year.schema)
    none = F.lit(None).cast("string")

    def shape(df, kind, silver=none, code_text=none, code=F.lit(None).cast("int"), pos=F.lit(None).cast("int"),
              code_true=none, code_false=none):
        return df.select(
            F.lit(kind).alias("kind"), "field", silver.alias("silver_column"), code_text.alias("code_text"),
            code.alias("code"), pos.alias("pos"), code_true.alias("code_true"), code_false.alias("code_false"),
        )

    sc = dd.smallcat_rules(local, with_position=True)
    bn = dd.binary_rules(local)
    rows = (
        shape(sc, "smallcat", F.col("silver_column"), F.col("code_text"), F.col("code"), F.col("pos"))
        .unionByName(shape(bn, "binary", code_true=F.col("code_true"), code_false=F.col("code_false")))
        .unionByName(shape(dd.largecat_rules(local), "largecat"))
        .unionByName(shape(dd.number_rules(local), "number"))
        .collect()
    )
    by_kind = {}
    for r in rows:
        by_kind.setdefault(r["kind"], []).append(r)
    seen, onehot = set(), []
    for r in sorted(by_kind.get("smallcat", []), key=lambda r: (r["field"], r["pos"])):
        if r["silver_column"] is None or r["silver_column"] in seen:
            continue
        seen.add(r["silver_column"])
        onehot.append((r["silver_column"], r["field"], r["code_text"], r["code"]))
    binary = sorted({(r["field"], r["code_true"], r["code_false"]) for r in by_kind.get("binary", [])})
    return Rules(
        onehot=tuple(onehot),
        binary=tuple(binary),
        smallcat_fields=tuple(sorted({o[1] for o in onehot})),
        largecat_fields=tuple(sorted({r["field"] for r in by_kind.get("largecat", [])})),
        number_fields=tuple(sorted({r["field"] for r in by_kind.get("number", [])})),
    )


def _as_int(text):
    if text is None:
        return None
    try:
        return int(str(text).strip())
    except ValueError:
        return None


def onehot_columns(rules: Rules) -> list[tuple[str, Column]]:
    """One 0/1 expression per dictionary code; the missing-value code tests IS NULL."""
    out = []
    for silver, field, code_text, code in rules.onehot:
        col = F.col(field)
        if code_text == dd.NULL_CODE:
            expr = col.isNull().cast("int")
        elif code is None:
            expr = F.lit(0)
        else:
            expr = F.coalesce((col == F.lit(code)).cast("int"), F.lit(0))
        out.append((silver, expr))
    return out


def binary_columns(rules: Rules) -> list[tuple[str, Column]]:
    """1 for the true code, 0 for the false code, NULL for anything else."""
    out = []
    for field, code_true, code_false in rules.binary:
        col = F.col(field)
        t, f = _as_int(code_true), _as_int(code_false)
        expr = F.lit(None).cast("int")
        if f is not None:
            expr = F.when(col == F.lit(f), F.lit(1 if t == f else 0))
        if t is not None:
            expr = F.when(col == F.lit(t), F.lit(1)).otherwise(expr)
        out.append((field, expr.cast("int")))
    return out


def key_columns() -> list[Column]:
    return [F.col(k) for k in BRONZE_KEY]


def encode_one_hot(bronze: DataFrame, rules: Rules) -> DataFrame:
    """Key, small categorical source fields, then one int column per one-hot entry."""
    return bronze.select(
        *key_columns(),
        *[F.col(f) for f in rules.smallcat_fields],
        *[e.alias(n) for n, e in onehot_columns(rules)],
    )


def encode_binary(bronze: DataFrame, rules: Rules) -> DataFrame:
    return bronze.select(*key_columns(), *[e.alias(n) for n, e in binary_columns(rules)])


def select_numeric(bronze: DataFrame, rules: Rules) -> DataFrame:
    return bronze.select(*key_columns(), *[F.col(f) for f in rules.number_fields])


def select_largecat(bronze: DataFrame, rules: Rules) -> DataFrame:
    return bronze.select(*key_columns(), *[F.col(f) for f in rules.largecat_fields])


def encode_groups(bronze: DataFrame, rules: Rules) -> dict[str, DataFrame]:
    """The four feature groups, each a projection of the same typed rows."""
    return {
        "smallcat": encode_one_hot(bronze, rules),
        "largecat": select_largecat(bronze, rules),
        "number": select_numeric(bronze, rules),
        "binary": encode_binary(bronze, rules),
    }


def group_column_names(rules: Rules) -> dict[str, list[str]]:
    return {
        "smallcat": list(rules.smallcat_fields) + [n for n, *_ in rules.onehot],
        "largecat": list(rules.largecat_fields),
        "number": list(rules.number_fields),
        "binary": list(rules.binary_fields),
    }


def silver_wide(bronze: DataFrame, rules: Rules) -> DataFrame:
    """The whole feature table as one projection: smallcat, largecat, number, binary."""
    return bronze.select(
        *key_columns(),
        *[F.col(f) for f in rules.smallcat_fields],
        *[e.alias(n) for n, e in onehot_columns(rules)],
        *[F.col(f) for f in rules.largecat_fields],
        *[F.col(f) for f in rules.number_fields],
        *[e.alias(n) for n, e in binary_columns(rules)],
    )


def as_group_maps(wide: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """Gather each group's columns of a wide table into a map named after the group."""

    def to_map(cols):
        pairs = []
        for c in cols:
            pairs += [F.lit(c), F.col(f"`{c}`").cast("int")]
        return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")

    return wide.select(*key_columns(), *[to_map(names[g]).alias(g) for g in GROUPS])


class AlignmentError(ValueError):
    """A join of keyed tables would gain or lose rows."""


def check_alignment(tables: dict[str, DataFrame], key=BRONZE_KEY) -> int:
    """Fail unless every table holds each key exactly once and all hold the same keys.

    One aggregation over the union of the key columns (tagged by table)
    checks both at once, instead of counting each input and the join result.
    Returns the common row count.
    """
    names = list(tables)
    tagged = reduce(
        DataFrame.unionByName,
        [t.select(*key, F.lit(i).alias("_t")) for i, t in enumerate(tables.values())],
    )
    per_key = tagged.groupBy(*key).agg(
        *[F.count_if(F.col("_t") == i).alias(f"n{i}") for i in range(len(names))]
    )
    bad = [F.col(f"n{i}") != 1 for i in range(len(names))]
    summary = per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(reduce(lambda a, b: a | b, bad)).alias("bad"),
        *[F.max(f"n{i}").alias(f"max{i}") for i in range(len(names))],
    ).collect()[0]
    if summary["bad"]:
        dups = [names[i] for i in range(len(names)) if (summary[f"max{i}"] or 0) > 1]
        raise AlignmentError(
            f"{summary['bad']} keys are missing from or repeated in some table" + (f" (repeats in {dups})" if dups else "")
        )
    return summary["keys"]


def check_alignment_co_partitioned(tables: dict[str, DataFrame], key=BRONZE_KEY) -> int:
    """The same check for tables bucketed alike on ``key``: per-table key counts and the
    join's row count all run without a shuffle (and read only the key columns)."""
    counts = {}
    for name, t in tables.items():
        row = t.select(*key).groupBy(*key).count().agg(F.sum("count"), F.max("count")).collect()[0]
        if (row[1] or 0) > 1:
            raise AlignmentError(f"a key repeats in {name}")
        counts[name] = row[0] or 0
    keys_only = [t.select(*key) for t in tables.values()]
    joined = reduce(lambda a, b: a.join(b, list(key)), keys_only).count()
    if any(n != joined for n in counts.values()):
        raise AlignmentError(f"join keeps {joined} rows of {counts}")
    return joined


def join_aligned(tables: dict[str, DataFrame], key=BRONZE_KEY, how: str = "inner", co_partitioned: bool = False) -> DataFrame:
    """Join keyed tables in the given order, after checking the join keeps every row.

    ``co_partitioned`` says the tables are bucketed alike on ``key``, so the
    check and the joins avoid shuffles.
    """
    if co_partitioned:
        check_alignment_co_partitioned(tables, key)
    else:
        check_alignment(tables, key)
    return reduce(lambda a, b: a.join(b, list(key), how), tables.values())
