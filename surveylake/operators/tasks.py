"""Prediction tasks over person rows: cohort, features, target, group and hooks.

A task is declared, not run: ``build_task`` turns it into one lazy plan that
types only the columns the task reads, removes repeated rows, applies the
cohort on unfilled values, derives the label and group, and fills missing
features.  The result is one frame of key, features, ``label`` and ``grp``,
so features, label and group can never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.codes import code_double, code_int, survey_year

KEY = ("YEAR", "SERIALNO", "SPORDER")

# Columns read as doubles rather than integer codes.
DOUBLE_COLUMNS = frozenset({"PINCP"})


def _typed(name: str) -> Column:
    return (code_double(name) if name in DOUBLE_COLUMNS else code_int(name)).alias(name)


@dataclass(frozen=True)
class Task:
    """A prediction task.

    ``cohort`` filters typed, unfilled rows (a NULL comparison drops the row);
    ``target_transform`` maps the typed target to a boolean label (NULL counts
    as false); ``group`` names the column whose value becomes ``grp``;
    ``postprocess`` runs last, on the feature columns; by default missing
    features become ``fill_value``.
    """

    name: str
    features: tuple
    target: str
    target_transform: Optional[Callable[[Column], Column]] = None
    cohort: Optional[Callable[[], Column]] = None
    cohort_columns: tuple = ()
    group: Optional[str] = "RAC1P"
    group_transform: Optional[Callable[[Column], Column]] = None
    preprocess: Optional[Callable[[DataFrame], DataFrame]] = None
    postprocess: Optional[Callable[[DataFrame, tuple], DataFrame]] = None
    fill_value: float = 0.0
    extra: tuple = field(default=())

    def columns(self) -> list[str]:
        names = list(self.features) + [self.target] + list(self.cohort_columns) + list(self.extra)
        if self.group:
            names.append(self.group)
        out = []
        for n in names:
            if n not in out:
                out.append(n)
        return out


def typed_rows(persons: DataFrame, columns, carry=()) -> DataFrame:
    """Key plus the named columns typed, exact repeats removed; ``carry`` columns stay raw strings."""
    return persons.select(
        survey_year().alias("YEAR"),
        F.col("SERIALNO"),
        code_int("SPORDER").alias("SPORDER"),
        *[_typed(c) for c in columns],
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
    ).distinct()


def build_task(persons: DataFrame, task: Task, carry=(), fill: bool = True) -> DataFrame:
    """The task as one frame: key, features (doubles), label, grp, then any carried raw columns."""
    return task_from_rows(typed_rows(persons, task.columns(), carry), task, carry, fill)


def task_from_rows(rows: DataFrame, task: Task, carry=(), fill: bool = True) -> DataFrame:
    """``build_task`` over rows typed beforehand, which may hold more columns, so that several tasks share one read."""
    if task.preprocess is not None:
        rows = task.preprocess(rows)
    if task.cohort is not None:
        rows = rows.where(task.cohort())
    target = F.col(task.target)
    label = task.target_transform(target) if task.target_transform else target
    if task.target_transform is not None:
        label = F.coalesce(label, F.lit(False))
    if task.group:
        grp = F.col(task.group)
        grp = task.group_transform(grp) if task.group_transform else grp
    else:
        grp = F.lit(0)
    feats = [F.col(f).cast("double").alias(f) for f in task.features]
    out = rows.select(
        *KEY, *feats, label.alias("label"), grp.cast("int").alias("grp"),
        *[F.col(f"_carry_{c}").alias(c) for c in carry],
    )
    if fill:
        if task.postprocess is not None:
            out = task.postprocess(out, task.features)
        else:
            out = fill_missing(out, task.features, task.fill_value)
    return out


def fill_missing(df: DataFrame, features, value: float = 0.0) -> DataFrame:
    """Replace missing feature values (NULL or NaN) by ``value``."""
    return df.select(
        *[
            F.when(F.col(c).isNull() | F.isnan(c), F.lit(value)).otherwise(F.col(c)).alias(c) if c in features else F.col(c)
            for c in df.columns
        ]
    )


def task_vectors(task_df: DataFrame, features) -> DataFrame:
    """Features gathered into one array per row, in feature order."""
    return task_df.select(*KEY, F.array(*[F.col(f) for f in features]).alias("features"), "label", "grp")


# --------------------------------------------------------------- presets

INCOME = Task(
    "income",
    ("AGEP", "COW", "SCHL", "MAR", "OCCP", "POBP", "RELP", "WKHP", "SEX", "RAC1P"),
    "PINCP",
    lambda c: c > 50000,
    lambda: (F.col("AGEP") > 16) & (F.col("PINCP") > 100) & (F.col("WKHP") > 0) & (F.col("PWGTP") >= 1),
    ("AGEP", "PINCP", "WKHP", "PWGTP"),
)

EMPLOYMENT = Task(
    "employment",
    ("AGEP", "SCHL", "MAR", "RELP", "DIS", "ESP", "CIT", "MIG", "MIL", "ANC", "NATIVITY", "DEAR", "DEYE", "DREM", "SEX", "RAC1P"),
    "ESR",
    lambda c: c == 1,
)

HEALTH_INSURANCE = Task(
    "health_insurance",
    ("AGEP", "SCHL", "MAR", "SEX", "DIS", "ESP", "CIT", "MIG", "MIL", "ANC", "NATIVITY", "DEAR", "DEYE", "DREM",
     "RACAIAN", "RACASN", "RACBLK", "RACNH", "RACPI", "RACSOR", "RACWHT", "PINCP", "ESR", "ST", "FER"),
    "HINS2",
    lambda c: c == 1,
)

PUBLIC_COVERAGE = Task(
    "public_coverage",
    ("AGEP", "SCHL", "MAR", "SEX", "DIS", "ESP", "CIT", "MIG", "MIL", "ANC", "NATIVITY", "DEAR", "DEYE", "DREM",
     "PINCP", "ESR", "ST", "FER", "RAC1P"),
    "PUBCOV",
    lambda c: c == 1,
    lambda: (F.col("AGEP") < 65) & (F.col("PINCP") <= 30000),
    ("AGEP", "PINCP"),
)

TRAVEL_TIME = Task(
    "travel_time",
    ("AGEP", "SCHL", "MAR", "SEX", "DIS", "ESP", "MIG", "RELP", "RAC1P", "PUMA", "ST", "CIT", "OCCP", "JWTR",
     "POWPUMA", "POVPIP"),
    "JWMNP",
    lambda c: c > 20,
    lambda: (F.col("AGEP") > 16) & (F.col("PWGTP") >= 1) & (F.col("ESR") == 1),
    ("AGEP", "PWGTP", "ESR"),
)

MOBILITY = Task(
    "mobility",
    ("AGEP", "SCHL", "MAR", "SEX", "DIS", "ESP", "CIT", "MIL", "ANC", "NATIVITY", "RELP", "DEAR", "DEYE", "DREM",
     "RAC1P", "GCL", "COW", "ESR", "WKHP", "JWMNP", "PINCP"),
    "MIG",
    lambda c: c == 1,
    # Drop ages up to 18 and from 35; a missing age is kept.
    lambda: ~F.coalesce((F.col("AGEP") <= 18) | (F.col("AGEP") >= 35), F.lit(False)),
    ("AGEP",),
)

EMPLOYMENT_FILTERED = Task(
    "employment_filtered",
    ("AGEP", "SCHL", "MAR", "SEX", "DIS", "ESP", "MIG", "CIT", "MIL", "ANC", "NATIVITY", "RELP", "DEAR", "DEYE",
     "DREM", "RAC1P", "GCL"),
    "ESR",
    lambda c: c == 1,
    lambda: (F.col("AGEP") > 16) & (F.col("AGEP") < 90) & (F.col("PWGTP") >= 1),
    ("AGEP", "PWGTP"),
)

POVERTY_RATIO = Task(
    "poverty_ratio",
    ("AGEP", "SCHL", "MAR", "SEX", "DIS", "ESP", "MIG", "CIT", "MIL", "ANC", "NATIVITY", "RELP", "DEAR", "DEYE",
     "DREM", "RAC1P", "GCL", "ESR", "OCCP", "WKHP"),
    "POVPIP",
    lambda c: c < 250,
)

PRESETS = {t.name: t for t in (INCOME, EMPLOYMENT, HEALTH_INSURANCE, PUBLIC_COVERAGE, TRAVEL_TIME, MOBILITY,
                               EMPLOYMENT_FILTERED, POVERTY_RATIO)}


# --------------------------------------------------------------- decoding


def decode_codes(task_df: DataFrame, labels: dict, null_labels: dict, features) -> DataFrame:
    """Replace codes by labels; a NULL code takes the NULL-key label, an unknown code keeps its integer text.

    ``labels`` maps feature -> {code: label}; both maps are dictionary-sized.
    """
    cols = []
    for c in task_df.columns:
        if c in features:
            entries = labels.get(c, {})
            pairs = []
            for code, label in sorted(entries.items()):
                pairs += [F.lit(float(code)), F.lit(label)]
            value = F.col(c)
            lookup = F.try_element_at(F.create_map(*pairs), value.cast("double")) if pairs else F.lit(None).cast("string")
            expr = (
                F.when(value.isNull(), F.lit(null_labels.get(c)).cast("string"))
                .otherwise(F.coalesce(lookup, value.cast("bigint").cast("string")))
            )
            cols.append(expr.alias(c))
        else:
            cols.append(F.col(c))
    return task_df.select(*cols)


def dummy_columns(decoded: DataFrame, features) -> list[tuple[str, str, str]]:
    """(feature, observed label, column name) for every label observed in the data, sorted.

    One distributed pass finds the observed levels; their number is bounded by
    the code domain.  Names are made unique case-insensitively.
    """
    levels = (
        decoded.select(*features)
        .unpivot([], list(features), "feature", "value")
        .where(F.col("value").isNotNull())
        .distinct()
        .collect()
    )
    by_feature = {}
    for r in levels:
        by_feature.setdefault(r["feature"], set()).add(r["value"])
    out, taken = [], {c.lower() for c in decoded.columns}
    for f in features:
        for v in sorted(by_feature.get(f, ())):
            name = f"{f}_{v}"
            base, n = name, 2
            while name.lower() in taken:
                name, n = f"{base}__{n}", n + 1
            taken.add(name.lower())
            out.append((f, v, name))
    return out


def encode_dummies(decoded: DataFrame, features) -> DataFrame:
    """Each decoded feature becomes one 0/1 column per observed label; missing gives all zeros."""
    levels = dummy_columns(decoded, features)
    keep = [F.col(c) for c in decoded.columns if c not in features and c not in ("label", "grp")]
    dummies = [F.coalesce((F.col(f) == F.lit(v)).cast("int"), F.lit(0)).alias(n) for f, v, n in levels]
    return decoded.select(*keep, *dummies, "label", "grp")
