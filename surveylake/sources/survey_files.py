"""Survey files on storage: resolve paths by year, horizon and state; read them as string tables.

Files are named ``<root>/<year>/<horizon>/psam_<p|h><fips>.csv`` from 2017 and
``ss<yy><p|h><state>.csv`` before.  A multi-file CSV read binds columns by
position, so files are grouped by their own header and each group is read
with that header as an all-string schema and ``enforceSchema=False`` (Spark
checks every file's header by name); groups and years are then unioned by
column name, so a swapped or missing column never shifts values.
"""

from __future__ import annotations

import io
from functools import reduce
from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.sources.files import file_system, opens_in_python

# State postal code -> two-digit FIPS code, for the 50 states and Puerto Rico.
STATE_FIPS = {
    "AL": "01", "AK": "02", "AZ": "04", "AR": "05", "CA": "06", "CO": "08", "CT": "09", "DE": "10",
    "FL": "12", "GA": "13", "HI": "15", "ID": "16", "IL": "17", "IN": "18", "IA": "19", "KS": "20",
    "KY": "21", "LA": "22", "ME": "23", "MD": "24", "MA": "25", "MI": "26", "MN": "27", "MS": "28",
    "MO": "29", "MT": "30", "NE": "31", "NV": "32", "NH": "33", "NJ": "34", "NM": "35", "NY": "36",
    "NC": "37", "ND": "38", "OH": "39", "OK": "40", "OR": "41", "PA": "42", "RI": "44", "SC": "45",
    "SD": "46", "TN": "47", "TX": "48", "UT": "49", "VT": "50", "VA": "51", "WA": "53", "WV": "54",
    "WI": "55", "WY": "56", "PR": "72",
}
FIPS_STATE = {v: k for k, v in STATE_FIPS.items()}

HORIZONS = ("1-Year", "5-Year")
FIRST_YEAR = 2014
NEW_NAMES_FROM = 2017


def _fips(state: str) -> str:
    s = str(state).strip().upper()
    if s in STATE_FIPS:
        return STATE_FIPS[s]
    s = s.zfill(2)
    if s in FIPS_STATE:
        return s
    raise ValueError(f"unknown state {state!r}")


def survey_paths(
    root: str, years: Iterable[int], horizon: str = "1-Year", survey: str = "person", states: Optional[Iterable[str]] = None
) -> dict[int, list[str]]:
    """Paths of the requested survey files, grouped by year.  States are postal or FIPS codes; default all."""
    if horizon not in HORIZONS:
        raise ValueError(f"horizon must be one of {HORIZONS}")
    if survey not in ("person", "household"):
        raise ValueError("survey must be 'person' or 'household'")
    kind = "p" if survey == "person" else "h"
    fips = sorted({_fips(s) for s in (states or STATE_FIPS.values())})
    out = {}
    for year in sorted(set(int(y) for y in years)):
        if year < FIRST_YEAR:
            raise ValueError(f"survey years start at {FIRST_YEAR}")
        base = f"{root.rstrip('/')}/{year}/{horizon}"
        if year >= NEW_NAMES_FROM:
            out[year] = [f"{base}/psam_{kind}{f}.csv" for f in fips]
        else:
            out[year] = [f"{base}/ss{str(year)[-2:]}{kind}{FIPS_STATE[f].lower()}.csv" for f in fips]
    return out


def _header(spark: SparkSession, path: str) -> list[str]:
    """Column names of one headered CSV file (Spark reads only its first line)."""
    return spark.read.option("header", True).csv(path).columns


def _read_group(spark: SparkSession, names: list[str], paths: list[str]) -> DataFrame:
    schema = ", ".join(f"`{n}` string" for n in names)
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(paths)


def _first_lines(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for path in pdf["path"]:
            filesystem, inner = file_system(path)
            with filesystem.open_input_stream(inner) as f:
                head = io.BufferedReader(f).readline().rstrip(b"\n")
            out.append((path, head.decode("utf-8").rstrip("\r")))
        yield pd.DataFrame(out, columns=["path", "header"])


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """First-line headers of many CSV files, read in parallel by the executors (one row per file)."""
    frame = spark.createDataFrame([(p,) for p in paths], "path string")
    frame = frame.repartition(max(1, min(len(paths), int(spark.sparkContext.defaultParallelism))))
    rows = frame.mapInPandas(_first_lines, "path string, header string").collect()
    return {r["path"]: [c.strip().strip('"') for c in r["header"].split(",")] for r in rows}


def _headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    if not paths or opens_in_python(paths[0]):
        return file_headers(spark, paths)
    return {p: _header(spark, p) for p in paths}


def read_csv_strings(spark: SparkSession, paths: list[str], headers: Optional[dict[str, list[str]]] = None) -> DataFrame:
    """Read headered CSV files with every column a string, columns resolved by name in every file.

    Files are grouped by their own header; each group is read with that
    header as its schema (Spark checks every file of the group against it by
    name) and the groups are unioned by column name, absent columns NULL.
    Only the first line of each file is read to find its header, unless ``headers`` gives them.
    """
    headers = headers or _headers(spark, list(paths))
    groups: dict[tuple, list[str]] = {}
    for p in paths:
        groups.setdefault(tuple(headers[p]), []).append(p)
    frames = [_read_group(spark, list(names), group) for names, group in groups.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_survey_files(spark: SparkSession, paths_by_year: dict[int, list[str]], year_column: str = "YEAR") -> DataFrame:
    """All files of several years as one string table tagged with its year, columns aligned by name."""
    headers = _headers(spark, [p for paths in paths_by_year.values() for p in paths])
    frames = [read_csv_strings(spark, paths, headers).withColumn(year_column, F.lit(int(y))) for y, paths in paths_by_year.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_dictionary_csv(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read one headerless dictionary file into its seven raw columns plus ``year`` and 1-based ``line_no``.

    The file is read unsplit (``multiLine``), so rows arrive in file order
    within one partition; the line number is assigned right at the scan,
    before any shuffle can reorder rows.  Dictionary files are small.
    """
    schema = "heirarchy string, field string, category string, subtype string, name_text string, code string, text string"
    raw = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").csv(path)
    ordered = raw.withColumn("_id", F.monotonically_increasing_id())
    from pyspark.sql import Window

    return ordered.select(
        F.lit(int(year)).alias("year"),
        F.row_number().over(Window.orderBy("_id")).cast("bigint").alias("line_no"),
        "heirarchy", "field", "category", "subtype", "name_text", "code", "text",
    )


# Survey columns that stay text (identifiers, alphanumeric codes) and that are read as doubles.
TEXT_COLUMNS = ("RT", "SOCP", "SERIALNO", "NAICSP")
DOUBLE_COLUMNS = ("PINCP",)


def typed_columns(columns, text=TEXT_COLUMNS, doubles=DOUBLE_COLUMNS) -> list:
    """Typed expressions for survey columns: identifiers stay text, income reads as double, every
    other column as an integer code.  Cells are trimmed first, so a single-space cell is blank (NULL)."""
    from surveylake.functions.codes import code_double, code_int

    out = []
    for c in columns:
        if c in text:
            out.append(F.col(f"`{c}`"))
        elif c in doubles:
            out.append(code_double(c).alias(c))
        else:
            out.append(code_int(c).alias(c))
    return out


def type_survey_columns(df: DataFrame, keep=("YEAR", "source_file", "loaded_at")) -> DataFrame:
    """Type a string survey frame column by column, in place; ``keep`` columns pass through."""
    return df.select(*[F.col(f"`{c}`") if c in keep else typed_columns([c])[0] for c in df.columns])
