"""Building blocks for the DuckDB reference SQL kept beside each job.

The reference SQL restates what a job returns in plain SQL over the input
tables (registered as views under their table names), so tests can compare
the Spark job with an independent engine.  These helpers spell the shared
reading rules the same way everywhere.
"""

from __future__ import annotations

SPEC_LIST = (
    "REGION DIVISION ST PUMA PWGTP AGEP SEX RAC1P RACNUM OIP PAP RETP WAGP WKHP WKWN PERNP PINCP ADJINC SCH SCHG "
    "SCHL MAR MARHYP MSP PAOC MIL MLPA MLPB ENG YOEP NATIVITY WAOB DEAR DEYE DOUT DPHY DRAT DIS HINS1 HINS2 HINS3 "
    "HINS4 HINS5 HINS6 HINS7 ANC1P ANC2P FOD1P OCCP"
).split()


def year(col: str = "source_file") -> str:
    return f"TRY_CAST(substr({col}, 1, 4) AS INTEGER)"


def code_int(col: str) -> str:
    """A cell read as an integer: trimmed, digits only (DuckDB would round '1.5')."""
    return f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS INTEGER) END)"


def code_double(col: str) -> str:
    return f"TRY_CAST(trim({col}) AS DOUBLE)"


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def compiled_sql(where: str = "TRUE") -> str:
    """The compiled dictionary as a query (used as a CTE)."""
    return f"""
SELECT c.year, c.field, category, codes, texts, has_null, n_codes_raw, subtype, n_codes,
  CASE WHEN category = 'N' THEN 'number'
       WHEN category = 'C' THEN CASE WHEN subtype = '5' THEN 'large categorical'
                                     WHEN n_codes <= 2 THEN 'binary'
                                     WHEN n_codes <= 10 THEN 'small categorical'
                                     ELSE 'large categorical' END
       ELSE 'ERROR' END AS cardinality,
  {code_int('codes[has_null + 1]')} AS lower_bound,
  {code_int('codes[len(codes)]')} AS upper_bound,
  nm.name_text
FROM (
  SELECT year, field,
    list(code ORDER BY line_no) AS codes,
    list(text ORDER BY line_no) AS texts,
    first(category ORDER BY line_no) AS category,
    first(subtype ORDER BY line_no) AS subtype,
    max(CASE WHEN code = 'null_str' THEN 1 ELSE 0 END)::INTEGER AS has_null,
    count(*)::BIGINT AS n_codes_raw,
    (count(*) - max(CASE WHEN code = 'null_str' THEN 1 ELSE 0 END))::BIGINT AS n_codes
  FROM (SELECT year, line_no, heirarchy, lower(field) AS field, category, subtype, name_text,
               CASE WHEN code LIKE 'b%' THEN 'null_str' ELSE code END AS code, text
        FROM dictionary_rows WHERE {where}) v
  WHERE heirarchy = 'VAL'
  GROUP BY year, field
) c
JOIN (SELECT DISTINCT year, lower(field) AS field, name_text FROM dictionary_rows WHERE heirarchy = 'NAME' AND {where}) nm
  ON c.year = nm.year AND c.field = nm.field
"""


def spec_fields_sql() -> str:
    return in_list([c.lower() for c in SPEC_LIST])


def binary_rules_sql() -> str:
    """Binary rules of the 2021 dictionary (field, codes, has_null, texts, code_true, code_false)."""
    return f"""
SELECT field, codes, has_null, texts, code_true,
       CASE WHEN nxt = code_true THEN '0' ELSE nxt END AS code_false
FROM (SELECT field, codes, has_null, texts,
             codes[CASE WHEN codes[1] = 'null_str' THEN 2 ELSE 1 END] AS code_true,
             codes[CASE WHEN codes[1] = 'null_str' THEN 3 ELSE 2 END] AS nxt
      FROM ({compiled_sql('year = 2021')}) c
      WHERE cardinality = 'binary' AND field IN {spec_fields_sql()}) b
"""


def bronze_sql(columns, adults: bool = True) -> str:
    """Distinct typed person rows (key plus the named spec columns, lower-cased), adults only."""
    cols = ", ".join(f"{code_int(c)} AS {c.lower()}" for c in columns)
    where = f"WHERE {code_int('AGEP')} >= 18" if adults else ""
    return f"""
SELECT DISTINCT {year()} AS year, SERIALNO AS serialno, {code_int('SPORDER')} AS sporder, {cols}
FROM person_records {where}
"""


def encoded_binary(field: str) -> str:
    """A binary field encoded with the 2021 rules: 1 for the true code, 0 for the false code, else NULL."""
    t = f"(SELECT {code_int('code_true')} FROM br WHERE field = '{field}')"
    f = f"(SELECT {code_int('code_false')} FROM br WHERE field = '{field}')"
    return f"(CASE WHEN {field} = {t} THEN 1 WHEN {field} = {f} THEN 0 END)"


def typed(col: str) -> str:
    return code_double(col) if col == "PINCP" else code_int(col)


def task_sql(features, target: str, label: str, cohort: str = "TRUE", group: str = "RAC1P", needed=()) -> str:
    """A prediction task: distinct typed rows, cohort on unfilled values, filled features, label, grp."""
    cols = []
    for c in list(features) + [target, group] + list(needed):
        if c not in cols:
            cols.append(c)
    typed_cols = ", ".join(f"{typed(c)} AS {c}" for c in cols)
    feats = ", ".join(f"COALESCE(CAST({f} AS DOUBLE), 0.0) AS {f}" for f in features)
    return f"""
SELECT YEAR, SERIALNO, SPORDER, {feats}, COALESCE({label}, FALSE) AS label, CAST({group} AS INTEGER) AS grp
FROM (SELECT DISTINCT {year()} AS YEAR, SERIALNO, {code_int('SPORDER')} AS SPORDER, {typed_cols} FROM person_records) t
WHERE {cohort}
"""


def split_sql(seed: int = 0, test_size: float = 0.2) -> str:
    """The seeded split of a row: the first eight hex digits of md5('<seed>:<YEAR>:<SERIALNO>:<SPORDER>')."""
    u = f"(('0x' || substr(md5(concat_ws(':', '{seed}', YEAR, SERIALNO, SPORDER)), 1, 8))::BIGINT / 4294967296.0)"
    return f"(CASE WHEN {u} < {test_size} THEN 'test' ELSE 'train' END)"


# The survey columns of a raw person file, in file order (the rows add source_file and loaded_at).
PERSON_FILE_COLUMNS = (
    "RT SERIALNO DIVISION SPORDER PUMA REGION ST ADJINC PWGTP AGEP CIT COW DEAR DEYE DIS DOUT DPHY DRAT DREM ENG "
    "ESP ESR FER GCL HINS1 HINS2 HINS3 HINS4 HINS5 HINS6 HINS7 JWMNP JWTR MAR MARHYP MIG MIL MLPA MLPB MSP NATIVITY "
    "OIP PAOC PAP PERNP PINCP POBP POVPIP POWPUMA PUBCOV RAC1P RACAIAN RACASN RACBLK RACNH RACPI RACSOR RACWHT RACNUM "
    "RELP RETP SCH SCHG SCHL SEX WAGP WAOB WKHP WKWN YOEP ANC ANC1P ANC2P FOD1P OCCP"
).split()


def string_map(columns, prefix: str = "") -> str:
    names = ", ".join(f"'{c}'" for c in columns)
    values = ", ".join(f"{prefix}{c}" for c in columns)
    return f"MAP([{names}], [{values}])"
