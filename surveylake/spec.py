"""The survey column spec: which raw person columns the pipeline keeps, and what they mean.

Each entry names a raw column, describes it (the description becomes the
column comment of the typed table) and gives its Spark type.  Order matters:
it is the column order of the staged and typed tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Optional

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    column: str
    comment: str
    spark_type: str = "int"
    transform: Optional[Callable[[Column], Column]] = None

    @property
    def name(self) -> str:
        return self.column.lower()


# The 49 person columns kept by the pipeline, in table order, with descriptions.
SPEC = (
    ColumnSpec("REGION", "Region code"),
    ColumnSpec("DIVISION", "Division code"),
    ColumnSpec("ST", "State code (FIPS)"),
    ColumnSpec("PUMA", "Public use microdata area code"),
    ColumnSpec("PWGTP", "Person's weight"),
    ColumnSpec("AGEP", "Age"),
    ColumnSpec("SEX", "Sex"),
    ColumnSpec("RAC1P", "Recoded detailed race code"),
    ColumnSpec("RACNUM", "Number of major race groups represented"),
    ColumnSpec("OIP", "All other income past 12 months"),
    ColumnSpec("PAP", "Public assistance income past 12 months"),
    ColumnSpec("RETP", "Retirement income past 12 months"),
    ColumnSpec("WAGP", "Wages or salary income past 12 months"),
    ColumnSpec("WKHP", "Usual hours worked per week past 12 months"),
    ColumnSpec("WKWN", "Weeks worked during past 12 months"),
    ColumnSpec("PERNP", "Total person's earnings"),
    ColumnSpec("PINCP", "Total person's income"),
    ColumnSpec("ADJINC", "Adjustment factor for income and earnings (six implied decimals)"),
    ColumnSpec("SCH", "School enrollment"),
    ColumnSpec("SCHG", "Grade level attending"),
    ColumnSpec("SCHL", "Educational attainment"),
    ColumnSpec("MAR", "Marital status"),
    ColumnSpec("MARHYP", "Year last married"),
    ColumnSpec("MSP", "Married, spouse present/spouse absent"),
    ColumnSpec("PAOC", "Presence and age of own children"),
    ColumnSpec("MIL", "Military service"),
    ColumnSpec("MLPA", "Served September 2001 or later"),
    ColumnSpec("MLPB", "Served August 1990 - August 2001 (including Persian Gulf War)"),
    ColumnSpec("ENG", "Ability to speak English"),
    ColumnSpec("YOEP", "Year of entry"),
    ColumnSpec("NATIVITY", "Nativity"),
    ColumnSpec("WAOB", "World area of birth"),
    ColumnSpec("DEAR", "Hearing difficulty"),
    ColumnSpec("DEYE", "Vision difficulty"),
    ColumnSpec("DOUT", "Independent living difficulty"),
    ColumnSpec("DPHY", "Ambulatory difficulty"),
    ColumnSpec("DRAT", "Veteran service-connected disability rating (percentage)"),
    ColumnSpec("DIS", "Disability recode"),
    ColumnSpec("HINS1", "Insurance through a current or former employer or union"),
    ColumnSpec("HINS2", "Insurance purchased directly from an insurance company"),
    ColumnSpec("HINS3", "Medicare, for people 65 and older, or people with certain disabilities"),
    ColumnSpec("HINS4", "Medicaid, Medical Assistance, or any kind of government-assistance plan"),
    ColumnSpec("HINS5", "TRICARE or other military health care"),
    ColumnSpec("HINS6", "VA (enrolled for VA health care)"),
    ColumnSpec("HINS7", "Indian Health Service"),
    ColumnSpec("ANC1P", "Recoded detailed ancestry - first entry"),
    ColumnSpec("ANC2P", "Recoded detailed ancestry - second entry"),
    ColumnSpec("FOD1P", "Recoded field of degree - first entry"),
    ColumnSpec("OCCP", "Occupation recode"),
)

SPEC_COLUMNS = tuple(s.column for s in SPEC)
SPEC_FIELDS = tuple(s.name for s in SPEC)

# Columns that identify one person row: survey year, household serial number, person number.
PERSON_KEY = ("YEAR", "SERIALNO", "SPORDER")
BRONZE_KEY = ("year", "serialno", "sporder")

# Household columns that person rows do not carry.
HOUSEHOLD_ONLY = (
    "ADJHSG", "WGTP", "NP", "TYPEHUGQ", "BDSP", "BLD", "TEN", "VEH", "VALP", "GRNTP", "HINCP", "FINCP", "HUPAC",
)

# Raw row bookkeeping columns that are not survey answers.
FILE_COLUMNS = ("source_file", "loaded_at")


def spec_comment(name: str) -> Optional[str]:
    for s in SPEC:
        if s.name == name.lower():
            return s.comment
    return None


def spec_select(spec=SPEC, cast=None) -> list[Column]:
    """Typed projection of the spec columns under their lower-case names."""
    from surveylake.functions.codes import code_int

    cols = []
    for s in spec:
        raw = F.col(s.column)
        if s.transform is not None:
            raw = s.transform(raw)
        value = code_int(raw) if (cast or s.spark_type) == "int" else F.trim(raw).try_cast(s.spark_type)
        cols.append(value.alias(s.name, metadata={"comment": s.comment}))
    return cols
