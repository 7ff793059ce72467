"""Reading survey cells.

Raw survey cells are strings exactly as the CSV delivered them: codes may
carry leading zeros and blanks may be NULL or a single space.  A code's value
is the cell with surrounding spaces removed, read as an integer; a blank or
unreadable cell is NULL.  All of this stays inside Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_int(c) -> Column:
    """Integer value of a coded cell, NULL when blank or not an integer."""
    return F.trim(_col(c)).try_cast("int")


def code_bigint(c) -> Column:
    """As ``code_int``, for amounts that may pass 32 bits."""
    return F.trim(_col(c)).try_cast("bigint")


def code_double(c) -> Column:
    """Numeric value of a cell read as a double, NULL when blank or unreadable."""
    return F.trim(_col(c)).try_cast("double")


def survey_year(source_file="source_file") -> Column:
    """Survey year of a raw row: the first four characters of its file path."""
    return F.substring(_col(source_file), 1, 4).try_cast("int")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp (the session time zone must be UTC)."""
    return F.to_date(_col(ts))


def utc_hour(ts) -> Column:
    """A timestamp truncated to its hour."""
    return F.date_trunc("hour", _col(ts))
