"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.session import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the session's shared folder and read it back.

    What follows no longer depends on executors that computed it.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A digest that differs wherever ``columns`` do; null counts as a value of its own."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\0", *parts)))
