"""A versioned table over plain Parquet: a small version log plus data folders.

Each version names the data folder holding its rows and the column mapping
to read them with.  Renames, moves and added columns are metadata only (old
rows are read under the new schema); updates and deletes write a new data
folder; a rollback is a new version that points back at an earlier data
folder, so earlier versions stay readable and no data is copied.  The log is
one small JSON record per version, written and read with Spark, so it lives
on the same shared storage as the data.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "version int, operation string, data string, columns string, parent int"


@dataclass(frozen=True)
class ColumnMap:
    """One output column: read from ``source`` (None: always NULL), cast to ``type``, with a comment."""

    name: str
    source: Optional[str]
    type: str
    comment: Optional[str] = None


def identity_columns(schema: StructType) -> list[ColumnMap]:
    return [ColumnMap(f.name, f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in schema.fields]


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -------------------------------------------------------------- log
    def log(self) -> list[dict]:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log").collect()
        except Exception as e:  # no log yet
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return []
            raise
        return sorted((r.asDict() for r in rows), key=lambda r: r["version"])

    def current_version(self) -> int:
        log = self.log()
        return log[-1]["version"] if log else 0

    def _entry(self, version: int) -> dict:
        for r in self.log():
            if r["version"] == version:
                return r
        raise KeyError(f"no version {version}")

    def _commit(self, operation: str, data: str, columns: list[ColumnMap], parent: int) -> int:
        version = parent + 1
        record = (version, operation, data, json.dumps([c.__dict__ for c in columns]), parent)
        self.spark.createDataFrame([record], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")
        return version

    def columns(self, version: Optional[int] = None) -> list[ColumnMap]:
        entry = self._entry(version or self.current_version())
        return [ColumnMap(**c) for c in json.loads(entry["columns"])]

    # -------------------------------------------------------------- reads
    def read(self, version: Optional[int] = None) -> DataFrame:
        """The table as of a version (default: current), under that version's columns."""
        entry = self._entry(version or self.current_version())
        data = self.spark.read.parquet(entry["data"])
        cols = []
        for c in (ColumnMap(**d) for d in json.loads(entry["columns"])):
            value = F.col(f"`{c.source}`") if c.source is not None else F.lit(None)
            meta = {"comment": c.comment} if c.comment else {}
            cols.append(value.cast(c.type).alias(c.name, metadata=meta))
        return data.select(*cols)

    # -------------------------------------------------------------- writes
    def _write_data(self, df: DataFrame, version: int) -> str:
        path = f"{self.root}/data/v{version:06d}"
        df.write.mode("overwrite").parquet(path)
        return path

    def create(self, df: DataFrame) -> int:
        """First version: write the rows."""
        parent = self.current_version()
        data = self._write_data(df, parent + 1)
        return self._commit("create", data, identity_columns(df.schema), parent)

    def evolve(self, columns: list[ColumnMap]) -> int:
        """New column mapping over the current rows (rename, retype, move, add); no data is rewritten.

        ``source`` names refer to the current version's output columns.
        """
        parent = self.current_version()
        old = {c.name: c for c in self.columns(parent)}
        mapped = []
        for c in columns:
            src = old[c.source].source if c.source is not None else None
            mapped.append(ColumnMap(c.name, src, c.type, c.comment))
        return self._commit("evolve", self._entry(parent)["data"], mapped, parent)

    def overwrite(self, df: DataFrame, operation: str) -> int:
        """New version holding ``df`` (computed from the current version) under the current columns."""
        parent = self.current_version()
        current = self.columns(parent)
        out = df.select(*[F.col(f"`{c.name}`") for c in current])
        data = self._write_data(out, parent + 1)
        return self._commit(operation, data, [ColumnMap(c.name, c.name, c.type, c.comment) for c in current], parent)

    def update(self, assignments: dict, where=None) -> int:
        """Set columns from expressions over the old row, where the predicate holds (default: all rows)."""
        cur = self.read()
        types = {c.name: c.type for c in self.columns()}
        cols = []
        for name in cur.columns:
            if name in assignments:
                value = assignments[name].cast(types[name])
                if where is not None:
                    value = F.when(F.coalesce(where, F.lit(False)), value).otherwise(F.col(f"`{name}`"))
                cols.append(value.alias(name))
            else:
                cols.append(F.col(f"`{name}`"))
        return self.overwrite(cur.select(*cols), "update")

    def delete(self, predicate) -> int:
        """Remove rows where the predicate is true; rows where it is NULL stay."""
        return self.overwrite(self.read().where(~F.coalesce(predicate, F.lit(False))), "delete")

    def rollback(self, version: int) -> int:
        """New version with an earlier version's rows, read under the current columns."""
        parent = self.current_version()
        target = self._entry(version)
        by_name = {c["name"]: c for c in json.loads(target["columns"])}
        cols = []
        for c in self.columns(parent):
            src = by_name.get(c.name, {}).get("source") if c.name in by_name else None
            cols.append(ColumnMap(c.name, src, c.type, c.comment))
        return self._commit("rollback", target["data"], cols, parent)
