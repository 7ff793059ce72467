"""Write, audit, publish: change a table under a session's label before anyone reads the change.

A table's versions are the partitions of one Parquet dataset.  A small log says which session
staged each version, from which one it started, and which version was published last.
Ordinary reads see only that one.  Rows need no key and may repeat.  One writer at a time is
assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

LOG = "step int, version int, session string, parent int, published boolean"


class SessionTable:
    """The table under ``root``; ``rows`` become its first published version."""

    def __init__(self, spark: SparkSession, root: str, rows: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = StructType([*rows.schema.fields, StructField("_version", IntegerType())])
        self._write(rows, 1)
        self._record([], version=1, session=None, parent=None, published=True)

    def _write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/data/_version={version}")

    def _record(self, log: list, **entry) -> None:
        row = (len(log) + 1, entry["version"], entry["session"], entry["parent"], entry["published"])
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def log(self) -> list:
        """Every staging and publication in order; one row each."""
        return self.spark.read.schema(LOG).parquet(f"{self.root}/log").orderBy("step").collect()

    def published(self) -> int:
        return [entry["version"] for entry in self.log() if entry["published"]][-1]

    def read(self, version: int | None = None) -> DataFrame:
        """The published rows, or those of the given version."""
        version = self.published() if version is None else version
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(f"{self.root}/data/_version={version}")
        return rows.drop("_version")

    def stage(self, session: str, rows: DataFrame) -> int:
        """Write ``rows``, made from the published version, as a version that only ``session`` names."""
        log = self.log()
        version = max(entry["version"] for entry in log) + 1
        self._write(rows.select(*[f"`{field.name}`" for field in self.schema.fields[:-1]]), version)
        self._record(log, version=version, session=session, parent=self.published(), published=False)
        return version

    def staged(self, session: str) -> int:
        """The version that ``session`` staged last."""
        versions = [entry["version"] for entry in self.log() if entry["session"] == session and not entry["published"]]
        if not versions:
            raise LookupError(f"nothing is staged under {session!r}")
        return versions[-1]

    def publish(self, version: int) -> None:
        """Make a staged version the one that ordinary reads see, unless another was published since it began."""
        log = self.log()
        entry = next((e for e in log if e["version"] == version), None)
        if entry is None:
            raise LookupError(f"no version {version}")
        if entry["parent"] != self.published():
            raise ValueError(f"version {version} started from {entry['parent']}, but {self.published()} is published now")
        self._record(log, version=version, session=entry["session"], parent=entry["parent"], published=True)


def delete_audit_publish(table: SessionTable, session: str, rows_to_delete, passes) -> tuple[int, int, bool]:
    """Delete rows in a session of their own and publish the result if ``passes(rows)`` says so.

    Rows for which the condition is NULL stay.  Returns the version the session started from,
    the one it staged, and whether that one was published.
    """
    before = table.published()
    table.stage(session, table.read().where(~F.coalesce(rows_to_delete, F.lit(False))))
    staged = table.staged(session)
    passed = passes(table.read(staged))
    if passed:
        table.publish(staged)
    return before, staged, passed
