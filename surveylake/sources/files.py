"""Writing and reading back Parquet tables.

Partitioned writes go through a ``rebalance`` on the partition columns, so
each partition value is written by few tasks (Adaptive Query Execution splits
a hot value into several) instead of every task writing a small file into
every partition.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_system(path: str):
    """The pyarrow file system of a path, and the path inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.replace("file:", ""))


def opens_in_python(path: str) -> bool:
    """Whether Python tasks can open this kind of storage themselves."""
    from pyarrow import ArrowException

    try:
        file_system(path)
    except (ArrowException, OSError):
        return False
    return True


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Iterable[str] = (),
    mode: str = "overwrite",
    rebalance: bool = True,
    max_records_per_file: Optional[int] = None,
) -> StructType:
    """Write ``df`` as Parquet at ``path``; returns the schema to read it back with.

    With ``rebalance=False`` (for data that was just shuffled, e.g. by a
    de-duplication) rows are only sorted by the partition columns inside each
    task, so every task writes one file per partition value it holds and no
    second shuffle is added.
    """
    parts = list(partition_by)
    if parts and rebalance:
        out = df.hint("rebalance", *parts)
    elif parts:
        out = df.sortWithinPartitions(*parts)
    else:
        out = df
    writer = out.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return df.schema


def read_parquet(spark: SparkSession, path: str, schema: Optional[StructType] = None, columns=None) -> DataFrame:
    """Read a Parquet table; with a schema, partition values keep their written types ('06' stays a string)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    elif schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def replace_table(df: DataFrame, table: str, path: str, partition_by: Iterable[str] = (), rebalance: bool = True,
                  file_format: str = "parquet", **options) -> DataFrame:
    """Write ``df`` into the new folder ``path`` and make it the whole content of the catalog table ``table``.

    A second run under the same name replaces every row and partition of the first.  Files of earlier runs stay
    where they are, so frames that read them keep working.  If a run stops part way, run it again.
    """
    parts = list(partition_by)
    if parts:
        df = df.hint("rebalance", *parts) if rebalance else df.sortWithinPartitions(*parts)
    writer = df.write.format(file_format).options(**options).mode("overwrite").option("path", path)
    (writer.partitionBy(*parts) if parts else writer).saveAsTable(table)
    # Read by path, since the name stands for other rows after the next run.
    return df.sparkSession.read.schema(df.schema).options(**options).format(file_format).load(path).select(*df.columns)


def write_bucketed(df: DataFrame, table: str, path: str, key, buckets: int) -> DataFrame:
    """Write ``df`` as an external Parquet table bucketed and sorted by ``key``; return the table.

    Tables bucketed the same way on the same key join and group by that key
    without a shuffle.  Rows are grouped by bucket first, so each bucket is one file.
    """
    key = list(key)
    (
        df.repartition(buckets, *key)
        .write.mode("overwrite")
        .bucketBy(buckets, *key)
        .sortBy(*key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
