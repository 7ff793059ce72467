"""Physical layout jobs over Parquet tables: time partitioning, layout change, compaction, file statistics.

Time-partitioned tables carry a derived bucket column (``day`` or ``hour``)
as their Hive-style partition.  Plain Parquet cannot turn a timestamp range
into a partition predicate, so the range reader adds the bucket predicate
itself and the scan shows it as a partition filter.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType


def with_schema(schema: StructType, extra: list[StructField]) -> StructType:
    return StructType(list(schema.fields) + extra)


def write_partitioned(df: DataFrame, path: str, by, mode: str = "overwrite", dynamic: bool = False, max_records=None):
    writer = df.hint("rebalance", *by).write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.partitionBy(*by).parquet(path)


def read_day_table(spark: SparkSession, path: str, data_schema: StructType) -> DataFrame:
    """A day-partitioned table with its ``day`` partition typed as a date."""
    return spark.read.schema(with_schema(data_schema, [StructField("day", DateType())])).parquet(path)


def read_hour_table(spark: SparkSession, path: str, data_schema: StructType) -> DataFrame:
    return spark.read.schema(with_schema(data_schema, [StructField("hour", TimestampType())])).parquet(path)


def time_range(df: DataFrame, ts: str, start: str, end: str, bucket: str = "day") -> DataFrame:
    """Rows with ``start <= ts < end``, plus the matching predicate on the bucket partition column."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    last = hi - F.expr("INTERVAL '0.000001' SECOND")
    if bucket == "day":
        part = (F.col("day") >= F.to_date(lo)) & (F.col("day") <= F.to_date(last))
    else:
        part = (F.col("hour") >= F.date_trunc("hour", lo)) & (F.col("hour") <= F.date_trunc("hour", last))
    return df.where(part & (F.col(ts) >= lo) & (F.col(ts) < hi))


def to_hourly(day_table: DataFrame, ts: str, hour_root: str, days: Optional[list] = None) -> None:
    """Rewrite whole days of a day-partitioned table into an hour-partitioned layout.

    Days are rewritten with dynamic partition overwrite, so converting in
    batches, or again after a stop, never duplicates rows.
    """
    src = day_table if days is None else day_table.where(F.col("day").isin(days))
    out = src.drop("day").withColumn("hour", F.date_trunc("hour", F.col(ts)))
    write_partitioned(out, hour_root, ["hour"], dynamic=True)


def read_both_layouts(spark: SparkSession, day_root: str, hour_root: str, data_schema: StructType) -> DataFrame:
    """A table whose days live in either layout, read as one: days present in the hourly
    layout are taken from it, the rest from the daily layout (pruned by partition)."""
    hourly = read_hour_table(spark, hour_root, data_schema)
    converted = [r[0] for r in hourly.select(F.to_date("hour")).distinct().collect()]  # partition listing
    daily = read_day_table(spark, day_root, data_schema)
    if converted:
        daily = daily.where(~F.col("day").isin(converted))
    cols = data_schema.fieldNames()
    return daily.select(*cols).unionByName(hourly.select(*cols))


def file_sizes(df: DataFrame, partition_cols=()) -> DataFrame:
    """One row per data file: path, size, partition values and row count (reads no data columns)."""
    return df.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        *[F.col(c) for c in partition_cols],
    ).agg(F.count(F.lit(1)).alias("rows"))


def fitting_groups(sizes: dict[str, int], target_bytes: int) -> list[list[str]]:
    """Files that fit together into ``target_bytes``: each goes, largest first, to the first group with room.

    Files that stay alone are left out.  No two groups or lone files would fit together.
    """
    groups: list[tuple[int, list[str]]] = []
    for path, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        at = next((i for i, (held, _) in enumerate(groups) if held + size <= target_bytes), None)
        if at is None:
            groups.append((size, [path]))
        else:
            groups[at] = (groups[at][0] + size, [*groups[at][1], path])
    return [paths for _, paths in groups if len(paths) > 1]


def data_files(spark: SparkSession, root: str, schema: StructType) -> list[str]:
    """Paths of the data files that hold rows, as the file metadata of a read spells them."""
    found = spark.read.schema(schema).parquet(root).select(F.col("_metadata.file_path").alias("path")).distinct()
    return [row["path"] for row in found.collect()]


def read_files(spark: SparkSession, root: str, files: list[str], schema: StructType) -> DataFrame:
    """The given data files of the partitioned table at ``root``, with its partition columns."""
    return spark.read.schema(schema).option("basePath", root).parquet(*files) if files else spark.createDataFrame([], schema)


def combine_small(spark: SparkSession, root: str, files: list[str], schema: StructType, by: str, target_bytes: int) -> tuple[list[str], list[str]]:
    """Combine the files of a partitioned table that fit together into ``target_bytes``; others stay as they are.

    ``files`` are the table's present data files and ``by`` its partition column.  New files are
    written beside the old ones.  Returns the files that now make up the table and those that
    are no longer part of it; these are left to the caller, since readers may still use them.
    Only the files' names and sizes pass through the driver, as they do for every read.
    """
    live, replaced = list(files), []
    while True:
        sizes: dict = {}
        for row in file_sizes(read_files(spark, root, live, schema), [by]).collect():
            sizes.setdefault(row[by], {})[row["file_path"]] = row["file_size"]
        groups = [group for of_one in sizes.values() for group in fitting_groups(of_one, target_bytes)]
        if not groups:
            return live, replaced
        small = [path for group in groups for path in group]
        place = spark.createDataFrame([(path, n) for n, group in enumerate(groups) for path in group], "_path string, _group int")
        rows = read_files(spark, root, small, schema).select("*", F.col("_metadata.file_path").alias("_path")).join(F.broadcast(place), "_path")
        known = set(data_files(spark, root, schema))
        rows.repartitionById(len(groups), F.col("_group")).drop("_path", "_group").write.mode("append").partitionBy(by).parquet(root)
        written = [path for path in data_files(spark, root, schema) if path not in known]
        live = [path for path in live if path not in set(small)] + written
        replaced += small
        # Combined files can come out smaller than their parts, so what fits together is looked up again.


def file_column_stats(df: DataFrame, data_cols) -> DataFrame:
    """Per (file, column): rows, NULL count, minimum and maximum as strings, and the file size."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(data_cols):
        col = F.col(f"`{c}`")
        aggs += [
            F.count_if(col.isNull()).alias(f"z{i}"),
            F.min(col).cast("string").alias(f"lo{i}"),
            F.max(col).cast("string").alias(f"hi{i}"),
        ]
    per_file = df.groupBy(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").alias("nulls"), F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
            for i, c in enumerate(data_cols)
        ]
    )
    return per_file.select("file_path", "file_size", "rows", F.inline(entries)).select(
        "file_path", "column_name", "file_size", "rows", "nulls", "min_value", "max_value"
    )


def partition_summary(df: DataFrame, partition_col: str) -> DataFrame:
    """One row per partition value: rows, data files and their bytes."""
    return (
        file_sizes(df, [partition_col])
        .groupBy(partition_col)
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    )
