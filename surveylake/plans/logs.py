"""Log jobs: batch reports, time-partitioned layout, and the streaming counts and dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import logs as Lg
from surveylake.session import new_run_dir, read_table, table_path, use_utc
from surveylake.streaming import logs as Ls
from surveylake.streaming import taxi as Ts


def _logs(spark, sf_dir) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "app_logs")


def log_level_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Lg.level_hourly(_logs(spark, sf_dir))


def late_log_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Lg.late_report(_logs(spark, sf_dir))


def error_rate_by_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Lg.error_rate(_logs(spark, sf_dir))


def top_error_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Lg.top_frames(_logs(spark, sf_dir), 20)


def partition_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the logs partitioned by event hour and level as written; report rows per partition."""
    logs = _logs(spark, sf_dir)
    path = new_run_dir(spark, "partition_by_time") + "/logs"
    out = logs.withColumn("hour", F.date_trunc("hour", "event_time"))
    out.hint("rebalance", "hour", "level").write.mode("overwrite").partitionBy("hour", "level").parquet(path)
    schema = out.schema
    written = spark.read.schema(schema).parquet(path)
    return written.groupBy("hour", "level").agg(F.count(F.lit(1)).alias("rows"))


def stream_source(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One input table, a file or a folder of part files, read as a stream with the table's own schema."""
    path = table_path(sf_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(sf_dir)


def log_stream_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_run_dir(spark, "log_stream_counts")
    Ls.hourly_counts(stream_source(spark, sf_dir, "app_logs"), root + "/counts", root + "/late", root + "/_checkpoints")
    return Ls.read_counts(spark, root + "/counts")


def log_dedupe_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_run_dir(spark, "log_dedupe_stream")
    src = stream_source(spark, sf_dir, "app_logs")
    Ls.dedupe(src, root + "/store", root + "/_checkpoint")
    return spark.read.parquet(root + "/store").groupBy("service", "level").agg(F.count(F.lit(1)).alias("n"))


def taxi_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    root = new_run_dir(spark, "taxi_stream_ingest")
    Ts.ingest(stream_source(spark, sf_dir, "taxi_trips"), root + "/trips", root + "/_checkpoint")
    return spark.read.parquet(root + "/trips").groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LEVEL = "upper(trim(level))"
_DELAY = "((epoch_us(received_at) - epoch_us(event_time)) / 1e6)"

LOG_LEVEL_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, {_LEVEL} AS level, count(*)::BIGINT AS n FROM app_logs GROUP BY 1, 2
"""

LATE_LOG_REPORT_SQL = f"""
SELECT service, CAST(event_time AS DATE) AS day, count(*)::BIGINT AS records,
       count_if({_DELAY} > 3600)::BIGINT AS late, max({_DELAY}) AS max_delay_s
FROM app_logs GROUP BY 1, 2
"""

ERROR_RATE_BY_SERVICE_SQL = f"""
SELECT service, CAST(event_time AS DATE) AS day, count(*)::BIGINT AS records,
       count_if({_LEVEL} IN ('ERROR', 'FATAL'))::BIGINT AS errors,
       count_if({_LEVEL} IN ('ERROR', 'FATAL')) / count(*) AS error_rate
FROM app_logs GROUP BY 1, 2
"""

TOP_ERROR_FRAMES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, frame) AS INTEGER) AS rank, frame, n
  FROM (SELECT frame, count(*)::BIGINT AS n
        FROM (SELECT unnest(call_stack) AS frame FROM app_logs WHERE {_LEVEL} IN ('ERROR', 'FATAL')) f
        GROUP BY frame) c) r
WHERE rank <= 20
"""

PARTITION_BY_TIME_SQL = """
SELECT date_trunc('hour', event_time) AS hour, level, count(*)::BIGINT AS rows FROM app_logs GROUP BY 1, 2
"""

LOG_STREAM_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, service, {_LEVEL} AS level, count(*)::BIGINT AS n
FROM app_logs WHERE NOT ({_DELAY} > 3600) GROUP BY 1, 2, 3
"""

LOG_DEDUPE_STREAM_SQL = """
SELECT service, level, count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM app_logs) d GROUP BY 1, 2
"""


BURST_FACTOR = 3.0  # an hour is a burst when its error share exceeds this multiple of the day's


def log_error_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours where a service's error share exceeds three times its share for that whole day.

    Hourly and daily counts are two aggregations of the same scan; the join
    meets them on (service, day), both already reduced to one row per group.
    """
    logs = _logs(spark, sf_dir)
    err = Lg.norm_level().isin(*Lg.ERROR_LEVELS)
    hourly = logs.groupBy("service", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(err).alias("errors")
    ).withColumn("day", F.to_date("hour"))
    daily = logs.groupBy("service", F.to_date("event_time").alias("day")).agg(
        (F.count_if(err) / F.count(F.lit(1))).alias("day_error_rate")
    )
    return (
        hourly.join(daily, ["service", "day"])
        .withColumn("error_rate", F.col("errors") / F.col("records"))
        .where(F.col("error_rate") > F.lit(BURST_FACTOR) * F.col("day_error_rate"))
        .select("service", "hour", "records", "errors", "error_rate", "day_error_rate")
    )


LOG_ERROR_BURSTS_SQL = f"""
WITH h AS (SELECT service, date_trunc('hour', event_time) AS hour, count(*)::BIGINT AS records,
                  count_if({_LEVEL} IN ('ERROR', 'FATAL'))::BIGINT AS errors
           FROM app_logs GROUP BY 1, 2),
d AS (SELECT service, CAST(event_time AS DATE) AS day,
             count_if({_LEVEL} IN ('ERROR', 'FATAL')) / count(*) AS day_error_rate
      FROM app_logs GROUP BY 1, 2)
SELECT h.service, h.hour, h.records, h.errors, h.errors / h.records AS error_rate, d.day_error_rate
FROM h JOIN d ON h.service = d.service AND CAST(h.hour AS DATE) = d.day
WHERE h.errors / h.records > {BURST_FACTOR} * d.day_error_rate
"""
