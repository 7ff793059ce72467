"""Application-log analytics: level normalisation, hourly and daily counts, lateness, stack frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ERROR_LEVELS = ("ERROR", "FATAL")


def norm_level(c: str = "level") -> Column:
    """Level with surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(F.col(c)))


def delay_seconds(event: str = "event_time", received: str = "received_at") -> Column:
    """Seconds between when a record happened and when it reached the store."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(event))) / F.lit(1e6)


def is_late(limit_seconds: float = 3600.0) -> Column:
    return delay_seconds() > F.lit(limit_seconds)


def level_hourly(logs: DataFrame) -> DataFrame:
    return logs.groupBy(F.date_trunc("hour", "event_time").alias("hour"), norm_level().alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )


def late_report(logs: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    d = delay_seconds()
    return logs.groupBy("service", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(d > F.lit(limit_seconds)).alias("late"),
        F.max(d).alias("max_delay_s"),
    )


def error_rate(logs: DataFrame) -> DataFrame:
    return (
        logs.groupBy("service", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(norm_level().isin(*ERROR_LEVELS)).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("records"))
    )


def top_frames(logs: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent stack frames of error records (ties by frame text), with rank.

    Frames are exploded and counted with partial aggregation; only the
    per-frame counts reach the final top-k.
    """
    frames = (
        logs.where(norm_level().isin(*ERROR_LEVELS))
        .select(F.explode("call_stack").alias("frame"))
        .groupBy("frame")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.desc("n"), F.asc("frame")]
    top = frames.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "frame", "n")
