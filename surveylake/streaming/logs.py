"""Streaming log jobs.

``hourly_counts`` stores each micro-batch's own (hour, service, level) counts
under its batch id and adds them up when reading, so records may come in any
order and a replayed batch replaces what it wrote before.  Late records go to
a side output through a file sink.

``dedupe`` keeps the records of a batch that no earlier batch stored for the
same event days.  It needs no watermark, so no record is dropped for coming
late, and a replayed batch replaces its own rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators.logs import is_late, norm_level


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _save_batch(batch: DataFrame, batch_id: int, store: str, partitions: tuple = ("batch_id",)) -> None:
    """Write a micro-batch under its id, in place of what an interrupted run of it left."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(store)
    )


def hourly_counts(stream: DataFrame, store: str, late_out: str, checkpoints: str, limit_seconds: float = 3600.0) -> None:
    """Run the counts and the late-record side output until the available input is processed."""
    rows = stream.withColumn("level", norm_level())
    late = rows.where(is_late(limit_seconds))
    on_time = rows.where(~is_late(limit_seconds))

    def save(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("event_time", "1 hour").alias("w"), "service", "level").agg(F.count(F.lit(1)).alias("n"))
        _save_batch(counts.select(F.col("w.start").alias("window_start"), "service", "level", "n"), batch_id, store)

    q_counts = (
        on_time.writeStream.foreachBatch(save)
        .option("checkpointLocation", f"{checkpoints}/counts")
        .trigger(availableNow=True)
        .start()
    )
    q_late = (
        late.writeStream.format("parquet")
        .option("path", late_out)
        .option("checkpointLocation", f"{checkpoints}/late")
        .trigger(availableNow=True)
        .start()
    )
    _run(q_counts)
    _run(q_late)


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    """Counts per key over all batches."""
    schema = "window_start timestamp, service string, level string, n bigint, batch_id bigint"
    stored = spark.read.schema(schema).parquet(store)
    return stored.groupBy("window_start", "service", "level").agg(F.sum("n").alias("n"))


def dedupe(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Store each distinct record once under ``out``, whatever the order in which records come."""
    columns, schema = stream.columns, stream.schema.add("event_day", "date").add("batch_id", "long")

    def save(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().withColumn("event_day", F.to_date("event_time")).withColumn("digest", F.xxhash64(*columns))
        if batch_id:
            stored = batch.sparkSession.read.schema(schema).parquet(out).where(F.col("batch_id") < batch_id)
            stored = stored.withColumn("digest", F.xxhash64(*columns)).alias("stored")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in ("event_day", *columns)]
            new = new.alias("new").join(stored, reduce(and_, same, F.col("new.digest") == F.col("stored.digest")), "left_anti")
        _save_batch(new.drop("digest"), batch_id, out, ("event_day", "batch_id"))

    _run(stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
