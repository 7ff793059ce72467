"""Streaming trip ingestion into the day-partitioned trip table, exactly once across restarts.

The file sink records every committed micro-batch in its metadata log and
the checkpoint records which input files were consumed, so a restart neither
re-appends nor skips input; repeated input rows stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest(stream: DataFrame, table: str, checkpoint: str, ts: str = "tpep_pickup_datetime") -> None:
    q = (
        stream.withColumn("day", F.to_date(ts))
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
