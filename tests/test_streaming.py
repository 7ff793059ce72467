"""Streaming jobs restarted from their checkpoints neither lose nor duplicate rows."""

from pyspark.sql import functions as F

from surveylake.operators import logs as Lg
from surveylake.plans.logs import log_dedupe_stream
from surveylake.session import read_table
from surveylake.streaming import logs as Ls
from surveylake.streaming import taxi as Ts


def _write_parts(df, folder, parts, start=0):
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        part.write.mode("overwrite").parquet(f"{folder}/part{start + i}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(folder)


def counts(df, *cols):
    return sorted(map(tuple, df.groupBy(*cols).count().collect()))


def test_trip_stream_exactly_once_across_restarts(spark, sf001, tmp_path):
    trips = read_table(spark, sf001, "taxi_trips")
    src, table, cp = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "cp")
    first, second = trips.randomSplit([0.5, 0.5], seed=3)
    _write_parts(first, src, 2)
    Ts.ingest(_stream(spark, src, trips.schema), table, cp)
    _write_parts(second, src, 2, start=2)
    Ts.ingest(_stream(spark, src, trips.schema), table, cp)
    Ts.ingest(_stream(spark, src, trips.schema), table, cp)  # nothing new
    out = spark.read.parquet(table).drop("day")
    assert out.count() == trips.count()
    assert counts(out, "VendorID", "PULocationID") == counts(trips, "VendorID", "PULocationID")


def test_log_dedupe_across_restarts(spark, sf001, tmp_path):
    logs = read_table(spark, sf001, "app_logs")
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "cp")
    _write_parts(logs, src, 2)
    Ls.dedupe(_stream(spark, src, logs.schema), out, cp)
    _write_parts(logs, src, 2, start=2)  # every record arrives a second time
    Ls.dedupe(_stream(spark, src, logs.schema), out, cp)
    stored = spark.read.parquet(out)
    assert stored.count() == logs.distinct().count()


def test_log_counts_across_restarts(spark, sf001, tmp_path):
    logs = read_table(spark, sf001, "app_logs")
    src, store, late, cp = (str(tmp_path / p) for p in ("in", "store", "late", "cp"))
    ordered = logs.orderBy("received_at")
    first = ordered.where(F.col("received_at") < "2024-01-08")
    second = ordered.where(F.col("received_at") >= "2024-01-08")
    first.write.parquet(f"{src}/a")
    Ls.hourly_counts(_stream(spark, src, logs.schema), store, late, cp)
    second.write.parquet(f"{src}/b")
    Ls.hourly_counts(_stream(spark, src, logs.schema), store, late, cp)
    got = sorted(map(tuple, Ls.read_counts(spark, store).collect()))
    on_time = logs.where(~Lg.is_late()).withColumn("level", Lg.norm_level())
    want = sorted(map(tuple, on_time.groupBy(F.date_trunc("hour", "event_time").alias("w"), "service", "level")
                      .agg(F.count(F.lit(1))).collect()))
    assert got == want
    assert spark.read.parquet(late).count() == logs.where(Lg.is_late()).count()


def test_logs_in_mixed_order_lose_nothing(spark, sf001, tmp_path):
    logs = read_table(spark, sf001, "app_logs")
    src, out, store, late, cp = (str(tmp_path / p) for p in ("in", "distinct", "store", "late", "cp"))
    _write_parts(logs.coalesce(1), src, 5)
    for _ in range(2):
        Ls.dedupe(_stream(spark, src, logs.schema), out, cp + "/distinct")
        Ls.hourly_counts(_stream(spark, src, logs.schema), store, late, cp)
    assert spark.read.parquet(out).count() == logs.distinct().count()
    assert Ls.read_counts(spark, store).agg(F.sum("n")).first()[0] == logs.where(~Lg.is_late()).count()


def test_stream_source_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    logs = read_table(spark, sf001, "app_logs")
    logs.repartition(3).write.parquet(str(tmp_path / "app_logs.parquet"))
    assert sorted(map(tuple, log_dedupe_stream(spark, str(tmp_path)).collect())) == counts(logs.distinct(), "service", "level")
