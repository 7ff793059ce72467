"""Trip-table jobs: validated load, time-range reads, layout change, compaction, statistics,
schema evolution with versions, and outlier trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from surveylake.operators import layout as L
from surveylake.operators import stats as S
from surveylake.operators.versions import ColumnMap, VersionedTable
from surveylake.session import new_run_dir, read_table, use_utc, work_table
from surveylake.sources.files import replace_table

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
QUARTER_START, QUARTER_END = "2023-01-01 00:00:00", "2023-04-01 00:00:00"  # the quarter the trip files hold
WEEK_START, WEEK_END = "2023-02-01 00:00:00", "2023-02-08 00:00:00"
HOURLY_FROM = "2023-02-15"  # days from this date on are rewritten in the hourly layout
APPENDED_FROM = "2023-03-01"  # days from this date on arrive as small files
TARGET_FILE_BYTES = 50 * 1024 * 1024
SMALL_FILE_WRITERS = 8  # writers that each leave one small file per day in the uncompacted table


def _trips(spark, sf_dir) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "taxi_trips")


# ---------------------------------------------------------------- validated load


def classify_trips(trips: DataFrame, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Adds ``_target`` ('table' or 'quarantine'), ``reason`` and the pickup ``day``."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    out_of_range = (pickup < F.lit(start).cast("timestamp")) | (pickup >= F.lit(end).cast("timestamp"))
    negative = dropoff < pickup
    reason = F.when(out_of_range, F.lit("out_of_range")).when(negative, F.lit("negative_duration"))
    return trips.select(
        *trips.columns,
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("table")).otherwise(F.lit("quarantine")).alias("_target"),
        F.to_date(pickup).alias("day"),
    )


def load_validated(spark: SparkSession, trips: DataFrame, root: str, small_files: bool = False) -> tuple[str, str]:
    """Write good trips partitioned by pickup day and bad trips to a quarantine, in one pass.

    Returns the paths of the trip table and of the quarantine.  With
    ``small_files`` each of several writers leaves its own file per day, the
    way many small appends would.
    """
    classified = classify_trips(trips)
    if small_files:
        classified.repartition(SMALL_FILE_WRITERS).write.mode("overwrite").partitionBy("_target", "day").parquet(root)
    else:
        L.write_partitioned(classified, root, ["_target", "day"])
    return f"{root}/_target=table", f"{root}/_target=quarantine"


def read_trip_table(spark: SparkSession, path: str, trips_schema: StructType) -> DataFrame:
    return L.read_day_table(spark, path, trips_schema)


def taxi_load_validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    trips = _trips(spark, sf_dir)
    root = new_run_dir(spark, "taxi_load_validated") + "/trips"
    load_validated(spark, trips, root)
    schema = StructType(list(trips.schema.fields) + [StructField("reason", StringType()), StructField("_target", StringType()), StructField("day", DateType())])
    written = spark.read.schema(schema).parquet(root)
    return written.groupBy(F.col("_target").alias("target"), "day").agg(F.count(F.lit(1)).alias("rows"))


def _trip_table(spark, sf_dir, job: str, small_files: bool = False):
    trips = _trips(spark, sf_dir)
    root = new_run_dir(spark, job)
    table, _ = load_validated(spark, trips, root + "/trips", small_files)
    return trips.schema, table, root


def read_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One week of trips; the scan touches only that week's day partitions."""
    schema, table, _ = _trip_table(spark, sf_dir, "read_time_range")
    week = L.time_range(read_trip_table(spark, table, schema), PICKUP, WEEK_START, WEEK_END, "day")
    return week.select(*schema.fieldNames())


def repartition_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move the later days of the daily table into an hourly layout and read both layouts as one table."""
    schema, table, root = _trip_table(spark, sf_dir, "repartition_table")
    daily = read_trip_table(spark, table, schema)
    later = [r[0] for r in daily.where(F.col("day") >= F.lit(HOURLY_FROM).cast("date")).select("day").distinct().collect()]
    if later:
        L.to_hourly(daily, PICKUP, root + "/hourly", later)
    else:
        L.to_hourly(daily.where(F.lit(False)), PICKUP, root + "/hourly")
    return L.read_both_layouts(spark, table, root + "/hourly", schema)


def _day_schema(schema: StructType) -> StructType:
    return L.with_schema(schema, [StructField("day", DateType())])


def compact_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine a trip table's many small files toward 50 MiB files per day; files that are large enough stay."""
    schema, table, _ = _trip_table(spark, sf_dir, "compact_files", small_files=True)
    files = L.data_files(spark, table, _day_schema(schema))
    live, _ = L.combine_small(spark, table, files, _day_schema(schema), "day", TARGET_FILE_BYTES)
    return L.read_files(spark, table, live, _day_schema(schema)).select(*schema.fieldNames())


def append_in_turn(trips: DataFrame, root: str, batches: int = 2) -> None:
    """Append trips to the day-partitioned table at ``root`` as they would arrive: a part of every day at a time."""
    turn = F.pmod(F.row_number().over(Window.partitionBy("day").orderBy(PICKUP)), F.lit(batches))
    numbered = trips.withColumn("_batch", turn)
    for batch in range(batches):
        L.write_partitioned(numbered.where(F.col("_batch") == batch).drop("_batch"), root, ["day"], mode="append")


def compact_appended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append a month of trips as small files to a table of well-sized ones, and compact twice.

    Returns for each run and day its rows and data files, and how many files the run replaced.
    """
    trips = _trips(spark, sf_dir)
    schema, root = _day_schema(trips.schema), new_run_dir(spark, "compact_appended") + "/trips"
    good = classify_trips(trips).where(F.col("_target") == "table").drop("_target", "reason")
    L.write_partitioned(good.where(F.col("day") < F.lit(APPENDED_FROM).cast("date")), root, ["day"])
    _, small = L.combine_small(spark, root, L.data_files(spark, root, schema), schema, "day", TARGET_FILE_BYTES)
    append_in_turn(good.where(F.col("day") >= F.lit(APPENDED_FROM).cast("date")), root)
    live = [path for path in L.data_files(spark, root, schema) if path not in set(small)]
    runs = []
    for run in (1, 2):
        before = L.file_sizes(L.read_files(spark, root, live, schema), ["day"]).select("day", "file_path").collect()
        live, replaced = L.combine_small(spark, root, live, schema, "day", TARGET_FILE_BYTES)
        gone = set(replaced)
        files = spark.createDataFrame([(row["day"], row["file_path"] in gone) for row in before], "day date, gone boolean")
        files = files.groupBy("day").agg(F.count(F.lit(1)).alias("files_before"), F.count_if("gone").alias("rewritten"))
        days = L.partition_summary(L.read_files(spark, root, live, schema), "day").join(files, "day")
        runs.append(days.select(F.lit(run).alias("run"), "day", "rows", "files_before", F.col("files").alias("files_after"), "rewritten"))
    return runs[0].union(runs[1])


def file_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema, table, _ = _trip_table(spark, sf_dir, "file_stats")
    return L.file_column_stats(read_trip_table(spark, table, schema), schema.fieldNames())


def partition_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema, table, _ = _trip_table(spark, sf_dir, "partition_stats")
    return L.partition_summary(read_trip_table(spark, table, schema), "day").select("day", "rows", "files", "bytes")


RATE_BIN = 1 / 64  # dollars per mile


def fare_per_mile_by_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact median fare per mile of every pickup zone and month, without refunds and trips of no distance."""
    finite = lambda c: ~F.isnan(c) & (F.abs(c) != float("inf"))
    trips = _trips(spark, sf_dir).where(
        finite("total_amount") & finite("trip_distance") & finite("fare_amount") & (F.col("total_amount") >= 0) & (F.col("trip_distance") > 0)
    )
    rates = trips.select(
        F.trunc(PICKUP, "month").alias("month"), "PULocationID", (F.col("fare_amount") / F.col("trip_distance")).alias("rate")
    )
    medians = S.exact_median(rates, ["month", "PULocationID"], "rate", RATE_BIN)
    return medians.select("month", "PULocationID", F.col("rows").alias("trips"), F.col("median").alias("fare_per_mile"))


# ---------------------------------------------------------------- versions


def evolved_columns(table: VersionedTable) -> list[ColumnMap]:
    """fare_amount -> fare; trip_distance -> distance, moved after fare; new float
    fare_per_distance_unit after distance; everything else in its old order."""
    cols = table.columns()
    moved = {"fare_amount", "trip_distance"}
    out = []
    for c in cols:
        if c.name in moved:
            if c.name == "fare_amount":
                out += [
                    ColumnMap("fare", "fare_amount", c.type),
                    ColumnMap("distance", "trip_distance", "double", "Trip distance in miles reported by the taximeter"),
                    ColumnMap("fare_per_distance_unit", None, "float"),
                ]
            continue
        out.append(ColumnMap(c.name, c.name, c.type, c.comment))
    return out


def _versioned_trips(spark, sf_dir, job: str) -> tuple[VersionedTable, int]:
    table = VersionedTable(spark, new_run_dir(spark, job) + "/trips")
    table.create(_trips(spark, sf_dir))
    evolved = table.evolve(evolved_columns(table))
    return table, evolved


def fare_per_distance(table: VersionedTable) -> int:
    ratio = F.try_divide(F.col("fare"), F.nullif(F.col("distance"), F.lit(0.0)))
    return table.update({"fare_per_distance_unit": ratio})


def delete_cheap_and_short(table: VersionedTable) -> int:
    table.delete((F.col("fare_per_distance_unit") > 4.0) | (F.col("distance") > 2.0))
    return table.delete(F.col("fare_per_distance_unit").isNull())


def evolve_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename, move and add trip columns, and write the trips as a table under the new schema with its comments."""
    table, v = _versioned_trips(spark, sf_dir, "evolve_schema")
    return replace_table(table.read(v), work_table(spark, "evolved_trips"), new_run_dir(spark, "evolve_schema") + "/evolved")


def update_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _versioned_trips(spark, sf_dir, "update_rows")
    return table.read(fare_per_distance(table))


def delete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _versioned_trips(spark, sf_dir, "delete_rows")
    fare_per_distance(table)
    return table.read(delete_cheap_and_short(table))


def taxi_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update and delete, then roll back to the evolved version as a new version."""
    table, evolved = _versioned_trips(spark, sf_dir, "taxi_rollback")
    fare_per_distance(table)
    delete_cheap_and_short(table)
    return table.read(table.rollback(evolved))


# ---------------------------------------------------------------- statistics


def trim_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.zscore_trim(_trips(spark, sf_dir), "fare_amount")


def trim_stddev(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.stddev_trim(_trips(spark, sf_dir), "tip_amount").select("tip_amount")


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.histogram(_trips(spark, sf_dir), "tip_amount", 22)


def fare_histogram_trimmed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.histogram(trim_zscore(spark, sf_dir), "fare_amount", 10)


def tip_histogram_trimmed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.histogram(trim_stddev(spark, sf_dir), "tip_amount", 50)


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.column_profile(_trips(spark, sf_dir))


def top_trips_by_fare(spark: SparkSession, sf_dir: str) -> DataFrame:
    trips = _trips(spark, sf_dir).where(F.col("total_amount").isNotNull())
    order = [F.desc("total_amount"), F.asc(PICKUP), F.asc("VendorID"), F.asc("PULocationID"), F.asc("DOLocationID"), F.asc("trip_distance")]
    return S.top_k(trips, order, 100)


def taxi_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        _trips(spark, sf_dir)
        .groupBy(F.to_date(PICKUP).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("distance"),
            F.avg("fare_amount").alias("fare_avg"),
            F.sum("total_amount").alias("revenue"),
            F.count_if(F.col("total_amount") < 0).alias("refunds"),
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)
_TRIP_TYPES = {
    "VendorID": "bigint", "tpep_pickup_datetime": "timestamp", "tpep_dropoff_datetime": "timestamp",
    "store_and_fwd_flag": "string", "PULocationID": "bigint", "DOLocationID": "bigint", "payment_type": "bigint",
}
_ALL = ", ".join(TRIP_COLUMNS)
_GOOD = (f"{PICKUP} >= TIMESTAMPTZ '{QUARTER_START}+00' AND {PICKUP} < TIMESTAMPTZ '{QUARTER_END}+00' "
         f"AND NOT ({DROPOFF} < {PICKUP})")
_EVOLVED = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, RatecodeID, store_and_fwd_flag, "
    "PULocationID, DOLocationID, payment_type, fare_amount AS fare, trip_distance AS distance, "
    "{ratio} AS fare_per_distance_unit, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
    "total_amount, congestion_surcharge, airport_fee"
)
_RATIO = "CAST(fare_amount / NULLIF(trip_distance, 0.0) AS FLOAT)"


def _histogram_sql(values: str, column: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT {column} AS x FROM ({values}) q WHERE {column} IS NOT NULL),
mm AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n FROM v),
e AS (SELECT g.bin::INTEGER AS bin, mn + (g.bin - 1) * ((mx - mn) / {bins}) AS lo, (mx - mn) / {bins} AS w,
             CASE WHEN g.bin < {bins} THEN mn + g.bin * ((mx - mn) / {bins}) ELSE 'inf'::DOUBLE END AS next_lo
      FROM mm, range(1, {bins} + 1) g(bin) WHERE mx > mn)
SELECT bin, lo, lo + w AS hi, count(x)::BIGINT AS n FROM e LEFT JOIN v ON x >= lo AND x < next_lo GROUP BY ALL
UNION ALL
SELECT 1, mn, mn, n::BIGINT FROM mm WHERE mx = mn
"""


TRIM_ZSCORE_SQL = f"""
WITH s AS (SELECT avg(fare_amount) AS m, stddev_pop(fare_amount) AS sd FROM taxi_trips)
SELECT {_ALL} FROM taxi_trips, s
WHERE fare_amount IS NOT NULL AND abs(CASE WHEN sd = 0 THEN 0 ELSE (fare_amount - m) / sd END) < 3 AND fare_amount > 0
"""

TRIM_STDDEV_SQL = """
SELECT tip_amount FROM taxi_trips, (SELECT stddev_pop(tip_amount) AS sd FROM taxi_trips) s
WHERE tip_amount > 0 AND tip_amount < 3 * sd
"""

HISTOGRAM_SQL = _histogram_sql("SELECT * FROM taxi_trips", "tip_amount", 22)
FARE_HISTOGRAM_TRIMMED_SQL = _histogram_sql(TRIM_ZSCORE_SQL, "fare_amount", 10)
TIP_HISTOGRAM_TRIMMED_SQL = _histogram_sql(TRIM_STDDEV_SQL, "tip_amount", 50)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_TRIP_TYPES.get(c, 'double')}' AS data_type, "
    f"count({c})::BIGINT AS non_null, count(DISTINCT {c})::BIGINT AS n_distinct FROM taxi_trips"
    for c in TRIP_COLUMNS
)

TOP_TRIPS_BY_FARE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, {PICKUP}, VendorID, PULocationID, DOLocationID,
                                 trip_distance) AS INTEGER) AS rank, {_ALL}
  FROM taxi_trips WHERE total_amount IS NOT NULL) t
WHERE rank <= 100
"""

TAXI_DAILY_SUMMARY_SQL = f"""
SELECT CAST({PICKUP} AS DATE) AS day, count(*)::BIGINT AS trips, sum(trip_distance) AS distance,
       avg(fare_amount) AS fare_avg, sum(total_amount) AS revenue, count_if(total_amount < 0)::BIGINT AS refunds
FROM taxi_trips GROUP BY 1
"""

TAXI_LOAD_VALIDATED_SQL = f"""
SELECT CASE WHEN {_GOOD} THEN 'table' ELSE 'quarantine' END AS target, CAST({PICKUP} AS DATE) AS day,
       count(*)::BIGINT AS rows
FROM taxi_trips GROUP BY 1, 2
"""

READ_TIME_RANGE_SQL = f"""
SELECT {_ALL} FROM taxi_trips
WHERE {_GOOD} AND {PICKUP} >= TIMESTAMPTZ '{WEEK_START}+00' AND {PICKUP} < TIMESTAMPTZ '{WEEK_END}+00'
"""

REPARTITION_TABLE_SQL = f"SELECT {_ALL} FROM taxi_trips WHERE {_GOOD}"
COMPACT_FILES_SQL = REPARTITION_TABLE_SQL

EVOLVE_SCHEMA_SQL = f"SELECT {_EVOLVED.format(ratio='CAST(NULL AS FLOAT)')} FROM taxi_trips"
UPDATE_ROWS_SQL = f"SELECT {_EVOLVED.format(ratio=_RATIO)} FROM taxi_trips"
DELETE_ROWS_SQL = f"""
SELECT * FROM ({UPDATE_ROWS_SQL}) u
WHERE NOT COALESCE(fare_per_distance_unit > 4.0 OR distance > 2.0, FALSE) AND fare_per_distance_unit IS NOT NULL
"""
TAXI_ROLLBACK_SQL = EVOLVE_SCHEMA_SQL

TAXI_STREAM_INGEST_SQL = f"SELECT CAST({PICKUP} AS DATE) AS day, count(*)::BIGINT AS rows FROM taxi_trips GROUP BY 1"


def trip_zone_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips, mean fare and revenue per pickup month and (pickup zone, drop-off zone) pair.

    Zones are skewed; map-side partial aggregation keeps the busiest pairs
    from concentrating raw rows in one task.
    """
    return (
        _trips(spark, sf_dir)
        .groupBy(F.date_trunc("month", PICKUP).alias("month"), "PULocationID", "DOLocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("fare_avg"),
            F.sum("total_amount").alias("revenue"),
        )
    )


TRIP_ZONE_PAIRS_SQL = f"""
SELECT date_trunc('month', {PICKUP}) AS month, PULocationID, DOLocationID, count(*)::BIGINT AS trips,
       avg(fare_amount) AS fare_avg, sum(total_amount) AS revenue
FROM taxi_trips GROUP BY 1, 2, 3
"""


def zone_hourly_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of the week (0 = Monday 00:00 UTC) over all trips,
    with the number of distinct days that hour occurred in the data for that zone."""
    pickup = F.col(PICKUP)
    hour_of_week = (F.weekday(pickup) * 24 + F.hour(pickup)).cast("int")
    return (
        _trips(spark, sf_dir)
        .groupBy("PULocationID", hour_of_week.alias("hour_of_week"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct(F.to_date(pickup)).alias("days"))
    )


ZONE_HOURLY_DEMAND_SQL = f"""
SELECT PULocationID, CAST(((isodow({PICKUP}) - 1) * 24 + hour({PICKUP})) AS INTEGER) AS hour_of_week,
       count(*)::BIGINT AS trips, count(DISTINCT CAST({PICKUP} AS DATE))::BIGINT AS days
FROM taxi_trips GROUP BY 1, 2
"""

FARE_PER_MILE_BY_ZONE_SQL = f"""
SELECT CAST(date_trunc('month', {PICKUP}) AS DATE) AS month, PULocationID, count(*)::BIGINT AS trips,
       median(fare_amount / trip_distance) AS fare_per_mile
FROM taxi_trips
WHERE isfinite(total_amount) AND isfinite(trip_distance) AND isfinite(fare_amount) AND total_amount >= 0 AND trip_distance > 0
GROUP BY ALL
"""
