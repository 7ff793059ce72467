"""How film permits occupy streets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import stats
from surveylake.session import read_table, use_utc

MICROS_PER_HOUR = 3_600_000_000


def street_holds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per borough and street segment: permits that held it, hours held, and the most permits at once."""
    use_utc(spark)
    return segment_holds(read_table(spark, sf_dir, "film_permits"))


def segment_holds(permits: DataFrame) -> DataFrame:
    """Occupation of every street segment named in ``parkingheld``.

    A permit holds its segments from its start up to, but not including, its end; without a readable end after
    a readable start it holds nothing.  Starts and ends are added up per moment first.  A running total over
    the moments then says how many permits hold the segment, so that overlapping permits are never paired, and
    a busy street is parted by month.
    """
    name = lambda c: F.upper(F.trim(c))
    segments = F.array_distinct(F.filter(F.transform(F.split("parkingheld", ","), name), lambda s: s != ""))
    held = permits.select(
        "eventid", name(F.col("borough")).alias("borough"), F.explode(segments).alias("segment"),
        F.col("startdatetime").try_cast("timestamp").alias("start"), F.col("enddatetime").try_cast("timestamp").alias("end"),
    ).where(F.col("end") > F.col("start")).distinct()
    ends = F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")),
    )
    street = ["borough", "segment"]
    moments = held.select(*street, F.inline(ends)).groupBy(*street, "moment").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") == 1).alias("started")
    ).withColumn("month", F.date_trunc("month", "moment"))
    now = stats.running_total(moments, street, "month", "moment", "change", "now")
    before = F.col("now") - F.col("change")
    # Held time is the sum of the moments at which the street becomes free less those at which it stops being so.
    edge = F.when((F.col("now") == 0) & (before > 0), 1).when((F.col("now") > 0) & (before == 0), -1).otherwise(0)
    micros = F.sum(F.unix_micros("moment").cast("decimal(20,0)") * edge)
    return now.groupBy(*street).agg(
        F.sum("started").alias("permits"), (micros.cast("double") / MICROS_PER_HOUR).alias("hours_held"),
        F.max("now").alias("most_at_once"),
        F.max(F.struct("now", -F.unix_micros("moment"))).alias("_busiest"),
    ).select(*street, "permits", "hours_held", "most_at_once", F.timestamp_micros(-F.col("_busiest.col2")).alias("busiest_from"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREET_HOLDS_SQL = f"""
WITH p AS (SELECT DISTINCT eventid, upper(trim(borough)) AS borough, upper(trim(s)) AS segment, a, b
           FROM (SELECT eventid, borough, unnest(string_split(parkingheld, ',')) AS s,
                        TRY_CAST(startdatetime || '+00' AS TIMESTAMPTZ) AS a, TRY_CAST(enddatetime || '+00' AS TIMESTAMPTZ) AS b
                 FROM film_permits) x
           WHERE trim(s) <> '' AND b > a),
starts AS (SELECT x.borough, x.segment, x.a, count(DISTINCT y.eventid) AS n
           FROM (SELECT DISTINCT borough, segment, a FROM p) x
           JOIN p y ON x.borough IS NOT DISTINCT FROM y.borough AND x.segment = y.segment AND y.a <= x.a AND x.a < y.b GROUP BY ALL),
reach AS (SELECT *, max(b) OVER (PARTITION BY borough, segment ORDER BY a, b, eventid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM p),
t AS (SELECT borough, segment, count(DISTINCT eventid)::BIGINT AS permits,
             sum(greatest(0, epoch_us(b) - greatest(epoch_us(a), COALESCE(epoch_us(until), epoch_us(a))))) / {MICROS_PER_HOUR}.0 AS hours_held
      FROM reach GROUP BY ALL)
SELECT t.*, s.most_at_once, s.busiest_from
FROM t JOIN (SELECT borough, segment, max(n)::BIGINT AS most_at_once, arg_max(a, (n, -epoch_us(a))) AS busiest_from
             FROM starts GROUP BY ALL) s ON t.borough IS NOT DISTINCT FROM s.borough AND t.segment = s.segment
"""
