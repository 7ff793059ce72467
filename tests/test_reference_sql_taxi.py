"""Trip-table jobs compared with their DuckDB reference SQL."""

import pytest

from surveylake.plans import logs, taxi
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_reference_sql import connection

CASES = {
    "trim_zscore": (taxi.trim_zscore, taxi.TRIM_ZSCORE_SQL),
    "trim_stddev": (taxi.trim_stddev, taxi.TRIM_STDDEV_SQL),
    "histogram": (taxi.histogram, taxi.HISTOGRAM_SQL),
    "fare_histogram_trimmed": (taxi.fare_histogram_trimmed, taxi.FARE_HISTOGRAM_TRIMMED_SQL),
    "tip_histogram_trimmed": (taxi.tip_histogram_trimmed, taxi.TIP_HISTOGRAM_TRIMMED_SQL),
    "column_profile": (taxi.column_profile, taxi.COLUMN_PROFILE_SQL),
    "fare_per_mile_by_zone": (taxi.fare_per_mile_by_zone, taxi.FARE_PER_MILE_BY_ZONE_SQL),
    "top_trips_by_fare": (taxi.top_trips_by_fare, taxi.TOP_TRIPS_BY_FARE_SQL),
    "taxi_daily_summary": (taxi.taxi_daily_summary, taxi.TAXI_DAILY_SUMMARY_SQL),
    "taxi_load_validated": (taxi.taxi_load_validated, taxi.TAXI_LOAD_VALIDATED_SQL),
    "read_time_range": (taxi.read_time_range, taxi.READ_TIME_RANGE_SQL),
    "repartition_table": (taxi.repartition_table, taxi.REPARTITION_TABLE_SQL),
    "compact_files": (taxi.compact_files, taxi.COMPACT_FILES_SQL),
    "evolve_schema": (taxi.evolve_schema, taxi.EVOLVE_SCHEMA_SQL),
    "update_rows": (taxi.update_rows, taxi.UPDATE_ROWS_SQL),
    "delete_rows": (taxi.delete_rows, taxi.DELETE_ROWS_SQL),
    "taxi_rollback": (taxi.taxi_rollback, taxi.TAXI_ROLLBACK_SQL),
    "taxi_stream_ingest": (logs.taxi_stream_ingest, taxi.TAXI_STREAM_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), connection(path), sql)
