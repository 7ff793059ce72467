"""Household and stage jobs compared with their DuckDB reference SQL."""

import pytest

from surveylake.plans import households, ingest
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_reference_sql import connection

CASES = {
    "household_enrich": (households.household_enrich, households.HOUSEHOLD_ENRICH_SQL),
    "semi_join_keys": (households.semi_join_keys, households.SEMI_JOIN_KEYS_SQL),
    "household_size_check": (households.household_size_check, households.HOUSEHOLD_SIZE_CHECK_SQL),
    "ingest_periods": (ingest.ingest_periods, ingest.INGEST_PERIODS_SQL),
    "ingest_projected": (ingest.ingest_projected, ingest.INGEST_PROJECTED_SQL),
    "ingest_missing": (ingest.ingest_missing, ingest.INGEST_MISSING_SQL),
    "survey_slice_load": (ingest.survey_slice_load, ingest.SURVEY_SLICE_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), connection(path), sql)
