"""Further survey, trip and log reports compared with their DuckDB reference SQL."""

import pytest

from surveylake.plans import households, logs, permits, survey, taxi
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_reference_sql import connection

CASES = {
    "coverage_rate_by_puma": (survey.coverage_rate_by_puma, survey.COVERAGE_RATE_BY_PUMA_SQL),
    "income_by_education": (survey.income_by_education, survey.INCOME_BY_EDUCATION_SQL),
    "trip_zone_pairs": (taxi.trip_zone_pairs, taxi.TRIP_ZONE_PAIRS_SQL),
    "log_error_bursts": (logs.log_error_bursts, logs.LOG_ERROR_BURSTS_SQL),
    "household_income_distribution": (households.household_income_distribution,
                                      households.HOUSEHOLD_INCOME_DISTRIBUTION_SQL),
    "permit_activity_by_day": (permits.permit_activity_by_day, permits.PERMIT_ACTIVITY_BY_DAY_SQL),
    "poverty_rate_weighted": (survey.poverty_rate_weighted, survey.POVERTY_RATE_WEIGHTED_SQL),
    "commute_mode_share": (survey.commute_mode_share, survey.COMMUTE_MODE_SHARE_SQL),
    "zone_hourly_demand": (taxi.zone_hourly_demand, taxi.ZONE_HOURLY_DEMAND_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), connection(path), sql)
