"""Task and split jobs compared with their DuckDB reference SQL."""

import pytest

from surveylake.plans import evaluate, tasks
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_reference_sql import connection

CASES = {
    "task_income": (tasks.task_income, tasks.TASK_INCOME_SQL),
    "task_employment": (tasks.task_employment, tasks.TASK_EMPLOYMENT_SQL),
    "task_health_insurance": (tasks.task_health_insurance, tasks.TASK_HEALTH_INSURANCE_SQL),
    "task_public_coverage": (tasks.task_public_coverage, tasks.TASK_PUBLIC_COVERAGE_SQL),
    "task_travel_time": (tasks.task_travel_time, tasks.TASK_TRAVEL_TIME_SQL),
    "task_mobility": (tasks.task_mobility, tasks.TASK_MOBILITY_SQL),
    "task_employment_filtered": (tasks.task_employment_filtered, tasks.TASK_EMPLOYMENT_FILTERED_SQL),
    "task_poverty_ratio": (tasks.task_poverty_ratio, tasks.TASK_POVERTY_RATIO_SQL),
    "task_vectors": (tasks.task_vectors, tasks.TASK_VECTORS_SQL),
    "csv_export": (tasks.csv_export, tasks.CSV_EXPORT_SQL),
    "decode_labels": (tasks.decode_labels, tasks.DECODE_LABELS_SQL),
    "train_test_split": (evaluate.train_test_split, evaluate.TRAIN_TEST_SPLIT_SQL),
    "standardize": (evaluate.standardize, evaluate.STANDARDIZE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), connection(path), sql)
