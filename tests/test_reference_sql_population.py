"""Layers, dictionary changes, code aggregates, inequality and street holds compared with their reference SQL."""

import pytest

from surveylake.plans import layers, population, streets
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_reference_sql import connection

CASES = {
    "layered_load": (layers.layered_load, layers.LAYERED_LOAD_SQL),
    "dictionary_changes": (population.dictionary_changes, population.DICTIONARY_CHANGES_SQL),
    "category_aggregates": (population.category_aggregates, population.CATEGORY_AGGREGATES_SQL),
    "income_inequality": (population.income_inequality, population.INCOME_INEQUALITY_SQL),
    "street_holds": (streets.street_holds, streets.STREET_HOLDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), connection(path), sql)
