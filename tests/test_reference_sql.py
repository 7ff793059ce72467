"""Each job whose result SQL can state is compared with that SQL run by DuckDB at sf0.01."""

import pytest

from surveylake.plans import survey
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "dictionary_compile": (survey.dictionary_compile, survey.DICTIONARY_COMPILE_SQL),
    "rules_smallcat": (survey.rules_smallcat, survey.RULES_SMALLCAT_SQL),
    "rules_binary": (survey.rules_binary, survey.RULES_BINARY_SQL),
    "rules_largecat": (survey.rules_largecat, survey.RULES_LARGECAT_SQL),
    "rules_number": (survey.rules_number, survey.RULES_NUMBER_SQL),
    "rules_all": (survey.rules_all, survey.RULES_ALL_SQL),
    "dict_audit": (survey.dict_audit, survey.DICT_AUDIT_SQL),
    "dict_sentinel_audit": (survey.dict_sentinel_audit, survey.DICT_SENTINEL_AUDIT_SQL),
    "category_map": (survey.category_map, survey.CATEGORY_MAP_SQL),
    "audit_code_domain": (survey.audit_code_domain, survey.AUDIT_CODE_DOMAIN_SQL),
    "audit_number_range": (survey.audit_number_range, survey.AUDIT_NUMBER_RANGE_SQL),
    "adjust_income": (survey.adjust_income, survey.ADJUST_INCOME_SQL),
    "left_join_names": (survey.left_join_names, survey.LEFT_JOIN_NAMES_SQL),
    "encode_binary": (survey.encode_binary, survey.ENCODE_BINARY_SQL),
    "bronze_load": (survey.bronze_load, survey.BRONZE_LOAD_SQL),
    "coverage_rate": (survey.coverage_rate, survey.COVERAGE_RATE_SQL),
    "coverage_rate_weighted": (survey.coverage_rate_weighted, survey.COVERAGE_RATE_WEIGHTED_SQL),
    "coverage_rate_by_group": (survey.coverage_rate_by_group, survey.COVERAGE_RATE_BY_GROUP_SQL),
    "encode_one_hot": (survey.encode_one_hot, survey.ENCODE_ONE_HOT_SQL),
    "silver_wide": (survey.silver_wide, survey.SILVER_WIDE_SQL),
    "join_aligned": (survey.join_aligned, survey.JOIN_ALIGNED_SQL),
    "encode_groups": (survey.encode_groups, survey.ENCODE_GROUPS_SQL),
}


_CONNECTIONS = {}


def connection(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), connection(path), sql)
