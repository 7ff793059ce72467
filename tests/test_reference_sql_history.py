"""Log and permit-history jobs compared with their DuckDB reference SQL."""

import pytest

from surveylake.plans import logs, permits
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_reference_sql import connection

CASES = {
    "log_level_hourly": (logs.log_level_hourly, logs.LOG_LEVEL_HOURLY_SQL),
    "late_log_report": (logs.late_log_report, logs.LATE_LOG_REPORT_SQL),
    "error_rate_by_service": (logs.error_rate_by_service, logs.ERROR_RATE_BY_SERVICE_SQL),
    "top_error_frames": (logs.top_error_frames, logs.TOP_ERROR_FRAMES_SQL),
    "partition_by_time": (logs.partition_by_time, logs.PARTITION_BY_TIME_SQL),
    "log_stream_counts": (logs.log_stream_counts, logs.LOG_STREAM_COUNTS_SQL),
    "log_dedupe_stream": (logs.log_dedupe_stream, logs.LOG_DEDUPE_STREAM_SQL),
    "group_count": (permits.group_count, permits.GROUP_COUNT_SQL),
    "audit_value_set": (permits.audit_value_set, permits.AUDIT_VALUE_SET_SQL),
    "record_version": (permits.record_version, permits.RECORD_VERSION_SQL),
    "read_as_of": (permits.read_as_of, permits.READ_AS_OF_SQL),
    "version_history": (permits.version_history, permits.VERSION_HISTORY_SQL),
    "list_staged": (permits.list_staged, permits.LIST_STAGED_SQL),
    "rollback": (permits.rollback, permits.ROLLBACK_SQL),
    "stage_changes": (permits.stage_changes, permits.STAGE_CHANGES_SQL),
    "audit_publish": (permits.audit_publish, permits.AUDIT_PUBLISH_SQL),
    "discard_staged": (permits.discard_staged, permits.DISCARD_STAGED_SQL),
    "expire_history": (permits.expire_history, permits.EXPIRE_HISTORY_SQL),
    "permit_timeline": (permits.permit_timeline, permits.PERMIT_TIMELINE_SQL),
    "stale_staged_sets": (permits.stale_staged_sets, permits.STALE_STAGED_SETS_SQL),
    "write_audit_publish": (permits.write_audit_publish, permits.WRITE_AUDIT_PUBLISH_SQL),
    "permits_upsert": (permits.permits_upsert, permits.PERMITS_UPSERT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), connection(path), sql)
