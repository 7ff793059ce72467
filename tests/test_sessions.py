"""Versions staged under a session's label, and as-of lookups along busy keys."""

import pytest
from pyspark.sql import functions as F
from surveylake.operators.sessions import SessionTable, delete_audit_publish


def test_only_a_passing_session_is_published(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "name string, n int")
    table = SessionTable(spark, str(tmp_path / "t"), rows)
    assert delete_audit_publish(table, "fails", F.col("name") == "a", lambda left: left.count() == 1) == (1, 2, False)
    assert table.read().count() == 4 and table.read(table.staged("fails")).count() == 2
    assert delete_audit_publish(table, "passes", F.col("name") == "b", lambda left: left.count() == 3) == (1, 3, True)
    assert sorted(r["n"] for r in table.read().collect()) == [1, 1, 3]
    with pytest.raises(ValueError):
        table.publish(table.staged("fails"))
    with pytest.raises(LookupError):
        table.staged("unknown")
