"""Jobs whose output has no single fixed form: checked by their purpose.

Change-log rows in the publish test are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from surveylake.plans import ingest, survey, tasks
from surveylake.session import read_table


def test_table_document_lists_commented_columns(spark, sf001):
    rows = survey.table_document(spark, sf001).collect()
    assert len(rows) == 52
    spec = [r for r in rows if r["column_name"] not in ("year", "serialno", "sporder")]
    assert len(spec) == 49 and all(r["comment"] for r in spec)
    assert all(r["data_type"] == "int" for r in spec)
    assert any("'" in r["comment"] for r in spec)  # apostrophes survive the round trip


def test_slice_load_rejects_missing_slices(spark, sf001):
    raw = read_table(spark, sf001, "person_records")
    with pytest.raises(ingest.MissingSliceError):
        ingest.load_slices(raw, [2018, 1999], ["06"])
    with pytest.raises(ingest.MissingSliceError):
        ingest.load_slices(raw, [2018], ["06", "99"])
    typed = ingest.load_slices(raw, [2018], ["06"])
    assert dict(typed.dtypes)["ST"] == "int" and dict(typed.dtypes)["PINCP"] == "double"
    assert dict(typed.dtypes)["SERIALNO"] == "string"


def test_encode_dummies_one_column_per_observed_label(spark, sf001):
    decoded = tasks.decode_labels(spark, sf001)
    dummies = tasks.encode_dummies(spark, sf001)
    assert dummies.count() == decoded.count()
    for feature in tasks.DECODED:
        observed = {r[0] for r in decoded.select(feature).distinct().collect() if r[0] is not None}
        cols = [c for c in dummies.columns if c.startswith(feature + "_")]
        assert len(cols) == len(observed), feature
        total = sum(F.col(f"`{c}`") for c in cols)
        assert dummies.where(total != 1).count() == 0, feature
    assert dummies.columns[:5] == ["YEAR", "SERIALNO", "SPORDER", "AGEP", "WKHP"]


def test_user_defined_task_hooks(spark, sf001):
    df = tasks.task_frame(spark, sf001)
    assert df.columns == ["YEAR", "SERIALNO", "SPORDER", *tasks.LONG_HOURS.features, "label", "grp"]
    persons = read_table(spark, sf001, "person_records")
    raw = persons.select("SERIALNO", F.trim("SPORDER").try_cast("int").alias("SPORDER"),
                         F.trim("PWGTP").try_cast("int").alias("w"))
    assert df.join(raw, ["SERIALNO", "SPORDER"]).where(F.col("w") <= 0).count() == 0  # zero weights dropped
    for f in tasks.LONG_HOURS.features:
        assert df.where(F.col(f).isNull()).count() == 0  # missing features filled by the postprocess hook


def t(day):
    return dt.datetime(2023, 7, day)
