"""Table layout and maintenance jobs: pruning, compaction, statistics, versions, reruns."""

import pytest
from pyspark.sql import functions as F

from surveylake.operators import layout as L
from surveylake.operators.versions import VersionedTable
from surveylake.plans import ingest, survey, tasks, taxi
from surveylake.session import read_table, work_table


def multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return read_table(spark, sf001, "taxi_trips")


def test_time_range_read_prunes_partitions(spark, sf001):
    plan = taxi.read_time_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2023-02-01" in plan


def test_compaction_keeps_rows_and_leaves_large_files(spark, trips, tmp_path):
    table, _ = taxi.load_validated(spark, trips, str(tmp_path / "t"), small_files=True)
    schema = taxi._day_schema(trips.schema)
    files = L.data_files(spark, table, schema)
    before = L.read_files(spark, table, files, schema)
    sizes = {r["file_path"]: r["file_size"] for r in L.file_sizes(before).collect()}
    assert set(sizes) == set(files)
    target = sorted(sizes.values())[len(sizes) * 3 // 4] * 2
    live, replaced = L.combine_small(spark, table, files, schema, "day", target)
    after = L.read_files(spark, table, live, schema)
    assert multiset(after) == multiset(before)
    assert len(live) < len(files) and set(files) - set(live) == set(replaced) & set(files)
    assert all(r["rows"] > 0 for r in L.file_sizes(after).collect())
    again, nothing = L.combine_small(spark, table, live, schema, "day", target)
    assert again == live and nothing == []


def test_files_are_grouped_so_that_no_two_groups_fit_together():
    sizes = {"a": 60, "b": 50, "c": 40, "d": 30, "e": 20, "f": 120}
    groups = L.fitting_groups(sizes, 100)
    assert sorted(map(sorted, groups)) == [["a", "c"], ["b", "d", "e"]]
    assert L.fitting_groups({"a": 60, "b": 50}, 100) == [] == L.fitting_groups({}, 100)


def test_compacting_appended_trips_twice(spark, sf001, trips):
    rows = taxi.compact_appended(spark, sf001).collect()
    first, second = ({r["day"]: r for r in rows if r["run"] == run} for run in (1, 2))
    good = taxi.classify_trips(trips).where("_target = 'table'").groupBy("day").count()
    expected = {r["day"]: r["count"] for r in good.collect()}
    for run in (first, second):
        assert {day: r["rows"] for day, r in run.items()} == expected
    for day, r in first.items():
        if str(day) < taxi.APPENDED_FROM:
            assert r["rewritten"] == 0 and r["files_before"] == r["files_after"]
        else:
            assert r["files_before"] >= min(2, r["rows"]) and (r["files_after"] < r["files_before"] or r["rows"] == 1)
    assert all(r["rewritten"] == 0 for r in second.values())


def test_file_and_partition_stats_add_up(spark, sf001, trips):
    stats = taxi.file_stats(spark, sf001)
    per_col = stats.groupBy("column_name").agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls")).collect()
    good = trips.where(F.expr(f"{taxi.PICKUP} >= '{taxi.QUARTER_START}' AND {taxi.PICKUP} < '{taxi.QUARTER_END}' "
                              f"AND NOT ({taxi.DROPOFF} < {taxi.PICKUP})"))
    n = good.count()
    for r in per_col:
        assert r["rows"] == n
        assert r["nulls"] == good.where(F.col(r["column_name"]).isNull()).count()
    parts = taxi.partition_stats(spark, sf001)
    assert parts.agg(F.sum("rows")).collect()[0][0] == n
    assert parts.where((F.col("files") < 1) | (F.col("bytes") <= 0)).count() == 0


def test_both_layouts_read_as_one(spark, trips, tmp_path):
    root = str(tmp_path / "t")
    table, _ = taxi.load_validated(spark, trips, root)
    daily = taxi.read_trip_table(spark, table, trips.schema)
    days = [r[0] for r in daily.select("day").distinct().orderBy("day").collect()]
    L.to_hourly(daily, taxi.PICKUP, str(tmp_path / "h"), days[:5])
    L.to_hourly(daily, taxi.PICKUP, str(tmp_path / "h"), days[3:8])  # overlapping rerun
    both = L.read_both_layouts(spark, table, str(tmp_path / "h"), trips.schema)
    assert multiset(both) == multiset(daily.select(*trips.columns))


def test_versions(spark, trips, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"))
    v1 = table.create(trips)
    v2 = table.evolve(taxi.evolved_columns(table))
    assert table._entry(v2)["data"] == table._entry(v1)["data"]  # schema change rewrites nothing
    assert table.read(v2).schema["distance"].metadata.get("comment")
    taxi.fare_per_distance(table)
    v4 = taxi.delete_cheap_and_short(table)
    assert table.read(v4).where(F.col("fare_per_distance_unit").isNull()).count() == 0
    v5 = table.rollback(v2)
    assert multiset(table.read(v5)) == multiset(table.read(v2))
    assert table.read(v1).columns == trips.columns  # earlier versions stay readable
    assert table.read(v4).count() < trips.count()


def test_update_where_keeps_other_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0), (2, 0.0), (3, None)], "id int, x double")
    table = VersionedTable(spark, str(tmp_path / "u"))
    table.create(df)
    table.update({"x": F.col("x") * 10}, where=F.col("id") >= 2)
    assert sorted(map(tuple, table.read().collect()), key=lambda r: r[0]) == [(1, 2.0), (2, 0.0), (3, None)]
    table.delete(F.col("x") > 1)
    assert sorted(r["id"] for r in table.read().collect()) == [2, 3]


def test_stage_rerun_replaces(spark, sf001):
    raw = read_table(spark, sf001, "person_records")
    name = work_table(spark, "stage_of_test_rerun")
    ingest.load_stage(raw, name)
    assert spark.table(name).count() == raw.count()
    fewer = raw.where(F.col("ST").isin("06", "33"))
    ingest.load_stage(fewer, name)
    assert multiset(spark.table(name).select("ST", "SERIALNO")) == multiset(fewer.select("ST", "SERIALNO"))


def test_typed_table_and_export_are_replaced(spark, sf001, sf0001):
    survey.bronze_load(spark, sf001)
    small = survey.bronze_load(spark, sf0001)
    table = spark.table(work_table(spark, "typed_persons"))
    assert table.count() == small.count()
    assert table.schema["agep"].metadata["comment"] == "Age"
    tasks.csv_export(spark, sf001)
    small = tasks.csv_export(spark, sf0001).count()
    assert spark.table(work_table(spark, "income_features")).count() == small
    assert spark.table(work_table(spark, "income_labels")).count() == small


def test_evolved_trips_are_written_with_comment(spark, sf0001):
    trips = taxi.evolve_schema(spark, sf0001)
    written = spark.table(work_table(spark, "evolved_trips"))
    assert written.columns == trips.columns and written.count() == trips.count()
    assert written.schema["distance"].metadata.get("comment")


def test_missing_slices_resume_without_duplicates(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "person_records")
    path = str(tmp_path / "stage")
    staged = ingest.stage_rows(raw)
    first = staged.select("YEAR", "ST").distinct().orderBy("YEAR", "ST").limit(10)
    ingest.write_stage(staged.join(first, ["YEAR", "ST"], "left_semi"), path)
    wanted = staged.select("YEAR", "ST").distinct().orderBy("YEAR", "ST").limit(40)
    done = ingest.append_missing(raw, path, ingest.read_stage(spark, path, staged), wanted)
    assert done.count() == 30  # a stop after 40 of the slices
    again = ingest.append_missing(raw, path, ingest.read_stage(spark, path, staged))
    table = ingest.read_stage(spark, path, staged)
    assert again.count() == staged.select("YEAR", "ST").distinct().count() - 40
    assert table.count() == raw.count()
    assert ingest.append_missing(raw, path, table).count() == 0
