"""File sources: survey paths, header checks, union by name, dictionary line order, zip members.

All files here are written by the tests; their rows are made up.
"""

import zipfile

import pytest

from surveylake.sources import survey_files as sfiles
from surveylake.sources.zipfiles import MissingMemberError, zip_csv_scan


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_survey_paths():
    p = sfiles.survey_paths("/data", [2018, 2016], "1-Year", "person", ["CA", "06", "tx"])
    assert p[2018] == ["/data/2018/1-Year/psam_p06.csv", "/data/2018/1-Year/psam_p48.csv"]
    assert p[2016] == ["/data/2016/1-Year/ss16pca.csv", "/data/2016/1-Year/ss16ptx.csv"]
    assert len(sfiles.survey_paths("/d", [2021], survey="household")[2021]) == 51
    with pytest.raises(ValueError):
        sfiles.survey_paths("/d", [2013])
    with pytest.raises(ValueError):
        sfiles.survey_paths("/d", [2021], states=["ZZ"])


def test_swapped_header_resolved_by_name(spark, tmp_path):
    a = write(tmp_path / "a.csv", "RT,SERIALNO,AGEP\nP,1,30\n")
    b = write(tmp_path / "b.csv", "RT,AGEP,SERIALNO\nP,40,2\n")
    c = write(tmp_path / "c.csv", "RT,SERIALNO\nP,3\n")
    rows = sorted((r["SERIALNO"], r["AGEP"]) for r in sfiles.read_csv_strings(spark, [a, b, c]).collect())
    assert rows == [("1", "30"), ("2", "40"), ("3", None)]


def test_header_mismatch_inside_a_group_fails(spark, tmp_path):
    a = write(tmp_path / "a.csv", "RT,SERIALNO,AGEP\nP,1,30\n")
    b = write(tmp_path / "b.csv", "RT,AGEP,SERIALNO\nP,40,2\n")
    with pytest.raises(Exception):
        sfiles._read_group(spark, ["RT", "SERIALNO", "AGEP"], [a, b]).collect()


def test_headers_of_all_years_are_read_together(spark, tmp_path, monkeypatch):
    files = {y: [write(tmp_path / str(y) / "psam_p06.csv", f"RT,SERIALNO\nP,{y}\n")] for y in (2018, 2019, 2021)}
    read, calls = sfiles.file_headers, []
    monkeypatch.setattr(sfiles, "file_headers", lambda spark, paths: calls.append(paths) or read(spark, paths))
    assert {(r["YEAR"], r["SERIALNO"]) for r in sfiles.read_survey_files(spark, files).collect()} == {(y, str(y)) for y in files}
    assert len(calls) == 1


def test_years_union_by_name(spark, tmp_path):
    a = write(tmp_path / "2018" / "1-Year" / "psam_p06.csv", "RT,SERIALNO,AGEP,PINCP\nP,2018A,30, \n")
    b = write(tmp_path / "2021" / "1-Year" / "psam_p06.csv", "RT,AGEP,SERIALNO\nP,41,2021B\n")
    df = sfiles.read_survey_files(spark, {2018: [a], 2021: [b]})
    rows = {r["SERIALNO"]: r for r in df.collect()}
    assert rows["2018A"]["AGEP"] == "30" and rows["2018A"]["PINCP"] == " "
    assert rows["2021B"]["AGEP"] == "41" and rows["2021B"]["PINCP"] is None
    assert {r["YEAR"] for r in rows.values()} == {2018, 2021}


def test_dictionary_line_order(spark, tmp_path):
    lines = ["NAME,AGEP,N,2,Age,,", "VAL,AGEP,N,2,0,0,Lowest value", "VAL,AGEP,N,2,1,99,\"1 to 99, rounded\"",
             "NAME,SEX,C,1,Sex,,", "VAL,SEX,C,1,1,1,Male", "VAL,SEX,C,1,2,2,Female"]
    path = write(tmp_path / "dd.csv", "\n".join(lines) + "\n")
    df = sfiles.read_dictionary_csv(spark, path, 2021)
    got = [(r["line_no"], r["field"], r["code"], r["text"]) for r in df.orderBy("line_no").collect()]
    assert [g[0] for g in got] == [1, 2, 3, 4, 5, 6]
    assert got[2] == (3, "AGEP", "99", "1 to 99, rounded")
    assert got[5][3] == "Female"


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return str(path)


@pytest.mark.parametrize("in_place", [True, False])
def test_zip_members(spark, tmp_path, monkeypatch, in_place):
    monkeypatch.setattr("surveylake.sources.zipfiles.opens_in_python", lambda path: in_place)
    a = _zip(tmp_path / "a.zip", {"data.csv": "RT,SERIALNO,AGEP\nP,1,30\nP,2,\n", "readme.txt": "x"})
    b = _zip(tmp_path / "b.zip", {"data.csv": "RT,AGEP,SERIALNO\nP,50,3\n"})
    c = _zip(tmp_path / "c.zip", {"other.csv": "A\n1\n"})
    rows = zip_csv_scan(spark, [a, b], "data.csv").collect()
    got = sorted((r["SERIALNO"], r["AGEP"]) for r in rows)
    assert got == [("1", "30"), ("2", None), ("3", "50")]
    with pytest.raises(MissingMemberError):
        zip_csv_scan(spark, [a, c], "data.csv")
    assert zip_csv_scan(spark, [a, c], "data.csv", on_missing="skip").count() == 2


def test_files_to_stage_to_typed(spark, tmp_path):
    from surveylake.operators.encode import typed_persons
    from surveylake.plans import ingest
    from surveylake.session import work_table
    from surveylake.sources.survey_files import survey_paths

    header = "RT,SERIALNO,SPORDER,ST,AGEP,PWGTP,HINS1\n"
    write(tmp_path / "raw" / "2019" / "1-Year" / "psam_p06.csv", header + "P,2019A,1,06,30,10,1\nP,2019A,2,06,12,10,2\n")
    write(tmp_path / "raw" / "2019" / "1-Year" / "psam_p33.csv", "RT,SERIALNO,AGEP,SPORDER,ST,PWGTP,HINS1\nP,2019B,44,1,33,5,2\n")
    paths = survey_paths(str(tmp_path / "raw"), [2019], states=["CA", "NH"])
    stage = ingest.ingest_files(spark, paths, work_table(spark, "stage_of_test_files"))
    assert stage.count() == 3
    assert {r["ST"] for r in stage.collect()} == {"06", "33"}
    adults = typed_persons(stage, fields=("st", "hins1"))
    got = sorted((r["serialno"], r["sporder"], r["st"], r["hins1"]) for r in adults.collect())
    assert got == [("2019A", 1, 6, 1), ("2019B", 1, 33, 2)]
    # A second load of fewer files leaves only their rows; the frame of the first run still reads its own.
    ingest.ingest_files(spark, {2019: paths[2019][1:]}, work_table(spark, "stage_of_test_files"))
    assert {r["ST"] for r in spark.table(work_table(spark, "stage_of_test_files")).collect()} == {"33"}
    assert stage.count() == 3


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from surveylake.__main__ import main, resolve

    assert resolve("plans.taxi:taxi_daily_summary").__name__ == "taxi_daily_summary"
    out = str(tmp_path / "daily")
    assert main(["plans.taxi:taxi_daily_summary", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["plans.taxi:taxi_daily_summary", sf001, out])  # refuses to replace without --overwrite
    assert main(["plans.taxi:taxi_daily_summary", sf001, out, "--overwrite"]) == 0
