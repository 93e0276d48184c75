"""Strict reading of uploaded lists, completion from archived pages, and the library's own exports read back."""

import datetime as dt

import pytest

from voltframe.operators.detection import complete_from_archive
from voltframe.plans import merit, own_exports, records
from voltframe.plans.uploads import load_uploaded_lists
from voltframe.sources.uploaded_lists import read_list

HEAD = "Name,Source,Output_MW\n"


@pytest.mark.parametrize("content, expected", [
    (HEAD + 'Dam,hydro,5\n', ([["Dam", "hydro", "5"]], None)),
    ("\ufeff" + HEAD.replace("\n", "\r\n") + "Dam,hydro,5\r\n \t\r\n\nSun,solar,NA", ([["Dam", "hydro", "5"], ["Sun", "solar", None]], None)),
    (HEAD + '"A ""b"", c\n\nd" e"f",x"y",\n', ([['A "b", c\n\nd e"f"', 'x"y"', None]], None)),
    (HEAD + "lone\rreturn\n", ([["lone\rreturn"]], None)),
    (HEAD + ",,\n", ([[None, None, None]], None)),
    (HEAD + '""\n', ([[None]], None)),
    (HEAD + 'a,b,c\na,b,c,\n"open', ([], 2)),
    (HEAD + 'a,b,c\na,"open ""\nb,c\n', ([], 2)),
    (HEAD, ([], None)),
    ('"Name,Source', ([], 0)),
    (" \n\n", ([], 0)),
    (None, ([], 0)),
])
def test_read_list(content, expected):
    """Made-up files, some damaged on purpose."""
    assert read_list(content)[1:] == expected


def test_upload_report_and_tables(spark, scratch):
    at = dt.datetime(2026, 1, 1)
    files = {1: HEAD + "Dam,hydro,5\nShort\n", 2: "Name,Output\nA,1\n", 3: HEAD + '"open', 4: HEAD, 5: ""}  # made up for the test
    spark.createDataFrame([(i, "QAA-1", "list.csv", at, text) for i, text in files.items()],
                          "upload_id long, area string, file_name string, uploaded_at timestamp_ntz, content string"
                          ).write.parquet(f"{scratch}/list_uploads.parquet")
    report = {r.upload_id: (r.Status, r.Bad_Record, r.Missing, r.Rows)
              for r in load_uploaded_lists(spark, scratch, f"{scratch}/out").collect()}
    assert report == {1: ("loaded", None, [], 2), 2: ("rejected", None, ["Output_MW", "Source"], None),
                      3: ("damaged", 1, [], None), 4: ("loaded", None, [], 0), 5: ("damaged", 0, [], None)}
    plants = {(r.upload_id, r.line_no): (r.Name, r.Source, r.Output_MW) for r in spark.read.parquet(f"{scratch}/out/plants").collect()}
    assert plants == {(1, 1): ("Dam", "hydro", "5"), (1, 2): ("Short", None, None)}
    assert {r.upload_id: r.content for r in spark.read.parquet(f"{scratch}/out/set_aside").collect()} == {i: files[i] for i in (2, 3, 5)}


def test_current_rows_win_and_rows_are_never_mixed(spark):
    plant = ("page_id long, row_idx int, Name string, Operator string, Source string, Method string, Output_Raw string, "
             "Output_MW double, plant_url string")
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    current = spark.createDataFrame([(1, 0, None, None, None, None, None, None, "a"), (1, 1, "x", None, None, None, None, None, None)], plant)
    archived = spark.createDataFrame([
        (9, 0, "A", "Op", "gas", None, "5", 5.0, "a", new), (8, 0, "old", "Op", "gas", None, "5", 5.0, "b", old),
        (7, 3, None, None, "gas", None, "6", 6.0, "b", new), (7, 2, "less", None, None, None, None, None, "b", new)],
        f"{plant}, archived_at timestamp_ntz")
    got = {r.plant_url: (r.Origin, r.page_id, r.row_idx, r.Name, r.Output_MW, r.Last_Archived)
           for r in complete_from_archive(current, archived).collect()}
    assert got == {"a": ("current", 1, 0, None, None, new), "b": ("archive", 7, 3, None, 6.0, new)}
    alone = complete_from_archive(current, archived.limit(0)).collect()
    assert [(r.plant_url, r.Origin, r.Last_Archived) for r in alone] == [("a", "current", None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_own_exports_give_the_direct_curve(spark, data_dir, scratch, scale):
    root = f"{data_dir}/{scale}"
    got = own_exports.merit_order_from_own_exports(spark, root, f"{scratch}/out").collect()
    curves = {kind: {(r.area, r.Source): (r.snapshot_at, r.MarginalCost, pytest.approx(r.Output_MW)) for r in got if r.Kind == kind}
              for kind in ("full", "valid")}
    direct = {(r.area, r.Source): (r.snapshot_at, r.MarginalCost, r.Output_MW) for r in merit.merit_order_from_records(spark, root).collect()}
    assert curves["full"] == direct
    for block, (_, _, capacity) in direct.items():
        assert curves["valid"][block][2] == capacity if block in curves["valid"] else capacity == 0
    read = {r.area: r.Rows for r in spark.read.parquet(f"{scratch}/out/summary").where("Kind = 'full'").collect()}
    latest = records.latest_listing_per_area(spark, root).groupBy("area").count().collect()
    assert read == {r["area"]: r["count"] for r in latest}
    assert not spark.read.parquet(f"{scratch}/out/chart").isEmpty()
    assert spark.read.parquet(f"{scratch}/out/search").where("lower(Source) NOT LIKE '%hydro%'").isEmpty()
