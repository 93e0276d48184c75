"""CSV parsing of stored exports and export write / read-back round trips."""

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltframe.operators import records as rec
from voltframe.plans import exports, snapshots
from voltframe.sources.csv_files import _parse_batches, parse_csv_text
from voltframe.sources.tables import distinct_records

# Made-up export files for the test.
FILE_A = ('Name,Operator,Source,Method,Output_Raw,Output_MW\n'
          '"Dam, upper",Op A,hydro,run-of-the-river,5 MW,5.0\n'
          '"Say ""hi""",Op B,NA,,"1,5 MW",see note\n'
          '"Two\nlines",Ünïcode,solar,pv,1 kW,0.001\n')
FILE_B = 'Output_MW,Name,col_5,Method\n7.5,Reordered,x,m\n#N/A,Nulls,<NA>,None\n'
FILE_HEADER_ONLY = 'Name,Operator,Source,Method,Output_Raw,Output_MW\n'


def test_parse_csv_text():
    header, records, error = parse_csv_text(FILE_A)
    assert error is None
    assert header[0] == "Name" and len(records) == 3
    assert records[0][0] == "Dam, upper"
    assert records[1][0] == 'Say "hi"' and records[1][2] is None and records[1][3] is None
    assert records[2][0] == "Two\nlines"
    assert parse_csv_text(FILE_HEADER_ONLY)[1] == []


@pytest.fixture()
def export_root(spark, scratch):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "exports/QAA-1/plants_full_20250101_000000.csv", t, len(FILE_A.encode()), FILE_A),
        (2, "exports/QAA-1/plants_full_20240101_000000.csv", t - dt.timedelta(days=1), len(FILE_B.encode()), FILE_B),
        (3, "exports/QAA-2/plants_full_20250101_000000.csv", t, len(FILE_B.encode()) + 1, FILE_B),
        (4, "exports/QAA-2/plants_valid_20250101_000000.csv", t, 10, FILE_HEADER_ONLY),
        (5, "exports/QAA-2/notes.txt", t, 3, "abc"),
    ]
    df = spark.createDataFrame(rows, "export_id long, path string, modified_at timestamp_ntz, length long, content string")
    df.write.parquet(os.path.join(scratch, "csv_exports.parquet"))
    return scratch


def test_read_plants_csv_binds_by_name(spark, export_root):
    got = {(r.export_id, r.line_no): r for r in snapshots.read_plants_csv(spark, export_root).collect()}
    assert len(got) == 3 + 2 + 2
    assert got[(1, 2)].Output_MW == "see note" and got[(1, 2)].Source is None
    assert got[(2, 1)].Name == "Reordered" and got[(2, 1)].Output_MW == "7.5" and got[(2, 1)].Source is None
    assert got[(2, 2)].Output_MW is None and got[(2, 2)].Method is None
    assert got[(1, 3)].Operator == "Ünïcode" and got[(1, 1)].area == "QAA-1"


def test_required_columns_reject_files(spark, export_root, scratch):
    got = snapshots.read_plants_csv(spark, export_root, require=("Source",), report_path=f"{scratch}/report")
    assert {r.export_id for r in got.collect()} == {1}
    report = {r.export_id: list(r.Missing) for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report == {2: ["Source"], 3: ["Source"]}


def test_latest_snapshot_and_validation(spark, export_root):
    latest = {r.area: r.export_id for r in snapshots.read_latest_snapshot(spark, export_root).collect()}
    assert latest == {"QAA-1": 1, "QAA-2": 3}
    report = {r.export_id: r for r in snapshots.csv_export_validation(spark, export_root).collect()}
    assert report[1].Status == "ok" and report[1].Bad_MW == 1 and report[1].Rows == 3 and report[1].Length_OK
    assert report[3].Missing == ["Source"] and report[3].Status == "rejected" and not report[3].Length_OK
    assert report[4].Rows == 0 and report[4].Kind == "valid"
    assert report[5].Status == "skipped" and report[5].Rows is None and report[5].Missing == []
    assert report[2].Missing == ["Source"]
    # the rejected latest file of QAA-2 gives no curve rows
    assert {r.area for r in snapshots.merit_order_from_latest_export(spark, export_root).collect()} == {"QAA-1"}


def test_exports_read_back(spark, data_dir, scratch):
    plants = exports.cleaned_listing_rows(distinct_records(spark, f"{data_dir}/sf0.001"))
    plants.write.parquet(f"{scratch}/plants")
    plants = spark.read.parquet(f"{scratch}/plants")
    written = exports.export_all(spark, plants, f"{scratch}/csv").collect()
    full = [w for w in written if w.Kind == "full"]
    listing = full[0]
    back = (spark.read.schema(plants.schema).options(header="true", multiLine="true", escape='"',
                                                     timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(listing.path))
    mine = plants.where((F.col("area") == listing.area) & (F.col("snapshot_at") == listing.snapshot_at))
    assert back.count() == listing.Rows == mine.count()
    empty_as_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in mine.dtypes]
    assert back.exceptAll(mine.select(*empty_as_null)).isEmpty()
    assert sum(w.Rows for w in written if w.Kind == "valid") == rec.valid_plants(plants).count()
    assert {w.Kind for w in written} == {"full", "valid", "stack"}


def test_cleaned_rows_lie_together_by_listing(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(i % 600, f"QAA-{i % 2}", at, "Dam", "A", "1 MW", "hydro", "dam", None, None) for i in range(900)]  # 300 arrive twice
    arrived = spark.createDataFrame(rows, "record_id long, area string, snapshot_at timestamp_ntz, Name string, Operator string, "
                                          "Output string, Source string, Method string, plant_url string, wikidata_url string")
    conf = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        places = exports.cleaned_listing_rows(arrived).select("record_id", "area", F.spark_partition_id().alias("place")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(r.record_id for r in places) == list(range(600))
    for area in ("QAA-0", "QAA-1"):
        assert 1 < len({r.place for r in places if r.area == area}) <= exports.SPREAD


def test_valid_export_is_header_only_when_empty(spark, scratch):
    t = dt.datetime(2025, 5, 1, 12, 0, 0)
    rows = [(1, "QAA-9", t, "x", None, None, None, None, None, "junk", None)]
    plants = spark.createDataFrame(rows, "record_id long, area string, snapshot_at timestamp_ntz, Name string, "
                                   "Operator string, Source string, Method string, plant_url string, "
                                   "wikidata_url string, Output_Raw string, Output_MW double")
    written = {w.Kind: w for w in exports.export_all(spark, plants, f"{scratch}/csv").collect()}
    assert "stack" not in written and written["valid"].Rows == 0
    folder = written["valid"].path.replace("file:", "")
    texts = [open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("part-")]
    assert texts == [",".join(rec.VALID_COLUMNS) + "\n"]


def test_quarantined_files_are_skipped(spark, export_root, scratch):
    quarantine = f"{scratch}/quarantine"
    snapshots.csv_export_validation(spark, export_root, quarantine_path=quarantine)
    assert {r.export_id for r in spark.read.parquet(quarantine).collect()} == {2, 3}
    read = snapshots.read_plants_csv(spark, export_root, quarantine_path=quarantine)
    assert {r.export_id for r in read.collect()} == {1}
    latest = snapshots.read_latest_snapshot(spark, export_root, quarantine_path=quarantine)
    assert {r.area for r in latest.collect()} == {"QAA-1"}


def test_reports_of_latest_exports(spark, export_root, scratch):
    listed = [(r.area, r.path[-19:-4], r.Rank) for r in snapshots.list_snapshots(spark, export_root, n=1).orderBy("area").collect()]
    assert listed == [("QAA-1", "20250101_000000", 1), ("QAA-2", "20250101_000000", 1)]
    summary = {r.area: r for r in snapshots.summarize_latest_snapshot(spark, export_root, scratch).collect()}
    assert (summary["QAA-1"].Rows, summary["QAA-1"].Valid, summary["QAA-1"].Min_MW, summary["QAA-1"].Max_MW) == (3, 2, 0.001, 5.0)
    assert (summary["QAA-2"].Rows, summary["QAA-2"].Valid, summary["QAA-2"].Total_MW) == (2, 1, 7.5)
    first = spark.read.parquet(f"{scratch}/first_records").collect()
    assert len(first) == 5 and {(r.area, r.Name) for r in first if r.line_no == 1} == {("QAA-1", "Dam, upper"), ("QAA-2", "Reordered")}
    counts = {(r.area, r.Source) for r in spark.read.parquet(f"{scratch}/source_counts").collect()}
    assert {("QAA-1", "hydro"), ("QAA-1", "solar")} <= counts
    chart = snapshots.stack_chart_from_latest(spark, export_root, f"{scratch}/rejected").orderBy("Rank").collect()
    assert [(r.area, r.Missing) for r in spark.read.parquet(f"{scratch}/rejected").collect()] == [("QAA-2", ["Source"])]
    assert [(r.area, r.Source, r.Rank) for r in chart] == [("QAA-1", "hydro", 1), ("QAA-1", "solar", 2)]
    found = snapshots.search_latest_snapshot(spark, export_root, "HYDRO").collect()
    assert [(r.export_id, r.line_no, r.Name) for r in found] == [(1, 1, "Dam, upper")]
    shown = {(r.area, r.Kind, r.line_no, r.Name) for r in snapshots.preview_latest_exports(spark, export_root, n=1).collect()}
    assert shown == {("QAA-1", "full", 1, "Dam, upper"), ("QAA-2", "full", 1, "Reordered")}


def test_records_of_long_files_are_passed_on_in_parts():
    files = pa.RecordBatch.from_pylist([{"export_id": i, "content": "Name\n" + "x\n" * 4500} for i in range(2)])
    parsed = list(_parse_batches([files]))
    assert max(p.num_rows for p in parsed) <= 2000
    assert [(r["export_id"], r["line_no"]) for p in parsed for r in p.to_pylist()] == [(i, n) for i in range(2) for n in range(4501)]
