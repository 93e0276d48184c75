import glob

import pytest

from voltframe.operators import search_index as index
from voltframe.operators.search import SEARCHABLE, search_records

SCHEMA = "record_id long, area string, " + ", ".join(f"{c} string" for c in SEARCHABLE)
ROWS = [(1, "A", "Kraftwerk Ö1", "Op", "1 MW", "Gas; oil", None, "u/1", None), (2, "A", "line\nbreak", None, "2 GW", "biogas", "x", None, "w/2"),
        (3, "B", "ab", "", "", "", "", "", ""), (4, None, None, None, None, None, None, None, None), (5, "B", "a+b (c)", "Op", "5 kW", "gas", "x", "u/5", None)]
TERMS = ["gas", "^gas", "gw$", "a", "", "Ö1", "KRAFTWERK", "kraftwerk ö?1", "break|zzz", "zzz|", r"\d", "a\\+b", "(gas|oil)$", "li.e", "gass*", "gas+;", "nothing here", "^$"]


@pytest.mark.parametrize("runs", [1, 3])
def test_every_pattern_finds_what_a_full_search_finds(spark, scratch, runs):
    records = spark.createDataFrame(ROWS + ROWS[:1], SCHEMA)
    for run in range(runs):
        index.add_records(records.where(f"record_id % {runs} <= {run}"), f"{scratch}/index")
    for term in TERMS:
        found = [r.record_id for r in index.search(spark, f"{scratch}/index", term).collect()]
        assert sorted(found) == sorted(r.record_id for r in search_records(records, term).collect()), term


def test_adding_again_changes_nothing_and_stopped_runs_are_ignored(spark, scratch):
    records, folder = spark.createDataFrame(ROWS, SCHEMA), f"{scratch}/index"
    assert index.search(spark, folder, "gas").count() == 0
    index.add_records(records, folder)
    index.add_records(records, folder)
    assert spark.read.parquet(f"{folder}/v=2/records").count() == 0
    spark.createDataFrame([(9, "Z", "gas", "gas", 1)], "record_id long, area string, Name string, text string, part int").write.parquet(f"{folder}/v=3/entries")
    assert {r.record_id for r in index.search(spark, folder, "gas").collect()} == {1, 2, 5}


def test_rare_term_opens_few_files(spark, scratch):
    rows = [(i, "A", f"plant {i}", "operator", f"{i} MW", "hydro", "dam", f"u/{i}", None) for i in range(500)] + [(999, "A", "xylophone", *[None] * 6)]
    index.add_records(spark.createDataFrame(rows, SCHEMA), f"{scratch}/index")
    entries = spark.read.parquet(f"{scratch}/index/v=1/entries")
    (own,) = {r.part for r in entries.where("text = 'xylophone'").collect()}
    others = [f for f in glob.glob(f"{scratch}/index/v=1/entries/part=*") if not f.endswith(f"part={own}")]
    for folder in others:  # deliberately broken files: a search that opens them fails
        with open(f"{folder}/broken.parquet", "w") as file:
            file.write("no Parquet")
    assert len(others) > 10
    assert [r.record_id for r in index.search(spark, f"{scratch}/index", "xylo").collect()] == [999]


def test_letters_are_stored_once_for_each_part(spark, scratch):
    rows = [(i, "A", f"plant {i}", "operator", f"{i} MW", "hydro", "dam", f"https://plants.example/{i}", None) for i in range(300)]
    index.add_records(spark.createDataFrame(rows, SCHEMA), f"{scratch}/index")
    runs = spark.read.parquet(f"{scratch}/index/v=1/runs")
    assert runs.where("run = 'pla'").count() <= index.PARTS
    assert [r.record_id for r in index.search(spark, f"{scratch}/index", "example/123$").collect()] == [123]


def test_needed_letters():
    assert index.needed_letters("kraftwerk 1") == ["kraftwerk 1"]
    assert index.needed_letters("diesel|geo.thermal$") == ["diesel", "thermal"]
    assert index.needed_letters("ab*cdef+gh?") == ["cdef"]
    assert index.needed_letters("gas|oi") is index.needed_letters("[gas]") is index.needed_letters("") is index.needed_letters("gab??") is None
