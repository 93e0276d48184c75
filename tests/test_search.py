"""Search semantics on a small record table made up for the test."""

from voltframe.operators import search

COLUMNS = ("record_id long, area string, Name string, Operator string, Output string, Source string, "
           "Method string, plant_url string, wikidata_url string")
ROWS = [
    (1, "A", "Plant One", "Op", "5 MW", "gas", None, None, None),
    (2, "A", "Plant Two", "Op", "1000 kW", "gas; oil", None, None, None),
    (3, "B", "Plant Three", "Op", "2 MW", "biogas", None, None, None),
    (4, "B", "NUCLEAR Site", None, None, None, None, None, None),
    (4, "B", "NUCLEAR Site", None, None, None, None, None, None),
    (5, "B", "Hydro Works", "Op", "1 MW", "hydro;solar", "run-of-the-river", None, None),
]


def _records(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def _ids(df):
    return sorted(r.record_id for r in df.collect())


def test_anchored_regex_on_one_column(spark):
    assert _ids(search.search_records(_records(spark), "^gas", "Source")) == [1, 2]


def test_case_is_ignored_and_copies_count_once(spark):
    assert _ids(search.search_records(_records(spark), "nuclear", None)) == [4]


def test_unknown_column_searches_all(spark):
    assert _ids(search.search_records(_records(spark), "1000", "Output_Text")) == [2]


def test_nulls_never_match(spark):
    assert _ids(search.search_records(_records(spark), "nan", "Source")) == []


def test_match_counts_per_area(spark):
    got = {r.area: (r.Total, r.Matches) for r in search.search_match_count(_records(spark), "hydro").collect()}
    assert got == {"A": (2, 0), "B": (3, 1)}


def test_batch_counts(spark):
    terms = [("gas", "Source"), ("kw", "Output"), ("zzz", None)]
    got = {(r.term, r.area): r.Matches for r in search.search_terms_batch(_records(spark), terms).collect()}
    assert got == {("gas", "A"): 2, ("gas", "B"): 1, ("kw", "A"): 1}


def test_key_columns(spark):
    assert search.key_columns(_records(spark), ["Source", "Missing", "Name"]).columns == ["Source", "Name"]
