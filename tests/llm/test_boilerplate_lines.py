from collections import defaultdict
import random

from voltframe.llm.boilerplate_lines import boilerplate_lines

SHARED = "All rights reserved worldwide."
PASSAGE = " ".join(f"word{i}" for i in range(60))


def test_only_lines_spread_over_sites_go(spark):
    rows = [(i, f"own line {i} here\n  {SHARED}\nIt.", f"s{i}") for i in range(6)]
    rows += [(10 + i, f"one site only line\nother text number {i}", "s0") for i in range(9)]
    rows += [(20 + i, f"{PASSAGE}\nbody of text {i}", f"s{i}") for i in range(3)]
    rows += [(30, SHARED, "s9"), (31, None, None), (32, "", "x"), (None, SHARED, "x"), (33, f"a b c d\n{SHARED}\n\n{SHARED}", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, at int")
    got = boilerplate_lines(docs)
    assert got.columns == ["doc_id", "text", "source", "at", "removed_lines"]
    texts = {r.doc_id: r.text for r in got.collect()}
    want = {i: t for i, t, _ in rows}
    want.update({i: f"own line {i} here\nIt." for i in range(1, 6)})
    want.update({21: "body of text 1", 22: "body of text 2", 33: "a b c d\n"})
    assert texts == want


def test_sketches_agree_with_exact_counts_around_the_limit(spark):
    rows = [(site * 100 + n, f"line on {n} sites\nunique {site} {n} words", f"site{site}") for n in range(1, 40) for site in range(n)]
    got = boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id % 100 for r in got if r.removed_lines} == set(range(6, 40))


def test_rows_that_repeat_an_id_keep_their_own_lines(spark):
    rows = [(i, f"text {i}\n{SHARED}", f"s{i}") for i in range(8)] + [(7, "good line one\ngood line two\ngood line three", "s7")]
    got = boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.text for r in got if r.doc_id == 7) == ["good line one\ngood line two\ngood line three", "text 7"]


def test_equals_a_plain_count_of_sites(spark):
    rng = random.Random(6)
    pool = [f"common line number {i}" for i in range(12)]
    rows = [(i, "\n".join([f"own words of {i}", *rng.choices(pool, [2 ** -k for k in range(12)], k=4)]), f"s{rng.randrange(15)}") for i in range(200)]
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for line in text.split("\n"):
            sites[line].add(site)
            first.setdefault(line, i)
    want = {i: "\n".join(x for x in text.split("\n") if len(sites[x]) < 6 or first[x] == i) for i, text, _ in rows}
    got = boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_empty_table(spark):
    assert boilerplate_lines(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
