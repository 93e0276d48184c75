"""Approximate aggregates within their error bounds, and plant components
against a plain union-find."""

import math

import pytest
from pyspark.sql import functions as F

from voltframe.operators import approx as sketches, identity
from voltframe.plans import approx, quality
from voltframe.plans.records import _latest_plants
from voltframe.sources.tables import records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    recs = records(spark, root)
    exact_out = {r.area: r.n for r in recs.groupBy("area").agg(F.count_distinct("Output").alias("n")).collect()}
    exact_rows = {r.area: r.n for r in recs.groupBy("area").agg(F.count_distinct("record_id").alias("n")).collect()}
    for r in approx.approx_distinct_outputs(spark, root).collect():
        e = exact_out[r.area]
        assert r.Rows == exact_rows[r.area]
        assert (r.Distinct_Approx == e) if e <= 100 else abs(r.Distinct_Approx - e) <= 0.05 * e
    exact_pl = {r.area: (r.p, r.l) for r in recs.groupBy("area").agg(
        F.count_distinct("plant_url").alias("p"), F.count_distinct("snapshot_at").alias("l")).collect()}
    for r in approx.approx_distinct_plants(spark, root).collect():
        p, listings = exact_pl[r.area]
        assert r.Listings == listings
        assert (r.Plants_Approx == p) if p <= 100 else abs(r.Plants_Approx - p) <= 0.02 * p


def test_percentile_ranks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    plants = _latest_plants(spark, root).where(F.col("Output_MW").isNotNull() & F.col("Source").isNotNull())
    groups = {}
    for r in plants.select("area", "Source", "Output_MW").collect():
        groups.setdefault((r.area, r.Source), []).append(r.Output_MW)
    for r in approx.approx_capacity_percentiles(spark, root).collect():
        values = sorted(groups[(r.area, r.Source)])
        n = len(values)
        assert r.N == n
        tol = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_link = {}
    for p, w in pairs:
        by_link.setdefault(w, []).append(p)
    for ps in by_link.values():
        for q in ps[1:]:
            a, b = find(ps[0]), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {n: (comp[n], size[comp[n]]) for n in nodes}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    recs = records(spark, f"{data_dir}/{scale}", ["plant_url", "wikidata_url"])
    rows = recs.collect()
    nodes = {r.plant_url for r in rows if r.plant_url is not None}
    pairs = {(r.plant_url, r.wikidata_url) for r in rows if r.plant_url and r.wikidata_url}
    want = _union_find(sorted(pairs), nodes)
    got = {r.plant_url: (r.Component, r.Component_Size) for r in identity.plant_components(recs).collect()}
    assert got == want


def test_long_chain_converges(spark):
    # p0 - w0 - p1 - w1 - ... - p7: needs several propagation rounds
    rows = [(f"p{i}", f"w{i}") for i in range(8)] + [(f"p{i + 1}", f"w{i}") for i in range(7)] + [("q", None)]
    df = spark.createDataFrame(rows, "plant_url string, wikidata_url string")
    got = {r.plant_url: (r.Component, r.Component_Size) for r in identity.plant_components(df).collect()}
    assert got["p7"] == ("p0", 8) and got["q"] == ("q", 1)


def test_top_texts(spark):
    few = spark.createDataFrame([(t,) for t in ["b", "a", "c", "a", "b", None, "d"]], "t string")
    assert [tuple(r) for r in sketches.top_texts(few, "t", 3).orderBy("Rank").collect()] == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]
    assert sketches.top_texts(few.where("t IS NULL"), "t").collect() == []
    # 100,000 texts seen once and ten frequent ones, more than a sketch tracks
    rows = 100_000 + 500 * sum(range(1, 11))
    many = spark.range(100_000).selectExpr("concat('x', id) AS t").union(
        spark.range(1, 11).selectExpr("explode(array_repeat(concat('top', id), cast(500 * id AS int))) AS t"))
    got = {r.t: r.Records_Approx for r in sketches.top_texts(many.repartition(6), "t").collect()}
    assert set(got) == {f"top{i}" for i in range(1, 11)}
    assert all(abs(n - 500 * int(t[3:])) <= rows / 1000 for t, n in got.items())


def test_top_rejected_values_match_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = [tuple(r) for r in quality.top_rejected_values(spark, root).select("Output", "Records", "Rank").orderBy("Rank").collect()]
    assert exact and [tuple(r) for r in approx.approx_top_rejected_values(spark, root).orderBy("Rank").collect()] == exact
