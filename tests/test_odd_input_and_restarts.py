"""Odd markup in stored pages, ties in rankings, and jobs that go on where an earlier call stopped."""

import os

import pytest
from pyspark.sql import functions as F

from voltframe.operators import stack
from voltframe.operators.components import connected_components
from voltframe.plans import exports, history, merit, snapshots, streams


def test_equal_sums_rank_by_name(spark):
    rows = [("a", "B", "s", 1.54), ("a", "B", "s", 0.1), ("a", "A", "s", 1.64)]
    plants = spark.createDataFrame(rows, "area string, Operator string, Source string, Output_MW double")
    assert {r.Operator: r.Rank for r in stack.operator_capacity(plants).collect()} == {"A": 1, "B": 2}
    by_source = stack.capacity_by_source(plants.withColumn("Source", F.col("Operator")), by=("area",))
    assert {r.Source: r.Rank for r in by_source.collect()} == {"A": 1, "B": 2}


def test_long_chain_is_one_component(spark):
    chain = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain, "a", "b")
    assert found.count() == 2001 and found.select("component").distinct().collect() == [(0,)]


@pytest.mark.parametrize("job", [exports.export_listings_incremental, history.plant_master_upsert, streams.stream_power_stack])
def test_second_call_with_the_same_target_changes_nothing(spark, data_dir, scratch, job):
    root = os.path.join(data_dir, "sf0.001")
    first = sorted(map(str, job(spark, root, target=f"{scratch}/state").collect()))
    assert sorted(map(str, job(spark, root, target=f"{scratch}/state").collect())) == first


def test_latest_export_reports(spark, scratch):
    def table(name, rows):
        spark.createDataFrame(rows, "export_id long, path string, modified_at timestamp_ntz, length long, content string").write.parquet(f"{scratch}/{name}.parquet")

    from datetime import datetime
    day = [datetime(2025, 1, d) for d in range(1, 6)]
    path = "exports/{}/plants_full_20250101_00000{}.csv"
    good = "Name,Output_MW,Source\n" + "".join(f"p{i},{i},{'hydro' if i % 3 else 'wind'}\n" for i in range(12))
    table("csv_exports", [(1, path.format("A-1", 1), day[0], 1, "Name,Source\nx,wind\n"), (2, path.format("A-1", 2), day[1], 1, good), (3, path.format("B-1", 1), day[1], 1, "Name,source\nq,\n")])
    table("legacy_exports", [(9, path.format("A-1", 3), day[3], 1, "Output_MW ,Source\n"), (8, path.format("C-1", 3), day[3], 1, "")])
    got = {r.area: (r.export_id, r.Missing) for r in snapshots.latest_export_rejections(spark, scratch).collect()}
    assert got == {"A-1": (9, ["Output_MW"]), "B-1": (3, ["Output_MW", "Source"]), "C-1": (8, ["Output_MW", "Source"])}
    counts = {(r.area, r.Source): (r.Plants, r.Rank) for r in snapshots.latest_source_counts(spark, scratch).collect()}
    assert counts == {("A-1", "hydro"): (8, 1), ("A-1", "wind"): (4, 2)}
    records = sorted((r.area, r.line_no, r.Name, r.Source) for r in snapshots.latest_first_records(spark, scratch).collect())
    assert records == [("A-1", i + 1, f"p{i}", "hydro" if i % 3 else "wind") for i in range(10)] + [("B-1", 1, "q", None)]


def test_shares_of_a_curve_add_up(spark, data_dir):
    rows = merit.merit_order_latest_by_fuel_share(spark, os.path.join(data_dir, "sf0.001")).collect()
    areas = {r.area for r in rows if r.Share is not None}
    assert areas
    for area in areas:
        own = [r for r in rows if r.area == area]
        assert sum(r.Share for r in own) == pytest.approx(1, abs=1e-6)
        assert max(own, key=lambda r: r.Rank).Cum_Share == pytest.approx(1, abs=1e-6)
