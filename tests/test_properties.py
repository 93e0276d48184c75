"""Laws of the curve and stack jobs on generated inputs (made up for the test)."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from voltframe.operators import merit, stack
from voltframe.sources.tables import spread

FUELS = ["hydro", " Hydro ", "solar", "wind", "gas", "battery", "nan", "", None, "coal;gas", "reservoir"]
METHODS = ["run-of-the-river", "water-storage", "water-pumped-storage", None, "x"]
CAPS = ["1", "2.5", " 10 ", "n/a", None, "0", "1e2", "-3"]

plant_rows = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(FUELS),
                                st.sampled_from(METHODS), st.sampled_from(CAPS)), min_size=1, max_size=40)


def _plant_list(spark, rows):
    data = [(i, a, s, m, c) for i, (a, s, m, c) in enumerate(rows)]
    return spark.createDataFrame(data, "plant_id long, area string, Source string, Method string, Output_MW string")


@settings(max_examples=15, deadline=None)
@given(plant_rows)
def test_curve_ends_at_included_capacity(spark, rows):
    priced = merit.priced_plants(_plant_list(spark, rows))
    curve = merit.merit_order(priced, by=("area",)).collect()
    blocks = merit.exclude_blocks(merit.aggregate_blocks(priced, by=("area",))).collect()
    for area in {r.area for r in blocks}:
        last = max((r for r in curve if r.area == area), key=lambda r: r.Rank)
        assert last.CumCapacity == pytest.approx(sum(b.Output_MW for b in blocks if b.area == area))
        ranks = sorted(r.Rank for r in curve if r.area == area)
        assert ranks == list(range(1, len(ranks) + 1))


@settings(max_examples=15, deadline=None)
@given(plant_rows)
def test_segments_touch_and_partitioning_does_not_matter(spark, rows):
    plants = (_plant_list(spark, rows).withColumn("snapshot_at", F.lit(None).cast("timestamp_ntz"))
              .withColumn("Output_MW", F.col("Output_MW").try_cast("double")))
    by = ("area",)
    seg = stack.stack_segments(stack.capacity_by_source(plants, by), by).collect()
    for area in {r.area for r in seg}:
        rs = sorted((r for r in seg if r.area == area), key=lambda r: r.Rank)
        assert rs[0].Bottom_MW == 0
        assert all(a.Top_MW == b.Bottom_MW for a, b in zip(rs, rs[1:]))
        assert rs[-1].Top_MW == pytest.approx(rs[-1].Listing_MW)
    once = sorted(map(tuple, stack.power_stack(plants, by).collect()), key=repr)
    spread_out = sorted(map(tuple, stack.power_stack(plants.repartition(7), by).collect()), key=repr)
    assert once == spread_out


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(10).coalesce(1)
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide).rdd.getNumPartitions() == cores * 2
