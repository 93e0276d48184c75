"""Streams restarted part-way give the batch result."""
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
import pytest

from oracle import assert_same
from voltframe.operators import quality, stack
from voltframe.operators.detection import clean_plants
from voltframe.plans.records import _plants
from voltframe.sources.tables import read_table
from voltframe.streaming import demand as demand_stream
from voltframe.streaming import pages as page_stream
from voltframe.streaming import records as record_stream


def _split_source(spark, df, folder, order):
    """Write the table as two files in arrival order: first half, second half."""
    w = Window.orderBy(*order)
    numbered = df.withColumn("_n", F.row_number().over(w))
    half = df.count() // 2
    os.makedirs(folder, exist_ok=True)
    numbered.where(F.col("_n") <= half).drop("_n").coalesce(1).write.parquet(f"{folder}/a")
    numbered.where(F.col("_n") > half).drop("_n").coalesce(1).write.parquet(f"{folder}/b")


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)
    return rows(a) == rows(b)


def test_record_streams_resume(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    recs = read_table(spark, root, "plant_records")
    _split_source(spark, recs, f"{scratch}/parts", ["ingested_at", "record_id"])
    schema = recs.schema
    first = f"{scratch}/parts/a/*.parquet"
    both = f"{scratch}/parts/*/*.parquet"
    for source in (first, both):  # a stop after the first file, then a restart
        cleaned = record_stream.clean_records_to_table(spark, source, schema, f"{scratch}/clean", f"{scratch}/c1")
        stacked = record_stream.power_stack_stream(spark, source, schema, f"{scratch}/stack", f"{scratch}/c2")
        counts = record_stream.parse_quality_stream(spark, source, schema, f"{scratch}/pq", f"{scratch}/c3")
    distinct = recs.select("record_id").distinct().count()
    assert cleaned.count() == distinct and cleaned.select("record_id").distinct().count() == distinct
    assert _same(stacked, stack.power_stack(_plants(spark, root)))
    assert _same(counts, quality.parse_quality(_plants(spark, root)))


def test_demand_stream_sets_late_readings_aside(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    readings = read_table(spark, root, "demand_readings")
    _split_source(spark, readings, f"{scratch}/parts", [F.desc("reported_at"), "reading_id"])
    for source in (f"{scratch}/parts/b/*.parquet", f"{scratch}/parts/*/*.parquet", f"{scratch}/parts/*/*.parquet"):
        hours = demand_stream.hourly_demand(spark, source, readings.schema, f"{scratch}/corrections", f"{scratch}/ck")
    assert_same(hours, root, demand_stream.STREAM_HOURLY_DEMAND_SQL)
    late = "reported_at >= hour_at + interval 6 hours and not isnan(Demand_MW) and abs(Demand_MW) < double('infinity')"
    assert _same(spark.read.parquet(f"{scratch}/corrections"), readings.where(late))


def test_streams_without_files(spark, data_dir, scratch):
    pages = read_table(spark, f"{data_dir}/odd", "stat_pages")
    os.makedirs(f"{scratch}/none")
    fetches = page_stream.newest_fetches(spark, f"{scratch}/none", pages.schema, f"{scratch}/ck")
    assert page_stream.current_rows(fetches).count() == page_stream.current_capacity(fetches).count() == 0
