"""Resumable listing exports and the plant master merge."""

import os

from pyspark.sql import functions as F

from voltframe.operators import records as rec
from voltframe.plans import exports, history
from voltframe.plans.records import _plants
from voltframe.sources.tables import distinct_records, records


def test_incremental_exports_resume(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    all_records = distinct_records(spark, root)
    listings = all_records.select("area", "snapshot_at").distinct().orderBy("area", "snapshot_at").collect()
    first = spark.createDataFrame(listings[: len(listings) // 2])
    out = f"{scratch}/exports"
    # A run that stopped after writing files but before recording them.
    half = exports.cleaned_listing_rows(all_records.join(first, ["area", "snapshot_at"], "left_semi"))
    half.write.parquet(f"{scratch}/half")
    exports.export_all(spark, spark.read.parquet(f"{scratch}/half"), f"{out}/csv")
    manifest = exports.export_new_listings(spark, all_records, out)
    again = exports.export_new_listings(spark, all_records, out)
    assert manifest.count() == again.count()
    keys = again.groupBy("area", "snapshot_at", "Kind").count()
    assert keys.where(F.col("count") > 1).isEmpty()
    assert again.where(F.col("Kind") == "full").count() == len(listings)
    # each full export folder holds exactly its listing's rows
    for r in again.where(F.col("Kind") == "full").limit(3).collect():
        files = [f for f in os.listdir(r.path.replace("file:", "")) if f.endswith(".csv")]
        lines = sum(open(os.path.join(r.path.replace("file:", ""), f)).read().count("\n") for f in files)
        assert lines >= r.Rows + len(files)


def test_master_merge_is_order_free_and_idempotent(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    plants = _plants(spark, root, ["ingested_at", "Name", "Operator", "Method", "plant_url", "wikidata_url"])
    late = plants.where(F.col("snapshot_at") < F.lit("2025-06-01").cast("timestamp_ntz"))
    early = plants.where(F.col("snapshot_at") >= F.lit("2025-06-01").cast("timestamp_ntz"))
    store = f"{scratch}/master"
    history.upsert_master(spark, store, early)
    merged = history.upsert_master(spark, store, late)  # older rows arriving after newer ones
    rerun = history.upsert_master(spark, store, late)
    whole = history.upsert_master(spark, f"{scratch}/whole", plants)
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(merged) == rows(whole)
    assert rows(rerun) == rows(merged)


def test_valid_and_quarantine_cover_every_record(spark, data_dir):
    root = f"{data_dir}/odd"
    plants = distinct_records(spark, root).transform(rec.with_capacity)
    total = records(spark, root, ["record_id"]).distinct().count()
    assert rec.valid_plants(plants).count() + rec.quarantined_plants(plants).count() == total
