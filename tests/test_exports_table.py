import datetime as dt

from pyspark.sql import functions as F

from voltframe.plans import own_exports


def test_filters_give_the_same_rows_and_open_only_matching_files(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    everything = own_exports.plant_exports(spark, root, None, None, target=scratch)
    rows = everything.collect()
    one = rows[0]
    for area, kind, at in ((one.area, "valid", None), (None, "full", one.snapshot_at), (one.area, None, one.snapshot_at),
                           ("none", None, None), (None, "other", None), (None, None, dt.datetime(1999, 1, 1))):
        found = own_exports.plant_exports(spark, root, area, kind, at, target=scratch).collect()
        assert sorted(map(repr, found)) == sorted(repr(r) for r in rows if area in (None, r.area) and kind in (None, r.Kind) and at in (None, r.snapshot_at))
    plan = own_exports.exports_table(spark, f"{scratch}/csv").where((F.col("area") == one.area) & (F.col("Kind") == "valid"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Scan csv") == 1 and "PartitionFilters: [isnotnull(" in text
