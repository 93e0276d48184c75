"""Approximate aggregates for cheap variety and distribution figures.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
which merge map-side, so even a hot area sends one small sketch per task.
Sketches are not exact for small counts, so groups whose estimate is small
(below ``exact_below``) are recounted exactly: by definition they hold few
distinct values, so the recount's shuffle is small.
Frequent texts come from a frequent-items sketch (``approx_top_k``) of bounded size.
Percentiles use Spark's Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, key: str, value: str, rsd: float, exact_below: int = 150) -> DataFrame:
    """Per ``key``: an estimate of distinct non-null ``value`` within ``rsd``
    relative standard deviation; exact where the estimate is small."""
    est = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(key)
    exact = (df.join(small, key, "left_semi").where(F.col(value).isNotNull())
             .select(key, value).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, key, "left")
            .select(key, F.when(F.col("_est") < exact_below, F.coalesce("_exact", F.lit(0)))
                    .otherwise(F.col("_est")).alias("estimate")))


def approx_distinct_outputs(records: DataFrame) -> DataFrame:
    """Per area: exact distinct records and an estimate (5% allowed) of distinct capacity texts."""
    rows = records.groupBy("area").agg(F.count_distinct("record_id").alias("Rows"))
    est = distinct_estimate(records, "area", "Output", rsd=0.01)
    return rows.join(est, "area").select("area", "Rows", F.col("estimate").alias("Distinct_Approx"))


def approx_distinct_plants(records: DataFrame) -> DataFrame:
    """Per area: exact number of listings and an estimate (2% allowed) of distinct plants."""
    listings = records.groupBy("area").agg(F.count_distinct("snapshot_at").alias("Listings"))
    est = distinct_estimate(records, "area", "plant_url", rsd=0.004)
    return listings.join(est, "area").select("area", "Listings", F.col("estimate").alias("Plants_Approx"))


def top_texts(df: DataFrame, value: str, k: int = 10, tracked: int = 20_000) -> DataFrame:
    """The k most frequent non-null texts with estimated counts, ties by text.

    Each task keeps one sketch of at most ``tracked`` texts and only sketches are
    merged, however many texts there are.  Counts are exact while all distinct texts fit; beyond that
    they are off by at most about 3.5 / ``tracked`` of the rows (0.02% as set).
    """
    top = df.where(F.col(value).isNotNull()).agg(F.expr(f"approx_top_k({value}, {tracked // 2}, {tracked})").alias("_top"))
    found = top.select(F.inline("_top")).select(F.col("item").alias(value), F.col("count").alias("Records_Approx"))
    ranked = Window.partitionBy().orderBy(F.desc("Records_Approx"), F.asc(value))
    return (found.orderBy(F.desc("Records_Approx"), F.asc(value)).limit(k)
            .withColumn("Rank", F.row_number().over(ranked).cast("int")))


def capacity_percentiles(plants: DataFrame, by: list[str], accuracy: int = 10000) -> DataFrame:
    """N and approximate P50, P90, P99 of Output_MW per group (rank error
    about 1/accuracy of N)."""
    mw = F.col("Output_MW")
    q: Column = F.percentile_approx(mw, [0.5, 0.9, 0.99], accuracy)
    return (plants.where(mw.isNotNull() & F.col("Source").isNotNull())
            .groupBy(*by).agg(F.count(F.lit(1)).alias("N"), q.alias("_q"))
            .select(*by, "N", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"),
                    F.col("_q")[2].alias("P99")))
