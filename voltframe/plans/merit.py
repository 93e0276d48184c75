"""Merit-order jobs over the flat plant list and the latest listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.capacity import megawatts
from voltframe.functions.matching import matches_term
from voltframe.operators import merit
from voltframe.operators import records as rec
from voltframe.sources.tables import plant_list, records


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return merit.priced_plants(plant_list(spark, root))


def primary_tags(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root).select("plant_id", "CleanSource", "Method_clean")


def classify_hydro(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root).select("plant_id", "Hydro_Type")


def assign_blocks(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root).select("plant_id", "Block")


def assign_marginal_cost(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root).select("plant_id", "MarginalCost")


def coerce_capacity(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root).select("plant_id", merit.F.col("MW").alias("Output_MW"))


def label_blocks(spark: SparkSession, root: str) -> DataFrame:
    return merit.label_blocks(_priced(spark, root))


def aggregate_blocks(spark: SparkSession, root: str) -> DataFrame:
    return merit.aggregate_blocks(_priced(spark, root))


def excluded_capacity(spark: SparkSession, root: str) -> DataFrame:
    return merit.excluded_capacity(merit.aggregate_blocks(_priced(spark, root)))


def merit_order(spark: SparkSession, root: str) -> DataFrame:
    return merit.merit_order(_priced(spark, root)).select(
        "Source", "Output_MW", "MarginalCost", "CumCapacity", "Rank")


def supply_curve_steps(spark: SparkSession, root: str) -> DataFrame:
    return merit.supply_curve_steps(merit.merit_order(_priced(spark, root)))


def merit_order_by_area(spark: SparkSession, root: str) -> DataFrame:
    return merit.merit_order(_priced(spark, root), by=("area",)).select(
        "area", "Source", "Output_MW", "MarginalCost", "CumCapacity", "Rank")


def plant_lookup_by_name(spark: SparkSession, root: str, term: str = "wasserkraftwerk") -> DataFrame:
    return (_priced(spark, root).where(matches_term("Name", term))
            .select("plant_id", "area", "Name", "Source", merit.F.col("MW").alias("Output_MW"), "Block"))


def merit_order_from_records(spark: SparkSession, root: str) -> DataFrame:
    """Supply curve per area from its latest listing's scraped records; the
    block's first row by record_id fixes its cost."""
    cols = ["record_id", "area", "snapshot_at", "Output", "Source", "Method"]
    latest = rec.latest_listing(records(spark, root, cols)).transform(rec.dedupe_records)
    priced = merit.with_blocks(latest).withColumn("MW", megawatts("Output"))
    curve = merit.merit_order(priced, by=("area", "snapshot_at"), order_col="record_id")
    return curve.select("area", "snapshot_at", "Source", "Output_MW", "MarginalCost", "CumCapacity", "Rank")


def merit_order_latest_by_fuel_share(spark: SparkSession, root: str) -> DataFrame:
    """Each block's share of its area's current supply curve, and the share up to and with it; null if the curve is empty of capacity."""
    total = F.sum("Output_MW").over(Window.partitionBy("area"))
    whole = F.when(total != 0, total)
    return merit_order_from_records(spark, root).select(
        "area", "Source", "MarginalCost", (F.col("Output_MW") / whole).alias("Share"), (F.col("CumCapacity") / whole).alias("Cum_Share"), "Rank")
