"""Data-quality jobs over plant records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from voltframe.functions.capacity import megawatts
from voltframe.operators import quality
from voltframe.operators import records as rec
from voltframe.plans.records import _latest_plants, _plants
from voltframe.sources.tables import distinct_records, records


def parse_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.parse_quality(_plants(spark, root))


def parse_quality_by_area(spark: SparkSession, root: str) -> DataFrame:
    return quality.parse_quality(_plants(spark, root), by=("area",)).transform(quality.rank_worst)


def raw_output_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_output_profile(_plants(spark, root))


def rejected_texts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records whose non-null capacity text does not parse.  The
    filter runs before the de-duplication (copies are identical, so the
    order does not change the result) and only rejected rows are shuffled."""
    raw = records(spark, root, ["record_id", "Output"])
    failed = raw.where(F.col("Output").isNotNull() & megawatts("Output").isNull())
    return failed.transform(rec.dedupe_records).withColumn("Output_MW", F.lit(None).cast("double"))


def top_rejected_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.top_rejected_values(rejected_texts(spark, root))


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_report(records(spark, root, ["area", "record_id"]))


def capacity_unit_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.unit_profile(_plants(spark, root)).select("area", "unit", "Records", "Share")


def listing_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.listing_inventory(_plants(spark, root, ["plant_url", "ingested_at"]))


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return quality.preview(records(spark, root), n)


def rejected_plants(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return quality.rejected_plants(records(spark, root), n)


def capacity_reading_range(spark: SparkSession, root: str) -> DataFrame:
    """How far each fuel's current capacity could be overstated by decimal separators read as thousands separators."""
    return quality.capacity_reading_range(_latest_plants(spark, root))


def capacity_misreadings(spark: SparkSession, root: str) -> DataFrame:
    """Records whose capacity contradicts the plant's other listings."""
    plants = distinct_records(spark, root, ["area", "snapshot_at", "Output", "plant_url"]).transform(rec.with_capacity)
    return quality.capacity_misreadings(plants)
