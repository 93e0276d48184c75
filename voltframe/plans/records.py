"""Jobs over plant records: cleaning, listings and the power stack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators import as_of
from voltframe.operators import records as rec
from voltframe.operators import stack
from voltframe.session import run_folder
from voltframe.sources.tables import RECORD_COLUMNS, distinct_records, read_table, records

PLANT_COLUMNS = ["record_id", "area", "snapshot_at", "Output", "Source"]


def _plants(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """Distinct records with MW and the normalised Source; only needed columns read."""
    cols = PLANT_COLUMNS + [c for c in (extra or []) if c not in PLANT_COLUMNS]
    return (distinct_records(spark, root, cols).transform(rec.with_capacity)
            .transform(rec.normalize_text))


def _latest_plants(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """The latest listing of each area, filtered before de-duplication so only
    those rows are shuffled."""
    cols = PLANT_COLUMNS + [c for c in (extra or []) if c not in PLANT_COLUMNS]
    latest = rec.latest_listing(records(spark, root, cols))
    return latest.transform(rec.dedupe_records).transform(rec.with_capacity).transform(rec.normalize_text)


def dedupe_plant_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated records as a table and return it."""
    out = f"{run_folder(spark, 'dedupe_plant_records')}/plant_records"
    records(spark, root).transform(rec.dedupe_records).write.parquet(out)
    return spark.read.parquet(out).select(*RECORD_COLUMNS)


def normalize_capacity(spark: SparkSession, root: str) -> DataFrame:
    return rec.normalize_capacity(records(spark, root, ["record_id", "Output"]))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    cols = ["record_id", "Name", "Operator", "Source", "Method"]
    return distinct_records(spark, root, cols).transform(rec.normalize_text).select(*cols)


def latest_listing_per_area(spark: SparkSession, root: str) -> DataFrame:
    return rec.latest_listing(records(spark, root)).transform(rec.dedupe_records).select(*RECORD_COLUMNS)


def valid_plants(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned records once, split by whether the capacity parsed:
    ``capacity=parsed`` is the valid table and ``capacity=missing`` the quarantine, both
    with the same columns.  Returns the valid table."""
    folder = f"{run_folder(spark, 'valid_plants')}/plants"
    cleaned = (distinct_records(spark, root).transform(rec.with_capacity)
               .transform(rec.normalize_text).select(*rec.VALID_COLUMNS))
    split = cleaned.withColumn(
        "capacity", F.when(F.col("Output_MW").isNotNull(), "parsed").otherwise("missing"))
    split.write.partitionBy("capacity").parquet(folder)
    stored = spark.read.schema(split.schema).parquet(folder)
    return stored.where(F.col("capacity") == "parsed").select(*rec.VALID_COLUMNS)


def power_stack(spark: SparkSession, root: str) -> DataFrame:
    return stack.power_stack(_plants(spark, root))


def power_stack_latest(spark: SparkSession, root: str) -> DataFrame:
    return stack.power_stack(_latest_plants(spark, root), by=("area", "snapshot_at")).select(
        "area", "snapshot_at", "Source", "Total_MW", "Plant_Count", "Avg_MW", "Rank")


def power_stack_all_listings(spark: SparkSession, root: str) -> DataFrame:
    return stack.power_stack(_plants(spark, root), by=())


def capacity_by_source(spark: SparkSession, root: str) -> DataFrame:
    return stack.capacity_by_source(_plants(spark, root))


def stack_segments(spark: SparkSession, root: str) -> DataFrame:
    return (stack.capacity_by_source(_plants(spark, root)).transform(stack.stack_segments)
            .select("area", "snapshot_at", "Source", "Rank", "Bottom_MW", "Top_MW"))


def stack_labels(spark: SparkSession, root: str) -> DataFrame:
    return (stack.capacity_by_source(_plants(spark, root)).transform(stack.stack_labels)
            .select("area", "snapshot_at", "Source", "Label", "Total_Label"))


def capacity_summary(spark: SparkSession, root: str) -> DataFrame:
    return stack.capacity_summary(_plants(spark, root))


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    return stack.source_counts(_plants(spark, root))


def operator_capacity_latest(spark: SparkSession, root: str) -> DataFrame:
    return stack.operator_capacity(_latest_plants(spark, root, ["Operator"]), by=("area",)).select(
        "area", "Operator", "Plants", "Total_MW", "Rank")


def capacity_cube(spark: SparkSession, root: str) -> DataFrame:
    """Current capacity and plants by area, fuel and operator, with all subtotals."""
    return stack.capacity_cube(_latest_plants(spark, root, ["Operator", "plant_url"]))


def listing_at_fetch(spark: SparkSession, root: str) -> DataFrame:
    """The listing of its area in force when each stored page was fetched."""
    return as_of.listing_at_fetch(read_table(spark, root, "stat_pages", ["page_id", "area", "fetched_at"]), _plants(spark, root))
