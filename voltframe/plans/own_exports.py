"""Analyses of the library's own CSV exports, read back from file."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.capacity import plain_number
from voltframe.functions.matching import matches_term
from voltframe.functions.text import null_tokens_to_null
from voltframe.operators import merit, stack
from voltframe.operators import records as rec
from voltframe.plans.exports import CSV_OPTIONS, PARTS, cleaned_listing_rows, export_all
from voltframe.session import run_folder
from voltframe.sources.store import exists, stored
from voltframe.sources.tables import records

EXPORT = ["area", "Kind", "snapshot_at"]


def newest_exports(exports: DataFrame) -> DataFrame:
    """The export of each area and kind with the greatest snapshot_at, from the list that ``export_all`` returns."""
    return exports.groupBy("area", "Kind").agg(F.max("snapshot_at").alias("snapshot_at"))


def read_exports(spark: SparkSession, folder: str, chosen: DataFrame, kinds: tuple[str, ...] = ("full", "valid")) -> DataFrame:
    """Rows of the chosen exports under ``folder`` with Kind and every field as text, null tokens as null.

    The folder names of the chosen listings prune the files before they are read."""
    schema = ", ".join(f"`{c}` string" for c in [*rec.VALID_COLUMNS, *PARTS])
    keys = stored(chosen.select("Kind", "snapshot_at", F.col("area").alias(PARTS[0]),
                                F.date_format("snapshot_at", "yyyyMMdd_HHmmss").alias(PARTS[1])), "chosen-exports")

    def rows(kind: str) -> DataFrame:
        files = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", pathGlobFilter="*.csv").csv(f"{folder}/{kind}")
        texts = files.withColumns({c: null_tokens_to_null(c) for c in rec.VALID_COLUMNS if c not in rec.LISTING})
        return (texts.withColumn("snapshot_at", F.col("snapshot_at").cast("timestamp_ntz"))
                .join(keys.where(F.col("Kind") == kind), [*PARTS, "snapshot_at"]).drop(*PARTS))

    return reduce(DataFrame.unionByName, [rows(kind) for kind in kinds])


def summary(plants: DataFrame) -> DataFrame:
    """Rows and capacity figures of each export read."""
    counts = plants.groupBy(*EXPORT).agg(F.count(F.lit(1)).alias("Rows"))
    return counts.join(stack.capacity_summary(plants, by=EXPORT), EXPORT)


def chart(plants: DataFrame) -> DataFrame:
    """Segments and labels of each export's stacked capacity chart."""
    return stack.stack_labels(stack.stack_segments(stack.capacity_by_source(plants, by=EXPORT), by=EXPORT))


def merit_order_from_own_exports(spark: SparkSession, root: str, target: str | None = None, term: str = "hydro") -> DataFrame:
    """Export every listing, read each area's newest full and valid export back and price those files alone.

    The new folder ``target`` receives the exports (``csv``, listed in ``exports``) and, of the files read, the tables
    ``summary``, ``chart`` and ``search`` (rows whose Source matches ``term``).  Returns the supply curves."""
    folder = target or run_folder(spark, "own_exports")
    cleaned_listing_rows(records(spark, root)).write.parquet(f"{folder}/plants")
    export_all(spark, spark.read.parquet(f"{folder}/plants"), f"{folder}/csv", ("full", "valid")).write.parquet(f"{folder}/exports")

    texts = stored(read_exports(spark, f"{folder}/csv", newest_exports(spark.read.parquet(f"{folder}/exports"))), "newest-exports")
    plants = texts.withColumn("Output_MW", plain_number("Output_MW"))
    summary(plants).write.parquet(f"{folder}/summary")
    chart(plants).write.parquet(f"{folder}/chart")
    texts.where(matches_term("Source", term)).write.parquet(f"{folder}/search")

    priced = merit.priced_plants(texts.withColumn("record_id", F.col("record_id").cast("long")))
    return merit.merit_order(priced, by=EXPORT, order_col="record_id").select(
        *EXPORT, "Source", "Output_MW", "MarginalCost", "CumCapacity", "Rank")


def exports_table(spark: SparkSession, folder: str) -> DataFrame:
    """All full and valid exports under ``folder`` as one table, to be filtered like any other.

    ``area`` and ``listed_at`` (snapshot_at to the second, as in file names) come from folder names and ``Kind`` from the
    kind of export, so filters on them decide which files are opened. Empty fields are null. Exports written later
    appear at the next call.
    """
    schema = ", ".join(f"`{c}` string" for c in [*rec.VALID_COLUMNS, *PARTS])

    def rows(kind: str) -> DataFrame:
        files = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", pathGlobFilter="*.csv").csv(f"{folder}/{kind}")
        typed = {"record_id": "long", "snapshot_at": "timestamp_ntz", "Output_MW": "double"}
        fields = [F.nullif(F.col(c), F.lit("")).cast(typed.get(c, "string")).alias(c) for c in rec.VALID_COLUMNS if c != "area"]
        return files.select(F.lit(kind).alias("Kind"), F.col(PARTS[0]).alias("area"), F.col(PARTS[1]).alias("listed_at"), *fields)

    return rows("full").unionByName(rows("valid"))


def plant_exports(spark: SparkSession, root: str, area: str | None = "QZZ-001", kind: str | None = "valid",
                  snapshot_at: dt.datetime | None = None, target: str | None = None) -> DataFrame:
    """Rows of the stored exports of one area, kind and listing time; None stands for all.

    Every listing is exported first, unless ``target`` holds the exports of an earlier call.
    """
    folder = target or run_folder(spark, "plant_exports")
    if not exists(spark, f"{folder}/exports"):
        cleaned_listing_rows(records(spark, root)).write.parquet(f"{folder}/plants")
        export_all(spark, spark.read.parquet(f"{folder}/plants"), f"{folder}/csv", ("full", "valid")).write.parquet(f"{folder}/exports")
    rows = exports_table(spark, f"{folder}/csv")
    if area is not None:
        rows = rows.where(F.col("area") == area)
    if kind is not None:
        rows = rows.where(F.col("Kind") == kind)
    if snapshot_at is not None:
        rows = rows.where((F.col("listed_at") == f"{snapshot_at:%Y%m%d_%H%M%S}") & (F.col("snapshot_at") == F.lit(snapshot_at).cast("timestamp_ntz")))
    return rows.select("Kind", *rec.VALID_COLUMNS)


# --- DuckDB statement, for tests ---------------------------------------------

PLANT_EXPORTS_SQL = f"""
SELECT 'valid' AS Kind, * REPLACE ({", ".join(f"nullif({c}, '') AS {c}" for c in ("Name", "Operator", "Source", "Method", "plant_url", "wikidata_url"))})
FROM ({rec.VALID_PLANTS_SQL}) WHERE area = 'QZZ-001'"""
