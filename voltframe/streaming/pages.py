"""Streaming ingest of stored pages.

Arriving fetches are parsed as they come. The stream's state keeps for each
address only its newest fetch (greatest fetched_at, ties by the greater page_id) with its table
rows: a newer fetch replaces them, and an older one that arrives late never does.
A fetch without a table counts too, and leaves its address without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators.detection import clean_plants
from voltframe.sources import html_tables
from voltframe.sources.store import stored
from voltframe.sources.tables import spread
from voltframe.streaming.state import newest_by_key


def newest_fetches(spark: SparkSession, source: str, schema, checkpoint: str, available_now: bool = True) -> DataFrame:
    """The newest fetch of every address with its area, headers and table rows."""
    pages = spark.readStream.schema(schema).parquet(source)
    parsed = html_tables.parse_pages(pages, keep=("url", "area", "fetched_at"))
    fetches = parsed.select("url", "page_id", "area", "fetched_at", "has_table", "headers", "rows")
    return newest_by_key(fetches, ["url"], ["fetched_at", "page_id"], checkpoint, available_now)


def current_rows(fetches: DataFrame) -> DataFrame:
    """One row per (url, row_idx) of each address's newest fetch."""
    return (fetches.select("url", "page_id", "fetched_at", F.explode("rows").alias("r"))
            .select("url", "r.row_idx", "page_id", "fetched_at", "r.cells"))


def current_capacity(fetches: DataFrame) -> DataFrame:
    """Capacity, plants and pages per area and fuel over the newest fetch of every address."""
    rows = (fetches.where("has_table").select("page_id", "area", "headers", F.explode("rows").alias("r"))
            .select("page_id", "area", "headers", "r.*"))
    plants = clean_plants(spread(stored(rows, "current-table-rows")), keep=("area",))
    return (plants.where("Output_MW is not null and Source is not null").groupBy("area", "Source", "page_id")
            .agg(F.sum("Output_MW").alias("_mw"), F.count(F.lit(1)).alias("_plants")).groupBy("area", "Source")
            .agg(F.sum("_mw").alias("Total_MW"), F.sum("_plants").alias("Plants"), F.count(F.lit(1)).alias("Pages")))
