"""As-of joins: the newest row of another table at the moment of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.capacity import megawatts_sql
from voltframe.sources.store import stored


def as_of_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str, slice_unit: str = "month") -> DataFrame:
    """Add to each row of ``left`` the columns of the last row of ``right`` with the same ``by`` that is not later.

    Both sides are merged along time within slices (``slice_unit`` is a unit of ``date_trunc``), so a key with
    many rows is shared among tasks; what a slice begins with is carried over from the slices before
    it, of which only the last row each is looked at. All rows of ``left`` are kept, with nulls where nothing
    came before. ``right`` has one row per key and time; other column names must differ.
    """
    payload = [c for c in right.columns if c != by]
    held, row = F.struct(*payload), F.struct(*left.columns)
    events = (left.select(F.col(by).alias("_key"), F.col(left_time).alias("_at"), row.alias("_row"), F.lit(None).cast(right.select(held).schema[0].dataType).alias("_held"))
              .unionByName(right.select(F.col(by).alias("_key"), F.col(right_time).alias("_at"), F.lit(None).cast(left.select(row).schema[0].dataType).alias("_row"), held.alias("_held"))))
    events = events.withColumn("_slice", F.date_trunc(slice_unit, "_at"))
    last = events.groupBy("_key", "_slice").agg(F.max_by("_held", F.when(F.col("_held").isNotNull(), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(last.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_begin")), "as-of-slices")
    # Equal times count: the frame runs up to all rows of the same moment.
    within = Window.partitionBy("_key", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (events.withColumn("_now", F.last("_held", ignorenulls=True).over(within)).where("_row is not null")
             .join(begins, (events["_key"].eqNullSafe(begins["_key"])) & (events["_slice"].eqNullSafe(begins["_slice"])), "left"))
    return found.select("_row.*", F.coalesce("_now", "_begin").alias("_found")).select(*left.columns, "_found.*")


def listing_at_fetch(pages: DataFrame, plants: DataFrame) -> DataFrame:
    """For every stored page, the listing of its area in force when it was fetched, with its records and capacity.

    ``plants`` are distinct records with Output_MW; late arrivals belong to their listing all the same.
    """
    listings = (plants.groupBy("area", F.col("snapshot_at").alias("Listing_At"))
                .agg(F.count(F.lit(1)).alias("Listed"), F.coalesce(F.sum("Output_MW"), F.lit(0.0)).alias("Listed_MW")))
    found = as_of_join(pages.select("page_id", "area", "fetched_at"), stored(listings, "listings"), "area", "fetched_at", "Listing_At")
    return found.withColumn("Listed", F.coalesce("Listed", F.lit(0).cast("long")))


# --- DuckDB statement, for tests ---------------------------------------------

LISTING_AT_FETCH_SQL = f"""
WITH l AS (SELECT area, snapshot_at AS Listing_At, count(*) AS Listed, coalesce(sum(mw), 0.0) AS Listed_MW
           FROM (SELECT DISTINCT record_id, area, snapshot_at, {megawatts_sql('Output')} AS mw FROM plant_records) GROUP BY ALL)
SELECT page_id, p.area, fetched_at, Listing_At, coalesce(Listed, 0) AS Listed, Listed_MW
FROM stat_pages p LEFT JOIN l ON l.area = p.area AND l.Listing_At = (
  SELECT max(snapshot_at) FROM plant_records r WHERE r.area = p.area AND r.snapshot_at <= p.fetched_at)"""
