"""Installed capacity over time, and what was listed about each plant from when to when.

Both follow the listings of an area along ``snapshot_at``; arrival times only
decide between rows of one listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.capacity import megawatts_sql
from voltframe.functions.text import strip_space_sql
from voltframe.operators.history import listing_sequence
from voltframe.operators.records import CLEAN_RECORDS_CTE, LISTING
from voltframe.operators.stack import stack_sums
from voltframe.sources.store import stored

ATTRIBUTES = ["area", "Name", "Operator", "Source", "Method", "wikidata_url", "Output_MW"]


def listings_in_force(listings: DataFrame) -> DataFrame:
    """Per area and month, the newest listing taken before the month's end (``Month`` and ``snapshot_at``),
    from an area's first listing to the last month in which any area was listed."""
    month = F.trunc("snapshot_at", "month")
    last_month = listings.agg(F.max(month)).scalar()
    newest = listings.groupBy("area", month.alias("_from")).agg(F.max("snapshot_at").alias("snapshot_at"))
    following = F.lead("_from").over(Window.partitionBy("area").orderBy("_from"))
    until = F.coalesce(F.add_months(following, -1), last_month)
    return (newest.withColumn("_until", until)
            .select("area", "snapshot_at", F.explode(F.expr("sequence(_from, _until, interval 1 month)")).alias("Month")))


def capacity_timeline(plants: DataFrame, listings: DataFrame) -> DataFrame:
    """Capacity, plants and areas per fuel at every month's end.  ``plants`` are distinct cleaned records;
    they are summed per listing and fuel before the listings in force are joined."""
    in_force = stored(listings_in_force(listings), "listings-in-force")
    return (stack_sums(plants).join(in_force, LISTING).groupBy("Month", "Source")
            .agg(F.sum("_sum").alias("Total_MW"), F.sum("Plant_Count").alias("Plants"), F.count(F.lit(1)).alias("Areas")))


def _same_capacity(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) < 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def plant_history(plants: DataFrame, listings: DataFrame) -> DataFrame:
    """Versions of every plant (non-null plant_url): each longest run of sightings with equal attributes.

    Absence between two equal sightings does not end a version.  The last version ends with the next
    listing of its area, if there is one.  Repeated arrivals may be left in ``plants``."""
    sightings = (plants.where(F.col("plant_url").isNotNull()).groupBy("plant_url", "snapshot_at")
                 .agg(F.max_by(F.struct(*ATTRIBUTES), F.struct("ingested_at", "record_id")).alias("now")))
    along = Window.partitionBy("plant_url").orderBy("snapshot_at")
    texts = F.struct(*[F.col(f"now.{c}") for c in ATTRIBUTES[:-1]])
    before = F.struct(*[F.col(f"before.{c}").alias(c) for c in ATTRIBUTES[:-1]])
    same = texts.eqNullSafe(before) & _same_capacity(F.col("now.Output_MW"), F.col("before.Output_MW"))
    changes = (sightings.withColumns({"before": F.lag("now").over(along),
                                      "last_seen": F.max("snapshot_at").over(Window.partitionBy("plant_url"))})
               .where(F.col("before").isNull() | ~same))
    versions = changes.select(
        "plant_url", F.row_number().over(along).cast("int").alias("Version"), "now.*",
        F.col("snapshot_at").alias("Valid_From"), F.lead("snapshot_at").over(along).alias("_next"), "last_seen")
    ends = stored(listing_sequence(listings).select("area", F.col("snapshot_at").alias("last_seen"), "Next_Snapshot"),
                  "listing-sequence")
    valid_to = F.coalesce("_next", "Next_Snapshot")
    return versions.join(ends, ["area", "last_seen"], "left").select(
        "plant_url", "Version", *ATTRIBUTES, "Valid_From", valid_to.alias("Valid_To"), valid_to.isNull().alias("Current"))


# --- DuckDB statements, for tests --------------------------------------------

CAPACITY_TIMELINE_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
m AS (SELECT unnest(generate_series(date_trunc('month', min(snapshot_at)), date_trunc('month', max(snapshot_at)),
                                    INTERVAL 1 MONTH)) AS month FROM r),
f AS (SELECT month, area, max(snapshot_at) AS snapshot_at
      FROM m JOIN (SELECT DISTINCT area, snapshot_at FROM r) ON snapshot_at < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT CAST(month AS DATE) AS Month, src AS Source, sum(mw) AS Total_MW, count(*) AS Plants, count(DISTINCT area) AS Areas
FROM f JOIN c USING (area, snapshot_at) WHERE mw IS NOT NULL AND src IS NOT NULL GROUP BY ALL"""

PLANT_HISTORY_SQL = f"""
WITH s AS (
  SELECT plant_url, snapshot_at, area, {strip_space_sql('Name')} AS Name, {strip_space_sql('Operator')} AS Operator,
         lower({strip_space_sql('Source')}) AS Source, {strip_space_sql('Method')} AS Method, wikidata_url,
         {megawatts_sql('Output')} AS Output_MW
  FROM plant_records WHERE plant_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plant_url, snapshot_at ORDER BY ingested_at DESC, record_id DESC) = 1),
d AS (
  SELECT *, row_number() OVER w AS n, max(snapshot_at) OVER (PARTITION BY plant_url) AS last_seen,
         (area, Name, Operator, Source, Method, wikidata_url)
           IS DISTINCT FROM lag((area, Name, Operator, Source, Method, wikidata_url)) OVER w
         OR (Output_MW IS DISTINCT FROM lag(Output_MW) OVER w AND NOT coalesce(
           abs(Output_MW - lag(Output_MW) OVER w) < 1e-9 * greatest(abs(Output_MW), abs(lag(Output_MW) OVER w)), false)) AS changed
  FROM s WINDOW w AS (PARTITION BY plant_url ORDER BY snapshot_at)),
v AS (
  SELECT *, row_number() OVER w AS Version, coalesce(lead(snapshot_at) OVER w, (
    SELECT min(p.snapshot_at) FROM plant_records p WHERE p.area = d.area AND p.snapshot_at > d.last_seen)) AS Valid_To
  FROM d WHERE n = 1 OR changed WINDOW w AS (PARTITION BY plant_url ORDER BY snapshot_at))
SELECT plant_url, Version, area, Name, Operator, Source, Method, wikidata_url, Output_MW,
       snapshot_at AS Valid_From, Valid_To, Valid_To IS NULL AS Current FROM v"""
