"""Changes between the listings of an area: plant churn, capacity changes,
capacity deltas by fuel and the merged plant master table.

Listings are ordered inside each area by ``snapshot_at``.  Consecutive
listings are paired through a small listing table (one row per listing);
plant rows are joined on (area, snapshot, plant_url), a key with no hot
value, so no plant-level window spans a whole area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.text import strip_space_sql
from voltframe.operators.records import CLEAN_RECORDS_CTE, LISTING


def listing_sequence(plants: DataFrame) -> DataFrame:
    """One row per listing with the area's previous and next snapshot."""
    listings = plants.select(*LISTING).distinct()
    w = Window.partitionBy("area").orderBy("snapshot_at")
    return listings.withColumns({"Previous_Snapshot": F.lag("snapshot_at").over(w),
                                 "Next_Snapshot": F.lead("snapshot_at").over(w)})


def plant_sightings(plants: DataFrame, value_columns: list[str] | None = None) -> DataFrame:
    """One row per (listing, plant_url); a plant with several rows in one
    listing is represented by its row with the greatest record_id."""
    cols = value_columns or []
    rows = plants.where(F.col("plant_url").isNotNull())
    if not cols:
        return rows.select(*LISTING, "plant_url").distinct()
    best = F.max_by(F.struct(*cols), F.col("record_id"))
    return (rows.groupBy(*LISTING, "plant_url").agg(best.alias("_v"))
            .select(*LISTING, "plant_url", *[F.col(f"_v.{c}").alias(c) for c in cols]))


def plant_churn(plants: DataFrame) -> DataFrame:
    """Added, Removed and Kept plants of every listing but an area's first,
    against the area's previous listing."""
    seq = listing_sequence(plants)
    seen = plant_sightings(plants)
    current = seen.withColumn("in_cur", F.lit(True))
    shifted = (seen.join(seq.select(*LISTING, "Next_Snapshot"), LISTING)
               .where(F.col("Next_Snapshot").isNotNull())
               .select("area", F.col("Next_Snapshot").alias("snapshot_at"), "plant_url",
                       F.lit(True).alias("in_prev")))
    both = current.join(shifted, [*LISTING, "plant_url"], "full_outer")
    counts = both.groupBy(*LISTING).agg(
        F.count_if(F.col("in_cur") & F.col("in_prev").isNull()).alias("Added"),
        F.count_if(F.col("in_prev") & F.col("in_cur").isNull()).alias("Removed"),
        F.count_if(F.col("in_cur") & F.col("in_prev")).alias("Kept"))
    pairs = seq.where(F.col("Previous_Snapshot").isNotNull()).select(*LISTING, "Previous_Snapshot")
    return (pairs.join(counts, LISTING, "left")
            .select(*LISTING, "Previous_Snapshot",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("Added", "Removed", "Kept")]))


def plant_capacity_changes(plants: DataFrame) -> DataFrame:
    """Plants whose MW differs between consecutive listings they appear in
    (null-safe: two nulls are equal).  The window is per plant_url, which has
    at most one row per listing."""
    seen = plant_sightings(plants, ["Output_MW"])
    w = Window.partitionBy("plant_url").orderBy("snapshot_at", "area")
    steps = seen.select(
        "plant_url", "area", F.col("snapshot_at").alias("To_Snapshot"),
        F.lag("snapshot_at").over(w).alias("From_Snapshot"),
        F.lag("Output_MW").over(w).alias("From_MW"), F.col("Output_MW").alias("To_MW"))
    return (steps.where(F.col("From_Snapshot").isNotNull() & ~F.col("From_MW").eqNullSafe(F.col("To_MW")))
            .select("plant_url", "area", "From_Snapshot", "To_Snapshot", "From_MW", "To_MW",
                    (F.col("To_MW") - F.col("From_MW")).alias("Delta_MW")))


def snapshot_capacity_delta(by_source: DataFrame, listings: DataFrame) -> DataFrame:
    """Previous_MW, Current_MW and Delta_MW per fuel between each listing and
    the area's previous one.  ``by_source`` is ``capacity_by_source``;
    ``listings`` is ``listing_sequence``."""
    totals = by_source.select(*LISTING, "Source", "Total_MW")
    current = totals.withColumnRenamed("Total_MW", "Current_MW")
    previous = (totals.join(listings.select(*LISTING, "Next_Snapshot"), LISTING)
                .where(F.col("Next_Snapshot").isNotNull())
                .select("area", F.col("Next_Snapshot").alias("snapshot_at"), "Source",
                        F.col("Total_MW").alias("Previous_MW")))
    pairs = listings.where(F.col("Previous_Snapshot").isNotNull()).select(*LISTING)
    merged = current.join(previous, [*LISTING, "Source"], "full_outer").join(pairs, LISTING, "left_semi")
    return merged.select(
        *LISTING, "Source", F.coalesce("Previous_MW", F.lit(0.0)).alias("Previous_MW"),
        F.coalesce("Current_MW", F.lit(0.0)).alias("Current_MW"),
        (F.coalesce("Current_MW", F.lit(0.0)) - F.coalesce("Previous_MW", F.lit(0.0))).alias("Delta_MW"))


# --- DuckDB statements, for tests --------------------------------------------

_SEEN_CTE = f"""{CLEAN_RECORDS_CTE},
s AS (SELECT area, snapshot_at, plant_url, arg_max_null(mw, record_id) AS mw
      FROM c WHERE plant_url IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT area, snapshot_at FROM c),
q AS (SELECT area, snapshot_at, lag(snapshot_at) OVER (PARTITION BY area ORDER BY snapshot_at) AS prev FROM l)"""

PLANT_CHURN_SQL = f"""
WITH {_SEEN_CTE}
SELECT q.area, q.snapshot_at, q.prev AS Previous_Snapshot,
  (SELECT count(*) FROM s WHERE s.area = q.area AND s.snapshot_at = q.snapshot_at AND s.plant_url NOT IN
     (SELECT plant_url FROM s s2 WHERE s2.area = q.area AND s2.snapshot_at = q.prev)) AS Added,
  (SELECT count(*) FROM s WHERE s.area = q.area AND s.snapshot_at = q.prev AND s.plant_url NOT IN
     (SELECT plant_url FROM s s2 WHERE s2.area = q.area AND s2.snapshot_at = q.snapshot_at)) AS Removed,
  (SELECT count(*) FROM s WHERE s.area = q.area AND s.snapshot_at = q.snapshot_at AND s.plant_url IN
     (SELECT plant_url FROM s s2 WHERE s2.area = q.area AND s2.snapshot_at = q.prev)) AS Kept
FROM q WHERE q.prev IS NOT NULL"""

PLANT_CAPACITY_CHANGES_SQL = f"""
WITH {_SEEN_CTE},
t AS (SELECT plant_url, area, snapshot_at AS To_Snapshot,
             lag(snapshot_at) OVER (PARTITION BY plant_url ORDER BY snapshot_at, area) AS From_Snapshot,
             lag(mw) OVER (PARTITION BY plant_url ORDER BY snapshot_at, area) AS From_MW, mw AS To_MW
      FROM s)
SELECT plant_url, area, From_Snapshot, To_Snapshot, From_MW, To_MW, To_MW - From_MW AS Delta_MW
FROM t WHERE From_Snapshot IS NOT NULL AND From_MW IS DISTINCT FROM To_MW"""

SNAPSHOT_CAPACITY_DELTA_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
t AS (SELECT area, snapshot_at, src AS Source, sum(mw) AS Total_MW
      FROM c WHERE mw IS NOT NULL AND src IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT area, snapshot_at FROM c),
q AS (SELECT area, snapshot_at, lag(snapshot_at) OVER (PARTITION BY area ORDER BY snapshot_at) AS prev FROM l),
k AS (SELECT q.area, q.snapshot_at, q.prev, t.Source FROM q JOIN t ON t.area = q.area AND t.snapshot_at = q.snapshot_at
      WHERE q.prev IS NOT NULL
      UNION
      SELECT q.area, q.snapshot_at, q.prev, t.Source FROM q JOIN t ON t.area = q.area AND t.snapshot_at = q.prev)
SELECT k.area, k.snapshot_at, k.Source, coalesce(p.Total_MW, 0) AS Previous_MW, coalesce(cur.Total_MW, 0) AS Current_MW,
       coalesce(cur.Total_MW, 0) - coalesce(p.Total_MW, 0) AS Delta_MW
FROM k LEFT JOIN t cur ON cur.area = k.area AND cur.snapshot_at = k.snapshot_at AND cur.Source = k.Source
       LEFT JOIN t p ON p.area = k.area AND p.snapshot_at = k.prev AND p.Source = k.Source"""


# --- plant master table ------------------------------------------------------

MASTER_VALUES = ["area", "Name", "Operator", "Source", "Method", "Output_Raw", "Output_MW",
                 "wikidata_url"]
_ORDER = ["snapshot_at", "ingested_at", "record_id"]


def master_batch(plants: DataFrame) -> dict[str, DataFrame]:
    """The three parts of a plant master built from cleaned records:
    ``plants`` (one row per plant_url: its newest row by snapshot_at, then
    ingested_at, then record_id, and first/last sighting), ``sightings``
    (distinct plant_url, snapshot_at) and ``areas`` (latest snapshot per area)."""
    with_url = plants.where(F.col("plant_url").isNotNull())
    newest = F.max_by(F.struct(*MASTER_VALUES, *_ORDER), F.struct(*_ORDER))
    versions = (with_url.groupBy("plant_url")
                .agg(newest.alias("_v"), F.min("snapshot_at").alias("First_Seen"),
                     F.max("snapshot_at").alias("Last_Seen"))
                .select("plant_url", *[F.col(f"_v.{c}").alias(c) for c in MASTER_VALUES + _ORDER],
                        "First_Seen", "Last_Seen"))
    return {
        "plants": versions,
        "sightings": with_url.select("plant_url", "snapshot_at").distinct(),
        "areas": plants.groupBy("area").agg(F.max("snapshot_at").alias("Latest_Snapshot")),
    }


def merge_master(old: dict[str, DataFrame] | None, new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge a batch into a stored master.  A plant's values come from its
    newest row over both, so a late (older) row never replaces a newer one,
    and merging the same batch again gives the same master."""
    if old is None:
        return new
    both = old["plants"].unionByName(new["plants"])
    newest = F.max_by(F.struct(*MASTER_VALUES, *_ORDER), F.struct(*_ORDER))
    plants = (both.groupBy("plant_url")
              .agg(newest.alias("_v"), F.min("First_Seen").alias("First_Seen"),
                   F.max("Last_Seen").alias("Last_Seen"))
              .select("plant_url", *[F.col(f"_v.{c}").alias(c) for c in MASTER_VALUES + _ORDER],
                      "First_Seen", "Last_Seen"))
    sightings = old["sightings"].unionByName(new["sightings"]).distinct()
    areas = (old["areas"].unionByName(new["areas"]).groupBy("area")
             .agg(F.max("Latest_Snapshot").alias("Latest_Snapshot")))
    return {"plants": plants, "sightings": sightings, "areas": areas}


def master_view(master: dict[str, DataFrame]) -> DataFrame:
    """The master as one row per plant with Listings and Active."""
    listings = master["sightings"].groupBy("plant_url").agg(F.count(F.lit(1)).cast("int").alias("Listings"))
    return (master["plants"].join(listings, "plant_url", "left")
            .join(master["areas"], "area", "left")
            .select("plant_url", *MASTER_VALUES, "First_Seen", "Last_Seen", "Listings",
                    (F.col("Last_Seen") == F.col("Latest_Snapshot")).alias("Active")))


PLANT_MASTER_UPSERT_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
n AS (SELECT *, {strip_space_sql('Name')} AS nName,
             {strip_space_sql('Operator')} AS nOperator,
             {strip_space_sql('Method')} AS nMethod
      FROM c),
a AS (SELECT area, max(snapshot_at) AS latest FROM c GROUP BY area),
p AS (SELECT plant_url, arg_max_null(area, (snapshot_at, ingested_at, record_id)) AS area,
             arg_max_null(nName, (snapshot_at, ingested_at, record_id)) AS Name,
             arg_max_null(nOperator, (snapshot_at, ingested_at, record_id)) AS Operator,
             arg_max_null(src, (snapshot_at, ingested_at, record_id)) AS Source,
             arg_max_null(nMethod, (snapshot_at, ingested_at, record_id)) AS Method,
             arg_max_null(Output, (snapshot_at, ingested_at, record_id)) AS Output_Raw,
             arg_max_null(mw, (snapshot_at, ingested_at, record_id)) AS Output_MW,
             arg_max_null(wikidata_url, (snapshot_at, ingested_at, record_id)) AS wikidata_url,
             min(snapshot_at) AS First_Seen, max(snapshot_at) AS Last_Seen,
             CAST(count(DISTINCT snapshot_at) AS INT) AS Listings
      FROM n WHERE plant_url IS NOT NULL GROUP BY plant_url)
SELECT p.*, p.Last_Seen = a.latest AS Active FROM p LEFT JOIN a USING (area)"""
