"""Data-quality reports on plant records: parse counts, rejected texts,
repeated arrivals, unit mix, listing catalogue and quick looks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.capacity import low_megawatts, low_megawatts_sql, megawatts, megawatts_sql, unit_class
from voltframe.functions.text import strip_space, strip_space_sql
from voltframe.operators.records import CLEAN_RECORDS_CTE, LISTING
from voltframe.sources.store import stored


def parse_quality(plants: DataFrame, by: Sequence[str] = tuple(LISTING)) -> DataFrame:
    """Total rows, rows with a parsed capacity, failures and the parsed share."""
    return (plants.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("Total"), F.count("Output_MW").alias("Parsed"))
            .withColumn("Failed", F.col("Total") - F.col("Parsed"))
            .withColumn("Parsed_Share", F.col("Parsed") / F.col("Total")))


def rank_worst(quality: DataFrame) -> DataFrame:
    """Worst_Rank 1 for the smallest Parsed_Share, ties by area (one row per area)."""
    w = Window.partitionBy().orderBy(F.asc("Parsed_Share"), F.asc("area"))
    return quality.withColumn("Worst_Rank", F.row_number().over(w).cast("int"))


def raw_output_profile(plants: DataFrame, by: Sequence[str] = tuple(LISTING)) -> DataFrame:
    """Non-null capacity texts ('' counts) and their exact distinct count."""
    return plants.groupBy(*by).agg(F.count("Output").alias("NonNull"),
                                   F.count_distinct("Output").alias("Distinct"))


def top_rejected_values(plants: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-null capacity texts that failed to parse; ties
    by text in byte order.  A partial aggregate and a distributed top-k."""
    counts = (plants.where(F.col("Output").isNotNull() & F.col("Output_MW").isNull())
              .groupBy("Output").agg(F.count(F.lit(1)).alias("Records")))
    top = counts.orderBy(F.desc("Records"), F.asc("Output")).limit(k)
    w = Window.partitionBy().orderBy(F.desc("Records"), F.asc("Output"))
    return top.withColumn("Rank", F.row_number().over(w).cast("int"))


def duplicate_report(records: DataFrame, by: Sequence[str] = ("area",)) -> DataFrame:
    """Rows, distinct record ids, extra copies and repeated ids per group, on
    raw records.  The first aggregate is keyed by record id, so it is skew-free."""
    per_id = records.groupBy(*by, "record_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_id.groupBy(*by)
            .agg(F.sum("_n").alias("Rows"), F.count(F.lit(1)).alias("Distinct_Records"),
                 F.count_if(F.col("_n") > 1).alias("Repeated_Records"))
            .withColumn("Extra_Copies", F.col("Rows") - F.col("Distinct_Records"))
            .select(*by, "Rows", "Distinct_Records", "Extra_Copies", "Repeated_Records"))


def unit_profile(plants: DataFrame, by: Sequence[str] = ("area",)) -> DataFrame:
    """Records per capacity unit class and their share of the group's rows."""
    counts = (plants.withColumn("unit", unit_class("Output", "Output_MW"))
              .groupBy(*by, "unit").agg(F.count(F.lit(1)).alias("Records")))
    return counts.withColumn("Share", F.col("Records") / F.sum("Records").over(Window.partitionBy(*by)))


def listing_inventory(plants: DataFrame) -> DataFrame:
    """One row per listing: rows, distinct plants, first and last arrival,
    its number within the area and the area's number of listings."""
    per = plants.groupBy(*LISTING).agg(
        F.count(F.lit(1)).alias("Rows"), F.count_distinct("plant_url").alias("Plants"),
        F.min("ingested_at").alias("First_Ingested"), F.max("ingested_at").alias("Last_Ingested"))
    area = Window.partitionBy("area")
    return per.withColumns({
        "Listing_No": F.row_number().over(area.orderBy("snapshot_at")).cast("int"),
        "Listings": F.count(F.lit(1)).over(area).cast("int"),
    })


def first_rows(records: DataFrame, n: int, by: Sequence[str] = tuple(LISTING)) -> DataFrame:
    """The n rows of each group with the smallest (row_idx, record_id), taken
    from raw records.  Copies share their (row_idx, record_id), so a dense
    rank keeps whole copies together; the limit runs map-side before the
    shuffle (a window group limit), and only the kept rows are de-duplicated."""
    w = Window.partitionBy(*by).orderBy("row_idx", "record_id")
    kept = records.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n).drop("_r")
    return kept.dropDuplicates(["record_id"])


def preview(records: DataFrame, n: int = 10) -> DataFrame:
    """First n rows of each listing with the key display columns."""
    return (first_rows(records.select("area", "snapshot_at", "row_idx", "record_id", "Name",
                                      "Output", "Source"), n)
            .select("area", "snapshot_at", "row_idx", "record_id", "Name", "Output",
                    megawatts("Output").alias("Output_MW"), "Source"))


def rejected_plants(records: DataFrame, n: int = 10) -> DataFrame:
    """First n rows of each listing whose capacity did not parse, with context."""
    cols = ["area", "snapshot_at", "row_idx", "record_id", "Name", "Operator", "Source", "Output"]
    failed = records.select(*cols).where(megawatts("Output").isNull())
    return first_rows(failed, n).select(
        "area", "snapshot_at", "row_idx", "record_id", strip_space("Name").alias("Name"),
        strip_space("Operator").alias("Operator"), F.lower(strip_space("Source")).alias("Source"),
        "Output")


def capacity_reading_range(plants: DataFrame, by: Sequence[str] = ("area",)) -> DataFrame:
    """Per fuel, the capacity as read and as it would be if every separator that could be a decimal point
    were one, with the number of plants in doubt.  ``plants`` carry Output_Raw and Output_MW."""
    low = low_megawatts("Output_Raw")
    return (plants.where(F.col("Output_MW").isNotNull() & F.col("Source").isNotNull()).groupBy(*by, "Source")
            .agg(F.count(F.lit(1)).alias("Plants"), F.count(low).alias("Ambiguous"),
                 F.sum("Output_MW").alias("Total_MW"), F.sum(F.coalesce(low, "Output_MW")).alias("Low_MW")))


def capacity_misreadings(plants: DataFrame) -> DataFrame:
    """Records whose capacity is ten times a plant's usual one or more, or a tenth of it or less.

    ``plants`` are distinct records with Output_MW. The usual capacity is the median over all listings of the plant, if it
    has at least three; a plant has one row a listing, so no group is large.
    """
    known = plants.where("plant_url is not null and Output_MW is not null")
    usual = known.groupBy("plant_url").agg(F.median("Output_MW").alias("Usual_MW"), F.count(F.lit(1)).alias("_rows"),
                                           F.min("Output_MW").alias("_low"), F.max("Output_MW").alias("_high"))
    # Most plants never change by so much; only those that do are joined.
    over, under = (lambda mw: mw >= 10 * F.col("Usual_MW") * (1 - 1e-9)), (lambda mw: mw <= F.col("Usual_MW") / 10 * (1 + 1e-9))
    suspect = usual.where((F.col("_rows") >= 3) & (F.col("Usual_MW") > 0) & (over(F.col("_high")) | under(F.col("_low"))))
    return (known.join(stored(suspect.select("plant_url", "Usual_MW"), "suspect-plants"), "plant_url")
            .where(over(F.col("Output_MW")) | under(F.col("Output_MW")))
            .select("record_id", "plant_url", "area", "snapshot_at", "Output", "Output_MW", "Usual_MW"))


# --- DuckDB statements, for tests --------------------------------------------

PARSE_QUALITY_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT area, snapshot_at, count(*) AS Total, count(mw) AS Parsed, count(*) - count(mw) AS Failed,
       count(mw) / count(*) AS Parsed_Share
FROM c GROUP BY area, snapshot_at"""

PARSE_QUALITY_BY_AREA_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
g AS (SELECT area, count(*) AS Total, count(mw) AS Parsed, count(*) - count(mw) AS Failed,
             count(mw) / count(*) AS Parsed_Share FROM c GROUP BY area)
SELECT *, CAST(row_number() OVER (ORDER BY Parsed_Share, area) AS INT) AS Worst_Rank FROM g"""

RAW_OUTPUT_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM plant_records)
SELECT area, snapshot_at, count(Output) AS NonNull, count(DISTINCT Output) AS "Distinct"
FROM r GROUP BY area, snapshot_at"""

TOP_REJECTED_VALUES_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
g AS (SELECT Output, count(*) AS Records FROM c WHERE Output IS NOT NULL AND mw IS NULL GROUP BY Output)
SELECT Output, Records, CAST(row_number() OVER (ORDER BY Records DESC, Output) AS INT) AS Rank
FROM g QUALIFY Rank <= 10"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH p AS (SELECT area, record_id, count(*) AS n FROM plant_records GROUP BY area, record_id)
SELECT area, sum(n) AS Rows, count(*) AS Distinct_Records, sum(n) - count(*) AS Extra_Copies,
       count(*) FILTER (WHERE n > 1) AS Repeated_Records
FROM p GROUP BY area"""

CAPACITY_UNIT_PROFILE_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
u AS (SELECT area, CASE WHEN mw IS NULL THEN 'unparsed'
                        WHEN contains(lower(Output), 'kw') THEN 'kw'
                        WHEN contains(lower(Output), 'gw') THEN 'gw'
                        WHEN contains(lower(Output), 'w') AND NOT contains(lower(Output), 'mw') THEN 'w'
                        WHEN contains(lower(Output), 'mw') THEN 'mw' ELSE 'none' END AS unit
      FROM c),
g AS (SELECT area, unit, count(*) AS Records FROM u GROUP BY ALL)
SELECT *, Records / sum(Records) OVER (PARTITION BY area) AS Share FROM g"""

LISTING_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM plant_records),
g AS (SELECT area, snapshot_at, count(*) AS Rows, count(DISTINCT plant_url) AS Plants,
             min(ingested_at) AS First_Ingested, max(ingested_at) AS Last_Ingested
      FROM r GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY snapshot_at) AS INT) AS Listing_No,
       CAST(count(*) OVER (PARTITION BY area) AS INT) AS Listings
FROM g"""

PREVIEW_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM plant_records)
SELECT area, snapshot_at, row_idx, record_id, Name, Output, {megawatts_sql('Output')} AS Output_MW, Source
FROM r QUALIFY row_number() OVER (PARTITION BY area, snapshot_at ORDER BY row_idx, record_id) <= 10"""

REJECTED_PLANTS_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT area, snapshot_at, row_idx, record_id, {strip_space_sql('Name')} AS Name,
       {strip_space_sql('Operator')} AS Operator, src AS Source, Output
FROM c WHERE mw IS NULL
QUALIFY row_number() OVER (PARTITION BY area, snapshot_at ORDER BY row_idx, record_id) <= 10"""

CAPACITY_READING_RANGE_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT area, src AS Source, count(*) AS Plants, count({low_megawatts_sql('Output')}) AS Ambiguous, sum(mw) AS Total_MW,
       sum(coalesce({low_megawatts_sql('Output')}, mw)) AS Low_MW
FROM c WHERE mw IS NOT NULL AND src IS NOT NULL AND snapshot_at = (SELECT max(snapshot_at) FROM r WHERE r.area = c.area)
GROUP BY ALL"""

CAPACITY_MISREADINGS_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
u AS (SELECT plant_url, median(mw) AS usual FROM c WHERE mw IS NOT NULL AND plant_url IS NOT NULL GROUP BY ALL HAVING count(*) >= 3)
SELECT record_id, plant_url, area, snapshot_at, Output, mw AS Output_MW, usual AS Usual_MW FROM c JOIN u USING (plant_url)
WHERE usual > 0 AND (mw >= 10 * usual * (1 - 1e-9) OR mw <= usual / 10 * (1 + 1e-9))"""
