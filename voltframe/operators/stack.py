"""Power stack: capacity by fuel per listing, chart segments and labels.

Every operator takes a plant table with ``Source`` (as ``normalize_text``
leaves it) and ``Output_MW`` and an optional ``by`` key (default: the
listing, ``area`` and ``snapshot_at``).  Grouping is a hash aggregate with a
map-side partial step, so a hot fuel or area is combined before the shuffle;
windows run only over the aggregated rows (a few per listing).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.text import strip_space_sql, thousands, title_words
from voltframe.operators.records import CLEAN_RECORDS_CTE, LISTING

BY = tuple(LISTING)


def _micro(total):
    """A sum snapped to whole micro-megawatts (1 W), which removes the
    last-bit noise of floating-point summation order."""
    return F.rint(total * 1e6)


def round2_total(total):
    """A sum of MW rounded to 0.01, halves to even (exact ties stay ties)."""
    return F.rint(_micro(total) / 1e4) / 100.0


def round2_mean(total, count):
    """A mean of MW (total / count) rounded to 0.01, halves to even."""
    return F.rint(_micro(total) / count / 1e4) / 100.0


def _rank_window(by: Sequence[str], *order):
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(*order)


def stack_sums(plants: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Unrounded sum of MW (``_sum``) and Plant_Count per group and Source,
    for rows with a capacity and a source."""
    return (plants.where(F.col("Output_MW").isNotNull() & F.col("Source").isNotNull())
            .groupBy(*by, "Source")
            .agg(F.sum("Output_MW").alias("_sum"), F.count(F.lit(1)).alias("Plant_Count")))


def finish_stack(sums: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rounded Total_MW and Avg_MW and the Rank of each Source in its group."""
    by = list(by)
    stack = sums.select(*by, "Source", round2_total(F.col("_sum")).alias("Total_MW"), "Plant_Count",
                        round2_mean(F.col("_sum"), F.col("Plant_Count")).alias("Avg_MW"))
    rank = F.row_number().over(_rank_window(by, _micro(F.col("Total_MW")).desc(), F.asc("Source")))
    return stack.withColumn("Rank", rank.cast("int"))


def power_stack(plants: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Total_MW, Plant_Count and Avg_MW (rounded to 2 decimals) per whole
    Source string; rows with no capacity or no source are left out.  Rank 1
    is the largest rounded total of the group, ties by Source."""
    return finish_stack(stack_sums(plants, by), by)


def capacity_by_source(plants: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Unrounded Total_MW per Source and the group's Listing_MW over sources
    (null sources and capacities excluded); Rank 1 is the largest total."""
    by = list(by)
    totals = (plants.where(F.col("Output_MW").isNotNull() & F.col("Source").isNotNull())
              .groupBy(*by, "Source").agg(F.sum("Output_MW").alias("Total_MW")))
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    rank = F.row_number().over(_rank_window(by, _micro(F.col("Total_MW")).desc(), F.asc("Source")))
    return totals.withColumns({"Listing_MW": F.sum("Total_MW").over(whole),
                               "Rank": rank.cast("int")})


def stack_segments(by_source: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Bottom_MW and Top_MW of each fuel's bar segment, largest at the bottom.
    Takes the result of ``capacity_by_source``."""
    by = list(by)
    before = _rank_window(by, "Rank").rowsBetween(Window.unboundedPreceding, -1)
    bottom = F.coalesce(F.sum("Total_MW").over(before), F.lit(0.0))
    return (by_source.withColumn("Bottom_MW", bottom)
            .withColumn("Top_MW", F.col("Bottom_MW") + F.col("Total_MW")))


def stack_labels(by_source: DataFrame) -> DataFrame:
    """Label 'Hydro;Solar (1,234 MW)' per fuel and Total_Label 'Total: 5,678 MW'.
    Takes the result of ``capacity_by_source``."""
    return by_source.withColumns({
        "Label": F.concat(title_words("Source"), F.lit(" ("), thousands("Total_MW"), F.lit(" MW)")),
        "Total_Label": F.concat(F.lit("Total: "), thousands("Listing_MW"), F.lit(" MW")),
    })


def capacity_summary(plants: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Valid count, total, mean, minimum and maximum of Output_MW per group,
    any source; the figures are null when no capacity parsed."""
    mw = F.col("Output_MW")
    return plants.groupBy(*by).agg(
        F.count(mw).alias("Valid"), F.sum(mw).alias("Total_MW"), F.avg(mw).alias("Mean_MW"),
        F.min(mw).alias("Min_MW"), F.max(mw).alias("Max_MW"))


def source_counts(plants: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Plants per non-null Source ('' included), capacity or not; Rank 1 is the most common."""
    by = list(by)
    counts = (plants.where(F.col("Source").isNotNull()).groupBy(*by, "Source")
              .agg(F.count(F.lit(1)).alias("Plants")))
    rank = F.row_number().over(_rank_window(by, F.desc("Plants"), F.asc("Source")))
    return counts.withColumn("Rank", rank.cast("int"))


def operator_capacity(plants: DataFrame, by: Sequence[str] = ("area",)) -> DataFrame:
    """Plants and Total_MW per stripped, case-kept Operator (null and '' left out)."""
    by = list(by)
    per_op = (plants.where(F.col("Operator").isNotNull() & (F.col("Operator") != ""))
              .groupBy(*by, "Operator")
              .agg(F.count(F.lit(1)).alias("Plants"),
                   F.coalesce(F.sum("Output_MW"), F.lit(0.0)).alias("Total_MW")))
    rank = F.row_number().over(_rank_window(by, _micro(F.col("Total_MW")).desc(), F.asc("Operator")))
    return per_op.withColumn("Rank", rank.cast("int"))



def capacity_cube(plants: DataFrame) -> DataFrame:
    """Total_MW and distinct Plants for every combination of area, Source and Operator, with all subtotals.

    ``Grouped_By`` names the columns that a row is for, so a null value can be told from a subtotal. Rows of
    one plant are summed first, and only these sums are repeated for the eight kinds of rows.
    """
    keys = ["area", "Source", "Operator"]
    summed = plants.groupBy(*keys, "plant_url").agg(F.sum("Output_MW").alias("_mw"))
    cube = summed.cube(*keys).agg(F.coalesce(F.sum("_mw"), F.lit(0.0)).alias("Total_MW"),
                                  F.count_distinct("plant_url").alias("Plants"), *(F.grouping(k).alias(f"_{k}") for k in keys))
    names = F.array_join(F.array_compact(F.array(*(F.when(F.col(f"_{k}") == 0, F.lit(k)) for k in keys))), ",")
    return cube.select(names.alias("Grouped_By"), *keys, "Total_MW", "Plants")

# --- DuckDB statements, for tests --------------------------------------------

POWER_STACK_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
g AS (SELECT area, snapshot_at, src AS Source, sum(mw) AS s, count(*) AS Plant_Count
      FROM c WHERE mw IS NOT NULL AND src IS NOT NULL GROUP BY ALL),
h AS (SELECT area, snapshot_at, Source, round_even(round_even(s * 1e6, 0) / 1e4, 0) / 100 AS Total_MW, Plant_Count,
             round_even(round_even(s * 1e6, 0) / Plant_Count / 1e4, 0) / 100 AS Avg_MW FROM g)
SELECT *, CAST(row_number() OVER (PARTITION BY area, snapshot_at ORDER BY Total_MW DESC, Source) AS INT) AS Rank
FROM h"""

POWER_STACK_ALL_LISTINGS_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
g AS (SELECT src AS Source, sum(mw) AS s, count(*) AS Plant_Count
      FROM c WHERE mw IS NOT NULL AND src IS NOT NULL GROUP BY ALL),
h AS (SELECT Source, round_even(round_even(s * 1e6, 0) / 1e4, 0) / 100 AS Total_MW, Plant_Count,
             round_even(round_even(s * 1e6, 0) / Plant_Count / 1e4, 0) / 100 AS Avg_MW FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY Total_MW DESC, Source) AS INT) AS Rank FROM h"""

POWER_STACK_LATEST_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
l AS (SELECT * FROM c WHERE snapshot_at = (SELECT max(snapshot_at) FROM c c2 WHERE c2.area = c.area)),
g AS (SELECT area, snapshot_at, src AS Source, sum(mw) AS s, count(*) AS Plant_Count
      FROM l WHERE mw IS NOT NULL AND src IS NOT NULL GROUP BY ALL),
h AS (SELECT area, snapshot_at, Source, round_even(round_even(s * 1e6, 0) / 1e4, 0) / 100 AS Total_MW, Plant_Count,
             round_even(round_even(s * 1e6, 0) / Plant_Count / 1e4, 0) / 100 AS Avg_MW FROM g)
SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY Total_MW DESC, Source) AS INT) AS Rank
FROM h"""

_BY_SOURCE_CTE = f"""{CLEAN_RECORDS_CTE},
t AS (SELECT area, snapshot_at, src AS Source, sum(mw) AS Total_MW
      FROM c WHERE mw IS NOT NULL AND src IS NOT NULL GROUP BY ALL),
b AS (SELECT *, sum(Total_MW) OVER (PARTITION BY area, snapshot_at) AS Listing_MW,
             CAST(row_number() OVER (PARTITION BY area, snapshot_at ORDER BY round_even(Total_MW * 1e6, 0) DESC, Source) AS INT) AS Rank
      FROM t)"""

CAPACITY_BY_SOURCE_SQL = f"WITH {_BY_SOURCE_CTE} SELECT * FROM b"

STACK_SEGMENTS_SQL = f"""
WITH {_BY_SOURCE_CTE}
SELECT area, snapshot_at, Source, Rank,
       coalesce(sum(Total_MW) OVER (PARTITION BY area, snapshot_at ORDER BY Rank
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS Bottom_MW,
       coalesce(sum(Total_MW) OVER (PARTITION BY area, snapshot_at ORDER BY Rank
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + Total_MW AS Top_MW
FROM b"""

CAPACITY_SUMMARY_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT area, snapshot_at, count(mw) AS Valid, sum(mw) AS Total_MW, avg(mw) AS Mean_MW,
       min(mw) AS Min_MW, max(mw) AS Max_MW
FROM c GROUP BY area, snapshot_at"""

SOURCE_COUNTS_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
g AS (SELECT area, snapshot_at, src AS Source, count(*) AS Plants FROM c WHERE src IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY area, snapshot_at ORDER BY Plants DESC, Source) AS INT) AS Rank
FROM g"""

OPERATOR_CAPACITY_LATEST_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
l AS (SELECT *, regexp_replace(Operator, '^[\\t\\n\\x{{0B}}\\f\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x{{0B}}\\f\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+$', '', 'g') AS op
      FROM c WHERE snapshot_at = (SELECT max(snapshot_at) FROM c c2 WHERE c2.area = c.area)),
g AS (SELECT area, op AS Operator, count(*) AS Plants, coalesce(sum(mw), 0) AS Total_MW
      FROM l WHERE op IS NOT NULL AND op <> '' GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY round_even(Total_MW * 1e6, 0) DESC, Operator) AS INT) AS Rank FROM g"""

STACK_LABELS_SQL = f"""
WITH {_BY_SOURCE_CTE}
SELECT area, snapshot_at, Source,
       array_to_string(list_transform(regexp_extract_all(Source, '(\\p{{L}}+|[^\\p{{L}}]+)'),
            lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
         || ' (' || format('{{:,}}', CAST(round_even(round_even(Total_MW * 1e6, 0) / 1e6, 0) AS HUGEINT)) || ' MW)' AS Label,
       'Total: ' || format('{{:,}}', CAST(round_even(round_even(Listing_MW * 1e6, 0) / 1e6, 0) AS HUGEINT)) || ' MW' AS Total_Label
FROM b"""

CAPACITY_CUBE_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
n AS (SELECT area, src AS Source, {strip_space_sql('Operator')} AS Operator, mw, plant_url FROM c
      WHERE snapshot_at = (SELECT max(snapshot_at) FROM r WHERE r.area = c.area))
SELECT concat_ws(',', CASE WHEN grouping(area) = 0 THEN 'area' END, CASE WHEN grouping(Source) = 0 THEN 'Source' END,
                 CASE WHEN grouping(Operator) = 0 THEN 'Operator' END) AS Grouped_By,
       area, Source, Operator, coalesce(sum(mw), 0.0) AS Total_MW, count(DISTINCT plant_url) AS Plants
FROM n GROUP BY CUBE (area, Source, Operator)"""
