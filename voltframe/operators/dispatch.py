"""Hourly demand met by the merit order: clearing prices and the generation mix.

An area's curve has few blocks, so it travels as one array per area; the hours
are joined to it once and looked up row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.operators.merit import MERIT_ORDER_BY_AREA_SQL
from voltframe.sources.store import stored

#: Amounts of MW less than this apart count as equal.
TOLERANCE = 1e-6


def zone_demand(readings: DataFrame) -> DataFrame:
    """Known demand per zone and hour: the last usable report."""
    usable = F.abs("Demand_MW") < F.lit(float("inf"))  # false for NaN, which sorts above infinity
    return (readings.where(usable).groupBy("area", "zone", "hour_at")
            .agg(F.max_by("Demand_MW", F.struct("reported_at", "reading_id")).alias("Demand_MW")))


def hourly_demand(readings: DataFrame) -> DataFrame:
    """Demand per area and hour: the last usable report of each zone, summed over the zones."""
    return zone_demand(readings).groupBy("area", "hour_at").agg(F.sum("Demand_MW").alias("Demand_MW"))


def _with_curve(demand: DataFrame, curve: DataFrame, how: str, by: Sequence[str] = ("area",)) -> DataFrame:
    """Demand with the ``blocks`` of its curve in order of Rank, and the place (from 1) of the block that sets
    the price, null if none does. There is one curve for each value of ``by``."""
    below = F.lag("CumCapacity", 1, 0.0).over(Window.partitionBy(*by).orderBy("Rank"))
    blocks = (curve.withColumn("Below", below).groupBy(*by)
              .agg(F.array_sort(F.collect_list(F.struct("Rank", "Source", "MarginalCost", "CumCapacity", "Below"))).alias("blocks")))
    reached = F.transform("blocks", lambda b: b["CumCapacity"] - F.col("Demand_MW") > -TOLERANCE)
    place = F.array_position(reached, F.lit(True))
    return demand.join(stored(blocks, "area-curves"), list(by), how).withColumn("place", F.when(place > 0, place.cast("int")))


def clearing_prices(demand: DataFrame, curve: DataFrame, by: Sequence[str] = ("area",), keep: Sequence[str] = ()) -> DataFrame:
    """Cost of the block that meets each hour's demand, or the demand that no block meets; ``keep`` are further columns of ``demand``."""
    block = F.get("blocks", F.col("place") - 1)
    short = F.col("Demand_MW") - F.coalesce(F.element_at("blocks", -1)["CumCapacity"], F.lit(0.0))
    return _with_curve(demand, curve, "left", by).select(
        *by, *keep, "hour_at", "Demand_MW", block["Source"].alias("Source"), block["MarginalCost"].alias("Price"),
        F.when(F.col("place").isNotNull() | (short < TOLERANCE), 0.0).otherwise(short).alias("Shortfall_MW"))


def generation_mix(demand: DataFrame, curve: DataFrame) -> DataFrame:
    """Energy of every block when each hour is served cheapest first, its share of the area's, and the hours it priced."""
    hours = _with_curve(demand, curve, "inner").select(
        "area", F.greatest("Demand_MW", F.lit(0.0)).alias("load"), "place", F.posexplode("blocks").alias("at", "b"))
    served = F.least("load", "b.CumCapacity") - F.least("load", "b.Below")
    mix = hours.groupBy("area", F.col("b.Source").alias("Source")).agg(
        F.sum(served).alias("Energy_MWh"), F.count_if(F.col("at") + 1 == F.col("place")).alias("Hours_Priced"))
    total = F.sum("Energy_MWh").over(Window.partitionBy("area"))
    return mix.select("area", "Source", "Energy_MWh", F.when(total != 0, F.col("Energy_MWh") / total).alias("Share"), "Hours_Priced")


def fuel_exit_prices(demand: DataFrame, curve: DataFrame) -> DataFrame:
    """Prices and shortfall of each area if all plants of one block were shut down, for every block of its curve.

    Hours are counted once per block of their area, and summed up before any shuffle.
    """
    curve = stored(curve, "full-curves")
    exits = curve.select("area", F.col("Source").alias("Removed"))
    order = Window.partitionBy("area", "Removed").orderBy("Rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining = (exits.join(curve, "area").where(F.col("Source") != F.col("Removed"))
                 .withColumn("CumCapacity", F.sum("Output_MW").over(order)))
    hours = clearing_prices(demand, curve).select("area", "hour_at", "Demand_MW", F.col("Price").alias("Old_Price")).join(exits, "area")
    after = clearing_prices(hours, remaining, by=("area", "Removed"), keep=("Old_Price",))
    dearer = F.col("Old_Price").isNotNull() & (F.col("Price").isNull() | (F.col("Price") > F.col("Old_Price")))
    return after.groupBy("area", F.col("Removed").alias("Source")).agg(
        F.avg("Price").alias("Mean_Price"), F.count_if(dearer).alias("Hours_Dearer"),
        F.count_if(F.col("Shortfall_MW") > 0).alias("Hours_Short"), F.sum("Shortfall_MW").alias("Shortfall_MWh"))


# --- DuckDB statements, for tests --------------------------------------------

_PRICES_CTE = f"""
curve AS ({MERIT_ORDER_BY_AREA_SQL}),
z AS (SELECT area, hour_at, Demand_MW FROM demand_readings WHERE isfinite(Demand_MW)
      QUALIFY row_number() OVER (PARTITION BY area, zone, hour_at ORDER BY reported_at DESC, reading_id DESC) = 1),
d AS (SELECT area, hour_at, sum(Demand_MW) AS Demand_MW FROM z GROUP BY ALL),
top AS (SELECT area, arg_max(CumCapacity, Rank) AS top FROM curve GROUP BY area),
hit AS (SELECT d.area, hour_at, min(Rank) AS Rank FROM d JOIN curve ON d.area = curve.area AND CumCapacity - Demand_MW > -1e-6 GROUP BY ALL),
prices AS (
  SELECT d.area, d.hour_at, Demand_MW, Source, MarginalCost AS Price,
         CASE WHEN hit.Rank IS NOT NULL OR Demand_MW - coalesce(top, 0) < 1e-6 THEN 0.0 ELSE Demand_MW - coalesce(top, 0) END AS Shortfall_MW
  FROM d LEFT JOIN top ON d.area = top.area LEFT JOIN hit ON d.area = hit.area AND d.hour_at = hit.hour_at
  LEFT JOIN curve ON curve.area = hit.area AND curve.Rank = hit.Rank)"""

CLEARING_PRICES_SQL = f"WITH {_PRICES_CTE} SELECT * FROM prices"

GENERATION_MIX_SQL = f"""
WITH {_PRICES_CTE},
steps AS (SELECT *, lag(CumCapacity, 1, 0) OVER (PARTITION BY area ORDER BY Rank) AS below FROM curve),
e AS (SELECT steps.area, steps.Source, count_if(prices.Source = steps.Source) AS Hours_Priced,
             sum(least(greatest(Demand_MW, 0), CumCapacity) - least(greatest(Demand_MW, 0), below)) AS Energy_MWh
      FROM steps JOIN prices ON steps.area = prices.area GROUP BY ALL)
SELECT area, Source, Energy_MWh, Energy_MWh / nullif(sum(Energy_MWh) OVER (PARTITION BY area), 0) AS Share, Hours_Priced FROM e"""


FUEL_EXIT_PRICES_SQL = f"""
WITH {_PRICES_CTE},
exits AS (SELECT area, Source AS Removed FROM curve),
remaining AS (SELECT e.area, Removed, Source, MarginalCost, Rank, sum(Output_MW) OVER (PARTITION BY e.area, Removed ORDER BY Rank) AS CumCapacity
              FROM exits e JOIN curve ON curve.area = e.area AND Source <> Removed),
tops AS (SELECT area, Removed, arg_max(CumCapacity, Rank) AS top FROM remaining GROUP BY ALL),
hours AS (SELECT p.area, p.hour_at, e.Removed, any_value(p.Demand_MW) AS mw, any_value(p.Price) AS old, arg_min(r.MarginalCost, r.Rank) AS new, min(r.Rank) AS Rank
          FROM prices p JOIN exits e ON e.area = p.area
          LEFT JOIN remaining r ON r.area = e.area AND r.Removed = e.Removed AND r.CumCapacity - p.Demand_MW > -1e-6 GROUP BY ALL),
s AS (SELECT hours.*, CASE WHEN Rank IS NOT NULL OR mw - coalesce(top, 0) < 1e-6 THEN 0.0 ELSE mw - coalesce(top, 0) END AS short
      FROM hours LEFT JOIN tops ON tops.area = hours.area AND tops.Removed = hours.Removed)
SELECT area, Removed AS Source, avg(new) AS Mean_Price, count_if(old IS NOT NULL AND (new IS NULL OR new > old)) AS Hours_Dearer,
       count_if(short > 0) AS Hours_Short, sum(short) AS Shortfall_MWh FROM s GROUP BY ALL"""
