"""Unusual, missing and coming hours of demand, judged by the same hour of the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS_BEFORE = 28
LEAST_DAYS = 7
SPREADS = 5
TOLERANCE = 1e-6
#: Hours of a forecast, and the least days of history for which an earlier forecast is made as a test.
FORECAST_HOURS = 168
TEST_DAYS = 14


def _median(values: Column) -> Column:
    """Median of an array; the mean of the middle two of an even number of values, null for none."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = F.get(ordered, F.floor((size - 1) / 2).cast("int")), F.get(ordered, F.floor(size / 2).cast("int"))
    return F.when(size > 0, (low + high) / 2)


def demand_outliers(demand: DataFrame) -> DataFrame:
    """Compare each zone's known demand with that of the same hour on the 28 days before.

    ``demand`` has one row per area, zone and hour_at. An hour without known demand gets a row, with an
    estimate in Median_MW, if it lies before the zone's last known hour and any of the days before is known.
    A window holds one time of day of one zone, so even a long history is shared among tasks.
    """
    day = F.datediff("hour_at", F.lit("1970-01-01").cast("date"))
    series = ["area", "zone", "_time"]
    zone_end = demand.groupBy("area", "zone").agg(F.max("hour_at").alias("_end"))
    known = (demand.withColumns({"_day": day, "_time": F.col("hour_at") - F.date_trunc("day", "hour_at")})
             .join(zone_end.withColumnsRenamed({"area": "_area", "zone": "_zone"}), F.col("area").eqNullSafe(F.col("_area")) & F.col("zone").eqNullSafe(F.col("_zone"))))
    # After each known hour, the days up to the next one that can still be compared with it.
    following = F.lead("_day").over(Window.partitionBy(*series).orderBy("_day"))
    gap = F.least(F.coalesce(following - 1 - F.col("_day"), F.lit(DAYS_BEFORE)), F.lit(DAYS_BEFORE))
    ahead = F.transform(F.filter(F.sequence(F.lit(0), gap), lambda d: d > 0), lambda d: F.struct(
        (F.col("_day") + d).alias("_day"), (F.col("hour_at") + F.make_dt_interval(d)).alias("hour_at")))
    missing = (known.withColumn("_ahead", ahead).select(*series, "_end", F.inline("_ahead")).where(F.col("hour_at") < F.col("_end"))
               .withColumn("Demand_MW", F.lit(None).cast("double")))
    columns = [*series, "_day", "hour_at", "Demand_MW"]
    before = Window.partitionBy(*series).orderBy("_day").rangeBetween(-DAYS_BEFORE, -1)
    compared = (known.select(*columns).unionByName(missing.select(*columns)).withColumn("_before", F.collect_list("Demand_MW").over(before))
                .withColumn("Median_MW", _median(F.col("_before")))
                .withColumn("Spread_MW", _median(F.transform("_before", lambda x: F.abs(x - F.col("Median_MW"))))))
    unusual = F.abs(F.col("Demand_MW") - F.col("Median_MW")) > SPREADS * F.col("Spread_MW") + TOLERANCE
    return compared.select("area", "zone", "hour_at", "Demand_MW", F.size("_before").alias("Days"), "Median_MW", "Spread_MW",
                           F.when(F.size("_before") >= LEAST_DAYS, unusual).alias("Unusual"))


def demand_forecast(demand: DataFrame) -> DataFrame:
    """Demand of each area in the week after its last known hour.

    The forecast is the median of the hour of day, shifted by the weekday's median distance from it, over the last 28
    days; a single odd day moves neither. Areas with two weeks of history also get the forecast that was possible a week earlier
    (Test is true), to compare with what came. ``demand`` has one row per area and hour_at and is read several times.
    """
    hours, last = F.make_dt_interval(hours=F.lit(FORECAST_HOURS)), F.max("hour_at")
    tested = F.min("hour_at") <= last - F.make_dt_interval(days=F.lit(TEST_DAYS))
    now = F.struct(F.lit(False).alias("Test"), last.alias("_from"))
    earlier = F.struct(F.lit(True).alias("Test"), (last - hours).alias("_from"))
    forecasts = demand.groupBy("area").agg(F.when(tested, F.array(now, earlier)).otherwise(F.array(now)).alias("f")).select("area", F.inline("f"))
    key = ["area", "Test"]
    past = demand.join(forecasts, "area").where(F.col("hour_at") <= F.col("_from")).withColumns({"_hour": F.hour("hour_at"), "_weekday": F.weekday("hour_at")})
    ends = past.groupBy(*key).agg(F.max("hour_at").alias("_end"))
    recent = past.join(ends, key).where(F.col("hour_at") > F.col("_end") - F.make_dt_interval(days=F.lit(DAYS_BEFORE)))
    usual = recent.groupBy(*key, "_hour").agg(F.median("Demand_MW").alias("_usual"))
    shift = recent.join(usual, [*key, "_hour"]).groupBy(*key, "_weekday").agg(F.median(F.col("Demand_MW") - F.col("_usual")).alias("_shift"))
    level = recent.groupBy(*key).agg(F.median("Demand_MW").alias("_level"))
    coming = (forecasts.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_HOURS))))
              .withColumn("hour_at", F.col("_from") + F.make_dt_interval(hours=F.col("_ahead")))
              .withColumns({"_hour": F.hour("hour_at"), "_weekday": F.weekday("hour_at")}))
    return (coming.join(level, key).join(usual, [*key, "_hour"], "left").join(shift, [*key, "_weekday"], "left")
            .select("area", "hour_at", "Test", (F.coalesce("_usual", "_level") + F.coalesce("_shift", F.lit(0.0))).alias("Forecast_MW")))


# --- DuckDB statement, for tests ---------------------------------------------

DEMAND_OUTLIERS_SQL = f"""
WITH z AS (SELECT area, zone, hour_at, Demand_MW FROM demand_readings WHERE isfinite(Demand_MW)
           QUALIFY row_number() OVER (PARTITION BY area, zone, hour_at ORDER BY reported_at DESC, reading_id DESC) = 1),
hours AS (SELECT area, zone, hour_at FROM z UNION
          SELECT z.area, z.zone, z.hour_at + to_days(d::INTEGER) FROM z, range(1, {DAYS_BEFORE + 1}) t(d)
          WHERE z.hour_at + to_days(d::INTEGER) < (SELECT max(hour_at) FROM z y WHERE y.area = z.area AND y.zone = z.zone)),
b AS (SELECT hours.area, hours.zone, hours.hour_at, list(p.Demand_MW) FILTER (p.Demand_MW IS NOT NULL) AS before
      FROM hours LEFT JOIN z p ON p.area = hours.area AND p.zone = hours.zone AND p.hour_at < hours.hour_at
        AND p.hour_at >= hours.hour_at - INTERVAL {DAYS_BEFORE} DAY AND p.hour_at::TIME = hours.hour_at::TIME GROUP BY ALL),
m AS (SELECT *, coalesce(len(before), 0)::INTEGER AS Days, list_median(before) AS Median_MW FROM b),
s AS (SELECT *, list_median(list_transform(before, lambda x: abs(x - Median_MW))) AS Spread_MW FROM m)
SELECT s.area, s.zone, s.hour_at, Demand_MW, Days, Median_MW, Spread_MW,
       CASE WHEN Days >= {LEAST_DAYS} THEN abs(Demand_MW - Median_MW) > {SPREADS} * Spread_MW + 1e-6 END AS Unusual
FROM s LEFT JOIN z USING (area, zone, hour_at)"""
