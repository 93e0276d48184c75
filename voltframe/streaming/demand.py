"""Hourly demand as known a few hours after each hour began.

Whether a reading is on time depends on the reading alone, so neither the order of files nor the size
of batches matters. Readings on time decide the hour; late ones are set aside, as they are, in a
table of corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.streaming.state import newest_by_key

ON_TIME_HOURS = 6


def hourly_demand(spark: SparkSession, source: str, schema, corrections: str, checkpoint: str,
                  on_time_hours: int = ON_TIME_HOURS, available_now: bool = True) -> DataFrame:
    """Demand per area and hour, summed over the last reading on time of each zone.

    Readings without a finite value are ignored. Late ones are appended to the Parquet table ``corrections``,
    each exactly once across restarts. The state holds one reading per zone and hour.
    """
    readings = spark.readStream.schema(schema).parquet(source)
    usable = readings.where(F.abs("Demand_MW") < F.lit(float("inf")))  # false for NaN, which sorts above infinity
    on_time = F.col("reported_at") < F.col("hour_at") + F.make_dt_interval(hours=F.lit(on_time_hours))
    writer = (usable.where(~on_time).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint}/corrections").option("path", corrections))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    kept = usable.where(on_time).select("area", "zone", "hour_at", "reported_at", "reading_id", "Demand_MW")
    latest = newest_by_key(kept, ["area", "zone", "hour_at"], ["reported_at", "reading_id"], f"{checkpoint}/hours", available_now)
    return latest.groupBy("area", "hour_at").agg(F.sum("Demand_MW").alias("Demand_MW"), F.count(F.lit(1)).alias("Zones"))


# --- DuckDB statement, for tests ---------------------------------------------

STREAM_HOURLY_DEMAND_SQL = f"""
WITH z AS (SELECT area, hour_at, Demand_MW FROM demand_readings
           WHERE isfinite(Demand_MW) AND reported_at < hour_at + INTERVAL {ON_TIME_HOURS} HOUR
           QUALIFY row_number() OVER (PARTITION BY area, zone, hour_at ORDER BY reported_at DESC, reading_id DESC) = 1)
SELECT area, hour_at, sum(Demand_MW) AS Demand_MW, count(*) AS Zones FROM z GROUP BY ALL"""
