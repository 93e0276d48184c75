"""Jobs that meet reported demand with the supply curves of the plant list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import demand, dispatch
from voltframe.plans.merit import merit_order_by_area
from voltframe.sources.store import stored
from voltframe.sources.tables import read_table

READING_COLUMNS = ["reading_id", "area", "zone", "hour_at", "reported_at", "Demand_MW"]


def _demand(spark: SparkSession, root: str) -> DataFrame:
    return dispatch.hourly_demand(read_table(spark, root, "demand_readings", READING_COLUMNS))


def clearing_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price, price-setting block and shortfall of every area and hour."""
    return dispatch.clearing_prices(_demand(spark, root), merit_order_by_area(spark, root))


def generation_mix(spark: SparkSession, root: str) -> DataFrame:
    """Energy each block of an area would generate over all reported hours."""
    return dispatch.generation_mix(_demand(spark, root), merit_order_by_area(spark, root))


def demand_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Unusual and missing hours of every zone's demand."""
    return demand.demand_outliers(dispatch.zone_demand(read_table(spark, root, "demand_readings", READING_COLUMNS)))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Demand and price of every area in the coming week, with last week's forecast as a test."""
    forecast = demand.demand_forecast(stored(_demand(spark, root), "hourly-demand")).withColumnRenamed("Forecast_MW", "Demand_MW")
    prices = dispatch.clearing_prices(forecast, merit_order_by_area(spark, root), keep=("Test",))
    return prices.withColumnRenamed("Demand_MW", "Forecast_MW").select("area", "hour_at", "Test", "Forecast_MW", "Source", "Price")


def fuel_exit_prices(spark: SparkSession, root: str) -> DataFrame:
    """What shutting down each merit-order block would do to its area's prices and supply."""
    return dispatch.fuel_exit_prices(_demand(spark, root), merit_order_by_area(spark, root))
