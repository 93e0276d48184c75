"""The streaming jobs run over the stored tables as sources.

Each job streams the stored table (in file order) to completion with an
available-now trigger and returns the result read from its sink. Progress and sink
lie in the folder ``target``: a later call with the same folder reads only files that
arrived since. Without one the job starts afresh in a new run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.session import run_folder, table_path
from voltframe.streaming import demand as demand_stream
from voltframe.streaming import pages as page_stream
from voltframe.streaming import records as record_stream


def _source(spark: SparkSession, root: str, name: str):
    path = table_path(root, name)
    folder, file = path.rsplit("/", 1)
    return f"{folder}/{{{file}}}", spark.read.parquet(path).schema


def stream_clean_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    source, schema = _source(spark, root, "plant_records")
    base = target or run_folder(spark, "stream_clean_records")
    return record_stream.clean_records_to_table(spark, source, schema, f"{base}/table", f"{base}/checkpoint")


def stream_power_stack(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    source, schema = _source(spark, root, "plant_records")
    base = target or run_folder(spark, "stream_power_stack")
    return record_stream.power_stack_stream(spark, source, schema, f"{base}/store", f"{base}/checkpoint")


def stream_parse_quality(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    source, schema = _source(spark, root, "plant_records")
    base = target or run_folder(spark, "stream_parse_quality")
    return record_stream.parse_quality_stream(spark, source, schema, f"{base}/store", f"{base}/checkpoint")


def _newest_fetches(spark: SparkSession, root: str, base: str) -> DataFrame:
    source, schema = _source(spark, root, "stat_pages")
    return page_stream.newest_fetches(spark, source, schema, f"{base}/checkpoint")


def stream_page_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return page_stream.current_rows(_newest_fetches(spark, root, target or run_folder(spark, "stream_page_ingest")))


def stream_current_capacity(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Installed capacity per area and fuel, from the newest fetch of every page address."""
    return page_stream.current_capacity(_newest_fetches(spark, root, target or run_folder(spark, "stream_current_capacity")))


def stream_hourly_demand(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Hourly demand as known six hours after the hour began; later reports go to the table ``corrections``."""
    source, schema = _source(spark, root, "demand_readings")
    base = target or run_folder(spark, "stream_hourly_demand")
    return demand_stream.hourly_demand(spark, source, schema, f"{base}/corrections", f"{base}/checkpoint")
