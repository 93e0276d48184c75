"""Approximate-aggregate jobs and the plant identity components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import approx, identity
from voltframe.plans.quality import rejected_texts
from voltframe.plans.records import _latest_plants
from voltframe.sources.tables import records


def approx_distinct_outputs(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_outputs(records(spark, root, ["area", "record_id", "Output"]))


def approx_distinct_plants(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_plants(records(spark, root, ["area", "snapshot_at", "plant_url"]))


def approx_capacity_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.capacity_percentiles(_latest_plants(spark, root), ["area", "Source"])


def approx_top_rejected_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent unparseable texts with estimated counts.  Rejected rows are
    filtered before repeated arrivals are removed; after that only sketches are shuffled."""
    return approx.top_texts(rejected_texts(spark, root), "Output")


def plant_identity_components(spark: SparkSession, root: str) -> DataFrame:
    return identity.plant_components(records(spark, root, ["plant_url", "wikidata_url"]))
