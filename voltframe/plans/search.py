"""Search jobs over plant records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators import search, search_index as index, similar_names
from voltframe.session import run_folder
from voltframe.sources.tables import plant_list, records

INDEXED_TERMS = ["nuclear", "kraftwerk 1", "^gas", "gw$", "diesel|geothermal"]
SECOND_RUN_FROM = dt.datetime(2026, 1, 1)

_COLS = ["record_id", "area", *search.SEARCHABLE]


def search_column(spark: SparkSession, root: str, term: str = "hydro", column: str | None = "Source") -> DataFrame:
    return search.search_records(records(spark, root, _COLS), term, column)


def search_all_columns(spark: SparkSession, root: str, term: str = "nuclear") -> DataFrame:
    return search.search_records(records(spark, root, _COLS), term, None)


def search_match_count(spark: SparkSession, root: str, term: str = "hydro", column: str | None = None) -> DataFrame:
    return search.search_match_count(records(spark, root, _COLS), term, column)


def search_terms_batch(spark: SparkSession, root: str,
                       terms: list[tuple[str, str | None]] | None = None) -> DataFrame:
    return search.search_terms_batch(records(spark, root, _COLS), terms or search.BATCH_TERMS)


def search_index(spark: SparkSession, root: str, terms: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Index the records that arrived before 2026, add the later ones, and answer saved searches from the index.

    ``target`` is the folder of the index; with one of an earlier call, only records new since then are added.
    """
    folder = f"{target or run_folder(spark, 'search_index')}/index"
    arrived = records(spark, root, [*_COLS, "ingested_at"])
    late = F.col("ingested_at") >= F.lit(SECOND_RUN_FROM).cast("timestamp_ntz")
    index.add_records(arrived.where(~late), folder)
    index.add_records(arrived.where(late), folder)
    return index.search_terms(spark, folder, terms or INDEXED_TERMS)


def plants_by_similar_name(spark: SparkSession, root: str) -> DataFrame:
    """The recorded plant names closest to every listed plant's name."""
    return similar_names.plants_by_similar_name(plant_list(spark, root, ["plant_id", "Name"]), records(spark, root, ["Name"]))
