"""Jobs on the changes between listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import history, stack, timeline
from voltframe.operators import records as rec
from voltframe.operators.records import LISTING
from voltframe.plans.records import _plants
from voltframe.sources.store import stored
from voltframe.sources.tables import RECORD_COLUMNS, records


def plant_churn(spark: SparkSession, root: str) -> DataFrame:
    """Repeated arrivals are identical rows, so plant sightings (distinct
    listing and plant_url) need no record de-duplication: raw rows are used."""
    return history.plant_churn(records(spark, root, ["record_id", "area", "snapshot_at", "plant_url"]))


def plant_capacity_changes(spark: SparkSession, root: str) -> DataFrame:
    """The greatest record_id of a plant in a listing is the same row whether
    or not its copies are removed first, so raw rows are used."""
    raw = records(spark, root, ["record_id", "area", "snapshot_at", "plant_url", "Output"])
    return history.plant_capacity_changes(raw.transform(rec.with_capacity))


def snapshot_capacity_delta(spark: SparkSession, root: str) -> DataFrame:
    listings = history.listing_sequence(records(spark, root, ["area", "snapshot_at"]))
    return history.snapshot_capacity_delta(stack.capacity_by_source(_plants(spark, root)), listings)


def upsert_master(spark: SparkSession, master_path: str, plants: DataFrame) -> DataFrame:
    """Merge cleaned records into the master stored at ``master_path`` and
    return the new master view.  Writes a new committed version; the previous
    one stays readable until the commit."""
    from voltframe.sources import store
    current = store.current_version(spark, master_path)
    old = None
    if current is not None:
        base = store.version_path(master_path, current)
        old = {part: spark.read.parquet(f"{base}/{part}") for part in ("plants", "sightings", "areas")}
    merged = history.merge_master(old, history.master_batch(plants))
    target = store.next_version(spark, master_path)
    base = store.version_path(master_path, target)
    for part, df in merged.items():
        df.write.parquet(f"{base}/{part}")
    store.commit(spark, master_path, target)
    return read_master(spark, master_path)


def read_master(spark: SparkSession, master_path: str) -> DataFrame:
    from voltframe.sources import store
    base = store.version_path(master_path, store.current_version(spark, master_path))
    return history.master_view({part: spark.read.parquet(f"{base}/{part}")
                                for part in ("plants", "sightings", "areas")})


def plant_master_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge all records into the plant master stored under ``target``, by default a new one, and return it."""
    from voltframe.session import run_folder
    # Every part of the master (newest row per plant, first and last
    # sighting, distinct sightings, latest listing per area) is the same with
    # or without identical repeated rows, so raw records are merged directly.
    cols = ["record_id", "area", "snapshot_at", "ingested_at", "Name", "Operator", "Output", "Source",
            "Method", "plant_url", "wikidata_url"]
    plants = records(spark, root, cols).transform(rec.with_capacity).transform(rec.normalize_text)
    return upsert_master(spark, target or f"{run_folder(spark, 'plant_master')}/master", plants)


def capacity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Installed capacity per fuel over all areas at the end of every month."""
    return timeline.capacity_timeline(_plants(spark, root), records(spark, root, LISTING))


def plant_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every plant's versions as a table and return it, so that any past state can be looked up."""
    cols = [c for c in RECORD_COLUMNS if c not in ("page_url", "row_idx")]
    plants = records(spark, root, cols).transform(rec.with_capacity).transform(rec.normalize_text)
    return stored(timeline.plant_history(plants, records(spark, root, LISTING)), "plant_history")
