"""Operators on plant records: de-duplication, capacity and text cleaning,
listing selection and the valid / quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.sources.store import stored
from voltframe.functions.capacity import megawatts, megawatts_sql
from voltframe.functions.text import strip_space, strip_space_sql

LISTING = ["area", "snapshot_at"]
TEXT_COLUMNS = ["Name", "Operator", "Method"]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record_id; repeated arrivals are identical copies, so
    keeping any one is exact.  Keyed on the long record_id alone, which has
    no hot value; this measured faster than a distinct over all projected
    columns, whose wide hash keys cannot combine anything map-side when
    nearly every row is unique."""
    return records.dropDuplicates(["record_id"])


def with_capacity(df: DataFrame, column: str = "Output") -> DataFrame:
    """Add ``Output_Raw`` (the text as written) and ``Output_MW`` (its MW reading)."""
    return df.withColumns({"Output_Raw": F.col(column), "Output_MW": megawatts(column)})


def normalize_capacity(records: DataFrame) -> DataFrame:
    """record_id, Output_Raw and Output_MW for each distinct record."""
    return (records.select("record_id", "Output").transform(dedupe_records)
            .select("record_id", F.col("Output").alias("Output_Raw"),
                    megawatts("Output").alias("Output_MW")))


def normalize_text(df: DataFrame) -> DataFrame:
    """Strip Name, Operator and Method (where present) of outer Unicode white
    space, and strip and lower-case Source.  ';' lists stay whole; idempotent."""
    present = set(df.columns)
    changes = {c: strip_space(c) for c in TEXT_COLUMNS if c in present}
    if "Source" in present:
        changes["Source"] = F.lower(strip_space("Source"))
    return df.withColumns(changes) if changes else df


def clean_records(records: DataFrame) -> DataFrame:
    """Distinct records with MW parsed and text cleaned: the plant table of a
    listing job (Output kept; Output_Raw and Output_MW added)."""
    return records.transform(dedupe_records).transform(with_capacity).transform(normalize_text)


def latest_listing(records: DataFrame) -> DataFrame:
    """Rows of each area's most recent listing (greatest snapshot_at), whatever
    their arrival time.  The latest time of each area is stored first (one row
    per area), so the records are filtered where they are read, before any shuffle."""
    latest = records.groupBy("area").agg(F.max("snapshot_at").alias("snapshot_at"))
    return records.join(stored(latest, "latest-listings"), ["area", "snapshot_at"], "left_semi")


def valid_plants(plants: DataFrame) -> DataFrame:
    """Rows with a parsed capacity; zero is valid."""
    return plants.where(F.col("Output_MW").isNotNull())


def quarantined_plants(plants: DataFrame) -> DataFrame:
    """Rows without a parsed capacity (the complement of ``valid_plants``)."""
    return plants.where(F.col("Output_MW").isNull())


VALID_COLUMNS = ["record_id", "area", "snapshot_at", "Name", "Operator", "Source", "Method",
                 "plant_url", "wikidata_url", "Output_Raw", "Output_MW"]


# --- DuckDB statements of the record jobs, for tests -------------------------

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM plant_records"

CLEAN_RECORDS_CTE = f"""
r AS (SELECT DISTINCT * FROM plant_records),
c AS (SELECT *, {megawatts_sql('Output')} AS mw,
             lower({strip_space_sql('Source')}) AS src
      FROM r)"""

DEDUPE_PLANT_RECORDS_SQL = DISTINCT_RECORDS_SQL

NORMALIZE_CAPACITY_SQL = f"""
SELECT record_id, Output AS Output_Raw, {megawatts_sql('Output')} AS Output_MW
FROM (SELECT DISTINCT record_id, Output FROM plant_records)"""

NORMALIZE_TEXT_SQL = f"""
SELECT record_id, {strip_space_sql('Name')} AS Name, {strip_space_sql('Operator')} AS Operator,
       lower({strip_space_sql('Source')}) AS Source, {strip_space_sql('Method')} AS Method
FROM (SELECT DISTINCT record_id, Name, Operator, Source, Method FROM plant_records)"""

LATEST_LISTING_PER_AREA_SQL = """
WITH r AS (SELECT DISTINCT * FROM plant_records)
SELECT * FROM r
WHERE snapshot_at = (SELECT max(snapshot_at) FROM r r2 WHERE r2.area = r.area)"""

VALID_PLANTS_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT record_id, area, snapshot_at, {strip_space_sql('Name')} AS Name,
       {strip_space_sql('Operator')} AS Operator, src AS Source, {strip_space_sql('Method')} AS Method,
       plant_url, wikidata_url, Output AS Output_Raw, mw AS Output_MW
FROM c WHERE mw IS NOT NULL"""

STREAM_CLEAN_RECORDS_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT record_id, area, snapshot_at, {strip_space_sql('Name')} AS Name, {strip_space_sql('Operator')} AS Operator,
       src AS Source, {strip_space_sql('Method')} AS Method, Output AS Output_Raw, mw AS Output_MW
FROM c"""
