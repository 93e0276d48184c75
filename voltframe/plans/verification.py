"""Comparison of stored exports with the plant records, and renewal of those that no longer match.

Exports are kept in generations: a renewed export goes to the next generation's folder and nothing is
overwritten. The newest generation of each listing is in force.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators import records as rec
from voltframe.plans.exports import CSV_OPTIONS, PARTS, keyed, cleaned_listing_rows, write_header_only, write_listing_csv
from voltframe.session import run_folder
from voltframe.sources.store import exists, stored
from voltframe.sources.tables import records

COMPARED = [c for c in rec.VALID_COLUMNS if c not in ("record_id", "snapshot_at", "Output_MW")]


def write_generation(plants: DataFrame, listings: DataFrame, folder: str, generation: int) -> None:
    """Export the rows of the given listings (area, snapshot_at); those without rows get a header only."""
    root = f"{folder}/generation-{generation}"
    write_listing_csv(plants.join(listings, rec.LISTING, "left_semi").select(rec.VALID_COLUMNS), root, "full")
    write_header_only(listings.join(plants, rec.LISTING, "left_anti"), rec.VALID_COLUMNS, root, "full")
    listings.withColumn("generation", F.lit(generation)).write.parquet(f"{folder}/listings/{generation}")


def _generations(spark: SparkSession, folder: str) -> int:
    number = 0
    while exists(spark, f"{folder}/listings/{number + 1}/_SUCCESS"):
        number += 1
    return number


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the files in force, each field as text, with the folder names of its listing."""
    schema = ", ".join(f"`{c}` string" for c in [*rec.VALID_COLUMNS, *PARTS])
    numbers = range(1, _generations(spark, folder) + 1)
    files = [spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", pathGlobFilter="*.csv")
             .csv(f"{folder}/generation-{n}/full").withColumn("generation", F.lit(n)) for n in numbers]
    listings = reduce(DataFrame.unionByName, [spark.read.parquet(f"{folder}/listings/{n}") for n in numbers])
    newest = stored(keyed(listings).groupBy(*PARTS).agg(F.max("generation").alias("generation")), "exports-in-force")
    return reduce(DataFrame.unionByName, files).join(newest, [*PARTS, "generation"], "left_semi")


def fingerprints(rows: DataFrame) -> DataFrame:
    """What a comparison needs of each row, so that its texts need not be shuffled: record_id, the folder names of its
    listing, and as ``row`` its time, its capacity and a 64-bit checksum of all other fields."""
    time = F.col("snapshot_at").try_cast("timestamp_ntz").alias("snapshot_at")
    texts = F.xxhash64(*[F.coalesce(c, F.lit("")) for c in COMPARED]).alias("texts")
    return rows.select(F.col("record_id").try_cast("long").alias("record_id"), *PARTS, F.struct(time, "Output_MW", texts).alias("row"))


def differences(rows: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per record that only the table has ('missing'), only a file has ('extra') or that differs ('changed').

    Null and '' are equal, and so are numbers less than one part in a billion apart.
    """
    table = fingerprints(keyed(plants)).withColumnRenamed("row", "own")
    files = fingerprints(rows).withColumnRenamed("row", "file")
    mw, own_mw = F.col("file.Output_MW").try_cast("double"), F.col("own.Output_MW")
    same_mw = F.when(own_mw.isNull(), F.coalesce("file.Output_MW", F.lit("")) == "").otherwise(
        F.coalesce(F.abs(mw - own_mw) <= 1e-9 * F.abs(own_mw), F.lit(False)))
    same_time = F.coalesce(F.col("file.snapshot_at") == F.col("own.snapshot_at"), F.lit(False))
    kind = (F.when(F.col("file").isNull(), "missing").when(F.col("own").isNull(), "extra")
            .when(~((F.col("file.texts") == F.col("own.texts")) & same_mw & same_time), "changed"))
    return (table.join(files, ["record_id", *PARTS], "full").withColumn("Difference", kind).where("Difference is not null")
            .select(F.col(PARTS[0]).alias("area"), F.coalesce("own.snapshot_at", "file.snapshot_at").alias("snapshot_at"), "record_id", "Difference"))


def verify_exports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compare the stored exports with all plant records, list what differs and renew those exports.

    Without exports under ``target`` the first ones are written, with the rows that arrived within a day of their
    listing. Exports that match stay untouched.
    """
    folder = target or run_folder(spark, "verify_exports")
    in_time = F.col("ingested_at") < F.col("snapshot_at") + F.expr("interval 24 hours")
    arrived = stored(cleaned_listing_rows(records(spark, root).withColumn("in_time", in_time), keep=("in_time",)), "listing-rows")
    plants = arrived.select(*rec.VALID_COLUMNS)
    if not _generations(spark, folder):
        write_generation(arrived.where("in_time"), stored(plants.select(*rec.LISTING).distinct(), "listings"), folder, 1)
    found = stored(differences(stored_rows(spark, folder), plants), "export-differences")
    changed = keyed(found).select(*PARTS).distinct()
    listings = keyed(plants.select(*rec.LISTING).distinct()).join(changed, PARTS, "left_semi").select(*rec.LISTING)
    if not found.isEmpty():
        write_generation(plants, stored(listings, "changed-listings"), folder, _generations(spark, folder) + 1)
    return found


# --- DuckDB statement, for tests ---------------------------------------------

VERIFY_EXPORTS_SQL = """
SELECT DISTINCT area, snapshot_at, record_id, 'missing' AS Difference FROM plant_records
WHERE ingested_at >= snapshot_at + INTERVAL 24 HOUR"""
