"""CSV exports of the cleaned listings and the end-to-end page ingest.

Exports are written by Spark's CSV writer, one folder per export:
``<root>/<kind>/export_area=<area>/export_snapshot=<yyyyMMdd_HHmmss>/part-*.csv``.
Every write goes to a folder the run creates; nothing is overwritten.
Every part file has a header line; fields holding a comma, quote or line
break are quoted with doubled quotes; nulls and empty strings are written as
empty fields; text is never trimmed.  Rows are dealt out by listing once, when
copies are removed and the cleaned rows are stored; every export is then written
from the stored rows as they lie.  A large listing is split over several tasks
and files instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators import records as rec
from voltframe.operators import stack
from voltframe.operators.detection import clean_plants
from voltframe.session import run_folder, scan_parts
from voltframe.sources import html_tables, store
from voltframe.sources.tables import read_table, records, spread

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true", "nullValue": "",
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
PARTS = ["export_area", "export_snapshot"]
STACK_COLUMNS = ["Source", "Total_MW", "Plant_Count", "Avg_MW"]
#: Groups that the rows of each listing are dealt to by hash, so that no task gets a large listing whole.
SPREAD = 8
#: Bytes of stored rows that a task sorts by listing; as rows in memory they take many times the room.
SORTED_BYTES = 16 << 20


def keyed(df: DataFrame) -> DataFrame:
    return df.withColumns({"export_area": F.col("area"),
                           "export_snapshot": F.date_format("snapshot_at", "yyyyMMdd_HHmmss")})


def export_path(root: str, kind: str) -> F.Column:
    return F.concat(F.lit(f"{root.rstrip('/')}/{kind}/export_area="), F.col("export_area"),
                    F.lit("/export_snapshot="), F.col("export_snapshot"))


def write_listing_csv(df: DataFrame, root: str, kind: str) -> None:
    """Write one CSV export per listing into ``<root>/<kind>``.

    The rows are not moved: they should lie together by listing, as ``cleaned_listing_rows`` leaves them, since
    every task writes a file for each listing that it meets."""
    with scan_parts(df.sparkSession, SORTED_BYTES):
        (keyed(df).write.mode("append").options(**CSV_OPTIONS)
         .partitionBy(*PARTS).csv(f"{root.rstrip('/')}/{kind}"))


def write_header_only(listings: DataFrame, columns: list[str], root: str, kind: str) -> None:
    """Header-only exports for listings that have no rows of this kind."""
    header = ",".join(columns)
    (keyed(listings).select(*PARTS, F.lit(header).alias("value")).write.mode("append")
     .partitionBy(*PARTS).text(f"{root.rstrip('/')}/{kind}"))


def _counts(df: DataFrame, root: str, kind: str, with_empty: DataFrame | None = None) -> DataFrame:
    counts = df.groupBy("area", "snapshot_at").agg(F.count(F.lit(1)).alias("Rows"))
    if with_empty is not None:
        counts = with_empty.join(counts, ["area", "snapshot_at"], "left").fillna(0, ["Rows"])
    return keyed(counts).select("area", "snapshot_at", export_path(root, kind).alias("path"), "Rows")


def cleaned_listing_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid-plant columns (and ``keep``) for every distinct record, capacity or not, the rows of a listing together.

    Copies of a record belong to one listing, so the shuffle that brings them together also gathers the listings."""
    group = [*rec.LISTING, "_group"]
    dealt = records.withColumn("_group", F.pmod(F.xxhash64("record_id"), F.lit(SPREAD))).repartition(*group)
    return (dealt.dropDuplicates([*group, "record_id"]).transform(rec.with_capacity)
            .transform(rec.normalize_text).select(*rec.VALID_COLUMNS, *keep))


def stack_rows(plants: DataFrame) -> DataFrame:
    return stack.power_stack(plants).select("area", "snapshot_at", *STACK_COLUMNS, "Rank")


def export_all(spark: SparkSession, plants: DataFrame, root: str, kinds=("full", "valid", "stack")) -> DataFrame:
    """Write the full, valid and power-stack exports of the given cleaned
    listing rows (already stored, so each pass reads them back cheaply) into
    the new folder ``root`` and return one row per export with Kind, path
    and Rows."""
    out = []
    listings = plants.select("area", "snapshot_at").distinct()
    if "full" in kinds:
        write_listing_csv(plants, root, "full")
        out.append(_counts(plants, root, "full").withColumn("Kind", F.lit("full")))
    if "valid" in kinds:
        valid = rec.valid_plants(plants)
        write_listing_csv(valid, root, "valid")
        empty = listings.join(valid.select("area", "snapshot_at"), ["area", "snapshot_at"], "left_anti")
        write_header_only(empty, rec.VALID_COLUMNS, root, "valid")
        out.append(_counts(valid, root, "valid", listings).withColumn("Kind", F.lit("valid")))
    if "stack" in kinds:
        st = stack_rows(plants)
        (keyed(st).repartition(*PARTS).sortWithinPartitions(*PARTS, "Rank")
         .select(*STACK_COLUMNS, *PARTS).write.mode("append").options(**CSV_OPTIONS)
         .partitionBy(*PARTS).csv(f"{root.rstrip('/')}/stack"))
        out.append(_counts(st, root, "stack").withColumn("Kind", F.lit("stack")))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.select("area", "snapshot_at", "Kind", "path", "Rows")


def _stored_plants(spark: SparkSession, root: str, job: str) -> tuple[str, DataFrame]:
    folder = run_folder(spark, job)
    cleaned_listing_rows(records(spark, root)).write.parquet(f"{folder}/plants")
    return folder, spark.read.parquet(f"{folder}/plants")


def _written(spark: SparkSession, folder: str, result: DataFrame) -> DataFrame:
    result.write.parquet(f"{folder}/exports")
    return spark.read.parquet(f"{folder}/exports")


def export_full(spark: SparkSession, root: str) -> DataFrame:
    folder, plants = _stored_plants(spark, root, "export_full")
    return _written(spark, folder, export_all(spark, plants, f"{folder}/csv", ("full",))).drop("Kind")


def export_valid(spark: SparkSession, root: str) -> DataFrame:
    folder, plants = _stored_plants(spark, root, "export_valid")
    return _written(spark, folder, export_all(spark, plants, f"{folder}/csv", ("valid",))).drop("Kind")


def export_power_stack(spark: SparkSession, root: str) -> DataFrame:
    folder, plants = _stored_plants(spark, root, "export_power_stack")
    return _written(spark, folder, export_all(spark, plants, f"{folder}/csv", ("stack",))).drop("Kind")


# --- incremental exports -----------------------------------------------------

def export_new_listings(spark: SparkSession, records: DataFrame, out_root: str) -> DataFrame:
    """Export every listing not yet in the manifest under ``out_root`` and
    return the whole manifest (one row per export over all runs).

    Each run writes into its own folder ``csv/run=<id>``, and the manifest
    is appended only after a run's exports are complete.  A run stopped
    before that leaves its listings pending and its folder unlisted; the
    next run exports them again into its own folder and records them, so
    every export is listed exactly once and nothing is ever overwritten."""
    base = out_root.rstrip("/")
    manifest = f"{base}/manifest"
    done = (spark.read.parquet(manifest).select("area", "snapshot_at").distinct()
            if store.exists(spark, manifest) else None)
    pending_records = records if done is None else records.join(done, ["area", "snapshot_at"], "left_anti")
    run_id = uuid.uuid4().hex[:12]
    staging = f"{base}/staging/run={run_id}"
    cleaned_listing_rows(pending_records).write.parquet(staging)
    plants = spark.read.parquet(staging)
    if not plants.isEmpty():
        written = export_all(spark, plants, f"{base}/csv/run={run_id}")
        written.write.mode("append").parquet(manifest)
    if not store.exists(spark, manifest):
        spark.createDataFrame([], "area string, snapshot_at timestamp_ntz, Kind string, path string, Rows long"
                              ).write.parquet(manifest)
    return spark.read.parquet(manifest)


def export_listings_incremental(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the listings that are not yet under ``target``; without one, all go to a new folder."""
    return export_new_listings(spark, records(spark, root),
                               target or f"{run_folder(spark, 'export_listings')}/exports")


# --- end-to-end page ingest --------------------------------------------------

def ingest(spark: SparkSession, pages: DataFrame, out_root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Stored pages -> plant table, plus full, valid and power-stack exports
    named by one run time.  Pages are parsed once (the rows are stored); no
    export is written when no row is extracted."""
    stamp = (run_time or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")
    base = out_root.rstrip("/")
    html_tables.table_rows(html_tables.parse_pages(spread(pages))).write.parquet(f"{base}/_rows")
    rows = spread(spark.read.parquet(f"{base}/_rows"))
    clean_plants(rows).write.parquet(f"{base}/plants")
    plants = spark.read.parquet(f"{base}/plants")
    if plants.isEmpty():
        return plants
    flat = plants.withColumn("extra", F.to_json("extra"))
    flat.write.options(**CSV_OPTIONS).csv(f"{base}/plants_full_{stamp}.csv")
    valid = flat.where(F.col("Output_MW").isNotNull())
    if valid.isEmpty():
        spark.createDataFrame([(",".join(flat.columns),)], "value string").coalesce(1).write.text(
            f"{base}/plants_valid_{stamp}.csv")
    else:
        valid.write.options(**CSV_OPTIONS).csv(f"{base}/plants_valid_{stamp}.csv")
    st = stack.power_stack(plants, by=())
    if not st.isEmpty():
        (st.orderBy("Rank").select(*STACK_COLUMNS).coalesce(1).write.options(**CSV_OPTIONS)
         .csv(f"{base}/power_stack_{stamp}.csv"))
    return plants


def ingest_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "stat_pages", ["page_id", "url", "html"])
    return ingest(spark, pages, f"{run_folder(spark, 'ingest_pages')}/out")
