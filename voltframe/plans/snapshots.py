"""Jobs over the stored CSV exports: catalogue, latest snapshots, validation
and the analyses that start from a saved plant list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.capacity import plain_number
from voltframe.functions.matching import matches_term
from voltframe.operators import merit, stack
from voltframe.operators.search import key_columns
from voltframe.session import run_folder
from voltframe.sources import csv_files as cf
from voltframe.sources.store import stored
from voltframe.sources.tables import read_table, spread

META = ["export_id", "path", "modified_at", "length"]
REQUIRED = ["Output_MW", "Source"]


def _files(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """File metadata only; the content column is not read.  Files listed in the
    quarantine table that ``csv_export_validation`` wrote are left out."""
    files = read_table(spark, root, "csv_exports", META)
    if quarantine_path is None:
        return files
    return files.join(spark.read.parquet(quarantine_path).select("export_id"), "export_id", "left_anti")


def _content(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Content of the chosen files only; their ids are stored first, so that no other content is shuffled."""
    chosen = stored(ids, "chosen-exports")
    return spread(read_table(spark, root, "csv_exports", ["export_id", "content"]).join(chosen, "export_id", "left_semi"))


def read_plants_csv_records(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed records bound by header name, with area and line_no."""
    recs = parsed.where(F.col("line_no") > 0)
    return (recs.join(files.select("export_id", cf.area_of().alias("area")), "export_id")
            .select("area", "export_id", "line_no", *[cf.field(c).alias(c) for c in cf.PLANT_FIELDS]))


def read_plants_csv(spark: SparkSession, root: str, require: tuple[str, ...] = (),
                    report_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Records of every stored CSV file outside the quarantine.  Files whose header
    lacks a column in ``require`` give no rows; they are always written, with the missing
    columns, to ``report_path`` (a new folder), by default ``rejected-files`` in the run's folder."""
    files = _files(spark, root, quarantine_path).where(cf.is_csv())
    parsed = cf.parse_exports(_content(spark, root, files.select("export_id")))
    if require:
        missing = F.filter(F.array(*[F.lit(c) for c in require]), lambda c: ~F.array_contains("header", c))
        heads = parsed.where(F.col("line_no") == 0).select("export_id", missing.alias("Missing"))
        rejected = heads.where(F.size("Missing") > 0)
        report_path = report_path or f"{run_folder(spark, 'read_plants_csv')}/rejected-files"
        rejected.join(files.select("export_id", "path"), "export_id").write.parquet(report_path)
        parsed = parsed.join(rejected.select("export_id"), "export_id", "left_anti")
    return read_plants_csv_records(parsed, files)


def list_snapshots(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    files = _files(spark, root).where(cf.is_csv()).withColumn("area", cf.area_of())
    w = Window.partitionBy("area").orderBy(F.desc("modified_at"), F.desc("path"))
    return (files.withColumn("Rank", F.row_number().over(w).cast("int")).where(F.col("Rank") <= n)
            .select("area", "path", "modified_at", "length", "Rank"))


def latest_files(files: DataFrame, kind: str = "full") -> DataFrame:
    """Per area, the newest file of the kind by modified_at (ties by path,
    descending), whatever the time in its name."""
    chosen = F.max_by(F.struct("export_id", "path"), F.struct("modified_at", "path", "export_id"))
    return (files.where(cf.export_kind() == kind).withColumn("area", cf.area_of())
            .groupBy("area").agg(chosen.alias("_f"))
            .select("area", "_f.export_id", "_f.path"))


def _latest_parsed(spark: SparkSession, root: str, kind: str = "full",
                   quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    latest = latest_files(_files(spark, root, quarantine_path), kind)
    return latest, cf.parse_exports(_content(spark, root, latest.select("export_id")))


def read_latest_snapshot(spark: SparkSession, root: str, kind: str = "full",
                         quarantine_path: str | None = None) -> DataFrame:
    """Records of each area's newest export of the kind ('full' or 'valid'); with a
    quarantine, of its newest one outside it."""
    latest, parsed = _latest_parsed(spark, root, kind, quarantine_path)
    return (parsed.where(F.col("line_no") > 0).join(latest.select("export_id", "area"), "export_id")
            .select("area", "export_id", "line_no", *[cf.field(c).alias(c) for c in cf.PLANT_FIELDS]))


def _has_required(required=REQUIRED):
    ok = F.lit(True)
    for c in required:
        ok = ok & F.array_contains("header", c)
    return ok


def latest_rejections(spark: SparkSession, root: str, tables: tuple[str, ...] = ("csv_exports",)) -> DataFrame:
    """Latest full exports whose header lacks a required column, with the
    missing columns: the report of files the chart and curve jobs reject.
    The files of all ``tables`` count as one collection."""
    def files(columns: list[str]) -> DataFrame:
        parts = [read_table(spark, root, name, columns) for name in tables]
        return reduce(DataFrame.unionByName, parts)

    latest = stored(latest_files(files(META)), "latest-exports")
    content = files(["export_id", "content"]).join(latest, "export_id", "left_semi")
    heads = cf.parse_exports(content).where(F.col("line_no") == 0).join(latest, "export_id")
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains("header", c))
    return heads.select("area", "export_id", "path", missing.alias("Missing")).where(F.size("Missing") > 0)


def latest_export_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Areas whose latest full export, of current and earlier program versions, can't be charted or priced."""
    return latest_rejections(spark, root, ("csv_exports", "legacy_exports"))


def _accepted_latest(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    latest, parsed = _latest_parsed(spark, root, quarantine_path=quarantine_path)
    return (parsed.where((F.col("line_no") > 0) & _has_required())
            .join(latest.select("export_id", "area"), "export_id"))


def merit_order_from_latest_export(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Supply curve of each area's latest full export; with a quarantine, of the latest one outside it."""
    recs = _accepted_latest(spark, root, quarantine_path).select(
        "area", "line_no", cf.field("Source").alias("Source"), cf.field("Method").alias("Method"),
        cf.field("Output_MW").alias("Output_MW"))
    priced = merit.priced_plants(recs)
    return merit.merit_order(priced, by=("area",), order_col="line_no").select(
        "area", "Source", "Output_MW", "MarginalCost", "CumCapacity", "Rank")


def stack_chart_from_latest(spark: SparkSession, root: str, report_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """Segments and labels of each area's latest full export. Files lacking a
    required column give no rows and are written, with the missing columns, to the table ``report_path``
    (by default ``rejected`` in a new run folder). With a quarantine, an area's latest file outside it is charted."""
    latest_rejections(spark, root).write.parquet(report_path or f"{run_folder(spark, 'stack_chart_from_latest')}/rejected")
    recs = _accepted_latest(spark, root, quarantine_path).select(
        "area", cf.field("Source").alias("Source"), plain_number(cf.field("Output_MW")).alias("Output_MW"))
    by_source = stack.capacity_by_source(recs, by=("area",))
    seg = stack.stack_segments(by_source, by=("area",))
    return stack.stack_labels(seg).select("area", "Source", "Total_MW", "Rank", "Bottom_MW", "Top_MW", "Label")


def summarize_latest_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows and capacity figures of each area's latest full export.

    The same run writes the plants per fuel, most first, and the first ten records, as the tables
    ``source_counts`` and ``first_records`` in the folder ``target`` (by default a new run folder).
    """
    folder = target or run_folder(spark, "summarize_latest_snapshot")
    latest, parsed = _latest_parsed(spark, root)
    latest = stored(latest, "latest-exports")
    recs = stored(parsed.where(F.col("line_no") > 0).select(
        "export_id", "line_no", *(cf.field(c).alias(c) for c in ("Name", "Output_MW", "Source"))), "latest-records")
    areas = latest.select("export_id", "area")
    stack.source_counts(recs.join(areas, "export_id"), by=("area",)).write.parquet(f"{folder}/source_counts")
    first = key_columns(recs.where(F.col("line_no") <= 10).join(areas, "export_id"), ["area", "line_no", "Name", "Output_MW", "Source"])
    first.write.parquet(f"{folder}/first_records")
    recs = recs.select("export_id", plain_number("Output_MW").alias("Output_MW"))
    summary = stack.capacity_summary(recs, by=("export_id",))
    counts = recs.groupBy("export_id").agg(F.count(F.lit(1)).alias("Rows"))
    return (latest.join(counts, "export_id", "left").join(summary, "export_id", "left")
            .select("area", "path", F.coalesce("Rows", F.lit(0)).alias("Rows"),
                    F.coalesce("Valid", F.lit(0)).alias("Valid"), "Total_MW", "Mean_MW", "Min_MW", "Max_MW"))


def latest_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plants per non-null Source of each area's latest full export, most first."""
    recs = read_latest_snapshot(spark, root)
    return stack.source_counts(recs, by=("area",))


def latest_first_records(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First n records of each area's latest full export: Name, Output_MW, Source."""
    return (read_latest_snapshot(spark, root).where(F.col("line_no") <= n)
            .select("area", "export_id", "line_no", "Name", "Output_MW", "Source"))


def search_latest_snapshot(spark: SparkSession, root: str, term: str = "hydro",
                           column: str | None = "Source") -> DataFrame:
    """Rows of each latest full export matching the term: in ``column`` when
    the file has it, else in any of the file's columns."""
    latest, parsed = _latest_parsed(spark, root)
    recs = parsed.where(F.col("line_no") > 0)
    t = term.lower()
    any_field = F.exists("fields", lambda v: F.coalesce(F.lower(v).rlike(t), F.lit(False)))
    if column:
        pred = F.when(F.array_contains("header", column), matches_term(cf.field(column), term)).otherwise(any_field)
    else:
        pred = any_field
    return (recs.where(pred).join(latest.select("export_id", "area"), "export_id")
            .select("area", "export_id", "line_no", cf.field("Name").alias("Name"),
                    cf.field("Output_MW").alias("Output_MW"), cf.field("Source").alias("Source"),
                    cf.field("Operator").alias("Operator")))


def preview_latest_exports(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    files = _files(spark, root)
    latest = latest_files(files, "full").withColumn("Kind", F.lit("full")).unionByName(
        latest_files(files, "valid").withColumn("Kind", F.lit("valid")))
    parsed = cf.parse_exports(_content(spark, root, latest.select("export_id")))
    recs = parsed.where((F.col("line_no") >= 1) & (F.col("line_no") <= n))
    return (recs.join(latest, "export_id")
            .select("area", "Kind", "path", "line_no", *[cf.field(c).alias(c) for c in
                                                          ["Name", "Operator", "Source", "Output_MW"]]))


def validate_exports(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: kind, data rows, missing required columns, capacity values
    that are not numbers, size check and status."""
    kind = cf.export_kind()
    checked = files.withColumn("Kind", kind)
    heads = parsed.where(F.col("line_no") == 0).select("export_id", "header", "utf8_bytes")
    per = (parsed.where(F.col("line_no") > 0)
           .withColumn("_mw", cf.field("Output_MW"))
           .groupBy("export_id")
           .agg(F.count(F.lit(1)).alias("_rows"),
                F.count_if(F.col("_mw").isNotNull() & plain_number("_mw").isNull()).alias("_bad")))
    joined = checked.join(heads, "export_id", "left").join(per, "export_id", "left")
    parsed_kind = F.col("Kind") != "other"
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED]),
                       lambda c: ~F.array_contains(F.coalesce("header", F.array().cast("array<string>")), c))
    missing = F.when(parsed_kind, missing).otherwise(F.array().cast("array<string>"))
    return joined.select(
        "export_id", "path", "Kind",
        F.when(parsed_kind, F.coalesce("_rows", F.lit(0))).alias("Rows"),
        missing.alias("Missing"),
        F.when(parsed_kind, F.coalesce("_bad", F.lit(0))).alias("Bad_MW"),
        (F.col("length") == F.col("utf8_bytes")).alias("Length_OK"),
        F.when(~parsed_kind, "skipped").when(F.size(missing) > 0, "rejected").otherwise("ok").alias("Status"))


def csv_export_validation(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate every stored file and write the rejected ones to a quarantine
    table (export_id, path, Missing), which later jobs skip when given its ``quarantine_path``."""
    files = read_table(spark, root, "csv_exports", ["export_id", "path", "length", "content"])
    parsed = cf.parse_exports(spread(files))
    report = validate_exports(files.select("export_id", "path", "length"), parsed)
    out = f"{run_folder(spark, 'csv_export_validation')}/report"
    report.write.parquet(out)
    stored = spark.read.parquet(out)
    target = quarantine_path or f"{out}_quarantine"
    stored.where(F.col("Status") == "rejected").select("export_id", "path", "Missing").write.parquet(target)
    return stored
