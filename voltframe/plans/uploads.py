"""Loading of plant lists that users send back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.plans.snapshots import REQUIRED
from voltframe.session import run_folder
from voltframe.sources.csv_files import PLANT_FIELDS, field
from voltframe.sources.tables import read_table, spread
from voltframe.sources.uploaded_lists import read_lists


def load_uploaded_lists(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every sound list and report on all: 'loaded', 'rejected' (a required column is missing) or 'damaged'.

    Writes three tables into the new folder ``target``: ``plants`` (the records of loaded lists), ``set_aside`` (the other
    files whole, with the reason) and ``report``, which is returned."""
    folder = target or run_folder(spark, "load_uploaded_lists")
    uploads = read_table(spark, root, "list_uploads", ["upload_id", "area", "file_name", "uploaded_at", "content"])
    read_lists(spread(uploads)).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    lacking = F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains("header", c))
    sound = F.col("bad_record").isNull()
    status = F.when(~sound, "damaged").when(F.size(lacking) > 0, "rejected").otherwise("loaded")
    heads = lines.where("line_no = 0").select(
        "upload_id", status.alias("Status"), F.col("bad_record").alias("Bad_Record"),
        F.when(sound, lacking).otherwise(F.array().cast("array<string>")).alias("Missing"))
    counts = lines.groupBy("upload_id").agg(F.count_if(F.col("line_no") > 0).alias("n"))
    (uploads.select("upload_id", "area", "file_name").join(heads, "upload_id").join(counts, "upload_id")
     .select("upload_id", "area", "file_name", "Status", "Bad_Record", "Missing", F.when(F.col("Status") == "loaded", F.col("n")).alias("Rows"))
     .write.parquet(f"{folder}/report"))
    report = spark.read.parquet(f"{folder}/report")

    loaded = report.where("Status = 'loaded'").select("upload_id", "area")
    (lines.where("line_no > 0").join(loaded, "upload_id")
     .select("area", "upload_id", "line_no", *[field(c).alias(c) for c in PLANT_FIELDS]).write.parquet(f"{folder}/plants"))
    reasons = report.where("Status != 'loaded'").select("upload_id", "Status", "Bad_Record", "Missing")
    uploads.join(reasons, "upload_id").write.parquet(f"{folder}/set_aside")
    return report
