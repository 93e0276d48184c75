"""Readers for the stored Parquet tables.

Readers select only the columns a job needs, so the Parquet scan reads just
those column chunks, and filters given later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.session import table_path

RECORD_COLUMNS = ["record_id", "area", "snapshot_at", "ingested_at", "page_url", "row_idx",
                  "Name", "Operator", "Output", "Source", "Method", "plant_url", "wikidata_url"]


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The stored table ``name`` under ``root``, optionally projected."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def records(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Plant records as stored, repeated arrivals included."""
    return read_table(spark, root, "plant_records", columns)


def distinct_records(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Plant records with repeated arrivals removed (one row per record_id).

    Rows that share a record_id are identical copies, so keeping any one of
    them is exact.  The de-duplication hashes on record_id, which is close to
    unique and therefore free of skew even when one area is hot.
    """
    cols = list(dict.fromkeys(["record_id", *(columns or RECORD_COLUMNS)]))
    return records(spark, root, cols).dropDuplicates(["record_id"])


def plant_list(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The flat plant list (one row per plant_id)."""
    return read_table(spark, root, "plant_list", columns)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition when a batch input has fewer partitions than
    the cluster has cores, so CPU-heavy row-local work that follows (HTML
    parsing, CSV parsing, array binding) uses every core.  Large inputs
    already split into many partitions and are returned unchanged; streams
    are left to their source.  Apply it to a scan, not to a plan with
    exchanges: counting the partitions of such a plan would run its stages."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
