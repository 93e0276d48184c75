"""Intermediate tables of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.session import limit_batches, run_folder


class Workspace:
    """A new folder for one run of a job, in the cluster's shared folder.

    Storing a table cuts its lineage: lost executors repeat only the step at
    hand, and later steps plan with the table's true size.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, run_folder(spark, job)
        limit_batches(spark)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
