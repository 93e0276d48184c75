"""Gapless numbers within groups, without a task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from voltframe.llm.storage import Workspace

PART_ROWS = 50_000


def numbered(df: DataFrame, key: str, order: list[str], name: str, work: Workspace) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps among the rows of each ``key``.

    A key's rows are hashed by ``order`` into parts of about PART_ROWS rows; rows are
    numbered within a part, and each part begins after those before it. ``order``
    should tell the rows of a key apart.
    """
    sizes = df.groupBy(key).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    dealt = work.keep(f"{name}-parts", df.join(sizes, key).withColumn("part", F.pmod(F.xxhash64(*order), "parts").cast("int")).drop("parts"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (dealt.groupBy(key, "part").agg(F.count("*").alias("rows"))
              .select(key, "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin")))
    place = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order)) - 1
    return dealt.withColumn("place", place).join(begins, [key, "part"]).withColumn(name, F.col("begin") + F.col("place")).drop("part", "place", "begin")
