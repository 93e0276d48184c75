"""Versioned table folders for jobs that merge into stored results.

A store is a folder of versions ``v=<n>``; a version is visible once its
``_COMMITTED`` marker exists, so a job stopped half-way leaves the previous
version in force and a rerun simply writes the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.session import run_folder

MARKER = "_COMMITTED"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that joins are planned with its true size: a
    small selection is broadcast to the large table instead of shuffling it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                found.append(int(name[2:]))
    return sorted(found)


def next_version(spark: SparkSession, base: str) -> int:
    """A version number no folder uses yet, committed or not, so a new
    attempt never writes into an earlier attempt's folder."""
    fs, p, _ = _fs(spark, base)
    if not fs.exists(p):
        return 1
    used = [int(s.getPath().getName()[2:]) for s in fs.listStatus(p)
            if s.getPath().getName().startswith("v=") and s.getPath().getName()[2:].isdigit()]
    return max(used, default=0) + 1


def current_version(spark: SparkSession, base: str) -> int | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v={version}"


def commit(spark: SparkSession, base: str, version: int) -> None:
    fs, _, jvm = _fs(spark, base)
    fs.create(jvm.org.apache.hadoop.fs.Path(version_path(base, version), MARKER), True).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)
