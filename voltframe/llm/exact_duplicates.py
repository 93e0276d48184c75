"""Exact duplicates found by a stateful stream.

Arriving documents are grouped by the SHA-256 digest of their text. The state of
the stream never expires and lies on disk (RocksDB); for each digest it holds the
number of copies, the largest id and where that document's content is stored.
A match of digests is only a hint: the texts of all copies are then
compared, byte for byte, with the text found at the recorded place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from voltframe.llm.storage import Workspace

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STATE = "spark.sql.streaming.stateStore"
#: State on disk, without room reserved ahead in each of its many small stores.
_ON_DISK = {f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider", f"{_STATE}.rocksdb.allowFAllocate": "false"}
_PLACE = ["file", "row"]


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(spark: SparkSession, path: str, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = sha256, state: str | None = None) -> DataFrame:
    """Group the stored documents under ``path`` (a Parquet file or folder) by text, ignoring the case of A-Z.

    Returns one row per stored row: id, ``keep_id`` (largest id with the same text), ``group_size``,
    ``kept`` and ``digest``. Null texts equal empty ones. If the largest id is repeated,
    one of its rows is kept; a group without ids keeps one row too. Other columns are
    not read. ``state`` names a folder in which the stream keeps its progress: a later
    call with it reads only files that arrived since then into the state.
    """
    work = Workspace(spark, "exact-duplicates")
    state = (state or f"{work.folder}/state").rstrip("/")
    schema = spark.read.parquet(path).select(id_column, text_column).schema

    def rows(source: DataFrame) -> DataFrame:
        return source.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))

    folder, _, name = path.rstrip("/").rpartition("/")
    arriving = rows(spark.readStream.schema(schema).parquet(f"{folder}/{{{name}}}"))
    counted = (arriving.select(digest(folded(F.col("text"))).alias("digest"), F.struct("id", "file", "row").alias("last"))
               .groupBy("digest").agg(F.max("last").alias("last"), F.count("*").alias("copies")))
    before = {key: spark.conf.get(key, None) for key in _ON_DISK}
    for key, value in _ON_DISK.items():
        spark.conf.set(key, value)
    try:
        # A batch repeated after a failure appends the same groups again, which the maxima below absorb.
        (counted.writeStream.outputMode("update").option("checkpointLocation", f"{state}/progress")
         .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(f"{state}/groups"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    stored = spark.read.schema(counted.schema).parquet(f"{state}/groups") if _any_group(spark, state) else spark.createDataFrame([], counted.schema)
    groups = work.keep("groups", stored.groupBy("digest").agg(F.max("last").alias("last"), F.max("copies").alias("copies")))

    texts = rows(spark.read.schema(schema).parquet(path))
    found = work.keep("rows", texts.select("id", *_PLACE, digest(folded(F.col("text"))).alias("digest"))).join(groups, "digest")
    split = _different_texts(texts, found.where("copies > 1"), work)
    if split is not None:
        found = found.join(split, _PLACE, "left").withColumns(
            {"last": F.coalesce("own_last", "last"), "copies": F.coalesce("own_copies", "copies")})
    return found.select(
        F.col("id").alias(id_column), F.col("last.id").alias("keep_id"), F.col("copies").alias("group_size"),
        ((F.col("last.file") == F.col("file")) & (F.col("last.row") == F.col("row"))).alias("kept"), "digest")


def _any_group(spark: SparkSession, state: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/groups")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _different_texts(texts: DataFrame, hits: DataFrame, work: Workspace) -> DataFrame | None:
    """Compare every copy with the recorded one. If some digest stands for different
    texts, return the true groups of its rows, else None."""
    copies = work.keep("copies", hits.select("digest", "last", *_PLACE).join(texts, _PLACE)
                       .withColumn("text", folded(F.col("text"))))
    recorded = copies.where("file = last.file AND row = last.row").select("digest", F.col("text").alias("recorded"))
    wrong = work.keep("collisions", copies.join(recorded, "digest").where("text != recorded").select("digest").distinct())
    if wrong.isEmpty():
        return None
    mixed = copies.join(wrong, "digest", "left_semi")
    true_groups = mixed.groupBy("digest", "text").agg(
        F.max(F.struct("id", *_PLACE)).alias("own_last"), F.count("*").alias("own_copies"))
    return mixed.select("digest", "text", *_PLACE).join(true_groups, ["digest", "text"]).select(*_PLACE, "own_last", "own_copies")
