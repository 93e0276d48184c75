"""Streaming jobs over arriving plant records.

Repeated arrivals are dropped by streaming de-duplication on record_id.
By default the seen-id state is kept for the whole stream (exact for any
delay between copies; the RocksDB state store keeps it on disk).  With
``dedupe_within`` the state is bounded by a watermark on ingested_at, which
is exact as long as copies arrive within that delay.  Aggregations carry no
watermark, so a row arriving weeks late still updates its own listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import quality, stack
from voltframe.operators import records as rec
from voltframe.sources import store

CLEAN_COLUMNS = ["record_id", "area", "snapshot_at", "Name", "Operator", "Source", "Method",
                 "Output_Raw", "Output_MW"]


def record_stream(spark: SparkSession, source: str, schema, max_files: int | None = None,
                  dedupe_within: str | None = None) -> DataFrame:
    """Arriving records with repeated record_ids removed."""
    reader = spark.readStream.schema(schema)
    stream = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)
    if dedupe_within:
        return stream.withWatermark("ingested_at", dedupe_within).dropDuplicatesWithinWatermark(["record_id"])
    return stream.dropDuplicates(["record_id"])


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def clean_records_to_table(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
                           dedupe_within: str | None = None, available_now: bool = True) -> DataFrame:
    """Append cleaned, de-duplicated records to the Parquet table ``sink``."""
    cleaned = (record_stream(spark, source, schema, dedupe_within=dedupe_within)
               .transform(rec.with_capacity).transform(rec.normalize_text).select(*CLEAN_COLUMNS))
    _run(cleaned.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink), available_now)
    return spark.read.parquet(sink)


def _versioned_sink(spark: SparkSession, target: str):
    """Each micro-batch's complete result becomes a new committed version;
    a batch replayed after a restart simply commits another identical one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        version = store.next_version(spark, target)
        batch.write.parquet(store.version_path(target, version))
        store.commit(spark, target, version)
    return write


def _complete_to_store(spark: SparkSession, aggregated: DataFrame, target: str, checkpoint: str,
                       available_now: bool) -> None:
    _run(aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_versioned_sink(spark, target)), available_now)


def read_store(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(store.version_path(target, store.current_version(spark, target)))


def power_stack_stream(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                       dedupe_within: str | None = None, available_now: bool = True) -> DataFrame:
    """Keep per-listing fuel sums up to date in a versioned store; return the
    power stack of the latest committed version."""
    plants = (record_stream(spark, source, schema, dedupe_within=dedupe_within)
              .select("record_id", "area", "snapshot_at", "Output", "Source")
              .transform(rec.with_capacity).transform(rec.normalize_text))
    _complete_to_store(spark, stack.stack_sums(plants), target, checkpoint, available_now)
    return stack.finish_stack(read_store(spark, target))


def parse_quality_stream(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                         dedupe_within: str | None = None, available_now: bool = True) -> DataFrame:
    """Running parse counts per listing in a versioned store."""
    plants = (record_stream(spark, source, schema, dedupe_within=dedupe_within)
              .select("record_id", "area", "snapshot_at", "Output").transform(rec.with_capacity))
    _complete_to_store(spark, quality.parse_quality(plants), target, checkpoint, available_now)
    return read_store(spark, target).select("area", "snapshot_at", "Total", "Parsed", "Failed", "Parsed_Share")
