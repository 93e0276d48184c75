"""Streaming aggregates whose state is the result table.

A query with ``update`` output keeps one row of state per key, on disk and checkpointed with the
stream's progress, so nothing is written besides it and a restart can neither lose nor repeat a row. Any
other job reads the newest committed state as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.sources import store

_STATE = "spark.sql.streaming.stateStore"
SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
}


def newest_by_key(stream: DataFrame, keys: list[str], order: list[str], checkpoint: str, available_now: bool = True) -> DataFrame:
    """Keep for each key the row of ``stream`` that is greatest in ``order``, and return these rows.

    An older row that arrives late changes nothing, and replaced rows are not kept. With
    ``available_now`` the call returns after all files that have arrived; otherwise the stream runs on and the
    rows are those known so far.
    """
    spark = stream.sparkSession
    others = [c for c in stream.columns if c not in keys]
    newest = stream.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("newest"))
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        writer = newest.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
        if available_now:
            query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if not store.exists(spark, f"{checkpoint}/state/0"):  # nothing has arrived yet
        return spark.createDataFrame([], stream.schema)
    state = spark.read.format("statestore").load(checkpoint)
    # The aggregate's buffer holds the chosen row first, then what it was chosen by.
    chosen = state.schema["value"].dataType.fieldNames()[0]
    return state.select("key.*", f"value.{chosen}.*").select(*stream.columns)
