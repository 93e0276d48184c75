"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

Each distinct set of word shingles gets 128 registers: the smallest hash of each
bucket, stored as its count of leading zeros and ten mantissa bits. Empty
registers borrow from filled ones. Bands of four registers bring similar sets
together; two sets of similarity 0.75 share none of the 32 bands about once in
200,000 pairs. Links are confirmed on whole shingle sets.

Buckets are never expanded into pairs. First every set is compared with the
smallest id of its buckets. Only buckets that still hold sets of several
components are looked at again, in blocks of bounded size, and there only
sets of different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from voltframe.llm.storage import Workspace
from voltframe.llm.words import chunks, mix, shingles, split_words
from voltframe.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BUCKET_BITS, MANTISSA_BITS = 7, 10
REGISTERS = 1 << BUCKET_BITS
BAND_ROWS = 4
BANDS = REGISTERS // BAND_ROWS
BLOCK_SHINGLES = 1 << 19
DEVIATIONS = 6


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    codes, first = shingles(split_words(column), SHINGLE_WORDS)
    parts = [np.unique(codes[a:b]) for a, b in zip(first[:-1], first[1:])]
    return (np.concatenate(parts) if parts else codes), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def registers(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Compressed registers, one row per non-empty set: leading zeros, then mantissa bits."""
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    bucket = (codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    slot = owner * REGISTERS + bucket
    lead = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])) if len(slot) else slot
    rest_bits = 64 - BUCKET_BITS
    fraction, exponent = np.frexp((codes[lead] & np.uint64((1 << rest_bits) - 1)).astype(np.float64))
    mantissa = np.maximum((fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.int32)
    table = np.full((len(count), REGISTERS), -1, np.int32)
    table.ravel()[slot[lead]] = ((rest_bits - exponent) << MANTISSA_BITS) | mantissa
    filled = table.copy()
    # An empty register takes the value of a register chosen by a fixed
    # sequence of its own, so that equal values stay as likely as shared shingles.
    for attempt in range(64):
        row, column = np.nonzero(filled < 0)
        if not len(row):
            break
        source = mix((column + attempt * REGISTERS + 1).astype(np.uint64)) % np.uint64(REGISTERS)
        filled[row, column] = table[row, source.astype(np.int64)]
    row, column = np.nonzero(filled < 0)
    filled[row, column] = table.max(axis=1)[row]
    return filled


def band_keys(table: np.ndarray) -> np.ndarray:
    """One key for each band of registers; equal only for equal registers of the same band."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(table), BANDS))
    for step in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + table[:, step::BAND_ROWS].astype(np.uint64))
    return keys.view(np.int64)


def chance_equal() -> float:
    """How often the registers of two unequal minima are equal after compression."""
    steps = np.exp2(np.arange(-40, 7)[:, None]) * (1 + np.arange((1 << MANTISSA_BITS) + 1) / (1 << MANTISSA_BITS))
    return float((np.diff(np.exp(-steps), axis=1) ** 2).sum())


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard estimate from two register arrays, corrected for chance equality."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    chance = chance_equal()
    return (equal / REGISTERS - chance) / (1 - chance)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _even(table: np.ndarray) -> pa.Array:
    return _lists(table.ravel(), np.arange(len(table) + 1) * table.shape[1])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        codes, first = shingle_sets(part["text"])
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes ^ np.uint64(salt)))]) for salt in (0, 0x5851F42D4C957F2D)]
        keys = band_keys(registers(codes, first))
        yield pa.RecordBatch.from_arrays(
            [part["id"], pa.array(np.diff(first)), *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums), _even(keys)],
            ["id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        codes, first = shingle_sets(part["text"])
        yield pa.RecordBatch.from_arrays(
            [part["id"], _even(registers(codes, first)), _lists(codes.view(np.int64), first)], ["id", "registers", "shingles"])


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links between members of different components: at most one fewer than there are members."""
    size = block["shingles"].map(len).to_numpy()
    values = np.concatenate(block["shingles"].to_numpy())
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    ids = block["id"].to_numpy()
    component = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
    # The largest component is only compared with, never looped over.
    outside = np.flatnonzero(component != np.bincount(component).argmax())
    found = []
    for i in outside:
        other = component != component[i]
        own = np.sort(block["shingles"].iloc[i])
        near = other & (100 * np.minimum(size, size[i]) >= THRESHOLD_PERCENT * np.maximum(size, size[i]))
        if not near.any():
            continue
        at = np.minimum(np.searchsorted(own, values), len(own) - 1)
        shared = np.add.reduceat((own[at] == values).astype(np.int64), starts)
        for j in np.flatnonzero(near & (100 * shared >= THRESHOLD_PERCENT * (size + size[i] - shared))):
            if component[j] != component[i]:
                found.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    return pd.DataFrame(found, columns=["a", "b"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Returns the id, ``n_shingles`` (distinct shingles of five words),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether the
    document is the one that stays). A text of one to four words has one shingle;
    null, empty and blank texts have none and stand alone. Rows that repeat an id
    belong together only if their texts do; a row with a null id links with nothing, and is
    kept with a null component. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = work.keep("sketches", texts.mapInArrow(
        _sketch, "id long, n_shingles long, set_a long, set_b long, bands array<long>"))

    # Documents with the same shingles are one node from here on.
    known = sketches.where("id is not null and n_shingles > 0")
    classes = work.keep("classes", known.groupBy("set_a", "set_b").agg(F.min("id").alias("node")))
    same = ["set_a", "set_b"]
    entries = (known.join(classes.withColumnRenamed("node", "id"), [*same, "id"], "left_semi")
               .dropDuplicates(["id", *same]).select("id", F.explode("bands").alias("band")))
    buckets = entries.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    entries = work.keep("entries", entries.join(work.keep("buckets", buckets), "band"))

    texts = texts.join(entries.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = work.keep("sets", texts.mapInArrow(_sets, "id long, registers array<int>, shingles array<long>"))
    links = work.keep("links", _confirmed(entries.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct(), sets))
    found = work.keep("components", connected_components(links, "a", "b"))

    more = work.keep("more-links", _leftover_links(entries, found, sets, work))
    found = work.keep("all-components", connected_components(links.unionByName(more), "a", "b"))

    nodes = classes.join(found.select(F.col("node"), "component"), "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"))
    return (sketches.join(work.keep("nodes", nodes), same, "left")
            .withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"),
                    F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept")))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose estimate could reach the threshold and whose whole sets do."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("shingles").alias(f"shingles_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    size_a, size_b = F.size("shingles_a"), F.size("shingles_b")
    share = THRESHOLD_PERCENT / 100
    margin = DEVIATIONS * F.sqrt(share * (1 - share) / F.least(F.lit(REGISTERS), size_a, size_b))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (both.where(estimated_similarity(F.col("registers_a"), F.col("registers_b")) >= share - margin)
            .where(100 * shared >= THRESHOLD_PERCENT * (size_a + size_b - shared)).select("a", "b"))


def _leftover_links(entries: DataFrame, found: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Links within buckets that hold several components after the first comparison.

    A bucket is cut into blocks of about BLOCK_SHINGLES shingles, and every two
    blocks meet in a task of their own.
    """
    sized = sets.select("id", F.size("shingles").alias("size"))
    members = (entries.where("members > 2").join(found.withColumnRenamed("node", "id"), "id", "left")
               .join(sized, "id").select("band", "id", "size", F.coalesce("component", "id").alias("component")))
    members = work.keep("members", members)
    mixed = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("size").alias("total"))
             .where("low != high").select("band", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("block"), other).alias("low"), F.greatest(F.col("block"), other).alias("high")))
    dealt = (members.join(mixed, "band").withColumn("block", block).withColumn("meet", F.explode(met))
             .select("band", "id", "component", "meet").join(sets.select("id", "shingles"), "id"))
    return dealt.groupBy("band", "meet").applyInPandas(_links_in_block, "a long, b long")
