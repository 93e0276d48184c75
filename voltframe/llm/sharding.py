"""Shards of equal size whose documents have similar metadata.

The documents are points in a space of metadata. The space is split, again and again,
across its widest side at a weighted median, until every part holds the bytes of one shard (a
k-d tree). Spark sums the bytes of 1,024 slices of every part at once, then of the
slice in which the median lies, until it is found; the driver sees only these sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from voltframe.llm.numbering import numbered
from voltframe.llm.storage import Workspace

SLICES = 1024
#: A cut may be off by this share of a shard.
TOLERANCE = 0.0005
#: Bytes that every document takes besides its text.
OVERHEAD = 16
_COORDINATE_BITS, _TIE_BITS = 30, 32


def _number(df: DataFrame, column: str) -> Column:
    """A number that keeps the order of the values; texts go by their first six bytes."""
    if dict(df.dtypes)[column] != "string":
        return F.coalesce(F.col(f"`{column}`").cast("double"), F.lit(0.0))
    first = F.rpad(F.hex(F.substring(F.encode(F.coalesce(f"`{column}`", F.lit("")), "UTF-8"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(first, 16, 10).cast("double"), F.lit(0.0))


def kd_shards(docs: DataFrame, shards: int, dimensions: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deal all documents into shards 0 to ``shards`` - 1 of nearly equal bytes.

    Returns a row per document: id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` and ``slot`` (its
    place in the shard, without gaps from 0). Null texts count as empty, null metadata as
    0 or an empty text. Documents with equal metadata are split by a hash of id and text.
    """
    work = Workspace(docs.sparkSession, "sharding")
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    rows = work.keep("sizes", docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *(_number(docs, name).alias(f"d{i}") for i, name in enumerate(dimensions))))
    spans = [f"d{i}" for i in range(len(dimensions))]
    ends = rows.agg(*(F.struct(F.min(d), F.max(d)) for d in spans)).first()
    tie = F.shiftrightunsigned(F.xxhash64("id", "text_crc32"), 64 - _TIE_BITS)

    def coordinate(name: str, low: float | None, high: float | None) -> Column:
        scale = ((1 << _COORDINATE_BITS) - 1) / (high - low) if low is not None and high > low else 0.0
        return F.shiftleft(((F.col(name) - (low or 0.0)) * scale).cast("long"), _TIE_BITS) + tie

    points = work.keep("points", rows.select(
        "id", "size", "text_crc32", F.array(*(coordinate(d, *end) for d, end in zip(spans, ends))).alias("at")))

    parts = {0: shards}  # first shard of each part, and how many it has
    shard = F.lit(0)
    while max(parts.values()) > 1:
        cuts = _cuts(points.withColumn("part", shard), {k: n for k, n in parts.items() if n > 1}, len(spans))
        moved = F.lit(0)
        for part, (dimension, bound) in cuts.items():
            moved = F.when((F.col("part") == part) & (F.col("at")[dimension] >= bound), parts[part] // 2).otherwise(moved)
        points = work.keep(f"parts-{len(parts)}", points.withColumn("part", shard).withColumn("part", F.col("part") + moved))
        parts = {k: v for part, n in parts.items() for k, v in ([(part, n // 2), (part + n // 2, n - n // 2)] if n > 1 else [(part, n)])}
        shard = F.col("part")
    dealt = points.select("id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return (numbered(dealt, "shard", ["id", "text_crc32"], "slot", work)
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))


def _cuts(points: DataFrame, parts: dict[int, int], dimensions: int) -> dict[int, tuple[int, int]]:
    """For each part, the widest dimension and the coordinate from which documents go to its second half."""
    sides = [F.struct(F.min(F.col("at")[d]).alias("low"), F.max(F.col("at")[d]).alias("high")) for d in range(dimensions)]
    found = points.where(F.col("part").isin(*parts)).groupBy("part").agg(F.sum("size").alias("bytes"), F.array(*sides).alias("sides")).collect()
    open_, cuts = {}, {}
    for r in found:
        widest = max(range(dimensions), key=lambda d: r["sides"][d]["high"] - r["sides"][d]["low"])
        low, high = r["sides"][widest]
        n = parts[r["part"]]
        open_[r["part"]] = [widest, low, high + 1, r["bytes"] * (n // 2) / n, r["bytes"] / n * TOLERANCE]
    while open_:
        slices = F.lit(None).cast("long")
        for part, (d, low, high, *_) in open_.items():
            inside = (F.col("part") == part) & (F.col("at")[d] >= low) & (F.col("at")[d] < high)
            slices = F.when(inside, F.call_function("div", F.col("at")[d] - low, F.lit(-(-(high - low) // SLICES)))).otherwise(slices)
        sums: dict[int, list[tuple[int, int]]] = {part: [] for part in open_}
        for r in points.select("part", slices.alias("slice"), "size").where("slice is not null").groupBy("part", "slice").agg(F.sum("size").alias("bytes")).collect():
            sums[r["part"]].append((r["slice"], r["bytes"]))
        for part in list(open_):
            d, low, high, wanted, tolerance = open_[part]
            width = -(-(high - low) // SLICES)
            for i, size in sorted(sums[part]):
                if size >= wanted or (i, size) == max(sums[part]):
                    break
                wanted -= size
            begin, end = low + i * width, min(high, low + (i + 1) * width)
            if size <= tolerance or width == 1:
                cuts[part] = (d, begin if wanted < size / 2 else end)
                del open_[part]
            else:
                open_[part] = [d, begin, end, wanted, tolerance]
    return cuts
