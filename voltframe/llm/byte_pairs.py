"""Byte-level BPE: texts to token ids and back.

Each piece of a text is a linked list of tokens. Pairs that can merge wait in a
bucket for their merge rank, and a two-level bitmap shows which buckets have entries, so the next
rank is found by two find-first-set steps however long the piece is. Entries whose pair
has changed meanwhile are skipped when they come up.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from voltframe.llm.storage import Workspace
from voltframe.llm.words import chunks

#: What a text is split into before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 1_000_000
#: Ranks a bitmap word stands for, and words at the lower level: room for 2**16 ranks.
_SIDE = 256
_BIT = [1 << i for i in range(_SIDE)]
_CUT = "\0"


def merged(piece: bytes, ranks: dict[bytes, int], level: list[int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank merges first, the leftmost of equals.

    ``level`` is the lower level of the bitmap, _SIDE zeros before and after. The loop is
    written out in one function, as it runs for every new piece of a corpus.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, rank_of, bit, side = len(piece), ranks.get, _BIT, _SIDE
    after, before = list(range(1, size + 2)), list(range(-1, size))
    pair = [rank_of(piece[i:i + 2], -1) for i in range(size - 1)] + [-1]
    buckets: dict[int, list[int]] = {}
    filled = 0
    for i, rank in enumerate(pair):
        if rank >= 0:
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                level[rank // side] |= bit[rank % side]
                filled |= bit[rank // side]
    while filled:
        high = (filled & -filled).bit_length() - 1
        bits = level[high]
        rank = high * side + (bits & -bits).bit_length() - 1
        waiting = buckets[rank]
        if len(waiting) > 1:
            i = heappop(waiting)
        else:
            i = waiting[0]
            del buckets[rank]
            level[high] = bits = bits & (bits - 1)
            if not bits:
                filled &= filled - 1
        if pair[i] != rank:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        pair[gone] = pair[i] = -1
        left = before[i]
        changed = []
        if end < size:
            before[end] = i
            changed.append((i, rank_of(piece[i:after[end]], -1)))
        if left >= 0:
            changed.append((left, rank_of(piece[left:end], -1)))
        for i, rank in changed:
            pair[i] = rank
            if rank >= 0:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    level[rank // side] |= bit[rank % side]
                    filled |= bit[rank // side]
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Codec:
    """Encodes and decodes with one rank table, a file of base64 tokens and their ranks.

    Pieces seen before are remembered, up to a bound.
    """

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(pattern).findall
        # Where a single blank stands between two other characters, a piece begins.
        self.wide_blank = regex.compile(r" \s|\s ").search
        self.level = [0] * _SIDE
        self.known: dict[str, bytes] = {}

    def _join(self, pieces: Iterable[str]) -> bytes:
        known, ids = self.known, []
        for piece in pieces:
            found = known.get(piece)
            if found is None:
                tokens = merged(piece.encode(), self.ranks, self.level)
                found = pack(f"<{len(tokens)}I", *tokens)
                if len(piece) < 64:
                    known[piece] = found
            ids.append(found)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known = self.known
        if len(known) > CACHED_PIECES:
            known.clear()
        if _CUT in text or self.wide_blank(text):
            return self._join(self.split(text))
        parts = text.replace(" ", _CUT + " ").split(_CUT)
        for part in parts:
            if part not in known:
                known[part] = self._join(self.split(part))
        return b"".join(map(known.__getitem__, parts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def byte_pair_ids(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every document by the rank table at the path ``ranks``, and decode the ids again.

    Returns a row for each row of ``docs``: id, ``n_tokens``, and the SHA-256 of the ids (as little-endian
    32-bit integers) and of the decoded bytes in lower-case hex; ``with_ids`` adds
    ``ids`` themselves. Null texts count as empty. Special tokens are ordinary text.
    """
    Workspace(docs.sparkSession, "byte-pairs")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for part in chunks(batches, "text", 1 << 20):
            ids = [own.encode(text or "") for text in part["text"].to_pylist()]
            columns = [part["id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                       pa.array([hashlib.sha256(own.decode(x)).hexdigest() for x in ids], pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(encode, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
            .withColumnRenamed("id", id_column))
