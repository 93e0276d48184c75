"""Packing tokenised documents into training sequences.

Only lengths decide how documents fit together, and there are at most as many
lengths as a sequence has tokens. So the plan is made from the histogram of lengths: patterns of
two to four documents that fill a sequence exactly are fitted to it by non-negative
least squares; whole repeats are taken, and what remains is packed by best fit. Spark
counts the lengths, numbers the documents of each length and looks up their places.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from voltframe.llm.numbering import numbered
from voltframe.llm.storage import Workspace
from voltframe.llm.words import chunks

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Lengths that are tried as third and fourth document of a pattern.
COMPANIONS = 24
FIT_STEPS = 60
CACHED_WORDS = 250_000


class Plan(NamedTuple):
    """Runs of places, by length and then number: the document with number ``first`` of
    ``length`` goes to ``sequence`` at ``offset``, and the following ones to the following sequences."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, {"": b""}


# The vocabulary writes bytes as printable characters: those that print stand for
# themselves, the others for the characters from 256 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in _PRINTED), range(256, 512)))
_LATIN_END = "\u0250"


def _ids(tokens) -> bytes:
    return np.array(tokens, "<u4").tobytes()


def _encode_words(words: list[str], tokenizer, known: dict[str, bytes]) -> None:
    """Add the ids of each word to ``known``. Words of Latin letters, with or without a mark after
    them, need no normalising or splitting and go to the merge table directly."""
    rest = []
    merge = tokenizer.model.tokenize
    for word in words:
        stem, mark = (word[:-1], word[-1]) if word[-1] in ".,;:!?" else (word, "")
        if stem.isalpha() and max(stem) < _LATIN_END and "İ" not in stem and mark in known:
            letters = stem.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            known[word] = _ids([t.id for t in merge(letters)]) + known[mark]
        else:
            rest.append(word)
    for begin in range(0, len(rest), 10_000):
        some = rest[begin:begin + 10_000]
        known.update(zip(some, (_ids(e.ids) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False))))


def encode(texts: list[str], path: str) -> list[bytes]:
    """Ids of each text as little-endian 32-bit integers.

    The vocabulary's tokenizer never joins characters across a blank, so each
    word is encoded once and remembered.
    """
    tokenizer, known = _tokenizer(path)
    words = [text.replace("\n", " ").split(" ") for text in texts]
    if len(known) > CACHED_WORDS:
        known.clear()
    if len(known) < 2:
        known[""] = b""
        _encode_words(list(".,;:!?"), tokenizer, known)
    _encode_words([w for w in set().union(*words) if w not in known], tokenizer, known)
    return [b"".join(map(known.__getitem__, part)) for part in words]


def best_plan(counts: dict[int, int], capacity: int) -> Plan:
    """Places for ``counts`` documents by length, in as few sequences as it finds."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    runs: list[tuple[tuple[int, ...], int]] = []
    patterns = _patterns(left, capacity)
    if len(patterns):
        wanted = _least_squares(patterns, left)
        for i in np.argsort(-wanted):
            repeats = int(wanted[i])
            if not repeats:
                break
            pattern = tuple(int(x) for x in patterns[i] if x)
            repeats = min(repeats, *(left[x] // pattern.count(x) for x in pattern))
            if repeats:
                runs.append((pattern, int(repeats)))
                np.subtract.at(left, list(pattern), repeats)
    runs += _best_fit(left, capacity)
    rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, repeats in runs:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(rows, np.int64).reshape(-1, 4)
    return Plan(*table[np.lexsort((table[:, 1], table[:, 0]))].T)


def _patterns(left: np.ndarray, capacity: int) -> np.ndarray:
    """Two to four lengths that occur and fill a sequence, largest first; unused places are 0."""
    lengths = np.flatnonzero(left)
    if not len(lengths):
        return np.zeros((0, 4), np.int64)
    spread = np.unique(np.concatenate([[0], np.repeat(lengths, np.minimum(left[lengths], 1000))[::max(1, int(np.minimum(left[lengths], 1000).sum()) // COMPANIONS)]]))
    small = np.int16 if capacity < 1 << 13 else np.int32  # there are some millions of combinations
    a, b, c = (x.ravel() for x in np.meshgrid(lengths.astype(small), spread.astype(small), spread.astype(small), indexing="ij"))
    d = capacity - a - b - c
    found = np.stack([a, b, c, np.maximum(d, 0)], 1)[(d >= 0) & (left[np.maximum(d, 0)] + (d == 0) > 0)]
    return np.unique(-np.sort(-found, axis=1), axis=0)


def _least_squares(patterns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Repeat counts, none negative, whose documents come closest to the histogram.

    Multiplicative steps keep every count at or above zero.
    """
    goal = target.astype(float)
    goal[0] = 0
    used = patterns > 0
    pull = (goal[patterns] * used).sum(1)
    x = np.full(len(patterns), goal.sum() / max(used.sum(), 1))
    for _ in range(FIT_STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(goal))
        x *= pull / np.maximum((made[patterns] * used).sum(1), 1e-12)
    return x


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest documents first, each into the fullest sequence that has room; sequences alike are handled at once."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    sizes: list[int] = []

    def put(space: int, pattern: tuple[int, ...], repeats: int) -> None:
        if space not in room:
            room[space] = []
            insort(sizes, space)
        room[space].append((pattern, repeats))

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                fit = min(n, capacity // length)
                put(capacity - fit * length, (length,) * fit, n // fit)
                n -= n // fit * fit
                continue
            space = sizes[at]
            pattern, repeats = room[space].pop()
            if not room[space]:
                del room[space], sizes[at]
            fit = min(n, space // length)
            used = min(repeats, n // fit)
            if used < repeats:
                put(space, pattern, repeats - used)
            put(space - fit * length, pattern + (length,) * fit, used)
            n -= used * fit
    return [run for runs in room.values() for run in runs]


def _cut(tokenizer: str, capacity: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_TOKEN], "<u4").tobytes()
        for part in chunks(batches, "text", 1 << 20):
            rows = []
            for key, ids in zip(part["id"].to_pylist(), encode(part["text"].fill_null("").to_pylist(), tokenizer)):
                ids += end
                for piece, begin in enumerate(range(0, len(ids), 4 * capacity)):
                    some = ids[begin:begin + 4 * capacity]
                    rows.append((key, piece, begin // 4, len(some) // 4, zlib.crc32(some), some if with_ids else None))
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = [part["id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return cut


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a vocabulary whose tokenizer drops white space. A document is its tokens and an end
    token; only longer ones are cut. Returns a row per piece: id, ``piece``, ``start`` (tokens before it
    in its document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` there, and with ``with_ids``
    the ``ids`` as little-endian 32-bit integers. A null or empty text is an end token alone.
    Rows that repeat an id are documents of their own.
    """
    work = Workspace(docs.sparkSession, "packing")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = work.keep("pieces", texts.mapInArrow(
        _cut(tokenizer, capacity, with_ids), f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).toArrow().to_pylist()}
    plan = docs.sparkSession.sparkContext.broadcast(best_plan(counts, capacity))
    placed = numbered(pieces, "length", ["id", "piece", "ids_crc32"], "number", work)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = plan.value
        key = length << 48 | first
        for part in batches:
            number = part["number"].to_numpy()
            at = np.searchsorted(key, part["length"].to_numpy() << 48 | number, "right") - 1
            kept = part.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence[at] + number - first[at]), pa.array(offset[at])], [*kept.schema.names, "sequence_id", "offset"])

    found = placed.select(*pieces.columns, "number").mapInArrow(
        look_up, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long")
    found = found.withColumnRenamed("id", id_column)
    return found if with_ids else found.drop("ids")
