"""Word and shingle hashes of Arrow text columns, computed with numpy.

A word is a run of bytes other than ASCII white space, compared after
lower-casing A-Z only. All words of a batch are hashed at once from prefix
sums over its bytes, so no Python object is made for a word. Hashes are 64-bit and
the same on every machine; two different words share one about once in 10**19
pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space, and every other ASCII character that is no letter or digit.
PUNCTUATION = _SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


#: Bytes hashed at a time.
_STEP = 1 << 16
_BASE, _INVERSE = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(factor: int) -> np.ndarray:
    """The first powers of a factor, modulo 2**64; others are products of two of them."""
    steps = np.full(_STEP, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _word_sums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash sum of every word's bytes, from running sums over one step of the text after another."""
    low, high = _powers(_BASE), _powers(pow(_BASE, _STEP, 1 << 64))
    before, after = np.empty(len(start), np.uint64), np.empty(len(end), np.uint64)
    carried = np.uint64(0)
    for step, begin in enumerate(range(0, len(data), _STEP)):
        part = data[begin:begin + _STEP]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = carried
        np.multiply(_BYTE_CODES[part], low[:len(part)] * high[step], out=sums[1:])
        np.cumsum(sums, out=sums)
        a, b = np.searchsorted(start, [begin, begin + len(part)])
        before[a:b] = sums[start[a:b] - begin]
        a, b = np.searchsorted(end, [begin + 1, begin + len(part) + 1])
        after[a:b] = sums[end[a:b] - begin]
        carried = sums[-1]
    down, down_high = _powers(_INVERSE), _powers(pow(_INVERSE, _STEP, 1 << 64))
    after -= before
    after *= down[start & (_STEP - 1)]
    after *= down_high[start >> 16]
    return after


class Words(NamedTuple):
    """Words of a run of texts: text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts; null is empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        _, at = text_buffers(batch[column])
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def split_words(column: pa.Array, fold: bool = True, separators: np.ndarray = _SPACE) -> Words:
    """Hash every word of every text; ``fold`` lower-cases A-Z first. ``separators``
    says for each byte value whether it ends a word."""
    data, offsets = text_buffers(column)
    data = _LOWER[data] if fold else data
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data, offsets)
    space = separators[data]
    before = np.zeros(n + 1, bool)
    before[offsets] = True
    after = before[1:].copy()
    before = before[:-1]
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    np.logical_not(space, out=space)
    before &= space
    after &= space
    start, end = np.flatnonzero(before), np.flatnonzero(after) + 1
    hashes = mix(_word_sums(data, start, end) + (end - start).astype(np.uint64) * _ODD)
    return Words(hashes, start, end, np.searchsorted(start, offsets), data, offsets)


def text_hash(word: str) -> int:
    """The hash that split_words gives a single word."""
    return int(split_words(pa.array([word])).hashes[0])


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word, the hash of the run of ``size`` words that it begins, and
    whether its text has that many words left; if not, the run ends with the text."""
    h, first = words.hashes, words.first
    stop = np.repeat(first[1:], np.diff(first))
    position = np.arange(len(h))
    code = mix(h + _ODD)
    for step in range(1, size):
        following = h[np.minimum(position + step, len(h) - 1)] if len(h) else h
        code = np.where(position + step < stop, mix(code * _ODD + following), code)
    return code, position + size <= stop


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first run of each text.

    A text of fewer words has one run, all of it; a text without words has none.
    """
    code, whole = runs(words, size)
    count = np.diff(words.first)
    short = words.first[:-1][(count > 0) & (count < size)]
    whole[short] = True
    return code[whole], np.concatenate([[0], np.cumsum(whole)])[words.first]


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text, given where each text's values begin."""
    return np.diff(np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])[first])
