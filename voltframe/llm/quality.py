"""Quality rules: repetition and length measures, and perplexity bands.

Perplexity is that of a modified Kneser-Ney model of runs of four bytes. A model that
learns from poor documents finds them usual, so a first one, of byte trigrams, is counted
over all documents, and the second only over the middle half that the first finds in each
language and held in arrays sorted by code. What they hold levels off as the corpus
grows, since text has few different runs of bytes.

Each language gets a band of usual perplexities, from the quartiles of its own documents;
documents outside it are rejected. Short documents stray further by chance, so distances from the
language's median are scaled by the root of the length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from voltframe.llm.storage import Workspace
from voltframe.llm.words import chunks, per_text, runs, split_words, text_buffers

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Width of a band on either side of the quartiles, in distances between them.
BAND_WIDTH = 3.0
#: Beyond this many bytes, differences between documents outweigh chance.
STEADY_BYTES = 4096
#: Keeps a document on the edge of a band inside it when sums are rounded another way.
SLACK = 1e-6
QUANTILE_ACCURACY = 10_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANKS = " \t\n\v\f\r"


class Trigrams(NamedTuple):
    """Natural-log probabilities of every byte after each seen pair of bytes, and after
    single bytes for all other pairs; ``row`` says where those after a pair begin."""

    row: np.ndarray
    log_p: np.ndarray


class Fourgrams(NamedTuple):
    """Natural-log probabilities of seen runs of four bytes by sorted code, and
    the weight that each seen run of three leaves to the trigrams."""

    codes: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray
    lower: Trigrams


def byte_codes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Code of the ``size`` bytes, four at most, that end at each byte; a text begins after zero bytes."""
    data, offsets = text_buffers(column)
    codes = data.astype(np.uint32)
    begins, count = offsets[:-1], np.diff(offsets)
    for back in range(1, size):
        earlier = np.zeros_like(codes)
        earlier[back:] = data[:-back]
        for step in range(back):
            earlier[begins[count > step] + step] = 0
        codes |= earlier << np.uint32(8 * back)
    return codes, offsets


def _table(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts.astype(np.int64))], ["code", "n"])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        yield _table(*np.unique(byte_codes(part["text"], 3)[0], return_counts=True))


def _smoothed(context: np.ndarray, counts: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Discounted share of each entry in its context, and the mass each context leaves."""
    of = np.bincount(np.minimum(counts, 5), minlength=6).astype(float)
    share = of[1] / max(of[1] + 2 * of[2], 1)
    discount = np.array([0.0, *(min(max(k - (k + 1) * share * of[k + 1] / max(of[k], 1), 0.1), k - 0.1) for k in (1, 2, 3))])
    total = np.bincount(context, counts, contexts)
    taken = discount[np.minimum(counts, 3)]
    left = np.bincount(context, taken, contexts)
    return (counts - taken) / total[context], np.where(total > 0, left / np.maximum(total, 1), 1.0)


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> Trigrams:
    """Interpolated model from trigram counts, codes ascending."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    # Lower orders count in how many contexts an entry occurs.
    pairs, pair_counts = np.unique(codes & 0xFFFF, return_counts=True)
    single_counts = np.bincount(pairs & 0xFF, minlength=256)
    share, left = _smoothed(np.zeros(256, np.int64), single_counts, 1)
    lowest = share + left[0] / 256
    share, left = _smoothed(pairs >> 8, pair_counts, 256)
    lower = left[:, None] * lowest[None, :]
    lower[pairs >> 8, pairs & 0xFF] += share
    share, left = _smoothed(codes >> 8, counts, 1 << 16)
    p = share + left[codes >> 8] * lower.ravel()[codes & 0xFFFF]
    seen = np.unique(codes >> 8)
    row = np.arange(1 << 16) & 0xFF
    row[seen] = 256 + np.arange(len(seen))
    row = (row << 8).astype(np.int32)
    log_p = np.concatenate([np.log(lower), np.log(np.maximum(left[seen], 1e-12))[:, None] + np.log(lower[seen & 0xFF])]).ravel()
    log_p[row[codes >> 8] + (codes & 0xFF)] = np.log(p)
    return Trigrams(row, log_p.astype(np.float32))


def byte_log_p(model: Trigrams, codes: np.ndarray) -> np.ndarray:
    """Log probability of each trigram's last byte."""
    return model.log_p[model.row[codes >> 8] + (codes & 0xFF)]


def fourgrams(codes: np.ndarray, counts: np.ndarray) -> Fourgrams:
    """Interpolated model from the counts of runs of four bytes."""
    order = np.argsort(codes)
    codes, counts = codes[order].astype(np.uint32), counts[order]
    lower = kneser_ney(*np.unique(codes & 0xFFFFFF, return_counts=True))
    contexts, context = np.unique(codes >> 8, return_inverse=True)
    share, left = _smoothed(context, counts, len(contexts))
    p = share + left[context] * np.exp(byte_log_p(lower, codes & 0xFFFFFF))
    return Fourgrams(codes, np.log(p).astype(np.float32), contexts, np.log(left).astype(np.float32), lower)


def last_byte_log_p(model: Fourgrams, codes: np.ndarray) -> np.ndarray:
    """Log probability of the last byte of each run of four."""
    at = np.minimum(np.searchsorted(model.codes, codes), len(model.codes) - 1)
    log_p = model.log_p[at]
    new = np.flatnonzero(model.codes[at] != codes)
    context = codes[new] >> 8
    at = np.minimum(np.searchsorted(model.contexts, context), len(model.contexts) - 1)
    log_p[new] = np.where(model.contexts[at] == context, model.log_rest[at], 0) + byte_log_p(model.lower, codes[new] & 0xFFFFFF)
    return log_p


def _loss(log_p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean loss a byte of each text."""
    return -per_text(log_p.astype(np.float64), offsets) / np.maximum(np.diff(offsets), 1)


def _counted(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return np.zeros(1, np.int64), np.ones(1, np.int64)
    return table["code"].to_numpy(), table["n"].to_numpy()


def _distance(size: Column, loss: Column) -> Column:
    return (loss - F.col("middle")) * F.sqrt(F.least(size, F.lit(STEADY_BYTES)))


def _bands(losses: DataFrame, width: float) -> DataFrame:
    """For each language the median loss, and the distances from it that are usual; ``losses`` has lang, size and loss."""
    middle = losses.groupBy("lang").agg(F.percentile_approx("loss", 0.5, QUANTILE_ACCURACY).alias("middle"))
    quartiles = F.percentile_approx(_distance(F.col("size"), F.col("loss")), [0.25, 0.75], QUANTILE_ACCURACY)
    beyond = width * (F.col("q")[1] - F.col("q")[0]) + SLACK
    return losses.join(F.broadcast(middle), "lang").groupBy("lang", "middle").agg(quartiles.alias("q")).select(
        "lang", "middle", (F.col("q")[0] - beyond).alias("low"), (F.col("q")[1] + beyond).alias("high"))


def fit(texts: DataFrame, work: Workspace) -> Fourgrams:
    """Learn from the middle half of each language's texts; ``texts`` has text and lang."""
    first = texts.sparkSession.sparkContext.broadcast(kneser_ney(*_counted(texts.select("text").mapInArrow(_count_trigrams, "code long, n long"))))

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            codes, offsets = byte_codes(part["text"], 3)
            yield pa.RecordBatch.from_arrays([part["lang"], pa.array(np.diff(offsets)), pa.array(_loss(byte_log_p(first.value, codes), offsets))], ["lang", "size", "loss"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            codes, offsets = byte_codes(part["text"], 4)
            size = np.diff(offsets)
            middle, low, high = (part[c].to_numpy() for c in ("middle", "low", "high"))
            distance = (_loss(byte_log_p(first.value, codes & 0xFFFFFF), offsets) - middle) * np.sqrt(np.minimum(size, STEADY_BYTES))
            yield _table(*np.unique(codes[np.repeat((distance >= low) & (distance <= high), size)], return_counts=True))

    measured = work.keep("first-losses", texts.select("text", "lang").mapInArrow(losses, "lang string, size long, loss double"))
    bands = work.keep("first-bands", _bands(measured.where("size > 0"), 0))
    return fourgrams(*_counted(texts.select("text", "lang").join(F.broadcast(bands), "lang").mapInArrow(count, "code long, n long")))


def _duplicate_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _repeated_words(words) -> np.ndarray:
    """Per text, the words inside runs of eight words that occur at least twice in it."""
    codes, whole = runs(words, WINDOW_WORDS)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[whole]
    start, codes = np.flatnonzero(whole), codes[whole]
    order = np.lexsort((text, codes))
    same = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(codes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, start[again], 1)
    np.add.at(cover, start[again] + WINDOW_WORDS, -1)
    return per_text(np.cumsum(cover[:-1]) > 0, words.first)


def _measure(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            column = part["text"]
            words = split_words(column, fold=False)
            inside = np.zeros(len(words.data) + 1, np.int64)
            inside[words.start] = 1
            np.add.at(inside, words.end, -1)
            letters = (np.cumsum(inside[:-1]) > 0) & ((words.data & 0xC0) != 0x80)
            codes, offsets = byte_codes(column, 4)
            loss = _loss(last_byte_log_p(model.value, codes), offsets)
            columns = [np.diff(words.first), per_text(letters, offsets), per_text(_SYMBOL[words.data], offsets),
                       np.array([_duplicate_lines(t) for t in column.to_pylist()], np.int64), _repeated_words(words), np.diff(offsets)]
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["lang"], *(pa.array(c.astype(np.int64)) for c in columns), pa.array(np.exp(loss))],
                ["id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "size", "perplexity"])
    return measure


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Measure every document and say which ones pass.

    Returns one row for each row of ``docs``: id, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``perplexity`` (per byte), ``base_failed``
    (fewer than 20 words, or over 30 % of them repeated) and ``kept``. Documents without a
    language share a band. A null text counts as empty and fails.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.col(lang_column), F.lit("")).alias("lang"))
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, work))
    kind = texts.schema["id"].dataType.simpleString()
    measured = work.keep("measured", texts.mapInArrow(
        _measure(model), f"id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, size long, perplexity double")
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")))
    loss = F.log("perplexity")
    bands = _bands(measured.where("NOT base_failed").select("lang", "size", loss.alias("loss")), BAND_WIDTH)
    usual = _distance(F.col("size"), loss).between(F.col("low"), F.col("high"))
    return measured.join(work.keep("bands", bands), "lang", "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "perplexity", "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))
