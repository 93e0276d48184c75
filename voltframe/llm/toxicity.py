"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over hashed words looks at windows of a text; the most toxic window
gives the text its score, so long texts are judged like short ones. While learning,
terms for groups of people are swapped for one another in the labelled windows, and
any change of the score is penalised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from voltframe.llm.storage import Workspace
from voltframe.llm.words import PUNCTUATION, chunks, mix, split_words

#: Labelled documents that the model is fitted on, at most, of each class.
MAX_TOXIC, MAX_OTHER = 4_000, 8_000
BUCKET_BITS = 18
WINDOW_WORDS = 200
PREFIX_BYTES = (4, 5, 6, 7)
FEATURES = 1 + len(PREFIX_BYTES)
#: Words in fewer labelled documents carry no weight.
MIN_DOCUMENTS = 5
MIN_DEVIATIONS = 6.0
STEPS, RATE, SHRINK = 150, 0.2, 1e-4
SWAP_PENALTY = 1.0

#: Terms of one tuple are swapped for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("immigrants", "refugees", "locals", "foreigners"),
    ("femmes", "hommes"), ("musulmans", "juifs", "chrétiens"),
    ("frauen", "männer"), ("muslime", "juden", "christen"),
    ("mujeres", "hombres"), ("musulmanes", "judíos", "cristianos"),
)


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its first bytes, FEATURES for a word, and where each text's begin.

    Beginnings tell related words apart in languages that inflect and compound. A word
    shorter than a beginning repeats its own bucket there.
    """
    words = split_words(column, separators=PUNCTUATION)
    hashes = [words.hashes]
    code = np.zeros(len(words.hashes), np.uint64)
    for length in range(1, max(PREFIX_BYTES) + 1):
        byte = words.data[np.minimum(words.start + length - 1, len(words.data) - 1)] if len(code) else words.data
        code = (code << np.uint64(8)) | byte
        if length in PREFIX_BYTES:
            hashes.append(np.where(words.end - words.start > length, mix(code + np.uint64(length)), words.hashes))
    return (np.stack(hashes, 1).ravel() >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.first * FEATURES


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of each text begins, and the first window of each text with words."""
    count = np.diff(first)
    size = WINDOW_WORDS * FEATURES
    windows = -(-count // size)
    text = np.repeat(np.arange(len(count)), windows)
    head = np.concatenate([[0], np.cumsum(windows)])
    return first[text] + (np.arange(len(text)) - head[text]) * size, head[:-1][count > 0]


def scores(weights: np.ndarray, bias: float, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Score of each text, from 0 to 1; a text without words has the score of the bias alone."""
    logit = np.full(len(first) - 1, bias)
    start, heads = _windows(first)
    if len(start):
        logit[np.diff(first) > 0] += np.maximum.reduceat(np.add.reduceat(weights[buckets], start), heads)
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def identity_features() -> list[np.ndarray]:
    """For each group of terms, the buckets of every term."""
    return [word_buckets(pa.array(terms))[0].reshape(len(terms), FEATURES) for terms in IDENTITY_TERMS]


def telling(texts_with: np.ndarray, toxic_with: np.ndarray, texts: int, toxic_texts: int) -> np.ndarray:
    """Buckets that toxic texts hold clearly more or less often than chance would have it, and those of identity terms."""
    share = toxic_texts / max(texts, 1)
    spread = np.sqrt(np.maximum(texts_with * share * (1 - share), 1e-9))
    used = (texts_with >= MIN_DOCUMENTS) & (np.abs(toxic_with - texts_with * share) > MIN_DEVIATIONS * spread)
    used[np.concatenate([group.ravel() for group in identity_features()])] = True
    return used


def in_windows(buckets: np.ndarray, first: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The used buckets, the window of its text that each is in, and how many each text has."""
    kept = used[buckets]
    position = np.arange(len(buckets)) - np.repeat(first[:-1], np.diff(first))
    return buckets[kept], (position[kept] // (WINDOW_WORDS * FEATURES)).astype(np.int32), np.diff(np.concatenate([[0], np.cumsum(kept)])[first])


def fit(buckets: np.ndarray, window: np.ndarray, count: np.ndarray, toxic: np.ndarray, swap_penalty: float = SWAP_PENALTY) -> tuple[np.ndarray, float]:
    """Weights by bucket and the bias, from labelled texts as ``in_windows`` gives them."""
    size = 1 << BUCKET_BITS
    groups = identity_features()
    weights, bias = np.zeros(size), -2.0
    # Every text has one more window, without words, that stands for those not kept.
    text = np.repeat(np.arange(len(toxic)), count)
    windows = np.ones(len(toxic), np.int64)
    np.maximum.at(windows, text, window + 2)
    heads = np.concatenate([[0], np.cumsum(windows)[:-1]]).astype(np.int64) if len(toxic) else np.zeros(0, np.int64)
    total = int(windows.sum())
    owner = np.repeat(np.arange(len(toxic)), windows)
    window = heads[text] + window
    mentions = [np.bincount(buckets, minlength=size)[g[:, 0]] for g in groups]
    square, square_bias = np.full(size, 1e-8), 1e-8
    for _ in range(STEPS if len(toxic) else 0):
        sums = np.bincount(window, weights[buckets], total)
        best = np.maximum.reduceat(sums, heads)
        error = 1 / (1 + np.exp(-np.clip(best + bias, -30, 30))) - toxic
        # The gradient reaches the words of each text's most toxic window only.
        top = np.flatnonzero(sums == best[owner])
        top = top[np.unique(owner[top], return_index=True)[1]]
        blame = np.zeros(total)
        blame[top] = error
        gradient = np.bincount(buckets, blame[window], size) / len(toxic) + SHRINK * weights
        for group, count in zip(groups, mentions):
            own = weights[group].sum(1)
            change = own[:, None] - own[None, :]
            pull = (change * (count[:, None] + count[None, :])).sum(1) / len(group) / len(toxic)
            np.add.at(gradient, group, swap_penalty * pull[:, None])
        square += gradient ** 2
        square_bias += error.mean() ** 2
        weights -= RATE * gradient / np.sqrt(square)
        bias -= RATE * error.mean() / np.sqrt(square_bias)
    return weights, float(bias)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        buckets, first = word_buckets(part["text"])
        yield pa.RecordBatch.from_arrays([part["toxic"], pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(buckets))], ["toxic", "buckets"])


def _learned(rows: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the model; only the words that tell toxic texts from others reach the driver."""
    size = 1 << BUCKET_BITS
    texts, toxic_texts = (x or 0 for x in rows.agg(F.count("*"), F.sum("toxic")).first())
    counted = (rows.select("toxic", F.explode(F.array_distinct("buckets")).alias("bucket")).groupBy("bucket")
               .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).toArrow())
    at = counted["bucket"].to_numpy()
    used = telling(np.bincount(at, counted["texts"].to_numpy(), size), np.bincount(at, counted["toxic"].to_numpy(), size), texts, toxic_texts)
    chosen = rows.sparkSession.sparkContext.broadcast(used)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["buckets"]
            first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            buckets, window, count = in_windows(lists.flatten().to_numpy(zero_copy_only=False), first, chosen.value)
            begin = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.ListArray.from_arrays(begin, pa.array(buckets)), pa.ListArray.from_arrays(begin, pa.array(window))],
                                             ["toxic", "buckets", "windows"])

    found = rows.mapInArrow(reduce, "toxic int, buckets array<int>, windows array<int>").toArrow()
    flat = [np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy(zero_copy_only=False) for c in found[name].chunks)]) for name in ("buckets", "windows")]
    count = np.concatenate([np.zeros(0, np.int64), *(c.value_lengths().to_numpy(zero_copy_only=False) for c in found["buckets"].chunks)]).astype(np.int64)
    return fit(*flat, count, found["toxic"].to_numpy().astype(float))


def toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
             row_column: str | None = None) -> DataFrame:
    """Score every document; learn from those that ``labels`` marks with 0 or 1.

    Returns id and ``score`` for each row of ``docs``, or ``row_column`` in place of the id. The whole texts of at most MAX_TOXIC and
    MAX_OTHER labelled documents, chosen by a hash of their id, are learned from; null labels are
    skipped. Without labels every score is alike. Null texts count as empty.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("id is not null").dropDuplicates(["id"])
    order = F.xxhash64("id")
    sample = (chosen.where("toxic = 1").orderBy(order).limit(MAX_TOXIC)
              .unionByName(chosen.where("toxic = 0").orderBy(order).limit(MAX_OTHER)))
    texts = docs.select(F.col(row_column or id_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labelled = work.keep("labelled", texts.join(F.broadcast(sample), "id").select("text", "toxic").mapInArrow(_labelled, "toxic int, buckets array<int>"))
    weights, bias = _learned(labelled)
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(scores(*model.value, *word_buckets(part["text"])))], ["row", "score"])

    return (texts.select("row", "text").mapInArrow(score, f"row {texts.schema['row'].dataType.simpleString()}, score double")
            .withColumnRenamed("row", row_column or id_column))
