"""Scores of texts under a maximum-entropy language model.

A word's probability is that of its class, given the words before it, times that of the
word within its class. Classes are the most frequent words and, for all others, their last letters. A class is
found by two choices among sixteen: its group, then the class within the group. Each choice is a softmax over hashed
features (the last word, the one before it, and both).

Training takes several rounds, each on another share of the texts. In a round, every task improves the weights on its
texts; a weight's results are averaged by how often each task changed it, so that rare features keep what one task
learned, and the next round starts from there. Word counts cover the whole training text and stay distributed: only
the frequent ones, at most MAX_FREQUENT, are sent to every task, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from voltframe.llm.storage import Workspace
from voltframe.llm.words import chunks, mix, per_text, split_words

#: Choices at each of the two steps to a class.
WIDTH = 16
CLASSES = WIDTH * WIDTH
#: Classes of one word each: the end of a text and the most frequent words.
OWN_CLASS = 224
#: Each feature has a row of weights for the first choice and one for the second in each group.
NODES = WIDTH + 1
#: With 2**15 features, a task holds 36 MB of weights.
FEATURE_BITS = 15
MAX_FREQUENT = 500_000
ROUNDS = 3
#: A task learns from about this many tokens, so that the weights it sends stay in proportion to its texts.
TASK_TOKENS = 4_000_000
MINIBATCH_BITS = 13
MINIBATCH = 1 << MINIBATCH_BITS
RATE = 0.4
BLOCK_ROWS = NODES << 12
END = np.uint64(1)


class Tokens(NamedTuple):
    """Word hashes with an end after each text, the class by last letters, and where texts begin."""

    codes: np.ndarray
    shape: np.ndarray
    first: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    words = split_words(column)
    texts = len(words.first) - 1
    first = words.first + np.arange(texts + 1)
    codes = np.full(first[-1], END, np.uint64)
    shape = np.full(first[-1], OWN_CLASS, np.int32)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(texts), np.diff(words.first))
    codes[at] = words.hashes
    if len(at):
        last = words.data[words.end - 1].astype(np.uint64) << np.uint64(8) | words.data[np.maximum(words.end - 2, words.start)]
        shape[at] = OWN_CLASS + (mix(last + np.uint64(1)) % np.uint64(CLASSES - OWN_CLASS)).astype(np.int32)
    return Tokens(codes, shape, first)


def classes(text: Tokens, own: np.ndarray) -> np.ndarray:
    """Class of each token; ``own`` are the sorted codes of the words with a class each."""
    at = np.minimum(np.searchsorted(own, text.codes), len(own) - 1)
    return np.where(own[at] == text.codes, at, text.shape).astype(np.int32)


def features(text: Tokens) -> np.ndarray:
    """First weight row of each token's three features, from the two tokens before it in its text."""
    one, two = np.zeros_like(text.codes), np.zeros_like(text.codes)
    one[1:], two[2:] = text.codes[:-1], text.codes[:-2]
    begins = text.first[:-1]
    one[begins] = two[begins] = 0
    second = begins[np.diff(text.first) > 1] + 1
    two[second] = 0
    salted = [mix(one + np.uint64(3)), mix(two * np.uint64(5) + np.uint64(7)), mix(mix(one) + two * np.uint64(11))]
    return np.stack([(x >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) * NODES for x in salted])


def _choices(label: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two steps to each class: the node where a choice is made, and what is chosen."""
    group, member = np.divmod(label, np.int32(WIDTH))
    return [(np.zeros_like(group), group), (group + 1, member)]


def _logits(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
    logit = bias.take(node, axis=0)
    for feature in rows:
        logit += weights.take(feature + node, axis=0)
    logit -= logit.max(axis=1, keepdims=True)
    return logit


def log_probability(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Log probability of each token's class after its context."""
    total = np.zeros(len(label), np.float32)
    for node, chosen in _choices(label):
        logit = _logits(weights, bias, rows, node)
        total += logit[np.arange(len(label)), chosen]
        total -= np.log(np.exp(logit, out=logit).sum(axis=1))
    return total


def improve(weights: np.ndarray, squares: np.ndarray, changes: np.ndarray, bias: np.ndarray, rows: np.ndarray, label: np.ndarray) -> None:
    """One gradient step for each minibatch, in place, each weight row with a rate of its own; counts the ``changes`` of every row."""
    for begin in range(0, len(label), MINIBATCH):
        some = rows[:, begin:begin + MINIBATCH]
        for node, chosen in _choices(label[begin:begin + MINIBATCH]):
            error = _logits(weights, bias, some, node)
            np.exp(error, out=error)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), chosen] -= 1
            for feature in some:
                # Sorting row and position as one number is faster than argsort.
                ordered = np.sort((feature + node).astype(np.int64) << MINIBATCH_BITS | np.arange(len(chosen)))
                row = ordered >> MINIBATCH_BITS
                start = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
                change = np.add.reduceat(error.take(ordered & (MINIBATCH - 1), axis=0), start, axis=0)
                touched = row[start]
                seen = squares.take(touched) + np.einsum("ij,ij->i", change, change) / np.float32(WIDTH)
                change *= (np.float32(RATE) / np.sqrt(seen))[:, None]
                squares[touched] = seen
                changes[touched] += 1
                weights[touched] = weights.take(touched, axis=0) - change


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        text = tokens(part["text"])
        codes, at, n = np.unique(text.codes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(text.shape[at]), pa.array(n)], ["code", "shape", "n"])


def _trained(texts: DataFrame, own: np.ndarray, bias: np.ndarray, weights: np.ndarray, squares: np.ndarray, work: Workspace, step: int) -> None:
    """Improve the weights, in place, by one round: each task passes over its texts, and its rows count by how often it changed them."""
    start = work.spark.sparkContext.broadcast((own, bias, weights, squares))
    schema = "block int, rows binary, learned binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, bias, weights, before = start.value
        weights, squares, changes = weights.copy(), before.copy(), np.zeros(len(before), np.float32)
        for part in chunks(batches, "text", 1 << 20):
            text = tokens(part["text"])
            improve(weights, squares, changes, bias, features(text), classes(text, own))
        for block, begin in enumerate(range(0, len(weights), BLOCK_ROWS)):
            rows = np.flatnonzero(changes[begin:begin + BLOCK_ROWS])
            if len(rows):
                at = begin + rows
                learned = np.column_stack([weights[at], squares[at] - before[at], changes[at]])
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([rows.astype(np.int32).tobytes()]), pa.array([learned.tobytes()])], ["block", "rows", "learned"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, rows, learned in zip(*batch.columns):
                learned = np.frombuffer(learned.as_buffer(), np.float32).reshape(-1, WIDTH + 2).astype(float)
                learned[:, :WIDTH] *= learned[:, -1:]
                sums.setdefault(block.as_py(), np.zeros((BLOCK_ROWS, WIDTH + 2)))[np.frombuffer(rows.as_buffer(), np.int32)] += learned
        for block, total in sums.items():
            rows = np.flatnonzero(total[:, -1])
            mean = np.column_stack([total[rows, :WIDTH] / total[rows, -1:], total[rows, WIDTH]]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([rows.astype(np.int32).tobytes()]), pa.array([mean.tobytes()])], ["block", "rows", "learned"])

    blocks = len(weights) // BLOCK_ROWS
    for row in work.keep(f"weights-{step}", texts.mapInArrow(learn, schema).repartition(blocks, "block").mapInArrow(average, schema)).toLocalIterator():
        at = row["block"] * BLOCK_ROWS + np.frombuffer(row["rows"], np.int32)
        learned = np.frombuffer(row["learned"], np.float32).reshape(-1, WIDTH + 1)
        weights[at] = learned[:, :WIDTH]
        squares[at] += learned[:, WIDTH]
    start.destroy()


def _least_frequent(counts: DataFrame) -> int:
    """The least count from which on all words fit into the table that every task gets.

    Few different counts occur: their number is at most the root of twice the tokens.
    """
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    least = by_count["n"].to_numpy()
    fitting = int((np.cumsum(by_count["words"].to_numpy()) <= MAX_FREQUENT).sum())
    return int(least[fitting - 1]) if fitting else int(least.max(initial=0)) + 1


def language_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document, learning from those that are not ``held_out``.

    Returns a row for each row of ``docs``: id, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (of these, seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under single-word
    frequencies with one added) and ``score`` (under the model). Null texts count as empty; a null ``held_out``
    counts as false. Without training texts nothing is known and both scores come from the added ones.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "language-model")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    training = texts.where("NOT held_out").select("text")
    counts = work.keep("counts", training.mapInArrow(_count, "code long, shape int, n long")
                       .groupBy("code").agg(F.min("shape").alias("shape"), F.sum("n").alias("n")))

    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    common = counts.where(F.col("code") != int(END)).orderBy(F.desc("n"), "code").limit(OWN_CLASS - 1).toArrow()
    own = np.sort(np.append(common["code"].to_numpy().view(np.uint64), END))
    in_class = counts.withColumn("class", F.when(F.col("code").isin(own.view(np.int64).tolist()), F.col("code")).otherwise(F.col("shape").cast("long")))
    words_in, tokens_in = np.zeros(CLASSES), np.zeros(CLASSES)
    single = {int(c): i for i, c in enumerate(own.view(np.int64))}
    for row in in_class.groupBy("class").agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).collect():
        at = single.get(row["class"], row["class"])
        words_in[at], tokens_in[at] = row["words"], row["tokens"]
    groups = (tokens_in + 0.5).reshape(WIDTH, WIDTH)
    bias = np.log(np.vstack([groups.sum(axis=1) / groups.sum(), groups / groups.sum(axis=1, keepdims=True)])).astype(np.float32)
    weights, squares = np.zeros((NODES << FEATURE_BITS, WIDTH), np.float32), np.ones(NODES << FEATURE_BITS, np.float32)
    tasks = ceil(total / ROUNDS / TASK_TOKENS)
    for step in range(ROUNDS if total else 0):
        share = training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == step)
        _trained(share.coalesce(tasks), own, bias, weights, squares, work, step)

    least = _least_frequent(counts)
    frequent = counts.where(F.col("n") >= least).select("code", "n").toArrow()
    codes = frequent["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    # A word alone in its class needs no room for unseen ones.
    room = np.where(np.arange(CLASSES) < len(own), np.maximum(tokens_in + 1, 1), tokens_in + words_in + 1)
    model = spark.sparkContext.broadcast((own, bias, weights, codes[order], frequent["n"].to_numpy()[order], np.log10(room)))
    kind = texts.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, bias, weights, codes, n, room = model.value
        for part in chunks(batches, "text", 1 << 20):
            text = tokens(part["text"])
            label, rows = classes(text, own), features(text)
            chosen = np.concatenate([log_probability(weights, bias, rows[:, a:a + MINIBATCH], label[a:a + MINIBATCH])
                                     for a in range(0, len(label), MINIBATCH)]) / np.log(10)
            at = np.minimum(np.searchsorted(codes, text.codes), max(len(codes) - 1, 0))
            found = codes[at] == text.codes if len(codes) else np.zeros(len(label), bool)
            seen = np.log10(np.where(found, n[at] + 1.0, 1.0)) if len(codes) else np.zeros(len(label))
            rest = np.concatenate([[0], np.cumsum(~found)])[text.first].astype(np.int32)
            columns = [part["id"], part["held_out"], pa.array(np.diff(text.first)), pa.array(per_text(found, text.first)), pa.array(per_text(seen, text.first)),
                       pa.array(per_text(chosen.astype(np.float64) - room[label], text.first)), pa.ListArray.from_arrays(pa.array(rest), pa.array(text.codes[~found].view(np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "held_out", "n_tokens", "n_known", "seen", "context", "rare"])

    scored = work.keep("scored", texts.mapInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, seen double, context double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("code")).join(counts.where(F.col("n") < least).select("code", "n"), "code")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_seen")))
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (seen - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (seen + F.col("context")).alias("score"))
