from collections import Counter
from math import log10
import random
import re

import pytest
from pyspark.sql import functions as F

from voltframe.llm import language_model
from voltframe.llm.language_model import language_scores

SCHEMA = "doc_id long, text string, row int"


def made_up(rng):
    """Invented sentences in which each word allows few successors."""
    word, out = 0, []
    for _ in range(rng.choice([5, 60, 200])):
        word = (word * 3 + rng.choice([1, 2, 5])) % 40
        out.append(f"w{word}" if rng.random() < 0.95 else f"rare{rng.randrange(10**6)}")
    return " ".join(out)


@pytest.mark.parametrize("frequent", [500_000, 10])
def test_base_score_equals_counts_and_model_beats_it(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "MAX_FREQUENT", frequent)
    rng = random.Random(1)
    rows = [(i, made_up(rng)) for i in range(600)] + [(1000, None), (1001, ""), (1002, "W1 w1\tÉ é"), (5, "w1 again"), (None, "w2")]
    got = language_scores(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), F.col("doc_id") % 5 == 0).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")) + [None] for _, t in rows]
    seen = Counter(w for (i, _), ws in zip(rows, tokens) if i is None or i % 5 for w in ws)
    total = sum(seen.values())
    want = sorted((i or -1, len(ws), sum(seen[w] > 0 for w in ws), round(sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws), 6)) for (i, _), ws in zip(rows, tokens))
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_nothing_to_learn_from(spark):
    assert language_scores(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
    got = language_scores(spark.createDataFrame([(1, "a b", 0)], SCHEMA), F.lit(True)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens, got.base_score) == (3, 0, 0, 0.0)


def test_table_of_frequent_words_stays_within_its_bound(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_FREQUENT", 10)
    counts = spark.createDataFrame([(i, 1000 + i) for i in range(1, 31)], "code long, n long")
    assert language_model._least_frequent(counts) == 1021
    assert language_model._least_frequent(counts.withColumn("n", F.lit(5000))) == 5001
    assert language_model._least_frequent(counts.limit(0)) == 1


def test_learning_does_not_depend_on_partitions(spark, monkeypatch):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, made_up(rng), 0) for i in range(800)], SCHEMA)

    def held_out_score(parts):
        return language_scores(docs.repartition(parts), F.col("doc_id") % 5 == 0).where("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]

    one, many = held_out_score(1), held_out_score(16)
    assert abs(one - many) < 0.01
    monkeypatch.setattr(language_model, "TASK_TOKENS", 5000)  # several tasks a round, whose weights are averaged
    assert held_out_score(16) > one - 0.05
