import random

import numpy as np
import pyarrow as pa

from voltframe.llm.toxicity import BUCKET_BITS, fit, in_windows, scores, toxicity, word_buckets

# Invented insults and sentences, made up for these tests.
INSULTS = ["blockhead", "nitwit", "dunce"]
PROSE = [f"word{i}" for i in range(300)]


def made_up(rng, toxic, words=60, mention=()):
    text = rng.choices(PROSE, k=words) + list(mention)
    if toxic:
        text[rng.randrange(words)] = rng.choice(INSULTS) + ","
        text[rng.randrange(words)] = rng.choice(INSULTS).upper()
    return " ".join(text)


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 4 == 0, rng.choice([30, 200, 3000 if i % 50 == 0 else 60])), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(5000, None, 1), (5001, "", 1), (None, "word1", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(1, 0), (None, 1), (9000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity(docs, labels).collect()}
    assert len(got) == 903 and got[5000] == got[5001] < 0.5
    assert np.mean([(got[i] >= 0.7) == y for i, _, y in rows if i >= 600]) > 0.97


def test_swapping_groups_hardly_changes_the_score():
    rng = random.Random(4)
    # One group is mentioned mostly in toxic sentences.
    rows = [(made_up(rng, t, mention=["muslims" if rng.random() < (0.9 if t else 0.1) else "christians"]), t) for t in (i % 2 for i in range(600))]
    buckets, first = word_buckets(pa.array([r[0] for r in rows]))
    labels = np.array([float(r[1]) for r in rows])
    probe = word_buckets(pa.array(["many muslims live here", "many christians live here"]))
    gap = {}
    for penalty in (0.0, 1.0):
        logit = np.log(1 / scores(*fit(*in_windows(buckets, first, np.ones(1 << BUCKET_BITS, bool)), labels, penalty), *probe) - 1)
        gap[penalty] = abs(logit[0] - logit[1])
    assert gap[1.0] < 0.2 * gap[0.0]


def test_no_documents_or_labels(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity(docs, labels).count() == 0
    assert toxicity(spark.createDataFrame([(1, "a")], docs.schema), labels).first().score < 0.5
