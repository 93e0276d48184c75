import random
import re

import numpy as np
import pytest

from voltframe.llm.quality import byte_log_p, fourgrams, kneser_ney, last_byte_log_p, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_measures_and_bands(spark):
    rng = random.Random(5)
    common = ["the", "of", "river", "stone", "über", "and", "É", "a", "walks", "slowly"]
    texts = [" ".join(rng.choices(common, k=rng.choice([5, 40, 90]))) + ".\nThe end.\nThe end." for _ in range(150)]
    texts += [None, "", "\n \n", "a b c d e f g h " * 30, "x" * 50_000, "a\xa0b | # c\x0bd\n" * 7, "".join(rng.choices("qxzjkvw #%", k=3000))]
    rows = [(i, t, None if i % 7 == 0 else "en") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for i, r in got.items()} == {
        i: measures(t) for i, t, _ in rows}
    assert not any(r.kept and r.base_failed for r in got.values())
    assert not got[len(texts) - 1].kept and not got[len(texts) - 1].base_failed
    assert all(got[i].kept for i in range(150) if not got[i].base_failed)


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_probabilities_of_every_context_sum_to_one():
    rng = np.random.default_rng(1)
    codes, counts = np.unique(rng.integers(97, 105, 5000) << 16 | rng.integers(97, 101, 5000) << 8 | rng.integers(97, 120, 5000), return_counts=True)
    model = kneser_ney(codes, counts)
    for context in (0x6161, 0x6263, 0x7A7A):
        assert np.exp(byte_log_p(model, (context << 8) + np.arange(256))).sum() == pytest.approx(1, abs=1e-4)


def test_probabilities_after_three_bytes_sum_to_one():
    rng = np.random.default_rng(2)
    codes, counts = np.unique(sum(rng.integers(97, 103, 5000) << 8 * k for k in range(4)), return_counts=True)
    model = fourgrams(codes, counts)
    for context in (0x616161, 0x626364, 0x7A7A7A):
        assert np.exp(last_byte_log_p(model, ((context << 8) + np.arange(256)).astype(np.uint32))).sum() == pytest.approx(1, abs=1e-4)


def test_junk_is_rejected_though_it_is_common(spark):
    # Invented prose; every eighth text is deliberately spoilt with signs between its words.
    rng = random.Random(3)
    parts = ["ri", "ver", "sto", "ne", "wal", "king", "slow", "ly", "the", "an", "er", "ed"]
    rows = []
    for i in range(800):
        words = ["".join(rng.choices(parts, k=rng.choice([1, 2, 3]))) for _ in range(rng.choice([40, 150, 400]))]
        rows.append((i, (" | " if i % 16 == 0 else "%%% " if i % 16 == 8 else " ").join(words), "en"))
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.kept for r in got if r.doc_id % 8 == 0)
    assert sum(not r.kept for r in got if r.doc_id % 8) <= 7
