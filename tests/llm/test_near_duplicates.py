import random

import pytest

from voltframe.llm.near_duplicates import near_duplicates
from voltframe.llm.words import shingles, split_words, text_hash

import pyarrow as pa


def shingle_set(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                union = len(sets[a] | sets[b])
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * union and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in ids}


def made_up_documents(seed):
    """Invented texts: families of near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 30, 150]))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("  ".join(copy).upper() if edits == 2 else "\n".join(copy))
    texts += [" ".join(passage + rng.choices(vocabulary, k=k)) for k in range(0, 60, 3)]
    texts += [None, "", " \n\t ", "one", "ONE", "one two", "É é", "é É", "a\xa0b c", "a b c"]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    rows = made_up_documents(seed)
    got = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, band string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")]
    got = sorted(near_duplicates(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(None, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]


def test_words_split_at_ascii_space_only():
    words = split_words(pa.array(["A b\tc", None, "", "a\xa0b é", "x"]))
    assert words.first.tolist() == [0, 3, 3, 3, 5, 6]
    assert words.hashes[0] == text_hash("a") and words.hashes[3] == text_hash("a\xa0b")
    codes, first = shingles(words, 2)
    assert first.tolist() == [0, 2, 2, 2, 3, 4] and len(set(codes.tolist())) == 4
