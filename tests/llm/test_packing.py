import os
from collections import defaultdict
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltframe.llm.packing import best_plan, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = ["Plain words, and more.", None, "", " \n\t ", "É é ẻ İ ΑΣ ß don't 'S x\x1cy\x85z", "a  b\r\n12345 #!? 한글 é", "same text", "same text",
         "<|endoftext|> inside", "long word " * 900, "x" * 3000, "Łódź! (quoted) A.B. Ǆ ª ŉ;"]


def test_ids_equal_the_tokenizer_and_sequences_have_no_gaps(spark):
    rows = [(i // 2, t, 9) for i, t in enumerate(TEXTS * 3)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, piece int"), VOCABULARY, capacity=128, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    want = sorted((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows)
    pieces = sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got)
    assert pieces == sorted((i, at, ids[at:at + 128]) for i, ids in want for at in range(0, len(ids), 128))
    sequences = defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4 and r.start == r.piece * 128
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= -(-sum(len(ids) for _, ids in want) // 128) + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_document_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 200): rng.randint(1, 90) for _ in range(rng.choice([1, 5, 80]))}
    plan = best_plan(counts, 200)
    fill, placed = defaultdict(int), 0
    for length, n in counts.items():
        for number in range(n):
            at = np.flatnonzero((plan.length == length) & (plan.first <= number))[-1]
            fill[int(plan.sequence[at] + number - plan.first[at])] += length
            placed += 1
    assert placed == sum(counts.values()) and max(fill.values()) <= 200
    # With many lengths to choose from, hardly any room is left.
    assert len(counts) < 20 or len(fill) <= 1.02 * sum(k * n for k, n in counts.items()) / 200 + 1
