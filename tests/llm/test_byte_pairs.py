import base64
import hashlib
import os
import random
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken

from voltframe.llm.byte_pairs import PATTERN, Codec, byte_pair_ids

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec():
    return Codec(RANKS)


def same(codec, reference, text):
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text), repr(text[:80])
    assert codec.decode(ids) == text.encode()


def test_random_and_odd_texts(codec, reference):
    rng = random.Random(1)
    parts = ["the", "The", " ", "  ", "\n", "\t", "\r\n", "'s", "'LL", "don't", "é", "über", "ß", "12", "3", "...", "!?", " ", " ", "\x1c", "\x85", "漢字", "🙂", "á", "\0", "aaaa", "<|endoftext|>"]
    for _ in range(3000):
        same(codec, reference, "".join(rng.choices(parts, k=rng.randint(0, 25))))
    for text in ("", " ", "a ", " a", "\n a", "a" * 5000, "ab" * 3000, "".join(rng.choices("abcdefghij", k=20_000))):
        same(codec, reference, text)


def test_every_assigned_character_splits_alike(codec, reference):
    letters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) not in ("Cn", "Co")]
    for begin in range(0, len(letters), 500):
        same(codec, reference, "".join(f"a{c}1 {c}b" for c in letters[begin:begin + 500]))


def test_whole_column(spark, reference):
    rows = [(1, "Some words, some more."), (2, None), (2, ""), (None, "x"), (4, "long " * 30_000)]
    got = byte_pair_ids(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int"), RANKS, with_ids=True).collect()
    assert [r.doc_id for r in got] == [1, 2, 2, None, 4]
    for r, (_, text) in zip(got, rows):
        ids = reference.encode_ordinary(text or "")
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark):
    assert byte_pair_ids(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
