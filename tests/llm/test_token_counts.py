import os

import pytest
from tokenizers import Tokenizer

from voltframe.llm.token_counts import PIECE, Lengths, slices, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, n_tokens int"


def test_counts_equal_the_library(spark):
    texts = [None, "", " ", "\n\n  a\t b  ", "it's we'll 12 ½ x² naïve 東京タワー 🎉🎉 ​\x85\xa0", "a<|endoftext|>b <|endoftext|><|endoftext", "word " * 300_000 + "end",
             "x" * 20_000, "".join(map(chr, range(1, 0x3000))), " ".join(f"{chr(c)}a {chr(c)}" for c in range(0x80, 0x3000, 7))]
    rows = [(i if i else None, t, 0) for i, t in enumerate(texts)] + [(1, "twice", 0), (1, "twice", 0)]
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in token_counts(spark.createDataFrame(rows, SCHEMA), FILE).collect())
    library = Tokenizer.from_file(FILE)
    assert got == sorted((i or 0, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], SCHEMA), FILE).count() == 0


def test_forgotten_pieces_are_encoded_again():
    lengths = Lengths({"the": 1}, Tokenizer.from_file(FILE), limit=2)
    words = ["the", "qzx", "jjkw", "vvbq", "qzx", "the"]
    assert [lengths[w] for w in words] == [len(lengths.tokenizer.encode(w).ids) for w in words]
    assert len(lengths.others) <= 2 and "qzx" not in dict(lengths)


@pytest.mark.parametrize("text", ["", "no border here".replace(" ", ""), "a b  c\n\nd 'll e   ", "   x" * 9])
def test_slices_cut_between_pieces(text):
    parts = list(slices(text, 2))
    assert "".join(parts) == text and [p for part in parts for p in PIECE.findall(part)] == PIECE.findall(text)
