"""Token counts of whole texts, without moving a word between tasks.

A text is cut into the pieces that a byte-level vocabulary encodes one by one. The lengths
of frequent pieces come from a table that every task gets, those of others are
encoded once and remembered by the Python worker. Which pieces are frequent is found
from sketches of fixed size over all texts; it affects speed alone, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from voltframe.llm.words import text_buffers

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space after anything else always begins a piece.
_BORDER = regex.compile(r"(?<=\S)(?=\s)")
FREQUENT = 1 << 14
#: Longer words never count as frequent, and longer pieces are not remembered.
MAX_REMEMBERED = 64
REMEMBERED = 1 << 18
SLICE = 1 << 20
SKETCHES = 256


def _length(tokenizer: Tokenizer, piece: str) -> int:
    return len(tokenizer.encode(piece, add_special_tokens=False).ids)


class Lengths(dict):
    """Tokens of each frequent piece; others are looked up in a second table of bounded size, and encoded if new."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer, limit: int = REMEMBERED):
        super().__init__(frequent)
        self.tokenizer, self.limit, self.others = tokenizer, limit, {}

    def __missing__(self, piece: str) -> int:
        length = self.others.get(piece)
        if length is None:
            length = _length(self.tokenizer, piece)
            if len(piece) <= MAX_REMEMBERED:
                if len(self.others) >= self.limit:
                    self.others.clear()
                self.others[piece] = length
        return length


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """Cut a text between pieces, about every ``size`` characters."""
    begin = 0
    while len(text) - begin > size:
        border = _BORDER.search(text, begin + size)
        if not border:
            break
        yield text[begin:border.start()]
        begin = border.start()
    yield text[begin:] if begin else text


def frequent_words(texts: DataFrame) -> list[str]:
    """Words between blanks that are frequent in the column ``text``.

    Every task sums up its words in one sketch, and groups of sketches are merged before the last merge.
    """
    at = F.sequence(F.lit(0), F.floor(F.length("text") / SLICE))
    words = (texts.where("text is not null").select(F.explode(F.transform(at, lambda i: F.expr("text").substr((i * SLICE + 1).cast("int"), F.lit(SLICE)))).alias("text"))
             .select(F.explode(F.split("text", " ")).alias("word")).where(f"length(word) between 1 and {MAX_REMEMBERED}"))
    sketches = words.groupBy((F.spark_partition_id() % SKETCHES).alias("part")).agg(F.expr(f"approx_top_k_accumulate(word, {2 * FREQUENT})").alias("sketch"))
    # Grouped by a constant, for an empty table has no sketch to merge.
    top = sketches.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {2 * FREQUENT}), {FREQUENT})").alias("top"))
    return [row["item"] for row in top.select(F.inline("top")).collect()]


def token_counts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text under a byte-level vocabulary file of the ``tokenizers`` library.

    Returns a row for each row of ``docs``: id (null and repeated ones too), ``n_bytes`` (UTF-8) and ``n_tokens``.
    No begin, end or padding is added and nothing is cut off; a special token
    spelled out in a text counts as one token. A null text counts as empty and has no tokens.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = {piece for word in frequent_words(texts) for spelled in (word, f" {word}") for piece in PIECE.findall(spelled)}
    frequent = docs.sparkSession.sparkContext.broadcast({piece: _length(tokenizer, piece) for piece in pieces})
    special = [regex.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths(frequent.value, Tokenizer.from_file(vocabulary))
        spelled = regex.compile("|".join(special) or r"(?!)")

        def tokens(text: str) -> int:
            ordinary = spelled.split(text)
            return len(ordinary) - 1 + sum(sum(map(lengths.__getitem__, PIECE.findall(part))) for whole in ordinary for part in slices(whole))

        for batch in batches:
            size = np.diff(text_buffers(batch["text"])[1])
            n = [tokens(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(size), pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
