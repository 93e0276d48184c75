"""The corpus jobs over stored tables.

Each takes the session and the folder that holds the tables as ``<name>.parquet``. Jobs that
need a vocabulary look for it in the folder ``vocabularies``, by default the one
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from voltframe.llm import (
    boilerplate_lines as lines, byte_pairs, exact_duplicates as exact, language_model, near_duplicates as near,
    packing, quality, sharding, token_counts as tokens, toxicity, web_archives as archives,
)
from voltframe.session import table_path
from voltframe.sources.tables import read_table

SHARDS = 40
SHARD_DIMENSIONS = ["source", "lang", "n_chars", "doc_id"]
TOXIC_FROM = 0.7
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTED_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A fixed fold for each document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A-Z, and which one stays."""
    found = exact.exact_duplicates(spark, table_path(root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return near.near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one third of the labels is held out to measure the model on."""
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(fold(3) != 1)
    scored = toxicity.toxicity(read_table(spark, root, "documents", ["doc_id", "text"]), labels)
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sites share."""
    cleaned = lines.boilerplate_lines(read_table(spark, root, "documents", ["doc_id", "text", "source"]))
    return cleaned.select("doc_id", "removed_lines", "text")


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal bytes, each of documents with similar metadata."""
    dealt = sharding.kd_shards(read_table(spark, root, "documents"), SHARDS, SHARD_DIMENSIONS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def byte_pair_ids(spark: SparkSession, root: str, vocabularies: str | None = None) -> DataFrame:
    """Token ids of every document under a byte-level vocabulary, and what they decode to."""
    return byte_pairs.byte_pair_ids(read_table(spark, root, "documents", ["doc_id", "text"]), vocabulary(BYTE_VOCABULARY, vocabularies))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of the others; a seventh is held out."""
    return language_model.language_scores(read_table(spark, root, "documents", ["doc_id", "text"]), fold(7) == 2)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition, symbols and perplexity of every document, and whether it passes."""
    return quality.quality_rules(read_table(spark, root, "documents", ["doc_id", "text", "lang"]))


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe each capture."""
    return archives.archived_pages(read_table(spark, root, "pages", ["page_id", "url", "html"]))


def packed_sequences(spark: SparkSession, root: str, vocabularies: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, root, "documents", ["doc_id", "text"]), vocabulary(WORD_VOCABULARY, vocabularies))


def token_counts(spark: SparkSession, root: str, vocabularies: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counted = tokens.token_counts(read_table(spark, root, "documents", ["doc_id", "text"]), vocabulary(COUNTED_VOCABULARY, vocabularies))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
