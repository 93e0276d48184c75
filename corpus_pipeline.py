"""Turns raw documents into packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of the
stored tables. All but the last return the columns of ``documents``. Quality and toxicity judge every row by
its own text, whatever its id. Equal rows are judged alike and both kept; rows without an id are no duplicates of others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from voltframe.llm.boilerplate_lines import boilerplate_lines
from voltframe.llm.jobs import TOXIC_FROM, WORD_VOCABULARY, fold, vocabulary
from voltframe.llm.near_duplicates import near_duplicates
from voltframe.llm.packing import pack
from voltframe.llm.quality import quality_rules
from voltframe.llm.storage import Workspace
from voltframe.llm.toxicity import toxicity
from voltframe.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` but for those with a rejected id; these grow with the documents, so both sides are shuffled at every size."""
    ids = Workspace(docs.sparkSession, "pipeline").keep(name, rejected.select("doc_id").distinct())
    return docs.join(ids.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``docs`` but for the rows that ``judge`` returns; it gets them with a column ``_row``, which tells different rows apart."""
    digest = F.xxhash64("text", *(c for c in ("lang",) if c in docs.columns))
    rows = docs.withColumn("_row", F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), digest))
    rejected = Workspace(docs.sparkSession, "pipeline").keep(name, judge(rows).select("_row").distinct())
    return rows.join(rejected.hint("merge"), "_row", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _judged(docs, lambda rows: quality_rules(rows, "_row").where("NOT kept"), "low-quality")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(fold(3) != 1)
    return _judged(docs, lambda rows: toxicity(rows, labels, row_column="_row").where(F.col("score") >= TOXIC_FROM), "toxic")


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that many sites share; the other columns stay as they are, but for the length.

    Documents made up mostly of such lines stay whole, so that the next stage can tell copies.
    """
    cleaned = boilerplate_lines(docs, keep_copies=True, count_column="_removed")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"), "near-duplicates")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return pack(docs, vocabulary(WORD_VOCABULARY, None))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("line deduplication", clean_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents, each result stored before the next stage reads it."""
    work = Workspace(spark, "pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = work.keep(name.replace(" ", "-"), stage(spark, docs, root))
    return docs
