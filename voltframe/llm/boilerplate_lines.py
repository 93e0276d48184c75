"""Lines that many sites share, found by merging distinct-count sketches.

Every line hash gets a HyperLogLog sketch of the sites it appears on; sketches merge in
the aggregation, so a line on every page of the web costs no more than another.
Lines whose estimate lies near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from voltframe.llm.storage import Workspace

#: A line on so many sites is boilerplate; a long passage needs fewer.
MIN_SITES, MIN_SITES_LONG = 6, 3
LONG_WORDS = 50
#: Shorter lines ("It.") are common by chance.
MIN_LINE_WORDS = 3
SKETCH_BITS = 10
#: Five standard errors of a sketch, as a share of the count.
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)

_BLANKS = " \t\n\u000b\f\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _words(text: Column) -> Column:
    return F.size(F.split(F.btrim(text, F.lit(_BLANKS)), f"[{_BLANKS}]+"))


def boilerplate_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source", keep_copies: bool = False,
                      count_column: str = "removed_lines") -> DataFrame:
    """Remove boilerplate lines from every document but the one with the smallest id.

    Returns the rows and columns of ``docs`` with the text cleaned, and how many lines were removed in ``count_column``
    (it replaces a column of that name). Lines are compared without white space at their ends.
    A document made up of nothing but shared lines is a copy of others as a whole;
    it stays as it is, for document deduplication to judge. With ``keep_copies``, so does one
    with most of its words in shared lines: an edited copy cut down to its edits would no longer resemble
    its original. Null and empty texts stay
    too, and so do rows with a null id. Rows that repeat an id are cleaned each by its own text. A null site counts as one site of its own.
    """
    work = Workspace(docs.sparkSession, "boilerplate-lines")
    blanks = F.lit(_BLANKS)
    line = F.btrim(F.col("line"), blanks)
    lines = work.keep("lines", docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.coalesce(F.xxhash64(site_column), F.lit(0)).alias("site"),
        F.posexplode(_lines(F.col(text_column))).alias("at", "line"))
        .select("id", "version", "site", "at", F.xxhash64(line).alias("key"),
                (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words"))
        .where(F.col("words") >= MIN_LINE_WORDS))
    limit = F.when(F.col("words") > LONG_WORDS, MIN_SITES_LONG).otherwise(MIN_SITES)
    spread = work.keep("spread", lines.groupBy("key").agg(
        F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.max("words").alias("words"), F.min("id").alias("first_id"))
        .select("key", "first_id", limit.alias("least"), F.hll_sketch_estimate("sketch").alias("sites"))
        .withColumn("margin", F.greatest(F.lit(1.0), MARGIN * F.col("least")))
        .where("sites >= least - margin"))
    near = spread.where("sites <= least + margin")
    exact = lines.join(near.select("key"), "key", "left_semi").groupBy("key").agg(F.countDistinct("site").alias("exact"))
    shared = work.keep("shared", spread.join(exact, "key", "left").where(F.coalesce("exact", "sites") >= F.col("least")).select("key", "first_id"))

    removed = work.keep("removed", lines.join(shared, "key").where("id != first_id").groupBy("id", "version").agg(F.collect_set("at").alias("at")))
    rest = F.filter(_lines(F.col("text")), lambda _, i: ~F.array_contains("at", i))
    cleaned = F.when(F.col("at").isNotNull(), F.array_join(rest, "\n"))
    own = F.btrim("cleaned", blanks) != ""
    if keep_copies:
        own &= 2 * _words(F.col("cleaned")) >= _words(F.col("text"))
    text = F.when(own, F.col("cleaned"))
    columns = [F.col(f"doc.`{c}`") if c != text_column else F.coalesce("rest", "text").alias(c) for c in docs.columns if c != count_column]
    # Removals grow with the documents, so texts are shuffled to them at every size, never the removals copied to each executor.
    return (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_column)).alias("doc"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .withColumn("version", F.xxhash64("text")).join(removed.hint("merge"), ["id", "version"], "left").withColumn("cleaned", cleaned).withColumn("rest", text)
            .select(*columns, F.when(F.col("rest").isNotNull(), F.size("at")).otherwise(0).alias(count_column)))
