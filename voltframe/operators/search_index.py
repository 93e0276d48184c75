"""A stored search index over plant records.

Every run adds a committed version to the index folder, with four tables:

* ``entries``: a row for each record and searched cell, dealt out by the record's name and sorted by the
  cell's lower-cased text, so that Parquet stores each text about once however many records show it;
* ``texts``: the distinct texts of each part of ``entries``;
* ``runs``: every three letters in a row that a text of a part holds;
* ``records``: the indexed record_ids.

A term is a regular expression. If each of its alternatives needs some three letters in a row, it is tested
against the distinct texts of the parts that hold them, and only the parts of ``entries`` with a match are
read, and of these only the pages around the matches if few texts match. Any other term is tested against all entries.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators.search import SEARCHABLE, match_sql
from voltframe.sources import store

RUN_LETTERS = 3
SCHEMAS = {
    "records": "record_id long",
    "entries": "record_id long, area string, Name string, text string, part int",
    "texts": "text string, part int",
    "runs": "run string, part int",
}
#: Folders that records are dealt to by name; a search opens only those it needs.
PARTS = 16
#: The records of a part are written by so many tasks, as one name can have many.
SPREAD = 8
#: Up to so many matching texts are looked up by value, which lets Parquet skip the pages without them.
LOOKED_UP = 200


def _letter_runs(text: Column) -> Column:
    last = F.length(text) - RUN_LETTERS + 1
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substr(text, i, F.lit(RUN_LETTERS))))


def _table(spark: SparkSession, version: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{version}/{table}")


def _tables(spark: SparkSession, folder: str, table: str) -> list[DataFrame]:
    return [_table(spark, store.version_path(folder, v), table) for v in store.committed_versions(spark, folder)]


def add_records(records: DataFrame, folder: str) -> int:
    """Add the records that the index in ``folder`` lacks, as a new version; returns its number.

    A record is known by its record_id, so adding it again changes nothing. A run that stops half-way leaves no
    trace in searches and can be repeated.
    """
    spark = records.sparkSession
    version = store.next_version(spark, folder)
    target = store.version_path(folder, version)
    group = {"part": F.pmod(F.xxhash64("Name"), F.lit(PARTS)).cast("int"), "_group": F.pmod(F.xxhash64("record_id"), F.lit(SPREAD))}
    new = records.select("record_id", "area", *SEARCHABLE)
    for known in _tables(spark, folder, "records"):
        again = store.stored(known.join(new.select("record_id"), "record_id", "left_semi"), "indexed-records")
        new = new.join(again, "record_id", "left_anti")
    # Copies of a record share its name, so the shuffle that brings them together also gathers the parts.
    new = new.withColumns(group).repartition(*group).dropDuplicates([*group, "record_id"])
    texts = F.array_distinct(F.transform(F.array_compact(F.array(*SEARCHABLE)), F.lower))
    # A record without any text keeps one row, so that the record_ids can be read from the entries.
    (new.select("record_id", "area", "Name", F.explode_outer(texts).alias("text"), "part").sortWithinPartitions("part", "text")
     .write.partitionBy("part").parquet(f"{target}/entries"))
    _table(spark, target, "entries").select("record_id").distinct().write.parquet(f"{target}/records")
    (_table(spark, target, "entries").select("text", "part").where("text IS NOT NULL").distinct().repartition("part")
     .sortWithinPartitions("part", "text").write.partitionBy("part").parquet(f"{target}/texts"))
    (_table(spark, target, "texts").where(F.length("text") >= RUN_LETTERS)
     .select(F.explode(_letter_runs(F.col("text"))).alias("run"), "part").distinct().write.parquet(f"{target}/runs"))
    store.commit(spark, folder, version)
    return version


def needed_letters(term: str) -> list[str] | None:
    """For each alternative of a lower-cased pattern its longest literal part, which every match holds.

    None if an alternative has no part of three letters, or if the pattern has groups, classes, escapes or
    counted repeats, which are not looked into.
    """
    if set(term) & set("\\()[]{}"):
        return None
    parts = [max(re.split(r".?[*?][*?+]*|[.^$+]", option, flags=re.DOTALL), key=len) for option in term.split("|")]
    return parts if all(len(p) >= RUN_LETTERS for p in parts) else None


def _parts_with(spark: SparkSession, folder: str, needed: list[str]) -> list[int]:
    """The parts with all three-letter runs of any of the needed strings."""
    runs = [{text[i:i + RUN_LETTERS] for i in range(len(text) - RUN_LETTERS + 1)} for text in needed]
    found = reduce(DataFrame.unionByName, _tables(spark, folder, "runs")).where(F.col("run").isin(sorted(set().union(*runs))))
    held = found.groupBy("part").agg(F.collect_set("run").alias("runs")).collect()  # at most a row for each part
    return sorted(row["part"] for row in held if any(r <= set(row["runs"]) for r in runs))


def search(spark: SparkSession, folder: str, term: str) -> DataFrame:
    """record_id, area and Name of every indexed record in which any searched text matches ``term``, case ignored."""
    versions = _tables(spark, folder, "entries")
    if not versions:
        return spark.createDataFrame([], "record_id long, area string, Name string")
    entries = reduce(DataFrame.unionByName, versions)
    matches = F.col("text").rlike(term.lower())
    needed = needed_letters(term.lower())
    if needed:
        texts = (reduce(DataFrame.unionByName, _tables(spark, folder, "texts"))
                 .where(F.col("part").isin(_parts_with(spark, folder, needed)) & matches))
        texts = store.stored(texts, "matching-texts")
        entries = entries.where(F.col("part").isin([row["part"] for row in texts.select("part").distinct().collect()]))
        few = [row["text"] for row in texts.select("text").distinct().limit(LOOKED_UP + 1).collect()]
        if len(few) <= LOOKED_UP:
            entries = entries.where(F.col("text").isin(few))
    return entries.where(matches).select("record_id", "area", "Name").dropDuplicates(["record_id"])


def search_terms(spark: SparkSession, folder: str, terms: list[str]) -> DataFrame:
    """One row for each term and record that it finds."""
    return reduce(DataFrame.unionByName, [search(spark, folder, t).select(F.lit(t).alias("term"), "record_id", "area", "Name") for t in terms])


# --- DuckDB statement, for tests ---------------------------------------------

def search_terms_sql(terms: list[str]) -> str:
    """The records that ``search_terms`` finds once all are indexed."""
    return "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{t}' AS term, record_id, area, Name FROM plant_records WHERE {match_sql(t, None)}" for t in terms)
