"""Closest names within two edits, so that misspelled names still lead to their records.

A name cut into five parts keeps at least three of them through any two edits, each moved by two characters at
most. So of any three parts one survives, and the three that fewest known names share are enough to find
all names in reach: no pair within the limit is lost, and common parts such as "kraftwerk" bring
nothing together. Edit distances confirm the pairs found.

Tables of names and parts grow with the records but take little room in Parquet, from which Spark would
judge them small enough to copy to every executor by way of the driver. So all joins are merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.text import strip_space
from voltframe.sources.store import stored

MAX_EDITS = 2
PARTS = 5


def compared(name: Column | str) -> Column:
    """A name as it is compared: without outer white space, lower-cased."""
    return F.lower(strip_space(name))


def _part_begin(length: Column, part: Column) -> Column:
    return F.floor(part * length / PARTS).cast("int")


def _rare_parts(known: DataFrame) -> DataFrame:
    """The ``MAX_EDITS`` + 1 parts of each known name that fewest other names of its length have in the same place."""
    def part(i: Column) -> Column:
        begin = _part_begin(F.col("length"), i)
        return F.struct(i.alias("part"), F.substr("known", begin + 1, _part_begin(F.col("length"), i + 1) - begin).alias("letters"))

    parts = known.select("known", "length", F.inline(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), part)))
    shared = stored(parts.groupBy("length", "part", "letters").agg(F.count(F.lit(1)).alias("names")), "name-parts")
    rarest = Window.partitionBy("known").orderBy("names", "part")
    return (parts.join(shared.hint("merge"), ["length", "part", "letters"]).withColumn("_rank", F.row_number().over(rarest))
            .where(F.col("_rank") <= MAX_EDITS + 1).drop("_rank", "names"))


def _possible_parts(names: DataFrame) -> DataFrame:
    """Every part that a known name within reach of ``name`` may have kept, for each length it may have."""
    own = F.length("name")
    lengths = F.sequence(F.greatest(own - MAX_EDITS, F.lit(1)), own + MAX_EDITS)
    placed = (names.select("name", F.explode(lengths).alias("length"))
              .select("name", "length", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")))
    begin = _part_begin(F.col("length"), F.col("part"))
    size = _part_begin(F.col("length"), F.col("part") + 1) - begin
    moved = F.sequence(F.greatest(begin - MAX_EDITS, F.lit(0)), begin + MAX_EDITS)
    inside = F.filter(moved, lambda at: at + size <= F.length("name"))
    return placed.select("name", "length", "part", F.explode(F.array_distinct(F.transform(inside, lambda at: F.substr("name", at + 1, size)))).alias("letters"))


def closest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``name`` the least ``Distance`` to a ``known`` name, if within two edits, and all ``Matches`` at it.

    Both tables have one column of distinct names that are neither null nor empty. Names without a match are left out.
    """
    same = known.withColumnRenamed("known", "name").hint("merge")
    exact = names.join(same, "name", "left_semi")
    others = stored(names.join(same, "name", "left_anti"), "unmatched-names")
    rare = _rare_parts(known.withColumn("length", F.length("known")))
    pairs = (_possible_parts(others).join(rare.hint("merge"), ["length", "part", "letters"])
             .select("name", "known", F.levenshtein("name", "known", MAX_EDITS).alias("Distance")))
    near = (pairs.where("Distance >= 0").distinct()
            .groupBy("name", "Distance").agg(F.array_sort(F.collect_list("known")).alias("Matches"))
            .groupBy("name").agg(F.min_by(F.struct("Distance", "Matches"), "Distance").alias("best")).select("name", "best.*"))
    return exact.select("name", F.lit(0).alias("Distance"), F.array("name").alias("Matches")).unionByName(near)


def plants_by_similar_name(plants: DataFrame, records: DataFrame) -> DataFrame:
    """One row per listed plant with a name: the recorded names closest to it, and how many edits they are away."""
    listed = plants.select("plant_id", "Name", compared("Name").alias("name_")).where("name_ != ''")
    known = stored(records.select(compared("Name").alias("known")).where("known != ''").distinct(), "recorded-names")
    closest = stored(closest_names(listed.select(F.col("name_").alias("name")).distinct(), known), "closest-names")
    return listed.join(closest.withColumnRenamed("name", "name_").hint("merge"), "name_", "left").select(
        "plant_id", "Name", "Distance", F.coalesce("Matches", F.array().cast("array<string>")).alias("Matches"))
