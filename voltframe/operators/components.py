"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.session import shared_folder


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with its component: columns ``node`` and ``component``,
    the least node that can be reached.

    Alternates two steps until the links form stars around the least nodes:
    every node first hands its least neighbour to its larger neighbours, then
    to its smaller ones. The number of rounds grows with the logarithm of the
    longest chain, and the number of links never grows. Links with a null end and
    links of a node with itself are ignored, so a node with no others is
    absent from the result.
    """
    shared_folder(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    state = _fingerprint(edges)
    while state[0]:
        edges = _to_smaller(_to_larger(edges)).checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    code = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(code)).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u != v").distinct())


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
