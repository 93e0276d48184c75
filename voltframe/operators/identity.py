"""Plant identity: plant links joined through shared knowledge-base links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.operators.components import connected_components


def link_edges(records: DataFrame) -> DataFrame:
    """Distinct (plant_url, wikidata_url) pairs of rows that have both."""
    return (records.where(F.col("plant_url").isNotNull() & F.col("wikidata_url").isNotNull())
            .select("plant_url", "wikidata_url").distinct())


def plant_components(records: DataFrame) -> DataFrame:
    """One row per distinct plant_url: Component (least plant_url of its
    component, byte order) and Component_Size (distinct plant_urls in it).

    All plants of a knowledge-base link are tied to its least plant, so a link
    that many plants share adds one row for each and no pairs.
    """
    edges = link_edges(records)
    least = edges.groupBy("wikidata_url").agg(F.min("plant_url").alias("first_plant"))
    found = connected_components(edges.join(least, "wikidata_url"), "plant_url", "first_plant")
    plants = records.where(F.col("plant_url").isNotNull()).select("plant_url").distinct()
    labels = (plants.join(found.withColumnRenamed("node", "plant_url"), "plant_url", "left")
              .select("plant_url", F.coalesce("component", "plant_url").alias("Component")))
    sizes = labels.groupBy("Component").agg(F.count(F.lit(1)).alias("Component_Size"))
    return labels.join(sizes, "Component").select("plant_url", "Component", "Component_Size")


PLANT_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT plant_url AS p, wikidata_url AS w FROM plant_records
      WHERE plant_url IS NOT NULL AND wikidata_url IS NOT NULL),
n AS (SELECT DISTINCT plant_url AS p FROM plant_records WHERE plant_url IS NOT NULL),
adj AS (SELECT DISTINCT a.p AS a, b.p AS b FROM e a JOIN e b ON a.w = b.w),
reach(a, b) AS (SELECT p, p FROM n UNION SELECT r.a, adj.b FROM reach r JOIN adj ON r.b = adj.a)
SELECT a AS plant_url, min(b) AS Component, count(*) AS Component_Size FROM reach GROUP BY a"""
