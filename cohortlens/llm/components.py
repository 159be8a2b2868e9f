"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node u, the smallest of u and its neighbours v."""
    return stored(edges.groupBy("u").agg(F.min("v").alias("least"))
                  .select("u", F.least("u", "least").alias("least")), "smallest-neighbours")


def _toward_smallest(edges: DataFrame, targets) -> DataFrame:
    """Link every chosen neighbour, and u itself, to the smallest node around u."""
    around = edges.join(_smallest(edges), "u").select(F.explode(targets).alias("e"))
    return around.select("e.*").where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v): root is the smallest node it reaches.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the smallest node around it, then every smaller one. Each step
    keeps the components and flattens them towards stars, in a number of turns
    that grows with the logarithm of the longest chain. Edges live in stored
    tables; equal ends and repeated edges are allowed, no edges give no rows.
    """
    links = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .where("u > v").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = F.array(F.struct(F.when(F.col("v") > F.col("u"), F.col("v")).alias("u"), F.col("least").alias("v")))
        grown = stored(_toward_smallest(both, larger), "links")
        smaller = F.array(F.struct("v", "least").cast("struct<u:bigint,v:bigint>"),
                          F.struct("u", "least").cast("struct<u:bigint,v:bigint>"))
        links = stored(_toward_smallest(grown, smaller), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
        seen = state
