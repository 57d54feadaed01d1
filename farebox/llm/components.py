"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it can reach.

    Alternates two star contractions until nothing changes: every node first
    hooks its larger neighbours, then its smaller ones, onto the smallest
    neighbour.  The number of rounds grows with the logarithm of the longest
    chain.  The smallest neighbour is a pre-aggregated minimum joined back, so a
    node with very many links never gathers them in one task.

    Returns ``node``, ``component``; nodes without links do not appear, links of
    a node to itself and links with a NULL end are ignored.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        parent = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(parent, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        last, edges = edges, stored(small.where("a <> b").distinct(), "links")
        discard(last)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(found.select("component", "component").distinct())
