"""Connected components of a graph given as links, by repeated grouping of neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a long, b long) with the smallest node it can reach.

    Returns (node, root), one row for each node that has a link to another node. Each pass turns
    links towards smaller nodes: first every node's larger neighbours, then its smaller ones, are
    tied to the smallest neighbour. The number of links never grows, and long chains shrink by a
    constant factor each pass. Neighbourhoods are only ever reduced to a minimum, never gathered.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = (larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        after = staged(small, "links")
        if _same(edges, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def _same(x: DataFrame, y: DataFrame) -> bool:
    """Whether two sets of links are equal, by their number and the sum of their hashes."""
    def digest(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    return digest(x) == digest(y)
