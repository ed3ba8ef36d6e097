"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.rows import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of `edges`
    (a, b); both long, never null.

    Each round hangs the larger neighbours of every node under its smallest
    neighbour, then the smaller ones, until only stars are left; edges that are stars
    from the start need no round.  A node with very many neighbours is met by partial
    aggregation and a join that can be split.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        """(node, neighbour) -> every neighbour paired with the least of node and neighbours."""
        least = pairs.groupBy("node").agg(F.min("neighbour").alias("least"))
        return pairs.join(least.withColumn("least", F.least("node", "least")), "node")

    def star(edges: DataFrame) -> DataFrame:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("neighbour")))
        large = hang(both).filter("neighbour > node").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        small = hang(large.distinct())
        return (small.select(F.col("neighbour").alias("a"), F.col("least").alias("b"))
                .union(small.select(F.col("node").alias("a"), F.col("least").alias("b")))
                .filter("a != b").distinct())

    def only_stars(edges: DataFrame) -> bool:
        """Whether no node hangs under two others, or under one while others hang under it."""
        ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
                       F.struct(F.col("b").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))
        return not (edges.select(F.explode(ends).alias("end")).groupBy("end.node")
                    .agg(F.sum("end.above").alias("above"), F.max("end.below").alias("below"))
                    .filter("above > 0 and above + below > 1").count())

    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not only_stars(edges):
        edges = stored(star(edges))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
