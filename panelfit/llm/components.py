"""Connected components of a large set of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.llm.common import durable


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Each round points the larger neighbours of a node, then the smaller ones, to its smallest neighbour
    (Kiveris et al., "Connected Components in MapReduce and Beyond"). Rounds end when the links stay the
    same; their number grows with the logarithm of the longest chain. Links are stored after each round.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    by_node = Window.partitionBy("a")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.withColumn("m", F.least(F.min("b").over(by_node), "a")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = large.withColumn("m", F.min("b").over(by_node))
        edges = durable(small.select("a", F.col("m").alias("b"))
                        .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
