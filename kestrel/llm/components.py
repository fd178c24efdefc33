"""Connected components of a table of links, by alternating star contraction.

Every node is relinked to the smallest node it knows, first from its larger and then
from its smaller neighbours, until each component is one star around its smallest
node. A node with very many links costs one partial minimum per task. The links of
each pass are written to the shared folder, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _relinked(pairs: DataFrame, least: DataFrame) -> DataFrame:
    return pairs.join(least, "a").select(F.col("m").alias("a"), "b").where("a <> b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Columns ``node`` and ``component``, its component's smallest node, for all nodes of the links (a, b).

    Links from a node to itself and null ends are ignored; with no links the result is
    empty. ``folder`` must not exist yet; it gets the links of every pass.
    """
    spark = links.sparkSession
    ends = [F.col(c).cast("long").alias(c) for c in ("a", "b")]
    edges = links.select(*ends).where("a <> b")
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    before = None
    step = 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        # A star's links all start at a node that no link ends at.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        before = state
        step += 1
        # Larger neighbours go to the smallest neighbour of their node, itself included.
        around = _both_ways(edges)
        large = _relinked(around.where("b > a"), _least_neighbour(around))
        # Smaller neighbours, and the node itself, go to the smallest of them.
        downward = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = downward.groupBy("a").agg(F.min("b").alias("m"))
        small = downward.join(least, "a").select(F.col("m").alias("a"), "b").where("a <> b")
        edges = small.unionByName(least.select(F.col("m").alias("a"), F.col("a").alias("b"))).distinct()
