"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: one row (node, component) per node but the smallest ones.

    ``links`` has columns a and b of one orderable type, undirected, repeats and loops allowed. Alternates two
    steps until nothing changes: every node hands its larger neighbours to its smallest one, then its smaller
    ones (large star, small star). The number of steps grows with the logarithm of the longest path. A hub's links
    only meet in joins that adaptive execution can split, and in minima that are taken before the shuffle.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .distinct(), "links")
    state = None
    while (now := fingerprint(edges)) != state:
        state = now
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        node = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        edges = stage(edges.join(least, "u").select(node.alias("high"), F.col("m").alias("low")).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
