"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours and itself to the
smallest.  Each round about halves the distance to a component's smallest
node.  Both steps are a grouped minimum and an equi-join, so a node with very
many links is pre-aggregated and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.session import require_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` that has a link.

    The component is named by its smallest node.  Links may repeat, point
    either way, or lead from a node to itself.
    """
    require_checkpoint_dir(links.sparkSession)
    pairs = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = (
            both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        pairs = (
            larger.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("l"))
            .select(F.col("l.a").alias("a"), F.col("l.m").alias("b"))
            .where(F.col("a") != F.col("b")).distinct().checkpoint())
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
