"""Connected components of a large graph, by repeatedly pointing nodes at smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node in reach, for every node of the edges (``a``, ``b``).

    Each round every node points at the smallest node it knows, and its neighbours
    learn of that one. The rounds grow with the logarithm of a component's width.
    Every round is a checkpoint in the shared folder, so lost executors cost one round.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node > to").distinct().checkpoint()
    while True:
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        joined = links.join(least, "node")
        # the node keeps its smallest neighbour; the others are linked with that one instead
        moved = joined.filter("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        hop = least.alias("x").join(least.alias("y"), F.col("x.least") == F.col("y.node"), "left").select("x.node", F.coalesce("y.least", "x.least").alias("to"))
        known = least.select("node", F.col("least").alias("to"))
        rounds = hop.unionByName(moved).unionByName(known.join(hop.select("node", F.col("to").alias("far")), "node").filter("to > far").select(F.col("to").alias("node"), F.col("far").alias("to")))
        following = rounds.distinct().checkpoint()
        if not following.exceptAll(links).head(1) and not links.exceptAll(following).head(1):
            break
        links = following
    own = links.select("node", F.col("to").alias("component"))
    return own.unionByName(links.select(F.col("to").alias("node"), F.col("to").alias("component"))).distinct()
