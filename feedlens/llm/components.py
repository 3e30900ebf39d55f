"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two long columns ``a`` and ``b``; the result has ``node`` and ``root``. Each round
    points all larger neighbours of a node at its smallest neighbour, then all smaller ones, so any
    component becomes a star around its smallest node in a number of rounds logarithmic in its
    size. No node's neighbours are gathered: a round is minima and joins on the links themselves,
    written to the checkpoint folder so that lost executors cost no earlier round.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = links.checkpoint(), None
    while state != (state := _state(links)) and state[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array("a", "b")).alias("node")
        small = large.join(lowest, "a").select(ends, "m").select(F.col("node").alias("a"), F.col("m").alias("b"))
        links = small.where("a <> b").distinct().checkpoint()
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links and a checksum that changes with any of them."""
    return tuple(links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b") % 1_000_003), F.lit(0))).first())
