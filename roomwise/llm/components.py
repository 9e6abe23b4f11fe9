"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node's component by its smallest node.

    ``links`` has two integer columns ``a`` and ``b``.  Returns one row per node
    that has a link: ``node`` and ``component`` (the component's smallest node).
    Self-links and repeated links are harmless; no links give no rows.

    Each round re-attaches every node's larger neighbours to its smallest
    neighbour, then its smaller neighbours likewise.  Neighbours are reduced to a
    minimum before the shuffle, so a node with very many links is no hot spot,
    and the number of rounds grows with the logarithm of the longest path.
    """
    links = _distinct(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select(
            F.col("hi").alias("u"), F.least("hi", "m").alias("m"))
        large = both.where("lo > hi").join(least, F.col("hi") == F.col("u")).select(F.col("lo").alias("hi"),
                                                                                   F.col("m").alias("lo"))
        large = saved(large.where("hi <> lo").distinct(), "large-star")
        least = large.groupBy("hi").agg(F.min("lo").alias("m")).select(F.col("hi").alias("u"), "m")
        small = large.join(least, F.col("hi") == F.col("u")).select(
            F.explode(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")).select("e.*")
        links = _distinct(small, "small-star")
        # Two independent sums over the links tell whether a round changed anything.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")),
                        F.bit_xor(F.hash("lo", "hi"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct())


def _distinct(links: DataFrame, name: str) -> DataFrame:
    return saved(links.where("hi <> lo").distinct(), name)
