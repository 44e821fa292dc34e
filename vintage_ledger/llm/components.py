"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import broadcast_if_small, durable


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For each node ``u`` with neighbours ``v``, link the neighbours to the smallest of all.

    The smallest ones are stored first.  Few are broadcast; many are joined by a shuffle whose partitions
    Spark can split, so a node with very many links does not end up in one task either way.
    """
    least = durable(pairs.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least")))
    return pairs.join(broadcast_if_small(least), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns ``u`` and ``v``).

    Returns ``(node, component)`` for every node with a link.  Each pass first ties a
    node's larger neighbours, then its smaller ones, to the smallest known (the
    alternating large-star and small-star method), until the links no longer change:
    then every node hangs directly on its component's smallest.  Passes grow with the
    logarithm of the longest chain.  Only minima are gathered for a node, never its
    list of neighbours, so one with very many links stays cheap.
    """
    links = durable(links.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                 F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = durable(_to_smallest(both).where("v > u and v <> least")
                        .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        small = _to_smallest(large)
        links = durable(small.where("v <> least").select(F.col("v").alias("u"),
                                                         F.col("least").alias("v"))
                        .union(small.select("u", F.col("least").alias("v"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    tops = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
