"""Mixing document sources to target weights.

The mix is measured in words and handed out in blocks of equal length.  Sources are cut into
shards of bounded size, and the Sainte-Laguë method gives every shard a whole number of
blocks: the next block always goes to the shard with the highest quotient of its target and
twice its blocks so far plus one.  A shard's documents follow each other in a seeded order,
and its blocks are taken from there, starting over when it is used up.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import durable

BLOCK_WORDS = 32
SHARD_WORDS = 20_000_000
MOST_REPEATS = 3


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> np.ndarray:
    """Share the sum of all sizes by weight; what exceeds ``most`` times a size is shared anew."""
    sizes, weights = np.asarray(sizes, dtype=np.float64), np.asarray(weights, dtype=np.float64)
    out, free, left = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool), sizes.sum()
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > most * sizes)
        if not over.any():
            out[free] = share[free]
            break
        out[over] = most * sizes[over]
        left -= out[over].sum()
        free &= ~over
    return out


def apportion(votes: Sequence[float], seats: int, most: Sequence[int]) -> np.ndarray:
    """Seats by highest Sainte-Laguë quotients ``votes / (2 * seats + 1)``, up to ``most`` each.

    All but the last few seats are found at once: for a common divisor, every party has as many
    seats as its quotients reach.
    """
    votes, most = np.asarray(votes, dtype=np.float64), np.asarray(most, dtype=np.int64)
    seats = min(seats, int(most[votes > 0].sum()))
    held = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0:
        return held
    low, high = 0.0, 2 * votes.max() + 1  # this high a divisor gives no seats
    for _ in range(100):
        middle = (low + high) / 2
        trial = np.minimum(np.floor(votes / middle + 0.5), most).astype(np.int64) if middle else most
        if trial.sum() <= seats:
            held, high = trial, middle
        else:
            low = middle
    heap = [(-v / (2 * h + 1), i) for i, (v, h, m) in enumerate(zip(votes, held, most)) if h < m and v > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(held.sum())):
        _, i = heapq.heappop(heap)
        held[i] += 1
        if held[i] < most[i]:
            heapq.heappush(heap, (-votes[i] / (2 * held[i] + 1), i))
    return held


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, so that sources reach their targets.

    Sources in order of their names, null last, have ``weights`` in turn and share as many
    words as there are; a target stops at three times its source's size.  Returns for each row
    ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (its source's) and ``taken``
    (words taken, repeats counted, at most three times its size).  The same input and ``seed``
    give the same mix.  Words are separated by white space; null and blank texts have none.

    One row for each shard of twenty million words passes through Spark's driver.
    """
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    sized = durable(documents.select("doc_id", F.col("source").cast("string"), words.cast("long").alias("size")))
    sources = sorted((r.asDict() for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))])
    plan = documents.sparkSession.createDataFrame(
        [(r["source"], int(r["size"]), float(goal), max(1, -(-r["size"] // SHARD_WORDS)))
         for r, goal in zip(sources, goals)], "source string, source_size long, target double, shards long")
    sized = (sized.withColumnRenamed("source", "own").join(plan, F.col("own").eqNullSafe(F.col("source")))
             .drop("own").withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards")))
    shards = (sized.groupBy("source", "source_size", "target", "shard").agg(F.sum("size").alias("shard_size"))
              .orderBy(F.col("source").asc_nulls_last(), "shard").collect())
    blocks = apportion([r["target"] * r["shard_size"] / max(r["source_size"], 1) for r in shards],
                       round(sum(sizes) / BLOCK_WORDS), [MOST_REPEATS * r["shard_size"] // BLOCK_WORDS for r in shards])
    quotas = documents.sparkSession.createDataFrame(
        [(r["source"], r["shard"], r["shard_size"], int(n) * BLOCK_WORDS) for r, n in zip(shards, blocks)],
        "from_source string, from_shard long, shard_size long, quota long")
    order = (Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, 0))
    placed = sized.withColumn("end", F.sum("size").over(order)).join(
        quotas, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("shard") == F.col("from_shard")))
    rest = F.when(F.col("shard_size") > 0, F.col("quota") % F.col("shard_size")).otherwise(0)
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("end") - F.col("size"))))
    return placed.select("doc_id", "size", "source_size", "target",
                         (passes * F.col("size") + partly).cast("long").alias("taken"))
