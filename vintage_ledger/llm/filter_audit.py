"""What each document filter removes, alone and after others, in every order they can run in.

A filter's verdicts are kept as sorted posting lists: the ids of the documents that fail it, one
list for each part of the corpus and each range of ids.  How many documents a set of filters lets
through follows from the size of the union of their lists, counted by a merge in which the list that
is behind gallops ahead.  Ranges hold different ids, so their sizes add up, and every figure of the
audit is a difference of such sums.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heapreplace
from itertools import combinations, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import by_batch, broadcast_if_small, durable

#: Ids in one posting list at most.
ID_RANGE = 65_536
WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose losses are counted apart, by the label that marks them.
GROUPS = ("documents", "good", "toxic")


def _gallop(ids: Sequence[int], at: int, target: int) -> int:
    """First place from ``at`` on whose id is not below ``target``; the id at ``at`` is below it."""
    step = 1
    while at + step < len(ids) and ids[at + step] < target:
        at += step
        step *= 2
    return bisect_left(ids, target, at, min(at + step, len(ids)))


def union_size(lists: Sequence[Sequence[int]]) -> int:
    """Number of different ids in several sorted lists without repeats."""
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    heapify(heads)
    size = 0
    while len(heads) > 1:
        head, k, at = heads[0]
        ahead = min(heads[1:3])[0]
        if head == ahead:
            to = at + 1  # the other list still holds this id
        else:
            to = _gallop(lists[k], at, ahead)
            size += to - at
        if to < len(lists[k]):
            heapreplace(heads, (lists[k][to], k, to))
        else:
            heappop(heads)
    return size + sum(len(lists[k]) - at for _, k, at in heads)


def _sets(filters: Sequence[str]) -> list[tuple[str, ...]]:
    return [chosen for n in range(len(filters) + 1) for chosen in combinations(filters, n)]


def _survivors(filters: Sequence[str]):
    """For each set of filters, the documents of a range that pass all of them."""
    chosen = _sets(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = [[row[group] - union_size([row[f"{group}_{f}"] for f in names]) for names in chosen]
                         for group in GROUPS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(chosen), pa.string()), pa.array(["".join(c) for c in chosen]),
                     *[pa.array(s, pa.int64()) for s in sizes]], ["part", "filters", *GROUPS])
    return count


def audit_orders(verdicts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Audit filters named by single letters, in all orders.

    ``verdicts`` has a row for each document: ``id``, ``part``, a boolean column for each filter that
    says whether the document fails it, and ``good`` and ``toxic``.  Null verdicts and labels count as
    false.  Rows that repeat an id within a part count as one document, which fails what any of them fails.

    Returns for each part, order and step the documents ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing its filter alone),
    ``good_lost`` and ``toxic_lost`` (removed in it and so labelled), and ``shapley`` (removed by its
    filter, summed over all orders).
    """
    marks = {"documents": F.lit(True), "good": F.col("good"), "toxic": F.col("toxic")}

    def ids(condition: Column) -> Column:
        return F.collect_set(F.when(condition, F.col("id")))

    postings = verdicts.groupBy("part", F.floor(F.col("id") / ID_RANGE).alias("range")).agg(
        *[F.size(ids(mark)).cast("long").alias(group) for group, mark in marks.items()],
        *[F.sort_array(ids(mark & F.col(f))).alias(f"{group}_{f}") for group, mark in marks.items() for f in filters])
    counts = (postings.transform(by_batch, _survivors(filters),
                                 "part string, filters string, documents long, good long, toxic long")
              .groupBy("part", "filters").agg(*[F.sum(group).alias(group) for group in GROUPS]))
    # One row a part from here on: the figures of all sets of filters, by their letters.
    passed = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("filters", F.struct(*GROUPS)))).alias("passed"))

    def after(names: Column, group: str = "documents") -> Column:
        return F.element_at("passed", names)[group]

    def within(condition) -> Column:
        return F.concat(*[F.when(condition(f), F.lit(f)).otherwise("") for f in filters])

    orders = ["".join(order) for order in permutations(filters)]
    steps = passed.select("part", "passed", F.explode(F.lit(orders)).alias("filter_order")).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("place", "own"))
    steps = steps.select(
        "*", within(lambda f: F.instr("filter_order", f) <= F.col("place")).alias("before"),
        within(lambda f: F.instr("filter_order", f) <= F.col("place") + 1).alias("until"),
        within(lambda f: F.col("own") != f).alias("others"))

    def lost(group: str) -> Column:
        return after(F.col("before"), group) - after(F.col("until"), group)

    figures = steps.select(
        "part", "filter_order", (F.col("place") + 1).cast("int").alias("step"), "own",
        after(F.col("until")).alias("kept"), lost("documents").alias("removed"),
        (after(F.lit("")) - after(F.col("own")) - lost("documents")).alias("redundant"),
        (after(F.col("others")) - after(F.lit("".join(filters)))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"))
    totals = figures.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return figures.join(totals, ["part", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def text_verdicts(documents: DataFrame) -> DataFrame:
    """Which of five quality filters each document fails, with its ``id`` and ``part`` (its source).

    A: under 50 words.  B: under 65 in 100 words are different ones.  C: over 5 in 100 characters are
    capitals A-Z.  D: holds one of ``# $ % & * |``.  E: a document with a smaller id has the same text.
    Words are separated by white space and keep their case.  Null texts count as empty, null sources as ''.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        text.alias("text")).select(
        "doc_id", "part", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    capitals = F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))
    rows = durable(rows.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"), (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")).cast("long") < 65 * F.size("words").cast("long")).alias("B"),
        (100 * capitals.cast("long") > 5 * F.char_length("text").cast("long")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")))
    copied = durable(rows.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
                     .where("n > 1").select("text_key", "first_id"))
    own = F.col("doc_id")
    return rows.join(broadcast_if_small(copied), "text_key", "left").select(
        # A document without an id is told from others by its text.
        F.coalesce(own, F.xxhash64("text_key")).alias("id"), "part", "A", "B", "C", "D",
        F.coalesce(F.col("first_id") < own, own.isNull() & F.col("first_id").isNotNull()).alias("E"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five quality filters over ``documents``, by source and in all 120 orders.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) marks good and toxic documents; one without a label is
    neither.  See :func:`text_verdicts` for the filters and :func:`audit_orders` for the figures.  A
    document without an id is one with its exact copies that have none either.  Every source has 600 rows,
    zeros included; an empty table gives no rows.
    """
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(text_verdicts(documents).join(labels, "id", "left"), "ABCDE")
