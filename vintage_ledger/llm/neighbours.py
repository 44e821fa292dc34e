"""Nearest neighbours by cosine through an inverted multi-index.

Each half of a vector is quantised on its own, so a few centroids per half make a fine grid
of cells.  A query visits the cells in order of the summed distance of their two centroids
until they hold enough entries, and these are ranked by their exact cosine.  How many are
enough is measured on the sample that the centroids are fitted on, for the recall asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import by_batch, durable

#: Vectors that the centroids are fitted on, at most.  Every vector is indexed.
SAMPLE_ROWS = 20_000
MOST_CENTROIDS = 256
ENTRIES_PER_CELL = 16
#: Entries to rank for a query, at least.
LEAST_ENTRIES = 1_000
BLOCK = 8_192


def _matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(column).to_pylist()), dtype=np.float32).reshape(
        batch.num_rows, -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids ** 2).sum(1)


def _fit(x: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Centroids of ``x`` by k-means from seeded rows."""
    draw = np.random.default_rng(11)
    centroids = x[draw.permutation(len(x))[:k]].copy()
    for _ in range(passes):
        nearest = _distances(x, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        filled = counts > 0
        centroids[filled] = sums[filled] / counts[filled, None]
    return centroids


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (x.shape[1] + 1) // 2
    return x[:, :middle], x[:, middle:]


def _assign(books: tuple[np.ndarray, np.ndarray]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = (_distances(half, book).argmin(1)
                                 for half, book in zip(_halves(_unit(_matrix(batch))), books))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(first, pa.int64()),
                     pa.array(second, pa.int64())], ["vec_id", "vector", "first", "second"])
    return assign


def cells_by_distance(near: np.ndarray, far: np.ndarray, held: np.ndarray, wanted: int) -> list[int]:
    """Filled cells in order of the summed distance of both halves, until ``wanted`` entries."""
    rows, columns = np.argsort(near, kind="stable"), np.argsort(far, kind="stable")
    heap = [(near[rows[0]] + far[columns[0]], 0, 0)]
    found, entries = [], 0
    while heap and entries < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(far) + int(columns[j])
        if held[cell]:
            found.append(cell)
            entries += int(held[cell])
        # Each pair is reached from one side only, so none enters the heap twice.
        if j + 1 < len(columns):
            heapq.heappush(heap, (near[rows[i]] + far[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (near[rows[i + 1]] + far[columns[0]], i + 1, 0))
    return found


def share_to_visit(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> float:
    """Share of the entries to look through for ``recall`` of the ``k`` nearest, by trial on ``x``."""
    if len(x) <= k + 1:
        return 1.0
    trial = np.random.default_rng(12).permutation(len(x))[:200]
    cosine = x[trial] @ x.T
    cosine[np.arange(len(trial)), trial] = -2
    nearest = np.argpartition(-cosine, k, axis=1)[:, :k]
    first, second = (_distances(half, book).argmin(1) for half, book in zip(_halves(x), books))
    cell = first * len(books[1]) + second
    held = np.bincount(cell, minlength=len(books[0]) * len(books[1]))
    near, far = (_distances(half[trial], book) for half, book in zip(_halves(x), books))
    before = []
    for q in range(len(trial)):
        order = np.argsort((near[q][:, None] + far[q]).ravel(), kind="stable")
        entries = np.zeros(len(held))
        entries[order] = np.cumsum(held[order]) - held[order]
        before.append(entries[cell[nearest[q]]])
    return float(np.quantile(np.concatenate(before), recall)) / len(x) + 0.01


def _visit(books: tuple[np.ndarray, np.ndarray], held: np.ndarray, wanted: int):
    """For each query, the blocks of entries to look through.

    A query is sent once to all entries with the same first centroid, with a flag for each
    second centroid whose cell it visits.
    """
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = len(books[0]), len(books[1])
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                near, far = (_distances(half, book)
                             for half, book in zip(_halves(_unit(_matrix(part))), books))
                row, firsts, blocks, seconds = [], [], [], []
                for r in range(part.num_rows):
                    seen = np.zeros(shape, dtype=bool)
                    seen.ravel()[cells_by_distance(near[r], far[r], held.ravel(), wanted)] = True
                    for first in np.flatnonzero(seen.any(axis=1)):
                        for block in range(-(-int(held[first].sum()) // BLOCK)):
                            row.append(r)
                            firsts.append(first)
                            blocks.append(block)
                            seconds.append(seen[first].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(row, pa.int64())),
                     part.column("vector").take(pa.array(row, pa.int64())),
                     pa.array(firsts, pa.int64()), pa.array(blocks, pa.int64()),
                     pa.array(seconds, pa.binary())],
                    ["vec_id", "vector", "first", "block", "seconds"])
    return visit


def _rank(k: int):
    """Exact cosines within blocks, whose entries come before the queries that visit them."""
    def best(ids, entries, second, asked, queries, visited):
        sizes, query_sizes = (np.sqrt((x * x).sum(1)) for x in (entries, queries))
        about = np.where(visited[:, second], (queries @ entries.T) / sizes / query_sizes[:, None], -2)
        least = -np.partition(-about, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for q in range(len(queries)):
            near = np.flatnonzero(about[q] >= max(least[q], -1.5) - 1e-9)
            score = (entries[near] * queries[q]).sum(1) / (sizes[near] * query_sizes[q])
            order = np.lexsort((ids[near], -score))[:k]
            yield from ((int(asked[q]), int(ids[near[o]]), float(score[o])) for o in order)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            found = []
            keys = np.stack([np.asarray(batch.column(c)) for c in ("first", "block", "is_query")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if b == a:
                    continue
                if place != tuple(keys[a][:2]):
                    place, held = tuple(keys[a][:2]), []
                part = batch.slice(a, b - a)
                if not keys[a][2]:
                    held.append((np.asarray(part.column("vec_id")), _matrix(part).astype(np.float64),
                                 np.asarray(part.column("second"))))
                elif held:
                    held = [tuple(np.concatenate(x) for x in zip(*held))]
                    for at in range(0, b - a, 256):
                        asked = part.slice(at, 256)
                        visited = np.frombuffer(b"".join(asked.column("seconds").to_pylist()), dtype=bool)
                        found += best(*held[0], np.asarray(asked.column("vec_id")),
                                      _matrix(asked).astype(np.float64), visited.reshape(asked.num_rows, -1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.float64())], ["asked", "vec_id", "score"])
    return rank


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, so that equal ones can be grouped."""
    for batch in batches:
        lists = batch.column("embedding")
        values = np.asarray(lists.flatten(), dtype=np.float32) + np.float32(0)  # -0.0 equals 0.0
        rows = values.reshape(batch.num_rows, -1) if batch.num_rows else []
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary())],
            ["vec_id", "vector"])


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5,
                       recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine, of which about ``recall`` are found.

    ``is_query`` picks the queries by ``vec_id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine of the original vectors in double precision; ties go
    to the smaller ``vec_id``.  A query with fewer other vectors gets all of them.

    Rows without ``vec_id``, and vectors that are null, zero, or hold null or non-finite
    components take no part; nor do those of another length than most.  Of many equal
    vectors only the ``k + 1`` smallest ids can be in a result, so no more are searched, and
    equal queries are searched once.
    """
    whole = (F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
             & F.exists("embedding", lambda x: x != 0))
    usable = (embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
              .where(F.col("vec_id").isNotNull() & whole))
    most = (usable.groupBy(F.size("embedding").alias("length")).count()
            .orderBy(F.desc("count"), "length").first())
    length, rows = (most["length"], most["count"]) if most else (1, 0)
    usable = usable.where(F.size("embedding") == length)
    vectors = durable(usable.transform(by_batch, _packed, "vec_id long, vector binary"))
    same = Window.partitionBy("vector").orderBy("vec_id")
    entries = (vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
               .drop("copy"))
    sample = (vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(rows, 1))) < SAMPLE_ROWS)
              .orderBy("vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].to_pylist())
    sample = _unit(np.frombuffer(b"".join(sample), dtype=np.float32).reshape(-1, length)
                   if sample else np.ones((1, length), np.float32))
    centroids = min(MOST_CENTROIDS, max(1, round((rows / ENTRIES_PER_CELL) ** 0.5)))
    books = tuple(_fit(half, centroids) for half in _halves(sample))
    indexed = durable(entries.transform(
        by_batch, _assign(books), "vec_id long, vector binary, first long, second long"))
    held = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    for cell in indexed.groupBy("first", "second").count().collect():
        held[cell["first"], cell["second"]] = cell["count"]
    wanted = max(LEAST_ENTRIES, int(share_to_visit(sample, books, k, recall) * held.sum()))

    asked = vectors.where(is_query)
    once = asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector")
    visits = once.transform(by_batch, _visit(books, held, wanted),
                             "vec_id long, vector binary, first long, block long, seconds binary")
    blocks = F.array(*[F.lit(max(1, -(-int(n) // BLOCK))) for n in held.sum(axis=1)])
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(blocks, F.col("first").cast("int") + 1))
    found = (indexed.select("vec_id", "vector", "first", block.alias("block"), "second",
                            F.lit(None).cast("binary").alias("seconds"), F.lit(0).alias("is_query"))
             .unionByName(visits.select("*", F.lit(None).cast("long").alias("second"),
                                        F.lit(1).alias("is_query")))
             .repartition("first", "block").sortWithinPartitions("first", "block", "is_query")
             .transform(by_batch, _rank(k + 1), "asked long, vec_id long, score double"))
    nearest = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("near", F.row_number().over(nearest)).where(F.col("near") <= k + 1)
    same_query = asked.join(once.withColumnRenamed("vec_id", "asked"), "vector").select(
        F.col("vec_id").alias("query_id"), "asked")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (same_query.join(found, "asked").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
