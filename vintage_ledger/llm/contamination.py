"""Benchmark passages in training documents, found despite edits.

Windows the size of the shortest edited item are compared by an embedding that turns edits into few
differing places.  A random walk reads a window's symbols, which are word pairs; a random bit of the
symbol it stands on decides whether it goes on or reads the same one again.  Walks through an item and
through its edited copy mostly read the same from where both are intact, and may meet again after an edit.
Repeated tables sample one step each of their own walk beside the first, and equal samples are a collision.
A leak has many colliding windows close together; where there are enough, the exact edit distance
between the item and the document's words decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import by_batch, durable
from .words import ALPHANUMERIC, WordReader, mix, slices

#: Words that a signature covers at least: two symbols, which are pairs.  Shorter items are not searched for.
READ_WORDS = 3
#: Items of fewer words say too little to tell an edited one from a common phrase, so they have to stand word for word.
LEAST_EDITED_WORDS = 8
#: Steps of a walk, which stays within seven words.  Each step is sampled in as many tables as any other, or one more.
WALK = 5
#: With twelve tables, three intact words in a row collide in at least one of them in 99.6% of cases.
TABLES = 12
BLOCK_ITEMS = 10_000
#: Collisions looked at together; texts with more are compared with a part of the items at a time.
MOST_COLLISIONS = 2_000_000
_FILTER_BITS = 20


def _pairs(code: np.ndarray) -> np.ndarray:
    """A symbol for each word with the one after it, and as many empty ones at the end as a walk has steps."""
    out = np.zeros(len(code) + WALK, dtype=np.uint64)
    out[:max(len(code) - 1, 0)] = mix(code[:-1] * np.uint64(3) + code[1:])
    return out


def _sampled(symbols: np.ndarray, starts: np.ndarray, table: int) -> np.ndarray:
    """Where each start's walk stands at the step that ``table`` samples.

    The table after the last one is for items that must stand word for word: its walk always goes on.
    """
    if table == TABLES:
        return starts + 1
    at = starts
    for step in range(1 + table % WALK):
        at = at + ((symbols[at] >> np.uint64(table * WALK + step)) & np.uint64(1)).astype(starts.dtype)
    return at


def _signatures(symbols: np.ndarray, starts: np.ndarray, at: np.ndarray, table: int) -> np.ndarray:
    return mix(mix(symbols[starts] + np.uint64(table)) + symbols[at])


@dataclass
class _Index:
    """Signatures of a block of items, in order, with the item and the place in it of each."""

    items: list[tuple[int, np.ndarray]]
    words: list[set[int]]
    sizes: np.ndarray
    first: np.ndarray  # which low bits a walk's first symbol may have
    signatures: np.ndarray
    item: np.ndarray
    offset: np.ndarray


def _index(rows: list) -> _Index:
    words = WordReader(ALPHANUMERIC).read(pa.array([r.text for r in rows], pa.large_string()))
    items = [(r.item_id, words.code[a:b]) for r, a, b in zip(rows, words.first[:-1], words.first[1:])
             if b - a >= READ_WORDS]
    first = np.zeros(1 << _FILTER_BITS, dtype=bool)
    found, item, offset = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for i, (_, code) in enumerate(items):
        symbols, every = _pairs(code), np.arange(len(code) - READ_WORDS + 1)
        first[symbols[every] & np.uint64((1 << _FILTER_BITS) - 1)] = True
        for table in range(TABLES) if len(code) >= LEAST_EDITED_WORDS else [TABLES]:
            at = _sampled(symbols, every, table)
            inside = (at > every) & (at < len(code) - 1)
            found.append(_signatures(symbols, every[inside], at[inside], table))
            item.append(np.full(inside.sum(), i, dtype=np.int32))
            offset.append(every[inside].astype(np.int32))
    signatures = np.concatenate(found)
    order = np.argsort(signatures, kind="stable")
    return _Index(items, [set(code.tolist()) for _, code in items],
                  np.array([len(code) for _, code in items], dtype=np.int64), first, signatures[order],
                  np.concatenate(item)[order], np.concatenate(offset)[order])


def _most_edits(item_words: np.ndarray | int, edit_share: float) -> np.ndarray:
    """Edits that items of so many words may have."""
    return np.where(np.asarray(item_words) < LEAST_EDITED_WORDS, 0, edit_share * np.asarray(item_words)).astype(np.int64)


def _collisions(index: _Index, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words where a window begins that collides with an item's, with the range of its signature in the index."""
    symbols = _pairs(code)
    starts = np.flatnonzero(index.first[symbols[:len(code)] & np.uint64((1 << _FILTER_BITS) - 1)])
    found = []
    for table in range(TABLES + 1):
        at = _sampled(symbols, starts, table)
        moved = starts[at > starts]
        read = _signatures(symbols, moved, at[at > starts], table)
        order = np.argsort(read)  # neighbouring searches then touch the same part of the index
        a = np.searchsorted(index.signatures, read[order], "left")
        b = np.searchsorted(index.signatures, read[order], "right")
        found.append(np.stack([moved[order], a, b])[:, b > a])
    return tuple(np.concatenate(found, axis=1))


def _proposals(index: _Index, code: np.ndarray, first: np.ndarray, edit_share: float) -> list[tuple[int, int, int]]:
    """``(row, item, start)`` where enough colliding windows of an item lie as close as its edits allow."""
    starts, a, b = _collisions(index, code)
    total = np.cumsum(b - a)
    if not len(total):
        return []
    parts = 1 + int(total[-1]) // MOST_COLLISIONS
    cuts = np.searchsorted(total, np.arange(1, parts) * MOST_COLLISIONS)
    proposed: set[tuple[int, int, int]] = set()
    for part in range(parts):
        found = []
        for s, low, high in zip(*(np.split(x, cuts) for x in (starts, a, b))):
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            place = np.repeat(s, count)
            mine = index.item[at] % parts == part
            found.append(np.stack([index.item[at[mine]], place[mine] - index.offset[at[mine]], place[mine]]))
        item, start, place = np.concatenate(found, axis=1)
        row = np.searchsorted(first, place, "right") - 1
        order = np.lexsort((place, start, item, row))
        row, item, start, place = row[order], item[order], start[order], place[order]
        new = np.ones(len(row), dtype=bool)  # a window counts once, in however many tables it collides
        new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(start) != 0) | (np.diff(place) != 0)
        row, item, start = row[new], item[new], start[new]
        size = index.sizes[item]
        most = _most_edits(size, edit_share)
        # An edit spoils three windows at most; a quarter of the intact ones may fail to collide.
        needed = np.maximum((size - READ_WORDS + 1 - READ_WORDS * most) * 3 // 4, 1)
        last = np.arange(len(row)) + needed - 1
        inside = last < len(row)
        last = np.minimum(last, len(row) - 1)
        enough = inside & (row[last] == row) & (item[last] == item) & (start[last] - start <= most)
        proposed.update(zip(row[enough].tolist(), item[enough].tolist(), start[enough].tolist()))
    return sorted(proposed)


def edits_within(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``text``."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for word in item:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(best - places) + places
    return int(row.min())


def _search(index: _Index, edit_share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC)
        for batch in batches:
            for part in slices(batch):
                words = reader.read(part.column("text"))
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for row, i, start in _proposals(index, words.code, words.first, edit_share):
                    if best.get((row, i), (1, 0))[0] == 0:
                        continue
                    code = index.items[i][1]
                    first, last = int(words.first[row]), int(words.first[row + 1])
                    most = int(_most_edits(len(code), edit_share))
                    near = words.code[max(first, start - most):min(last, start + len(code) + most)]
                    if len(index.words[i].difference(near.tolist())) > most:
                        continue  # every word that is missing costs an edit
                    edits = edits_within(code, near)
                    if edits <= most:
                        found = edits, max(start - first, 0)
                        best[row, i] = min(best.get((row, i), found), found)
                if best:
                    rows = pa.array([r for r, _ in best])
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(rows),
                         pa.array([index.items[i][0] for _, i in best], pa.int64()),
                         pa.array([at for _, at in best.values()], pa.int64()),
                         pa.array([edits for edits, _ in best.values()], pa.int32()),
                         pa.array([len(index.items[i][1]) for _, i in best], pa.int32())],
                        ["doc_id", "item_id", "first_word", "edits", "item_words"])
    return search


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.2) -> DataFrame:
    """Documents that hold a benchmark item, whole or with a few words edited.

    Returns one row for each pair of document and item found in it: ``doc_id``,
    ``item_id``, ``first_word`` (where about its best match begins, words from 0),
    ``edits`` (the fewest word insertions, deletions and replacements between the item and
    the document's words there) and ``item_words``.  A match may have up to ``edit_share``
    of the item's words as edits.  Words are ASCII letters and digits, A-Z as a-z, and any
    other characters beyond ASCII.

    Items of fewer than eight words have to stand in a text word for word.  Those of one or two words, and
    null ones, are not searched for; null and
    empty documents hold none.  Equal items are each reported.  The items are indexed in
    blocks of bounded size: each further block is another pass over the documents.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    benchmark = durable(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                        .where("text is not null"))
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    found = None
    for k in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        leaks = documents.transform(
            by_batch, _search(_index(block.collect()), edit_share),
            "doc_id long, item_id long, first_word long, edits int, item_words int")
        found = leaks if found is None else found.union(leaks)
    return found
