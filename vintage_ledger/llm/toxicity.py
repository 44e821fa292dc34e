"""Toxicity scores from a factorization machine over hashed terms.

Each text is the set of its hashed words.  The machine gives every term a weight and a short
vector; two terms that occur together add the product of their vectors to the score, so an
insult beside the mention of a group can count for more, or less, than the two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import by_batch
from .words import ALPHANUMERIC, WordReader, slices

HASH_BITS = 20
TERMS = 4096
#: Least chi-squared of a term against the label: chance alone hardly exceeds it in a million terms.
LEAST_TELLING = 30
FACTORS = 4
#: Highest log-odds of a text where no term tells the labels apart: nothing is then predicted toxic.
UNTAUGHT = -1.0
#: Labelled rows to fit on at most; the model's quality no longer grows beyond.
MOST_ROWS = 20_000


def _term_sets(reader: WordReader, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, with the row of each."""
    words = reader.read(texts)
    keys = (words.rows().astype(np.int64) << HASH_BITS) | (
        words.code >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    keys = np.unique(keys)
    return keys & ((1 << HASH_BITS) - 1), keys >> HASH_BITS


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader(ALPHANUMERIC)
    for batch in batches:
        for part in slices(batch):
            term, row = _term_sets(reader, part.column("text"))
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
            term = term.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(
                    [term[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["label", "terms"])


@dataclass
class FactorizationMachine:
    """Weights of the chosen terms; ``place`` maps a hashed term to its weights, 0 to none."""

    place: np.ndarray
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def score(self, term: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Probability of label 1 for each row of term sets."""
        at = self.place[term]
        row, at = row[at > 0], at[at > 0]
        return _probability(self.bias, self.weight, self.factor, at, row, rows)[0]


def _probability(bias, weight, factor, at, row, rows):
    linear = np.bincount(row, weight[at], rows)
    sums = np.stack([np.bincount(row, f[at], rows) for f in factor])
    squares = np.stack([np.bincount(row, f[at] ** 2, rows) for f in factor])
    z = bias + linear + 0.5 * (sums ** 2 - squares).sum(axis=0)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30))), sums


def fit(term: np.ndarray, row: np.ndarray, label: np.ndarray, steps: int = 150, rate: float = 0.1,
        penalty: float = 2e-4) -> FactorizationMachine:
    """Fit on term sets by full gradient steps, on the terms that tell the labels apart best."""
    rows, positive = len(label), label.sum()
    seen = np.bincount(term, minlength=1 << HASH_BITS)
    with_label = np.bincount(term, label[row], minlength=1 << HASH_BITS)
    rate_all = positive / max(rows, 1)
    telling = (with_label - seen * rate_all) ** 2 / np.maximum(seen * rate_all * (1 - rate_all), 1e-9)
    chosen = np.argsort(-telling, kind="stable")[:TERMS]
    chosen = chosen[telling[chosen] >= LEAST_TELLING]
    place = np.zeros(1 << HASH_BITS, dtype=np.int32)
    place[chosen] = np.arange(1, len(chosen) + 1)
    at = place[term]
    row, at = row[at > 0], at[at > 0]
    bias = float(np.log((positive + 1) / (rows - positive + 1)))
    draw = np.random.default_rng(7)
    values = np.vstack([np.zeros(len(chosen) + 1), draw.normal(0, 0.01, (FACTORS, len(chosen) + 1))])
    values[:, 0] = 0
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if rows else 1):
        p, sums = _probability(bias, values[0], values[1:], at, row, rows)
        error = (p - label) / rows
        slope = np.empty_like(values)
        slope[0] = np.bincount(at, error[row], len(chosen) + 1)
        for k in range(FACTORS):
            own = values[k + 1]
            slope[k + 1] = np.bincount(at, error[row] * sums[k][row], len(chosen) + 1) - own * slope[0]
        slope += penalty / 10 * values
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        values[:, 1:] -= move[:, 1:]
        bias -= rate * float(error.sum())
    if not len(chosen):
        bias = min(bias, UNTAUGHT)
    return FactorizationMachine(place, bias, values[0], values[1:])


def _score(model: FactorizationMachine):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC)
        for batch in batches:
            for part in slices(batch):
                term, row = _term_sets(reader, part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(term, row, part.num_rows))],
                    ["doc_id", "score"])
    return score


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting, to measure the model on it: one in five."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> FactorizationMachine:
    """Fit on the labelled documents that are not held out, at most ``most_rows`` of them.

    Beyond that number, the rows with the smallest hashes of ``doc_id`` are taken.  Null
    labels are left out.  Where no term tells the labels apart, as without any labelled row,
    every score is the same and below 0.5.
    """
    known = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label"))
             .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows))
    rows = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(F.broadcast(known), "doc_id").select("label", "text")
            .transform(by_batch, _terms, "label int, terms binary").toArrow())
    label = np.array(rows["label"].to_pylist(), dtype=np.float64)
    sets = [np.frombuffer(t, dtype=np.int32) for t in rows["terms"].to_pylist()]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets]).astype(np.int64)
    return fit(np.concatenate(sets) if sets else np.zeros(0, np.int32), row, label)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: the higher, the likelier ``labels`` would mark it toxic.

    Returns for each row of ``documents``: ``doc_id``, ``held_out`` (kept from fitting),
    ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).  Only the text's words enter a
    score.  Null and empty texts get the score of a text without any known term.
    """
    scored = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .transform(by_batch, _score(train(documents, labels)), "doc_id long, score double"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
