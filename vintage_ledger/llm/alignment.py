"""Which tokens of two tokenizers stand for the same stretch of text, and how common each match is.

Byte offsets where tokens of both end cut a text into groups; within a group every token of one links
to every token of the other.  Corpus-wide, a pair's count is the number of documents that hold it.

The counts are dense vectors indexed by a minimal perfect hash of the pairs that occur, summed in a
tree over tasks.  A second pass aligns the documents again and looks the counts up, comparing the
stored pair each time.  All steps work on buckets of pairs by their first token, so the vocabularies'
sizes bound what a task holds, whatever the size of the corpus.

A token never reaches over a single space between words, so every different piece of text between
such spaces is aligned once in a task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from .perfect_hash import PerfectHash
from .storage import by_batch, durable
from .words import slices

BUCKETS = 64
#: Groups of partial counts that are summed apart before their sums are.
BRANCHES = 32
#: Pairs a task holds before it hands on its counts.
HELD_PAIRS = 4_000_000
#: Different pieces of text a task remembers.
HELD_PIECES = 400_000
#: Pieces that are encoded in one go: no token reaches from one to the next.
JOINED_PIECES = 500
#: Bytes of hashes, pairs and counts that are broadcast at once; more are looked up in further passes.
LOOKUP_BYTES = 256_000_000

#: A space between two characters that are no white space.
_EDGE = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")


#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Vocabularies:
    """Both tokenizers, with the bytes of each of their tokens."""

    pieces: bytes
    a_bytes: list[bytes]
    b_bytes: list[bytes]

    @classmethod
    def of(cls, byte_level: str, pieces: bytes) -> Vocabularies:
        """Read the text of a byte-level vocabulary, whose ids follow the order of its merges, and a piece model."""
        letters, told = _byte_letters(), json.loads(byte_level)
        special = {token["content"] for token in told["added_tokens"]}
        ids = {token: i for token, i in told["model"]["vocab"].items() if token not in special}
        a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            a_bytes[i] = bytes(letters[c] for c in token)
        model = SentencePieceProcessor(model_proto=pieces)
        ids = list(range(model.get_piece_size()))
        b_bytes = [bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode()
                   for piece, byte in zip(model.id_to_piece(ids), model.is_byte(ids))]
        return cls(pieces, a_bytes, b_bytes)


class Encoder:
    """Encodes different pieces of text, each with a space before it, many of them at once."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        self.words = vocabularies
        ranks = {token: i for i, token in enumerate(vocabularies.a_bytes) if token}
        self.a = Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=vocabularies.pieces)

    def encode(self, pieces: list[str]) -> tuple[list[str], list[str], list[int], list[int]]:
        """The pieces that both tokenizers give back byte by byte, the others, and the former's tokens of each kind."""
        plain, odd = [], []
        for piece in pieces:
            edges = piece[0] + piece[-1]
            (odd if edges[0].isspace() or edges[1].isspace() or "\u180e" in edges else plain).append(piece)
        blocks = [plain[k:k + JOINED_PIECES] for k in range(0, len(plain), JOINED_PIECES)] + [[p] for p in odd]
        right, wrong, a, b = [], [], [], []
        while blocks:
            texts, apart = [" ".join(block) for block in blocks], []
            for block, text, x, y in zip(blocks, texts, [self.a.encode_ordinary(f" {t}") for t in texts],
                                         self.b.encode(texts, num_threads=1)):  # which adds that space itself
                if b"".join([self.words.a_bytes[i] for i in x]) == f" {text}".encode() == b"".join(
                        [self.words.b_bytes[i] for i in y]):
                    right += block
                    a += x
                    b += y
                elif len(block) > 1:
                    apart += [[piece] for piece in block]
                else:
                    wrong += block
            blocks = apart
        return right, wrong, a, b


def _different(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, as many as ``counts[i]``, for each i in turn."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Pieces:
    """Alignments of the different pieces of text seen so far, by number.

    ``numbers`` holds tokens of either kind, groups and links of each piece, and two figures of its
    links' counts; ``first`` and ``pairs`` its links as codes ``a * b_size + b``.
    """

    def __init__(self, vocabularies: Vocabularies, counts: PairCounts | None = None) -> None:
        self.encoder, self.counts = Encoder(vocabularies), counts
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x], dtype=np.int64)
                                      for x in (vocabularies.a_bytes, vocabularies.b_bytes))
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.wrong = np.zeros(0, dtype=bool)
        self.numbers = np.zeros((0, 6), dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.pairs = np.zeros(0, dtype=np.int64)

    def add(self, pieces: list[str]) -> None:
        """Align further pieces.  One that a tokenizer doesn't give back byte by byte counts as wrong."""
        right, wrong, a, b = self.encoder.encode(pieces)
        pieces = right + wrong
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.cumsum([len(piece.encode()) + 1 for piece in right] + [0] * len(wrong))
        n_a, n_b = (np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (ends_a, ends_b))
        last_a, last_b = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a, ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_b = np.bincount(group_b)
        linked = size_b[group_a]
        pairs = np.repeat(a, linked) * len(self.b_sizes) + b[_spread((np.cumsum(size_b) - size_b)[group_a], linked)]
        piece_a = np.repeat(np.arange(len(pieces)), n_a)
        n_groups = np.bincount(piece_a[last_a], minlength=len(pieces))
        n_links = np.bincount(piece_a, weights=linked, minlength=len(pieces)).astype(np.int64)
        figures = np.zeros((len(pieces), 2), dtype=np.int64)
        if self.counts is not None:
            self._write(a, b, group_a, group_b, last_a, last_b, n_a + n_b)
            links = np.repeat(np.arange(len(pieces)), n_links)
            for k, values in enumerate(self.counts.look_up(pairs)):
                figures[:, k] = np.bincount(links, weights=values, minlength=len(pieces))
        else:
            self.pairs = np.concatenate([self.pairs, pairs])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(n_links)])
        self.numbers = np.concatenate([self.numbers, np.column_stack([n_a, n_b, n_groups, n_links, figures])])
        self.wrong = np.concatenate([self.wrong, np.arange(len(pieces)) >= len(right)])
        self.index.update(zip(pieces, range(len(self.index), len(self.index) + len(pieces))))

    def _write(self, a, b, group_a, group_b, last_a, last_b, n_tokens) -> None:
        """Groups as text, such as ``1,2|3;4|5``."""
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        ids = np.concatenate([a, b])[order].tolist()
        ends = np.concatenate([last_a * 1, last_b * 2])[order].tolist()
        parts = [f"{i}{',|;'[end]}" for i, end in zip(ids, ends)]
        cuts = np.concatenate([[0], np.cumsum(n_tokens)]).tolist()
        self.groups += ["".join(parts[x:y])[:-1] for x, y in zip(cuts, cuts[1:])]

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all texts, and how many each text has: none if it has no tokens."""
        split = [_EDGE.split(text) if text else [] for text in texts]
        flat = list(chain.from_iterable(split))
        new = list(set(flat).difference(self.index))
        if new:
            if len(self.index) > HELD_PIECES:
                self.clear()
                new = list(set(flat))
            self.add(new)
        found = np.fromiter(map(self.index.__getitem__, flat), np.int64, len(flat))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        if self.wrong.any():
            row = np.repeat(np.arange(len(texts)), sizes)
            lost = np.bincount(row, weights=self.wrong[found], minlength=len(texts)) > 0
            found, sizes = found[~lost[row]], np.where(lost, 0, sizes)
        return found, sizes


class PairCounts:
    """Counts of some pairs, and of which pairs none of their first token has a higher one."""

    def __init__(self, rows: list, b_size: int) -> None:
        self.b_size = b_size
        self.parts = {}
        for row in rows:
            pairs, counts = np.frombuffer(row.pairs, np.int64), np.frombuffer(row.counts, np.int64)
            most = np.zeros(int(pairs.max()) // b_size + 1, dtype=np.int64)
            np.maximum.at(most, pairs // b_size, counts)
            self.parts[row.bucket] = PerfectHash.from_bytes(row.hash), pairs, counts, counts == most[pairs // b_size]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair has its first token's highest count, and the count; 0 for pairs not held here."""
        best, found = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
        bucket = pairs // self.b_size % BUCKETS
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
        for k, (places, known, counts, top) in self.parts.items():
            own = order[cuts[k]:cuts[k + 1]]
            at = places.places(pairs[own])
            held = (at >= 0) & (known[at] == pairs[own])
            best[own[held]], found[own[held]] = top[at[held]], counts[at[held]]
        return best, found


def _count_pairs(vocabularies: Vocabularies):
    """Documents of this task that hold each pair, a row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabularies)
        b_size = len(vocabularies.b_bytes)
        width = b_size * len(vocabularies.a_bytes)
        branch = TaskContext.get().partitionId() % BRANCHES
        codes, counts, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            fresh = np.sort(np.concatenate([codes[:0], *waiting]))
            starts = np.flatnonzero(np.diff(fresh, prepend=fresh[:1] - 1))
            found = _different(np.concatenate([codes, fresh[starts]]))
            sums = np.zeros(len(found), dtype=np.int64)
            sums[np.searchsorted(found, codes)] = counts
            sums[np.searchsorted(found, fresh[starts])] += np.diff(starts, append=len(fresh))
            waiting.clear()
            return found, sums

        def rows() -> Iterator[pa.RecordBatch]:
            bucket = codes // b_size % BUCKETS
            for k in np.unique(bucket):
                own = bucket == k
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(k)], pa.int32()), pa.array([branch], pa.int32()),
                     pa.array([codes[own].tobytes()], pa.binary()), pa.array([counts[own].tobytes()], pa.binary())],
                    ["bucket", "branch", "pairs", "counts"])

        for batch in batches:
            for part in slices(batch):
                found, sizes = pieces.read(part.column("text").to_pylist())
                row = np.repeat(np.arange(len(sizes)), sizes)
                each = _different(row * len(pieces.index) + found)
                row, found = each // len(pieces.index), each % len(pieces.index)
                links = pieces.first[found + 1] - pieces.first[found]
                held = np.repeat(row, links) * width + pieces.pairs[_spread(pieces.first[found], links)]
                waiting.append(_different(held) % width)
                if sum(map(len, waiting)) > HELD_PAIRS:
                    codes, counts = merged()
                    if len(codes) > HELD_PAIRS:
                        yield from rows()
                        codes, counts = codes[:0], counts[:0]
        codes, counts = merged()
        yield from rows()
    return count


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[bool, dict]]:
    """Rows, each with whether its keys differ from those of the row before."""
    before = None
    for batch in batches:
        for row in batch.to_pylist():
            key = [row[k] for k in keys]
            yield key != before, row
            before = key


def _distinct_pairs(last: bool):
    """One row of different pairs for each run of rows; in the last step, with their hash and in its order."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, pairs = None, np.zeros(0, np.int64)

        def result() -> pa.RecordBatch:
            places = PerfectHash.of(pairs) if last else None
            ordered = np.empty_like(pairs)
            ordered[places.places(pairs) if last else np.arange(len(pairs))] = pairs
            return pa.RecordBatch.from_arrays(
                [pa.array([row["bucket"]], pa.int32()), pa.array([places.to_bytes() if last else b""], pa.binary()),
                 pa.array([ordered.tobytes()], pa.binary())], ["bucket", "hash", "pairs"])

        for fresh, after in _runs(batches, ["bucket"] if last else ["bucket", "branch"]):
            if fresh and row:
                yield result()
            pairs = np.union1d(pairs[:0] if fresh else pairs, np.frombuffer(after["pairs"], np.int64))
            row = after
        if row:
            yield result()
    return merge


def _sum_vectors(by_hash: bool):
    """One dense vector of counts for each run of rows: of partial counts by their hash, or of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = places = vector = None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row["bucket"]], pa.int32()), pa.array([vector.tobytes()], pa.binary())], ["bucket", "counts"])

        for fresh, after in _runs(batches, ["bucket", "branch"] if by_hash else ["bucket"]):
            if fresh and row:
                yield result()
            counts = np.frombuffer(after["counts"], np.int64)
            if by_hash:
                if fresh:
                    places = PerfectHash.from_bytes(after["hash"])
                    vector = np.zeros(int(places.bits.sum()), dtype=np.int64)
                vector[places.places(np.frombuffer(after["pairs"], np.int64))] += counts
            else:
                vector = counts.copy() if fresh else vector + counts
            row = after
        if row:
            yield result()
    return add


def _in_runs(frame: DataFrame, *keys: str) -> DataFrame:
    return frame.repartition(*keys).sortWithinPartitions(*keys)


def pair_counts(documents: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Counts of all pairs that occur: ``bucket``, ``hash``, ``pairs`` in the hash's order and their ``counts``."""
    partial = durable(documents.select("text").transform(
        by_batch, _count_pairs(vocabularies), "bucket int, branch int, pairs binary, counts binary"))
    hashes = partial.select("bucket", "branch", "pairs")
    for last in (False, True):
        hashes = _in_runs(hashes, *(["bucket"] if last else ["bucket", "branch"])).transform(
            by_batch, _distinct_pairs(last), "bucket int, hash binary, pairs binary")
    hashes = durable(hashes)
    vectors = partial.join(hashes.select("bucket", "hash"), "bucket")
    for by_hash in (True, False):
        vectors = _in_runs(vectors, *(["bucket", "branch"] if by_hash else ["bucket"])).transform(
            by_batch, _sum_vectors(by_hash), "bucket int, counts binary")
    return durable(hashes.join(vectors, "bucket"))


_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def _describe(vocabularies: Vocabularies, counts, keep_text: bool):
    """Each document's alignment, with what this part of the counts adds to ``n_best`` and ``count_sum``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabularies, PairCounts(counts.value, len(vocabularies.b_bytes)))
        for batch in batches:
            for part in slices(batch):
                found, sizes = pieces.read(part.column("text").to_pylist())
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                sums = np.zeros((len(found) + 1, 6), dtype=np.int64)
                np.cumsum(pieces.numbers[found], axis=0, out=sums[1:])
                numbers = sums[cuts[1:]] - sums[cuts[:-1]]
                for k, name in ((4, "n_best"), (5, "count_sum")):
                    numbers[:, k] += part.column(name).to_numpy(zero_copy_only=False)
                groups = [pieces.groups[k] for k in found.tolist()]
                digests = [hashlib.sha256(";".join(groups[x:y]).encode()).hexdigest() if y > x else ""
                           for x, y in zip(cuts.tolist(), cuts[1:].tolist())]
                columns = [part.column("doc_id"), *[pa.array(numbers[:, k]) for k in range(6)], pa.array(digests, pa.string())]
                names = [x.split()[0] for x in _RESULT.split(", ")]
                yield pa.RecordBatch.from_arrays(columns + [part.column("text")] * keep_text, names + ["text"] * keep_text)
    return describe


def align_tokenizers(documents: DataFrame, folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                     pieces: str = "piece_bpe_32k.model", lookup_bytes: int = LOOKUP_BYTES) -> DataFrame:
    """Align a byte-level tokenizer (A) with a sentence-piece one (B) in every document.

    Both read the text with a space before it.  Returns for each row of ``documents`` (``doc_id`` and
    ``text``; other columns are ignored): ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``
    pairs of tokens that share a group; ``n_best``, the links whose count is their A token's highest;
    ``count_sum`` over the links; and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.
    Texts that are null, empty or not given back byte by byte by both have no tokens: zeros and ''.
    Repeated rows count as so many documents.

    ``folder`` holds the tokenizer files and defaults to the environment variable TOKENIZER_DIR.  Only the
    driver reads them.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        vocabularies = Vocabularies.of(a.read(), b.read())
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = pair_counts(documents, vocabularies)
    sizes = counts.select("bucket", (F.length("hash") + 2 * F.length("pairs")).alias("size")).orderBy("bucket").collect()
    passes, held = [[]], 0
    for bucket, size in sizes:
        if passes[-1] and held + size > lookup_bytes:
            passes.append([])
            held = 0
        passes[-1].append(bucket)
        held += size
    found = documents.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k, buckets in enumerate(passes):
        last = k == len(passes) - 1
        part = documents.sparkSession.sparkContext.broadcast(counts.where(F.col("bucket").isin(buckets)).collect())
        found = found.select("doc_id", "text", "n_best", "count_sum").transform(
            by_batch, _describe(vocabularies, part, not last), _RESULT + ("" if last else ", text string"))
        found = found if last else durable(found)
    return found
