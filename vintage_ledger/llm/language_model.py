"""How likely each text is under a language model of the other texts.

The model counts words exactly, and longer runs of tokens in a log-frequency Bloom filter: a run seen
``c`` times is entered once for each level up to ``1 + log2(c)``, and its count is read back by probing
level after level until one is missing.  Probabilities are smoothed towards those of shorter runs, down
to single words, which are smoothed by adding one.

Runs and words are dealt into segments by their hash, as many as the corpus needs, so that one task
builds a segment from a bounded share of the corpus.  A model of up to ``MODEL_BYTES`` is broadcast; a
larger one stays in its segments, which answer each block of texts for its different words and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import by_batch, durable
from .words import SPACED, WordReader, mix, slices

#: Longest run of tokens that the model counts.
ORDER = 2
#: Weight of the shorter run's probability, in occurrences.
PRIOR = 100.0
HASHES, BITS_PER_ENTRY = 5, 8
#: Bytes of text behind one segment, tokens a task holds before it hands on their counts.
SEGMENT_TEXT, HELD_TOKENS = 16_000_000, 4_000_000
MODEL_BYTES = 256_000_000
#: Bytes of text for each byte of their model, as usual, and segments' worth of text in one block.
TEXT_PER_MODEL, BLOCK_SEGMENTS = 14, 2

#: The token that ends each text, and stands before it.
END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _runs_of(codes: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """Codes of the runs of one, two, ... tokens that end at each token, within its text."""
    planes = [codes]
    for n in range(2, order + 1):
        before = np.roll(planes[-1], 1)
        before[starts] = END
        planes.append(mix(before * _STEP + codes + np.uint64(n)))
    return planes


def _tokens(reader: WordReader, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's words and its end, and where each text starts, with the total at the end."""
    words = reader.read(texts)
    starts = words.first + np.arange(len(words.first))
    codes = np.full(starts[-1], END)
    codes[np.arange(len(words.code)) + words.rows()] = words.code
    return codes, starts


def _segment(codes: np.ndarray, segments: int) -> np.ndarray:
    """Segments follow the codes' order, so sorted codes of one stand together."""
    return ((codes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _counted(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    starts = np.flatnonzero(np.concatenate([codes[:1] == codes[:1], codes[1:] != codes[:-1]]))
    return codes[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _count(segments: int, order: int):
    """Counts of words and of longer runs in this task's texts, a row for each segment."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held = WordReader(SPACED), ([], [])

        def rows() -> Iterator[pa.RecordBatch]:
            parts = []
            for codes in held:
                codes, counts = _counted(*(lambda c: (c, np.ones(len(c), np.int64)))(np.concatenate(codes)))
                parts.append((codes, counts, np.searchsorted(_segment(codes, segments), np.arange(segments + 1))))
            for k in range(segments):
                if any(cuts[k] < cuts[k + 1] for *_, cuts in parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k]), *[pa.array([x[cuts[k]:cuts[k + 1]].tobytes()], pa.binary())
                                          for codes, counts, cuts in parts for x in (codes, counts.astype(np.int32))]],
                        ["segment", "words", "word_counts", "runs", "run_counts"])
            for codes in held:
                codes.clear()

        for batch in batches:
            for part in slices(batch):
                codes, starts = _tokens(reader, part.column("text"))
                planes = _runs_of(codes, starts[:-1], order)
                held[0].append(codes)
                held[1].append(np.concatenate([codes[:0], *planes[1:]]))
                if sum(map(len, held[0])) > HELD_TOKENS:
                    yield from rows()
        if held[0]:
            yield from rows()
    return count


def _bit(codes: np.ndarray, level: int, k: int, size: np.ndarray) -> np.ndarray:
    """The bit that the filter's hash ``k`` gives the codes at a level."""
    seed = np.array([level * HASHES + k + 1], dtype=np.uint64) * _STEP
    return (mix(codes + seed) % size.astype(np.uint64)).astype(np.int64)


_SEGMENT = pa.schema([("segment", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()), ("bits", pa.binary()),
                      ("size", pa.int64()), ("tokens", pa.int64()), ("distinct", pa.int64())])


def _built(segment: int, words: np.ndarray, counts: np.ndarray, runs: np.ndarray, seen: np.ndarray) -> dict:
    """A segment: its words' exact counts, and the filter that holds its longer runs."""
    levels = np.frexp(seen.astype(np.float64))[1]
    size = int(levels.sum()) * BITS_PER_ENTRY + 64
    bits = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for k in range(HASHES):
            bits[_bit(runs[levels >= level], level, k, np.array(size))] = True
    return {"segment": segment, "words": words.tobytes(), "counts": counts.tobytes(), "bits": np.packbits(bits).tobytes(),
            "size": size, "tokens": int(counts.sum()), "distinct": len(words)}


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments from their counts, which lie next to each other."""
    segment, sums, waiting = None, None, []

    def merge() -> None:
        nonlocal sums
        sums = [_counted(*(np.concatenate(x) for x in zip(*([sums[k]] if sums else []), *[w[k] for w in waiting])))
                for k in (0, 1)]
        waiting.clear()

    def result() -> pa.RecordBatch:
        merge()
        return pa.RecordBatch.from_pylist([_built(segment, *sums[0], *sums[1])], schema=_SEGMENT)

    for batch in batches:
        for row in batch.to_pylist():
            if row["segment"] != segment:
                if segment is not None:
                    yield result()
                segment, sums = row["segment"], None
            waiting.append([(np.frombuffer(row[c], np.uint64), np.frombuffer(row[n], np.int32).astype(np.int64))
                            for c, n in (("words", "word_counts"), ("runs", "run_counts"))])
            if sum(len(w[1][0]) for w in waiting) > HELD_TOKENS:
                merge()
    if segment is not None:
        yield result()


class Segments:
    """Some of a model's segments, in order."""

    def __init__(self, rows: list, segments: int) -> None:
        self.segments, self.held = segments, np.array([r["segment"] for r in rows], dtype=np.int64)
        self.words = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(r["words"], np.uint64) for r in rows]])
        self.counts = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(r["counts"], np.int64) for r in rows]])
        self.bits = np.concatenate([np.zeros(1, np.uint8), *[np.frombuffer(r["bits"], np.uint8) for r in rows]])
        self.size = np.array([r["size"] for r in rows] + [1], dtype=np.int64)
        self.start = 8 + np.cumsum([0] + [8 * len(r["bits"]) for r in rows])

    def word_counts(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, codes), max(0, len(self.words) - 1))
        return np.where(self.words[at] == codes, self.counts[at], 0) if len(self.words) else np.zeros(len(codes), np.int64)

    def run_levels(self, codes: np.ndarray) -> np.ndarray:
        """How many levels of the filter hold each run."""
        at = np.searchsorted(self.held, _segment(codes, self.segments))
        known = np.flatnonzero(np.append(self.held, -1)[at] == _segment(codes, self.segments))
        level = np.zeros(len(codes), dtype=np.int64)
        while len(known):
            step = int(level[known[0]]) + 1
            for k in range(HASHES):
                own = at[known]
                bit = self.start[own] + _bit(codes[known], step, k, self.size[own])
                known = known[self.bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0]
            level[known] = step
        return level


def _middle(level: np.ndarray) -> np.ndarray:
    """Counts as the filter tells them: the middle of the range that the level stands for."""
    return np.where(level > 0, (3 * 2.0 ** (level - 1) - 1) / 2, 0)


def _figures(planes: list[np.ndarray], starts: np.ndarray, tokens: int, distinct: int, texts: int) -> list[pa.Array]:
    """Tokens, known tokens, base score and score of each text from the counts of its runs."""
    words = planes[0]
    chance = (words + 1) / (tokens + distinct + 1)
    base = np.log10(chance)
    for k, seen in enumerate(planes[1:]):
        before = np.roll(planes[k], 1).astype(np.float64)
        before[starts[:-1]] = texts
        # A run is at most as common as what it consists of, which takes back most wrong hits of the filter.
        seen = np.minimum(np.minimum(seen, before), words)
        planes[k + 1] = seen
        chance = (seen + PRIOR * chance) / (before + PRIOR)
    sums = [np.add.reduceat(x, starts[:-1]) for x in ((words > 0).astype(np.int64), base, np.log10(chance))]
    return [pa.array(np.diff(starts)), *map(pa.array, sums)]


_FIGURES = "n_tokens long, n_known long, base_score double, score double"
_NAMES = [x.split()[0] for x in _FIGURES.split(", ")]


def _score(model, segments: int, order: int, totals: tuple[int, int, int]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, known = WordReader(SPACED), Segments(model.value, segments)
        for batch in batches:
            for part in slices(batch):
                codes, starts = _tokens(reader, part.column("text"))
                planes = _runs_of(codes, starts[:-1], order)
                counts = [known.word_counts(codes), *(_middle(known.run_levels(x)) for x in planes[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"),
                                                  *_figures(counts, starts, *totals)], ["doc_id", "held_out", *_NAMES])
    return score


def _packed(x: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones: what is alike then compresses well."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T).tobytes()


def _unpacked(x: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _planes_of(texts: pa.Table, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Codes of the runs of one, two, ... tokens of a block's texts, and where each text starts."""
    reader, read = WordReader(SPACED), []
    for batch in texts.to_batches():
        for part in slices(batch):
            codes, starts = _tokens(reader, part.column("text"))
            read.append((_runs_of(codes, starts[:-1], order), np.diff(starts)))
    sizes = np.concatenate([n for _, n in read])
    return [np.concatenate(x) for x in zip(*(planes for planes, _ in read))], np.concatenate([[0], np.cumsum(sizes)])


def _ask(segments: int, order: int):
    """A block's different words and runs, dealt to the segments, with how often its training texts hold them."""
    def ask(texts: pa.Table) -> pa.Table:
        planes, starts = _planes_of(texts, order)
        learned = np.repeat(~texts.column("held_out").to_numpy(), np.diff(starts)).astype(np.int64)
        parts = []
        for codes, counts in ((planes[0], learned), (np.concatenate([planes[0][:0], *planes[1:]]),
                                                     np.tile(learned, order - 1))):
            codes, counts = _counted(codes, counts)
            parts.append((codes, counts.astype(np.int32), np.searchsorted(_segment(codes, segments), np.arange(segments + 1))))
        asked = [k for k in range(segments) if any(cuts[k] < cuts[k + 1] for *_, cuts in parts)]
        return pa.table([pa.array(asked, pa.int64()), pa.array([texts.column("block")[0].as_py()] * len(asked), pa.int64()),
                         *[pa.array([_packed(x[cuts[k]:cuts[k + 1]]) for k in asked], pa.binary())
                           for codes, counts, cuts in parts for x in (codes, counts)]],
                        ["segment", "block", "words", "word_counts", "runs", "run_counts"])
    return ask


def _answer(segments: int):
    """Builds a segment from all blocks' counts and looks up in it what each block has asked for."""
    def answer(asked: pa.Table) -> pa.Table:
        words, counts, runs, seen = ([_unpacked(x.as_py(), kind) for x in asked.column(name)] for name, kind in (
            ("words", np.uint64), ("word_counts", np.int32), ("runs", np.uint64), ("run_counts", np.int32)))
        sums = [_counted(np.concatenate(x), np.concatenate(n).astype(np.int64)) for x, n in ((words, counts), (runs, seen))]
        row = _built(asked.column("segment")[0].as_py(), *(x[n > 0] for x, n in sums for x in (x, n)))
        known, first = Segments([row], segments), np.arange(len(words)) == 0
        return pa.table([asked.column("block"), asked.column("segment"),
                         pa.array([_packed(known.word_counts(x)) for x in words], pa.binary()),
                         pa.array([known.run_levels(x).astype(np.uint8).tobytes() for x in runs], pa.binary()),
                         pa.array(first * row["tokens"]), pa.array(first * row["distinct"])],
                        ["block", "segment", "word_counts", "run_levels", "tokens", "distinct"])
    return answer


def _score_block(order: int, learned: int):
    """Figures of a block's texts; the segments' answers follow the order of its different codes."""
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("segment")
        planes, starts = _planes_of(texts, order)
        words = np.concatenate([_unpacked(x.as_py(), np.int64) for x in answers.column("word_counts")])
        levels = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in answers.column("run_levels")])
        counts = [words[np.unique(planes[0], return_inverse=True)[1]]]
        if order > 1:
            place = np.unique(np.concatenate(planes[1:]), return_inverse=True)[1]
            counts += np.split(_middle(levels.astype(np.int64))[place], order - 1)
        tokens, distinct = (answers.column(c)[0].as_py() for c in ("all_tokens", "all_distinct"))
        return pa.table([texts.column("doc_id"), texts.column("held_out"), *_figures(counts, starts, tokens, distinct, learned),
                         pa.array([tokens] * len(texts), pa.int64())], ["doc_id", "held_out", *_NAMES, "train_tokens"])
    return score


def _score_in_blocks(rows: DataFrame, segments: int, order: int, learned: int) -> DataFrame:
    """Score blocks of texts by a model that never leaves its segments.

    Each block sends its different words and runs to the segments once: the segments learn from them and
    answer them.  Texts, questions and answers cross the network once each.
    """
    # Both uses of the texts name the same columns, so that Spark deals them out once.
    texts = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-segments // BLOCK_SEGMENTS))))
    answers = (texts.groupBy("block").applyInArrow(_ask(segments, order), "segment long, block long, words binary, "
                                                   "word_counts binary, runs binary, run_counts binary")
               .groupBy("segment").applyInArrow(_answer(segments), "block long, segment long, word_counts binary, "
                                                "run_levels binary, tokens long, distinct long"))
    totals = answers.agg(F.sum("tokens").alias("all_tokens"), F.sum("distinct").alias("all_distinct"))
    answers = answers.drop("tokens", "distinct").crossJoin(F.broadcast(totals))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score_block(order, learned), f"doc_id long, held_out boolean, {_FIGURES}, train_tokens long")


def score_texts(documents: DataFrame, held_out: Column, order: int = ORDER, model_bytes: int = MODEL_BYTES) -> DataFrame:
    """Score every text by a language model learned from the rows where ``held_out`` is not true.

    Tokens are the words between white space, A-Z as a-z, and one end for each text; null texts count as
    empty and have only that end.  Returns for each row of ``documents`` (``doc_id`` and ``text``): ``doc_id``;
    ``held_out``; ``n_tokens``; ``n_known``, the tokens that occur in the training texts; ``train_tokens``;
    ``base_score``, the log10 probability under single words smoothed by adding one; and ``score``, that under
    runs of up to ``order`` tokens.  Without training texts every token has probability 1 and scores are 0.
    Repeated rows count as so many texts.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text_bytes, learned = rows.agg(F.sum(F.octet_length("text").cast("long") + 1), F.count_if(~F.col("held_out"))).first()
    segments = -(-(text_bytes or 0) // SEGMENT_TEXT) or 1
    names = "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    if (text_bytes or 0) > TEXT_PER_MODEL * model_bytes:
        return _score_in_blocks(rows, segments, order, learned).select(*names)
    model = durable(rows.where("not held_out").select("text").transform(
        by_batch, _count(segments, order), "segment long, words binary, word_counts binary, runs binary, run_counts binary")
        .repartition("segment").sortWithinPartitions("segment")
        .transform(by_batch, _build, "segment long, words binary, counts binary, bits binary, size long, tokens long, "
                                     "distinct long"))
    size, tokens, distinct = model.agg(F.sum(F.length("words") + F.length("counts") + F.length("bits")), F.sum("tokens"),
                                       F.sum("distinct")).first()
    if (size or 0) > model_bytes:  # texts of unusually many different words
        return _score_in_blocks(rows, segments, order, learned).select(*names)
    held = rows.sparkSession.sparkContext.broadcast([r.asDict() for r in model.orderBy("segment").collect()])
    scored = rows.transform(by_batch, _score(held, segments, order, (tokens or 0, distinct or 0, learned)),
                            f"doc_id long, held_out boolean, {_FIGURES}")
    return scored.withColumn("train_tokens", F.lit(tokens or 0).cast("long")).select(*names)
