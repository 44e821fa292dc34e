"""Vectorised words of Arrow text columns: where they stand and a 64-bit code of each.

Tasks that look at every word of every document (near-duplicate sketches, benchmark and
licence search, toxicity terms) share these helpers.  They work on the UTF-8 bytes of a
whole Arrow column at once, in slices of a few megabytes, so memory does not grow with
the batch.  A-Z count as a-z; every other character stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: Words between white space (space and the control characters tab to carriage return).
SPACED = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
#: Words of ASCII letters and digits and of any character beyond ASCII.
ALPHANUMERIC = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive rows, in order.

    ``code`` holds each word's 64-bit code, ``first`` the index of each row's first word
    with the total at its end, ``begin``/``end`` each word's byte span within ``data``.
    """

    code: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


class WordReader:
    """Cuts text columns into words; keeps the tables of powers between calls."""

    def __init__(self, members: np.ndarray) -> None:
        self.members = members
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def read(self, texts: pa.Array) -> Words:
        """Words of one text column; null and empty texts have none."""
        texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
        n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
        lo, hi = (int(offsets[0]), int(offsets[-1])) if n else (0, 0)
        raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[lo:hi] if hi > lo else np.zeros(0, np.uint8)
        data, offsets = _LOWER[raw], offsets - lo
        # A byte starts a word when it belongs to words and the one before does not, or a row starts.
        inside = self.members[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        if len(self.up) <= len(data):
            size = max(SLICE_BYTES, len(data)) + 1
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        code = mix((sums[end] - sums[begin]) * self.down[begin])
        return Words(code, np.searchsorted(begin, offsets), begin, end, data)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text, or one longer row."""
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def runs(code: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every ``length`` consecutive words within a row, and the row of each.

    A row with some, but fewer than ``length``, words gives one code of its whole sequence.
    """
    counts = np.diff(first)
    n = len(code)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        ahead = np.zeros(n, dtype=np.uint64)
        ahead[:max(0, n - k)] = code[k:]
        out = out * np.uint64(_BASE) + ahead
    out = mix(out)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(n) - first[:-1][row]
    keep = place <= counts[row] - length
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        at = int(first[i])
        whole = np.uint64(counts[i])
        with np.errstate(over="ignore"):
            for c in code[at:first[i + 1]]:
                whole = whole * np.uint64(_BASE) + c
        out[at], keep[at] = mix(np.asarray([whole]))[0], True
    return out[keep], row[keep]
