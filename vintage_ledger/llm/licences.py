"""Licence notices in documents, by matching statistics against a suffix automaton.

The automaton holds every run of words of every notice.  Reading a document through it
gives, at each word, the longest run of notice words that ends there.  Long runs that
follow each other in a notice are chained into one span, and the share of the notice that
a chain covers tells whether the document carries it, edits and gaps included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .licence_texts import NOTICES, PHRASES
from .storage import by_batch
from .words import ALPHANUMERIC, WordReader, mix, slices

LEAST_RUN = 3
MOST_GAP = 60
LEAST_COVER = 0.7
_FILTER_BITS = 20


@dataclass
class SuffixAutomaton:
    """All runs of words of several texts; ``ends`` lists where each state's runs end."""

    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest run with ``word`` added, cut out if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, number: int, words: list[int]) -> None:
        last = 0
        for place, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new = self._state(self.length[last] + 1, {}, 0)
                state = last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            self.ends[last].add((number, place))

    def spread_ends(self) -> None:
        """Give every state the ends of the longer runs that its own runs are suffixes of."""
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Read one word: the new state and the length of the longest run ending here."""
        while state > 0 and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0


@dataclass
class _Notices:
    automaton: SuffixAutomaton
    labels: list[str]
    sizes: list[int]
    phrases: list[tuple[tuple[int, int], ...]]  # by state: phrases that end its runs, as (number, words)
    notices: set[int]
    pairs: np.ndarray  # which low bits a pair of neighbouring notice words may have


def _pair_bits(code: np.ndarray) -> np.ndarray:
    return (mix(code[:-1] * np.uint64(3) + code[1:]) & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)


def _build(notices: dict[str, tuple[str, ...]], phrases: dict[str, str]) -> _Notices:
    texts = [(label, text, False) for label, all_texts in notices.items() for text in all_texts]
    texts += [(label, text, True) for text, label in phrases.items()]
    words = WordReader(ALPHANUMERIC).read(pa.array([t for _, t, _ in texts], pa.large_string()))
    out = _Notices(SuffixAutomaton(), [label for label, _, _ in texts], np.diff(words.first).tolist(),
                   [], set(), np.zeros(1 << _FILTER_BITS, dtype=bool))
    for number, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        out.automaton.add(number, words.code[a:b].tolist())
        out.pairs[_pair_bits(words.code[a:b])] = True
    automaton = out.automaton
    out.phrases = [()] * len(automaton.next)
    for state in sorted(range(1, len(automaton.next)), key=automaton.length.__getitem__):
        own = tuple((n, place + 1) for n, place in automaton.ends[state]
                    if texts[n][2] and place + 1 == out.sizes[n])
        out.phrases[state] = own + out.phrases[automaton.link[state]]
    automaton.spread_ends()
    out.notices = {n for n, (_, _, is_phrase) in enumerate(texts) if not is_phrase}
    return out


def _covered(runs: list[tuple[int, int, int]]) -> int:
    """Most notice words that runs ``(start, notice start, words)`` cover in one chain."""
    open_chains: list[tuple[int, int, int]] = []  # words covered, end in the document, end in the notice
    most = 0
    for start, place, words in runs:
        # Runs come in the document's order: a chain that ended too far back stays behind.
        open_chains = [chain for chain in open_chains if start <= chain[1] + MOST_GAP]
        covered = words + max((covered for covered, end, notice_end in open_chains
                               if end <= start and notice_end <= place), default=0)
        open_chains.append((covered, start + words, place + words))
        most = max(most, covered)
    return most


def _read_row(code: list[int], stretches: list[tuple[int, int]], notices: _Notices) -> tuple:
    """Phrase places, labels and the best covered share of one document."""
    automaton = notices.automaton
    starts: list[int] = []
    labels: set[str] = set()
    runs: dict[int, set[tuple[int, int, int]]] = {}
    for a, b in stretches:
        state, length = 0, 0
        for at in range(a, b + 1):
            before = state, length
            state, length = automaton.step(state, length, code[at]) if at < b else (0, 0)
            if length <= before[1] and before[1] >= LEAST_RUN:  # the run before could not go on
                for number, place in automaton.ends[before[0]]:
                    if number in notices.notices:
                        runs.setdefault(number, set()).add(
                            (at - before[1], place - before[1] + 1, before[1]))
            for number, words in notices.phrases[state]:
                if length >= words:
                    starts.append(at - words + 1)
                    labels.add(notices.labels[number])
    base = sorted(labels)
    score = 1.0 if starts else 0.0
    for number, found in runs.items():
        share = min(1.0, _covered(sorted(found)) / notices.sizes[number])
        score = max(score, share)
        if share >= LEAST_COVER:
            labels.add(notices.labels[number])
    return len(starts), min(starts, default=None), max(starts, default=None), \
        ",".join(base), ",".join(sorted(labels)), score


def _scan(notices: _Notices):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC)
        for batch in batches:
            for part in slices(batch):
                words = reader.read(part.column("text"))
                found = [(0, None, None, "", "", 0.0)] * part.num_rows
                # Only where a pair of neighbouring words stands in a notice can a run begin.
                hits = np.flatnonzero(notices.pairs[_pair_bits(words.code)]) if len(words.code) > 1 \
                    else np.zeros(0, np.int64)
                row = np.searchsorted(words.first, hits, "right") - 1
                inside = hits + 1 < words.first[row + 1]
                hits, row = hits[inside], row[inside]
                cuts = np.flatnonzero((np.diff(hits) > 1) | (np.diff(row) > 0)) + 1
                stretches: dict[int, list[tuple[int, int]]] = {}
                for a, b in zip([0, *cuts], [*cuts, len(hits)]):
                    if b > a:
                        first = int(words.first[row[a]])
                        stretches.setdefault(int(row[a]), []).append(
                            (int(hits[a]) - first, int(hits[b - 1]) + 2 - first))
                for r, places in stretches.items():
                    code = words.code[words.first[r]:words.first[r + 1]].tolist()
                    found[r] = _read_row(code, places, notices)
                columns = list(zip(*found))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts, pa.int64()),
                     *(pa.array(c, t) for c, t in zip(columns, types))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                     "labels", "score"])
    return scan


def scan_licences(documents: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Label every document with the licences whose notices or short names it carries.

    Returns for each row ``doc_id``; ``n_words``; ``n_base``, the number of places where a
    phrase's words stand one after the other, ``first_word`` and ``last_word``, the smallest
    and largest start of those places (words from 0, null without any), and ``base_labels``,
    the phrases' labels; ``labels``, those with the labels of all notices of which the
    document covers at least 70%; and ``score``, the largest covered share of a notice or
    phrase.  Labels are distinct, sorted and joined by commas.

    Words are ASCII letters and digits, A-Z as a-z, and any characters beyond ASCII; null and
    empty texts have none, no labels and a score of 0.
    """
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .transform(by_batch, _scan(_build(notices, phrases)),
                        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                        "base_labels string, labels string, score double"))
