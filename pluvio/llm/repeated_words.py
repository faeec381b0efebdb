"""Removing word passages that occur more than once, with suffix automata of the passages that may repeat."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.repeats import Unit, covered, in_parts, repeated_ranges, unpack, window_rows

GRAM_WORDS = 10


class SuffixAutomaton:
    """All substrings of some sequences, with how often each occurs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.link) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """A copy of ``target`` for the shorter strings that end in ``symbol`` after ``state``."""
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = clone
            state = self.link[state]
        return clone

    def add(self, sequence: list[int], copies: int) -> None:
        """Add a sequence that occurs ``copies`` times."""
        last = 0
        for symbol in sequence:
            known = self.next[last].get(symbol)
            if known is not None:
                last = known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and symbol not in self.next[state]:
                    self.next[state][symbol] = new
                    state = self.link[state]
                if state >= 0:
                    known = self.next[state][symbol]
                    self.link[new] = known if self.length[known] == self.length[state] + 1 else self._split(state, symbol, known)
                last = new
            self.count[last] += copies

    def total_counts(self) -> None:
        """Give each state the occurrences of all longer strings that end in its own."""
        for state in np.argsort(-np.array(self.length), kind="stable").tolist():
            if state:
                self.count[self.link[state]] += self.count[state]

    def repeated(self, sequence: list[int], window: int) -> list[int]:
        """Starts of the windows of a sequence that occur more than once.

        The state after each symbol holds the longest match that ends there;
        it is cut down to the shortest one that still covers a window.
        """
        state, matched, found = 0, 0, []
        for i, symbol in enumerate(sequence):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if matched >= window and self.count[state] > 1:
                found.append(i - window + 1)
        return found


def _resolver(window: int):
    def resolve(table: pa.Table) -> pa.Table:
        """Build the shard's automaton from its pieces, then stream them through it."""
        contents = [np.frombuffer(c.as_buffer(), np.uint64).tolist() for c in table.column("content")]
        copies = table.column("copies").to_pylist()
        automaton = SuffixAutomaton()
        for sequence, n in zip(contents, copies, strict=True):
            automaton.add(sequence, n)
        automaton.total_counts()
        owner, start = [], []
        for i, sequence in enumerate(contents):
            if copies[i] == 1:  # pieces with copies are repeated as a whole already
                found = automaton.repeated(sequence, window)
                owner += [i] * len(found)
                start += found
        return window_rows(table, np.array(owner, int), np.array(start, int))

    return resolve


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        rows = []
        for doc, packed, size, ranges in zip(*batch.columns, strict=True):
            words = unpack(packed, size.as_py()).split()  # bytes split at exactly 0x20 and 0x09 to 0x0D
            n = len(words)
            if ranges.is_valid:
                gone = covered(ranges, n).tolist()
                words = [w for w, g in zip(words, gone, strict=True) if not g]
            kept = b" ".join(words)
            rows.append((doc.as_py(), n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept_text.

    Every word inside a window of ``window`` words that occurs more than once
    in the corpus goes, the first occurrence too. Words are what white space
    (0x20, 0x09 to 0x0D) separates; the kept ones are joined by single spaces.
    A null or empty text, or one shorter than a window, loses nothing.
    """
    found = repeated_ranges(docs, Unit(words=True, window=window, gram=min(GRAM_WORDS, window)), False, _resolver(window))
    return found.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
