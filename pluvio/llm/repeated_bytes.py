"""Removing byte passages that occurred earlier, by interval expansion on a Burrows-Wheeler transform."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.repeats import Unit, covered, in_parts, repeated_ranges, unpack, window_rows

GRAM_BYTES = 32


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` or more symbols that start there, by doubling ranks.

    Each round sorts only the positions that are still tied, and these keep to the places they hold.
    """
    n, known = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(known, np.int64)])
    key = np.zeros(n, np.int64)  # seven symbols of up to 257 fit one number
    for i in range(known):
        key = key * 258 + padded[i : i + n]
    order = np.argsort(key)
    rank = np.zeros(n + 1, np.int64)  # the last is that of the end, before all others
    at, place, key = order, np.arange(n), key[order]
    while True:
        fresh = np.ones(len(at) + 1, bool)
        fresh[1:-1] = key[1:] != key[:-1]
        rank[at] = np.maximum.accumulate(np.where(fresh[:-1], place, 0)) + 1
        if known >= depth:
            return order
        tied = ~(fresh[:-1] & fresh[1:])
        at, place = at[tied], place[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + known, n)]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[place] = at
        known *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each place in the order, whether its suffix shares fewer than ``least`` symbols with the one before.

    An interval holds the suffixes that start with some string. Putting a
    symbol in front of that string (a backward step on the transform) gives an
    interval of strings one longer. Breadth first, the lengths increase, and
    the first interval to end at a place gives the length shared there. After
    ``least`` rounds, places that no interval has reached share at least that much.
    The last symbol must be the smallest and stand nowhere else.
    """
    n = len(order)
    before = symbols[order - 1].astype(np.uint16)  # the transform; the text is read as a ring
    step = np.empty(n, np.int64)  # where each place goes when its symbol is put in front
    step[np.argsort(before, kind="stable")] = np.arange(n)
    first, source = symbols[order], np.empty(n, np.int64)
    known = np.zeros(n + 1, bool)
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        target = step[np.arange(len(owner)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)]
        source[target] = owner
        target.sort()  # the places that one interval reaches by one symbol now stand together
        owner, symbol = source[target], first[target]
        edge = np.flatnonzero((owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1]))
        low, high = target[np.append(0, edge + 1)], target[np.append(edge, len(target) - 1)] + 1
        fresh = ~known[high]
        low, high = low[fresh], high[fresh]
        known[high] = True
        if not len(low):
            break
    known[0] = True
    return known[:n]


def _resolver(window: int):
    def resolve(table: pa.Table) -> pa.Table:
        """String the shard's pieces together, and find windows with an earlier equal."""
        contents = [np.frombuffer(c.as_buffer(), np.uint8) for c in table.column("content")]
        sizes = np.array([len(c) for c in contents])
        ends = np.cumsum(sizes + 1) - 1
        piece = np.repeat(np.arange(len(sizes)), sizes + 1)
        symbols = np.ones(len(piece), np.int64)  # 1 ends a piece, 0 the last one; bytes are 2 to 257
        inside = np.ones(len(piece), bool)
        inside[ends] = False
        symbols[inside] = np.concatenate(contents).astype(np.int64) + 2
        symbols[-1] = 0
        order = suffix_order(symbols, window + 1)
        same = np.cumsum(common_prefixes(symbols, order, window))
        whole = ends[piece[order]] - order >= window
        order, same = order[whole], same[whole]
        equal = np.concatenate([[False], same[1:] == same[:-1], [False]])
        order, same = order[equal[:-1] | equal[1:]], same[equal[:-1] | equal[1:]]
        owner = piece[order]
        start = order - (ends - sizes)[owner]
        by = np.lexsort((table.column("start").to_numpy()[owner] + start, table.column("doc_id").to_numpy()[owner], same))
        later = by[1:][same[by[1:]] == same[by[:-1]]]
        return window_rows(table, owner[later], start[later])

    return resolve


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        rows = []
        for doc, packed, size, ranges in zip(*batch.columns, strict=True):
            text, spans, kept = unpack(packed, size.as_py()), 0, None
            if ranges.is_valid:
                gone = covered(ranges, len(text))
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            kept = text if kept is None else kept
            rows.append((doc.as_py(), len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        types = [*[pa.int64()] * 4, pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        )


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Every byte inside a stretch of ``window`` bytes (UTF-8) that also starts
    earlier, in a document with a smaller id or before in the same one, goes;
    the first occurrence stays. ``kept`` are bytes, since a cut may fall inside
    a character. A null or empty text has no bytes.
    """
    found = repeated_ranges(docs, Unit(words=False, window=window, gram=min(GRAM_BYTES, window)), True, _resolver(window))
    return found.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
