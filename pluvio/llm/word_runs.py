"""Periodic runs of words: stretches that repeat one phrase at least three times over, found on a grammar of the text.

Re-Pair replaces word pairs that recur in a document by new symbols, again and
again, so repetitive text shrinks to few rules. Every run either crosses the
boundary between the two halves of some rule, or one between the symbols that
are left at the end. Runs at a rule's boundary are computed once, on one
occurrence, and translated to all places where the rule was applied. Pieces of
longer runs go when intervals are merged.

All documents of a slice are worked on together, as arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.text_arrays import Rolling, Words, mix, text_slices

REPEATS = 3  # a run holds its phrase at least this many times
ANCHOR = 8  # words at a boundary that show which periods are possible
PERIODS_AT_ONCE = 1 << 22
_RUN = ("start", "length", "period")
_ROW = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string, runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def _chosen(key: np.ndarray, count: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which pairs to replace in one round, given those that recur, in order of their place ``at``.

    Pairs that overlap can't both go: the more frequent one does, and of a
    stretch of one pair (a word said many times) every second.
    """
    joined = at[1:] == at[:-1] + 1
    same = joined & (key[1:] == key[:-1])
    stretch = np.concatenate([[0], np.cumsum(~same)])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    last = np.append(first[1:], len(at)) - 1
    rank, name = count[first], key[first]
    more = (rank[1:] > rank[:-1]) | ((rank[1:] == rank[:-1]) & (name[1:] > name[:-1]))
    touching = joined[last[:-1]]
    best = np.ones(len(first), bool)
    best[:-1] &= ~(touching & more)
    best[1:] &= ~(touching & ~more)
    return best[stretch] & ((np.arange(len(at)) - first[stretch]) % 2 == 0)


def grammar(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair the words of each text: (rule, start, middle, end) of every application, and the starts of the symbols left.

    ``codes`` are the words and ``text`` tells which text each belongs to. A
    rule is named by a hash of its halves and its text. Each round replaces all
    pairs that are the most frequent ones where they stand, until none recurs.
    A pair that occurs once is not looked at again unless one half changes.
    """
    symbol, start = codes.copy(), np.arange(len(codes))
    end, owner = start + 1, text
    fresh = np.ones(len(codes), bool)  # pairs to count in the next round
    applied = []
    while True:
        at = np.flatnonzero(fresh[:-1] & (owner[1:] == owner[:-1]))
        pair = mix(symbol[at] * np.uint64(3) + mix(symbol[at + 1] ^ mix(owner[at].astype(np.uint64) + np.uint64(1))))
        _, inverse, counts = np.unique(pair, return_inverse=True, return_counts=True)
        count = counts[inverse]
        again = count > 1
        at, pair, count = at[again], pair[again], count[again]
        if not len(at):
            break
        taken = _chosen(pair, count, at)
        left = at[taken]
        applied.append((pair[taken], start[left], start[left + 1], end[left + 1]))
        fresh[:] = False
        fresh[at] = True
        symbol[left], end[left] = pair[taken], end[left + 1]
        fresh[left] = True
        fresh[left[left > 0] - 1] = True
        stays = np.ones(len(symbol), bool)
        stays[left + 1] = False
        symbol, start, end, owner, fresh = symbol[stays], start[stays], end[stays], owner[stays], fresh[stays]
    columns = zip(*applied, strict=True) if applied else [[np.zeros(0, np.uint64)]] + [[np.zeros(0, np.int64)]] * 3
    return (*[np.concatenate(list(c)) for c in columns], start)


def _halves(start: np.ndarray, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(low, middle, high): the boundaries between the symbols left in each text, as a balanced tree over them."""
    first = np.searchsorted(start, offsets)
    owner = text[start]
    place = np.arange(len(start)) - first[owner]
    inner = np.flatnonzero(place > 0)
    reach = place[inner] & -place[inner]  # how many symbols lie on each side
    stop = np.minimum(inner + reach, first[owner[inner] + 1])
    return start[inner - reach], start[inner], np.append(start, offsets[-1])[stop]


def _shared(rolling: Rolling, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from a and b onwards (``step`` 1) or before them (-1) are equal, at most ``most``."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        if step > 0:
            equal = rolling.stretch(a, a + half) == rolling.stretch(b, b + half)
        else:
            equal = rolling.stretch(a - half, a) == rolling.stretch(b - half, b)
        low, high = np.where(equal, half, low), np.where(equal, high, half - 1)
    return low


def _crossing(rolling: Rolling, gram: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """(node, start, end, period) of the runs within low..high that cross the middle.

    A run is long enough to hold the ANCHOR words before or after the middle,
    and to repeat them one period further left or right. Only periods for which
    they do repeat are measured.
    """
    found = []
    most = np.where(high - low >= shortest, (high - low) // REPEATS, 0)
    node = 0
    total = np.concatenate([[0], np.cumsum(most)])
    while node < len(low):
        stop = max(node + 1, int(np.searchsorted(total, total[node] + PERIODS_AT_ONCE, "right")) - 1)
        owner = np.repeat(np.arange(node, stop), most[node:stop])
        period = np.arange(total[node], total[stop]) - total[owner] + 1
        possible = np.zeros(len(owner), bool)
        for anchor in (middle[owner], middle[owner] - ANCHOR):
            inside = (anchor >= low[owner]) & (anchor + ANCHOR <= high[owner])
            for other in (anchor + period, anchor - period):
                fits = inside & (other >= low[owner]) & (other + ANCHOR <= high[owner])
                possible[fits] |= gram[anchor[fits]] == gram[other[fits]]
        owner, period = owner[possible], period[possible]
        # The words that equal the one a period later, around the middle (or a period before it, if the run ends soon).
        for back in (0, 1):
            at = middle[owner] - back * period
            fits = (at >= low[owner]) & (at + period <= high[owner])
            o, p, at = owner[fits], period[fits], at[fits]
            after = _shared(rolling, at, at + p, high[o] - at - p, 1)
            before = _shared(rolling, at, at + p, at - low[o], -1)
            start, end = at - before, at + after + p
            run = (end - start >= np.maximum(shortest, REPEATS * p)) & (start < middle[o]) & (end > middle[o])
            found.append((o[run], start[run], end[run], p[run]))
        node = stop
    node, start, end, period = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
    order = np.lexsort((period, end, start, node))
    node, start, end, period = node[order], start[order], end[order], period[order]
    least = np.ones(len(node), bool)  # the same stretch also has the multiples of its period
    least[1:] = (node[1:] != node[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return node[least], start[least], end[least], period[least]


def find_runs(codes: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all maximal runs of the texts, by start, then period; places count from the first text."""
    if not len(codes):
        return (np.zeros(0, np.int64),) * 3
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    rolling = Rolling(codes)
    gram = rolling.grams(ANCHOR)
    rule, low, middle, high, left = grammar(codes, text)

    order = np.argsort(rule, kind="stable")
    rule, low, middle, high = rule[order], low[order], middle[order], high[order]
    once = np.flatnonzero(np.append(True, rule[1:] != rule[:-1])[: len(rule)])
    uses = np.diff(np.append(once, len(rule)))
    node, start, end, period = _crossing(rolling, gram, low[once], middle[once], high[once], shortest)
    times = uses[node]
    use = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(once[node], times)
    shift = low[use] - np.repeat(low[once[node]], times)
    inner = [np.repeat(start, times) + shift, np.repeat(end, times) + shift, np.repeat(period, times)]

    outer = _crossing(rolling, gram, *_halves(left, text, offsets), shortest)[1:]
    start, end, period = [np.concatenate(c) for c in zip(inner, outer, strict=True)]
    order = np.lexsort((-end, start, period))  # pieces of a longer run come after it
    start, end, period = start[order], end[order], period[order]
    span = np.int64(len(codes) + 1)
    reached = np.maximum.accumulate(end + period * span) - period * span
    whole = np.ones(len(start), bool)
    whole[1:] = (period[1:] != period[:-1]) | (end[1:] > reached[:-1])
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _describe(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                start, end, period = find_runs(words.codes, words.offsets, shortest)
                drops = np.zeros(len(words.codes) + 1, np.int64)
                np.add.at(drops, start + period, 1)
                np.add.at(drops, end, -1)
                gone = np.cumsum(drops[:-1]) > 0
                bounds, rows = np.searchsorted(start, words.offsets), []
                for i in range(len(offsets) - 1):
                    first, stop = words.offsets[i : i + 2]
                    kept = data[offsets[i] : offsets[i + 1]].tobytes().split()  # bytes split at exactly 0x20 and 0x09 to 0x0D
                    here = slice(*bounds[i : i + 2])
                    runs = [(int(s - first), int(e - s), int(p)) for s, e, p in zip(start[here], end[here], period[here], strict=True)]
                    best = (None,) * 4
                    if runs:
                        kept = [w for w, g in zip(kept, gone[first:stop].tolist(), strict=True) if not g]
                        s, n, p = max(runs, key=lambda r: Fraction(r[1], r[2]))  # the first of equal ones
                        best = (s, n, p, 1000 * n // p)
                    collapsed = b" ".join(kept)
                    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
                    digests = [hashlib.sha256(x).hexdigest() for x in (listed.encode(), collapsed)]
                    rows.append((len(runs), *best, *digests, [dict(zip(_RUN, r, strict=True)) for r in runs], collapsed.decode()))
                types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.list_(pa.struct([(n, pa.int64()) for n in _RUN])), pa.string()]
                names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256", "runs", "collapsed"]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(rows)).cast(pa.int64()), *columns], names=names)

    return run


def word_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """One row per document: its periodic runs, and its text with each run cut down to its phrase.

    A run is a maximal stretch of consecutive words that repeats its first
    ``period`` words (the smallest such number) at least three times, and has
    at least ``shortest`` words (24 or more). ``docs`` needs doc_id and text;
    other columns are not read. Words are what white space (0x20, 0x09 to 0x0D)
    separates.

    Returns doc_id, n_runs; start, length, period and exponent_milli (1000 *
    length / period, rounded down) of the run with the greatest exponent, the
    first of equal ones, null without a run; runs (all of them, by start, then
    period) and collapsed (the words left when each run keeps only its first
    ``period`` words, joined by single spaces); and SHA-256 digests of both. A
    null text has no words. Rows that repeat an id are judged one by one.

    Nothing is shuffled. A slice of about a megabyte of text, or one longer
    text, is in memory at a time. Time grows with n log n of a text's words.
    """
    if shortest < REPEATS * ANCHOR:
        raise ValueError(f"runs of fewer than {REPEATS * ANCHOR} words are not looked for")
    return docs.select("doc_id", "text").mapInArrow(_describe(shortest), _ROW)
