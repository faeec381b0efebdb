"""Vectorised work on the texts of an Arrow batch: bytes, words and rolling hashes.

The kernels see a slice of a batch as one byte array with offsets, so the
cost per document is small and memory is bounded by the slice, not the batch.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# Bytes that separate words: space and the controls 0x09 to 0x0D.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs stay equal, all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, for n positions."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of codes[start:end] for each pair of positions."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, size: int) -> np.ndarray:
        """Hash of the gram of ``size`` codes that starts at each position."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of about ``max_bytes``: (first row, bytes, offsets).

    A single text longer than that is a run of its own, whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


class Words:
    """The words of a slice: byte ranges and 64-bit codes, and for each text the range of its words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_IS_SPACE[data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]  # a word never runs on into the next text
        edges = edges[(edges > 0) & (edges < len(data))]
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.codes = Rolling(BYTE_CODES[data]).stretch(self.start, self.end)
        self.offsets = np.searchsorted(self.start, offsets)
