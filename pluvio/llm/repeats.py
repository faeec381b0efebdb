"""Passages that occur more than once in a corpus, located exactly without comparing documents pairwise.

Texts are sequences of elements (words or bytes), and a window is a fixed
number of them. Each window names one of its short grams as its anchor, by
smallest hash, so equal windows name equal anchors wherever they stand. Runs of
windows with the same anchor form a piece. Pieces whose anchor occurs once in
the corpus cannot repeat and go no further; equal pieces are settled by
counting; only pieces that share an anchor but differ are compared element by
element, in shards of bounded size that a ``resolve`` function handles.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text_arrays import BYTE_CODES, Rolling, Words, text_slices
from pluvio.session import BROADCAST_NARROW_ROW_LIMIT, work_dir

POSITION_BITS = 24
SLICE_BYTES = 1 << 16  # texts hashed together: their arrays stay in a processor's cache
SHARD_PIECES = 4_000  # pieces compared together
ANCHOR_PIECES = 1_000  # an anchor with more different pieces is settled window by window


@dataclass(frozen=True)
class Unit:
    """What a window is made of, how many of them it has, and how long an anchor is."""

    words: bool
    window: int
    gram: int

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit code for each element, and the texts' offsets among the elements."""
        if self.words:
            words = Words(data, offsets)
            return words.codes, words.offsets
        return BYTE_CODES[data], offsets


def find_pieces(codes: np.ndarray, offsets: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, anchor, key) of each piece of the texts; key is a hash of its elements."""
    windows = len(codes) - unit.window + 1
    if windows <= 0:
        return (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    rolling = Rolling(codes)
    grams = rolling.grams(unit.gram)
    bits = np.uint64(max(POSITION_BITS, int(len(codes)).bit_length()))
    least = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)  # of equal grams, the first
    span, size = unit.window - unit.gram + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:windows], least[span - size : span - size + windows])
    # Pieces begin where the anchor changes and where texts do, and end with a text's last whole window.
    fresh = np.ones(windows + 1, bool)
    np.not_equal(least[1:], least[:-1], out=fresh[1:-1])
    for edges in (offsets[:-1], offsets[1:] - unit.window + 1):
        fresh[edges[(edges >= 0) & (edges <= windows)]] = True
    edges = np.flatnonzero(fresh)
    first, last = edges[:-1], edges[1:] - 1
    text = np.searchsorted(offsets, first, "right") - 1
    whole = first + unit.window <= offsets[text + 1]
    text, first, last = text[whole], first[whole], last[whole]
    anchor = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return text, first - offsets[text], last - first + 1, grams[anchor], rolling.stretch(first, last + unit.window)


def _pieces(unit: Unit, with_place: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                text, start, n, anchor, key = find_pieces(*unit.codes(data, offsets), unit)
                columns = [pa.array(anchor.view(np.int64))]
                if with_place:
                    columns += [pa.array(key.view(np.int64)), batch.column(0).take(pa.array(text + row)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "key", "doc_id", "start", "n"][: len(columns)])

    return run


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, which halves what a shuffle writes."""
    codec = pa.Codec("zstd", 1)
    for batch in in_parts(batches):
        texts = [t.as_buffer() if t.is_valid else None for t in batch.column(1).cast(pa.large_binary())]
        sizes = [len(t) if t else 0 for t in texts]
        packed = [codec.compress(t, asbytes=True) if t else b"" for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64())], names=["doc_id", "packed", "size"])


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches cut into parts of a few documents, so that only these are held unpacked."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def unpack(packed: pa.Scalar, size: int) -> bytes:
    """The text's UTF-8 bytes."""
    return pa.Codec("zstd").decompress(packed.as_buffer(), size, asbytes=True) if size else b""


def _contents(unit: Unit):
    """The elements of the open pieces of each document; those of crowded anchors window by window, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            for doc, packed, size, found in zip(*batch.columns, strict=True):
                data = np.frombuffer(unpack(packed, size.as_py()), np.uint8)
                found, rows = found.as_py(), []
                crowded = any(p["crowded"] for p in found)
                codes = unit.codes(data, np.array([0, len(data)]))[0] if unit.words or crowded else None
                elements, rolling = codes if unit.words else data, Rolling(codes) if crowded else None
                for p in found:
                    start, n = p["start"], p["n"]
                    if p["crowded"]:
                        at = np.arange(start, start + n)
                        hashes = rolling.stretch(at, at + unit.window).view(np.int64).tolist()
                        rows += [(h, doc.as_py(), s, 1, p["copies"], None) for h, s in zip(hashes, at.tolist(), strict=True)]
                    else:
                        rows.append((p["anchor"], doc.as_py(), start, n, p["copies"], elements[start : start + n - 1 + unit.window].tobytes()))
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["anchor", "doc_id", "start", "n", "copies", "content"]
                )

    return run


def _stored(rows: DataFrame) -> DataFrame:
    """Rows written to the shared folder as a table and read again: much smaller than a checkpoint's files."""
    path = f"{work_dir(rows.sparkSession)}/repeats-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_texts(texts: DataFrame, rows: DataFrame, keep_all: bool) -> DataFrame:
    """Join packed texts to ``rows`` (doc_id and one column), one row per document.

    If few documents have rows, their ids go to every task, and only their
    texts are shuffled; with ``keep_all`` the other texts stay where they are.
    """
    ids = rows.select("doc_id")
    schema = "doc_id long, packed binary, size long"
    if ids.limit(BROADCAST_NARROW_ROW_LIMIT + 1).count() > BROADCAST_NARROW_ROW_LIMIT:
        return texts.mapInArrow(_squeeze, schema).join(rows, "doc_id", "left" if keep_all else "inner")
    joined = texts.join(F.broadcast(ids), "doc_id", "left_semi").mapInArrow(_squeeze, schema).join(rows, "doc_id")
    if not keep_all:
        return joined
    others = texts.join(F.broadcast(ids), "doc_id", "left_anti").mapInArrow(_squeeze, schema)
    return joined.unionByName(others, allowMissingColumns=True)


def repeated_ranges(docs: DataFrame, unit: Unit, keep_first: bool, resolve: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """(doc_id, packed, size, ranges): each document with the element ranges that repeated windows cover.

    With ``keep_first``, the first occurrence of a window (smallest doc_id, then
    position) does not count as repeated; otherwise all its occurrences do.
    ``docs`` needs doc_id (unique, not null) and text. ``resolve`` gets pieces
    (anchor, doc_id, start, n, copies, content) with all that share an anchor
    among them, and returns the repeated windows as (doc_id, start, n).
    """
    texts = docs.select("doc_id", "text")
    anchors = texts.mapInArrow(_pieces(unit, False), "anchor long").groupBy("anchor").count().where("count > 1").select("anchor")
    shared = _stored(texts.mapInArrow(_pieces(unit, True), "anchor long, key long, doc_id long, start int, n int").join(anchors, "anchor", "left_semi"))
    groups = shared.groupBy("anchor", "key", "n").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"))
    variants = groups.groupBy("anchor").agg(F.count("*").alias("variants"))
    judged = _stored(
        shared.join(groups, ["anchor", "key", "n"]).join(variants, "anchor")
        .withColumn("leads", (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.start") == F.col("start")))
        .select("anchor", "doc_id", "start", "n", "copies", "variants", "leads")
    )
    settled = judged.where(~F.col("leads") if keep_first else F.col("copies") > 1).select("doc_id", "start", "n")

    crowded = (F.col("variants") > ANCHOR_PIECES).alias("crowded")
    open_pieces = judged.where("leads and variants > 1").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n", "copies", crowded)).alias("found"))
    contents = _stored(
        _with_texts(texts, open_pieces, False).select("doc_id", "packed", "size", "found")
        .mapInArrow(_contents(unit), "anchor long, doc_id long, start int, n int, copies long, content binary")
    )
    compared = contents.where("content is not null")
    shards = max(1, compared.count() // SHARD_PIECES)
    resolved = compared.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInArrow(
        lambda table: resolve(table), "doc_id long, start int, n int"
    )
    windows = contents.where("content is null")
    counted = windows.groupBy("anchor").agg(F.sum("copies").alias("total"), F.min(F.struct("doc_id", "start")).alias("first")).where("total > 1")
    again = windows.join(counted, "anchor")
    if keep_first:
        again = again.where((F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.start") != F.col("start")))
    found = settled.unionByName(resolved).unionByName(again.select("doc_id", "start", "n"))
    span = F.struct("start", (F.col("start") + F.col("n") + unit.window - 1).alias("end"))
    ranges = _stored(found.groupBy("doc_id").agg(F.collect_list(span).alias("ranges")))
    return _with_texts(texts, ranges, True).select("doc_id", "packed", "size", "ranges")


def covered(ranges: pa.Scalar, length: int) -> np.ndarray:
    """Which of ``length`` elements lie in any of the ranges."""
    steps = np.zeros(length + 1, np.int64)
    if ranges.is_valid:
        flat = ranges.values.flatten()
        np.add.at(steps, flat[0].to_numpy(), 1)
        np.add.at(steps, flat[1].to_numpy(), -1)
    return np.cumsum(steps[:-1]) > 0


def window_rows(table: pa.Table, owner: np.ndarray, start: np.ndarray) -> pa.Table:
    """Windows of a resolver's pieces as its result: ``owner`` is the piece, ``start`` the window within it."""
    first = table.column("start").to_numpy()[owner] + start
    return pa.table(
        {"doc_id": table.column("doc_id").to_numpy()[owner], "start": first.astype(np.int32), "n": np.ones(len(first), np.int32)},
        schema=pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32())]),
    )
