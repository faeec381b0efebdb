"""Near copies of documents: SuperMinHash signatures, banding, verification on full sets, grouping.

A document is the set of its distinct word shingles (A-Z in lower case). Two
documents are linked when their sets reach a Jaccard similarity; linked
documents form groups, of which the smallest id is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.components import components
from pluvio.llm.text_arrays import Rolling, Words, lower_ascii, mix, text_slices
from pluvio.session import checkpoint

SIGNATURE = 256  # components; a power of two
BAND_ROWS = 6  # with 42 bands, a pair at similarity 0.8 shares a band with probability 1 - 3e-6
BLOCK_SHINGLES = 1 << 19  # shingles of one bucket that a task holds at once, on average


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, end to end; and the offsets of the sets.

    A text with fewer words than ``size`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    words = Words(lower_ascii(data), offsets)
    first, last = words.offsets[:-1], words.offsets[1:]
    rolling = Rolling(words.codes)
    counts = np.where(last > first, np.maximum(last - first - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[text]
    hashes = rolling.stretch(start, np.minimum(start + size, last[text]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[fresh], hashes[fresh]
    return hashes, np.searchsorted(text, np.arange(len(offsets)))


def signatures(hashes: np.ndarray, offsets: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signature of each set, as an array (sets, size).

    Every element visits the components in an order of its own: at step j it
    offers the value j plus a fraction to one component, so the ranks that an
    element gives to the components are a permutation and never repeat. A set
    stops as soon as each of its components holds a value below the next step,
    since later offers cannot be smaller. The permutation is affine (an odd
    multiplier and a shift drawn from the element), which needs no table.
    """
    n = len(offsets) - 1
    values = np.full(n * size, np.inf)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    seeds = mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    stride, shift = (seeds >> np.uint64(20)) | np.uint64(1), seeds >> np.uint64(40)
    for step in range(size):
        component = ((stride * np.uint64(step) + shift) & np.uint64(size - 1)).astype(np.int64)
        draw = mix(hashes + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        offer = step + (draw >> np.uint64(11)).astype(np.float64) / (1 << 53)
        np.minimum.at(values, owner * size + component, offer)
        open_sets = values.reshape(n, size).max(axis=1, initial=0) >= step + 1
        going = open_sets[owner]
        if not going.any():
            break
        owner, hashes, stride, shift = owner[going], hashes[going], stride[going], shift[going]
    return values.reshape(n, size)


def _sketch(shingle: int, band_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, ends = shingle_sets(data, offsets, shingle)
                n, counts = len(offsets) - 1, np.diff(ends)
                sums = np.zeros((2, len(hashes) + 1), np.uint64)
                np.cumsum(mix(hashes + np.uint64(1)), out=sums[0, 1:])
                np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)), out=sums[1, 1:])
                bits = signatures(hashes, ends).view(np.uint64)
                bands = SIGNATURE // band_rows
                keys = np.empty((n, bands), np.uint64)
                for b in range(bands):
                    key = np.full(n, b, np.uint64)
                    for column in bits[:, b * band_rows : (b + 1) * band_rows].T:
                        key = mix(key * np.uint64(31) + column)
                    keys[:, b] = key
                keys = keys[counts > 0]
                lists = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, n),
                        pa.array(counts.astype(np.int64)),
                        pa.array((sums[0][ends[1:]] - sums[0][ends[:-1]]).view(np.int64)),
                        pa.array((sums[1][ends[1:]] - sums[1][ends[:-1]]).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.ravel().view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "key_1", "key_2", "bands"],
                )

    return run


def _verify(shingle: int, percent: int):
    """Keep the pairs whose full sets reach the similarity; pairs come with both texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            last: tuple[str | None, np.ndarray] = (None, np.zeros(0, np.uint64))
            for i in range(len(batch)):
                hub, other = batch.column(2)[i].as_py(), batch.column(3).slice(i, 1)
                if hub != last[0]:
                    last = hub, _one_set(pa.array([hub]), shingle)
                a, b = last[1], _one_set(other, shingle)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * common >= percent * (len(a) + len(b) - common) and common > 0
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["u", "v"]).filter(pa.array(keep))

    return run


def _one_set(text: pa.Array, shingle: int) -> np.ndarray:
    for _, data, offsets in text_slices(text):
        return shingle_sets(data, offsets, shingle)[0]
    return np.zeros(0, np.uint64)


def _meet(shingle: int, percent: int):
    """Links between the components of one block: every stray document against all of other components.

    Components that a link joins count as one from then on, so what is already
    connected is not compared again.
    """

    def run(block: pa.Table) -> pa.Table:
        parts = [shingle_sets(data, offsets, shingle) for _, data, offsets in text_slices(block["text"])]
        _, codes = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
        sizes = np.concatenate([np.diff(ends) for _, ends in parts])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        component = block["component_id"].to_numpy()
        label, links = component.copy(), []
        marked = np.zeros(len(codes), np.int32)
        for i in np.flatnonzero(block["stray"].to_numpy()):
            apart = label != label[i]
            if not apart.any():
                continue
            own = codes[ends[i] : ends[i + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[codes], ends[:-1])
            marked[own] = 0
            near = np.flatnonzero(apart & (100 * common >= percent * (sizes + sizes[i] - common)))
            if len(near):
                links += [(component[i], other) for other in np.unique(component[near])]
                label[np.isin(label, label[near])] = label[i]
        u, v = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"u": u, "v": v})

    return run


def _links_between(banded: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (u, v) between components whose documents meet in a bucket.

    ``banded`` has doc_id, n_shingles, component_id and band. Two documents of
    different components cannot both belong to the bucket's largest one, so it
    is enough to compare the others, its strays, with the whole bucket. Large
    buckets are dealt into blocks of both, of which every combination meets.
    Buckets that hold the same documents are compared once.
    """
    per_component = banded.groupBy("band", "component_id").agg(
        F.count("*").alias("n"),
        F.sum("n_shingles").alias("shingles"),
        *[F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"content_{i}") for i in range(2)],
    )
    largest = F.struct("n", "component_id")
    mixed = (
        per_component.groupBy("band")
        .agg(
            F.max_by("component_id", largest).alias("main"),
            F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
            F.ceil((F.sum("shingles") - F.max_by("shingles", largest)) / BLOCK_SHINGLES).cast("int").alias("stray_blocks"),
            F.sum("n").alias("n"),
            *[F.bit_xor(f"content_{i}").alias(f"content_{i}") for i in range(2)],
        )
        .where("stray_blocks > 0")
        .groupBy("n", "content_0", "content_1")
        .agg(F.min_by(F.struct("band", "main", "blocks", "stray_blocks"), "band").alias("bucket"))
        .select("bucket.*")
    )
    place = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    stray_place = F.pmod(F.xxhash64("doc_id", F.lit("stray")), F.col("stray_blocks")).cast("int")
    as_any = F.transform(F.sequence(F.lit(0), F.col("stray_blocks") - 1), lambda j: F.struct(place.alias("block"), j.alias("stray_block")))
    as_stray = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(i.alias("block"), stray_place.alias("stray_block")))
    dealt = (
        banded.join(mixed, "band")
        .withColumn("stray", F.col("component_id") != F.col("main"))
        .withColumn("at", F.explode(F.when(F.col("stray"), F.array_union(as_any, as_stray)).otherwise(as_any)))
        .select("doc_id", "component_id", "stray", "band", "at.*")
    )
    return (
        dealt.join(texts, "doc_id")
        .groupBy("band", "block", "stray_block")
        .applyInArrow(_meet(shingle, percent), "u long, v long")
    )


def near_copy_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs doc_id (unique, not null) and text; other columns are not
    read. Null texts and texts without words have an empty set, link with
    nothing and are kept. Documents with equal sets are one class from the
    start, so a group of exact copies costs one signature comparison however
    large it is. In each band's bucket, every class is first compared with the
    bucket's smallest and largest id, which joins most of a group at a cost
    that grows with the rows. Then all pairs of a bucket that are still in
    different components are compared, so every pair that shares a band is
    either connected or known to be apart. All comparisons use the full sets.
    """
    texts = docs.select("doc_id", "text")
    sketches = checkpoint(
        texts.mapInArrow(_sketch(shingle, band_rows), "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>")
    )
    classes = sketches.groupBy("key_1", "key_2", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = checkpoint(sketches.join(classes, ["key_1", "key_2", "n_shingles"]).select("doc_id", "n_shingles", "first", F.when(F.col("doc_id") == F.col("first"), F.col("bands")).alias("bands")))
    banded = members.where("bands is not null and n_shingles > 0").select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    pairs = checkpoint(
        banded.join(hubs, "band")
        .select(F.explode(F.array("low", "high")).alias("u"), F.col("doc_id").alias("v"))
        .where("u <> v")
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )
    involved = pairs.select(F.col("u").alias("doc_id")).unionByName(pairs.select(F.col("v").alias("doc_id"))).distinct()
    theirs = checkpoint(texts.join(involved, "doc_id", "left_semi"))
    links = (
        pairs.join(theirs.select(F.col("doc_id").alias("v"), F.col("text").alias("text_v")), "v")
        .join(theirs.select(F.col("doc_id").alias("u"), F.col("text").alias("text_u")), "u")
        .select("u", "v", "text_u", "text_v")
        .mapInArrow(_verify(shingle, percent), "u long, v long")
    )
    found = components(links).withColumnRenamed("node", "first")
    grouped = checkpoint(members.join(found, "first", "left").withColumn("component_id", F.coalesce("component_id", "first")))
    met = grouped.where("bands is not null and n_shingles > 0").join(involved, "doc_id", "left_semi")
    banded = met.select("doc_id", "n_shingles", "component_id", F.explode("bands").alias("band"))
    joined = components(_links_between(banded, theirs, shingle, percent)).select(F.col("node").alias("component_id"), F.col("component_id").alias("whole"))
    return grouped.join(joined, "component_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("whole", "component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
