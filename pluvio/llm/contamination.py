"""Benchmark passages inside documents, found by a prefix-filtered join on rare shingles.

An item occurs in a document when one of its windows (13 consecutive words, or
the whole item if it is shorter) stands there word for word. Everything here is
DataFrame functions, so the text never leaves the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.session import BROADCAST_NARROW_ROW_LIMIT, BROADCAST_ROW_LIMIT, broadcast_if_small, checkpoint

SHINGLE = 3
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all other characters above 0x7F; A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _shingle_rows(words: DataFrame, key: str, size: int) -> DataFrame:
    """(key, position, token): a row for each shingle of ``size`` words."""
    parts = [f"word_{i}" for i in range(size)]
    shifted = {p: F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))) for i, p in enumerate(parts)}
    rows = words.select(key, *[c.alias(p) for p, c in shifted.items()]).select(key, F.posexplode(F.arrays_zip(*parts)).alias("position", "gram"))
    return rows.where(F.col(f"gram.{parts[-1]}").isNotNull()).select(
        key, "position", F.xxhash64(*[f"gram.{p}" for p in parts]).alias("token")
    )


def _prefix_hits(docs: DataFrame, items: DataFrame, size: int, window: int) -> DataFrame:
    """(doc_id, item_id, shift, starts): where the rarest shingle of an item's windows stands in a document.

    A window that occurs has all its shingles in the document, so its rarest
    one is a sufficient prefix. Rarity is counted over all documents. ``shift``
    is the document position of the item's first word by that alignment, and
    ``starts`` are the item positions of the windows to look for there. Of
    windows that repeat within an item, only the first is looked for.
    """
    listed = _shingle_rows(items, "item_id", size)
    tokens = broadcast_if_small(listed.select("token").distinct(), BROADCAST_NARROW_ROW_LIMIT)
    found = checkpoint(_shingle_rows(docs.select("doc_id", plain_words(F.col("text")).alias("words")), "doc_id", size).join(tokens, "token"))
    counts = found.groupBy("token").agg(F.count("*").alias("n"))
    ranked = listed.join(counts, "token", "left").groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("position", F.coalesce("n", F.lit(0)).alias("n"), "token"))).alias("grams")
    )
    by_rarity = F.transform("grams", lambda g: F.struct(g["n"].alias("n"), g["position"].alias("position"), g["token"].alias("token")))
    span = F.least(F.lit(window - size + 1), F.size("grams"))

    def described(s: Column) -> Column:
        """The window at the s-th shingle: its content as a hash, its start, and its rarest shingle."""
        grams = F.slice(F.col("ranked"), s, span)
        return F.struct(F.xxhash64(F.transform(grams, lambda g: g["token"])).alias("content"), (s - 1).alias("start"), F.array_min(grams).alias("rarest"))

    prefixes = (
        ranked.withColumn("ranked", by_rarity)
        .select("item_id", F.explode(F.transform(F.sequence(F.lit(1), F.size("grams") - span + 1), described)).alias("w"))
        .where("w.rarest.n > 0")
        .groupBy("item_id", "w.content")
        .agg(F.min(F.struct("w.start", "w.rarest")).alias("w"))
        .groupBy("item_id", F.col("w.rarest.position").alias("at"), F.col("w.rarest.token").alias("token"))
        .agg(F.collect_list("w.start").alias("starts"))
    )
    return found.join(broadcast_if_small(prefixes, BROADCAST_NARROW_ROW_LIMIT), "token").select(
        "doc_id", "item_id", (F.col("position") - F.col("at")).alias("shift"), "starts"
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, item_ids.

    ``docs`` needs doc_id (unique, not null) and text, ``items`` item_id and
    text; other columns are not read. n_hit counts the words inside any
    occurrence of an item's window; a document is contaminated when they are
    at least one in ``share`` of its words. Null texts have no words, and an
    item without words occurs nowhere. Rows of ``items`` that repeat an id
    count as one item. The digest covers the sorted ids, joined by commas.
    Time and memory grow with a document's length, also where it repeats one
    word throughout.
    """
    numbered = checkpoint(
        items.select(F.col("item_id").cast("string").alias("name"), plain_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .distinct()
        .withColumn("item_id", F.xxhash64("name", "words"))
    )
    sizes = [r[0] for r in numbered.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("g")).distinct().collect()]
    found = None
    for size in sorted(sizes):
        of_size = numbered.where(F.least(F.size("words"), F.lit(SHINGLE)) == size)
        hits = _prefix_hits(docs, of_size, size, window)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, shift int, starts array<int>")
    candidates = (
        found.groupBy("doc_id", "item_id", "starts")
        .agg(F.collect_list("shift").alias("shifts"))
        .groupBy("doc_id", "item_id")
        .agg(F.collect_list(F.struct("starts", "shifts")).alias("places"))
        .join(broadcast_if_small(numbered, BROADCAST_ROW_LIMIT), "item_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("name", "places", F.col("words").alias("item"))).alias("candidates"))
    )

    def occurrences(c: Column) -> Column:
        """(start, end) in the document of each window of an item that stands where it was looked for."""
        size = F.least(F.lit(window), F.size(c["item"]))

        def same(shift: Column, s: Column) -> Column:
            there = F.slice(F.col("words"), F.greatest(shift + s + 1, F.lit(1)), size)
            return (shift + s >= 0) & (there == F.slice(c["item"], s + 1, size))

        def matching(place: Column, s: Column) -> Column:
            shifts = F.filter(place["shifts"], lambda shift: same(shift, s))
            return F.transform(shifts, lambda shift: F.struct((shift + s).alias("start"), (shift + s + size).alias("end")))

        return F.flatten(F.transform(c["places"], lambda place: F.flatten(F.transform(place["starts"], lambda s: matching(place, s)))))

    checked = F.filter(
        F.transform(F.coalesce("candidates", F.array()), lambda c: F.struct(c["name"].alias("name"), occurrences(c).alias("at"))),
        lambda h: F.size(h["at"]) > 0,
    )
    # Ranges by start: each adds the words beyond those that earlier ones reach.
    nothing = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("words"))
    n_hit = F.aggregate(
        F.sort_array(F.flatten("hits.at")),
        nothing,
        lambda so_far, r: F.struct(
            F.greatest(so_far["reach"], r["end"]).alias("reach"),
            (so_far["words"] + F.greatest(r["end"] - F.greatest(so_far["reach"], r["start"]), F.lit(0))).alias("words"),
        ),
        lambda total: total["words"],
    )
    return (
        docs.select("doc_id", "text")
        .join(candidates, "doc_id", "left")
        .select("doc_id", "candidates", plain_words(F.col("text")).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("candidates").isNotNull(), checked).alias("hits"))
        .select(
            "doc_id",
            "n_words",
            F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.array_sort(F.array_distinct("hits.name")), F.array().cast("array<string>")).alias("item_ids"),
        )
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            "item_ids",
        )
    )
