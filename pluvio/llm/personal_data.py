"""Personal data in documents: exact formats, plus candidates chosen by boosted trees.

Four kinds are found: email, ip, card and phone. Spans in their exact formats
always count. Looser generators propose more spans ("jo at mail dot org",
a phone number without its country code); gradient-boosted trees judge those by
format and context. They learn from exact spans rewritten in loose forms and
from harmless runs that look alike, and a threshold calibrated on all of these
examples, each judged by trees that did not learn from it, selects which
candidates to add.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.session import checkpoint

KINDS = ("email", "ip", "card", "phone")
MIN_PRECISION = 0.98

# Each looks at a character a fixed number of times, however long a run of letters or digits is.
_EXACT = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]{2,64}(?: ?[(\[{] ?(?:at|AT) ?[)\]}] ?| (?:at|AT) )[A-Za-z0-9-]{2,63}"
        r"(?:(?: ?[(\[{] ?(?:dot|DOT) ?[)\]}] ?| (?:dot|DOT) |\.)[A-Za-z0-9-]{2,63}){0,4}"
        r"(?: ?[(\[{] ?(?:dot|DOT) ?[)\]}] ?| (?:dot|DOT) |\.)[A-Za-z]{2,24}\b"
    ),
    "phone": re.compile(r"(?<![0-9+])\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){1,3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ._/-]{1,3}[0-9]{4}){2,3}(?![0-9])"),
}
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"  # characters before the @ of an address
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_CUE = re.compile(r"phone|tel|call|fax|mobile|mail|contact|write|card|visa|credit|pay", re.I)
_DIGIT = re.compile("[0-9]")
_DIGITS = re.compile("[0-9]+")
_AT = re.compile(r"\b(?:at|AT)\b")
_DISGUISED = re.compile(r"[(\[{] ?(?:at|dot) ?[)\]}]| dot ", re.I)
_DISGUISES = ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", "."), ("[at]", "."))
_ROW = "doc_id long, kind string, start int, end int, exact boolean, personal boolean, features array<double>"


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_exact(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.split("."))
    digits = "".join(_DIGIT.findall(found))
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and passes_luhn(digits)


def _features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format and context of a loose span."""
    found = text[start:end]
    groups = _DIGITS.findall(found)
    digits = "".join(groups)
    before = text[max(0, start - 24) : start]
    return [
        float(KINDS.index(kind)),
        len(found),
        len(digits),
        len(groups),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        found.count("."),
        found.count("-") + found.count("("),
        float(bool(_CUE.search(before))),
        float(before[-1:].isalnum()),
        float(text[end : end + 1].isalnum()),
        float(len(digits) > 12 and passes_luhn(digits)),
        float(bool(_DISGUISED.search(found))),
    ]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each @ with what may stand before it, back to the last address, and a host after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, host = free + len(text[free:at].rstrip(_LOCAL_PART)), _HOST.match(text, at + 1)
        free = at + 1
        if host and start < at:
            yield start, host.end()
            free = host.end()
        at = text.find("@", free)


def _exact(kind: str, text: str) -> Iterator[tuple[int, int]]:
    spans = _emails(text) if kind == "email" else (m.span() for m in _EXACT[kind].finditer(text))
    return (span for span in spans if _is_exact(kind, text[slice(*span)]))


def _merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover."""
    starts, ends = [], []
    for a, b in sorted(spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def propose(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(kind, start, end, exact): exact spans by kind, then looser ones that touch none of them."""
    has_digit, taken = _DIGIT.search(text) is not None, []
    for kind in KINDS:
        if {"email": "@" in text, "phone": has_digit and "+" in text}.get(kind, has_digit):
            for start, end in _exact(kind, text):
                taken.append((start, end))
                yield kind, start, end, True
    starts, ends = _merged(taken)
    for kind, pattern in _LOOSE.items():
        if _AT.search(text) if kind == "email" else has_digit:
            for m in pattern.finditer(text):
                before = bisect_left(starts, m.end()) - 1  # the last exact stretch that begins before the run ends
                if before < 0 or ends[before] <= m.start():
                    yield kind, m.start(), m.end(), False


def _rewritten(kind: str, text: str, start: int, end: int) -> Iterator[tuple[bool, str]]:
    """(personal, run): an exact span in a loose form, and harmless runs that could be taken for one.

    Harmless are a word before a host name, a sentence end without its space,
    dates, large numbers, rows of small ones, and card numbers with a wrong
    check digit. Which forms are used depends on the span alone.
    """
    found = text[start:end]
    pick = zlib.crc32(found.encode())
    groups = _DIGITS.findall(found)
    if kind == "email":
        name, host = found.split("@", 1)
        at, dot = _DISGUISES[pick % len(_DISGUISES)]
        a, b, c = (["look", "this", "then"] + re.findall("[A-Za-z]{2,}", text[max(0, start - 99) : start]))[-3:]
        yield True, name + at + host.replace(".", dot)
        yield False, f"{a} at {host}"
        yield False, f"{b} at {c}.{a.capitalize()}"
    elif kind == "phone":
        area, *rest = groups[1:] or [""]
        yield True, f"({area}) {'-'.join(rest)}" if pick % 4 == 3 else " .-"[pick % 4].join([area, *rest])
        day = [f"{1950 + pick % 100}", f"{pick // 100 % 12 + 1:02}", f"{pick // 1200 % 28 + 1:02}"]
        yield False, ".-"[pick % 2].join(day if pick % 3 else day[::-1])
        yield False, f"{pick % 990 + 10} {pick // 7 % 1000:03} {pick // 11 % 1000:03}"
        yield False, " ".join(str(10 + pick // n % 90) for n in (1, 90, 8100, 729000))
    elif kind == "card":
        digits, mark = "".join(groups), (".", "/", " - ", "_")[pick % 4]
        for personal, number in ((True, digits), (False, digits[:-1] + str((int(digits[-1]) + 1 + pick % 9) % 10))):
            yield personal, mark.join(number[i : i + 4] for i in range(0, len(number), 4))


def _examples(kind: str, text: str, start: int, end: int) -> Iterator[tuple[bool, list[float]]]:
    """(personal, features) of the rewritten runs that the loose generators would propose, in the span's place."""
    before = text[max(0, start - 24) : start]
    for personal, run in _rewritten(kind, text, start, end):
        if _LOOSE[kind].fullmatch(run):
            yield personal, _features(kind, before + run + text[end : end + 1], len(before), len(before) + len(run))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or ""
            for k, a, b, exact in propose(text):
                rows.append((doc, k, a, b, exact, None, None if exact else _features(k, text, a, b)))
                if exact:
                    rows += [(doc, k, a, b, False, *example) for example in _examples(k, text, a, b)]
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "kind", "start", "end", "exact", "personal", "features"]
        )


def _selected(found: DataFrame, min_precision: float) -> DataFrame:
    """The loose candidates that the trees accept.

    The examples (rows with ``personal``) are all in loose forms, so the trees
    cannot learn to tell exact formats from others. All examples of the corpus
    train the trees and set the threshold, the lowest at which the share of
    personal ones reaches the precision. For that, documents are halved by a
    hash, and trees that learned from one half judge the other. Equal examples
    are one row with their number as its weight.
    """
    examples = found.where("personal is not null").select(
        "features", F.col("personal").cast("double").alias("label"), F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")
    )
    counted = examples.groupBy("features", "label", "half").agg(F.count("*").cast("double").alias("weight"))
    # In a fixed order, so that equal corpora give equal trees however they are partitioned.
    counted = checkpoint(counted.orderBy("features", "label", "half").withColumn("features", array_to_vector("features")))
    classes = {(r["label"], r["half"]) for r in counted.select("label", "half").distinct().collect()}
    loose = found.where("not exact and personal is null")
    if len(classes) < 4:
        return loose.limit(0)
    # Places to split at are looked for in a sample of the rows, unless these are fewer than the bins squared.
    trees = GBTClassifier(maxIter=12, maxDepth=3, maxBins=max(32, math.isqrt(counted.count()) + 1), seed=7, weightCol="weight")
    chance = vector_to_array("probability")[1]
    first, second = (trees.fit(counted.where(F.col("half") != half)).transform(counted.where(F.col("half") == half)) for half in (0, 1))
    unseen = first.unionByName(second).select(F.floor(chance * 100).alias("p"), "label", "weight")
    unseen = unseen.groupBy("p").agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right"))
    threshold, n, right = 1.01, 0.0, 0.0
    for row in unseen.orderBy(F.desc("p")).collect():  # at most 101 rows
        n, right = n + row["n"], right + row["right"]
        if right < min_precision * n:
            break
        threshold = row["p"] / 100
    judged = trees.fit(counted).transform(loose.withColumn("features", array_to_vector("features")))
    return judged.where(chance >= threshold).select(*found.columns[:-1], vector_to_array("features").alias("features"))


def personal_data(docs: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """One row per document that holds personal data: doc_id, spans (kind, start, end, exact; by kind, then start).

    ``docs`` needs doc_id (unique, not null) and text; other columns are not
    read and null texts hold nothing. Positions are code points, ``end`` is
    exclusive. Exact spans of one kind never overlap each other; added spans
    never touch exact ones.
    """
    found = checkpoint(docs.select("doc_id", "text").mapInArrow(_candidates, _ROW))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("order")
    return (
        found.where("exact").unionByName(_selected(found, min_precision))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct(order, "start", "end", "kind", "exact"))).alias("spans"))
    )


def redact(docs: DataFrame, spans: DataFrame, doc_id: Column | None = None) -> DataFrame:
    """``docs`` with each personal span in text replaced by its kind in brackets, such as [email].

    Overlapping spans are replaced together, under the first one's kind. All
    columns stay; n_chars, if there, is the new text's length. ``doc_id`` is the
    expression over ``docs`` that meets the doc_id of ``spans``, if not that column.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, marks in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            if text is not None and marks:
                parts, at = [], 0
                for m in sorted(marks, key=lambda m: (m["start"], -m["end"])):
                    if m["start"] >= at:
                        parts += [text[at : m["start"]], f"[{m['kind']}]"]
                    at = max(at, m["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    whole = docs.select((F.col("doc_id") if doc_id is None else doc_id).alias("doc_id"), F.struct("*").alias("row"))  # so that no names clash
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(mask("row.text", "spans"))
    out = whole.join(spans.select("doc_id", "spans"), "doc_id", "left").select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
