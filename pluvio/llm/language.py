"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text_arrays import mix, text_slices

BUCKETS = 1 << 13
SIZES = (1, 2, 3)
UNKNOWN = "und"


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of the gram at each position, and the texts' offsets among them.

    A gram that would run on into the next text goes to an extra last bucket.
    """
    characters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    for size in SIZES:
        key = np.full(len(characters), size, np.uint64)
        for i in range(size):
            key[: len(key) - i] = key[: len(key) - i] * np.uint64(0x100000001B3) + characters[i:]
        bucket = (mix(key) % np.uint64(BUCKETS)).astype(np.int32)
        for back in range(1, size):
            last = ends[1:] - back
            bucket[last[last >= ends[:-1]]] = BUCKETS
        yield bucket, ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for row, data, offsets in text_slices(batch.column(1)):
            names = langs[row : row + len(offsets) - 1]
            known = sorted(set(names))
            owner = np.array([known.index(n) for n in names])
            total = np.zeros(len(known) * (BUCKETS + 1), np.int64)
            for bucket, ends in _grams(data, offsets):
                total += np.bincount(np.repeat(owner, np.diff(ends)) * (BUCKETS + 1) + bucket, minlength=len(total))
            for name, part in zip(known, total.reshape(len(known), -1), strict=True):
                counts[name] = counts.get(name, 0) + part[:BUCKETS]
    for name, part in counts.items():
        used = np.flatnonzero(part)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(part[used])], names=["lang", "bucket", "n"])


@dataclass
class LanguageModel:
    """Log-probabilities of the buckets for each language (rows in the order of ``langs``) and their priors."""

    langs: list[str]
    logs: np.ndarray
    priors: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct (lang, score): the likeliest language and its posterior.

        Null texts and texts without a letter are ``und`` with score 0, as is
        every text if the model knows no language. Ties go to the name that
        sorts first.
        """
        langs, priors = self.langs, self.priors
        logs = np.concatenate([self.logs, np.zeros((len(langs), 1))], axis=1)

        @F.arrow_udf("lang string, score double")
        def judge(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for row, data, offsets in text_slices(texts):
                n = len(offsets) - 1
                total = np.tile(priors, (n, 1))
                for bucket, ends in _grams(data, offsets):
                    for i in range(len(langs)):
                        sums = np.concatenate([[0.0], np.cumsum(logs[i][bucket])])
                        total[:, i] += sums[ends[1:]] - sums[ends[:-1]]
                lettered = [any(map(str.isalpha, t or "")) for t in texts.slice(row, n).to_pylist()]
                if langs:
                    chance = np.exp(total - total.max(axis=1, keepdims=True))
                    best, score = chance.argmax(axis=1), 1 / chance.sum(axis=1)
                for i, has in enumerate(lettered):
                    names.append(langs[best[i]] if has and langs else UNKNOWN)
                    scores.append(float(score[i]) if has and langs else 0.0)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

        return judge(text)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of all ``docs`` (text, lang); rows without a lang teach nothing.

    The matrix has a fixed number of buckets for each language, so its size
    does not grow with the corpus. Counts get one added for smoothing.
    """
    known = docs.where("lang is not null")
    shares = sorted((r["lang"], r["n"]) for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect())
    langs = [name for name, _ in shares]
    table = np.ones((len(langs), BUCKETS))
    counted = known.select("lang", "text").mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    rows = np.array([langs.index(x) for x in counted.column("lang").to_pylist()], int)
    table[rows, counted.column("bucket").to_numpy()] += counted.column("n").to_numpy()
    priors = np.log(np.array([n for _, n in shares], float) / max(sum(n for _, n in shares), 1))
    return LanguageModel(langs, np.log(table / table.sum(axis=1, keepdims=True)), priors)
