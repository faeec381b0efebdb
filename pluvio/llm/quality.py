"""A document quality classifier from weak labels.

Three labellers vote on each document (reject, keep, or abstain): reviewers'
marks where there are any, the share of words with markup symbols, and the
share of words that repeat the word before them. Expectation-maximisation
estimates how often each labeller errs, from the vote patterns of all
documents, and gives every pattern a posterior. The posteriors then train a
linear scorer on hashed word features, which judges any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text_arrays import BYTE_CODES, Rolling, Words, lower_ascii, text_slices

BUCKETS = 1 << 18
SAMPLE_DOCS = 8_000  # documents that train the scorer: a fixed number, whatever the size of the corpus
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|!<>{}~^", np.uint8))
_EM_ROUNDS = 50
# Labellers, with the share of documents to reject that each is first taken to recognise:
# reviewers know all reasons, the two rules one each.
LABELLERS = {"reviewers": 0.95, "symbols": 0.3, "repeats": 0.3}

SURE_OF_KEEPS = 0.98  # no labeller rejects more than one in 50 of the documents to keep


def _shares(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of words with a markup symbol and of words equal to the one before."""
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
    marked = symbols[words.end] > symbols[words.start]
    repeated = np.zeros(len(words.codes), bool)
    repeated[1:] = words.codes[1:] == words.codes[:-1]
    first = words.offsets[:-1]
    repeated[first[first < len(repeated)]] = False
    n = np.maximum(np.diff(words.offsets), 1)
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (marked, repeated)]
    return tuple((s[words.offsets[1:]] - s[words.offsets[:-1]]) / n for s in sums)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets)
            symbol, repeat = _shares(words, data)
            # 1 rejects, 0 keeps, -1 abstains
            votes = [np.where(x >= 0.1, 1, np.where(x < 0.03, 0, -1)).astype(np.int32) for x in (symbol, repeat)]
            ids = batch.column(0).slice(row, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, votes)], names=["doc_id", "symbols", "repeats"])


def estimate_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = _EM_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: (posterior of each pattern, accuracy of each labeller).

    ``votes`` holds 1, 0 or -1 (patterns by labellers). The classes' share and,
    for each labeller and class, the chance of a right vote are re-estimated
    from the posteriors; abstentions carry no weight. Labellers are never taken
    to be worse than SURE_OF_KEEPS on documents to keep, since votes alone
    cannot tell a reviewer's mistake from a reason that no rule knows. On
    documents to reject they start as LABELLERS says, which keeps the weight of
    one document in twenty.
    """
    right = np.array([[SURE_OF_KEEPS] * len(LABELLERS), [*LABELLERS.values()]])  # for documents to keep, and to reject
    start, held, share = right.copy(), 0.05 * counts.sum() + 10, 0.2
    for _ in range(rounds):
        logs = np.stack([np.full(len(votes), np.log(1 - share)), np.full(len(votes), np.log(share))])
        for c in (0, 1):
            logs[c] += np.where(votes < 0, 0, np.where(votes == c, np.log(right[c]), np.log(1 - right[c]))).sum(axis=1)
        posterior = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        share = float(np.clip((posterior * counts).sum() / max(counts.sum(), 1), 1e-3, 0.5))
        for c, weight in ((0, (1 - posterior) * counts), (1, posterior * counts)):
            cast = (weight[:, None] * (votes >= 0)).sum(axis=0)
            agreed = (weight[:, None] * (votes == c)).sum(axis=0)
            right[c] = np.clip((agreed + held * start[c]) / (cast + held), (SURE_OF_KEEPS, 0.01)[c], 0.999)
    return posterior, right


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, count): hashed words, their first four and last two bytes, and two shape marks."""
    lowered = lower_ascii(data)
    words, rolling = Words(lowered, offsets), Rolling(BYTE_CODES[lowered])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
    parts = [
        words.codes,
        rolling.stretch(words.start, np.minimum(words.start + 4, words.end)),
        rolling.stretch(np.maximum(words.end - 2, words.start), words.end),
    ]
    keys = [text * BUCKETS + (p % np.uint64(BUCKETS)).astype(np.int64) for p in parts]
    for i, share in enumerate(_shares(words, data)):
        level = np.ceil(share * 10).astype(np.int64)  # 0 to 10
        keys.append(np.arange(len(level)) * BUCKETS + i * 16 + level)
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    return found // BUCKETS, found % BUCKETS, counts


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            n = len(offsets) - 1
            text, bucket, counts = _features(data, offsets)
            ends = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, n),
                    pa.ListArray.from_arrays(ends, pa.array(bucket.astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                ],
                names=["p", "buckets", "counts"],
            )


def _train(rows: np.ndarray, cols: np.ndarray, counts: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on log counts, each scaled by its bucket's log ratio between the classes."""
    n = len(target)
    with_reject = np.bincount(cols, target[rows], BUCKETS)
    with_keep = np.bincount(cols, 1 - target[rows], BUCKETS)
    ratio = np.log((with_reject + 5) / (target.sum() + 10)) - np.log((with_keep + 5) / (n - target.sum() + 10))
    ratio[with_reject + with_keep < 8] = 0
    values = ratio[cols] * np.log1p(counts)
    used = values != 0
    rows, cols, values = rows[used], cols[used], values[used]
    weights, bias, seen = np.zeros(BUCKETS), 0.0, np.full(BUCKETS, 1e-8)
    for _ in range(60):
        score = np.bincount(rows, values * weights[cols], n) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -500, 500))) - target
        gradient = np.bincount(cols, error[rows] * values, BUCKETS) / n + 1e-3 * weights
        seen += gradient**2
        weights -= 0.1 * gradient / np.sqrt(seen)
        bias -= 0.1 * error.mean()
    return weights * ratio, bias


@dataclass
class QualityModel:
    """A fitted scorer: bucket weights and a bias, with the estimated accuracy of each labeller."""

    weights: np.ndarray
    bias: float
    accuracy: dict[str, tuple[float, float]]

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is to be rejected; a null or empty text gets the bias alone."""
        weights, bias = self.weights.astype(np.float32), self.bias

        @F.arrow_udf("double")
        def judge(texts: pa.Array) -> pa.Array:
            out = [np.zeros(0)]
            for _, data, offsets in text_slices(texts):
                rows, cols, counts = _features(data, offsets)
                z = np.bincount(rows, weights[cols] * np.log1p(counts), len(offsets) - 1) + bias
                out.append(1 / (1 + np.exp(-np.clip(z, -500, 500))))
            return pa.array(np.concatenate(out))

        return judge(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) and reviewers' ``labels`` (doc_id, quality, toxic; 1 good, 1 toxic).

    Reviewers vote reject when they mark a document toxic or of bad quality,
    keep when they mark it otherwise, and abstain on nulls and missing rows.
    All documents' votes are counted for the labellers' accuracy; the scorer
    trains on at most ``sample_docs`` of the reviewed documents, drawn by a
    hash of the id (of all documents, if none is reviewed).
    """
    reviewed = labels.groupBy("doc_id").agg(
        F.max(F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.coalesce("toxic", "quality").isNotNull(), 0)).alias("reviewers")
    )
    votes = docs.select("doc_id", "text").mapInArrow(_votes, "doc_id long, symbols int, repeats int")
    names = list(LABELLERS)
    voted = votes.join(reviewed, "doc_id", "left").withColumn("reviewers", F.coalesce("reviewers", F.lit(-1)))
    patterns = voted.groupBy(*names).agg(F.count("*").alias("n")).collect()  # at most 27 rows
    table = np.array([[r[c] for c in names] for r in patterns] or np.zeros((0, 3)), int)
    posterior, right = estimate_labellers(table, np.array([r["n"] for r in patterns], float))
    chance = {tuple(v): float(p) for v, p in zip(table.tolist(), posterior, strict=True)}

    drawn = voted.where("reviewers >= 0") if any(r["reviewers"] >= 0 for r in patterns) else voted
    sample = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    known = {r["doc_id"]: chance[tuple(r[c] for c in names)] for r in sample.collect()}
    if not known:
        return QualityModel(np.zeros(BUCKETS), -1.0, {})
    ids = docs.sparkSession.createDataFrame(list(known.items()), "doc_id long, p double")
    found = (
        docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("p", "text")
        .mapInArrow(_sample_features, "p double, buckets array<int>, counts array<int>")
        .toArrow()
    )
    lists = [found.column(i).combine_chunks() for i in (1, 2)]
    rows = np.repeat(np.arange(len(found)), np.diff(lists[0].offsets.to_numpy()))
    weights, bias = _train(rows, *[x.flatten().to_numpy() for x in lists], found.column(0).to_numpy())
    return QualityModel(weights, bias, {c: (float(right[0, i]), float(right[1, i])) for i, c in enumerate(names)})
