"""Periodic runs of words against a search through all periods of every text."""

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from pluvio.llm.word_runs import find_runs, word_runs


def _runs(words, shortest=24):
    """All maximal runs as (start, length, period), by the definition."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 3 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period of a stretch comes first
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def _random_texts(seed, n):
    """Made-up word lists with nested and neighbouring repetitions, from alphabets of different sizes."""
    rng = random.Random(seed)
    for _ in range(n):
        letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])]
        words = []
        for _ in range(rng.randint(0, 5)):
            phrase = rng.choices(letters, k=rng.randint(1, 14))
            if rng.random() < 0.3:
                phrase = phrase * rng.randint(2, 9) + rng.choices(letters, k=rng.randint(0, 3))
            words += (phrase * 9)[: rng.randint(1, 9 * len(phrase))] + rng.choices(letters, k=rng.randint(0, 6))
        yield words


@pytest.mark.parametrize("seed", range(6))
def test_all_maximal_runs_are_found(seed):
    texts = list(_random_texts(seed, 60))
    names = {w: np.uint64(x) for w, x in zip("abcdefghijklmnopqrstuvwxyz", np.random.default_rng(seed).integers(1, 1 << 62, 26))}
    offsets = np.cumsum([0] + [len(t) for t in texts])
    codes = np.array([names[w] for t in texts for w in t], np.uint64)
    expected = sorted((int(o) + s, int(o) + s + n, q) for t, o in zip(texts, offsets) for s, n, q in _runs(t))
    assert sorted(zip(*[c.tolist() for c in find_runs(codes, offsets, 24)])) == expected


def test_documents_keep_each_phrase_once(spark):
    texts = {i: " \n".join(t) for i, t in enumerate(_random_texts(9, 40))}
    texts |= {100: None, 101: "", 102: " \t ", 103: "é " * 24, 104: "é " * 23, 105: "a b\tc d " * 8}
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, start int, runs string")
    found = {r.doc_id: r for r in word_runs(table.repartition(3)).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, r = _runs(words), found[i]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r.n_runs, [tuple(x) for x in r.runs], r.collapsed) == (len(runs), runs, kept)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2])) if runs else (None,) * 3
        assert (r.start, r.length, r.period) == best and r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert (r.runs_sha256, r.collapsed_sha256) == (sha256(listed.encode()).hexdigest(), sha256(kept.encode()).hexdigest())
    assert word_runs(table.limit(0)).count() == 0


def test_a_very_long_repetition_takes_no_quadratic_time():
    """A million equal words, and a phrase of 1,000 words said 300 times."""
    codes = np.full(1_000_000, 7, np.uint64)
    assert [c.tolist() for c in find_runs(codes, np.array([0, len(codes)]), 24)] == [[0], [1_000_000], [1]]
    codes = np.tile(np.arange(1, 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), 300)
    assert [c.tolist() for c in find_runs(codes, np.array([0, len(codes)]), 24)] == [[0], [300_000], [1000]]
