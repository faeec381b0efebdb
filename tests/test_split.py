import math
from fractions import Fraction

from pyspark.sql import functions as F
from pluvio.session import checkpoint


def largest_remainder_quotas(counts: dict, fraction: float) -> tuple[dict, dict]:
    """Held-out and kept counts per class for holding out ceil(fraction * n) rows.

    Each class keeps floor(c * (n - h) / n); the leftover kept rows go one each
    to the classes with the largest fractional parts, ties to the class that
    sorts first (null last). Returns (held_out, kept).
    """
    n = sum(counts.values())
    # Exact arithmetic: in floats 0.2 * 15 is 3.0000000000000004, whose ceiling is 4.
    h = math.ceil(Fraction(str(fraction)) * n)
    keep_total = n - h
    if n == 0:
        return {k: 0 for k in counts}, {k: 0 for k in counts}
    kept = {k: (c * keep_total) // n for k, c in counts.items()}
    remainder = {k: (c * keep_total) % n for k, c in counts.items()}
    leftover = keep_total - sum(kept.values())
    order = sorted(counts, key=lambda k: (-remainder[k], k is None, "" if k is None else k))
    for k in order[:leftover]:
        kept[k] += 1
    held = {k: counts[k] - kept[k] for k in counts}
    return held, kept


def test_largest_remainder_quotas():
    held, kept = largest_remainder_quotas({"No": 7613, "Yes": 2464}, 0.2)
    assert held == {"No": 1523, "Yes": 493} and sum(kept.values()) == 10077 - 2016
    held, kept = largest_remainder_quotas({"No": 6090, "Yes": 1971}, 0.2)
    assert held == {"No": 1219, "Yes": 394}
    held, _ = largest_remainder_quotas({"a": 1, "b": 1, None: 1}, 0.5)
    assert sum(held.values()) == 2 and held[None] == 1


def rows_with_copies(spark, n_parts):
    rows = [(i % 3 if i % 11 else None, float(i % 17)) for i in range(600)] + [(1, 99.0)] * 300
    df = spark.createDataFrame(rows, "cls int, v double").repartition(n_parts)
    return checkpoint(df.withColumn("row_id", F.monotonically_increasing_id()))


def test_held_out_count_uses_exact_arithmetic():
    held, _ = largest_remainder_quotas({"a": 15}, 0.2)
    assert held == {"a": 3}
