import random

from pyspark.sql import functions as F

from pluvio.functions.encoding import nan_to_null
from pluvio.operators.prepare import history_order, with_next_rainfall, with_parsed_date
from pluvio.operators.series import attach_next

from conftest import as_multiset


def test_next_row_hand_case(spark):
    rows = [
        ("A", "2020-01-01", 0.0),
        ("A", "2020-01-02", 5.0),
        ("A", "2020-01-03", None),
        ("A", "2020-01-10", 2.0),
        ("B", "2020-01-01", 9.0),
    ]
    df = spark.createDataFrame(rows, "Location string, Date string, Rainfall double")
    out = with_next_rainfall(with_parsed_date(df)).select("Location", "Date", "RainfallTomorrow").collect()
    got = {(r.Location, r.Date): r.RainfallTomorrow for r in out}
    assert got == {
        ("A", "2020-01-01"): 5.0,
        ("A", "2020-01-02"): None,
        ("A", "2020-01-03"): 2.0,
        ("A", "2020-01-10"): None,
        ("B", "2020-01-01"): None,
    }


def brute_next(rows):
    """Sort each key's rows (nulls last, NaN as null) and take the next row's value; none without a key."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)

    def k(r):
        t, v = r[1], (None if r[2] != r[2] else r[2])
        return ((t is None, t or 0), (v is None, v or 0.0))

    out = []
    for key, rs in by_key.items():
        rs = sorted(rs, key=k)
        for i, r in enumerate(rs):
            nxt = rs[i + 1][2] if i + 1 < len(rs) else None
            if nxt is not None and nxt != nxt:
                nxt = None
            out.append((key, r[1], None if key is None else nxt))
    return out


def test_next_value_matches_brute_force_with_copies_and_chunks(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        key = rng.choice(["hot", "hot", "hot", "a", "b", None])
        t = rng.choice([None] + list(range(60)))
        v = rng.choice([None, float("nan"), 0.0, 1.5, 2.5, float(rng.randint(0, 9))])
        rows.append((key, t, v))
    rows += [("hot", 5, 1.5)] * 50
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(7)
    out = attach_next(
        df, "k", [F.col("t"), nan_to_null("v")], {"nv": nan_to_null("v")}, chunk=F.floor(F.col("t") / 10)
    )
    got = as_multiset(out.select("k", "t", "nv").collect())
    assert got == as_multiset(brute_next(rows))


def test_history_order_covers_other_columns(spark):
    df = spark.createDataFrame([("A", "2020-01-01", 1.0, "x")], "Location string, Date string, Rainfall double, W string")
    order = history_order(with_parsed_date(df))
    assert len(order) == 3


def test_the_table_is_read_once(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.createDataFrame([("A", 1, 2.0)], "k string, t int, v double").write.parquet(path)
    out = attach_next(spark.read.parquet(path), "k", [F.col("t"), F.col("v")], {"nv": F.col("v")}, chunk=F.col("t"))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_copies_beyond_one_stretch(spark):
    df = spark.range(10_000).select(F.lit("A").alias("k"), F.lit(1).alias("t")).unionByName(spark.createDataFrame([("A", 2)], "k string, t int"))
    out = attach_next(df, "k", [F.col("t")], {"nt": F.col("t")}).groupBy("t", "nt").count().collect()
    assert {(r.t, r.nt): r["count"] for r in out} == {(1, 1): 9_999, (1, 2): 1, (2, None): 1}
