import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pluvio.operators.impute import FillColumn, apply_fill
from pluvio.operators.levels import fill_levels_long, selected_medians

FIT = [
    ("A", 1, 1.0, "W"),
    ("A", 1, 3.0, "E"),
    ("B", 1, 10.0, "W"),
    ("C", 1, None, None),
    ("A", 2, None, None),
    ("B", 3, 20.0, "S"),
    ("B", 3, 30.0, "S"),
    ("B", 3, 40.0, "S"),
]


def state(spark):
    df = spark.createDataFrame(FIT, "Location string, Month int, x double, c string")
    return fill_levels_long(df, "Location", "Month", {"x": "x"}, {"c": "c"})


def test_cascade_hand_case(spark):
    st = state(spark)
    rows = spark.createDataFrame(
        [("A", 1, None, None), ("C", 1, None, None), ("Z", 1, None, None), ("A", 2, None, None), ("A", None, None, None), ("A", 1, 7.0, "calm")],
        "Location string, Month int, x double, c string",
    )
    cols = [FillColumn("x", "x", True), FillColumn("c", "c", False)]
    out = [(r.x, r.c) for r in apply_fill(rows, st, cols).collect()]
    assert out == [(2.0, "E"), (3.0, "W"), (3.0, "W"), (15.0, "S"), (15.0, "S"), (7.0, "calm")]


def test_levels_layout(spark):
    st = state(spark).collect()
    glob = [r for r in st if r.level == "global"]
    assert {(r.column_name, r.num_value, r.cat_value) for r in glob} == {("x", 15.0, None), ("c", None, "S")}
    assert all(r.Month is not None for r in st if r.level != "global")


def test_all_null_column_fails_naming_it(spark):
    df = spark.createDataFrame([("A", 1, None)], "Location string, Month int, x double")
    with pytest.raises(Exception, match="no value to fill from in column x"):
        fill_levels_long(df, "Location", "Month", {"x": "x"}, {}).collect()


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([("A", 1, float("nan")), ("A", 1, 4.0)], "Location string, Month int, x double")
    st = fill_levels_long(df, "Location", "Month", {"x": "x"}, {})
    assert {r.num_value for r in st.where(F.col("level") == "global").collect()} == {4.0}


def test_selected_medians_equal_a_sort(spark):
    """Even and odd counts, ties, missing values and keys, a group of one value and one without any."""
    rng = random.Random(8)
    value = lambda: rng.choice([None, math.nan, 1.5, -0.25, rng.gauss(0, 100), rng.gauss(0, 100), 7.0])
    rows = [(rng.choice("aaaaaabc"), rng.choice([1, 1, 1, 2, None]), value()) for _ in range(3001)] + [("z", 9, None), (None, 9, 2.0), ("y", 8, None)]
    groups = {}
    for k, p, v in rows:
        for place in [("station_month", k, p)] * (k is not None and p is not None) + [("month", None, p)] * (p is not None) + [("global", None, None)]:
            groups.setdefault(place, []).extend([v] if v is not None and not math.isnan(v) else [])
    table = spark.createDataFrame(rows, "k string, p int, v double").repartition(5)
    found = {tuple(r)[:3]: r.median for r in selected_medians(table, "k", "p", "v").collect()}
    assert found.keys() == groups.keys()
    for place, values in groups.items():
        assert found[place] == (pytest.approx(statistics.median(values), rel=1e-12) if values else None), place
    assert selected_medians(table.limit(0), "k", "p", "v").count() == 0
