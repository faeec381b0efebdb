import math

from pyspark.sql import functions as F

from pluvio.functions.encoding import (
    compass_degrees,
    cyclic_cos,
    cyclic_sin,
    degrees_cos,
    degrees_sin,
    iso_month,
    round_half_even,
    yes_no,
)


def test_compass_points_to_sin_cos(spark):
    df = spark.createDataFrame([("N",), ("E",), ("SW",), ("calm",), (" NE",), (None,)], "w string")
    deg = compass_degrees("w")
    rows = df.select(degrees_sin(deg).alias("s"), degrees_cos(deg).alias("c")).collect()
    assert abs(rows[0].s) < 1e-12 and abs(rows[0].c - 1) < 1e-12
    assert abs(rows[1].s - 1) < 1e-12 and abs(rows[1].c) < 1e-12
    assert abs(rows[2].s + math.sqrt(0.5)) < 1e-12 and abs(rows[2].c + math.sqrt(0.5)) < 1e-12
    assert all(r.s is None and r.c is None for r in rows[3:])


def test_month_circle(spark):
    df = spark.createDataFrame([(3,), (12,)], "m int")
    rows = df.select(cyclic_sin("m", 12.0).alias("s"), cyclic_cos("m", 12.0).alias("c")).collect()
    assert abs(rows[0].s - 1) < 1e-12 and abs(rows[0].c) < 1e-12
    assert abs(rows[1].s) < 1e-12 and abs(rows[1].c - 1) < 1e-12


def test_yes_no_exact(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("yes",), ("No ",), (None,)], "r string")
    assert [r[0] for r in df.select(yes_no("r")).collect()] == [1, 0, None, None, None]


def test_round_half_even_matches_binary_float_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (1.005,), (1.015,), (2.675,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.38, 1.0, 1.01, 2.68, 0.0]
    assert math.copysign(1.0, got[-1]) == 1.0


def test_iso_month_rejects_other_formats(spark):
    df = spark.createDataFrame([("2020-03-04",), ("04/03/2020",), ("2020-02-30",), (None,)], "d string")
    assert [r[0] for r in df.select(iso_month("d")).collect()] == [3, None, None, None]


def test_strict_date_parse_names_the_value(spark):
    import pytest

    from pluvio.operators.prepare import with_parsed_date

    df = spark.createDataFrame([("2020-01-01",), ("01/02/2020",)], "Date string")
    with pytest.raises(Exception, match="01/02/2020"):
        with_parsed_date(df).collect()
    assert F is not None
