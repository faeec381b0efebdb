"""Forecasts, their outcomes, explanations, repairs and the extended history, on small made-up days."""

import datetime as dt

import numpy as np
import pytest

from pluvio import weather
from pluvio.model import RainModel
from pluvio.operators.mlp import OUTPUT_SIGMOID, forward
from pluvio.plans.forecasts import compare_with_outcomes, forecast_coming_day
from pluvio.plans.insight import INPUT_FEATURES, explain_requests, input_drift, without_each_input
from pluvio.plans.upkeep import extend_history, repair_requests

from conftest import as_multiset

TEXT = {*weather.HISTORY_TEXT_COLUMNS}
HISTORY = ", ".join(f"{c} {'string' if c in TEXT else 'double'}" for c in weather.HISTORY_COLUMNS)
REQUESTS = "request_id long, received_at timestamp, " + ", ".join(
    f"{c} {'string' if c in TEXT else 'double'}" for c in weather.REQUEST_COLUMNS
)


def days(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in weather.HISTORY_COLUMNS) for r in rows], HISTORY)


def submitted(spark, *rows):
    names = ["request_id", "received_at", *weather.REQUEST_COLUMNS]
    return spark.createDataFrame([tuple({"received_at": dt.datetime(2020, 1, 1), **r}.get(c) for c in names) for r in rows], REQUESTS)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return RainModel.from_tables(spark, small_dir)


def test_each_station_is_forecast_from_its_latest_row(spark, model):
    last = dict(Location="Nowhere", Date="2020-02-29", MinTemp=11.0, Rainfall=3.0, WindDir9am="N")
    rows = [last, {**last, "Date": "2020-02-27", "MinTemp": 40.0}, {**last, "MinTemp": 10.0}, dict(Location="Corvanna", Date="2019-12-31")]
    found = {r.Location: r for r in forecast_coming_day(days(spark, *rows), model).collect()}
    assert found["Nowhere"][1:3] == (dt.date(2020, 2, 29), dt.date(2020, 3, 1)) and found["Corvanna"].forecast_date == dt.date(2020, 1, 1)
    (direct,) = model.score(days(spark, last)).select(*weather.PREDICTION_COLUMNS).collect()
    assert found["Nowhere"][3:] == tuple(direct) and direct[0] is not None
    changed = forecast_coming_day(days(spark, last, {**last, "Date": "2020-02-27", "MinTemp": -5.0}), model).first()
    assert changed == found["Nowhere"]


def test_outcomes_come_from_the_next_recorded_date_and_repeats_add_nothing(spark, model):
    history = days(
        spark,
        dict(Location="A", Date="2020-01-01", Rainfall=1.0, RainTomorrow="No"),
        dict(Location="A", Date="2020-01-01", Rainfall=2.0, RainTomorrow="Yes"),
        dict(Location="A", Date="2020-01-01", Rainfall=2.0, RainTomorrow="Yes"),
        dict(Location="A", Date="2020-01-05", Rainfall=7.0),
        dict(Location="A", Date="2020-01-05", Rainfall=6.0, RainTomorrow="No"),
        dict(Location="A", Date="2020-02-01"),
        dict(Location="B", Date="2020-01-02", Rainfall=9.0),
    )
    asked = [(1, "A", "2020-01-01"), (1, "A", "2020-01-01"), (2, "A", "2020-01-05"), (3, "A", None), (4, "a", "2020-01-01"), (5, "B", "2020-01-02"), (6, "A", "2020-01-01")]
    found = compare_with_outcomes(submitted(spark, *[dict(request_id=i, Location=p, Date=d) for i, p, d in asked]), history, model)
    assert sorted((r[0], *r[6:]) for r in found.collect()) == [(1, 6.0, "Yes"), (2, None, None), (3, None, None), (4, None, None), (5, None, None), (6, 6.0, "Yes")]


def test_explanations_equal_separate_predictions(spark, model):
    x = np.random.default_rng(1).normal(size=(7, 25))
    x[0, INPUT_FEATURES[-1]] = 0
    found = without_each_input(x, model.rain_net, INPUT_FEATURES)
    assert found.shape == (7, 22) and np.allclose(found[:, 0], forward(x, model.rain_net, OUTPUT_SIGMOID)) and np.isclose(found[0, 0], found[0, -1])
    for i, places in enumerate(INPUT_FEATURES, start=1):
        altered = x.copy()
        altered[:, places] = 0
        assert np.allclose(found[:, i], forward(altered, model.rain_net, OUTPUT_SIGMOID))
    rows = submitted(spark, dict(request_id=1, Location="Corvanna", Date="2020-01-01"), dict(request_id=2, Location="Corvanna"))
    first, second = explain_requests(rows, model).orderBy("request_id").collect()
    assert len(first.probability_without) == 21 and second[1:] == (None, None)
    assert round(first.probability, 4) == model.score(rows).where("request_id = 1").first()[weather.PRED_PROB]


def test_drift_counts_what_was_submitted(spark, model):
    a = dict(received_at=dt.datetime(2020, 3, 31, 23), MinTemp_degC=model.means[0] + 2 * model.scales[0], WindGustDir="N", Date="31/03/2020")
    b = {**a, "MinTemp_degC": float("nan"), "WindGustDir": "n"}
    found = {(str(r.arrival_month), r.position): tuple(r)[2:] for r in input_drift(submitted(spark, a, b, {**a, "received_at": dt.datetime(2020, 4, 1)}), model).collect()}
    assert len(found) == 50
    name, n, missing, shift = found["2020-03-01", 0]
    assert (name, n, missing) == (model.feature_names[0], 2, 0.5) and abs(shift - 2) < 1e-9
    assert found["2020-03-01", 17][1:3] == (2, 0.5) and found["2020-03-01", 24][1:] == (2, 1.0, None)


def test_odd_requests_are_repaired_and_scored(spark, model):
    place = dict(Location="Corvanna")
    rows = submitted(
        spark,
        dict(request_id=1, Date="2020-01-01", **place),
        dict(request_id=2, Date="05/04/2020", WindGustDir=" nnw", WindDir9am="CALM", RainToday="yes ", **place),
        dict(request_id=2, Date="05/04/2020", WindGustDir=" nnw", WindDir9am="CALM", RainToday="yes ", **place),
        dict(request_id=3, Date="31/02/2020", RainToday="no", **place),
        dict(request_id=4, Date=" 2020-01-02 ", RainToday="?", **place),
    )
    found = {r.request_id: r for r in repair_requests(rows, model).collect()}
    assert {i: tuple(r)[1:6] for i, r in found.items()} == {
        2: ("2020-04-05", "NNW", None, None, "Yes"), 3: (None, None, None, None, "No"), 4: ("2020-01-02", None, None, None, None),
    }
    assert found[3][6:] == (None,) * 3 and None not in found[2][6:] + found[4][6:]


def test_history_gains_only_days_that_it_lacks(spark):
    history = days(spark, dict(Location="A", Date="2020-01-02", RainToday="Yes", MinTemp=float("nan")), dict(Location="B", Date="2020-01-01", RainToday="No"))
    late = dt.datetime(2020, 6, 1)
    rows = submitted(
        spark,
        dict(request_id=1, Location="A", Date="2020-01-01", RainfallToday_mm=1.0),
        dict(request_id=2, Location="A", Date="2020-01-01", RainfallToday_mm=2.0, received_at=late),
        dict(request_id=3, Location="A", Date="2020-01-01", RainfallToday_mm=3.0, RainToday="odd", received_at=late),
        dict(request_id=4, Location="A", Date="2020-01-02", RainToday="No"),
        dict(request_id=5, Location="A", Date="02/01/2020"),
        dict(request_id=6, Location="C", Date="2020-01-01"),
        dict(request_id=7, Location="B", Date="2019-12-31"),
    )
    longer = extend_history(history, rows)
    found = longer.select("Location", "Date", "Rainfall", "RainToday", "RainTomorrow", "MinTemp").collect()
    assert as_multiset(found) == as_multiset(
        [("A", "2020-01-02", None, "Yes", None, None), ("B", "2020-01-01", None, "No", None, None), ("A", "2020-01-01", 3.0, "odd", "Yes", None), ("B", "2019-12-31", None, None, "No", None)]
    )
    assert as_multiset(extend_history(longer, rows).collect()) == as_multiset(longer.collect())
