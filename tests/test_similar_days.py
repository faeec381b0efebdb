"""Similar past days, compared with a plain search over every prepared row."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.model import RainModel, feature_cols
from pluvio.plans import similar_days
from pluvio.plans.history import observations
from pluvio.plans.scoring import requests

from test_forecasts import days, submitted


def test_all_requests_against_a_plain_search(spark, small_dir, monkeypatch):
    monkeypatch.setattr(similar_days, "BLOCK_REQUESTS", 3)
    model = RainModel.from_tables(spark, small_dir)
    found = {r.request_id: r for r in similar_days.similar_past_days(spark, small_dir).collect()}
    features = F.array(*feature_cols()).alias("x")
    past = {}
    kept = similar_days.labelled_days(observations(spark, small_dir)).withColumnsRenamed({weather.TARGET_AMOUNT: "mm", weather.TARGET_LABEL: "label"})
    for r in model.preprocess(kept).select("Location", "parsed_date", "mm", "label", features).collect():
        if None not in r.x:
            past.setdefault((r.Location, r.parsed_date.month), []).append(r)
    asked = {r.request_id: r for r in model.preprocess(requests(spark, small_dir)).select("request_id", "Location", "Date", features).collect()}
    asked = {i: r for i, r in asked.items() if None not in r.x}
    assert found.keys() == asked.keys() and any(r.past_dates for r in found.values())
    for i, r in asked.items():
        date = dt.date.fromisoformat(r.Date)
        near = [(float(np.linalg.norm(np.subtract(r.x, p.x))), -p.parsed_date.toordinal(), p) for p in past.get((r.Location, date.month), []) if p.parsed_date < date]
        near = sorted(near, key=lambda n: (round(n[0], 9), n[1]))[:5]
        assert found[i].past_dates == [p.parsed_date for *_, p in near] and np.allclose(found[i].distances, [d for d, *_ in near])
        if near:
            assert np.isclose(found[i].mean_rain_mm, np.mean([p.mm for *_, p in near]))
            assert np.isclose(found[i].rain_share, np.mean([p.label == "Yes" for *_, p in near]))


def test_repeated_days_ties_and_requests_without_a_past(spark, small_dir):
    whole = {c: 10.0 for c in weather.RAW_MEASUREMENTS} | dict.fromkeys(weather.WIND_COLUMNS, "N") | {"RainToday": "No", "RainTomorrow": "No"}
    day = lambda date, **other: dict(whole, Location="A", Date=date, **other)
    history = days(
        spark, day("2018-03-05"), day("2018-03-05"), day("2019-03-05") | {"RainTomorrow": "Yes"}, day("2019-03-06") | {"Rainfall": 4.0},
        day("2019-04-05"), day("2020-03-07"), dict(Location="A", Date="2019-03-07"), day("2021-03-01"),
    )
    asked = [dict(request_id=i, Location=p, Date=d) | {weather.RAW_TO_COLUMN.get(c, c): v for c, v in whole.items()} for i, p, d in
             [(1, "A", "2020-03-07"), (1, "A", "2020-03-07"), (2, "a", "2020-03-07"), (3, None, "2020-03-07"), (4, "A", None), (5, "A", "2018-03-05")]]
    found = {r.request_id: r for r in similar_days.compare_with_past_days(submitted(spark, *asked), history, RainModel.from_tables(spark, small_dir)).collect()}
    # 2019-03-06 is followed by a day without an amount, and 2019-03-07 is nearly empty.
    assert found[1].past_dates == [dt.date(2019, 3, 5), dt.date(2018, 3, 5)] and found[1].distances == [0.0, 0.0]
    assert (found[1].mean_rain_mm, found[1].rain_share) == (7.0, 0.5)
    assert found.keys() == {1, 2, 3, 5} and all(found[i].past_dates == [] and found[i].rain_share is None for i in (2, 3, 5))
