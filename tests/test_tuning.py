"""Tuned networks and the accuracy of fill values."""

import os
import statistics

import pytest
from pyspark.sql import functions as F
from pluvio.plans.history import prepare_all_station_rows
from pluvio.plans.tuning import fill_accuracy, fitted_without_each_year, tune_rain_networks


def test_fill_values_are_judged_by_other_years(spark, small_dir):
    prepared = prepare_all_station_rows(spark, small_dir)
    rows = prepared.collect()
    found = {(r.column_name, r.level): r for r in fill_accuracy(prepared).collect()}
    assert len(found) == 60
    places = {"station_month": lambda r: (r.Location, r.Month), "month": lambda r: r.Month, "global": lambda r: 0}
    for level, place in places.items():
        groups = {}
        for r in rows:
            groups.setdefault(place(r), []).append(r)
        errors, matches = [], []
        for r in rows:
            others = [o for o in groups[place(r)] if o.Date.year != r.Date.year]
            if (amounts := [o.MinTemp_degC for o in others if o.MinTemp_degC is not None]) and r.MinTemp_degC is not None:
                errors.append(abs(statistics.median(amounts) - r.MinTemp_degC))
            if (texts := [o.WindDir9am for o in others if o.WindDir9am]) and r.WindDir9am:
                matches.append(min(set(texts), key=lambda t: (-texts.count(t), t)) == r.WindDir9am)
        amount, text = found["MinTemp (°C)", level], found["WindDir9am", level]
        assert (amount.n, text.n, amount.match_share, text.mean_abs_error) == (len(errors), len(matches), None, None)
        assert not errors or amount.mean_abs_error == pytest.approx(statistics.mean(errors))
        assert not matches or text.match_share == pytest.approx(statistics.mean(matches))


def test_rows_are_sent_before_they_count_towards_each_other_year(spark, small_dir, capsys):
    rows = prepare_all_station_rows(spark, small_dir).withColumn("year", F.year("Date"))
    fitted_without_each_year(rows, list(range(2012, 2022)), ["Location", "Month"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
