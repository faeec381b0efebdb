import math

from pluvio import weather
from pluvio.plans import fill_state, history

from conftest import as_multiset


def test_prepared_row_count_laws(spark, small_dir):
    r = history.prepared_row_count(spark, small_dir).first()
    assert r.n_input >= r.n_accepted >= r.n_dense >= r.n_prepared >= r.n_yes
    assert r.n_prepared == history.prepare_training_rows(spark, small_dir).count()


def test_approximate_medians_within_rank_error(spark, small_dir):
    prepared = history.prepare_training_rows(spark, small_dir)
    approx = {
        (r.column_name, r.level, r.Location, r.Month): r.num_value
        for r in fill_state.approximate_median_levels(spark, small_dir).collect()
    }
    unit_to_col = {m.unit: m.column for m in weather.MEASUREMENTS}
    rows = prepared.select("Location", "Month", *unit_to_col.values()).collect()
    for (name, level, loc, month), value in list(approx.items())[:200]:
        col = unit_to_col[name]
        vals = sorted(
            r[col]
            for r in rows
            if r[col] is not None
            and (level == "global" or r.Month == month)
            and (level != "station_month" or r.Location == loc)
        )
        if not vals:
            assert value is None
            continue
        n = len(vals)
        ranks = [k + 1 for k, v in enumerate(vals) if v == value]
        assert ranks and min(abs(k - (n + 1) / 2) for k in ranks) <= 0.01 * n + 1


def test_publish_fill_state_replaces_only_its_version(spark, small_dir):
    n_first = fill_state.publish_fill_state(spark, small_dir).count()
    second = fill_state.publish_fill_state(spark, small_dir)
    assert n_first == second.count()
    versions = {r.model_version: r["count"] for r in second.groupBy("model_version").count().collect()}
    assert versions["refit-all"] == fill_state.fit_imputer_state(spark, small_dir).count()
    assert {"rain-2021-03", "rain-2022-01"} <= set(versions)


def test_stored_fill_state_fills_rows(spark, small_dir):
    fitted = fill_state.fit_imputer_state(spark, small_dir)
    stored = fill_state.stored_fill_state(spark, "accepted_stations")
    assert as_multiset(stored.collect()) == as_multiset(fitted.collect())
    prepared = history.prepare_training_rows(spark, small_dir)
    filled = fill_state.filled_training_rows(prepared, stored)
    assert filled.count() == prepared.count() and filled.where("MinTemp_degC is null").count() == 0
