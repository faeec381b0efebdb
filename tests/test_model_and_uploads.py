import os

import pytest
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.model import RainModel
from pluvio.plans.uploads import bind_upload_lines
from pluvio.sources.csv_lines import read_csv_files
from pluvio.sources.tables import read_table

from conftest import as_multiset


def test_save_and_load_give_the_same_scores(spark, small_dir, tmp_path):
    model = RainModel.from_tables(spark, small_dir)
    req = read_table(spark, small_dir, "score_requests")
    before = model.score(req, keep_columns=["request_id"]).collect()
    path = str(tmp_path / "model")
    model.save(spark, path)
    after = RainModel.load(spark, path).score(req, keep_columns=["request_id"]).collect()
    assert as_multiset(before) == as_multiset(after)
    assert len(before) == req.count()


def test_scoring_keeps_rows_and_nulls_unscoreable(spark, small_dir):
    model = RainModel.from_tables(spark, small_dir)
    req = read_table(spark, small_dir, "score_requests")
    scored = model.score(req)
    assert scored.count() == req.count()
    bad = scored.where(F.col("pred_RainTomorrow_prob").isNull() != F.col("pred_RainTomorrow").isNull()).count()
    assert bad == 0
    assert scored.where(F.col("pred_RainfallTomorrow_mm") < 0).count() == 0


def test_upload_lines_bind_by_header_name(spark):
    # Made-up upload text for the test: a reordered training-name header with a
    # byte-order mark, a missing-value token, and a line missing its last field.
    header = "\ufeffLocation,Date,MinTemp,MaxTemp,Rainfall,Evaporation,Sunshine,WindGustDir,WindGustSpeed,WindDir9am,WindDir3pm,WindSpeed9am,WindSpeed3pm,Humidity9am,Humidity3pm,Pressure9am,Pressure3pm,Cloud9am,Cloud3pm,Temp9am,Temp3pm,RainToday"
    good = "Corvanna,2020-01-02,1.5,20.0,NA,4.0,5.0,N,30.0,E,W,10.0,12.0,50.0,40.0,1010.0,1008.0,3.0,4.0,10.0,18.0,No"
    short = good.rsplit(",", 1)[0]
    lines = spark.createDataFrame([(1, 1, header), (1, 2, good), (1, 3, short)], "upload_id long, line_no int, line string")
    rows, rejected = bind_upload_lines(lines)
    r = rows.first()
    assert (r.Location, r.Date, r.MinTemp_degC, r.RainfallToday_mm, r.RainToday) == ("Corvanna", "2020-01-02", 1.5, None, "No")
    assert [(x.line_no, x.reason) for x in rejected.collect()] == [(3, "field_count")]


def test_upload_lines_with_quotes_and_faults(spark):
    # Made-up upload text for the test: quoted cells, a column of the client's own, and broken files.
    names = weather.REQUEST_RAW_COLUMNS
    header = ",".join([*names, '"my, ""note"""'])
    numbers = ["1"] * (len(names) - 2)
    line = lambda place, first="1", last="x": ",".join(['"2020-01-02"', place, first, *numbers[1:], last])
    rows = [
        (1, 1, header), (1, 2, line('"A, ""B"""')), (1, 3, line("C", last='"x,y"')), (1, 4, line("D", first="few")), (1, 5, line("E") + ","),
        (2, 1, header + ",Date"), (2, 2, line("F") + ",x"), (3, 1, header.replace("MinTemp", "Min")), (3, 2, line("G")), (4, 2, line("H")),
    ]
    good, rejected = bind_upload_lines(spark.createDataFrame(rows, "upload_id long, line_no int, line string"))
    assert sorted((r.Location, r.Date, r.MinTemp_degC) for r in good.collect()) == [('A, "B"', "2020-01-02", 1.0), ("C", "2020-01-02", 1.0)]
    assert {(r.upload_id, r.line_no): r.reason for r in rejected.collect()} == {
        (1, 4): "not_a_number", (1, 5): "field_count", (2, 2): "repeated_column", (3, 2): "missing_column", (4, 2): "no_header",
    }


def test_csv_files_bind_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('v,k,own\n1.5,"x, y",z\nNA, k ,\n')
    (tmp_path / "b.csv").write_text("k,v\nv,2\n")
    rows = read_csv_files(spark, str(tmp_path), ["k", "v"], ["v"]).collect()
    assert as_multiset(rows) == as_multiset([("x, y", 1.5), (" k ", None), ("v", 2.0)])
    with pytest.raises(ValueError, match="required column w"):
        read_csv_files(spark, str(tmp_path), ["k", "w"], [])


def test_scoring_accepts_history_and_unit_names(spark, small_dir):
    model = RainModel.from_tables(spark, small_dir)
    req = read_table(spark, small_dir, "score_requests")
    by_raw = req.withColumnsRenamed({m.column: m.raw for m in weather.MEASUREMENTS})
    by_unit = req.withColumnsRenamed({m.column: m.unit for m in weather.MEASUREMENTS})
    keep = ["request_id", "pred_RainTomorrow_prob"]
    base = as_multiset(model.score(req).select(*keep).collect())
    assert as_multiset(model.score(by_raw).select(*keep).collect()) == base
    assert as_multiset(model.score(by_unit).select(*keep).collect()) == base


def test_preset_matches_saved_runs(spark, small_dir):
    for run in read_table(spark, small_dir, "model_runs").collect():
        assert list(run.feature_names) == weather.FEATURE_NAMES
        assert {c.point: c.degrees for c in run.compass} == weather.COMPASS
        assert list(run.locations) == weather.STATIONS


def test_scored_csv_round_trip_keeps_values(spark, data_root):
    from pluvio.plans import scoring

    odd = os.path.join(data_root, "odd")
    written = scoring.batch_score_requests(spark, odd).collect()
    direct = scoring.score_requests(spark, odd).collect()
    assert as_multiset(written) == as_multiset(direct)


def test_a_csv_line_is_split_once(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("k,v\nx,1\n")
    read_csv_files(spark, str(tmp_path), ["k", "v"], ["v"]).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("split(") == 1
