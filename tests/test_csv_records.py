"""Clients' CSV files: line breaks in cells, own columns, headers of different width."""

import csv

import pytest
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.model import RainModel
from pluvio.plans.uploads import score_csv_files
from pluvio.sources.csv_lines import number
from pluvio.sources.csv_records import read_csv_records
from pluvio.sources.tables import read_table

# Made-up cells that need quoting.
NOTES = ['plain', 'a, b', 'say "x"', 'two\nlines', 'two\r\nlines, "quoted"', ' padded ', '"', 'NA', '\n']


def _write(path, header, rows, line_end="\r\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=line_end).writerows([header, *rows, []])


def test_records_bind_by_name_and_keep_line_breaks(spark, tmp_path):
    _write(tmp_path / "a b.csv", ["﻿k", "note", "v"], [(i, n, i / 2) for i, n in enumerate(NOTES)])
    _write(tmp_path / "b.csv", ["own, too", "V", "k", "note"], [("x\ny", "NA", 100, "n"), ("", "1.5d", 101, "wrong"), ("few", 1)], "\n")
    rows, rejected, own = read_csv_records(spark, str(tmp_path), ["k", "v"], ["v"], {"k": "k", "v": "v", "V": "v"})
    assert own == ["note", "own, too"]
    found = {r.k: tuple(r)[1:] for r in rows.collect()}
    assert found == {str(i): (i / 2, n, None) for i, n in enumerate(NOTES)} | {"100": (None, "n", "x\ny")}
    assert sorted(r.reason for r in rejected.collect()) == ["field_count", "not_a_number"]
    with pytest.raises(ValueError, match="a%20b.csv lacks required column w|b.csv lacks required column w"):
        read_csv_records(spark, str(tmp_path), ["k", "w"], [], {"k": "k", "w": "w"})


def test_numbers_are_written_as_numbers(spark):
    cells = ["1.5", "-2", "+.5", "3.", "1e3", " 4 ", "1.5d", "1.5f", "0x10", "1,5", "", "NaN", "e3", "."]
    found = spark.createDataFrame([(c,) for c in cells], "c string").select(number(F.col("c"))).collect()
    assert [r[0] for r in found] == [1.5, -2.0, 0.5, 3.0, 1000.0, 4.0] + [None] * 8


def test_scored_files_give_own_columns_back_and_equal_table_scores(spark, small_dir, tmp_path):
    model = RainModel.from_tables(spark, small_dir)
    requests = read_table(spark, small_dir, "score_requests").limit(60).toPandas()
    text = lambda v: "" if v is None or v != v else v
    rows = [[text(r[c]) for c in weather.REQUEST_COLUMNS] + [r["request_id"], NOTES[i % len(NOTES)], 99] for i, r in requests.iterrows()]
    # An own column called Month must not be taken for the month of the date.
    _write(tmp_path / "a.csv", [*weather.REQUEST_UNIT_COLUMNS, "request_id", "note", "Month"], rows[:30])
    _write(tmp_path / "b.csv", [*weather.REQUEST_UNIT_COLUMNS, "request_id", "note", "Month"][::-1], [r[::-1] for r in rows[30:]], "\n")
    scored = score_csv_files(spark, str(tmp_path), model, "scored_for_a_test").toPandas()
    direct = model.score(spark.createDataFrame(requests, read_table(spark, small_dir, "score_requests").schema)).toPandas()
    key = lambda frame: sorted(tuple(map(str, r)) for r in frame[["request_id", *weather.PREDICTION_COLUMNS]].itertuples(index=False))
    assert key(scored) == key(direct)
    assert sorted(zip(scored["request_id"].astype(int), scored["note"], scored["Month"])) == sorted((r[-3], r[-2], "99") for r in rows)
    assert scored.columns.tolist() == [*weather.REQUEST_UNIT_COLUMNS, "Month", "note", "request_id", *weather.PREDICTION_COLUMNS]
