"""Training, oversampling and upload jobs, held to what must be true of their results."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.plans import evaluation, fill_state, scoring, training, uploads
from pluvio.plans.history import prepare_all_station_rows, prepare_training_rows
from pluvio.session import output_dir
from pluvio.sources.tables import read_table


@pytest.fixture(scope="module")
def history_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def prepared(spark, history_dir):
    return prepare_training_rows(spark, history_dir)


def test_standardised_features_have_mean_0_and_deviation_1(spark, history_dir, prepared):
    rows = training.training_features(spark, history_dir).toPandas()
    x = np.stack(rows["features"])
    assert len(x) == prepared.count() and rows["label"].sum() == prepared.where("RainTomorrow = 'Yes'").count()
    assert np.allclose(x.mean(0), 0, atol=1e-9) and all(np.isclose(s, 1) or s == 0 for s in x.std(0))
    scaler = training.fit_scaler(spark, history_dir).orderBy("position").collect()
    assert [r.feature for r in scaler] == weather.FEATURE_NAMES and all(r.scale > 0 for r in scaler)


def test_oversampling_balances_the_labels(spark, history_dir, prepared):
    n = {(r.label, r.synthetic): r["count"] for r in training.smote_oversample(spark, history_dir).groupBy("label", "synthetic").count().collect()}
    assert n[0, False] + n[1, False] == prepared.count() and n[1, False] + n[1, True] == n[0, False] and (0, True) not in n


def test_embeddings_are_balanced_between_true_neighbours(spark, small_dir):
    rows = training.embedding_rows(spark, small_dir).where("label = 0").toPandas()
    x, ids = np.stack(rows["embedding"]), rows["vec_id"].to_numpy()
    away = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    np.fill_diagonal(away, np.inf)
    found = training.minority_neighbours(spark, small_dir).toPandas()
    for i, part in found.groupby("vec_id"):
        order = np.lexsort((ids, away[ids == i][0]))[: min(5, len(ids) - 1)]
        assert part.sort_values("neighbour_rank")["neighbour_id"].tolist() == ids[order].tolist()
    counts = {bool(r[0]): r[1] for r in training.embeddings_smote(spark, small_dir).groupBy(F.col("label") == 0).count().collect()}
    assert counts[True] == counts[False]
    (recall,) = training.approximate_smote_recall(spark, small_dir).collect()
    assert recall.n_synthetic == training.approximate_smote(spark, small_dir).count() == counts[True] - len(ids) and recall.recall >= 0.9


def test_every_upload_line_is_a_row_or_rejected(spark, small_dir):
    rows = uploads.parse_upload_lines(spark, small_dir)
    rejected = spark.read.parquet(output_dir(spark, "quarantine_upload_lines"))
    lines = read_table(spark, small_dir, "request_uploads").where("line_no > 1")
    keys = ["upload_id", "line_no"]
    both = rows.select(keys).union(rejected.select(keys))
    assert both.count() == lines.count() == both.distinct().join(lines, keys).count()
    scored = uploads.score_uploaded_csv(spark, small_dir)
    assert scored.select(keys).exceptAll(rows.select(keys)).isEmpty() and scored.count() == rows.count()


def test_calibration_and_plain_predictions_cover_all_scored_rows(spark, small_dir):
    plain = scoring.predictions_only(spark, small_dir)
    assert plain.columns == weather.PREDICTION_COLUMNS and plain.count() == read_table(spark, small_dir, "score_requests").count()
    tenths = evaluation.probability_calibration(spark, small_dir)
    assert 0 < tenths.count() <= 10


def test_the_state_of_all_stations_has_a_level_for_each(spark, small_dir):
    state = fill_state.fit_imputer_state_all_stations(spark, small_dir)
    stations = prepare_all_station_rows(spark, small_dir).select("Location").distinct().count()
    assert state.where("level = 'station_month'").select("Location").distinct().count() == stations
    assert state.where("level = 'global'").count() == 20
