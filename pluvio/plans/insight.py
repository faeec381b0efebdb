"""Looking into a saved model's work: which inputs moved a prediction, and whether inputs drift away from its training data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pluvio import weather
from pluvio.functions.encoding import nan_to_null
from pluvio.model import RainModel, feature_cols, raw_feature_cols
from pluvio.operators.mlp import Layers, sigmoid
from pluvio.plans.scoring import requests, with_month

# Which features each input makes: one, or the sine and cosine of a wind direction or the month.
SINGLE = len(weather.MEASUREMENTS) + 1
INPUT_FEATURES = [[i] for i in range(SINGLE)] + [[i, i + 1] for i in range(SINGLE, len(weather.FEATURE_NAMES), 2)]


def without_each_input(x: np.ndarray, layers: Layers, inputs: list[list[int]]) -> np.ndarray:
    """Network outputs for standardised rows (n, features): first as they are, then with each input at its mean, 0.

    Only the first layer sees the inputs, so its sums are worked out once, and
    an altered row takes off what the input added to them.
    """
    (w, b), *rest = layers
    sums = x @ w + b
    altered = np.stack([sums, *[sums - x[:, i] @ w[i] for i in inputs]], axis=1)
    h = np.maximum(altered, 0.0)
    for i, (w, b) in enumerate(rest):
        h = h @ w + b
        if i < len(rest) - 1:
            h = np.maximum(h, 0.0)
    return sigmoid(h[:, :, 0])


def _probabilities(layers: Layers):
    @F.arrow_udf(ArrayType(DoubleType()))
    def run(features: pa.Array) -> pa.Array:
        x = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(weather.FEATURE_NAMES))
        known = ~np.isnan(x).any(axis=1)
        found = without_each_input(x[known], layers, INPUT_FEATURES).ravel()
        width = len(INPUT_FEATURES) + 1
        ends = np.concatenate([[0], np.cumsum(known * width)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
        return pa.array(lists.to_pylist(), pa.list_(pa.float64()), mask=~known)

    return run


def explain_requests(submitted: DataFrame, model: RainModel) -> DataFrame:
    """One row per request row: its rain probability, and what it would be with one input at a time at its training mean.

    probability_without has one element for each of the 16 measurements, then
    RainToday, the three wind directions and the month. Both are null for rows
    that can't be scored.
    """
    features = F.array(*[F.coalesce(F.col(c), F.lit(float("nan"))) for c in feature_cols()])
    found = model.preprocess(submitted).select("request_id", _probabilities(model.rain_net)(features).alias("p"))
    return found.select("request_id", F.col("p")[0].alias("probability"), F.slice("p", 2, len(INPUT_FEATURES)).alias("probability_without"))


def explain_rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each input did to the rain probability of every request."""
    return explain_requests(requests(spark, data_dir), RainModel.from_tables(spark, data_dir))


def input_drift(submitted: DataFrame, model: RainModel) -> DataFrame:
    """Per arrival month (UTC) and network input: rows, the share without the input, and its mean shift.

    Inputs are taken as submitted: nothing is filled, and unknown text is
    missing. The shift is in standard deviations from the training mean, null
    if no row has the input. One pass aggregates all inputs of a month.
    """
    utc = F.to_utc_timestamp("received_at", F.current_timezone())
    rows = with_month(submitted).withColumns({c: nan_to_null(c) for c in weather.COLUMN_MEASUREMENTS})
    inputs = model.encode(rows.withColumn("arrival_month", F.trunc(utc, "month")))

    def shift(i: int, c: str) -> Column:
        return F.avg((F.col(c) - F.lit(model.means[i])) / F.lit(model.scales[i])).alias(f"shift{i}")

    columns = list(enumerate(raw_feature_cols()))
    wide = inputs.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"n{i}") for i, c in columns], *[shift(i, c) for i, c in columns]
    )
    cells = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(model.feature_names[i]).alias("feature"),
            "n_rows",
            (1 - F.col(f"n{i}") / F.col("n_rows")).alias("missing_share"),
            F.col(f"shift{i}").alias("mean_shift"),
        )
        for i, _ in columns
    ]
    return wide.select("arrival_month", F.inline(F.array(*cells)))


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far submitted requests lie from what the saved model was trained on."""
    return input_drift(requests(spark, data_dir), RainModel.from_tables(spark, data_dir))
