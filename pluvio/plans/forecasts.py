"""Forecasts in use: the coming day at every station, and what came of earlier forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.functions.encoding import nan_to_null
from pluvio.model import RainModel
from pluvio.operators.prepare import history_order, with_parsed_date
from pluvio.operators.series import attach_next, nulls_last_key
from pluvio.plans.history import observations
from pluvio.plans.scoring import requests


def latest_rows(history: DataFrame) -> DataFrame:
    """The last row of each station, in the order that the next-row target uses."""
    rows = with_parsed_date(history)
    last = F.max_by(F.struct(*rows.columns), nulls_last_key(history_order(rows)))
    return rows.groupBy("Location").agg(last.alias("last")).select("last.*")


def forecast_coming_day(history: DataFrame, model: RainModel) -> DataFrame:
    """One row per station: the day of its latest row, the day after it, and the forecast for that day.

    The latest row counts however sparse it is. Stations that the model does
    not know get the fill values of the month, or the overall ones.
    """
    scored = model.score(latest_rows(history).drop("Month", weather.TARGET_LABEL), keep_columns=["Location", "parsed_date"])
    return scored.select(
        "Location", F.col("parsed_date").alias("observed_date"), F.date_add("parsed_date", 1).alias("forecast_date"), *weather.PREDICTION_COLUMNS
    )


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coming day's rain at every station of the history."""
    return forecast_coming_day(observations(spark, data_dir), RainModel.from_tables(spark, data_dir))


def recorded_outcomes(history: DataFrame) -> DataFrame:
    """One row per station and date: the amount on the station's next recorded date, and the recorded label.

    Rows that repeat a station's date are reduced to their first amount and
    their last label before the dates are put in order, so that a date is one
    row in the window, however often it was recorded.
    """
    rows = with_parsed_date(history)
    order = nulls_last_key(history_order(rows))
    days = rows.groupBy("Location", "Date", "parsed_date").agg(
        F.min_by(nan_to_null("Rainfall"), order).alias("amount"), F.max_by(weather.TARGET_LABEL, order).alias("label")
    )
    following = attach_next(days, "Location", [F.col("parsed_date")], {"next_amount": F.col("amount")}, F.trunc("parsed_date", "month"))
    return following.select(
        "Location", "Date", F.col("next_amount").alias(f"actual_{weather.TARGET_AMOUNT}"), F.col("label").alias(f"actual_{weather.TARGET_LABEL}")
    )


def compare_with_outcomes(submitted: DataFrame, history: DataFrame, model: RainModel) -> DataFrame:
    """Each request_id once, with its predictions and what its station recorded for the next day.

    Copies of a request are reduced to one before they meet the history, and
    station-days as well (see ``recorded_outcomes``), so repeats add no rows.
    Location and Date must agree as texts; without a match outcomes are null.
    """
    once = submitted.groupBy("request_id").agg(*[F.first(c).alias(c) for c in weather.REQUEST_COLUMNS])
    scored = model.score(once, keep_columns=["request_id", "Location", "Date"])
    return scored.join(recorded_outcomes(history), ["Location", "Date"], "left").select(
        "request_id", "Location", "Date", *weather.PREDICTION_COLUMNS, f"actual_{weather.TARGET_AMOUNT}", f"actual_{weather.TARGET_LABEL}"
    )


def verify_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's predictions beside the rain that its station went on to record."""
    return compare_with_outcomes(requests(spark, data_dir), observations(spark, data_dir), RainModel.from_tables(spark, data_dir))
