"""Making use of submitted requests: repairing those that could not be scored, and adding their days to the history."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.functions.encoding import ISO_DATE_PATTERN, iso_date, nan_to_null
from pluvio.model import RainModel, feature_cols
from pluvio.plans.history import observations
from pluvio.plans.scoring import requests
from pluvio.session import BROADCAST_NARROW_ROW_LIMIT, broadcast_if_small, output_dir

REPAIRED = ["Date", *weather.WIND_COLUMNS, "RainToday"]


def _upper(text: Column) -> Column:
    """Text without the spaces around it, a to z in upper case."""
    return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)


def repaired_texts() -> dict[str, Column]:
    """The date, wind and rain-today columns of a request, odd spellings put right; what stays unknown is null."""
    date = F.trim(F.col("Date"))
    day_first = F.when(date.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(date, "dd/MM/yyyy"))
    winds = {c: F.when(_upper(F.col(c)).isin(weather.COMPASS_POINTS), _upper(F.col(c))) for c in weather.WIND_COLUMNS}
    rain = _upper(F.col("RainToday"))
    return {
        "Date": F.date_format(F.coalesce(F.when(date.rlike(ISO_DATE_PATTERN), F.try_to_date(date, "yyyy-MM-dd")), day_first), "yyyy-MM-dd"),
        **winds,
        "RainToday": F.when(rain == "YES", "Yes").when(rain == "NO", "No"),
    }


def repair_requests(submitted: DataFrame, model: RainModel) -> DataFrame:
    """Each request_id that the model can't score as it came, repaired and scored.

    Whether a request can be scored shows in its features, so the networks run
    only on repaired ones. Those that still lack a date get no predictions.
    """
    once = submitted.groupBy("request_id").agg(*[F.first(c).alias(c) for c in weather.REQUEST_COLUMNS])
    unscored = F.exists(F.array(*feature_cols()), lambda x: x.isNull())
    ids = model.preprocess(once).where(unscored).select("request_id")
    repaired = once.join(ids, "request_id", "left_semi").withColumns(repaired_texts())
    return model.score(repaired, keep_columns=["request_id", *REPAIRED])


def repair_unscored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that had to stay without predictions, repaired and scored after all."""
    return repair_requests(requests(spark, data_dir), RainModel.from_tables(spark, data_dir))


def extend_history(history: DataFrame, submitted: DataFrame) -> DataFrame:
    """All rows of ``history``, and one for each station-day that only requests know.

    Requests count if their station is in the history and their date is an ISO
    date. The latest request gives the whole row. Its RainTomorrow comes from
    what the extended history says of the next calendar day, null where that is
    unknown or disputed.
    """
    known = history.select("Location").distinct()
    valid = submitted.where(iso_date("Date").isNotNull()).join(broadcast_if_small(known, BROADCAST_NARROW_ROW_LIMIT), "Location", "left_semi")
    latest = F.max_by(F.struct(*weather.REQUEST_COLUMNS[2:]), F.struct("received_at", "request_id")).alias("row")
    fresh = valid.groupBy("Location", "Date").agg(latest).join(history.select("Location", "Date"), ["Location", "Date"], "left_anti")
    fresh = fresh.select("Location", "Date", "row.*").withColumnsRenamed({m.column: m.raw for m in weather.MEASUREMENTS})

    said = history.select("Location", "Date", "RainToday").unionByName(fresh.select("Location", "Date", "RainToday"))
    days = said.groupBy("Location", "Date").agg(F.max(F.col("RainToday") == "Yes").alias("yes"), F.max(F.col("RainToday") == "No").alias("no"))
    before = days.select("Location", F.date_format(F.date_sub(iso_date("Date"), 1), "yyyy-MM-dd").alias("Date"), F.when(F.col("yes") != F.col("no"), F.when(F.col("yes"), "Yes").otherwise("No")).alias(weather.TARGET_LABEL))
    added = fresh.join(before, ["Location", "Date"], "left")
    both = history.select(weather.HISTORY_COLUMNS).unionByName(added.select(weather.HISTORY_COLUMNS))
    return both.withColumns({c: nan_to_null(c) for c in weather.RAW_MEASUREMENTS})


def extend_history_with_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station history with the days that clients submitted, stored as a table that training jobs can read."""
    path = os.path.join(output_dir(spark, "extended_history"), "observations.parquet")
    extend_history(observations(spark, data_dir), requests(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
