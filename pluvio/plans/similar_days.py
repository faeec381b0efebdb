"""Earlier days that resemble a request, and the rain that followed them: evidence beside a prediction."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.functions.encoding import iso_date, nan_to_null
from pluvio.model import RainModel, feature_cols
from pluvio.operators.prepare import drop_sparse_rows, drop_unlabelled, history_order, to_column_names, with_parsed_date
from pluvio.operators.series import attach_next, nulls_last_key
from pluvio.plans.history import observations
from pluvio.plans.scoring import requests, with_month
from pluvio.session import BROADCAST_ROW_LIMIT, broadcast_if_small, checkpoint

DAYS = 5
BLOCK_REQUESTS = 20_000  # requests of one station and month that a task compares
DIFFERENCES = 1 << 22  # differences between features held at once
FOUND = "request_id long, days array<int>, distances array<double>, mean_rain_mm double, rain_share double"


def labelled_days(history: DataFrame) -> DataFrame:
    """The last row of each station and date, where it is complete enough and both targets are known.

    Tomorrow's amount is that of the first row of the station's next date, so
    rows that repeat a date are reduced before the dates are put in order.
    """
    rows = with_parsed_date(history)
    order = nulls_last_key(history_order(rows))
    days = rows.groupBy("Location", "Date", "parsed_date").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("Location", "Date", "parsed_date")]), order).alias("last"),
        F.min_by(nan_to_null("Rainfall"), order).alias("first_amount"),
    )
    following = attach_next(days, "Location", [F.col("parsed_date")], {"RainfallTomorrow": F.col("first_amount")}, F.trunc("parsed_date", "month"))
    # Stored before the filters: the optimizer would copy the expressions of all columns into them.
    rows = checkpoint(following.select("Location", "Date", "parsed_date", "last.*", "RainfallTomorrow"))
    return to_column_names(drop_unlabelled(drop_sparse_rows(rows)))


def _with_features(rows: DataFrame, model: RainModel, *kept: Column | str) -> DataFrame:
    """``kept`` columns and the standardised features of the rows whose features can all be formed.

    The features are stored before the filter reads them; otherwise the
    optimizer copies their long expressions into it, many times over.
    """
    formed = checkpoint(model.preprocess(rows).select(*kept, F.array(*feature_cols()).alias("features")))
    return formed.where(F.forall("features", lambda x: x.isNotNull()))


def _nearest_days(asked: pd.DataFrame, past: pd.DataFrame) -> pd.DataFrame:
    """The nearest earlier days of each request, all of one station and calendar month."""
    past = past.sort_values("past_day", ascending=False)  # a stable sort by distance then puts later days first
    day, mm, rained = (past[c].to_numpy() for c in ("past_day", "mm", "rained"))
    features = np.stack(past["features"].to_numpy()) if len(past) else np.zeros((0, len(weather.FEATURE_NAMES)))
    step = max(1, DIFFERENCES // max(1, features.size))
    rows = []
    for at in range(0, len(asked), step):
        part = asked.iloc[at : at + step]
        away = np.sqrt(((np.stack(part["features"].to_numpy())[:, None] - features[None]) ** 2).sum(axis=2))
        away[day[None] >= part["day"].to_numpy()[:, None]] = np.inf
        nearest = np.argsort(away, axis=1, kind="stable")[:, :DAYS]
        for request, distance, near in zip(part["request_id"], away, nearest, strict=True):
            near = near[np.isfinite(distance[near])]
            means = (mm[near].mean(), rained[near].mean()) if len(near) else (None, None)
            rows.append((request, day[near], distance[near], *means))
    return pd.DataFrame(rows, columns=["request_id", "days", "distances", "mean_rain_mm", "rain_share"])


def compare_with_past_days(submitted: DataFrame, history: DataFrame, model: RainModel) -> DataFrame:
    """Each request_id once, with the ``DAYS`` most similar earlier days of its station and calendar month.

    Days are compared by the distance between standardised features; among
    equal distances the later day comes first. Requests with a missing feature
    are left out, those without any earlier day have empty lists and null means.

    A station has at most 31 days a month and year, so the past of one station
    and month is small however long the tables are. Its requests may be many:
    they are dealt into blocks, and each block meets a copy of that past.
    """
    once = submitted.groupBy("request_id").agg(F.first(F.struct(*weather.REQUEST_COLUMNS)).alias("r")).select("request_id", "r.*")
    day = F.unix_date(iso_date("Date"))
    asked = _with_features(with_month(once), model, "request_id", "Location", "Month", day.alias("day"))
    blocks = asked.groupBy("Location", "Month").agg(F.ceil(F.count("*") / BLOCK_REQUESTS).cast("int").alias("blocks"))
    blocks = broadcast_if_small(checkpoint(blocks), BROADCAST_ROW_LIMIT)

    days = labelled_days(history).withColumnsRenamed({weather.TARGET_AMOUNT: "mm", weather.TARGET_LABEL: "label"})
    rained = F.when(F.col("label") == "Yes", 1.0).otherwise(0.0).alias("rained")
    past = _with_features(days, model, "Location", "Month", F.unix_date("parsed_date").alias("past_day"), "mm", rained)

    place = ["Location", "Month", "block"]
    dealt = asked.join(blocks, (asked["Location"].eqNullSafe(blocks["Location"])) & (asked["Month"] == blocks["Month"])).select(
        asked["*"], F.pmod(F.xxhash64("request_id"), "blocks").cast("int").alias("block")
    )
    copies = past.join(blocks, ["Location", "Month"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    found = dealt.groupBy(*place).cogroup(copies.groupBy(*place)).applyInPandas(_nearest_days, FOUND)
    return found.select(
        "request_id", F.transform("days", F.date_from_unix_date).alias("past_dates"), "distances", "mean_rain_mm", "rain_share"
    )


def similar_past_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request the five most similar earlier days at its station, and what rain followed them."""
    return compare_with_past_days(requests(spark, data_dir), observations(spark, data_dir), RainModel.from_tables(spark, data_dir))
