"""Jobs over submitted requests: checks, encodings, fills, and scoring with a saved model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.functions.encoding import (
    compass_degrees,
    cyclic_cos,
    cyclic_sin,
    degrees_cos,
    degrees_sin,
    iso_date,
    iso_month,
    yes_no,
)
from pluvio.model import RainModel, raw_feature_cols
from pluvio.session import BROADCAST_NARROW_ROW_LIMIT, broadcast_if_small, output_dir
from pluvio.sources.tables import read_table


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("Month", iso_month("Date"))


# ---- checks -------------------------------------------------------------------------------


def validate_requests(req: DataFrame, known_stations: DataFrame) -> DataFrame:
    """Flag each request: unknown station, bad date, bad wind, bad rain-today, missing count, repeated.

    ``known_stations`` has one column, Location. It is deduplicated and joined
    (broadcast when its checked size allows). Repeats are found with a count per
    request_id: an aggregation, then a join back on request_id.
    """
    stations = known_stations.select("Location").distinct().withColumn("_known", F.lit(True))
    stations = broadcast_if_small(stations, BROADCAST_NARROW_ROW_LIMIT)
    copies = req.groupBy("request_id").agg(F.count(F.lit(1)).alias("_copies"))
    points = list(weather.COMPASS_POINTS)
    bad_wind = F.lit(False)
    for w in weather.WIND_COLUMNS:
        bad_wind = bad_wind | (F.col(w).isNotNull() & ~F.col(w).isin(points))
    missing = sum(
        (F.when(F.col(c).isNull() | F.isnan(c), 1).otherwise(0) for c in weather.COLUMN_MEASUREMENTS),
        F.lit(0),
    )
    out = req.join(stations, on="Location", how="left").join(copies, on="request_id", how="left")
    return out.select(
        "request_id",
        F.col("_known").isNull().alias("unknown_station"),
        iso_date("Date").isNull().alias("bad_date"),
        bad_wind.alias("bad_wind"),
        (F.col("RainToday").isNotNull() & ~F.col("RainToday").isin("Yes", "No")).alias("bad_rain_today"),
        missing.cast("int").alias("missing_measurements"),
        (F.col("_copies") > 1).alias("repeated"),
        *[F.col(c).alias(f"_req_{c}") for c in req.columns if c != "request_id"],
    )


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every request; write the ones with a bad date, wind or rain-today to quarantine."""
    flags = validate_requests(requests(spark, data_dir), read_table(spark, data_dir, "observations"))
    bad = F.col("bad_date") | F.col("bad_wind") | F.col("bad_rain_today")
    quarantine = flags.where(bad).select(
        "request_id", *[F.col(c).alias(c[len("_req_"):]) for c in flags.columns if c.startswith("_req_")],
        "bad_date", "bad_wind", "bad_rain_today",
    )
    quarantine.write.mode("overwrite").parquet(output_dir(spark, "quarantine_requests"))
    return flags.select(
        "request_id", "unknown_station", "bad_date", "bad_wind", "bad_rain_today", "missing_measurements", "repeated"
    )


def dedupe_requests(req: DataFrame) -> DataFrame:
    """One row per request_id with its copy count; copies are identical, so any one represents it."""
    return req.groupBy("request_id").agg(
        F.first("received_at").alias("received_at"),
        F.first("Date").alias("Date"),
        F.first("Location").alias("Location"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )


def dedupe_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse resubmitted requests: one row per request_id with its copy count."""
    return dedupe_requests(requests(spark, data_dir))


# ---- encodings ------------------------------------------------------------------------------


def wind_cyclic_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """sin and cos of each submitted wind direction's compass angle (unfilled)."""
    req = requests(spark, data_dir)
    cols = []
    for w in weather.WIND_COLUMNS:
        deg = compass_degrees(w)
        cols += [degrees_sin(deg).alias(f"{w}_sin"), degrees_cos(deg).alias(f"{w}_cos")]
    return req.select("request_id", *cols)


def month_cyclic_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of each request's ISO date, and its sin and cos on a 12-month circle."""
    req = with_month(requests(spark, data_dir))
    return req.select(
        "request_id",
        F.col("Month").cast("int").alias("Month"),
        cyclic_sin("Month", 12.0).alias("Month_sin"),
        cyclic_cos("Month", 12.0).alias("Month_cos"),
    )


def yes_no_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """RainToday as 1 (exactly Yes), 0 (exactly No) or null."""
    return requests(spark, data_dir).select("request_id", yes_no("RainToday").alias("rain_today"))


# ---- fills and features -----------------------------------------------------------------


def impute_numeric_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 measurements of every request, missing ones filled from the saved medians."""
    model = RainModel.from_tables(spark, data_dir)
    filled = model.fill(with_month(requests(spark, data_dir)))
    return filled.select("request_id", *weather.COLUMN_MEASUREMENTS)


def impute_categorical_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind directions and RainToday of every request, nulls filled from the saved modes."""
    model = RainModel.from_tables(spark, data_dir)
    filled = model.fill(with_month(requests(spark, data_dir)))
    return filled.select("request_id", *weather.CATEGORICAL_COLUMNS)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 unscaled network inputs of every filled request, in saved order."""
    model = RainModel.from_tables(spark, data_dir)
    enc = model.encode(model.fill(with_month(requests(spark, data_dir))))
    return enc.select("request_id", F.array(*raw_feature_cols()).alias("features"))


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 standardised network inputs of every request."""
    model = RainModel.from_tables(spark, data_dir)
    pre = model.preprocess(requests(spark, data_dir))
    return pre.select("request_id", F.array(*[f"_f{i}" for i in range(25)]).alias("features"))


# ---- scoring --------------------------------------------------------------------------------

SCORED_REQUEST_COLUMNS = ["request_id", "received_at"] + weather.REQUEST_COLUMNS


def score_requests(spark: SparkSession, data_dir: str, version: str = weather.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Every request with the three predictions of ``version`` (no write)."""
    model = RainModel.from_tables(spark, data_dir, version)
    return model.score(requests(spark, data_dir), keep_columns=SCORED_REQUEST_COLUMNS)


# Timestamps keep their microseconds and zone in the CSV text.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_scored_csv(scored: DataFrame, path: str) -> DataFrame:
    """Write scored rows as CSV with a header, replacing earlier output; return them read back."""
    opts = {
        "header": True,
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        # Keep padded text (" NE", "Corvanna ") exactly as submitted.
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    scored.write.mode("overwrite").options(**opts).csv(path)
    return scored.sparkSession.read.schema(scored.schema).options(**opts).csv(path)


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the saved model and write the scored rows as CSV."""
    return write_scored_csv(score_requests(spark, data_dir), output_dir(spark, "scored_requests_csv"))


def predictions_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Just the three predictions of every request, one row each."""
    return score_requests(spark, data_dir).select(weather.PRED_AMOUNT, weather.PRED_PROB, weather.PRED_LABEL)


def prediction_summary_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month of the scored requests: volume, scored rows, mean amount, rain share."""
    scored = with_month(score_requests(spark, data_dir))
    is_scored = F.col(weather.PRED_AMOUNT).isNotNull()
    return scored.groupBy("Location", "Month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.when(is_scored, 1).otherwise(0)).cast("bigint").alias("scored"),
        F.avg(F.when(is_scored, F.col(weather.PRED_AMOUNT))).alias("mean_amount"),
        F.avg(F.when(is_scored, F.when(F.col(weather.PRED_LABEL) == "Yes", 1.0).otherwise(0.0))).alias("yes_share"),
    ).select("Location", F.col("Month").cast("int").alias("Month"), "n_rows", "scored", "mean_amount", "yes_share")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: how often two saved versions disagree on the label, and how far amounts move.

    Both versions are scored in the same pass over the requests (two UDF
    evaluations per row), so no join of scored outputs is needed.
    """
    versions = [r["model_version"] for r in read_table(spark, data_dir, "model_runs").select("model_version").orderBy("model_version").collect()]
    if len(versions) != 2:
        raise ValueError(f"expected two saved model versions, found {len(versions)}")
    req = requests(spark, data_dir)
    a = RainModel.from_tables(spark, data_dir, versions[0])
    b = RainModel.from_tables(spark, data_dir, versions[1])
    raw = req.columns
    tagged = req.select(*[F.col(c).alias(f"_raw_{c}") for c in raw], *raw)
    pa = a.predict(tagged).select(
        *[F.col(f"_raw_{c}").alias(c) for c in raw],
        F.col("_amount").alias("_a_amount"),
        F.col("_prob").alias("_a_prob"),
    )
    pa = pa.withColumn("_a_label", F.col("_a_prob") >= F.lit(a.threshold))
    both = b.predict(pa).select(
        "Location", "_a_amount", "_a_prob", "_a_label", F.col("_amount").alias("_b_amount"), F.col("_prob").alias("_b_prob")
    )
    both = both.withColumn("_b_label", F.col("_b_prob") >= F.lit(b.threshold))
    ok = F.col("_a_prob").isNotNull() & F.col("_b_prob").isNotNull() & F.col("_a_amount").isNotNull() & F.col("_b_amount").isNotNull()
    return both.groupBy("Location").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("both_scored"),
        F.sum(F.when(ok & (F.col("_a_label") != F.col("_b_label")), 1).otherwise(0)).cast("bigint").alias("label_changes"),
        F.avg(F.when(ok, F.abs(F.col("_a_amount") - F.col("_b_amount")))).alias("mean_abs_amount_change"),
    )


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model to a folder, load it back, and score every request with the loaded copy."""
    path = output_dir(spark, os.path.join("models", weather.DEFAULT_MODEL_VERSION))
    RainModel.from_tables(spark, data_dir).save(spark, path)
    loaded = RainModel.load(spark, path)
    scored = loaded.score(requests(spark, data_dir), keep_columns=["request_id"])
    return scored


def score_arrival_day(spark: SparkSession, data_dir: str, day, out_path: str, model: RainModel | None = None) -> None:
    """Score the requests received on ``day`` (UTC) and replace that day's output partition."""
    model = model or RainModel.from_tables(spark, data_dir)
    req = requests(spark, data_dir).withColumn("arrival_day", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())))
    day_rows = req.where(F.col("arrival_day") == F.lit(day).cast("date"))
    scored = model.score(day_rows, keep_columns=["request_id", "received_at", "arrival_day", "Date", "Location"])
    scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(out_path)


def score_requests_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests one arrival day at a time into day partitions; a rerun replaces its day.

    For a backfill every day is written in one job: dynamic partition
    overwrite replaces exactly the days present in the input, which is the
    same as running each day on its own. Rows are range-partitioned by
    (arrival_day, request_id): tasks get equal shares of rows and write
    contiguous runs of days in parallel, and a busy day spreads over several
    tasks instead of landing in one. The returned frame is
    the scored rows as written (re-listing thousands of day folders to read
    them back is left to the table's readers).
    """
    out_path = output_dir(spark, "scored_by_arrival_day")
    model = RainModel.from_tables(spark, data_dir)
    req = requests(spark, data_dir).withColumn("arrival_day", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())))
    scored = model.score(req, keep_columns=["request_id", "received_at", "arrival_day", "Date", "Location"])
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = scored.repartitionByRange(n_parts, "arrival_day", "request_id")
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(out_path)
    return scored.select(
        "request_id", "received_at", F.col("arrival_day").cast("date"), "Date", "Location",
        *weather.PREDICTION_COLUMNS,
    )
