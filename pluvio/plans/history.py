"""Jobs over the station history: preparation stages and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio import weather
from pluvio.functions.encoding import nan_to_null
from pluvio.operators.prepare import (
    drop_sparse_rows as drop_sparse,
)
from pluvio.operators.prepare import (
    drop_unlabelled,
    history_order,
    keep_values,
    non_missing_count,
    prepare_history,
    sparse_row_cells,
    with_next_rainfall,
    with_parsed_date,
)
from pluvio.operators.series import attach_next
from pluvio.session import checkpoint
from pluvio.sources.tables import read_table


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows of the six accepted stations (see ``prepare_history``).

    Checkpointed: the rows feed fitting, filling and scoring jobs, and a
    short lineage keeps those plans small and recovery cheap.
    """
    return checkpoint(prepare_history(observations(spark, data_dir), weather.STATIONS))


def prepare_all_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows of every station of the history (checkpointed)."""
    return checkpoint(prepare_history(observations(spark, data_dir), None))


def all_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training rows of every station, in the column order of the history, with target and month."""
    columns = [*weather.REQUEST_COLUMNS, weather.TARGET_LABEL, weather.TARGET_AMOUNT, "Month"]
    return prepare_history(observations(spark, data_dir), None).select(*columns)


def allowlist_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of the accepted stations only, unchanged, copies kept."""
    return keep_values(observations(spark, data_dir), "Location", weather.STATIONS)


def next_row_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-day with the rainfall of its station's next recorded row."""
    rows = with_next_rainfall(with_parsed_date(observations(spark, data_dir)))
    return rows.select("Location", "Date", nan_to_null("Rainfall").alias("Rainfall"), "RainfallTomorrow")


def date_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day's date parsed from ISO text, and its calendar month."""
    return with_parsed_date(observations(spark, data_dir)).select(
        "Location", "Date", "parsed_date", F.col("Month").cast("int").alias("Month")
    )


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with at least 12 of their 25 cells present (target and month included)."""
    rows = with_next_rainfall(with_parsed_date(observations(spark, data_dir)))
    return drop_sparse(rows).select("Location", "Date", F.col("non_missing").cast("int"))


def drop_unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose tomorrow label and tomorrow amount are both known."""
    rows = with_next_rainfall(with_parsed_date(observations(spark, data_dir)))
    return drop_unlabelled(rows).select("Location", "Date", "RainTomorrow", "RainfallTomorrow")


def prepared_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each preparation stage, counted in one pass over the history."""
    rows = with_next_rainfall(with_parsed_date(observations(spark, data_dir)))
    cells = sparse_row_cells()
    accepted = F.col("Location").isin(weather.STATIONS)
    dense = accepted & (non_missing_count(rows, cells) >= len(cells) // 2)
    labelled = dense & F.col("RainTomorrow").isNotNull() & nan_to_null("RainfallTomorrow").isNotNull()
    yes = labelled & (F.col("RainTomorrow") == "Yes")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return rows.agg(
        F.count(F.lit(1)).alias("n_input"),
        n(accepted).alias("n_accepted"),
        n(dense).alias("n_dense"),
        n(labelled).alias("n_prepared"),
        n(yes).alias("n_yes"),
    )


def repeated_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days recorded more than once, with how many distinct versions they have.

    Two aggregations: copies collapse per distinct row first (map-side), then
    rows are counted per station-day, so a heavily repeated day costs little.
    """
    obs = observations(spark, data_dir).where(F.col("Date").isNotNull())
    per_version = obs.groupBy(*weather.HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_version.groupBy("Location", "Date").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_day.where(F.col("n_rows") > 1).withColumn("conflicting", F.col("versions") > 1)


def next_row_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how often the next row is the next day, the same day, or further."""
    rows = with_parsed_date(observations(spark, data_dir))
    paired = attach_next(
        rows,
        key="Location",
        order=history_order(rows),
        values={"next_date": F.col("parsed_date")},
        chunk=F.trunc("parsed_date", "month"),
    )
    is_pair = F.col("has_next") & F.col("parsed_date").isNotNull() & F.col("next_date").isNotNull()
    d = F.when(is_pair, F.datediff("next_date", "parsed_date"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return paired.groupBy("Location").agg(
        n(is_pair).alias("pairs"),
        n(d == 1).alias("next_day"),
        n(d == 0).alias("same_day"),
        n(d > 1).alias("gaps"),
        F.max(d).cast("int").alias("max_gap_days"),
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and column: rows, null cells, NaN cells and the missing share."""
    obs = observations(spark, data_dir)
    numeric = {f.name for f in obs.schema.fields if isinstance(f.dataType, T.DoubleType)}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(weather.HISTORY_COLUMNS):
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"z{i}"))
        nan = F.isnan(F.col(c)) if c in numeric else F.lit(False)
        aggs.append(F.sum(F.when(nan, 1).otherwise(0)).cast("bigint").alias(f"q{i}"))
    wide = obs.groupBy("Location").agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").alias("nulls"), F.col(f"q{i}").alias("nans"))
            for i, c in enumerate(weather.HISTORY_COLUMNS)
        ]
    )
    long = wide.select("Location", F.col("n_rows").cast("bigint").alias("n_rows"), F.inline(cells))
    return long.select(
        "Location",
        "column_name",
        "n_rows",
        "nulls",
        "nans",
        ((F.col("nulls") + F.col("nans")) / F.col("n_rows")).alias("missing_share"),
    )
