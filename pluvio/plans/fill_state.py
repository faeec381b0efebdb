"""Jobs that fit, inspect and publish the three-level fill state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.model import request_fill_columns
from pluvio.operators.impute import apply_fill
from pluvio.operators.levels import LEVEL_GLOBAL, LEVEL_KEY_PERIOD, LEVEL_PERIOD, fill_levels_long
from pluvio.plans.history import prepare_all_station_rows, prepare_training_rows
from pluvio.session import checkpoint, output_dir
from pluvio.sources.tables import read_table

APPROX_MEDIAN_ACCURACY = 1000


def fit_fill_state(prepared: DataFrame, approx_accuracy: int | None = None, numeric_only: bool = False, categorical_only: bool = False) -> DataFrame:
    """The fill state of prepared rows in the saved layout (without model_version).

    Medians of the 16 measurements and modes of the wind columns and RainToday,
    at station-month, month and overall level, from one grouping-sets pass.
    """
    numeric = {} if categorical_only else {m.unit: m.column for m in weather.MEASUREMENTS}
    categorical = {} if numeric_only else {c: c for c in weather.CATEGORICAL_COLUMNS}
    return fill_levels_long(prepared, "Location", "Month", numeric, categorical, approx_accuracy, check_global=approx_accuracy is None)


def fit_imputer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-level fill state fitted on the prepared rows of the accepted stations, stored for scoring."""
    return store_fill_state(spark, fit_fill_state(prepare_training_rows(spark, data_dir)), "accepted_stations")


def fit_imputer_state_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-level fill state fitted on the prepared rows of every station, stored for scoring."""
    return store_fill_state(spark, fit_fill_state(prepare_all_station_rows(spark, data_dir)), "all_stations")


def store_fill_state(spark: SparkSession, state: DataFrame, name: str) -> DataFrame:
    """Write ``state`` where ``stored_fill_state`` finds it, and return it as stored."""
    state.write.mode("overwrite").parquet(output_dir(spark, os.path.join("fitted_state", name)))
    return stored_fill_state(spark, name)


def stored_fill_state(spark: SparkSession, name: str) -> DataFrame:
    """The fill state that a fit job stored under ``name``, ready for ``apply_fill``."""
    return spark.read.parquet(output_dir(spark, os.path.join("fitted_state", name)))


def _numeric_level(state: DataFrame, level: str, cols: list[str]) -> DataFrame:
    return (
        state.where((F.col("level") == level) & F.col("column_name").isin(weather.UNIT_MEASUREMENTS))
        .select(*cols, F.col("num_value").alias("median_value"))
    )


def _categorical_level(state: DataFrame, level: str, cols: list[str]) -> DataFrame:
    return (
        state.where((F.col("level") == level) & F.col("column_name").isin(weather.CATEGORICAL_COLUMNS))
        .select(*cols, F.col("cat_value").alias("mode_value"))
    )


def station_month_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each measurement per station and month (first fill level)."""
    state = fit_fill_state(prepare_training_rows(spark, data_dir), numeric_only=True)
    return _numeric_level(state, LEVEL_KEY_PERIOD, ["column_name", "Location", "Month"])


def month_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each measurement per month over accepted stations (second fill level)."""
    state = fit_fill_state(prepare_training_rows(spark, data_dir), numeric_only=True)
    return _numeric_level(state, LEVEL_PERIOD, ["column_name", "Month"])


def global_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each measurement over all prepared rows (last fill level)."""
    state = fit_fill_state(prepare_training_rows(spark, data_dir), numeric_only=True)
    return _numeric_level(state, LEVEL_GLOBAL, ["column_name"])


def station_month_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent wind direction and rain-today value per station and month."""
    return _categorical_level(fit_fill_state(prepare_training_rows(spark, data_dir), categorical_only=True), LEVEL_KEY_PERIOD, ["column_name", "Location", "Month"])


def month_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent wind direction and rain-today value per month."""
    return _categorical_level(fit_fill_state(prepare_training_rows(spark, data_dir), categorical_only=True), LEVEL_PERIOD, ["column_name", "Month"])


def global_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent wind direction and rain-today value over all prepared rows."""
    return _categorical_level(fit_fill_state(prepare_training_rows(spark, data_dir), categorical_only=True), LEVEL_GLOBAL, ["column_name"])


def approximate_median_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-level medians from fixed-size quantile sketches (rank error 1/1000 of the group)."""
    state = fit_fill_state(
        prepare_training_rows(spark, data_dir), approx_accuracy=APPROX_MEDIAN_ACCURACY, numeric_only=True
    )
    return state.select("column_name", "level", "Location", "Month", "num_value")


def filled_training_rows(prepared: DataFrame, state: DataFrame, with_levels: bool = False) -> DataFrame:
    """Prepared rows with missing cells filled from ``state`` (station-month, month, global)."""
    return apply_fill(prepared, state, request_fill_columns(), with_levels=with_levels)


def imputation_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: present cells and the cells each fill level supplied, over prepared rows."""
    prepared = prepare_training_rows(spark, data_dir)
    filled = filled_training_rows(prepared, checkpoint(fit_fill_state(prepared)), with_levels=True)
    fills = request_fill_columns()

    def n(col, value):
        cond = F.col(col).isNull() if value is None else (F.col(col) == value)
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    aggs = []
    for i, fc in enumerate(fills):
        lvl = f"{fc.column}__level"
        for j, v in enumerate(["present", LEVEL_KEY_PERIOD, LEVEL_PERIOD, LEVEL_GLOBAL, None]):
            aggs.append(n(lvl, v).alias(f"c{i}_{j}"))
    wide = filled.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(fc.state_name).alias("column_name"),
                F.col(f"c{i}_0").alias("present"),
                F.col(f"c{i}_1").alias("filled_station_month"),
                F.col(f"c{i}_2").alias("filled_month"),
                F.col(f"c{i}_3").alias("filled_global"),
                F.col(f"c{i}_4").alias("unfilled"),
            )
            for i, fc in enumerate(fills)
        ]
    )
    return wide.select(F.inline(rows))


def station_month_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: rows, mean filled sunshine, mean next-day rainfall."""
    prepared = prepare_training_rows(spark, data_dir)
    filled = filled_training_rows(prepared, checkpoint(fit_fill_state(prepared)))
    return (
        filled.where(F.col("Month").isNotNull())
        .groupBy("Location", "Month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.avg("Sunshine_h").alias("mean_sunshine"),
            F.avg(weather.TARGET_AMOUNT).alias("mean_rain_tomorrow"),
        )
    )


STATE_COLUMNS = ["model_version", "column_name", "level", "Location", "Month", "num_value", "cat_value"]


def publish_state_version(spark: SparkSession, table_path: str, seed_state: DataFrame, state: DataFrame, version: str) -> DataFrame:
    """Write ``state`` as ``version`` into the saved-state table at ``table_path``.

    The table is partitioned by model_version; only that version's partition is
    overwritten (dynamic partition overwrite), so other versions are kept and a
    rerun replaces its own rows. A table that does not exist yet is started
    from ``seed_state``.
    """
    if not _exists(spark, table_path):
        seed_state.select(*STATE_COLUMNS).write.mode("overwrite").partitionBy("model_version").parquet(table_path)
    rows = state.withColumn("model_version", F.lit(version)).select(*STATE_COLUMNS)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_version").parquet(table_path)
    return spark.read.parquet(table_path).select(*STATE_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def publish_fill_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the freshly fitted fill state as model version ``refit-all``."""
    table = output_dir(spark, os.path.join("state", "imputer_state"))
    return publish_state_version(
        spark, table, read_table(spark, data_dir, "imputer_state"), fit_fill_state(prepare_training_rows(spark, data_dir)), "refit-all"
    )
