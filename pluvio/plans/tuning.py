"""Choosing better settings for both networks, and testing how good the fill values are."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.model import RainModel, request_fill_columns
from pluvio.operators import metrics
from pluvio.operators.levels import LEVEL_GLOBAL, LEVEL_KEY_PERIOD, LEVEL_PERIOD, fill_values
from pluvio.operators.mlp import OUTPUT_RELU, OUTPUT_SIGMOID, network_column
from pluvio.operators.train import TrainConfig, train_network
from pluvio.plans.history import prepare_all_station_rows, prepare_training_rows
from pluvio.plans.splits import SPLIT_FIT, SPLIT_TEST, SPLIT_VALIDATION
from pluvio.plans.training import N, TrainingData, balanced_fit_rows, snapshot_predictions, training_data
from pluvio.session import BROADCAST_ROW_LIMIT, broadcast_if_small, checkpoint, output_dir

# Hidden units, dropout and learning rate; the last varies fastest.
SETTINGS = list(product([(64, 32), (128, 64)], [0.2, 0.4], [0.001, 0.0003]))
NETWORKS = {"regressor": OUTPUT_RELU, "classifier": OUTPUT_SIGMOID}
_RESULT = (
    "network string, setting int, hidden1 int, hidden2 int, dropout double, learning_rate double, "
    "validation_loss double, chosen boolean, test_loss double"
)


def _losses(rows: DataFrame, networks: list, output: str) -> list[float]:
    """The loss of each network over ``rows``, all of them in one pass."""
    scored = checkpoint(rows.select("label", "amount", snapshot_predictions(networks, output)("features").alias("p")))
    error = F.col("pred") - F.col("amount")
    loss = error * error if output == OUTPUT_RELU else metrics.log_loss_terms(F.col("label").cast("double"), F.col("pred"))
    each = scored.select("label", "amount", F.posexplode("p").alias("at", "pred")).groupBy("at").agg(F.avg(loss).alias("loss"))
    return [r["loss"] for r in each.orderBy("at").collect()]


def tune(data: TrainingData, version: str, locations: list[str], base: TrainConfig | None = None, at_once: int = 4) -> DataFrame:
    """Train both networks with every setting, choose each one's lowest validation loss, and save the two chosen.

    One row per network and setting. Test rows are looked at only for the
    chosen networks, after the choice; the lower setting wins ties. ``at_once``
    trainings share the cluster at a time. The saved model has a threshold
    tuned for the chosen classifier on the validation rows.
    """
    split = {s: data.rows.where(F.col("split") == s) for s in (SPLIT_FIT, SPLIT_VALIDATION, SPLIT_TEST)}
    fit = {"regressor": (split[SPLIT_FIT], "amount"), "classifier": (balanced_fit_rows(data), "label")}

    def train(job: tuple) -> list:
        network, ((h1, h2), dropout, rate) = job
        cfg = replace(base or TrainConfig(), sizes=(N, h1, h2, 1), output=NETWORKS[network], dropout=dropout, learning_rate=rate)
        rows, target = fit[network]
        return train_network(rows, "features", target, cfg).layers

    with ThreadPoolExecutor(at_once) as pool:
        trained = list(pool.map(train, product(NETWORKS, SETTINGS)))
    rows, best = [], {}
    for i, (network, output) in enumerate(NETWORKS.items()):
        layers = trained[i * len(SETTINGS) : (i + 1) * len(SETTINGS)]
        losses = _losses(split[SPLIT_VALIDATION], layers, output)
        chosen = losses.index(min(losses))
        best[network] = layers[chosen]
        (test_loss,) = _losses(split[SPLIT_TEST], [layers[chosen]], output)
        for j, (((h1, h2), dropout, rate), loss) in enumerate(zip(SETTINGS, losses, strict=True)):
            rows.append((network, j + 1, h1, h2, dropout, rate, loss, j == chosen, test_loss if j == chosen else None))

    inputs = [F.col("features")[i] for i in range(N)]
    scored = split[SPLIT_VALIDATION].select("label", network_column(inputs, best["classifier"], OUTPUT_SIGMOID).alias("p"))
    threshold = metrics.best_threshold(metrics.f1_sweep(checkpoint(scored), "label", "p")).first()["threshold"]
    model = RainModel(
        version=version,
        threshold=float(threshold),
        feature_names=list(weather.FEATURE_NAMES),
        locations=list(locations),
        compass=dict(weather.COMPASS),
        fill_state=data.state,
        means=[float(r["mean"]) for r in data.scaler],
        scales=[float(r["scale"]) for r in data.scaler],
        amount_net=best["regressor"],
        rain_net=best["classifier"],
    )
    spark = data.rows.sparkSession
    model.save(spark, output_dir(spark, os.path.join("models", version)))
    return spark.createDataFrame(rows, _RESULT)


def tune_rain_networks(spark: SparkSession, data_dir: str, base: TrainConfig | None = None) -> DataFrame:
    """Eight settings for each of the two networks of the six accepted stations, and which one is best."""
    return tune(training_data(prepare_training_rows(spark, data_dir)), "tuned-six-stations", weather.STATIONS, base)


def fitted_without_each_year(rows: DataFrame, years: list, keys: list[str]) -> DataFrame:
    """Medians ``v0``, ``v1``, ... and modes of the fill columns by ``keys`` and ``year``, each from the rows of all other years.

    Stations have few rows a month, so theirs are brought together first and
    only then counted towards each other year. By month or overall, many rows
    share few values, which are counted before they are brought together.
    """
    others = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y != F.col("year"))
    columns = request_fill_columns()
    values = fill_values(
        {f"v{i}": c.column for i, c in enumerate(columns) if c.numeric}, {f"v{i}": c.column for i, c in enumerate(columns) if not c.numeric}
    )
    together = rows.repartition(*keys) if "Location" in keys else rows
    return together.withColumn("year", F.explode(others)).groupBy("year", *keys).agg(*values)


def fill_accuracy(prepared: DataFrame) -> DataFrame:
    """How close each fill level comes to cells that were measured, had it been fitted on other years only.

    One row per column and level: n (cells for which the level has a value),
    mean_abs_error for measurements and match_share for texts. Every row takes
    part in the levels of all other years, so the comparisons grow with rows
    times years, but each row is sent between tasks twice at most.
    """
    rows = checkpoint(prepared.withColumn("year", F.year("Date")))
    years = [r[0] for r in rows.select("year").distinct().orderBy("year").collect()]
    columns = request_fill_columns()
    levels = {LEVEL_KEY_PERIOD: ["Location", "Month"], LEVEL_PERIOD: ["Month"], LEVEL_GLOBAL: []}
    fitted = {name: checkpoint(fitted_without_each_year(rows, years, keys)) for name, keys in levels.items()}
    for name, keys in levels.items():
        values = fitted[name].select("year", *keys, *[F.col(f"v{i}").alias(f"{name}{i}") for i in range(len(columns))])
        rows = rows.join(broadcast_if_small(values, BROADCAST_ROW_LIMIT), ["year", *keys], "left")

    def cell(i: int, level: str) -> Column:
        given, value = F.col(columns[i].column), F.col(f"{level}{i}")
        both = given.isNotNull() & value.isNotNull()
        apart = F.avg(F.when(both, F.abs(given - value) if columns[i].numeric else (given == value).cast("double")))
        none = F.lit(None).cast("double")
        return F.struct(
            F.lit(columns[i].state_name).alias("column_name"),
            F.lit(level).alias("level"),
            F.count_if(both).alias("n"),
            (apart if columns[i].numeric else none).alias("mean_abs_error"),
            (none if columns[i].numeric else apart).alias("match_share"),
        )

    return rows.agg(F.array(*[cell(i, level) for i in range(len(columns)) for level in levels]).alias("cells")).select(F.inline("cells"))


def fill_value_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close fill values come to what was measured, over the rows of all stations."""
    return fill_accuracy(prepare_all_station_rows(spark, data_dir))
