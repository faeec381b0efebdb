"""Training the rain model: features, scaler, oversampling, both networks, threshold, save.

The flow follows the preparation of ``prepare_history``: exact stratified
test and validation splits, fill state and scaler fitted on training rows
only (fit plus validation), SMOTE on the fit rows for the rain network, 100
epochs of Adam for both networks, and the F1-best threshold on validation
rows. Every intermediate that several jobs read is checkpointed.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.model import RainModel, request_fill_columns
from pluvio.operators import metrics
from pluvio.operators.features import encoded_feature_columns, fit_scaler as fit_scaler_frame
from pluvio.operators.impute import apply_fill
from pluvio.operators.mlp import OUTPUT_RELU, OUTPUT_SIGMOID, Layers, forward, network_column
from pluvio.operators.neighbours import exact_neighbours, smote
from pluvio.operators.train import TrainConfig, TrainResult, train_network
from pluvio.plans.fill_state import fit_fill_state
from pluvio.plans.history import prepare_all_station_rows, prepare_training_rows
from pluvio.plans.splits import SPLIT_FIT, SPLIT_TEST, SPLIT_VALIDATION, split_prepared, with_row_ids
from pluvio.session import checkpoint, output_dir
from pluvio.sources.tables import read_table

N = len(weather.FEATURE_NAMES)
RAW = [f"_x{i}" for i in range(N)]


def encode_rows(filled: DataFrame) -> DataFrame:
    """Add the 25 unscaled inputs ``_x0`` .. ``_x24`` (compass and month circles of the preset)."""
    return filled.withColumns(dict(zip(RAW, encoded_feature_columns())))


def scaler_rows(encoded: DataFrame) -> list:
    """Fit the scaler and bring its 25 rows (position, feature, mean, scale) to the driver."""
    return sorted(fit_scaler_frame(encoded, RAW, weather.FEATURE_NAMES).collect(), key=lambda r: r["position"])


def standardise(encoded: DataFrame, scaler: list) -> DataFrame:
    feats = F.array(*[(F.col(c) - F.lit(float(r["mean"]))) / F.lit(float(r["scale"])) for c, r in zip(RAW, scaler)])
    return encoded.withColumn("features", feats)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of the 25 inputs over filled, encoded prepared rows."""
    prepared = prepare_training_rows(spark, data_dir)
    filled = apply_fill(prepared, checkpoint(fit_fill_state(prepared)), request_fill_columns())
    return fit_scaler_frame(encode_rows(filled), RAW, weather.FEATURE_NAMES)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised 25-input rows of the prepared history, state and scaler fitted on those rows."""
    prepared = prepare_training_rows(spark, data_dir)
    encoded = encode_rows(apply_fill(prepared, checkpoint(fit_fill_state(prepared)), request_fill_columns()))
    encoded = checkpoint(encoded)
    rows = standardise(encoded, scaler_rows(encoded))
    return rows.select(
        "Location",
        "Date",
        "features",
        F.when(F.col(weather.TARGET_LABEL) == "Yes", 1).otherwise(0).alias("label"),
        F.col(weather.TARGET_AMOUNT).alias("amount"),
    )


def no_null_feature() -> F.Column:
    return F.forall("features", lambda x: x.isNotNull())


def smote_balance(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Rows (row_id, label, features) plus synthetic minority rows up to equal class counts."""
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    counts = {0: 0, 1: 0} | counts
    minority = min(counts, key=lambda k: (counts[k], k))
    majority = max(counts, key=lambda k: (counts[k], -k))
    deficit = counts[majority] - counts[minority]
    synth = smote(rows.where(F.col("label") == minority), "row_id", "features", deficit, seed)
    out = rows.select("row_id", "label", "features", F.lit(False).alias("synthetic"))
    new = synth.select(
        F.lit(None).cast("long").alias("row_id"), F.lit(minority).alias("label"), F.col("vec").alias("features"),
        F.lit(True).alias("synthetic"),
    )
    return out.unionByName(new)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows, filled, encoded and standardised, balanced with synthetic rainy rows."""
    feats = training_features(spark, data_dir).where(no_null_feature())
    rows = checkpoint(feats.withColumn("row_id", F.monotonically_increasing_id()))
    return smote_balance(rows).select("label", "synthetic", "features")


def embedding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    ok = F.col("embedding").isNotNull() & (F.size("embedding") == 64) & F.forall("embedding", lambda x: x.isNotNull())
    return emb.where(ok).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five nearest label-0 neighbours of every label-0 embedding."""
    minority = embedding_rows(spark, data_dir).where(F.col("label") == 0)
    nn = exact_neighbours(minority, "vec_id", "embedding", 5)
    return nn.select(F.col("id").alias("vec_id"), "neighbour_rank", "neighbour_id", "distance")


def embeddings_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings balanced label 0 against all other labels with synthetic label-0 rows."""
    rows = embedding_rows(spark, data_dir).where(F.col("label").isNotNull())
    rows = checkpoint(rows)
    n_min = rows.where(F.col("label") == 0).count()
    n_maj = rows.where(F.col("label") != 0).count()
    out = rows.select("vec_id", "label", F.lit(False).alias("synthetic"), "embedding")
    if n_maj <= n_min:
        return out
    synth = smote(rows.where(F.col("label") == 0), "vec_id", "embedding", n_maj - n_min)
    return out.unionByName(
        synth.select(
            F.lit(None).cast("long").alias("vec_id"), F.lit(0).alias("label"), F.lit(True).alias("synthetic"),
            F.col("vec").alias("embedding"),
        )
    )


def approximate_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic label-0 embeddings from approximate neighbours (for very large minorities)."""
    rows = checkpoint(embedding_rows(spark, data_dir).where(F.col("label").isNotNull()))
    n_min = rows.where(F.col("label") == 0).count()
    n_maj = rows.where(F.col("label") != 0).count()
    synth = smote(rows.where(F.col("label") == 0), "vec_id", "embedding", n_maj - n_min, approximate=True)
    return synth.select("parent_id", "neighbour_id", "u", F.col("vec").alias("embedding"))


def approximate_smote_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many partners chosen by ``approximate_smote`` are among the 10 exact nearest rows."""
    synth = approximate_smote(spark, data_dir).select("parent_id", "neighbour_id")
    minority = embedding_rows(spark, data_dir).where(F.col("label") == 0)
    near = exact_neighbours(minority, "vec_id", "embedding", 10).select(F.col("id").alias("parent_id"), "neighbour_id", F.lit(1).alias("hit"))
    n, hits = F.count(F.lit(1)), F.count("hit")
    return synth.join(near, ["parent_id", "neighbour_id"], "left").agg(
        n.alias("n_synthetic"), hits.alias("n_hits"), F.when(n > 0, hits / n).alias("recall")
    )


# ---- the full training flow ------------------------------------------------------------


@dataclass
class TrainingData:
    rows: DataFrame
    splits: DataFrame
    state: DataFrame
    scaler: list
    n_prepared: int


def training_data(prepared: DataFrame) -> TrainingData:
    """Split, fill (state from training rows only), encode and standardise prepared rows."""
    return encode_split(split_prepared(with_row_ids(prepared, materialize=False)))


def encode_split(split: DataFrame) -> TrainingData:
    """Fill, encode and standardise rows whose ``split`` is set, by what the rows outside the test split tell."""
    train = split.where(F.col("split") != SPLIT_TEST)
    state = checkpoint(fit_fill_state(train))
    # Checkpointed: it feeds the scaler fit and the standardised rows, and a
    # short plan keeps the optimizer fast on the 25 wide feature expressions.
    encoded = checkpoint(encode_rows(apply_fill(split, state, request_fill_columns())))
    scaler = scaler_rows(encoded.where(F.col("split") != SPLIT_TEST))
    rows = standardise(encoded, scaler).select(
        "row_id",
        "Location",
        "split",
        "features",
        F.when(F.col(weather.TARGET_LABEL) == "Yes", 1).otherwise(0).alias("label"),
        F.col(weather.TARGET_AMOUNT).alias("amount"),
    )
    rows = checkpoint(rows.where(no_null_feature()))
    return TrainingData(rows, split.select("row_id", "Location", "Date", "split"), state, scaler, split.count())


def _predict(df: DataFrame, layers: Layers, output: str, name: str) -> DataFrame:
    inputs = [F.col("features")[i] for i in range(N)]
    return df.withColumn(name, network_column(inputs, layers, output))


def train_amount_network(data: TrainingData, cfg: TrainConfig | None = None, keep_snapshots: bool = False) -> TrainResult:
    cfg = replace(cfg or TrainConfig(), output=OUTPUT_RELU)
    fit = data.rows.where(F.col("split") == SPLIT_FIT)
    return train_network(fit, "features", "amount", cfg, keep_snapshots=keep_snapshots)


def balanced_fit_rows(data: TrainingData) -> DataFrame:
    """The fit rows with synthetic ones up to equal class counts, each with a row_id."""
    balanced = smote_balance(data.rows.where(F.col("split") == SPLIT_FIT))
    return checkpoint(balanced.withColumn("row_id", F.xxhash64(F.col("row_id"), F.col("features"))))


def train_rain_network(data: TrainingData, cfg: TrainConfig | None = None, keep_snapshots: bool = False) -> tuple[TrainResult, int]:
    cfg = replace(cfg or TrainConfig(), output=OUTPUT_SIGMOID)
    balanced = balanced_fit_rows(data)
    n_balanced = balanced.count()
    return train_network(balanced, "features", "label", cfg, keep_snapshots=keep_snapshots), n_balanced


def train_both(data: TrainingData, cfg: TrainConfig | None = None, keep_snapshots: bool = False) -> tuple[TrainResult, tuple[TrainResult, int]]:
    """Train the amount and rain networks at the same time.

    The two are independent, so their Spark jobs are submitted from two driver
    threads and share the cluster instead of waiting for each other.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        amount = pool.submit(train_amount_network, data, cfg, keep_snapshots)
        rain = pool.submit(train_rain_network, data, cfg, keep_snapshots)
        return amount.result(), rain.result()


def _mean_fit_amount(data: TrainingData) -> float:
    return float(data.rows.where(F.col("split") == SPLIT_FIT).agg(F.avg("amount")).first()[0])


def train_rainfall_regressor(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train the amount network on fit rows; report validation errors against a mean baseline."""
    data = training_data(prepare_training_rows(spark, data_dir))
    result = train_amount_network(data, cfg)
    _save_weights(spark, "trained_regressor", result.layers, "regressor")
    val = _predict(data.rows.where(F.col("split") == SPLIT_VALIDATION), result.layers, OUTPUT_RELU, "pred")
    base = _mean_fit_amount(data)
    e = F.col("pred") - F.col("amount")
    eb = F.lit(base) - F.col("amount")
    n_fit = data.rows.where(F.col("split") == SPLIT_FIT).count()
    return val.agg(
        F.lit(n_fit).cast("bigint").alias("n_fit"),
        F.count(F.lit(1)).cast("bigint").alias("n_validation"),
        F.avg(e * e).alias("validation_mse"),
        F.avg(F.abs(e)).alias("validation_mae"),
        F.avg(eb * eb).alias("baseline_mse"),
        F.count_distinct("pred").cast("bigint").alias("distinct_predictions"),
    )


def train_rain_classifier(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train the rain network on SMOTE-balanced fit rows; report validation loss, accuracy and AUC."""
    data = training_data(prepare_training_rows(spark, data_dir))
    result, n_balanced = train_rain_network(data, cfg)
    _save_weights(spark, "trained_classifier", result.layers, "classifier")
    val = _predict(data.rows.where(F.col("split") == SPLIT_VALIDATION), result.layers, OUTPUT_SIGMOID, "p")
    val = checkpoint(val)
    cm = metrics.classification_metrics(val, "label", "p")
    auc = metrics.roc_auc(val, "label", "p").select("auc")
    return cm.join(auc, how="cross").select(
        F.lit(n_balanced).cast("bigint").alias("n_balanced"),
        F.col("cross_entropy").alias("validation_cross_entropy"),
        F.col("accuracy").alias("validation_accuracy"),
        F.col("auc").alias("validation_auc"),
    )


def _save_weights(spark: SparkSession, name: str, layers: Layers, network: str) -> None:
    from pluvio.model import weights_frame

    empty = [(w * 0, b * 0) for w, b in layers]
    amount, rain = (layers, empty) if network == "regressor" else (empty, layers)
    frame = weights_frame(spark, name, amount, rain).where(F.col("network") == network)
    frame.write.mode("overwrite").parquet(output_dir(spark, os.path.join("weights", name)))


@dataclass
class Trained:
    amount: TrainResult
    rain: TrainResult
    n_balanced: int
    scored: DataFrame  # split, label, amount, pred, p
    threshold: float


def train_and_tune(data: TrainingData, cfg: TrainConfig | None = None) -> Trained:
    """Train both networks on the fit rows, score all rows, and choose the threshold on the validation rows."""
    amount, (rain, n_balanced) = train_both(data, cfg)
    scored = _predict(_predict(data.rows, amount.layers, OUTPUT_RELU, "pred"), rain.layers, OUTPUT_SIGMOID, "p")
    scored = checkpoint(scored.select("split", "label", "amount", "pred", "p"))
    val = scored.where(F.col("split") == SPLIT_VALIDATION)
    best = metrics.best_threshold(metrics.f1_sweep(val, "label", "p")).first()
    return Trained(amount, rain, n_balanced, scored, float(best["threshold"]))


def train_model(
    spark: SparkSession, prepared: DataFrame, version: str, locations: list[str], cfg: TrainConfig | None = None
) -> tuple[DataFrame, RainModel]:
    """Train the whole model from prepared rows; save it; return the report row and the model."""
    data = training_data(prepared)
    trained = train_and_tune(data, cfg)
    model = RainModel(
        version=version,
        threshold=trained.threshold,
        feature_names=list(weather.FEATURE_NAMES),
        locations=list(locations),
        compass=dict(weather.COMPASS),
        fill_state=data.state,
        means=[float(r["mean"]) for r in data.scaler],
        scales=[float(r["scale"]) for r in data.scaler],
        amount_net=trained.amount.layers,
        rain_net=trained.rain.layers,
    )
    model.save(spark, output_dir(spark, os.path.join("models", version)))
    data.splits.write.mode("overwrite").parquet(
        output_dir(spark, os.path.join("splits", version))
    )
    test = trained.scored.where(F.col("split") == SPLIT_TEST)
    e = F.col("pred") - F.col("amount")
    counts = {r["split"]: r["count"] for r in data.rows.groupBy("split").count().collect()}
    reg = test.agg(F.avg(e * e).alias("test_mse"), F.avg(F.abs(e)).alias("test_mae"))
    cls = metrics.classification_metrics(test, "label", "p").select(F.col("cross_entropy").alias("test_cross_entropy"))
    auc = metrics.roc_auc(test, "label", "p").select(F.col("auc").alias("test_auc"))
    report = reg.join(cls, how="cross").join(auc, how="cross").select(
        F.lit(data.n_prepared).cast("bigint").alias("n_prepared"),
        F.lit(counts.get(SPLIT_FIT, 0)).cast("bigint").alias("n_fit"),
        F.lit(counts.get(SPLIT_VALIDATION, 0)).cast("bigint").alias("n_validation"),
        F.lit(counts.get(SPLIT_TEST, 0)).cast("bigint").alias("n_test"),
        F.lit(trained.n_balanced).cast("bigint").alias("n_balanced"),
        "test_mse",
        "test_mae",
        "test_cross_entropy",
        "test_auc",
        F.lit(trained.threshold).alias("threshold"),
    )
    return report, model


def train_rain_models(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train, tune and save the rain model from the six accepted stations; report test metrics."""
    report, _ = train_model(spark, prepare_training_rows(spark, data_dir), "trained-six-stations", weather.STATIONS, cfg)
    return report


def train_all_stations(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train, tune and save the rain model from every station of the history."""
    report, _ = train_model(spark, prepare_all_station_rows(spark, data_dir), "trained-all-stations", [], cfg)
    return report


def snapshot_predictions(snapshots: list[Layers], output: str):
    """A function of the feature array: the prediction of the network after each epoch, in one call per batch."""

    @F.pandas_udf("array<double>")
    def predict(features: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy()) if len(features) else np.zeros((0, N))
        return pd.Series(list(np.column_stack([forward(x, layers, output) for layers in snapshots])))

    return predict


def network_training_history(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Per-epoch training loss and validation metrics of both networks."""
    data = training_data(prepare_training_rows(spark, data_dir))
    amount, (rain, _) = train_both(data, cfg, keep_snapshots=True)
    val = data.rows.where(F.col("split") == SPLIT_VALIDATION).select("label", "amount", "features")
    parts = []
    for net, res, output in (("regressor", amount, OUTPUT_RELU), ("classifier", rain, OUTPUT_SIGMOID)):
        scored = checkpoint(val.select("label", "amount", snapshot_predictions(res.snapshots, output)("features").alias("preds")))
        stacked = scored.select("label", "amount", F.posexplode("preds").alias("at", "pred")).withColumn("epoch", F.col("at") + 1)
        losses = spark.createDataFrame([(e, float(v)) for e, v in enumerate(res.epoch_losses, start=1)], "epoch int, train_loss double")
        if output == OUTPUT_RELU:
            err = F.col("pred") - F.col("amount")
            m = stacked.groupBy("epoch").agg(
                F.avg(err * err).alias("validation_loss"), F.avg(F.abs(err)).alias("validation_mae")
            ).withColumn("validation_accuracy", F.lit(None).cast("double")).withColumn("validation_auc", F.lit(None).cast("double"))
        else:
            m = metrics.grouped_classification(stacked, "epoch", "label", "pred").withColumn(
                "validation_mae", F.lit(None).cast("double")
            )
        parts.append(
            losses.join(m, on="epoch", how="left").withColumn("network", F.lit(net)).select(
                "network", "epoch", "train_loss", "validation_loss", "validation_mae", "validation_accuracy", "validation_auc"
            )
        )
    return parts[0].unionByName(parts[1])
