"""Back-testing saved models on the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.model import RainModel
from pluvio.operators import metrics
from pluvio.plans.history import prepare_training_rows
from pluvio.sources.tables import read_table


def history_scores(
    spark: SparkSession, data_dir: str, version: str = weather.DEFAULT_MODEL_VERSION, prepared: DataFrame | None = None
) -> DataFrame:
    """Prepared history rows scored by a saved model: amount, prob, y (1 for rain), rows with a score."""
    model = RainModel.from_tables(spark, data_dir, version)
    prepared = prepared if prepared is not None else prepare_training_rows(spark, data_dir)
    scored = model.predict(prepared)
    return scored.where(F.col("_amount").isNotNull() & F.col("_prob").isNotNull()).select(
        "Location",
        F.col("_amount").alias("amount"),
        F.col("_prob").alias("p"),
        F.when(F.col(weather.TARGET_LABEL) == "Yes", 1).otherwise(0).alias("y"),
        F.col(weather.TARGET_LABEL).alias("label"),
        F.col(weather.TARGET_AMOUNT).alias("actual"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and MAE of the saved amount network against the next-row rainfall."""
    return metrics.regression_metrics(history_scores(spark, data_dir), "actual", "amount")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped cross-entropy and accuracy of the saved rain network."""
    return metrics.classification_metrics(history_scores(spark, data_dir), "y", "p")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the saved rain network over the fixed 200-threshold grid."""
    return metrics.roc_auc(history_scores(spark, data_dir), "y", "p")


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often it rained at each tenth of predicted probability (networks trained on balanced classes run high)."""
    tenth = sum((F.col("p") >= i / 10).cast("int") for i in range(1, 10))
    seen = history_scores(spark, data_dir).groupBy(tenth.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_probability"), F.avg(F.col("y").cast("double")).alias("rain_share")
    )
    bins = spark.range(10).select(F.col("id").cast("int").alias("bin"))
    return bins.join(seen, "bin", "left").select("bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_probability", "rain_share")


def f1_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the saved rain network at 100 evenly spaced thresholds."""
    return metrics.f1_sweep(history_scores(spark, data_dir), "y", "p")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the best F1 for the saved rain network."""
    return metrics.best_threshold(f1_threshold_sweep(spark, data_dir))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved version and station: amount errors and label accuracy at the version's threshold."""
    versions = [
        r["model_version"]
        for r in read_table(spark, data_dir, "model_runs").select("model_version").orderBy("model_version").collect()
    ]
    parts = []
    prepared = prepare_training_rows(spark, data_dir)
    for v in versions:
        model = RainModel.from_tables(spark, data_dir, v)
        s = history_scores(spark, data_dir, v, prepared)
        lab = F.when(F.col("p") >= F.lit(model.threshold), F.lit("Yes")).otherwise(F.lit("No"))
        e = F.col("amount") - F.col("actual")
        parts.append(
            s.groupBy("Location").agg(
                F.count(F.lit(1)).cast("bigint").alias("n"),
                F.avg(e * e).alias("mse"),
                F.avg(F.abs(e)).alias("mae"),
                F.avg(F.when(lab == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
                F.sum(F.when(lab == "Yes", 1).otherwise(0)).cast("bigint").alias("predicted_yes"),
                F.sum(F.when(F.col("label") == "Yes", 1).otherwise(0)).cast("bigint").alias("actual_yes"),
            ).withColumn("model_version", F.lit(v))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model_version", "Location", "n", "mse", "mae", "accuracy", "predicted_yes", "actual_yes")
