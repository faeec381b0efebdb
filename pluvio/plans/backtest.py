"""Testing the rain model as it would have been used: trained on earlier years, judged on the next."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.operators import metrics
from pluvio.operators.split import stratified_split
from pluvio.operators.train import TrainConfig
from pluvio.plans.history import prepare_training_rows
from pluvio.plans.splits import DEFAULT_SEED, SPLIT_FIT, SPLIT_TEST, SPLIT_VALIDATION, VALIDATION_FRACTION, with_content_ids
from pluvio.plans.training import encode_split, train_and_tune
from pluvio.session import checkpoint

FILLED = weather.COLUMN_MEASUREMENTS + weather.CATEGORICAL_COLUMNS
LEAST_MINORITY = 6  # synthetic rows need five neighbours
_YEAR = (
    "test_year int, n_train bigint, n_test bigint, baseline_mse double, "
    "test_mse double, test_mae double, test_auc double, threshold double"
)


def _split_by_year(rows: DataFrame, year: int) -> DataFrame:
    """Rows of ``year`` as test rows, earlier ones as fit and validation rows in exact shares."""
    content = [c for c in rows.columns if c != "row_id"]
    earlier = rows.where(F.col("year") < year)
    marked = stratified_split(earlier, weather.TARGET_LABEL, VALIDATION_FRACTION, DEFAULT_SEED, "validation", content, out_col="_val")
    trained_on = marked.withColumn("split", F.when(F.col("_val"), SPLIT_VALIDATION).otherwise(SPLIT_FIT)).drop("_val")
    return checkpoint(trained_on.unionByName(rows.where(F.col("year") == year).withColumn("split", F.lit(SPLIT_TEST))))


def _test_year(rows: DataFrame, year: int, cfg: TrainConfig | None) -> tuple:
    """(test_mse, test_mae, test_auc, threshold) of a model that knows only the rows before ``year``."""
    data = encode_split(_split_by_year(rows, year))
    fit = data.rows.where(F.col("split") == SPLIT_FIT).agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if min(fit) < LEAST_MINORITY:
        return (None,) * 4
    trained = train_and_tune(data, cfg)
    test = trained.scored.where(F.col("split") == SPLIT_TEST)
    errors = metrics.regression_metrics(test, "amount", "pred").first()
    return errors["mse"], errors["mae"], metrics.roc_auc(test, "label", "p").first()["auc"], trained.threshold


def backtest(prepared: DataFrame, cfg: TrainConfig | None = None, at_once: int = 4) -> DataFrame:
    """One row for each year of ``prepared`` rows but the first: how a model of all earlier years does in it.

    Fill values, scaler, balancing, both networks and the threshold come from
    earlier years alone. Row ids come from the rows' content, so later rows
    change neither splits nor shards. baseline_mse is the error of always
    predicting the mean amount of the earlier rows. The model's figures are
    null if the earlier rows can't train one: a column without any value, or
    fewer than 6 fit rows of a class.

    Years are independent, so ``at_once`` of them share the cluster at a time.
    Rows without a date take no part.
    """
    rows = checkpoint(with_content_ids(prepared).withColumn("year", F.year("Date")).where("year IS NOT NULL"))
    amount = F.col(weather.TARGET_AMOUNT)
    totals = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).alias("s"),
        F.sum(amount * amount).alias("squares"),
        *[F.count(c).alias(f"has_{c}") for c in FILLED],
    )
    years = [r.asDict() for r in totals.orderBy("year").collect()]

    def judge(i: int) -> tuple:
        year, earlier = years[i], years[:i]
        n_train = sum(y["n"] for y in earlier)
        mean = sum(y["s"] for y in earlier) / n_train
        baseline = year["squares"] / year["n"] - 2 * mean * year["s"] / year["n"] + mean * mean
        full = all(any(y[f"has_{c}"] for y in earlier) for c in FILLED)
        return year["year"], n_train, year["n"], baseline, *(_test_year(rows, year["year"], cfg) if full else (None,) * 4)

    with ThreadPoolExecutor(at_once) as pool:
        return prepared.sparkSession.createDataFrame(list(pool.map(judge, range(1, len(years)))), _YEAR)


def backtest_by_year(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train on all earlier years and test on the next, year after year, on the six accepted stations."""
    return backtest(prepare_training_rows(spark, data_dir), cfg)
