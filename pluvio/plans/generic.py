"""The same operators applied to other keyed, dated tables: an event log and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.encoding import nan_to_null
from pluvio.operators.levels import fill_levels_long, selected_medians
from pluvio.operators.series import attach_next, nulls_last_key
from pluvio.sources.tables import read_table


def events_next_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the value of the same user's next event.

    Series are split by minute, and events without a time by ranges of event_id.
    """
    ev = read_table(spark, data_dir, "events")
    order = [F.col("ts"), F.col("event_id"), F.col("event_type"), nan_to_null("value"), F.col("props")]
    undated = F.when(F.col("ts").isNull(), F.floor(F.col("event_id") / 65_536))
    chunk = nulls_last_key([F.date_trunc("minute", "ts"), undated])
    out = attach_next(ev, "user_id", order, {"next_value": nan_to_null("value")}, chunk=chunk)
    return out.select(
        "event_id",
        "user_id",
        "ts",
        nan_to_null("value").alias("value"),
        "next_value",
    )


def _orders_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders").withColumn("order_month", F.month("o_orderdate"))


def orders_price_median_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median order price by customer and month, by month, and overall.

    Nearly every order has a price of its own, so the medians are selected
    instead of held in a map of distinct prices.
    """
    orders = _orders_with_month(spark, data_dir)
    levels = selected_medians(orders, "o_custkey", "order_month", "o_totalprice", ("customer_month", "month", "global"))
    return levels.select("level", "o_custkey", F.col("order_month").cast("int"), F.col("median").alias("median_price"))


def orders_priority_mode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent order priority by customer and month, by month, and overall."""
    orders = _orders_with_month(spark, data_dir)
    long = fill_levels_long(
        orders, "o_custkey", "order_month", {}, {"priority": "o_orderpriority"}, check_global=False
    )
    return _rename_levels(long).select(
        "level", "o_custkey", F.col("order_month").cast("int"), F.col("cat_value").alias("mode_priority")
    ).where(_keyed_ok())


def _rename_levels(long: DataFrame) -> DataFrame:
    return long.withColumn(
        "level", F.when(F.col("level") == "station_month", F.lit("customer_month")).otherwise(F.col("level"))
    )


def _keyed_ok():
    # The customer-month level needs both keys present.
    return (F.col("level") != "customer_month") | F.col("o_custkey").isNotNull()
