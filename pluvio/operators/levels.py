"""Three-level fill state: medians and modes by (key, period), by period, and overall.

All three levels of every column come from one aggregation over
``GROUPING SETS ((key, period), (period), ())``: one scan, one Expand, one
shuffle with map-side partial aggregation. The exact median and the mode keep
a map of distinct value -> count per group, so a group's buffer grows with its
distinct values (one-decimal readings, 16 compass points), not with its rows;
a hot station or month is pre-aggregated on the map side before the shuffle.
For columns with many distinct values, ``selected_medians`` finds exact medians
without such a map, and ``approx_accuracy`` switches to ``percentile_approx``
with a fixed-size sketch per group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.encoding import nan_to_null
from pluvio.session import BROADCAST_ROW_LIMIT, broadcast_if_small, checkpoint

LEVEL_KEY_PERIOD = "station_month"
LEVEL_PERIOD = "month"
LEVEL_GLOBAL = "global"


def fill_values(numeric: Mapping[str, Column | str], categorical: Mapping[str, Column | str], approx_accuracy: int | None = None) -> list[Column]:
    """The aggregates of a fill level: medians (NaN counts as missing), then modes (ties to the smallest text)."""
    aggs = []
    for name, c in numeric.items():
        v = nan_to_null(F.col(c) if isinstance(c, str) else c)
        agg = F.median(v) if approx_accuracy is None else F.percentile_approx(v, 0.5, approx_accuracy)
        aggs.append(agg.cast("double").alias(name))
    for name, c in categorical.items():
        aggs.append(F.mode(F.col(c) if isinstance(c, str) else c, deterministic=True).alias(name))
    return aggs


def fill_levels_wide(
    df: DataFrame,
    key: str,
    period: str,
    numeric: Mapping[str, Column | str],
    categorical: Mapping[str, Column | str],
    approx_accuracy: int | None = None,
    level_names: tuple[str, str, str] = (LEVEL_KEY_PERIOD, LEVEL_PERIOD, LEVEL_GLOBAL),
) -> DataFrame:
    """One row per group of the three levels: ``level``, key, period and one column per output name.

    numeric: output name -> column whose median is taken (NaN counts as missing).
    categorical: output name -> column whose mode is taken (ties to the smallest text).
    Groups with a null period are dropped at the two keyed levels; the overall
    level covers every row.
    """
    gid = F.grouping_id().alias("_gid")
    wide = df.groupingSets([[key, period], [period], []], key, period).agg(gid, *fill_values(numeric, categorical, approx_accuracy))
    lk, lp, lg = level_names
    level = (
        F.when(F.col("_gid") == 0, F.lit(lk))
        .when(F.col("_gid") == 2, F.lit(lp))
        .otherwise(F.lit(lg))
    )
    wide = wide.withColumn("level", level).drop("_gid")
    return wide.where((F.col("level") == lg) | F.col(period).isNotNull())


def require_global_values(long: DataFrame, value_cols: list[str], global_level: str = LEVEL_GLOBAL) -> DataFrame:
    """Fail, naming the column, when a global fill value is null (the column had no value)."""
    checks = {}
    for v in value_cols:
        bad = (F.col("level") == global_level) & F.col(v).isNull() & F.col("_kind").eqNullSafe(F.lit(v))
        checks[v] = F.when(
            bad, F.raise_error(F.concat(F.lit("no value to fill from in column "), F.col("column_name")))
        ).otherwise(F.col(v))
    return long.withColumns(checks)


def fill_levels_long(
    df: DataFrame,
    key: str,
    period: str,
    numeric: Mapping[str, Column | str],
    categorical: Mapping[str, Column | str],
    approx_accuracy: int | None = None,
    check_global: bool = True,
) -> DataFrame:
    """The fill state in long layout: column_name, level, key, period, num_value, cat_value.

    With ``check_global`` the job fails, naming the column, when a column has
    no value at all (its overall median or mode would be null).
    """
    wide = fill_levels_wide(df, key, period, numeric, categorical, approx_accuracy)
    # One generator over the single wide aggregate, so the data is aggregated once.
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"`{name}`").alias("num_value"),
            F.lit(None).cast("string").alias("cat_value"),
            F.lit("num_value").alias("_kind"),
        )
        for name in numeric
    ] + [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(None).cast("double").alias("num_value"),
            F.col(f"`{name}`").alias("cat_value"),
            F.lit("cat_value").alias("_kind"),
        )
        for name in categorical
    ]
    long = wide.select("level", key, period, F.inline(F.array(*cells)))
    if check_global:
        long = require_global_values(long, ["num_value", "cat_value"])
    return long.select("column_name", "level", key, period, "num_value", "cat_value")


def selected_medians(
    df: DataFrame,
    key: str,
    period: str,
    value: str,
    level_names: tuple[str, str, str] = (LEVEL_KEY_PERIOD, LEVEL_PERIOD, LEVEL_GLOBAL),
) -> DataFrame:
    """(level, key, period, median): exact medians at the three levels, however many distinct values a group has.

    Equal values of a group are counted together, and the counts are dealt into
    ranges of values. Adding up each range shows which one or two hold the
    middle of each group; only those are ranked. A range is bounded whatever
    the size of its group, so no task holds all values of a busy month or of
    the whole table. All groups of all levels are worked on together.

    Null and NaN values don't count. A group without any other value has a null
    median; the keyed levels leave out rows that lack one of their keys.
    """
    lk, lp, lg = level_names
    no_key, no_period = F.lit(None).cast(df.schema[key].dataType), F.lit(None).cast(df.schema[period].dataType)
    places = [
        F.when(F.col(key).isNotNull() & F.col(period).isNotNull(), F.struct(F.lit(lk).alias("level"), F.col(key).alias("k"), F.col(period).alias("p"))),
        F.when(F.col(period).isNotNull(), F.struct(F.lit(lp).alias("level"), no_key.alias("k"), F.col(period).alias("p"))),
        F.struct(F.lit(lg).alias("level"), no_key.alias("k"), no_period.alias("p")),
    ]
    counts = (
        df.select(F.explode(F.array_compact(F.array(*places))).alias("place"), nan_to_null(value).alias("v"))
        .groupBy("place", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranged = checkpoint(counts.repartitionByRange("place", "v").withColumn("part", F.spark_partition_id()))

    group = Window.partitionBy("place")
    parts = ranged.where("v IS NOT NULL").groupBy("place", "part").agg(F.sum("n").alias("n"))
    parts = parts.withColumns({"before": F.sum("n").over(group.orderBy("part")) - F.col("n"), "total": F.sum("n").over(group)})
    # Ranks from 0 of the two middle values, which are one and the same if the number is odd.
    middles = parts.select("*", F.explode(F.array(F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2))).alias("rank"))
    middles = middles.where("rank >= before AND rank < before + n").groupBy("place", "part", "before").agg(F.collect_list("rank").alias("ranks"))

    near = ranged.where("v IS NOT NULL").join(broadcast_if_small(middles, BROADCAST_ROW_LIMIT), ["place", "part"])
    last = F.col("before") + F.sum("n").over(Window.partitionBy("place", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    hit = near.withColumn("last", last).select(
        "place", "v", F.size(F.filter("ranks", lambda r: (r < F.col("last")) & (r >= F.col("last") - F.col("n")))).alias("hits")
    )
    found = hit.where("hits > 0").groupBy("place").agg(F.sum(F.col("v") * F.col("hits") * 0.5).alias("median"))
    empty = ranged.select("place", F.lit(None).cast("double").alias("median")).distinct()
    every = found.unionByName(empty).groupBy("place").agg(F.max("median").alias("median"))
    return every.select("place.level", F.col("place.k").alias(key), F.col("place.p").alias(period), "median")
