"""Network inputs: encode filled rows into 25 features, fit and apply the scaler.

Encoding and scaling are native expressions (sin, cos, a literal compass map,
arithmetic with literal means and scales), so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.functions.encoding import (
    compass_degrees,
    cyclic_cos,
    cyclic_sin,
    degrees_cos,
    degrees_sin,
    yes_no,
)


def encoded_feature_columns(
    measurement_columns: Sequence[str] = weather.COLUMN_MEASUREMENTS,
    compass: Mapping[str, float] | None = None,
    rain_today: str = "RainToday",
    wind_columns: Sequence[str] = weather.WIND_COLUMNS,
    month: str = "Month",
) -> list[Column]:
    """The 25 unscaled inputs in saved order, as Column expressions.

    Measurements as they are; RainToday as 1/0; sin and cos of each wind
    direction's compass angle; sin and cos of the month on a 12-month circle.
    Unknown text gives null, which the caller may treat as unscoreable.
    """
    cols = [F.col(c).cast("double") for c in measurement_columns]
    cols.append(yes_no(rain_today).cast("double"))
    for w in wind_columns:
        deg = compass_degrees(w, compass)
        cols.append(degrees_sin(deg))
        cols.append(degrees_cos(deg))
    cols.append(cyclic_sin(month, 12.0))
    cols.append(cyclic_cos(month, 12.0))
    return cols


def with_feature_columns(df: DataFrame, names: Sequence[str], exprs: Sequence[Column], prefix: str = "_f") -> DataFrame:
    """Add the feature expressions as ``_f0`` .. ``_f24``."""
    return df.withColumns({f"{prefix}{i}": e for i, e in enumerate(exprs)})


def fit_scaler(df: DataFrame, feature_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation per feature (scale 1 when it is 0).

    One aggregation pass with partial aggregation on the map side; the result
    has one row per position: position, feature, mean, scale.
    """
    aggs = []
    for i, c in enumerate(feature_cols):
        aggs.append(F.avg(c).alias(f"m{i}"))
        aggs.append(F.stddev_pop(c).alias(f"s{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(names[i]).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            )
            for i in range(len(feature_cols))
        ]
    )
    return wide.select(F.inline(rows))


def standardised(feature_cols: Sequence[str], means: Sequence[float], scales: Sequence[float]) -> list[Column]:
    """(x - mean) / scale per feature, with literal means and scales; null stays null."""
    return [(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(feature_cols, means, scales)]
