"""Preparation of a station history into labelled training rows.

The stages, in order: keep accepted stations, attach the next row's rainfall
as tomorrow's amount, parse the date and derive the month, drop rows that are
mostly empty, drop rows without both targets, and move to column-safe unit
names. All are narrow DataFrame operations except the next-row target, which
is a chunked window (see ``pluvio.operators.series``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.functions.encoding import nan_to_null, parse_iso_date_strict
from pluvio.operators.series import attach_next


def is_missing(c: Column, numeric: bool) -> Column:
    """True for null, and for NaN in a numeric column."""
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def keep_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly; null never matches."""
    return df.where(F.col(column).isin(list(values)))


def with_parsed_date(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Add ``parsed_date`` (ISO text to date; other text is an error naming it) and ``Month``."""
    return df.withColumn("parsed_date", parse_iso_date_strict(date_col)).withColumn(
        "Month", F.month("parsed_date")
    )


def history_order(df: DataFrame, key: str = "Location", date: str = "parsed_date") -> list[Column]:
    """Order of a station's rows: date, nulls last, then every other column in table order.

    NaN sorts as null, so rows differing only in NaN versus null are ties.
    """
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    rest = [
        nan_to_null(c) if c in numeric else F.col(c)
        for c in df.columns
        if c not in (key, date, "Date", "Month")
    ]
    return [F.col(date)] + rest


def with_next_rainfall(
    df: DataFrame,
    key: str = "Location",
    rain_col: str = "Rainfall",
    out_col: str = "RainfallTomorrow",
) -> DataFrame:
    """Attach the rainfall of each station's next recorded row, across date gaps.

    Expects ``parsed_date``. Null or NaN rainfall on the next row gives null; a
    missing value is never skipped. The series is split by month of date.
    """
    order = history_order(df, key)
    out = attach_next(
        df,
        key=key,
        order=order,
        values={out_col: nan_to_null(rain_col)},
        chunk=F.trunc("parsed_date", "month"),
    )
    return out.drop("has_next")


def non_missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Number of cells among ``columns`` that are neither null nor NaN."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    terms = [F.when(is_missing(F.col(c), c in numeric), 0).otherwise(1) for c in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def sparse_row_cells(history_columns: Sequence[str] = weather.HISTORY_COLUMNS) -> list[str]:
    """The 25 cells the sparse-row rule counts: 23 history columns, target, month."""
    return list(history_columns) + ["RainfallTomorrow", "Month"]


def drop_sparse_rows(df: DataFrame, cells: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least half (rounded down) of ``cells`` present; adds ``non_missing``."""
    cells = list(cells or sparse_row_cells())
    return df.withColumn("non_missing", non_missing_count(df, cells)).where(
        F.col("non_missing") >= len(cells) // 2
    )


def drop_unlabelled(df: DataFrame, label: str = "RainTomorrow", amount: str = "RainfallTomorrow") -> DataFrame:
    """Keep rows whose tomorrow label and tomorrow amount are both known."""
    return df.where(F.col(label).isNotNull() & F.col(amount).isNotNull() & ~F.isnan(amount))


def to_column_names(df: DataFrame) -> DataFrame:
    """Rename history measurements to column-safe unit names and clean NaN to null.

    ``Rainfall`` becomes ``RainfallToday_mm`` and ``RainfallTomorrow`` becomes
    ``RainfallTomorrow_mm``; names already in that form are left alone.
    """
    renames = {m.raw: m.column for m in weather.MEASUREMENTS if m.raw in df.columns}
    if "RainfallTomorrow" in df.columns:
        renames["RainfallTomorrow"] = weather.TARGET_AMOUNT
    out = df.withColumnsRenamed(renames)
    doubles = [c for c in weather.COLUMN_MEASUREMENTS + [weather.TARGET_AMOUNT] if c in out.columns]
    return out.withColumns({c: nan_to_null(c) for c in doubles})


def prepare_history(history: DataFrame, stations: Sequence[str] | None = weather.STATIONS) -> DataFrame:
    """Labelled training rows from a raw station history.

    stations: the accepted stations; None keeps every station.
    Output: Location, Date (date), Month, the 16 measurements under column-safe
    names (NaN cleaned to null), the three wind columns, RainToday,
    RainTomorrow and RainfallTomorrow_mm. Copies of a row are kept.
    """
    rows = history if stations is None else keep_values(history, "Location", stations)
    rows = with_next_rainfall(with_parsed_date(rows))
    rows = drop_unlabelled(drop_sparse_rows(rows))
    rows = to_column_names(rows)
    keep = (
        ["Location", F.col("parsed_date").alias("Date"), "Month"]
        + weather.COLUMN_MEASUREMENTS
        + weather.CATEGORICAL_COLUMNS
        + [weather.TARGET_LABEL, weather.TARGET_AMOUNT]
    )
    return rows.select(*keep)
