"""Cascading fill of missing cells from a saved three-level fill state.

A missing cell takes the first non-null of: its (key, period) value, its
period value, the overall value. The state arrives in long layout (one row
per column, level and group); it is pivoted once into one wide row per group,
so the cascade is two left equi-joins and a ``coalesce`` per column.

Join strategy: the period level has at most 12 rows (months 1-12 are the
only keys kept), so it is broadcast; the overall level is one row and goes in
as literals. The (key, period) level grows with the number of stations, so it
is broadcast only after its row count is checked against
``BROADCAST_ROW_LIMIT``; above that, it is a shuffle join, where adaptive
execution splits a hot station's partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.encoding import nan_to_null
from pluvio.operators.levels import LEVEL_GLOBAL, LEVEL_KEY_PERIOD, LEVEL_PERIOD
from pluvio.session import BROADCAST_ROW_LIMIT, broadcast_if_small


@dataclass(frozen=True)
class FillColumn:
    """A column to fill: its name in the state, in the data, and whether it is numeric."""

    state_name: str
    column: str
    numeric: bool

    @property
    def value_field(self) -> str:
        return "num_value" if self.numeric else "cat_value"


def _wide(state: DataFrame, columns: Sequence[FillColumn], keys: list[str], prefix: str) -> DataFrame:
    aggs = [
        F.max(F.when(F.col("column_name") == fc.state_name, F.col(fc.value_field))).alias(f"{prefix}{i}")
        for i, fc in enumerate(columns)
    ]
    return state.groupBy(*keys).agg(*aggs)


def apply_fill(
    df: DataFrame,
    state: DataFrame,
    columns: Sequence[FillColumn],
    key: str = "Location",
    period: str = "Month",
    with_levels: bool = False,
) -> DataFrame:
    """Fill ``columns`` of ``df`` from ``state`` (column_name, level, key, period, num_value, cat_value).

    A present value is never changed (NaN counts as missing in numeric
    columns). An unknown key, a null period or a null state value falls
    through to the next level. With ``with_levels`` each column also gets
    ``<column>__level``: present, station_month, month, global or null when
    still missing. Row count and order of columns are kept.
    """
    state = state.select("column_name", "level", key, period, "num_value", "cat_value")

    sm_state = state.where(F.col("level") == LEVEL_KEY_PERIOD)
    sm = _wide(sm_state, columns, [key, period], "_sm")
    m = _wide(
        state.where((F.col("level") == LEVEL_PERIOD) & F.col(period).between(1, 12)), columns, [period], "_m"
    )
    g_rows = _wide(state.where(F.col("level") == LEVEL_GLOBAL), columns, [], "_g").collect()
    g = g_rows[0] if g_rows else None

    sm_side = broadcast_if_small(sm, BROADCAST_ROW_LIMIT)

    out = df.join(sm_side, on=[key, period], how="left").join(F.broadcast(m), on=[period], how="left")
    filled: dict[str, Column] = {}
    for i, fc in enumerate(columns):
        src = nan_to_null(fc.column) if fc.numeric else F.col(fc.column)
        glit = F.lit(g[f"_g{i}"] if g is not None else None)
        glit = glit.cast("double" if fc.numeric else "string")
        filled[fc.column] = F.coalesce(src, F.col(f"_sm{i}"), F.col(f"_m{i}"), glit)
        if with_levels:
            filled[f"{fc.column}__level"] = (
                F.when(src.isNotNull(), F.lit("present"))
                .when(F.col(f"_sm{i}").isNotNull(), F.lit(LEVEL_KEY_PERIOD))
                .when(F.col(f"_m{i}").isNotNull(), F.lit(LEVEL_PERIOD))
                .when(glit.isNotNull(), F.lit(LEVEL_GLOBAL))
            )
    out = out.withColumns(filled)
    helper = [c for c in out.columns if c.startswith("_sm") or c.startswith("_m")]
    keep = [c for c in df.columns] + [c for c in filled if c not in df.columns]
    return out.drop(*helper).select(*keep)


def fill_columns(measurements: Sequence[tuple[str, str]], categorical: Sequence[str]) -> list[FillColumn]:
    """FillColumn list from (state name, column) pairs for measurements and names for text columns."""
    return [FillColumn(s, c, True) for s, c in measurements] + [FillColumn(c, c, False) for c in categorical]
