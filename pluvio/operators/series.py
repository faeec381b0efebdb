"""Next-row values over keyed series, split so that no series lands in one task.

A plain ``lead`` over ``Window.partitionBy(key)`` puts a whole series in one
task; a station or user holding a third of the table would then be one task.
Here each series is cut into chunks by a coarse, order-preserving column
(a month of dates, a minute of timestamps). ``lead`` runs inside each
(key, chunk). Only the first and last rows of the chunks then meet in a
second window per key, where the last row of a chunk finds the first row of
the next one; all other rows stay in windows of their own chunk. The table is
read once. Exact copies of a row are collapsed first and expanded afterwards,
so a group of repeated rows costs one row in the window, however many copies
it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPY_STRETCH = 4096


def nulls_last_key(cols: Sequence[Column]) -> Column:
    """A struct that sorts ascending by ``cols`` with nulls last, field by field."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)


def attach_next(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    values: Mapping[str, Column],
    chunk: Column | None = None,
) -> DataFrame:
    """Add, for every row, ``values`` evaluated on the next row of its series.

    key: the series key column; rows with a null key belong to no series and have no next row.
    order: sort expressions within a series, ascending, nulls last; rows equal in all
      of them are interchangeable and must be equal in ``values``, so ``order`` should
      cover every column that matters (exact copies then sort together).
    values: output name -> expression, read from the next row.
    chunk: an expression that never decreases along ``order`` (nulls last), used
      to split long series; without it a series is one chunk.

    Returns df's columns plus each output name and ``has_next`` (False on the
    last row of a series). One output row per input row, copies included.
    """
    cols = df.columns
    chunk = F.lit(0) if chunk is None else chunk
    # Exact copies are collapsed, so a repeated row enters the windows once.
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).select(
        *cols,
        "_copies",
        nulls_last_key([chunk]).alias("_chunk"),
        nulls_last_key(list(order)).alias("_order"),
        F.struct(*[v.alias(n) for n, v in values.items()]).alias("_vals"),
    )
    # Rows without a key have no next row; they are spread out instead of sharing a window.
    rows = rows.withColumn("_spread", F.when(F.col(key).isNull(), F.xxhash64("_order")))

    in_chunk = Window.partitionBy(key, "_spread", "_chunk").orderBy("_order")
    rows = rows.withColumns({"_next": F.lead("_vals").over(in_chunk), "_place": F.row_number().over(in_chunk)})
    is_edge = (F.col("_place") == 1) | F.col("_next").isNull()
    across = Window.partitionBy(key, "_spread", "_inner").orderBy("_chunk", "_order")
    rows = rows.withColumn("_inner", F.when(~is_edge, F.col("_chunk")))
    rows = rows.withColumn("_next", F.coalesce("_next", F.lead("_vals").over(across)))

    # Copies are counted out in stretches, so no array grows with their number.
    stretch = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPY_STRETCH)))
    rows = rows.withColumn("_stretch", stretch)
    first = F.col("_stretch") * COPY_STRETCH + 1
    rows = rows.withColumn("_copy", F.explode(F.sequence(first, F.least(first + (COPY_STRETCH - 1), F.col("_copies")))))
    nxt = F.when(F.col("_copy") < F.col("_copies"), F.col("_vals")).otherwise(F.col("_next"))
    nxt = F.when(F.col(key).isNotNull(), nxt)
    return rows.withColumn("_next", nxt).select(
        *cols, *[F.col("_next")[n].alias(n) for n in values], F.col("_next").isNotNull().alias("has_next")
    )
