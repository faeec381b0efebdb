"""CSV text read line by line, with each file's own header binding its columns by name.

``spark.read.csv`` takes one header for all files and binds the rest by
position, which silently swaps columns of files written in another order.
Here every line stays a row keyed by its file; each file's header is split
once into the positions of the wanted columns, which are joined back to the
file's data lines. Cells in double quotes may hold commas and doubled quotes;
columns that were not asked for are ignored. Headers are one row per file; they are broadcast when
their checked count allows, else joined by a shuffle that adaptive execution
splits when one file holds most of the lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.session import BROADCAST_HEADER_ROW_LIMIT, broadcast_if_small, checkpoint

BOM = "\ufeff"


# A comma, then a cell in double quotes or plain text up to the next comma.
CELL = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def split_fields(line: Column) -> Column:
    """The cells of a CSV line, without the quotes around quoted cells."""

    def plain(cell: Column) -> Column:
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(cell.rlike('(?s)^".*"$'), inner).otherwise(cell)

    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1)), plain)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def header_names(line: Column) -> Column:
    """The cells of a header line, a leading byte-order mark ignored."""
    return split_fields(F.regexp_replace(line, f"^{BOM}", ""))


def missing_token(cell: Column, tokens: Sequence[str] = weather.MISSING_TOKENS) -> Column:
    return cell.isin(list(tokens))


# Digits with an optional sign, fraction and exponent. Spark's own cast also takes suffixes such as 1.5d.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number(cell: Column) -> Column:
    """The cell as a double, null if it is not written as a number."""
    return F.when(cell.rlike(NUMBER), cell.try_cast("double"))


def canonical_names(names: Column, aliases: Mapping[str, str]) -> Column:
    """Map each header name through ``aliases`` (unknown names kept as they are)."""
    amap = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    return F.transform(names, lambda n: F.coalesce(F.try_element_at(amap, n), n))


def request_aliases() -> dict[str, str]:
    """Scoring and training header names -> column-safe request names."""
    out = {}
    for unit, raw, col in zip(weather.REQUEST_UNIT_COLUMNS, weather.REQUEST_RAW_COLUMNS, weather.REQUEST_COLUMNS):
        out[unit] = col
        out[raw] = col
    return out


def bind_lines(
    lines: DataFrame,
    file_col: str,
    line_no_col: str,
    header: DataFrame,
    columns: Sequence[str],
    numeric: Sequence[str],
    aliases: Mapping[str, str],
    tokens: Sequence[str] = weather.MISSING_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Typed rows of data lines, bound by their file's header; and rejected lines.

    lines: file_col, line_no_col, line (data lines only). header: file_col, names.
    Returns (rows, rejected). rows has file_col, line_no_col and ``columns``
    (``numeric`` ones as doubles, others as text); missing tokens become null.
    rejected has file_col, line_no_col and reason: no_header, missing_column or
    repeated_column for all lines of a file whose header is absent, lacks one of
    ``columns`` or has it twice; field_count or not_a_number for single lines.
    """
    names = canonical_names(F.col("names"), aliases)
    wanted = F.array(*[F.lit(c) for c in columns])
    hdr = header.select(
        file_col,
        F.size("names").alias("_width"),
        F.transform(wanted, lambda c: F.array_position(names, c).cast("int")).alias("_at"),
        F.exists(wanted, lambda c: F.size(F.filter(names, lambda n: n == c)) > 1).alias("_repeated"),
    )
    hdr = broadcast_if_small(hdr, BROADCAST_HEADER_ROW_LIMIT)
    # Exploded from an array of one, since filters on the cells would otherwise split the line again for every use of them.
    cells = lines.join(hdr, on=file_col, how="left").withColumn("_fields", F.explode(F.array(split_fields(F.col("line")))))
    fault = (
        F.when(F.col("_at").isNull(), "no_header")
        .when(F.array_contains("_at", 0), "missing_column")
        .when(F.col("_repeated"), "repeated_column")
        .when(F.size("_fields") != F.col("_width"), "field_count")
    )
    texts = []
    for i, c in enumerate(columns):
        raw = F.get("_fields", F.col("_at")[i] - 1)
        texts.append(F.when(~missing_token(raw, tokens), raw).alias(c))
    cells = cells.select(file_col, line_no_col, fault.alias("_fault"), *texts)
    wrong = [F.col(c).isNotNull() & number(F.col(c)).isNull() for c in columns if c in numeric]
    cells = cells.withColumn("_fault", F.when(F.col("_fault").isNotNull(), F.col("_fault")).when(F.array_contains(F.array(F.lit(False), *wrong), True), "not_a_number"))
    typed = [number(F.col(c)).alias(c) if c in numeric else F.col(c) for c in columns]
    rejected = cells.where("_fault is not null").select(file_col, line_no_col, F.col("_fault").alias("reason"))
    return cells.where("_fault is null").select(file_col, line_no_col, *typed), rejected


def require_columns(header: DataFrame, file_col: str, columns: Sequence[str], aliases: Mapping[str, str]) -> None:
    """Fail, naming the column and file, when a header lacks a required column."""
    names = canonical_names(F.col("names"), aliases)
    missing = F.filter(F.array(*[F.lit(c) for c in columns]), lambda c: ~F.array_contains(names, c))
    bad = header.select(file_col, missing.alias("missing")).where(F.size("missing") > 0).limit(1).collect()
    if bad:
        raise ValueError(f"header of {bad[0][file_col]} lacks required column {bad[0]['missing'][0]}")


def file_lines(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """(_file, _start, line, _line_no): all lines of the files; _line_no grows along a file."""
    return spark.read.text(path, lineSep=line_end).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), F.col("value").alias("line")
    ).withColumn("_line_no", F.monotonically_increasing_id())


def file_headers(lines: DataFrame) -> DataFrame:
    """(_file, _first_no, names, crlf): the first line of each file, which is the smallest one of the part at offset 0.

    ``crlf`` tells whether it still ends in a carriage return, which is no part of the last name.
    """
    first = lines.where("_start = 0").groupBy("_file").agg(F.min(F.struct("_line_no", "line")).alias("_first"))
    line = F.col("_first.line")
    names = header_names(F.regexp_replace(line, "\r$", ""))
    return checkpoint(first.select("_file", F.col("_first._line_no").alias("_first_no"), names.alias("names"), line.endswith("\r").alias("crlf")))


def read_csv_files(spark: SparkSession, path: str, columns: Sequence[str], numeric: Sequence[str], aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV files under ``path``, each bound by its own header; fail on a missing column.

    Every file's first line is its header. Missing-value tokens become null;
    ``numeric`` columns are doubles; other columns of the files are ignored.
    """
    aliases = dict(aliases or {c: c for c in columns})
    lines = file_lines(spark, path)
    header = file_headers(lines)
    require_columns(header, "_file", columns, aliases)
    starts = broadcast_if_small(header.select("_file", "_first_no"), BROADCAST_HEADER_ROW_LIMIT)
    data = lines.join(starts, "_file").where("_line_no <> _first_no").select("_file", "_line_no", "line")
    rows, rejected = bind_lines(data, "_file", "_line_no", header, columns, numeric, aliases)
    bad = rejected.limit(1).collect()
    if bad:
        raise ValueError(f"unreadable line ({bad[0]['reason']}) in {bad[0]['_file']}")
    return rows.select(*columns)
