"""CSV files whose cells may hold line breaks, each bound by its own header, with the clients' own columns kept.

Spark's reader parses the records, but takes one schema for all files and binds
it by position. So files are read together by the width of their headers, as
plain cells, and each file's header then says which cell is which column. The
number of reads is that of different widths, however many column orders occur.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.session import BROADCAST_HEADER_ROW_LIMIT, broadcast_if_small
from pluvio.sources.csv_lines import canonical_names, file_headers, file_lines, missing_token, number, require_columns

# Quotes inside a quoted cell are doubled; spaces around cells belong to them.
# With a set line end, the reader leaves other ones inside quotes as they are.
CSV_FORMAT = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
OWN = "_own_"


def read_csv_records(
    spark: SparkSession, path: str, columns: Sequence[str], numeric: Sequence[str], aliases: Mapping[str, str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Typed rows of the CSV files under ``path``, the records that can't be read, and the names of the files' own columns.

    ``aliases`` maps header names to ``columns``; a file that lacks one of these
    is an error that names both. ``numeric`` columns are doubles, and
    missing-value tokens in ``columns`` are null. Every other column of any file
    comes back as text, exactly as written, under ``_own_0``, ``_own_1``, ...
    in the order of the returned names; it is null in files without it. Of
    columns that a header names twice, the first counts.

    The second table has _file, reason (field_count or not_a_number) and record.
    Records end in a line feed, with or without a carriage return before it.
    Blank lines are no records. Headers must fit in one line. A file is read by one task, since only its
    beginning tells which line breaks are quoted.
    """
    header = file_headers(file_lines(spark, path, "\n")).withColumn("names", canonical_names(F.col("names"), aliases))
    require_columns(header, "_file", columns, {c: c for c in columns})
    names = [r[0] for r in header.select(F.explode("names")).distinct().where(~F.col("col").isin(list(columns))).orderBy("col").collect()]
    wanted = [*columns, *names]
    places = header.select("_file", "crlf", F.transform(F.array(*map(F.lit, wanted)), lambda c: F.array_position("names", c).cast("int")).alias("_at"))

    records = None
    for width, files in header.groupBy(F.size("names")).agg(F.collect_list("_file")).collect():
        cells = [f"c{i}" for i in range(width)]
        schema = ", ".join(f"{c} string" for c in [*cells, "_broken"])
        read = spark.read.schema(schema).options(**CSV_FORMAT, columnNameOfCorruptRecord="_broken").csv([unquote(f) for f in files])
        part = read.select(F.col("_metadata.file_path").alias("_file"), F.array(*cells).alias("_cells"), "_broken")
        records = part if records is None else records.unionByName(part)
    if records is None:
        records = spark.createDataFrame([], "_file string, _cells array<string>, _broken string")

    bound = records.join(broadcast_if_small(places, BROADCAST_HEADER_ROW_LIMIT), "_file").where(~F.coalesce(F.col("_broken").rlike(r"^\s*$"), F.lit(False)))
    last = F.regexp_replace(F.element_at("_cells", -1), "\r$", "")
    whole = F.concat(F.slice("_cells", F.lit(1), F.size("_cells") - 1), F.array(last))
    bound = bound.withColumn("_cells", F.when(F.col("crlf"), whole).otherwise(F.col("_cells")))
    texts = {c: F.get("_cells", F.col("_at")[i] - 1) for i, c in enumerate(wanted)}
    given = [F.when(~missing_token(texts[c]), texts[c]).alias(c) for c in columns]
    own = [texts[c].alias(f"{OWN}{i}") for i, c in enumerate(names)]
    rows = bound.select("_file", "_cells", "_broken", *given, *own)
    wrong = [F.col(c).isNotNull() & number(F.col(c)).isNull() for c in columns if c in numeric]
    reason = F.when(F.col("_broken").isNotNull(), "field_count").when(F.array_contains(F.array(F.lit(False), *wrong), True), "not_a_number")
    judged = rows.withColumn("reason", reason)
    typed = [number(F.col(c)).alias(c) if c in numeric else F.col(c) for c in columns]
    rejected = judged.where("reason IS NOT NULL").select("_file", "reason", F.coalesce("_broken", F.array_join("_cells", ",", "")).alias("record"))
    return judged.where("reason IS NULL").select(*typed, *[f"{OWN}{i}" for i in range(len(names))]), rejected, names
