"""Jobs over uploaded CSV files of scoring requests, kept as raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import weather
from pluvio.model import RainModel
from pluvio.session import BROADCAST_NARROW_ROW_LIMIT, broadcast_if_small, checkpoint, output_dir
from pluvio.sources.csv_lines import BOM, bind_lines, header_names, request_aliases
from pluvio.sources.csv_records import CSV_FORMAT, read_csv_records
from pluvio.sources.tables import read_table

# Tokens the quality report counts as missing cells.
REPORT_MISSING_TOKENS = ["", "NA", "NaN", "nan", "-nan", "null", "NULL", "N/A", "#N/A", "None", "n/a"]


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_uploads")


def bind_upload_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed request rows of every well-formed data line, and the rejected lines with a reason.

    Line 1 of each upload is its header; header names in scoring or training
    form both bind the column-safe request columns.
    """
    header = lines.where(F.col("line_no") == 1).select("upload_id", header_names(F.col("line")).alias("names"))
    data = lines.where(F.col("line_no") > 1).select("upload_id", "line_no", "line")
    numeric = set(weather.COLUMN_MEASUREMENTS)
    return bind_lines(data, "upload_id", "line_no", header, weather.REQUEST_COLUMNS, numeric, request_aliases())


def parse_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed data line of the uploads as a typed row; the rest is quarantined with a reason."""
    rows, rejected = bind_upload_lines(upload_lines(spark, data_dir))
    rejected.write.mode("overwrite").parquet(output_dir(spark, "quarantine_upload_lines"))
    return rows


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: byte-order mark, header naming, column order, data lines, bad lines, missing cells."""
    lines = upload_lines(spark, data_dir)
    scoring = F.array(*[F.lit(c) for c in weather.REQUEST_UNIT_COLUMNS])
    training = F.array(*[F.lit(c) for c in weather.REQUEST_RAW_COLUMNS])
    head = lines.where(F.col("line_no") == 1).select(
        "upload_id",
        F.col("line").startswith(BOM).alias("bom"),
        F.split(F.regexp_replace("line", f"^{BOM}", ""), ",", -1).alias("names"),
    )

    def all_in(arr):
        return F.forall("names", lambda n: F.array_contains(arr, n))

    def out_of_order(arr):
        places = F.transform("names", lambda n: F.array_position(arr, n))
        return F.array_sort(places) != places

    naming = F.when(all_in(scoring), "scoring").when(all_in(training), "training").otherwise("mixed")
    head = head.withColumn("naming", naming).withColumn(
        "reordered",
        F.when(F.col("naming") == "scoring", out_of_order(scoring)).when(F.col("naming") == "training", out_of_order(training)),
    )
    hdr = broadcast_if_small(head.select("upload_id", F.size("names").alias("_n")), BROADCAST_NARROW_ROW_LIMIT)
    data = lines.where(F.col("line_no") > 1).join(hdr, "upload_id", "left")
    fields = F.split(F.col("line"), ",", -1)
    bad = F.size(fields) != F.col("_n")
    missing = F.size(F.filter(fields, lambda x: x.isin(REPORT_MISSING_TOKENS)))
    per = data.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("data_lines"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("bad_lines"),
        F.sum(F.when(bad, 0).otherwise(missing)).cast("bigint").alias("missing_cells"),
    )
    out = head.join(per, "upload_id", "left")
    return out.select(
        "upload_id", "bom", "naming", "reordered",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.coalesce("missing_cells", F.lit(0)).cast("bigint").alias("missing_cells"),
    )


def score_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every well-formed data line of every upload; quarantine the rest; one CSV per upload."""
    rows = parse_upload_lines(spark, data_dir)
    model = RainModel.from_tables(spark, data_dir)
    # Stored once: the rows are written in order and returned, and the networks run a single time.
    scored = checkpoint(model.score(rows, keep_columns=["upload_id", "line_no", "Date", "Location"]))
    ordered = scored.repartitionByRange("upload_id", "line_no").sortWithinPartitions("upload_id", "line_no")
    ordered.write.mode("overwrite").partitionBy("upload_id").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(
        output_dir(spark, "scored_uploads_csv")
    )
    return scored


def score_csv_files(spark: SparkSession, path: str, model: RainModel, name: str = "scored_csv_files") -> DataFrame:
    """Score the clients' CSV files under ``path`` and write them as CSV, predictions added.

    The written files hold the 22 columns of a request under their scoring
    names, every column of the clients' own exactly as it came, and the three
    predictions. They lie in the output folder ``name``, replacing earlier ones,
    and are returned as read back. Own columns take no part in scoring, whatever
    they are called. Records that can't be read go to ``<name>_rejected``.
    """
    rows, rejected, own = read_csv_records(spark, path, weather.REQUEST_COLUMNS, weather.COLUMN_MEASUREMENTS, request_aliases())
    rejected.write.mode("overwrite").parquet(output_dir(spark, f"{name}_rejected"))
    scored = model.score(rows).toDF(*weather.REQUEST_UNIT_COLUMNS, *own, *weather.PREDICTION_COLUMNS)
    # An empty text is quoted, so that it does not come back as a missing one.
    scored.write.mode("overwrite").options(**CSV_FORMAT, emptyValue='""').csv(output_dir(spark, name))
    return spark.read.schema(scored.schema).options(**CSV_FORMAT).csv(output_dir(spark, name))
