"""Scoring requests continuously with Structured Streaming, exactly once per request_id.

The stream reads the request table's files as they appear. ``dropDuplicates``
on request_id keeps the ids already seen in the query's state store, saved in
the checkpoint, so a resubmitted request is skipped even across restarts and
however late it arrives (no watermark: lateness never drops a request). Each
micro-batch is scored and written by ``foreachBatch`` into its own folder
``batch=<id>``, overwritten on replay: a batch that is re-run after a crash
replaces its earlier partial output instead of adding to it. Together with
the checkpointed offsets this gives every request exactly one output row.

The ids lie in a RocksDB state store, on the executors' disks and not in their
heaps, so their number is not bounded by memory.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from pluvio import weather
from pluvio.model import RainModel

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
STREAM_COLUMNS = ["request_id", "received_at", "Date", "Location"]


def start_scoring_stream(
    spark: SparkSession,
    source_path: str,
    model: RainModel,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
):
    """Start the scoring stream; returns the StreamingQuery."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source_path):
        # A table stored as one file: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source_path))
        source_path = os.path.dirname(source_path)
    stream = reader.parquet(source_path)
    unique = stream.dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = model.score(batch, keep_columns=STREAM_COLUMNS)
        scored.write.mode("overwrite").parquet(os.path.join(output_path, f"batch={batch_id}"))

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # The query keeps the settings that it starts with; other queries of the session keep theirs.
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_stream_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The scored rows written so far, one per request_id."""
    out = spark.read.parquet(output_path)
    return out.select(*STREAM_COLUMNS, *weather.PREDICTION_COLUMNS)


def table_source_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream over the request table until caught up; return its output."""
    from pluvio.session import output_dir

    # One output and checkpoint folder per source, so runs over different
    # folders never share progress.
    source = table_source_path(data_dir, "score_requests")
    tag = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    base = output_dir(spark, os.path.join("stream_score_requests", tag))
    out_path = os.path.join(base, "output")
    model = RainModel.from_tables(spark, data_dir)
    query = start_scoring_stream(spark, source, model, out_path, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return read_stream_output(spark, out_path)
