"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Row limits for broadcasting a lookup table to every task, by row width, so
# that a broadcast stays within a few tens of megabytes.
BROADCAST_ROW_LIMIT = 100_000  # wide rows: a fill-state level, about 20 values per row
BROADCAST_NARROW_ROW_LIMIT = 1_000_000  # one short key per row: a station list
BROADCAST_HEADER_ROW_LIMIT = 20_000  # one CSV header (about 22 names) per row


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pluvio") -> SparkSession:
    """A session tuned for this library: AQE on, UTC, Arrow on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster the setting is required, since executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="pluvio-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """A named output folder that later sessions find again.

    It lies under ``spark.pluvio.output.dir``, or else under the configured
    checkpoint folder itself, not the part of it that belongs to one session.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)
    base = spark.conf.get("spark.pluvio.output.dir", None) or os.path.join(shared, "outputs")
    return os.path.join(base, name)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count stops at ``max_rows + 1``, so checking a large table is cheap.
    Above the limit the join is a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a result feeds several jobs and must not be recomputed
    differently (splits, training shards), and so survives lost executors.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
