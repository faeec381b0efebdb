"""The corpus pipeline: from raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm import stages
from pluvio.session import work_dir
from pluvio.sources.tables import read_table

STAGES = [
    ("quality classifier", stages.drop_rejected),
    ("near duplicates", stages.drop_near_copies),
    ("benchmark decontamination", stages.drop_contaminated),
    ("personal data", stages.redact_personal_data),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; each result is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
