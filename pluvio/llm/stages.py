"""Stages of a corpus pipeline: each takes (spark, docs, data_dir) and returns the documents it keeps.

All but the last return the columns of ``docs``; extra columns pass through,
whatever their names. A null text is an empty one, and an empty table stays
empty. Stages that compare documents treat rows with one doc_id as one
document, of which one row stays; rows without a doc_id are told apart by their
texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.contamination import contamination
from pluvio.llm.near_copies import near_copy_groups
from pluvio.llm.packing import pack_documents
from pluvio.llm.personal_data import personal_data, redact
from pluvio.llm.quality import fit_quality_model
from pluvio.session import checkpoint
from pluvio.sources.tables import read_table


def _id() -> Column:
    """doc_id, or where it is null a number made from the text, larger than ids in use."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return F.coalesce(F.col("doc_id"), made)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each id; of rows that repeat an id, one is chosen by a hash of its text."""
    repeated = checkpoint(docs.select(_id().alias("id")).groupBy("id").count().where("count > 1").select("id"))
    if repeated.isEmpty():
        return docs
    single = docs.join(repeated, _id() == repeated["id"], "left_anti")
    again = docs.join(repeated, _id() == repeated["id"], "left_semi")
    chosen = again.groupBy(_id()).agg(F.min_by(F.struct("*"), F.struct(F.xxhash64("text"), "text")).alias("row"))
    return single.unionByName(chosen.select("row.*"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_id().alias("doc_id"), "text")


def drop_rejected(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject as toxic or junk."""
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies (five-word shingles, 80%)."""
    docs = _one_row_each(docs)
    kept = near_copy_groups(_keyed(docs)).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, _id() == kept["kept_id"], "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    docs = _one_row_each(docs)
    found = contamination(_keyed(docs), read_table(spark, data_dir, "benchmark"))
    dropped = found.where("contaminated").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, _id() == dropped["dropped_id"], "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    docs = _one_row_each(docs)
    return redact(docs, personal_data(_keyed(docs)), _id())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as pieces of training sequences of at most 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
