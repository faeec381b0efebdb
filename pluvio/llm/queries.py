"""Jobs over the tables of a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.contamination import contamination
from pluvio.llm.language import fit_language_model
from pluvio.llm.license_scan import license_scan
from pluvio.llm.near_copies import near_copy_groups
from pluvio.llm.packing import pack_documents
from pluvio.llm.personal_data import KINDS, personal_data
from pluvio.llm.quality import fit_quality_model
from pluvio.llm.repeated_bytes import remove_repeated_bytes
from pluvio.llm.repeated_words import remove_repeated_words
from pluvio.llm.web_archive import read_archives, write_archives
from pluvio.session import work_dir
from pluvio.sources.tables import read_table


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), shingle=4)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the share of their words inside them."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the probability that it is toxic or junk, and whether it is rejected."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.score(F.col("text")).alias("p_reject"))
    return scored.withColumn("rejected", F.col("p_reject") >= 0.5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's emails, addresses, card and phone numbers: counts and a digest of the exact ones, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id").join(personal_data(docs), "doc_id", "left")
    exact = F.filter("spans", lambda s: s["exact"])

    def listed(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))

    def number(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("spans", F.coalesce("spans", F.array())).select(
        "doc_id", *map(number, KINDS), F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens that hold every document whole, in order, piece by piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by a model that learns from four fifths of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as web archives, read these back, and report each page's record."""
    folder = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    chunks = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder, with_data=False)
    stored = F.col("record_type") == "response"
    return chunks.where("last").select(
        "page_id",
        F.when(stored, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 or more words that stand more than once in the corpus."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).drop("kept_text")


def repeated_byte_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 100 or more bytes that stand earlier in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).drop("kept")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or carries the notice of."""
    return license_scan(read_table(spark, data_dir, "documents"))
