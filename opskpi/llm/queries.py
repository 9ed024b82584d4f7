"""Ready-to-run corpus queries: each takes a Spark session and the folder that
holds the tables, applies one operator to a whole table, and returns a DataFrame.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.llm import (
    bpe, embedding_duplicates, line_dedup, near_duplicates, packing, quality_classifier, quality_rules, spelling, toxicity,
    url_filter, warc, whitening,
)
from opskpi.llm.training_rows import bucket
from opskpi.sources.workdir import job_dir

RANKS = "byte_bpe_50k.tiktoken"
#: English pages of example.com only from its www host; no Spanish or French pages of .net hosts.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    codec = bpe.Bpe(spark, rank_path())
    encoded = _table(spark, data_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        bpe.n_tokens(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens, and return a checksum of each piece's tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), rank_path()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then rebuild all records; `record_sha256` is the digest of the whole record."""
    folder = job_dir(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc.with_record(warc.read_archive(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", F.sha2("record", 256).alias("record_sha256"))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by voting rules whose accuracies are estimated."""
    return quality_rules.rate_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = bucket("doc_id", 5) == 0
    model = quality_classifier.train(docs, labels.filter(~held_out))
    return _scored(docs, held_out, quality_classifier.scorer(spark, model)(F.col("text")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a quarter of the labels is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = bucket("doc_id", 4) == 2
    model = toxicity.train(docs, labels.filter(~held_out))
    return _scored(docs, held_out, toxicity.scorer(spark, model)(F.col("text")))


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 75 % alike."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the lines that repeat an earlier line of the corpus, exactly or with one edit."""
    docs = _table(spark, data_dir, "documents")
    return line_dedup.removed_per_document(docs, line_dedup.repeated_lines(docs))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors of one label whose cosine is at least 0.93."""
    return embedding_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    return whitening.whitened_vectors(_table(spark, data_dir, "embeddings"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the url of every page by the longest entry that covers it."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def spelling_groups(docs: DataFrame) -> DataFrame:
    """The words of all documents with the frequent spelling each is a variant of."""
    return spelling.spelling_variants(spelling.count_words(docs))
