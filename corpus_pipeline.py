"""Turns raw documents into packed training sequences.

Each stage takes a Spark session, the documents its predecessor kept and the folder
of the tables, and returns a DataFrame. `run` writes every stage's result to the session's
shared checkpoint folder and reads it again for the next one, so a lost executor
never costs more than the stage it was working on.

Null, empty and blank texts leave with the quality rules at the latest. Repeated rows of one
document are judged alike and stay or go together. Texts of any length are read whole.
An empty table gives an empty result, and further columns travel along until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.llm import line_dedup, near_duplicates, packing, quality_classifier, quality_rules
from opskpi.llm.queries import rank_path
from opskpi.llm.storage import stored

MIN_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on `labels`, scores below MIN_QUALITY."""
    model = quality_classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_classifier.scorer(spark, model)(F.col("text")) >= MIN_QUALITY)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or that the voting rules find bad."""
    rejected = quality_rules.rate_documents(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier line already said; documents left without words go."""
    return line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left into sequences of at most 2048 tokens."""
    return packing.pack(docs, rank_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
