"""From raw documents to encoded training data, in stages.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns a table of documents; the last returns piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import exact_copies, mixing, near_copies, passage_quality, piece_codec
from clicktrail.llm.tables import written


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that the quality classifier rejects."""
    return passage_quality.good_documents(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of texts that share most of their five-word shingles."""
    return near_copies.drop_near_copies(docs, words=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources at their target weights; a document comes as often as the mix takes it."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document of the mix."""
    return piece_codec.encode_documents(docs, piece_codec.model_path())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each stored before the next reads it."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
