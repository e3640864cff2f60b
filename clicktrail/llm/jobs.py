"""The document operators applied to the tables of a folder.

Each job takes (spark, data_dir), reads ``documents`` and, where it learns from
labels, ``labels``, and returns its result for every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import exact_copies, filter_audit, lengths, mixing, near_copies, passage_quality, personal_data, piece_codec, repeated_passages, rule_outliers, shards, top_scores


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by attention over its passages."""
    return passage_quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes, equal texts together.

    ``grown_shard`` is null, as one more shard would mean a new assignment.
    """
    placed = shards.shard_documents(_table(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by encoded length, with what each length as a context limit keeps."""
    return lengths.length_histogram(lengths.encoded_lengths(_table(spark, data_dir, "documents"), lengths.ranks_path()))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in every document, with what a trained field adds."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, and how many copies there are."""
    return exact_copies.find_copies(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is passages of 35 words or more that also stand elsewhere, and a digest of the rest."""
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"), 35)


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles, directly or over others."""
    return near_copies.near_copy_groups(_table(spark, data_dir, "documents"), words=3, percent=90)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document: weights 5, 2, 1, at most three epochs."""
    return mixing.mix(_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_epochs=3)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text that they decode to."""
    return piece_codec.encode_documents(_table(spark, data_dir, "documents"), piece_codec.model_path(), decoded=True)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether fixed rules and the isolation forest keep it."""
    return rule_outliers.judge_by_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, among all others."""
    vectors = top_scores.scaled_vectors(_table(spark, data_dir, "embeddings"))
    return top_scores.top_scores(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, at every step of every order."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
