"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length. That histogram is small, as lengths
repeat, and running sums over it from either end answer how many tokens there
are, what a quantile is, and how many tokens stay if each document is cut at a
limit.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import small_batches, texts_of

#: How the vocabulary splits a text before merging bytes: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: White space so long that it isn't left to the pattern, which needs a stack as deep as it is long.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def token_count(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a whole text.

    White space is one part to the pattern, but for its last character if a word
    follows. So long white space can be counted by itself, with the same result.
    """
    n = start = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        n += len(encoding.encode_ordinary(text[start : space.start()])) + len(encoding._encode_single_piece(text[space.start() : end]))
        start = end
    return n + len(encoding.encode_ordinary(text[start:]))


def encoded_lengths(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, length): tokens of each whole text.

    Null and empty texts have 0. Repeated rows count each. An empty table gives no rows.
    """
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in f if line.strip())}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in small_batches(batches):
            n = [token_count(encoding, t) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64())], ["doc_id", "length"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lengths, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, each read as a context limit.

    n_docs and n_tokens: of exactly this length. docs_over and tokens_over: of
    longer documents. tokens_kept: what stays if every document is cut here.
    tokens_cut: what is lost. share_within: share of documents that fit. Repeated
    rows count each; no rows give an empty histogram.
    """
    over = Window.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total_docs, total_tokens = F.sum("n_docs").over(everything), F.sum("n_tokens").over(everything)
    return (
        lengths.groupBy("length")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .withColumn("n_tokens", F.col("length") * F.col("n_docs"))
        .withColumn("docs_over", F.coalesce(F.sum("n_docs").over(over), F.lit(0)))
        .withColumn("tokens_over", F.coalesce(F.sum("n_tokens").over(over), F.lit(0)))
        .withColumn("tokens_cut", F.col("tokens_over") - F.col("docs_over") * F.col("length"))
        .withColumn("tokens_kept", total_tokens - F.col("tokens_cut"))
        .withColumn("share_within", 1 - F.col("docs_over") / total_docs)
    )


def tokens_within(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(limit, docs_within, tokens_kept) for any limits, also lengths that don't occur."""
    wanted = F.explode(F.array(*map(F.lit, limits))).alias("limit")
    fits = F.col("length") <= F.col("limit")
    return (
        histogram.select("length", "n_docs", wanted)
        .groupBy("limit")
        .agg(
            F.sum(F.when(fits, F.col("n_docs")).otherwise(0)).alias("docs_within"),
            F.sum(F.least("length", "limit") * F.col("n_docs")).alias("tokens_kept"),
        )
    )


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """(share, length): the least length that at least this share of documents doesn't exceed."""
    wanted = F.explode(F.array(*(F.lit(float(s)) for s in shares))).alias("share")
    return histogram.select("length", "share_within", wanted).where("share_within >= share").groupBy("share").agg(F.min("length").alias("length"))


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
