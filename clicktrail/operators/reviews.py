"""Conversation-review statistics: tag counts, tag ratings, reviewer workload.

A review is one ``review_id``; re-delivered rows carry the same id and the same
values, so one row per id is kept before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.text import split_tags
from clicktrail.functions.times import utc_date


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id (re-deliveries are identical copies)."""
    return reviews.dropDuplicates(["review_id"])


def tag_counts(df: DataFrame, col: str = "tags", sep: str = ",") -> DataFrame:
    """Occurrences of each tag in delimited lists, most frequent first.

    Exactly-empty tokens are dropped before stripping, so a blank token counts
    as the empty tag ''. Repeats within one list all count.
    """
    return (
        df.select(F.explode(split_tags(col, sep)).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("tag"))
    )


def review_tag_counts(reviews: DataFrame) -> DataFrame:
    """Tag occurrences over unique reviews."""
    return tag_counts(unique_reviews(reviews))


def review_tag_ratings(reviews: DataFrame) -> DataFrame:
    """Per tag: reviews carrying it, how many are rated, and their mean rating."""
    per_review = unique_reviews(reviews).select(
        "review_id", "rating", F.explode(F.array_distinct(split_tags("tags"))).alias("tag")
    )
    return per_review.groupBy("tag").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated_reviews"),
        F.avg("rating").alias("mean_rating"),
    )


def reviewer_daily_reviews(reviews: DataFrame) -> DataFrame:
    """Per reviewer and UTC day: reviews, conversations, rated count, mean rating."""
    return (
        unique_reviews(reviews)
        .select(
            "reviewer",
            utc_date(F.unix_micros("reviewed_at")).alias("review_date"),
            "conversation_id",
            "rating",
        )
        .groupBy("reviewer", "review_date")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("conversation_id").alias("conversations"),
            F.count("rating").alias("rated"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def valid_rating(rating: str = "rating"):
    """NULL or an integer from 1 to 5."""
    r = F.col(rating)
    return r.isNull() | r.between(1, 5)


def clean_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean table keyed by review id, quarantined reviews).

    Copies are collapsed with their count; tags become a list (NULL stays NULL,
    '' becomes an empty list); a review rated outside 1..5 is quarantined.
    """
    grouped = reviews.groupBy("review_id").agg(
        F.any_value("conversation_id").alias("conversation_id"),
        F.any_value("reviewer").alias("reviewer"),
        F.any_value("reviewed_at").alias("reviewed_at"),
        F.any_value("rating").alias("rating"),
        F.any_value("tags").alias("raw_tags"),
        F.any_value("note").alias("note"),
        F.count(F.lit(1)).alias("copies"),
    )
    shaped = grouped.select(
        "review_id",
        "conversation_id",
        "reviewer",
        "reviewed_at",
        F.col("rating").cast("int").alias("rating"),
        split_tags("raw_tags").alias("tags"),
        "note",
        "copies",
    )
    return shaped.where(valid_rating()), shaped.where(~valid_rating())
