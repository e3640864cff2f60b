"""Readers for the analytics export and its side tables.

The export is read with a declared schema (no inference), and range filters are
written on ``shard_date`` itself, so they reach the Parquet scan as pushed
filters, or as partition filters when the table is laid out by ``shard_date``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.times import parse_day

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
PARAM_ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("shard_date", T.DateType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(PARAM_ENTRY)),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("browser", T.StringType()),
                ]
            ),
        ),
        T.StructField("geo", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("platform", T.StringType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("conversation_id", T.LongType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("tags", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("legacy_path", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("published_on", T.DateType()),
        T.StructField("retired", T.BooleanType()),
    ]
)

REPORT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("report", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("first_event", T.StringType()),
        T.StructField("return_event", T.StringType()),
        T.StructField("signup_filter", T.StringType()),
        T.StructField("channel_groups", T.ArrayType(T.StringType())),
        T.StructField("session_number_lower", T.StringType()),
        T.StructField("session_number_upper", T.StringType()),
        T.StructField("selected_events", T.ArrayType(T.StringType())),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The event export at ``path`` (a file or a ``shard_date``-partitioned folder)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def scan_date_range(ev: DataFrame, start=None, end=None) -> DataFrame:
    """Events of the daily shards in the inclusive range; ``None`` leaves a side open."""
    cond = None
    if start is not None:
        cond = F.col("shard_date") >= parse_day(start)
    if end is not None:
        c = F.col("shard_date") <= parse_day(end)
        cond = c if cond is None else cond & c
    return ev if cond is None else ev.where(cond)


def scan_history(ev: DataFrame, start) -> DataFrame:
    """Events of every shard strictly before ``start``."""
    return ev.where(F.col("shard_date") < parse_day(start))


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVIEW_SCHEMA).parquet(path)


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARTICLE_SCHEMA).parquet(path)


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_REQUEST_SCHEMA).parquet(path)
