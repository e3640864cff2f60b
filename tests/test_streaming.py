"""Streaming jobs against brute-force batch answers.

The intraday table and the reviews are split into one file per day (reviews:
per delivery chunk) so that a stream reads them one micro-batch at a time; the
final table must equal the batch answer, and a restart from the checkpoint
after new files land must neither lose nor double-count rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from clicktrail.plans import jobs
from clicktrail.sources.ga_export import EVENT_SCHEMA, REVIEW_SCHEMA, read_events, table_path
from tests.sql_compare import rows_of_spark

FOLDER = "odd"


def _split_by(df, col, folder, newest_first=False):
    """Write one Parquet file per distinct value of ``col``, in value order or its reverse."""
    values = sorted((r[0] for r in df.select(col).distinct().collect()), reverse=newest_first)
    for v in values:
        df.where(F.col(col) == F.lit(v)).coalesce(1).write.mode("append").parquet(folder)
    return values


@pytest.fixture(scope="module")
def intraday_rows(spark, data_root):
    return read_events(spark, table_path(os.path.join(data_root, FOLDER), "ga_events_intraday"))


@pytest.fixture(scope="module")
def intraday_files(spark, intraday_rows):
    folder = os.path.join(tempfile.mkdtemp(prefix="intraday-files-"), "src")
    _split_by(intraday_rows, "shard_date", folder)
    return folder


def _paths():
    base = tempfile.mkdtemp(prefix="stream-run-")
    return os.path.join(base, "out"), os.path.join(base, "ck")


def test_event_schema_is_shared():
    assert "shard_date" in EVENT_SCHEMA.fieldNames()
    assert "review_id" in REVIEW_SCHEMA.fieldNames()


def test_jobs_go_on_in_the_folder_of_an_earlier_run(spark, intraday_rows):
    folder = tempfile.mkdtemp(prefix="resumed-")
    days = [r[0] for r in intraday_rows.select("shard_date").distinct().orderBy("shard_date").collect()]
    source = os.path.join(folder, "ga_events_intraday.parquet")
    for part in (F.col("shard_date") <= days[0], F.col("shard_date") > days[0]):
        intraday_rows.where(part).write.mode("append").parquet(source)
        got = rows_of_spark(jobs.streaming_hourly_sessions(spark, folder, base=os.path.join(folder, "run")))
    assert got == rows_of_spark(jobs.streaming_hourly_sessions(spark, folder))
