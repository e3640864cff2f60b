"""Events have long parameter lists, so whole rows are neither sorted nor shuffled where that can be spared."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import features, quality, users
from clicktrail.sources.files import overwrite_shards
from clicktrail.sources.shard_store import ShardStore, within
from tests.event_rows import SITE, day, event, events_df, micros

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def visits(spark):
    rows = [event(f"u{i % 20}", "signUp" if i % 33 == 0 else "page_view", micros(1 + i % 3, i), page="/shop/", session=i) for i in range(200)]
    return events_df(spark, rows)


@pytest.fixture
def open_files(spark, visits, monkeypatch):
    """How many files a task may have open in each write."""
    seen, kind = [], type(visits.write)
    write = kind.parquet
    monkeypatch.setattr(kind, "parquet", lambda self, *a, **b: seen.append(int(spark.conf.get(OPEN_FILES))) or write(self, *a, **b))
    return seen


def test_a_table_by_day_is_written_without_sorting(spark, visits, open_files, tmp_path):
    before = spark.conf.get(OPEN_FILES)
    overwrite_shards(visits, str(tmp_path / "table"))
    assert open_files and min(open_files) > 31 and spark.conf.get(OPEN_FILES) == before
    assert spark.read.parquet(str(tmp_path / "table")).groupBy("shard_date").count().count() == 3


@pytest.fixture
def few_broadcasts(spark):
    """As if there were too many sign-ups for Spark to send them to every task by itself."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def events_stay(found) -> bool:
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    return "_share" not in plan and "strategy=broadcast" in plan


def test_events_before_a_signup_are_found_without_a_shuffle(visits, few_broadcasts):
    assert events_stay(users.pre_signup_events(visits, SITE))


@pytest.mark.parametrize("most", [1, 3, 100])
def test_looked_up_values_are_those_of_a_join(visits, most):
    values = users.first_signup_micros(visits, SITE)
    found = users.look_up(visits, values, most=most).select("event_timestamp", "first_signup_micros")
    assert sorted(map(str, found.collect())) == sorted(map(str, visits.join(values, users.USER, "left").select(*found.columns).collect()))


def test_section_views_before_a_signup_are_counted_without_moving_events(visits, few_broadcasts):
    found = users.section_page_views(users.before_conversion(visits, SITE))
    assert events_stay(found) and found.count() == 20


def test_engagement_before_a_signup_is_summed_without_moving_events(visits, few_broadcasts):
    found = users.engagement_seconds(users.before_conversion(visits, SITE))
    assert events_stay(found) and found.count() == 20


@pytest.mark.parametrize("bits", [64, quality.BITS])
def test_events_without_a_copy_stay_where_they_are(visits, bits):
    again = visits.where(F.col("event_timestamp") % 7 == 0)
    found = quality.exact_resend_removal(visits.unionByName(again).coalesce(1), bits).collect()
    copies = {r.event_timestamp for r in again.collect()}
    assert len(found) == 200 and all(r.copies == 1 + (r.event_timestamp in copies) for r in found)
    if bits == quality.BITS:
        single = [r.event_timestamp for r in visits.collect() if r.event_timestamp not in copies]
        assert [r.event_timestamp for r in found if r.copies == 1] == single


def test_copies_in_the_quality_report_of_a_shard(visits):
    """Every event of the second day is sent three times."""
    second = visits.where(F.col("shard_date") == day(2))
    found = {r.shard_date: (r.rows, r.resent) for r in quality.shard_quality_report(visits.unionByName(second).unionByName(second), SITE).collect()}
    assert found == {day(1): (67, 0), day(2): (201, 134), day(3): (66, 0)}


def test_a_load_is_written_without_sorting(spark, visits, open_files, tmp_path):
    store = ShardStore(spark, str(tmp_path / "store"))
    store.replace({"events": visits}, within())
    assert open_files and min(open_files) > 31
    assert store.read("events", visits.schema).count() == 200


def test_features_are_made_without_moving_events(visits, few_broadcasts):
    found = features.signup_features(visits, day(1), day(3), visits.limit(0).select(users.USER), SITE)
    assert events_stay(found) and found.count() == 20
