"""Loaded shards, what is remembered of every user, and tables that are read again."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators.features import signup_features
from clicktrail.plans.ingest import first_seen_users, ingest_daily_export, merge_shards, user_profiles, users_seen_before
from clicktrail.sources.ga_export import EVENT_SCHEMA
from clicktrail.sources.shard_store import ShardStore, within
from clicktrail.sources.stored import stored_once
from tests.event_rows import SITE, day, event, events_df, micros
from tests.sql_compare import rows_of_spark


def visits(**users: list[int]) -> list[dict]:
    """One page view per user and day of January, made up for the test."""
    return [event(user, "page_view", micros(d, 60), page="/", session=d, source="google", medium="organic") for user, days in users.items() for d in days]


@pytest.fixture
def export(spark, tmp_path):
    """Writes events as an export with a folder for each day; days that it had and now lacks are written without rows."""
    path = str(tmp_path / "export")

    def write(rows, only=None):
        days = {r["shard_date"] for r in rows} if only is None else only
        for d in days:
            of_day = events_df(spark, [r for r in rows if r["shard_date"] == d]).drop("shard_date")
            of_day.coalesce(1).write.mode("overwrite").parquet(f"{path}/shard_date={d}")
        return path

    return write


def test_a_shard_that_is_now_empty_keeps_no_row(spark, export, tmp_path):
    store = str(tmp_path / "store")
    path = export(visits(a=[1, 2, 3], b=[2]))
    assert ingest_daily_export(spark, path, store).count() == 4
    export(visits(a=[1]), only=[day(1), day(2)])
    assert ingest_daily_export(spark, path, store, "2024-01-02", "20240102").count() == 0
    left = ShardStore(spark, store).read("events", EVENT_SCHEMA)
    assert {(r.user_pseudo_id, r.shard_date) for r in left.collect()} == {("a", day(1)), ("a", day(3))}


def test_quarantined_rows_are_replaced_with_their_shard(spark, export, tmp_path):
    store = str(tmp_path / "store")
    bad = [r | {"event_name": None} for r in visits(a=[2])]
    path = export(visits(b=[1, 2]) + bad)
    assert ingest_daily_export(spark, path, store).count() == 2
    quarantined = lambda: [r.reason for r in ShardStore(spark, store).read("quarantine", T.StructType([*EVENT_SCHEMA, T.StructField("reason", T.StringType())])).collect()]
    assert quarantined() == ["missing event_name"]
    export(visits(a=[2]))
    assert ingest_daily_export(spark, path, store, day(2), day(2)).count() == 1
    assert quarantined() == []


def test_a_load_that_stops_before_the_switch_changes_nothing(spark, tmp_path, monkeypatch):
    store = ShardStore(spark, str(tmp_path / "store"))
    first, second = events_df(spark, visits(a=[1, 2])), events_df(spark, visits(b=[1]))
    store.replace({"events": first}, within())

    def stop(manifest):
        raise InterruptedError

    monkeypatch.setattr(store, "_switch", stop)
    with pytest.raises(InterruptedError):
        store.replace({"events": second}, within())
    monkeypatch.undo()
    assert rows_of_spark(store.read("events", EVENT_SCHEMA)) == rows_of_spark(first)
    store.replace({"events": second}, within())
    assert rows_of_spark(store.read("events", EVENT_SCHEMA)) == rows_of_spark(second)


def test_of_two_loads_at_once_one_fails(spark, tmp_path):
    store = ShardStore(spark, str(tmp_path / "store"))
    begun = store.manifest()
    store.replace({"events": events_df(spark, visits(a=[1]))}, within())
    with pytest.raises(RuntimeError, match="another load"):
        store._switch(begun)
    assert store.read("events", EVENT_SCHEMA).count() == 1


def test_first_seen_table_is_extended_by_new_and_changed_shards(spark, export, tmp_path):
    store = str(tmp_path / "seen")
    seen = lambda: {r.user_pseudo_id: r.first_shard.day for r in first_seen_users(spark, path, store).collect()}
    loads = lambda: {d: e["load"] for d, e in ShardStore(spark, store).manifest()["shards"]["first_seen"].items()}
    path = export(visits(a=[1, 2], b=[2]) + [event(None, "page_view", micros(1))])
    assert seen() == {"a": 1, "b": 2}
    before = loads()
    assert seen() == {"a": 1, "b": 2} and loads() == before
    export(visits(c=[3], a=[3]))
    assert seen() == {"a": 1, "b": 2, "c": 3}
    assert {d for d, load in loads().items() if before.get(d) != load} == {"2024-01-03"}
    export(visits(b=[1]))  # a was a mistake
    assert seen() == {"b": 1, "a": 2, "c": 3}
    export([], only=[day(2)])
    assert seen() == {"b": 1, "a": 3, "c": 3}


def test_features_need_no_history_but_the_first_seen_table(spark, export, tmp_path):
    rows = visits(old=[1, 5], late=[4, 6], new=[5, 6], unseen=[2]) + [event("new", "signUp", micros(6, 90), session=6)]
    path = export(rows)
    ev = events_df(spark, rows)
    want = signup_features(ev, day(5), day(6), site=SITE)
    known = users_seen_before(spark, path, day(5), str(tmp_path / "seen"))
    in_range = spark.read.schema(EVENT_SCHEMA).option("basePath", path).parquet(*(f"{path}/shard_date={day(d)}" for d in (5, 6)))
    got = signup_features(in_range, day(5), day(6), known, SITE)
    assert [r.user_pseudo_id for r in got.collect()] == ["new"]
    assert rows_of_spark(got) == rows_of_spark(want)


def test_closed_shards_are_read_from_the_snapshot(spark, tmp_path):
    users = {f"u{i}": [d for d in range(1, 29) if (d * i) % 5 == 1] for i in range(1, 9)}
    rows = visits(**users) + [event("u1", "signUp", micros(9, 5), session=9)]
    whole = rows_of_spark(merge_shards(spark, events_df(spark, rows), None, str(tmp_path / "whole"), SITE))
    base, ev = str(tmp_path / "daily"), events_df(spark, rows).cache()
    for d in range(1, 29):
        merge_shards(spark, ev, [day(d)], base, SITE)
    store = ShardStore(spark, base)
    closed = store.manifest()["snapshots"]["profiles"]
    assert len(closed["of"]) >= 7 and max(closed["of"]) <= "2024-01-20"
    assert rows_of_spark(user_profiles(spark, base, SITE)) == whole
    # A closed shard that is merged again makes its old values in the snapshot void.
    first = min(closed["of"])
    without = ev.where(F.col("shard_date") != F.lit(dt.date.fromisoformat(first)))
    merge_shards(spark, without, [first], base, SITE)
    assert rows_of_spark(user_profiles(spark, base, SITE)) == rows_of_spark(merge_shards(spark, without, None, str(tmp_path / "without"), SITE))


def test_a_stored_table_is_read_again_until_its_source_changes(spark, export):
    path, built = export(visits(a=[1])), []

    def table(settings=1):
        def build():
            built.append(settings)
            return spark.read.parquet(path).select("user_pseudo_id")

        return [r.user_pseudo_id for r in stored_once(spark, "stored_for_a_test", path, (settings, os.getpid()), build).collect()]

    assert table() == table() == ["a"] and built == [1]
    assert table(2) == ["a"] and built == [1, 2]
    export(visits(a=[1], b=[2]))
    assert sorted(table()) == ["a", "b"] and built == [1, 2, 1]


def test_an_export_in_one_file_is_read_again_when_it_changes(spark, tmp_path):
    path = str(tmp_path / "one.parquet")
    events_df(spark, visits(a=[1, 2])).write.parquet(path)
    assert users_seen_before(spark, path, "2024-01-02").count() == 1
    events_df(spark, visits(a=[2], b=[2])).write.mode("overwrite").parquet(path)
    assert {tuple(r) for r in first_seen_users(spark, path).collect()} == {("a", day(2)), ("b", day(2))}
