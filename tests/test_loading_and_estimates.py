"""Jobs without a SQL statement of their result, checked by round trips,
brute-force recomputation and error bounds:

- the daily ingest returns exactly its source rows, and a rerun of one shard
  changes nothing;
- the user profile table is the same whether shards are merged one at a time
  (in any order), all at once, or merged twice;
- sketch-based counts stay within a few percent of the exact counts;
- partial dependence equals forcing the feature by hand, and the tree node
  table is consistent with itself.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clicktrail.operators import models, users
from clicktrail.operators.preprocess import split_rows
from clicktrail.plans import jobs
from clicktrail.plans.ingest import ingest_daily_export, merge_shards
from clicktrail.sources.ga_export import EVENT_COLUMNS, read_events, table_path
from clicktrail.sources.shard_store import ShardStore
from tests.sql_compare import rows_of_spark


def _close(approx, exact, rel=0.03, abs_=2):
    return abs(approx - exact) <= max(abs_, rel * exact)


# ------------------------------------------------------------------ loading


def test_ingest_round_trip_and_rerun(spark, data_root):
    src = table_path(os.path.join(data_root, "odd"), "ga_events")
    base = tempfile.mkdtemp(prefix="ingest-")
    table = lambda: ShardStore(spark, base).read("events", source.schema)
    source = read_events(spark, src)
    loaded = ingest_daily_export(spark, src, base)
    assert rows_of_spark(loaded.select(*EVENT_COLUMNS)) == rows_of_spark(source.select(*EVENT_COLUMNS))
    before = rows_of_spark(table().select(*EVENT_COLUMNS))
    day = source.agg(F.min("shard_date")).first()[0]
    again = ingest_daily_export(spark, src, base, start=day, end=day)
    assert again.count() == source.where(F.col("shard_date") == F.lit(day)).count()
    assert rows_of_spark(table().select(*EVENT_COLUMNS)) == before


def test_profiles_do_not_depend_on_merge_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    ev = read_events(spark, table_path(data_dir, "ga_events"))
    days = [r[0] for r in ev.select("shard_date").distinct().orderBy("shard_date").collect()]
    at_once = merge_shards(spark, ev, None, tempfile.mkdtemp(prefix="profiles-all-"))
    one_by_one_base = tempfile.mkdtemp(prefix="profiles-each-")
    for d in reversed(days):
        one_by_one = merge_shards(spark, ev, [d], one_by_one_base)
    assert rows_of_spark(one_by_one) == rows_of_spark(at_once)
    # A rerun of a shard that was already merged leaves the table unchanged.
    rerun = merge_shards(spark, ev, [days[0]], one_by_one_base)
    assert rows_of_spark(rerun) == rows_of_spark(at_once)
    events = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").count()
    got = at_once.select("user_pseudo_id", "events")
    assert rows_of_spark(got) == rows_of_spark(events.withColumnRenamed("count", "events"))


# ------------------------------------------------------------------ sketches


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_daily_active_users(spark, sf01):
    exact = {r["day"]: r for r in jobs.daily_active_users(spark, sf01).collect()}
    approx = jobs.approx_daily_active_users(spark, sf01).collect()
    assert {r["day"] for r in approx} == set(exact)
    for r in approx:
        assert r["events"] == exact[r["day"]]["events"]
        assert _close(r["users"], exact[r["day"]]["users"])


def test_approx_cohort_retention_users(spark, sf01):
    key = ("first_event_date", "return_event_date")
    exact = {tuple(r[k] for k in key): r["retained_users"] for r in jobs.cohort_retention_users(spark, sf01).collect()}
    approx = {tuple(r[k] for k in key): r["retained_users"] for r in jobs.approx_cohort_retention_users(spark, sf01).collect()}
    assert set(approx) == set(exact)
    assert all(_close(approx[k], exact[k]) for k in exact)


def test_approx_journey_edges(spark, sf01):
    key = ("source_event", "destination_event")
    exact = {tuple(r[k] for k in key): r["sessions"] for r in jobs.user_journey_edges(spark, sf01).collect()}
    approx = {tuple(r[k] for k in key): r["sessions"] for r in jobs.approx_journey_edges(spark, sf01).collect()}
    assert set(approx) == set(exact)
    assert all(_close(approx[k], exact[k]) for k in exact)


def test_approx_top_search_terms(spark, sf01):
    exact = {r["term"]: r["clicks"] for r in jobs.search_term_counts(spark, sf01).collect()}
    top = jobs.approx_top_search_terms(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert len(top) == min(50, len(exact))
    listed = {r["term"] for r in top}
    for r in top:
        assert _close(r["clicks"], exact[r["term"]])
    floor = min(exact[t] for t in listed)
    assert all(c <= floor * 1.05 + 2 for t, c in exact.items() if t not in listed)


def test_only_busy_users_are_repeated(spark):
    events = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "robot").otherwise(F.concat(F.lit("u"), F.col("id") % 900)).alias("user"), F.col("id").alias("event_timestamp"))
    assert users.busy_values(events, "user", 0.005) == ["robot"]
    values = events.groupBy("user").agg(F.count("*").alias("n"))
    joined = users.attach(events, values, ["user"]).collect()
    assert len(joined) == 3000 and {r["n"] for r in joined if r["user"] == "robot"} == {1000}
    assert all(r["n"] for r in joined)


def test_approx_engagement_quantiles_are_quantiles(spark, sf01):
    feats = jobs.signup_features(spark, sf01)
    keys = ["first_traffic_channel_group", "signed_up"]
    q = jobs.approx_engagement_quantiles(spark, sf01)
    for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        ranks = (
            feats.join(q.select(*keys, col), keys)
            .groupBy(*keys)
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("total_engagement_sec") <= F.col(col)).alias("at_or_below"),
                F.count_if(F.col("total_engagement_sec") < F.col(col)).alias("below"),
            )
            .collect()
        )
        assert ranks
        for r in ranks:
            # The value is a data value whose rank brackets p (within one row).
            assert r["at_or_below"] >= p * r["n"] - 1
            assert r["below"] <= p * r["n"] + 1


# ------------------------------------------------------------------ models


@pytest.fixture(scope="module")
def forest(spark, sf01):
    return jobs.fitted_model(spark, sf01, "forest", num_trees=10)


def test_partial_dependence_matches_forcing_by_hand(forest):
    pd = {r["grid_value"]: r["mean_probability"] for r in models.partial_dependence(forest).collect()}
    assert 1 <= len(pd) <= 100
    p1 = vector_to_array(F.col("probability"))[1]
    for g in sorted(pd)[:: max(1, len(pd) // 3)]:
        forced = forest.test.withColumn("total_engagement_sec", F.lit(g))
        want = forest.pipeline.transform(forced).agg(F.avg(p1)).first()[0]
        assert abs(pd[g] - want) < 1e-9


def test_model_comparison_on_held_out_rows(spark, sf01):
    table = {r["model"]: r for r in jobs.signup_model_comparison(spark, sf01).collect()}
    assert set(table) == {"logistic", "tree", "forest"}
    encoded = jobs.signup_feature_encoding(spark, sf01)
    for kind, r in table.items():
        _, test = split_rows(encoded, models.SPLIT_SEED[kind])
        assert r["test_rows"] == test.count()
        assert r["positive_rows"] == test.where(F.col("signed_up") == 1).count()
        assert 0.0 <= r["accuracy"] <= 1.0
        if r["roc_auc"] is not None:
            assert 0.0 <= r["roc_auc"] <= 1.0


def test_tree_node_table_is_consistent(spark, sf01):
    nodes = jobs.tree_node_table(spark, sf01, max_depth=3).collect()
    by_id = {r["node_id"]: r for r in nodes}
    assert by_id[0]["parent_id"] is None and by_id[0]["depth"] == 0
    assert max(r["depth"] for r in nodes) <= 3
    children: dict[int, list] = {}
    for r in nodes:
        if r["parent_id"] is not None:
            assert by_id[r["parent_id"]]["depth"] == r["depth"] - 1
            assert r["node_id"] > r["parent_id"]
            children.setdefault(r["parent_id"], []).append(r)
    for pid, kids in children.items():
        assert len(kids) == 2
        assert by_id[pid]["feature"] is not None
        assert sum(k["rows"] for k in kids) == by_id[pid]["rows"]


def test_shard_merged_again_without_session_ids_loses_its_sessions(spark, data_root):
    rows = read_events(spark, table_path(os.path.join(data_root, "sf0.001"), "ga_events"))
    day = rows.agg(F.min("shard_date")).first()[0]
    rows = rows.where(F.col("shard_date") == F.lit(day)).cache()
    base = tempfile.mkdtemp(prefix="profiles-")
    assert merge_shards(spark, rows, None, base).agg(F.sum("sessions")).first()[0] > 0
    without = rows.withColumn("event_params", F.filter("event_params", lambda p: p["key"] != "ga_session_id"))
    assert merge_shards(spark, without, None, base).agg(F.sum("sessions")).first()[0] == 0
