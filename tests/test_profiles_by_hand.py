"""Profiles of sign-up features, session bounds, parameters and the test split, with answers worked out by hand."""

from __future__ import annotations

from hashlib import md5

import pytest

from clicktrail.operators import preprocess, profile, quality, users
from tests.event_rows import ORIGIN, event, events_df, micros, param

FEATURES = (
    "user_pseudo_id string, signed_up bigint, total_engagement_sec double, first_traffic_channel_group string, "
    "explore_page_views bigint, shop_page_views bigint, landing_page_category string"
)


@pytest.fixture(scope="module")
def features(spark):
    rows = [
        ("u1", 0, 0.0, "Direct", 1, 0, "Home"),
        ("u2", 0, 30.0, "Direct", 2, 1, "Home"),
        ("u3", 0, 199.9, "Other", 3, 0, "Explore"),
        ("u4", 1, 10.0, "Direct", 5, 2, "Home"),
        ("u5", 0, 200.0, "Paid Search", 0, 3, "Chat"),
        ("u6", 1, 5.0, None, 9, 9, "Home"),
    ]
    return profile.complete_rows(spark.createDataFrame(rows, FEATURES)).cache()


def test_rows_with_a_missing_value_are_left_out(features):
    assert {r.user_pseudo_id for r in features.collect()} == {"u1", "u2", "u3", "u4", "u5"}


def test_class_balance(spark, features):
    assert {tuple(r) for r in profile.class_balance(features).collect()} == {(0, 4, 80.0), (1, 1, 20.0)}
    # 3.125 and 96.875 percent: halves go to the even digit.
    rare = spark.createDataFrame([(int(i == 0),) for i in range(32)], "signed_up bigint")
    assert {tuple(r) for r in profile.class_balance(rare).collect()} == {(0, 31, 96.88), (1, 1, 3.12)}


def test_category_share_has_every_category_in_both_classes(features):
    got = {tuple(r) for r in profile.category_share(features, ["first_traffic_channel_group"]).collect()}
    name = "first_traffic_channel_group"
    assert got == {
        (name, 0, "Direct", 2, 0.5), (name, 0, "Other", 1, 0.25), (name, 0, "Paid Search", 1, 0.25),
        (name, 1, "Direct", 1, 1.0), (name, 1, "Other", 0, 0.0), (name, 1, "Paid Search", 0, 0.0),
    }


def test_crosstab_takes_shares_before_it_leaves_out_other_channels(features):
    got = {tuple(r)[:3]: r["share"] for r in profile.channel_crosstab(features).collect()}
    assert len(got) == 2 * 3 * 3
    assert {k: v for k, v in got.items() if v} == {(0, "Home", "Direct"): 1.0, (0, "Chat", "Paid Search"): 1.0, (1, "Home", "Direct"): 1.0}


def test_class_means(features):
    assert {tuple(r) for r in profile.class_means(features).collect()} == {(0, 4, 1.5, 1.0), (1, 1, 5.0, 2.0)}


def test_engagement_histogram_without_outliers(features):
    rows = profile.engagement_histogram(features).collect()
    filled = {(r.signed_up, r.bin): r for r in rows if r["count"]}
    # 0, 30 and 199.9 in bins of 6.663 seconds; 10 alone in the middle of 9.5 to 10.5.
    assert len(rows) == 60 and filled.keys() == {(0, 1), (0, 5), (0, 30), (1, 16)}
    assert filled[0, 5].lower == pytest.approx(26.6533, abs=1e-4) and filled[0, 5].density == pytest.approx(1 / (3 * 199.9 / 30))
    assert (filled[1, 16].lower, filled[1, 16].density) == (pytest.approx(10.0), pytest.approx(30.0))


def test_faceted_histogram_has_main_channels_and_landings_only(features):
    rows = profile.engagement_faceted_histogram(features).collect()
    filled = {(r.facet_value, r.signed_up, r.bin): r["count"] for r in rows if r["count"]}
    assert filled == {
        ("Direct", 0, 1): 1, ("Direct", 0, 30): 1, ("Direct", 1, 16): 1, ("Home", 0, 1): 1, ("Home", 0, 30): 1, ("Home", 1, 16): 1,
        ("Explore", 0, 16): 1,
    }


def test_session_bounds(spark):
    rows = [
        event("a", "page_view", micros(1, 0), session=7), event("a", "scroll", micros(1, 90.5), session=7), event("b", "scroll", micros(1, 5), session=7),
        event("a", "scroll", micros(2, 0)), event("a", "scroll", micros(2, 10), session_str="7"), event(None, "scroll", micros(2, 20), session=7),
    ]
    got = {(r.user_pseudo_id, r.ga_session_id, r.seconds, r.events) for r in users.session_bounds(events_df(spark, rows)).collect()}
    assert got == {("a", 7, 90.5, 2), ("b", 7, 0.0, 1), ("a", None, 10.0, 2)}


def test_parameters_as_columns_and_as_rows(spark):
    params = [param("percent_scrolled", integer=90), param("percent_scrolled", integer=10), param("page_title", string="Tea")]
    ev = events_df(spark, [event("a", "scroll", micros(3, 1), page="/shop", session_str="12", params=params, source="google", medium="cpc")])
    [flat] = quality.event_param_flatten(ev).collect()
    assert (flat.page_location, flat.page_title, flat.percent_scrolled) == (f"{ORIGIN}/shop", "Tea", 90)
    assert (flat.ga_session_id, flat.ga_session_id_text, flat.entrances) == (None, "12", None)
    assert (flat.traffic_source, flat.traffic_medium, flat.traffic_name, flat.country) == ("google", "cpc", None, "GB")
    entries = [(r.position, r.key, r.string_value, r.int_value) for r in quality.event_param_entries(ev).collect()]
    assert entries == [
        (1, "page_location", f"{ORIGIN}/shop", None), (2, "ga_session_id", "12", None), (3, "percent_scrolled", None, 90),
        (4, "percent_scrolled", None, 10), (5, "page_title", "Tea", None),
    ]


def test_split_depends_on_seed_and_id_alone(spark):
    ids = [f"user {i}" for i in range(300)]
    table = spark.createDataFrame([(i, 1) for i in ids], "user_pseudo_id string, other int")
    for seed in (42, 43):
        want = {i for i in ids if int(md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) % 100 < 20}
        assert {r.user_pseudo_id for r in preprocess.test_split(table, seed).collect() if r.in_test} == want
        train, test = preprocess.split_rows(table.limit(100), seed)
        assert {r.user_pseudo_id for r in test.collect()} <= want and not {r.user_pseudo_id for r in train.collect()} & want
