"""Per-user sign-up features of users new in a date range.

One row per user whose first event falls in the range (no event in earlier
shards): the sign-up label and six activity features, with activity cut at the
user's first sign-up. The whole table is one per-user aggregate over the range
scan, after a join with each user's first sign-up time, plus an anti-join with
the ids seen before the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_SITE, FEATURE_END, FEATURE_START, SiteConfig
from clicktrail.functions.params import event_param, param_sum
from clicktrail.functions.urls import channel_group, page_category
from clicktrail.operators.users import USER, event_order_key, first_signup_micros, known_users, look_up, with_user
from clicktrail.sources.ga_export import scan_date_range, scan_history

FEATURE_COLUMNS = [
    "user_pseudo_id",
    "signed_up",
    "total_sessions",
    "total_engagement_sec",
    "first_traffic_channel_group",
    "explore_page_views",
    "shop_page_views",
    "landing_page_category",
]
NUMERIC_FEATURES = ["total_sessions", "total_engagement_sec", "explore_page_views", "shop_page_views"]
CATEGORICAL_FEATURES = ["first_traffic_channel_group", "landing_page_category"]


def signup_features(
    ev: DataFrame,
    start=FEATURE_START,
    end=FEATURE_END,
    known: DataFrame | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Label and features per new user of shards start..end.

    - signed_up: 1 if the user sent a sign-up in range.
    - total_sessions: distinct int session ids of kept events.
    - total_engagement_sec: every engagement_time_msec entry of kept events / 1000.
    - first_traffic_channel_group: channel of the earliest in-range event.
    - explore/shop_page_views: kept page views of '/explore/' and '/shop/' pages.
    - landing_page_category: category of the first in-range page view (not cut
      at sign-up), Other when the user viewed no page.

    Kept events are those up to and including the first sign-up. ``known`` may
    be a precomputed table of user ids seen before ``start``.
    """
    scanned = with_user(scan_date_range(ev, start, end))
    firsts = first_signup_micros(scanned, site)
    loc = event_param("page_location", "string")
    narrow = scanned.select(
        USER,
        "event_timestamp",
        "event_name",
        "traffic_source",
        loc.alias("url"),
        event_param("ga_session_id", "int").alias("session"),
        param_sum("engagement_time_msec", "int").alias("engaged_msec"),
    )
    rows = look_up(narrow, firsts)
    kept = F.col("first_signup_micros").isNull() | (F.col("event_timestamp") <= F.col("first_signup_micros"))
    is_view = F.col("event_name") == "page_view"
    src = F.col("traffic_source.source")
    med = F.col("traffic_source.medium")
    per_user = rows.groupBy(USER).agg(
        F.max((F.col("event_name") == F.lit(site.signup_event)).cast("bigint")).alias("signed_up"),
        F.count_distinct(F.when(kept, F.col("session"))).alias("total_sessions"),
        (F.coalesce(F.sum(F.when(kept, F.col("engaged_msec"))), F.lit(0)) / F.lit(1000.0)).alias(
            "total_engagement_sec"
        ),
        F.min(F.struct(event_order_key(site, src, med).alias("k"), src.alias("s"), med.alias("m"))).alias("touch"),
        F.count_if(kept & is_view & F.coalesce(F.col("url").contains("/explore/"), F.lit(False))).alias("explore_page_views"),
        F.count_if(kept & is_view & F.coalesce(F.col("url").contains("/shop/"), F.lit(False))).alias("shop_page_views"),
        F.min(F.when(is_view, F.struct("event_timestamp", "url"))).alias("landing"),
    )
    seen = known if known is not None else known_users(scan_history(ev, start))
    return per_user.join(seen, USER, "left_anti").select(
        USER,
        "signed_up",
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        F.col("total_engagement_sec").cast("double").alias("total_engagement_sec"),
        channel_group(F.col("touch.s"), F.col("touch.m")).alias("first_traffic_channel_group"),
        "explore_page_views",
        "shop_page_views",
        page_category(F.col("landing.url"), site).alias("landing_page_category"),
    )


def signup_rates(features: DataFrame, by: str) -> DataFrame:
    """Users, sign-ups and sign-up rate per value of a feature column."""
    return features.groupBy(by).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("signed_up").cast("bigint").alias("signups"),
    ).select(by, "users", "signups", (F.col("signups") / F.col("users")).alias("signup_rate"))
