"""Per-user and per-session building blocks.

Design note on skew: one monitoring crawler id can hold a large share of all
rows. Nothing here uses a window partitioned by user; per-user values are
computed with ``groupBy(user).agg(...)``, which aggregates map-side before the
shuffle, so a hot user costs one partial row per input partition. Joining those
per-user rows back to events goes through ``look_up``, which leaves the events
where they are, or ``attach``, which spreads each user's events over several tasks,
so that a following aggregate by user starts within them.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_SITE, SiteConfig
from clicktrail.functions.params import event_param, param_sum
from clicktrail.functions.times import event_ts, utc_date
from clicktrail.functions.urls import channel_group, page_category
from clicktrail.sources.ga_export import scan_date_range, scan_history

USER = "user_pseudo_id"


def with_user(ev: DataFrame) -> DataFrame:
    """Rows that carry a user id."""
    return ev.where(F.col(USER).isNotNull())


def event_order_key(site: SiteConfig = DEFAULT_SITE, *extra: Column) -> Column:
    """Event order within a user or session: timestamp, the session-start event
    first, then event name, then ``extra`` values (NULL first)."""
    not_start = (F.col("event_name") != F.lit(site.session_start_event)).cast("int")
    return F.struct(F.col("event_timestamp"), not_start, F.col("event_name"), *extra)


def touches(ev: DataFrame, by: Sequence[str] = (USER,), site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The earliest event of each ``by``, as ``touch``: its order, source and medium. The least of several touches is that of all."""
    src = F.col("traffic_source.source")
    med = F.col("traffic_source.medium")
    earliest = F.min(F.struct(event_order_key(site, src, med).alias("k"), src.alias("source"), med.alias("medium")))
    return with_user(ev).groupBy(*by).agg(earliest.alias("touch"))


def touch_channels(found: DataFrame) -> DataFrame:
    """Source, medium and channel group of each user's touch."""
    return found.select(
        USER,
        F.col("touch.source").alias("source"),
        F.col("touch.medium").alias("medium"),
        channel_group(F.col("touch.source"), F.col("touch.medium")).alias("channel_group"),
    )


def first_touch(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Source, medium and channel group of each user's earliest event of any name.

    The traffic source of that event is taken even when it is NULL. Ties: session
    start first, event name, then source and medium with NULL first.
    """
    return touch_channels(touches(ev, site=site))


def landing_page(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """URL and category of each user's earliest page view (ties by URL, NULL first)."""
    loc = event_param("page_location", "string")
    picked = (
        with_user(ev)
        .where(F.col("event_name") == "page_view")
        .select(USER, F.struct(F.col("event_timestamp"), loc.alias("url")).alias("k"))
        .groupBy(USER)
        .agg(F.min("k").alias("k"))
    )
    return picked.select(
        USER,
        F.col("k.url").alias("landing_page"),
        page_category(F.col("k.url"), site).alias("landing_page_category"),
    )


def session_bounds(ev: DataFrame) -> DataFrame:
    """Start, end, length and event count per (user, int session id); events
    without an int id form one NULL-id group per user."""
    sid = event_param("ga_session_id", "int")
    g = (
        with_user(ev)
        .select(USER, sid.alias("ga_session_id"), "event_timestamp")
        .groupBy(USER, "ga_session_id")
        .agg(
            F.min("event_timestamp").alias("lo"),
            F.max("event_timestamp").alias("hi"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    return g.select(
        USER,
        "ga_session_id",
        event_ts("lo").alias("first_ts"),
        event_ts("hi").alias("last_ts"),
        ((F.col("hi") - F.col("lo")) / F.lit(1_000_000.0)).alias("seconds"),
        "events",
    )


def first_signup_micros(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Earliest sign-up timestamp (microseconds) of each user who signed up."""
    return (
        with_user(ev)
        .where(F.col("event_name") == F.lit(site.signup_event))
        .groupBy(USER)
        .agg(F.min("event_timestamp").alias("first_signup_micros"))
    )


def busy_values(rows: DataFrame, column: str, least: float) -> list:
    """Values that hold more than ``least`` of the rows, at most 1 / ``least`` of them, from a sketch of the column."""
    found, n = rows.agg(F.expr(f"approx_top_k({column}, {ceil(1 / least)}, 10000)"), F.count(F.lit(1))).first()
    return [r["item"] for r in found if r["item"] is not None and r["count"] > least * n]


def attach(rows: DataFrame, values: DataFrame, keys: list[str], how: str = "left", shares: int = 32, busy: float = 0.005) -> DataFrame:
    """Join event rows with a table that has one row per ``keys``.

    If the first key has a value with more than a share ``busy`` of all rows, these
    are split into ``shares`` by their timestamp and its row on the other side is
    repeated for each. So a busy user's events don't meet in one task, and an
    aggregate by user that follows combines them before its shuffle.
    """
    is_busy = F.col(keys[0]).isin(busy_values(rows, keys[0], busy))
    share = F.when(is_busy, F.pmod(F.xxhash64("event_timestamp"), F.lit(shares)).cast("int")).otherwise(0)
    split = rows.withColumn("_share", share)
    repeated = values.withColumn("_share", F.explode(F.when(is_busy, F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(F.array(F.lit(0)))))
    return split.join(repeated, [*keys, "_share"], how).drop("_share")


#: Rows of a table that every task gets at most to look them up: about 100 MB of user ids.
LOOKED_UP = 1_000_000


def look_up(rows: DataFrame, values: DataFrame, key: str = USER, most: int | None = None) -> DataFrame:
    """Left join of event rows with a table that has one row per ``key``, without shuffling the events.

    Every task gets the table. If it has more than ``most`` rows (``LOOKED_UP``), every
    task gets about so many, chosen by a hash of their key, and only events of other
    keys are shuffled.
    """
    n, most = values.count(), LOOKED_UP if most is None else most
    if n <= most:
        return rows.join(F.broadcast(values), key, "left")
    near = F.pmod(F.xxhash64(key), F.lit(n)) < most
    far = attach(rows.where(~near), values.where(~near), [key])
    return far.unionByName(rows.where(near).join(F.broadcast(values.where(near)), key, "left"))


def before_conversion(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Events of each user up to and including their first sign-up (ties kept);
    every event of users who never signed up. Rows without user are dropped."""
    firsts = first_signup_micros(ev, site)
    return (
        look_up(with_user(ev), firsts)
        .where(F.col("first_signup_micros").isNull() | (F.col("event_timestamp") <= F.col("first_signup_micros")))
        .drop("first_signup_micros")
    )


def pre_signup_events(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The kept events with their identifying columns and parameter list."""
    return before_conversion(ev, site).select("shard_date", "event_timestamp", "event_name", USER, "event_params")


def engagement_seconds(kept: DataFrame) -> DataFrame:
    """Per user: sum of every ``engagement_time_msec`` entry on kept events / 1000."""
    return kept.groupBy(USER).agg(
        (F.coalesce(F.sum(param_sum("engagement_time_msec", "int")), F.lit(0)) / F.lit(1000.0)).alias("engagement_sec")
    )


def section_page_views(kept: DataFrame) -> DataFrame:
    """Per user: kept page views of '/explore/' and '/shop/' sub-pages."""
    loc = event_param("page_location", "string")
    is_view = F.col("event_name") == "page_view"
    return kept.groupBy(USER).agg(
        F.count_if(is_view & F.coalesce(loc.contains("/explore/"), F.lit(False))).alias("explore_page_views"),
        F.count_if(is_view & F.coalesce(loc.contains("/shop/"), F.lit(False))).alias("shop_page_views"),
    )


def first_signup(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Time, UTC date and session number of each user's first sign-up, and the
    number of sign-up rows they sent. The session number is the smallest among
    sign-ups that carry an int session id."""
    sid = event_param("ga_session_id", "int")
    num = event_param("ga_session_number", "int")
    g = (
        with_user(ev)
        .where(F.col("event_name") == F.lit(site.signup_event))
        .groupBy(USER)
        .agg(
            F.min("event_timestamp").alias("first"),
            F.min(F.when(sid.isNotNull(), num)).alias("signup_session_number"),
            F.count(F.lit(1)).alias("signups"),
        )
    )
    return g.select(
        USER,
        event_ts("first").alias("first_signup_ts"),
        utc_date("first").alias("first_signup_date"),
        "signup_session_number",
        "signups",
    )


def known_users(history: DataFrame) -> DataFrame:
    """Distinct non-NULL user ids of a set of events."""
    return with_user(history).select(USER).distinct()


def new_users_in_range(ev: DataFrame, start, end, known: DataFrame | None = None) -> DataFrame:
    """Users with an event in shards start..end and none in any earlier shard.

    ``known`` may be a precomputed table of users seen before ``start``; by
    default it is derived from the earlier shards of ``ev``.
    """
    in_range = scan_date_range(ev, start, end)
    first = (
        with_user(in_range)
        .groupBy(USER)
        .agg(F.min(F.struct("event_timestamp", "shard_date")).alias("f"))
    )
    seen = known if known is not None else known_users(scan_history(ev, start))
    return first.join(seen, USER, "left_anti").select(
        USER,
        event_ts("f.event_timestamp").alias("first_seen_ts"),
        F.col("f.shard_date").alias("first_shard"),
    )


def new_users_daily(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """New users per UTC day of their first event, by first-touch channel group."""
    src = F.col("traffic_source.source")
    med = F.col("traffic_source.medium")
    firsts = (
        with_user(ev)
        .groupBy(USER)
        .agg(F.min(F.struct(event_order_key(site, src, med).alias("k"), src.alias("s"), med.alias("m"))).alias("f"))
    )
    return (
        firsts.select(
            utc_date(F.col("f.k.event_timestamp")).alias("day"),
            channel_group(F.col("f.s"), F.col("f.m")).alias("channel_group"),
        )
        .groupBy("day", "channel_group")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
