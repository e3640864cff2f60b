"""Loading jobs: typed daily export tables, and what is remembered of every user.

All load whole daily shards into a ``ShardStore``: a rerun replaces exactly the
shards it covers, also those that have become empty, and a job stopped half way
has changed nothing and is simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_SITE, SiteConfig
from clicktrail.functions.params import event_param
from clicktrail.functions.times import as_date, event_ts
from clicktrail.operators.traffic import unite_sketches, user_sketches
from clicktrail.operators.users import USER, event_order_key, with_user
from clicktrail.session import work_path
from clicktrail.sources.ga_export import EVENT_COLUMNS, EVENT_SCHEMA, read_events, scan_date_range
from clicktrail.sources.shard_store import NO_DAY, History, ShardStore, within
from clicktrail.sources.stored import shard_versions, stored_once

REQUIRED = ("shard_date", "event_timestamp", "event_name")


def validate_export(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``event_ts`` added, quarantined rows with a reason).

    The schema is enforced by the reader; rows missing a shard date, timestamp
    or event name are quarantined.
    """
    missing = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED])
    good = ev.where(~missing).select(*EVENT_COLUMNS, event_ts("event_timestamp").alias("event_ts"))
    bad = ev.where(missing).select(*EVENT_COLUMNS, reason.alias("reason"))
    return good, bad


def ingest_daily_export(spark: SparkSession, source: str, store: str, start=None, end=None) -> DataFrame:
    """Load export shards start..end into the tables ``events`` and ``quarantine`` of a store.

    Returns the loaded shards as read back.
    """
    good, bad = validate_export(scan_date_range(read_events(spark, source), start, end))
    tables = ShardStore(spark, store)
    tables.replace({"events": good, "quarantine": bad}, within(as_date(start), as_date(end)))
    return scan_date_range(tables.read("events", good.schema), start, end)


# ---------------------------------------------------------------- histories of a source


def history_of(spark: SparkSession, source: str, history: History, store: str | None = None) -> DataFrame:
    """A history of all shards in the export at ``source``, as that is now.

    The table is kept in ``store``, by default one for this source in the session's
    shared folder. Only shards that are new or changed since are read. An export
    without a folder for each day has one table, made anew when its files change.
    """
    versions = {d: v for d, v in shard_versions(spark, source).items() if d != NO_DAY}
    ev = read_events(spark, source)
    if "" in versions:
        return stored_once(spark, history.table, source, "all shards", lambda: history.combine(history.summarise(ev).drop("shard_date")))
    tables = ShardStore(spark, store or work_path(spark, f"{history.table}_by_day", sha256(source.encode()).hexdigest()[:32], fresh=False))
    known = tables.days(history.table)
    changed = {as_date(d) for d in versions.keys() | known.keys() if versions.get(d) != known.get(d)}
    if changed:
        tables.replace({history.table: history.summarise(ev.where(F.col("shard_date").isin(*changed)))}, changed.__contains__, versions)
        tables.close_shards(history, EVENT_SCHEMA)
    return tables.history(history, EVENT_SCHEMA)


def _users_of_shards(ev: DataFrame) -> DataFrame:
    return with_user(ev).select("shard_date", USER).distinct().withColumn("first_shard", F.col("shard_date"))


FIRST_SEEN = History("first_seen", _users_of_shards, lambda rows: rows.groupBy(USER).agg(F.min("first_shard").alias("first_shard")))


def first_seen_users(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """(user_pseudo_id, first_shard) of everyone in the export at ``source``, kept as ``history_of`` says."""
    return history_of(spark, source, FIRST_SEEN, store)


def users_seen_before(spark: SparkSession, source: str, start, store: str | None = None) -> DataFrame:
    """Ids of the users with an event in a shard before ``start``."""
    return first_seen_users(spark, source, store).where(F.col("first_shard") < F.lit(as_date(start))).select(USER)


#: One sketch of the users of each UTC day. A late row adds to its own day, whatever its shard.
DAILY_USERS = History("daily_users", lambda ev: user_sketches(ev, "shard_date"), unite_sketches)


# ---------------------------------------------------------------- user profiles


def _profile_history(site: SiteConfig) -> History:
    """What a profile needs of each shard, and of many."""
    src, med = F.col("traffic_source.source"), F.col("traffic_source.medium")

    def summarise(ev: DataFrame) -> DataFrame:
        return with_user(ev).groupBy(USER, "shard_date").agg(
            F.min("event_timestamp").alias("first_micros"),
            F.max("event_timestamp").alias("last_micros"),
            F.min("shard_date").alias("first_shard"),
            F.max("shard_date").alias("last_shard"),
            F.count(F.lit(1)).alias("events"),
            F.min(F.struct(event_order_key(site, src, med).alias("k"), src.alias("source"), med.alias("medium"))).alias("touch"),
            F.min(F.when(F.col("event_name") == F.lit(site.signup_event), F.col("event_timestamp"))).alias("signup_micros"),
        )

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(USER).agg(
            *(F.min(c).alias(c) for c in ("first_micros", "first_shard", "touch", "signup_micros")),
            *(F.max(c).alias(c) for c in ("last_micros", "last_shard")),
            F.sum("events").alias("events"),
        )

    return History("profiles", summarise, combine)


def _session_ids(ev: DataFrame) -> DataFrame:
    return with_user(ev).select("shard_date", USER, event_param("ga_session_id", "int").alias("ga_session_id")).distinct()


#: Sessions are kept as distinct ids and not as counts, because a session can span two shards.
SESSIONS = History("sessions", _session_ids, lambda rows: rows.distinct())


def merge_shards(spark: SparkSession, ev: DataFrame, shards: Sequence | None, store: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Merge the given shards (all when None) into the profiles of a store, and return the profiles.

    Each shard's partial values replace that shard's earlier ones. Merging in any
    order, one shard at a time or all at once, gives the same profiles.
    """
    days = None if shards is None else {as_date(s) for s in shards}
    if days is not None:
        ev = ev.where(F.col("shard_date").isin(*days))
    tables, histories = ShardStore(spark, store), (_profile_history(site), SESSIONS)
    tables.replace({h.table: h.summarise(ev) for h in histories}, within() if days is None else days.__contains__)
    if days is not None:  # day by day, closed shards are taken together now and then
        for h in histories:
            tables.close_shards(h, EVENT_SCHEMA)
    return user_profiles(spark, store, site)


def user_profiles(spark: SparkSession, store: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One profile row per user, from the snapshot of closed shards and the shards since."""
    tables = ShardStore(spark, store)
    n_sessions = tables.history(SESSIONS, EVENT_SCHEMA).groupBy(USER).agg(F.count("ga_session_id").alias("sessions"))
    return tables.history(_profile_history(site), EVENT_SCHEMA).join(n_sessions, USER, "left").select(
        USER,
        event_ts("first_micros").alias("first_ts"),
        event_ts("last_micros").alias("last_ts"),
        "first_shard",
        "last_shard",
        "events",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.col("touch.source").alias("first_source"),
        F.col("touch.medium").alias("first_medium"),
        F.col("signup_micros").isNotNull().alias("signed_up"),
        event_ts("signup_micros").alias("first_signup_ts"),
    )
