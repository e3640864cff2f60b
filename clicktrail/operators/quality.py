"""Export hygiene: exact re-sends, shard quality, parameter profiles, flattening
and reconciliation of the intraday copy against the finished export.

Whole-row equality is computed by grouping on every column: grouping treats
NULL as equal to NULL and compares arrays entry by entry, in order. Partial
aggregation collapses copies map-side, so even a very large group of copies
reaches the shuffle as one row per input partition. Rows whose hash occurs once
have no copy and are left out of that grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_SITE, SiteConfig
from clicktrail.functions.params import event_param, has_repeated_key, param_entry
from clicktrail.functions.times import event_ts, local_date
from clicktrail.operators.users import USER
from clicktrail.sources.ga_export import EVENT_COLUMNS


#: Size of the bitmap of repeated hashes that every task gets: 8 MB.
BITS = 2**26


def exact_resend_removal(ev: DataFrame, bits: int = BITS) -> DataFrame:
    """One row per distinct input row, with the number of copies it had.

    First only a hash of each row is shuffled. Then whole rows are, if a bitmap of
    ``bits`` bits has their hash among the repeated ones. Rows that share a hash or a
    bit by chance are told apart by that grouping.
    """
    cols = [c for c in EVENT_COLUMNS if c in ev.columns]
    row_hash = F.xxhash64(*cols)
    repeated = ev.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = lambda h: h.bitwiseAND(F.lit(bits - 1))
    words = repeated.select(bit(F.col("_hash")).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_bit & 63 as int)))").alias("_repeated")
    )
    rows = ev.select(*cols, bit(row_hash).alias("_bit"))
    marked = rows.join(F.broadcast(words), F.shiftright("_bit", 6) == F.col("_word"), "left")
    perhaps = F.expr("coalesce(shiftright(_repeated, cast(_bit & 63 as int)) & 1, 0) = 1")
    once = marked.where(~perhaps).select(*cols, F.lit(1).cast("bigint").alias("copies"))
    return once.unionByName(marked.where(perhaps).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))


def _row_flags(site: SiteConfig) -> list:
    day = local_date("event_timestamp", site.utc_offset_hours)
    sid = param_entry("ga_session_id")
    sid_int = sid["value"]["int_value"]
    sid_str = sid["value"]["string_value"]
    return [
        F.col(USER).isNull().alias("no_user"),
        (day < F.col("shard_date")).alias("late"),
        (day > F.col("shard_date")).alias("future"),
        (sid.isNotNull() & sid_int.isNull() & sid_str.isNotNull()).alias("string_session_id"),
        (sid.isNull() | (sid_int.isNull() & sid_str.isNull())).alias("no_session_id"),
        has_repeated_key().alias("repeated_key"),
    ]


def shard_quality_report(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per shard: rows, users, and counts of rows breaking expectations.

    ``resent`` is rows minus distinct rows. Every flag is a function of the row,
    so it is computed once per distinct row and weighted by its copies.
    """
    distinct = exact_resend_removal(ev).select("shard_date", USER, "copies", *_row_flags(site))

    def weighted(flag: str):
        return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(0)).cast("bigint").alias(flag)

    return distinct.groupBy("shard_date").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count_distinct(USER).alias("users"),
        weighted("no_user"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("resent"),
        weighted("late"),
        weighted("future"),
        weighted("string_session_id"),
        weighted("no_session_id"),
        weighted("repeated_key"),
    )


def param_key_profile(ev: DataFrame) -> DataFrame:
    """Per (event name, key): rows carrying the key, entries, and filled slots.

    Each entry is marked when it is the first with its key in its list, so rows
    with the key are counted in the same single pass over exploded entries.
    """
    marked = F.transform(
        "event_params",
        lambda p, i: F.struct(
            p.alias("p"),
            (~F.exists(F.slice("event_params", 1, i), lambda q: q["key"].eqNullSafe(p["key"]))).alias("first"),
        ),
    )
    entries = ev.select("event_name", F.explode(marked).alias("e")).select(
        "event_name",
        F.col("e.p.key").alias("key"),
        F.col("e.first").alias("first"),
        F.col("e.p.value.string_value").alias("s"),
        F.col("e.p.value.int_value").alias("i"),
        F.col("e.p.value.float_value").alias("f"),
        F.col("e.p.value.double_value").alias("d"),
    )
    filled = [F.col(c).isNotNull().cast("int") for c in ("s", "i", "f", "d")]
    n_filled = filled[0] + filled[1] + filled[2] + filled[3]
    return entries.groupBy("event_name", "key").agg(
        F.count_if("first").alias("events"),
        F.count(F.lit(1)).alias("entries"),
        F.count("s").alias("string_values"),
        F.count("i").alias("int_values"),
        F.count("f").alias("float_values"),
        F.count("d").alias("double_values"),
        F.count_if(n_filled == 0).alias("empty_values"),
        F.count_if(n_filled > 1).alias("multi_values"),
    )


STRING_PARAMS = (
    "page_location",
    "page_title",
    "page_referrer",
    "session_engaged",
    "internal_search_term",
    "event_action",
    "event_label",
)
INT_PARAMS = ("ga_session_id", "ga_session_number", "engagement_time_msec", "entrances", "percent_scrolled")


def event_param_flatten(ev: DataFrame) -> DataFrame:
    """Each event with its known parameters as typed columns (first entry per key)."""
    return ev.select(
        "shard_date",
        "event_timestamp",
        event_ts("event_timestamp").alias("event_ts"),
        "event_name",
        USER,
        F.col("traffic_source.name").alias("traffic_name"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        *[event_param(k, "string").alias(k) for k in STRING_PARAMS],
        *[event_param(k, "int").alias(k) for k in INT_PARAMS],
        event_param("ga_session_id", "string").alias("ga_session_id_text"),
    )


def event_param_entries(ev: DataFrame) -> DataFrame:
    """One row per parameter entry, with its 1-based position and all four slots."""
    return ev.select(
        "shard_date", "event_timestamp", "event_name", USER, F.posexplode("event_params").alias("pos", "e")
    ).select(
        "shard_date",
        "event_timestamp",
        "event_name",
        USER,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.key").alias("key"),
        F.col("e.value.string_value").alias("string_value"),
        F.col("e.value.int_value").alias("int_value"),
        F.col("e.value.float_value").alias("float_value"),
        F.col("e.value.double_value").alias("double_value"),
    )


def intraday_daily_reconciliation(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Per shard present in both exports: rows paired as multisets and the remainders.

    Both tables are tagged and grouped together on every column, so a row's
    copies in each table meet in one group without a join; ``least`` of the two
    counts is the number of pairs. Only the daily shards that the intraday table
    has too are compared; that list of days (a row per day) is broadcast.
    """
    cols = list(EVENT_COLUMNS)
    shared = daily.join(F.broadcast(intraday.select("shard_date").distinct()), "shard_date", "left_semi")
    both = shared.select(*cols, F.lit(1).alias("d"), F.lit(0).alias("i")).unionByName(
        intraday.select(*cols, F.lit(0).alias("d"), F.lit(1).alias("i"))
    )
    grouped = both.groupBy(*cols).agg(F.sum("d").alias("cd"), F.sum("i").alias("ci"))
    per_shard = grouped.groupBy("shard_date").agg(
        F.sum("cd").cast("bigint").alias("daily_rows"),
        F.sum("ci").cast("bigint").alias("intraday_rows"),
        F.sum(F.least("cd", "ci")).cast("bigint").alias("matched"),
    )
    return per_shard.where((F.col("daily_rows") > 0) & (F.col("intraday_rows") > 0)).select(
        "shard_date",
        "daily_rows",
        "intraday_rows",
        "matched",
        (F.col("daily_rows") - F.col("matched")).alias("only_daily"),
        (F.col("intraday_rows") - F.col("matched")).alias("only_intraday"),
    )
