"""DuckDB statements of the sign-up feature table and its profiles, over the
default range 2026-02-02..2026-03-28."""

from clicktrail.operators.sql_parts import channel, p_int, p_str, page_cat

_ENGAGEMENT = (
    "list_sum(list_transform(list_filter(event_params, lambda p: p.key = 'engagement_time_msec'), "
    "lambda p: coalesce(p.value.int_value, 0)))"
)

SIGNUP_FEATURES_SQL = f"""
WITH r AS (
  SELECT *, {p_str('page_location')} AS loc, {p_int('ga_session_id')} AS sid FROM ga_events
  WHERE shard_date BETWEEN DATE '2026-02-02' AND DATE '2026-03-28' AND user_pseudo_id IS NOT NULL),
fs AS (SELECT user_pseudo_id, min(event_timestamp) AS fs FROM r WHERE event_name = 'signUp' GROUP BY 1),
j AS (SELECT r.*, (fs.fs IS NULL OR r.event_timestamp <= fs.fs) AS kept FROM r LEFT JOIN fs USING (user_pseudo_id)),
touch AS (
  SELECT user_pseudo_id, traffic_source.source AS s, traffic_source.medium AS m FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp,
        CASE WHEN event_name = 'session_start' THEN 0 ELSE 1 END, event_name,
        traffic_source.source NULLS FIRST, traffic_source.medium NULLS FIRST) AS rn FROM r) WHERE rn = 1),
land AS (
  SELECT user_pseudo_id, loc FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, loc NULLS FIRST) AS rn
    FROM r WHERE event_name = 'page_view') WHERE rn = 1),
agg AS (
  SELECT user_pseudo_id, max(CASE WHEN event_name = 'signUp' THEN 1 ELSE 0 END)::BIGINT AS signed_up,
         count(DISTINCT CASE WHEN kept THEN sid END)::BIGINT AS total_sessions,
         coalesce(sum(CASE WHEN kept THEN {_ENGAGEMENT} END), 0) / 1000.0 AS total_engagement_sec,
         count(*) FILTER (WHERE kept AND event_name = 'page_view' AND contains(loc, '/explore/'))::BIGINT AS explore_page_views,
         count(*) FILTER (WHERE kept AND event_name = 'page_view' AND contains(loc, '/shop/'))::BIGINT AS shop_page_views
  FROM j GROUP BY user_pseudo_id)
SELECT agg.user_pseudo_id, signed_up, total_sessions, CAST(total_engagement_sec AS DOUBLE) AS total_engagement_sec,
       {channel('touch.s', 'touch.m')} AS first_traffic_channel_group, explore_page_views, shop_page_views,
       {page_cat('land.loc')} AS landing_page_category
FROM agg LEFT JOIN touch USING (user_pseudo_id) LEFT JOIN land USING (user_pseudo_id)
WHERE agg.user_pseudo_id NOT IN (SELECT user_pseudo_id FROM ga_events
                                 WHERE shard_date < DATE '2026-02-02' AND user_pseudo_id IS NOT NULL)
"""

_F = f"({SIGNUP_FEATURES_SQL})"
# The feature table has no NULLs by construction; the profiles still state the cut.
_COMPLETE = f"(SELECT * FROM {_F} WHERE COLUMNS(*) IS NOT NULL)"


def _rates(col: str) -> str:
    return f"""
SELECT {col}, count(*)::BIGINT AS users, sum(signed_up)::BIGINT AS signups, sum(signed_up) / count(*) AS signup_rate
FROM {_F} GROUP BY {col}
"""


CHANNEL_SIGNUP_RATES_SQL = _rates("first_traffic_channel_group")
LANDING_CATEGORY_SIGNUP_RATES_SQL = _rates("landing_page_category")

SIGNUP_CLASS_BALANCE_SQL = f"""
SELECT signed_up, count(*)::BIGINT AS users, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM {_COMPLETE} GROUP BY signed_up
"""


def _share(col: str) -> str:
    return f"""
SELECT '{col}' AS feature, k.signed_up, d.category, coalesce(c.n, 0)::BIGINT AS users,
       coalesce(c.n, 0) / k.size AS share
FROM (SELECT signed_up, count(*) AS size FROM {_COMPLETE} GROUP BY 1) k
CROSS JOIN (SELECT DISTINCT {col} AS category FROM {_COMPLETE}) d
LEFT JOIN (SELECT signed_up, {col} AS category, count(*) AS n FROM {_COMPLETE} GROUP BY 1, 2) c
  ON c.signed_up = k.signed_up AND c.category = d.category
"""


SIGNUP_CATEGORY_SHARE_SQL = (
    f"{_share('first_traffic_channel_group')} UNION ALL {_share('landing_page_category')}"
)

SIGNUP_CHANNEL_CROSSTAB_SQL = f"""
SELECT g.signed_up, g.landing_page_category, g.first_traffic_channel_group,
       CAST(coalesce(c.n / t.n, 0) AS DOUBLE) AS share
FROM (SELECT * FROM (VALUES (0), (1)) a(signed_up)
      CROSS JOIN (VALUES ('Home'), ('Explore'), ('Chat')) b(landing_page_category)
      CROSS JOIN (VALUES ('Paid Search'), ('Organic Search'), ('Direct')) c(first_traffic_channel_group)) g
LEFT JOIN (SELECT signed_up, landing_page_category, first_traffic_channel_group, count(*) AS n
           FROM {_COMPLETE} GROUP BY ALL) c USING (signed_up, landing_page_category, first_traffic_channel_group)
LEFT JOIN (SELECT signed_up, landing_page_category, count(*) AS n FROM {_COMPLETE} GROUP BY ALL) t
  USING (signed_up, landing_page_category)
"""

SIGNUP_CLASS_MEANS_SQL = f"""
SELECT signed_up, count(*)::BIGINT AS users, avg(explore_page_views) AS mean_explore_page_views,
       avg(shop_page_views) AS mean_shop_page_views
FROM {_COMPLETE} GROUP BY signed_up
"""


def _histogram(rows: str, keys: str) -> str:
    """NumPy-style 30-bin density histogram per series ``keys`` of column x."""
    join = " AND ".join(f"r.{k.strip()} = s.{k.strip()}" for k in keys.split(","))
    return f"""
WITH rows AS ({rows}),
s AS (SELECT {keys}, count(*) AS n,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM rows GROUP BY {keys}),
b0 AS (SELECT r.x, s.*, (s.hi - s.lo) / 30 AS step,
              CAST(least(greatest(floor((r.x - s.lo) / (s.hi - s.lo) * 30), 0), 29) AS INTEGER) AS i0
       FROM rows r JOIN s ON {join}),
b1 AS (SELECT *, CASE WHEN x < lo + i0 * step THEN i0 - 1 ELSE i0 END AS i1 FROM b0),
b2 AS (SELECT *, CASE WHEN i1 <> 29 AND x >= (CASE WHEN i1 + 1 >= 30 THEN hi ELSE lo + (i1 + 1) * step END)
                      THEN i1 + 1 ELSE i1 END + 1 AS bin FROM b1),
c AS (SELECT {keys}, bin, count(*) AS n FROM b2 GROUP BY ALL),
g AS (SELECT s.*, (s.hi - s.lo) / 30 AS step, unnest(range(1, 31)) AS bin FROM s),
e AS (SELECT g.*, CASE WHEN bin - 1 >= 30 THEN hi ELSE lo + (bin - 1) * step END AS lower,
             CASE WHEN bin >= 30 THEN hi ELSE lo + bin * step END AS upper FROM g)
SELECT {', '.join('e.' + k.strip() for k in keys.split(','))}, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       coalesce(c.n, 0)::BIGINT AS count, coalesce(c.n, 0) / (e.n * (e.upper - e.lower)) AS density
FROM e LEFT JOIN c ON {' AND '.join(f'c.{k.strip()} = e.{k.strip()}' for k in keys.split(','))} AND c.bin = e.bin
"""


ENGAGEMENT_HISTOGRAM_SQL = _histogram(
    f"SELECT signed_up, total_engagement_sec AS x FROM {_COMPLETE} WHERE total_engagement_sec < 200", "signed_up"
)

ENGAGEMENT_FACETED_HISTOGRAM_SQL = _histogram(
    f"""SELECT 'first_traffic_channel_group' AS facet_column, first_traffic_channel_group AS facet_value, signed_up,
               total_engagement_sec AS x
        FROM {_COMPLETE} WHERE total_engagement_sec < 200
          AND first_traffic_channel_group IN ('Paid Search', 'Organic Search', 'Direct')
        UNION ALL
        SELECT 'landing_page_category', landing_page_category, signed_up, total_engagement_sec
        FROM {_COMPLETE} WHERE total_engagement_sec < 200 AND landing_page_category IN ('Home', 'Explore', 'Chat')""",
    "facet_column, facet_value, signed_up",
)

# Encoding: robust-scaled numerics and indicator columns of the five channel
# groups and five landing categories (all present in the shipped tables).
_CHANNELS = ("Direct", "Organic Search", "Other", "Paid Search", "Referral")
_LANDINGS = ("Chat", "Explore", "Home", "Other", "Shop")
_NUMERIC = ("total_sessions", "total_engagement_sec", "explore_page_views", "shop_page_views")


def _scaled(c: str) -> str:
    q = f"(SELECT quantile_cont({c}, [0.25, 0.5, 0.75]) FROM {_F})"
    return (
        f"({c} - {q}[2]) / (CASE WHEN {q}[3] - {q}[1] = 0 THEN 1 ELSE {q}[3] - {q}[1] END) AS {c}"
    )


SIGNUP_FEATURE_ENCODING_SQL = (
    "SELECT user_pseudo_id, signed_up, "
    + ", ".join(_scaled(c) for c in _NUMERIC)
    + ", "
    + ", ".join(
        f"CAST(first_traffic_channel_group = '{v}' AS DOUBLE) AS \"first_traffic_channel_group_{v}\"" for v in _CHANNELS
    )
    + ", "
    + ", ".join(f"CAST(landing_page_category = '{v}' AS DOUBLE) AS \"landing_page_category_{v}\"" for v in _LANDINGS)
    + f" FROM {_F}"
)

_IN_TEST = "(('0x' || substr(md5('{seed}:' || user_pseudo_id), 1, 8))::BIGINT % 100 < 20)"

SIGNUP_TEST_SPLIT_SQL = f"""
SELECT user_pseudo_id, 42 AS seed, {_IN_TEST.format(seed=42)} AS in_test FROM ({SIGNUP_FEATURE_ENCODING_SQL})
"""

SIGNUP_CLASS_WEIGHTS_SQL = f"""
SELECT signed_up, count(*)::BIGINT AS rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM (SELECT * FROM ({SIGNUP_FEATURE_ENCODING_SQL}) WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT {_IN_TEST.format(seed=42)}
GROUP BY signed_up
"""
