"""DuckDB statements of the per-user and per-session building blocks."""

from clicktrail.operators.sql_parts import channel, p_int, p_str, page_cat, ts, utc_day

# Earliest event per user with the tie order: timestamp, session_start first,
# event name, then source and medium with NULL first.
_FIRST_TOUCH = """
SELECT user_pseudo_id, traffic_source.source AS source, traffic_source.medium AS medium,
       event_timestamp
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY user_pseudo_id
      ORDER BY event_timestamp, CASE WHEN event_name = 'session_start' THEN 0 ELSE 1 END, event_name,
               traffic_source.source NULLS FIRST, traffic_source.medium NULLS FIRST) AS rn
  FROM {table} WHERE user_pseudo_id IS NOT NULL)
WHERE rn = 1
"""

USER_FIRST_TOUCH_CHANNEL_SQL = f"""
SELECT user_pseudo_id, source, medium, {channel('source', 'medium')} AS channel_group
FROM ({_FIRST_TOUCH.format(table='ga_events')})
"""

NEW_USERS_DAILY_SQL = f"""
SELECT {utc_day()} AS day, {channel('source', 'medium')} AS channel_group, count(*)::BIGINT AS new_users
FROM ({_FIRST_TOUCH.format(table='ga_events')})
GROUP BY ALL
"""

USER_LANDING_PAGE_SQL = f"""
SELECT user_pseudo_id, url AS landing_page, {page_cat('url')} AS landing_page_category
FROM (
  SELECT user_pseudo_id, url, row_number() OVER (
      PARTITION BY user_pseudo_id ORDER BY event_timestamp, url NULLS FIRST) AS rn
  FROM (SELECT user_pseudo_id, event_timestamp, {p_str('page_location')} AS url
        FROM ga_events WHERE user_pseudo_id IS NOT NULL AND event_name = 'page_view'))
WHERE rn = 1
"""

SESSION_BOUNDS_SQL = f"""
SELECT user_pseudo_id, sid AS ga_session_id, {ts('min(event_timestamp)')} AS first_ts,
       {ts('max(event_timestamp)')} AS last_ts,
       (max(event_timestamp) - min(event_timestamp)) / 1000000.0 AS seconds, count(*)::BIGINT AS events
FROM (SELECT user_pseudo_id, {p_int('ga_session_id')} AS sid, event_timestamp
      FROM ga_events WHERE user_pseudo_id IS NOT NULL)
GROUP BY user_pseudo_id, sid
"""

# Events kept before the first sign-up (all events of users without one).
KEPT_EVENTS = """
SELECT e.* FROM ga_events e
LEFT JOIN (SELECT user_pseudo_id, min(event_timestamp) AS fs FROM ga_events
           WHERE event_name = 'signUp' AND user_pseudo_id IS NOT NULL GROUP BY 1) s
  USING (user_pseudo_id)
WHERE e.user_pseudo_id IS NOT NULL AND (s.fs IS NULL OR e.event_timestamp <= s.fs)
"""

USER_ENGAGEMENT_SECONDS_SQL = f"""
SELECT user_pseudo_id,
       coalesce(sum(list_sum(list_transform(
           list_filter(event_params, lambda p: p.key = 'engagement_time_msec'),
           lambda p: coalesce(p.value.int_value, 0)))), 0) / 1000.0 AS engagement_sec
FROM ({KEPT_EVENTS})
GROUP BY user_pseudo_id
"""

USER_SECTION_PAGE_VIEWS_SQL = f"""
SELECT user_pseudo_id,
       count(*) FILTER (WHERE event_name = 'page_view' AND contains({p_str('page_location')}, '/explore/'))::BIGINT
           AS explore_page_views,
       count(*) FILTER (WHERE event_name = 'page_view' AND contains({p_str('page_location')}, '/shop/'))::BIGINT
           AS shop_page_views
FROM ({KEPT_EVENTS})
GROUP BY user_pseudo_id
"""

PRE_SIGNUP_EVENTS_SQL = f"""
SELECT shard_date, event_timestamp, event_name, user_pseudo_id, event_params FROM ({KEPT_EVENTS})
"""

USER_FIRST_SIGNUP_SQL = f"""
SELECT user_pseudo_id, {ts('min(event_timestamp)')} AS first_signup_ts,
       CAST({ts('min(event_timestamp)')} AS DATE) AS first_signup_date,
       min(CASE WHEN {p_int('ga_session_id')} IS NOT NULL THEN {p_int('ga_session_number')} END) AS signup_session_number,
       count(*)::BIGINT AS signups
FROM ga_events WHERE event_name = 'signUp' AND user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
"""

SIGNUP_SESSION_DISTRIBUTION_SQL = f"""
SELECT signup_session_number, count(*)::BIGINT AS users, count(*) / sum(count(*)) OVER () AS share
FROM ({USER_FIRST_SIGNUP_SQL})
GROUP BY signup_session_number
"""

NEW_USERS_IN_RANGE_SQL = f"""
SELECT user_pseudo_id, {ts('arg_min(event_timestamp, (event_timestamp, shard_date))')} AS first_seen_ts,
       arg_min(shard_date, (event_timestamp, shard_date)) AS first_shard
FROM ga_events
WHERE shard_date BETWEEN DATE '2026-02-02' AND DATE '2026-03-28' AND user_pseudo_id IS NOT NULL
  AND user_pseudo_id NOT IN (SELECT user_pseudo_id FROM ga_events
                             WHERE shard_date < DATE '2026-02-02' AND user_pseudo_id IS NOT NULL)
GROUP BY user_pseudo_id
"""
