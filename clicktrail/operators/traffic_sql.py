"""DuckDB statements of the daily traffic counts."""

from clicktrail.operators.sql_parts import local_day, p_int, p_str, page_cat, utc_day

DAILY_ACTIVE_USERS_SQL = f"""
SELECT day, count(*)::BIGINT AS events, count(DISTINCT user_pseudo_id)::BIGINT AS users,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL
                           THEN user_pseudo_id || '|' || CAST(sid AS VARCHAR) END)::BIGINT AS sessions
FROM (SELECT {utc_day()} AS day, user_pseudo_id, {p_int('ga_session_id')} AS sid FROM ga_events)
GROUP BY day
"""

DAILY_PAGE_CATEGORY_VIEWS_SQL = f"""
SELECT shard_date, category, count(*)::BIGINT AS views, count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM (SELECT shard_date, {page_cat(p_str('page_location'))} AS category, user_pseudo_id
      FROM ga_events WHERE event_name = 'page_view')
GROUP BY shard_date, category
"""

LATE_ARRIVAL_MATRIX_SQL = f"""
SELECT event_day, shard_date, CAST(shard_date - event_day AS INTEGER) AS lag_days,
       count(*)::BIGINT AS rows, count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM (SELECT {local_day()} AS event_day, shard_date, user_pseudo_id FROM ga_events)
GROUP BY event_day, shard_date
"""
