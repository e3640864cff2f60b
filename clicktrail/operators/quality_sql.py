"""DuckDB statements of the export-hygiene reports."""

from clicktrail.operators.sql_parts import EVENT_COLS, local_day, p_int, p_str, ts

EXACT_RESEND_REMOVAL_SQL = f"""
SELECT {EVENT_COLS}, count(*)::BIGINT AS copies FROM ga_events GROUP BY ALL
"""

_SID = "(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1])"

SHARD_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {EVENT_COLS}, count(*) AS copies FROM ga_events GROUP BY ALL),
f AS (
  SELECT shard_date, user_pseudo_id, copies,
         user_pseudo_id IS NULL AS no_user,
         {local_day()} < shard_date AS late,
         {local_day()} > shard_date AS future,
         ({_SID} IS NOT NULL AND {_SID}.value.int_value IS NULL AND {_SID}.value.string_value IS NOT NULL) AS string_sid,
         ({_SID} IS NULL OR ({_SID}.value.int_value IS NULL AND {_SID}.value.string_value IS NULL)) AS no_sid,
         coalesce(len(list_distinct(list_transform(event_params, lambda p: coalesce(p.key, '\\u0000null'))))
                  < len(event_params), false) AS repeated
  FROM d)
SELECT shard_date, sum(copies)::BIGINT AS rows, count(DISTINCT user_pseudo_id)::BIGINT AS users,
       sum(CASE WHEN no_user THEN copies ELSE 0 END)::BIGINT AS no_user,
       (sum(copies) - count(*))::BIGINT AS resent,
       sum(CASE WHEN late THEN copies ELSE 0 END)::BIGINT AS late,
       sum(CASE WHEN future THEN copies ELSE 0 END)::BIGINT AS future,
       sum(CASE WHEN string_sid THEN copies ELSE 0 END)::BIGINT AS string_session_id,
       sum(CASE WHEN no_sid THEN copies ELSE 0 END)::BIGINT AS no_session_id,
       sum(CASE WHEN repeated THEN copies ELSE 0 END)::BIGINT AS repeated_key
FROM f GROUP BY shard_date
"""

PARAM_KEY_PROFILE_SQL = """
WITH e AS (
  SELECT row_number() OVER () AS rid, event_name, unnest(event_params) AS p FROM ga_events)
SELECT event_name, p.key AS key,
       count(DISTINCT rid)::BIGINT AS events, count(*)::BIGINT AS entries,
       count(p.value.string_value)::BIGINT AS string_values, count(p.value.int_value)::BIGINT AS int_values,
       count(p.value.float_value)::BIGINT AS float_values, count(p.value.double_value)::BIGINT AS double_values,
       count(*) FILTER (WHERE p.value.string_value IS NULL AND p.value.int_value IS NULL
                        AND p.value.float_value IS NULL AND p.value.double_value IS NULL)::BIGINT AS empty_values,
       count(*) FILTER (WHERE (p.value.string_value IS NOT NULL)::INT + (p.value.int_value IS NOT NULL)::INT
                        + (p.value.float_value IS NOT NULL)::INT + (p.value.double_value IS NOT NULL)::INT > 1)::BIGINT
           AS multi_values
FROM e GROUP BY event_name, p.key
"""

EVENT_PARAM_FLATTEN_SQL = f"""
SELECT shard_date, event_timestamp, {ts()} AS event_ts, event_name, user_pseudo_id,
       traffic_source.name AS traffic_name, traffic_source.medium AS traffic_medium,
       traffic_source.source AS traffic_source, device.category AS device_category, geo.country AS country,
       {p_str('page_location')} AS page_location, {p_str('page_title')} AS page_title,
       {p_str('page_referrer')} AS page_referrer, {p_str('session_engaged')} AS session_engaged,
       {p_str('internal_search_term')} AS internal_search_term, {p_str('event_action')} AS event_action,
       {p_str('event_label')} AS event_label, {p_int('ga_session_id')} AS ga_session_id,
       {p_int('ga_session_number')} AS ga_session_number, {p_int('engagement_time_msec')} AS engagement_time_msec,
       {p_int('entrances')} AS entrances, {p_int('percent_scrolled')} AS percent_scrolled,
       {p_str('ga_session_id')} AS ga_session_id_text
FROM ga_events
"""

EVENT_PARAM_ENTRIES_SQL = """
SELECT shard_date, event_timestamp, event_name, user_pseudo_id, CAST(i AS INTEGER) AS position,
       event_params[i].key AS key, event_params[i].value.string_value AS string_value,
       event_params[i].value.int_value AS int_value, event_params[i].value.float_value AS float_value,
       event_params[i].value.double_value AS double_value
FROM (SELECT *, unnest(range(1, len(event_params) + 1)) AS i FROM ga_events WHERE len(event_params) > 0)
"""

INTRADAY_DAILY_RECONCILIATION_SQL = f"""
WITH d AS (SELECT {EVENT_COLS}, count(*) AS n FROM ga_events GROUP BY ALL),
i AS (SELECT {EVENT_COLS}, count(*) AS n FROM ga_events_intraday GROUP BY ALL),
days AS (SELECT DISTINCT shard_date FROM ga_events INTERSECT SELECT DISTINCT shard_date FROM ga_events_intraday),
m AS (
  SELECT d.shard_date, least(d.n, i.n) AS m FROM d JOIN i
  ON d.shard_date IS NOT DISTINCT FROM i.shard_date AND d.event_timestamp IS NOT DISTINCT FROM i.event_timestamp
  AND d.event_name IS NOT DISTINCT FROM i.event_name AND d.event_params IS NOT DISTINCT FROM i.event_params
  AND d.user_pseudo_id IS NOT DISTINCT FROM i.user_pseudo_id AND d.traffic_source IS NOT DISTINCT FROM i.traffic_source
  AND d.device IS NOT DISTINCT FROM i.device AND d.geo IS NOT DISTINCT FROM i.geo
  AND d.platform IS NOT DISTINCT FROM i.platform
  AND d.event_bundle_sequence_id IS NOT DISTINCT FROM i.event_bundle_sequence_id),
totals AS (
  SELECT days.shard_date,
         (SELECT count(*) FROM ga_events g WHERE g.shard_date = days.shard_date) AS daily_rows,
         (SELECT count(*) FROM ga_events_intraday g WHERE g.shard_date = days.shard_date) AS intraday_rows,
         coalesce((SELECT sum(m) FROM m WHERE m.shard_date = days.shard_date), 0) AS matched
  FROM days)
SELECT shard_date, daily_rows::BIGINT AS daily_rows, intraday_rows::BIGINT AS intraday_rows,
       matched::BIGINT AS matched, (daily_rows - matched)::BIGINT AS only_daily,
       (intraday_rows - matched)::BIGINT AS only_intraday
FROM totals
"""
