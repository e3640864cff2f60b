"""DuckDB statements of session journeys with the dashboard defaults (all
users, all channels, open session bounds, every step)."""

from clicktrail.operators.sql_parts import JOURNEY_NAMES, journey_cat, p_int, p_str

_STEPS = f"""
st AS (
  SELECT user_pseudo_id AS u, event_name, event_timestamp, sid,
         CASE WHEN event_name = 'page_view' THEN {journey_cat('loc')} ELSE event_name END AS step
  FROM (SELECT *, {p_int('ga_session_id')} AS sid, {p_str('page_location')} AS loc FROM ga_events)
  WHERE event_name IN ({JOURNEY_NAMES}) AND sid IS NOT NULL)
"""

_ORDER = "event_timestamp, CASE WHEN event_name = 'session_start' THEN 0 ELSE 1 END, step"


def _edges(keys: str, where: str) -> str:
    return f"""
WITH {_STEPS},
s AS (SELECT *, lag(step) OVER (PARTITION BY {keys} ORDER BY {_ORDER}) AS prev FROM st {where}),
k AS (SELECT * FROM s WHERE prev IS NULL OR step <> prev),
n AS (SELECT {keys}, step, row_number() OVER w AS rk, lead(step) OVER w AS nxt
      FROM k WINDOW w AS (PARTITION BY {keys} ORDER BY {_ORDER}))
SELECT CAST(rk AS VARCHAR) || '_' || step AS source_event, CAST(rk + 1 AS VARCHAR) || '_' || nxt AS destination_event,
       count(DISTINCT ({keys}))::BIGINT AS sessions
FROM n WHERE nxt IS NOT NULL
GROUP BY ALL
"""


USER_JOURNEY_EDGES_SQL = _edges("sid", "")
USER_JOURNEY_EDGES_PER_USER_SQL = _edges("u, sid", "WHERE u IS NOT NULL")

SESSION_STEP_SEQUENCES_SQL = f"""
WITH {_STEPS},
s AS (SELECT *, lag(step) OVER (PARTITION BY u, sid ORDER BY {_ORDER}) AS prev FROM st WHERE u IS NOT NULL),
k AS (SELECT * FROM s WHERE prev IS NULL OR step <> prev)
SELECT u AS user_pseudo_id, sid AS ga_session_id, list(step ORDER BY {_ORDER}) AS steps,
       CAST(count(*) AS INTEGER) AS step_count
FROM k GROUP BY u, sid
"""

JOURNEY_PATH_COUNTS_SQL = f"""
SELECT array_to_string(steps, ' > ') AS path, CAST(len(steps) AS INTEGER) AS step_count,
       count(*)::BIGINT AS sessions, count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM ({SESSION_STEP_SEQUENCES_SQL})
GROUP BY steps
"""
