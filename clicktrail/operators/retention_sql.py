"""DuckDB statements of daily cohort retention (Home cohorts returning to Chat)."""

from clicktrail.operators.sql_parts import p_str, page_cat, utc_day

_BASE = f"""
e AS (SELECT user_pseudo_id AS u, {utc_day()} AS d,
             CASE WHEN event_name = 'page_view' THEN {page_cat(p_str('page_location'))} ELSE event_name END AS c
      FROM ga_events WHERE user_pseudo_id IS NOT NULL),
coh AS (SELECT u, min(d) AS c FROM e WHERE c = 'Home' GROUP BY u),
ret AS (SELECT DISTINCT u, d FROM e WHERE c = 'Chat'),
m AS (SELECT coh.u, coh.c, ret.d FROM coh JOIN ret USING (u) WHERE ret.d >= coh.c),
last AS (SELECT max(shard_date) AS last FROM ga_events),
spine AS (SELECT c, CAST(unnest(generate_series(c, (SELECT last FROM last), INTERVAL 1 DAY)) AS DATE) AS d
          FROM (SELECT DISTINCT c FROM coh) WHERE c <= (SELECT last FROM last))
"""

COHORT_RETENTION_SQL = f"""
WITH {_BASE},
v AS (SELECT c, d, count(*) AS v FROM m GROUP BY c, d),
s AS (SELECT c, d, sum(v) OVER (PARTITION BY c ORDER BY d DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM v)
SELECT spine.c AS first_event_date, spine.d AS return_event_date,
       CAST(last_value(s.s IGNORE NULLS) OVER (PARTITION BY spine.c ORDER BY spine.d
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_retained_users
FROM spine LEFT JOIN s ON s.c = spine.c AND s.d = spine.d
"""

COHORT_RETENTION_USERS_SQL = f"""
WITH {_BASE},
lr AS (SELECT u, c, max(d) AS l FROM m GROUP BY u, c)
SELECT spine.c AS first_event_date, spine.d AS return_event_date,
       CAST((SELECT count(*) FROM lr WHERE lr.c = spine.c AND lr.l >= spine.d) AS BIGINT) AS retained_users
FROM spine
"""
