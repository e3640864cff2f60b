"""DuckDB statements of the product-view and search-click reports."""

from clicktrail.operators.sql_parts import WS, p_str, ts, ustrip


def _clicks(table: str) -> str:
    label = p_str("event_label")
    before = f"(CASE WHEN contains({label}, '!') THEN regexp_extract({label}, '(?s)^(.*)!', 1) END)"
    loc = p_str("page_location")
    return f"""
SELECT DISTINCT user_pseudo_id, event_name, {ts()} AS event_timestamp,
       {p_str('internal_search_term')} AS internal_search_term, {p_str('event_action')} AS event_action,
       {loc} AS page_location, {before} AS event_label,
       regexp_replace({before}, '/condition/|/symptom/|/treatment/', '/article/', 'g') AS adjusted_event_label,
       CASE WHEN contains({loc}, '/?search') THEN 'Search' WHEN contains({loc}, '/chat') THEN 'Chat'
            WHEN contains({loc}, '/shop') THEN 'Shop' WHEN contains({loc}, '/explore') THEN 'Explore'
            ELSE 'Other' END AS click_source
FROM {table} WHERE event_name = 'click_on_search_result'
"""


SEARCH_RESULT_CLICKS_SQL = _clicks("ga_events")
STREAMING_SEARCH_CLICKS_SQL = _clicks("ga_events_intraday")

# Full Unicode lower-casing maps U+0130 to 'i' plus U+0307; DuckDB's lower()
# uses the simple mapping, so that one character is mapped first.
_TERM = (
    f"lower(replace(regexp_replace({ustrip('internal_search_term')}, '{WS}+', ' ', 'g'), "
    "chr(304), 'i' || chr(775)))"
)

SEARCH_TERM_COUNTS_SQL = f"""
SELECT term, count(*)::BIGINT AS clicks, count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM (SELECT {_TERM} AS term, user_pseudo_id FROM ({SEARCH_RESULT_CLICKS_SQL}))
WHERE term IS NOT NULL AND term <> ''
GROUP BY term
"""

ARTICLE_CLICK_COUNTS_SQL = f"""
SELECT a.article_id, a.path, a.section, count(c.adjusted_event_label)::BIGINT AS clicks,
       count(DISTINCT c.user_pseudo_id)::BIGINT AS users
FROM site_articles a LEFT JOIN ({SEARCH_RESULT_CLICKS_SQL}) c ON c.adjusted_event_label = a.path
GROUP BY a.article_id, a.path, a.section
"""

SEARCH_CLICK_SOURCE_DAILY_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS day, click_source, count(*)::BIGINT AS clicks,
       count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM ({SEARCH_RESULT_CLICKS_SQL})
GROUP BY ALL
"""

PRODUCT_VIEW_REFERRERS_SQL = f"""
WITH v AS (
  SELECT user_pseudo_id, event_name, event_timestamp, {p_str('page_location')} AS page_location,
         {p_str('page_title')} AS page_title, {p_str('ga_session_id')} AS ga_session_id
  FROM ga_events WHERE event_name = 'page_view'),
l AS (
  SELECT *, lag(page_location) OVER w AS previous_page_location, lag(page_title) OVER w AS previous_page_title
  FROM v WINDOW w AS (PARTITION BY user_pseudo_id, ga_session_id
                      ORDER BY event_timestamp, page_location NULLS FIRST, page_title NULLS FIRST))
SELECT user_pseudo_id, event_name, {ts()} AS event_timestamp, page_location, page_title, ga_session_id,
       previous_page_location, previous_page_title,
       CASE WHEN contains(previous_page_location, '/chat') THEN 'Chat'
            WHEN contains(previous_page_location, '/shop/products') THEN 'Shop Products'
            WHEN contains(previous_page_location, '/shop') THEN 'Shop Home'
            WHEN contains(previous_page_location, '/explore') THEN 'Explore' ELSE 'Other' END AS previous_page_category
FROM l
WHERE contains(page_location, '/products') AND page_location IS DISTINCT FROM previous_page_location
"""

PRODUCT_VIEW_COUNTS_SQL = f"""
SELECT split_part(page_location, '?', 1) AS product_page, previous_page_category, count(*)::BIGINT AS views,
       count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM ({PRODUCT_VIEW_REFERRERS_SQL})
GROUP BY ALL
"""

__all__ = [
    "ARTICLE_CLICK_COUNTS_SQL",
    "PRODUCT_VIEW_COUNTS_SQL",
    "PRODUCT_VIEW_REFERRERS_SQL",
    "SEARCH_CLICK_SOURCE_DAILY_SQL",
    "SEARCH_RESULT_CLICKS_SQL",
    "SEARCH_TERM_COUNTS_SQL",
    "STREAMING_SEARCH_CLICKS_SQL",
]
