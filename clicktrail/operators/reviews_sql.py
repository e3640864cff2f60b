"""DuckDB statements of the review statistics."""

from clicktrail.operators.sql_parts import ustrip

_UNIQUE = "(SELECT DISTINCT ON (review_id) * FROM conversation_reviews)"

# Tag lists: split at ',', exactly-empty tokens dropped, the rest stripped.
_TAG_LIST = f"list_transform(list_filter(string_split(tags, ','), lambda t: t <> ''), lambda t: {ustrip('t')})"

REVIEW_TAG_COUNTS_SQL = f"""
SELECT tag, count(*)::BIGINT AS count
FROM (SELECT unnest({_TAG_LIST}) AS tag FROM {_UNIQUE})
GROUP BY tag
"""

REVIEW_TAG_RATINGS_SQL = f"""
SELECT tag, count(*)::BIGINT AS reviews, count(rating)::BIGINT AS rated_reviews, avg(rating) AS mean_rating
FROM (SELECT review_id, rating, unnest(list_distinct({_TAG_LIST})) AS tag FROM {_UNIQUE})
GROUP BY tag
"""

REVIEWER_DAILY_REVIEWS_SQL = f"""
SELECT reviewer, CAST(timezone('UTC', reviewed_at) AS DATE) AS review_date, count(*)::BIGINT AS reviews,
       count(DISTINCT conversation_id)::BIGINT AS conversations, count(rating)::BIGINT AS rated,
       avg(rating) AS mean_rating
FROM {_UNIQUE}
GROUP BY ALL
"""

REVIEW_INGEST_SQL = f"""
SELECT review_id, any_value(conversation_id) AS conversation_id, any_value(reviewer) AS reviewer,
       any_value(reviewed_at) AS reviewed_at, CAST(any_value(rating) AS INTEGER) AS rating,
       any_value(CASE WHEN tags IS NULL THEN NULL ELSE {_TAG_LIST} END) AS tags,
       any_value(note) AS note, count(*)::BIGINT AS copies
FROM conversation_reviews
GROUP BY review_id
HAVING any_value(rating) IS NULL OR any_value(rating) BETWEEN 1 AND 5
"""
