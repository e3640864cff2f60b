"""Fragments for writing the DuckDB statements that restate query results.

Each analysis module has a sibling ``*_sql`` module holding plain SQL that says
what the analysis returns, over tables registered as views under their names
(``ga_events``, ``ga_events_intraday``, ``conversation_reviews``,
``site_articles``, ``report_requests``). Tests compare each Spark result with
its statement.
"""

from __future__ import annotations

from clicktrail.config import DEFAULT_SITE

ORIGIN = DEFAULT_SITE.origin


def p_str(key: str, params: str = "event_params") -> str:
    """String slot of the first entry with ``key``."""
    return f"(list_filter({params}, lambda p: p.key = '{key}')[1]).value.string_value"


def p_int(key: str, params: str = "event_params") -> str:
    """Int slot of the first entry with ``key``."""
    return f"(list_filter({params}, lambda p: p.key = '{key}')[1]).value.int_value"


def utc_day(col: str = "event_timestamp") -> str:
    return f"CAST(make_timestamp({col}) AS DATE)"


def local_day(col: str = "event_timestamp", offset_hours: int = -5) -> str:
    return f"CAST(make_timestamp({col} + ({offset_hours}) * 3600000000) AS DATE)"


def ts(col: str = "event_timestamp") -> str:
    return f"make_timestamp({col})"


def page_cat(url: str) -> str:
    """Home / Explore / Shop / Chat / Other of a page URL."""
    return (
        f"CASE WHEN split_part({url}, '?', 1) = '{ORIGIN}/' THEN 'Home' "
        f"WHEN contains({url}, '/explore') THEN 'Explore' "
        f"WHEN contains({url}, '/shop') THEN 'Shop' "
        f"WHEN contains({url}, '/chat') THEN 'Chat' ELSE 'Other' END"
    )


def journey_cat(url: str) -> str:
    """Journey page rule set on the on-site URL without its query string."""
    s = (
        f"(CASE WHEN starts_with(split_part({url}, '?', 1), '{ORIGIN}') "
        f"AND length(split_part({url}, '?', 1)) > {len(ORIGIN)} THEN split_part({url}, '?', 1) END)"
    )
    return (
        f"CASE WHEN {s} = '{ORIGIN}/' THEN 'Home' "
        f"WHEN {s} = '{ORIGIN}/speak-to-a-doctor' THEN 'Speak-to-a-Doctor' "
        f"WHEN contains({s}, '/explore') THEN 'Explore' "
        f"WHEN contains({s}, '/shop') THEN 'Shop' "
        f"WHEN contains({s}, '/chat') THEN 'Chat' ELSE 'Other' END"
    )


def channel(source: str, medium: str) -> str:
    return (
        f"CASE WHEN {medium} = 'organic' THEN 'Organic Search' "
        f"WHEN {medium} = 'cpc' THEN 'Paid Search' "
        f"WHEN {source} = '(direct)' AND {medium} = '(none)' THEN 'Direct' "
        f"WHEN {medium} = 'referral' THEN 'Referral' ELSE 'Other' END"
    )


# Unicode white space, as a regular-expression class (RE2 syntax).
WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def ustrip(s: str) -> str:
    return f"regexp_replace({s}, '^{WS}+|{WS}+$', '', 'g')"


JOURNEY_NAMES = (
    "'session_start', 'page_view', 'signUp', 'basket_view', 'add_to_basket', 'add_to_cart', "
    "'checkout_view', 'purchase', 'marketplace_get_started', 'marketplace_select_specialist', "
    "'marketplace_payment_completed', 'Product_Click_AI_Conversation', 'click_on_search_result', "
    "'clickOnSearchResult_AI_Conversation'"
)

EVENT_COLS = (
    "shard_date, event_timestamp, event_name, event_params, user_pseudo_id, traffic_source, "
    "device, geo, platform, event_bundle_sequence_id"
)
