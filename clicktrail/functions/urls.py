"""Page, channel and click-source classification as Column expressions.

All rules are built with ``when`` chains over substring tests, so they are
evaluated JVM-side per row with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_SITE, SiteConfig


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_query(url: str | Column) -> Column:
    """The URL cut before its first '?' (the whole value when it has none)."""
    return F.substring_index(_c(url), "?", 1)


def onsite_path_url(url: str | Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """URL without its query string, kept only when it starts with the site origin.

    NULL for off-site URLs, for a bare origin and for an origin directly followed
    by '?', as a match of ``^origin[^?]+`` would give.
    """
    cut = strip_query(url)
    return F.when(
        cut.startswith(site.origin) & (F.length(cut) > len(site.origin)), cut
    )


def first_match(value: Column, rules: Sequence[tuple[str, str]], default: str = "Other") -> Column:
    """Label of the first (label, fragment) rule whose fragment ``value`` contains."""
    expr = None
    for label, fragment in rules:
        cond = value.contains(fragment)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else F.coalesce(expr.otherwise(default), F.lit(default))


def page_category(url: str | Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Home when the URL cut before '?' equals origin + '/'; else the first section
    fragment found anywhere in the raw URL; else (NULL included) Other."""
    u = _c(url)
    sections = first_match(u, site.section_rules)
    return F.when(strip_query(u) == F.lit(site.home_url), "Home").otherwise(sections)


def journey_page_category(url: str | Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Journey rule set: tested on the on-site URL without its query string.

    Home and the journey's exact pages are equality tests; section fragments are
    then searched in the stripped URL; off-site and NULL URLs are Other.
    """
    s = onsite_path_url(url, site)
    expr = F.when(s == F.lit(site.home_url), "Home")
    for label, path in site.journey_exact_pages:
        expr = expr.when(s == F.lit(site.origin + path), label)
    for label, fragment in site.section_rules:
        expr = expr.when(s.contains(fragment), label)
    return expr.otherwise("Other")


def event_category(
    event_name: str | Column, page: Column, site: SiteConfig = DEFAULT_SITE
) -> Column:
    """``page_view`` renamed to its page category; other names pass through."""
    name = _c(event_name)
    return F.when(name == "page_view", page).otherwise(name)


def channel_group(source: str | Column, medium: str | Column) -> Column:
    """Marketing channel of a first-touch source and medium, exact equality.

    medium organic -> Organic Search; cpc -> Paid Search; source (direct) with
    medium (none) -> Direct; medium referral -> Referral; anything else,
    NULL included, -> Other.
    """
    s, m = _c(source), _c(medium)
    return (
        F.when(m == "organic", "Organic Search")
        .when(m == "cpc", "Paid Search")
        .when((s == "(direct)") & (m == "(none)"), "Direct")
        .when(m == "referral", "Referral")
        .otherwise("Other")
    )


def previous_page_category(url: str | Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Category of the page viewed before a product page."""
    return first_match(_c(url), site.previous_page_rules)


def click_source(url: str | Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Kind of page a search-result click came from."""
    return first_match(_c(url), site.click_source_rules)
