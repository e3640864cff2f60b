"""Site-specific settings shared by every analysis.

Everything that depends on one website (its origin, URL rule sets, the events a
journey admits, the conversion event) lives in one frozen object, so the same
jobs can run for another site by passing a different ``SiteConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Page rule sets: (label, fragment) pairs tested in order; the first match wins.
# A fragment is a case-sensitive substring test; the Home rule of each set is an
# equality test on the URL cut before its first '?'.

# Cohort, landing-page and section-traffic categories after the Home test.
SECTION_RULES = (("Explore", "/explore"), ("Shop", "/shop"), ("Chat", "/chat"))

# Category of the page seen just before a product page (tested on the raw URL).
PREVIOUS_PAGE_RULES = (
    ("Chat", "/chat"),
    ("Shop Products", "/shop/products"),
    ("Shop Home", "/shop"),
    ("Explore", "/explore"),
)

# Kind of page a search-result click started from (tested on the raw URL).
CLICK_SOURCE_RULES = (
    ("Search", "/?search"),
    ("Chat", "/chat"),
    ("Shop", "/shop"),
    ("Explore", "/explore"),
)

# Event names that become journey steps, in the dashboard's order.
JOURNEY_EVENTS = (
    "session_start",
    "page_view",
    "signUp",
    "basket_view",
    "add_to_basket",
    "add_to_cart",
    "checkout_view",
    "purchase",
    "marketplace_get_started",
    "marketplace_select_specialist",
    "marketplace_payment_completed",
    "Product_Click_AI_Conversation",
    "click_on_search_result",
    "clickOnSearchResult_AI_Conversation",
)

# Conversion funnels: name and, for each of three steps, the events that count.
FUNNELS = (
    ("shop", (("add_to_basket", "add_to_cart"), ("checkout_view",), ("purchase",))),
    (
        "marketplace",
        (
            ("marketplace_get_started",),
            ("marketplace_select_specialist",),
            ("marketplace_payment_completed",),
        ),
    ),
)

# Path fragments rewritten to '/article/' when cleaning search-result labels.
LEGACY_ARTICLE_SECTIONS = ("/condition/", "/symptom/", "/treatment/")

# Marketing channel groups, tested in order on first-touch source and medium.
CHANNEL_GROUPS = ("Organic Search", "Paid Search", "Direct", "Referral", "Other")


@dataclass(frozen=True)
class SiteConfig:
    """Settings of one website's export."""

    origin: str = "https://www.wellnest-health.example"
    # The site's fixed offset from UTC in hours; daily shards follow it.
    utc_offset_hours: int = -5
    signup_event: str = "signUp"
    session_start_event: str = "session_start"
    journey_events: tuple[str, ...] = JOURNEY_EVENTS
    funnels: tuple[tuple[str, tuple[tuple[str, ...], ...]], ...] = FUNNELS
    section_rules: tuple[tuple[str, str], ...] = SECTION_RULES
    previous_page_rules: tuple[tuple[str, str], ...] = PREVIOUS_PAGE_RULES
    click_source_rules: tuple[tuple[str, str], ...] = CLICK_SOURCE_RULES
    legacy_article_sections: tuple[str, ...] = LEGACY_ARTICLE_SECTIONS
    # Journey-only paths tested for equality after Home.
    journey_exact_pages: tuple[tuple[str, str], ...] = field(
        default=(("Speak-to-a-Doctor", "/speak-to-a-doctor"),)
    )

    @property
    def home_url(self) -> str:
        return self.origin + "/"


DEFAULT_SITE = SiteConfig()

# Range the sign-up model is trained on, as the feature job defines it.
FEATURE_START = "2026-02-02"
FEATURE_END = "2026-03-28"
