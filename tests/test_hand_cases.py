"""Small hand-worked cases whose answers were derived on paper.

They catch a misreading of the analyses that the Spark code and an
independently written SQL statement could share.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.operators import features
from tests.event_rows import SITE, day, event, events_df, micros, param


# ------------------------------------------------------------------ retention


def _retention_events(spark):
    rows = [
        event("u1", "page_view", micros(1, 10), page="/"),
        event("u1", "page_view", micros(2, 10), page="/chat"),
        event("u1", "page_view", micros(4, 10), page="/chat"),
        event("u2", "page_view", micros(1, 20), page="/"),
        event("u2", "page_view", micros(2, 20), page="/chat"),
        event("u2", "page_view", micros(2, 30), page="/chat"),
        event("u3", "page_view", micros(1, 30), page="/chat"),
        event("u3", "page_view", micros(3, 30), page="/"),
        event("u4", "page_view", micros(5, 10), page="/chat"),
        event("u4", "page_view", micros(5, 20), page="/"),
        # In shard d5 but on d6 in UTC: its cohort lies after the range.
        event("u5", "page_view", micros(6, 60), shard=day(5), page="/"),
    ]
    return events_df(spark, rows)


def _by_cohort(rows, value):
    out: dict[dt.date, list] = {}
    for r in sorted(rows, key=lambda r: (r["first_event_date"], r["return_event_date"])):
        out.setdefault(r["first_event_date"], []).append(r[value])
    return out


# ------------------------------------------------------------------- journeys


def _journey_events(spark, extra=()):
    t = micros(2, 100)
    rows = [
        event("u1", "session_start", t, session=1),
        event("u1", "page_view", t, page="/", session=1),
        event("u1", "page_view", t + 1_000_000, page="/?utm=x", session=1),
        event("u1", "scroll", t + 2_000_000, session=1),
        event("u1", "page_view", t + 3_000_000, page="/shop", session=1),
        event("u1", "purchase", t + 4_000_000, session=1),
        event("u2", "session_start", t, session=2),
        event("u2", "page_view", t + 1_000_000, page="/", session=2),
        event("u2", "page_view", t + 2_000_000, page="https://other.example.org/shop", session=2),
        event("u3", "page_view", t, page="/"),
        event("u3", "page_view", t + 1_000_000, page="/chat"),
        *extra,
    ]
    return events_df(spark, rows)


def _edges(df):
    return {(r["source_event"], r["destination_event"]): r["sessions"] for r in df.collect()}


def _segment_events(spark):
    """One two-step session per user, so that each edge names the user it comes from."""
    pages = {"signed": "/", "unnumbered": "/chat", "visitor": "/shop", None: "/basket-of-nobody"}
    media = {"signed": "organic", "unnumbered": "cpc", "visitor": None, None: "organic"}
    t = micros(2, 100)
    rows = []
    for i, (user, page) in enumerate(pages.items()):
        number = [param("ga_session_number", integer=i + 1)] if user != "unnumbered" else []
        last = "signUp" if user in ("signed", "unnumbered") else "purchase"
        rows.append(event(user, "page_view", t, page=page, session=i, params=number, medium=media[user]))
        rows.append(event(user, last, t + 1_000_000, session=i, params=number, medium="referral"))
    return events_df(spark, rows)


SIGNED, UNNUMBERED = ("1_Home", "2_signUp"), ("1_Chat", "2_signUp")
VISITOR, NOBODY = ("1_Shop", "2_purchase"), ("1_Other", "2_purchase")


# -------------------------------------------------------------- product views


def _product_events(spark):
    t = micros(2, 0)
    paths = [
        (1, "/shop/search"),
        (1, "/shop/products/1"),
        (1, "/shop/products/1"),
        (1, "/shop/products/1?v=2"),
        (1, "/chat"),
        (2, "/shop/products/2"),
    ]
    rows = [event("u1", "page_view", t + i * 1_000_000, page=p, session=s) for i, (s, p) in enumerate(paths)]
    return events_df(spark, rows)


# -------------------------------------------------------------- search clicks


def _click(label, page, ts):
    params = [param("event_label", string=label), param("internal_search_term", string="flu"),
              param("event_action", string="click")]
    if page is not None:
        params.append(param("page_location", string=SITE.origin + page))
    return event("u1", "click_on_search_result", ts, params=params)


# ------------------------------------------------------------------- features


def _engagement(ms):
    return param("engagement_time_msec", integer=ms)


def test_signup_features(spark):
    rows = [
        event("u0", "page_view", micros(1, 5), page="/"),
        event(None, "page_view", micros(2, 5), page="/"),
        event("u0", "page_view", micros(3, 5), page="/"),
        # u1 arrives from paid search and signs up in session 1.
        event("u1", "page_view", micros(3, 10), page="/", session=1, params=[_engagement(1500)], source="google", medium="cpc"),
        event("u1", "page_view", micros(3, 20), page="/explore/a", session=1, params=[_engagement(2000)], source="google", medium="cpc"),
        event("u1", "signUp", micros(3, 30), session=1, params=[_engagement(500)], source="google", medium="cpc"),
        event("u1", "page_view", micros(4, 10), page="/shop/a", session=2, params=[_engagement(9000)], source="google", medium="cpc"),
        # u2 has no traffic source on its first event and never signs up.
        event("u2", "page_view", micros(3, 40), page="/explore", session=3),
        event("u2", "page_view", micros(4, 40), page="/shop/a", session=4,
              params=[_engagement(100), _engagement(150)], source="google", medium="organic"),
        # u3 comes direct, without a session id, and lands after signing up.
        event("u3", "signUp", micros(5, 10), source="(direct)", medium="(none)"),
        event("u3", "page_view", micros(5, 20), page="/chat", source="(direct)", medium="(none)"),
    ]
    got = features.signup_features(events_df(spark, rows), "20240103", "20240105", site=SITE).collect()
    table = {r["user_pseudo_id"]: tuple(r)[1:] for r in got}
    assert table == {
        "u1": (1, 1, 4.0, "Paid Search", 1, 0, "Home"),
        "u2": (0, 2, 0.25, "Other", 0, 1, "Explore"),
        "u3": (1, 0, 0.0, "Direct", 0, 0, "Chat"),
    }
