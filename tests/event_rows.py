"""Builders for small, hand-written export rows used by the tests."""

from __future__ import annotations

import datetime as dt

from clicktrail.config import SiteConfig
from clicktrail.sources.ga_export import EVENT_SCHEMA

SITE = SiteConfig(origin="https://www.example.com", utc_offset_hours=0)
ORIGIN = SITE.origin


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def micros(d: int, seconds: float = 0.0) -> int:
    """Microseconds since the epoch of 2024-01-d, plus seconds, in UTC."""
    base = dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    return int(base.timestamp() * 1_000_000 + round(seconds * 1_000_000))


def param(key, string=None, integer=None, floating=None, double=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer,
                                  "float_value": floating, "double_value": double}}


def event(user, name, ts, shard=None, page=None, session=None, session_str=None, params=(),
          source=None, medium=None, title=None, extra=None):
    """One export row; ``page`` is a path on the test origin or a full URL."""
    ps = []
    if page is not None:
        ps.append(param("page_location", string=page if "://" in page else ORIGIN + page))
    if title is not None:
        ps.append(param("page_title", string=title))
    if session is not None:
        ps.append(param("ga_session_id", integer=session))
    if session_str is not None:
        ps.append(param("ga_session_id", string=session_str))
    ps.extend(params)
    if shard is None:
        shard = dt.datetime.fromtimestamp(ts / 1_000_000, dt.timezone.utc).date()
    row = {
        "shard_date": shard,
        "event_timestamp": ts,
        "event_name": name,
        "event_params": ps,
        "user_pseudo_id": user,
        "traffic_source": {"name": None, "medium": medium, "source": source},
        "device": {"category": "desktop", "operating_system": "Linux", "browser": "Firefox"},
        "geo": {"country": "GB"},
        "platform": "WEB",
        "event_bundle_sequence_id": 1,
    }
    if extra:
        row.update(extra)
    return row


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)
