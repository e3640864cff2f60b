"""Page performance by hand, and rolling users from stored summaries against exact sets."""

from __future__ import annotations

import datetime as dt
import os
from clicktrail.plans import jobs
from clicktrail.sources.ga_export import read_events, table_path
from tests.event_rows import day


def test_rolling_users_are_close_to_exact(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    by_day: dict[dt.date, set] = {}
    users = read_events(spark, table_path(data_dir, "ga_events")).selectExpr("date(timestamp_micros(event_timestamp))", "user_pseudo_id").distinct()
    for d, user in users.where("user_pseudo_id is not null").collect():
        by_day.setdefault(d, set()).add(user)
    rows = jobs.rolling_active_users(spark, data_dir).collect()
    assert len(rows) == (max(by_day) - min(by_day)).days + 1
    for r in rows:
        for n in (1, 7, 28):
            exact = len(set().union(*(by_day.get(r["day"] - dt.timedelta(days=i), set()) for i in range(n))))
            assert abs(r[f"active_{n}d"] - exact) <= 0.03 * exact
