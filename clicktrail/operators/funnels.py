"""Conversion funnels: how far the users of each marketing channel get.

A user reaches a step when their events hold one for each step so far, in
order of time. With three steps this needs no sorting: only the first start,
the last finish, and whether a middle event lies between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_SITE, SiteConfig
from clicktrail.operators.users import USER, attach, first_touch, with_user


def conversion_funnels(ev: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Users reaching each step of each funnel, by first-touch channel group, and
    their share of the users at step 1. Equal timestamps count as in order."""
    steps = F.array(*[
        F.struct(F.lit(funnel).alias("funnel"), F.lit(i + 1).alias("step"), F.lit(name).alias("name"))
        for funnel, names in site.funnels
        for i, of_step in enumerate(names)
        for name in of_step
    ])
    moves = (
        with_user(ev)
        .select(USER, "event_timestamp", F.explode(F.filter(steps, lambda s: s["name"] == F.col("event_name"))).alias("s"))
        .select(USER, "event_timestamp", "s.funnel", "s.step")
    )

    def time_of(step):
        return F.when(F.col("step") == step, F.col("event_timestamp"))

    started = (
        moves.groupBy(USER, "funnel")
        .agg(F.min(time_of(1)).alias("start"), F.max(time_of(2)).alias("middle"), F.max(time_of(3)).alias("finish"))
        .where(F.col("start").isNotNull())
    )
    finished = (
        attach(moves.where(F.col("step") == 2), started.where(F.col("start") <= F.col("finish")), [USER, "funnel"], "inner")
        .where(F.col("event_timestamp").between(F.col("start"), F.col("finish")))
        .select(USER, "funnel", F.lit(True).alias("finished"))
        .distinct()
    )
    per_channel = (
        started.join(finished, [USER, "funnel"], "left")
        .join(first_touch(ev, site).select(USER, "channel_group"), USER)
        .groupBy("funnel", "channel_group")
        .agg(
            F.array(F.count(F.lit(1)), F.count_if(F.col("middle") >= F.col("start")), F.count("finished")).alias("reached")
        )
    )
    return per_channel.select("funnel", "channel_group", F.posexplode("reached").alias("at", "users"), "reached").select(
        "funnel",
        "channel_group",
        (F.col("at") + 1).alias("step"),
        "users",
        (F.col("users") / F.get("reached", F.lit(0))).alias("share_of_start"),
    )
