"""Running totals and exact percentiles in order of a value, without one task that sees every row.

Rows are first counted per distinct value. The values are cut into ranges at
approximate quantiles, totals run within each range, and the few range totals
are added on top. The cuts only balance the work; the results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, key: str, sums: Sequence[str], by: Sequence[str], buckets: int = 64) -> DataFrame:
    """``rows`` with ``<column>_upto`` for each of ``sums``: its total over the rows of
    the same ``by`` group with ``key`` up to and including this one.

    ``key`` is numeric and distinct within a group. The cuts (a row per group)
    and the range totals (``buckets`` rows per group) are broadcast, so the
    groups should be few, such as models or columns.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = rows.groupBy(*by).agg(F.percentile_approx(key, probs, 10000).alias("_cuts"))
    placed = rows.join(F.broadcast(cuts), list(by)).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda cut: cut <= F.col(key)))
    ).drop("_cuts")
    within = Window.partitionBy(*by, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *by, "_bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in sums]
    )
    return (
        placed.select("*", *[F.sum(c).over(within).alias(f"_{c}_within") for c in sums])
        .join(F.broadcast(offsets), [*by, "_bucket"])
        .select(*rows.columns, *[(F.col(f"_{c}_before") + F.col(f"_{c}_within")).alias(f"{c}_upto") for c in sums])
    )


def exact_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float] | None]:
    """Linearly interpolated percentiles of each column, NULLs left out; None for a column without values."""
    sizes = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    counts = (
        df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
        ])).alias("e"))
        .select("e.*")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    places = {c: [p * (sizes[c] - 1) for p in probs] for c in cols if sizes[c]}
    ranks = sorted({r for of_column in places.values() for x in of_column for r in (math.floor(x), math.ceil(x))})
    if not ranks:
        return {c: None for c in cols}
    at_rank = {
        row["column"]: dict(zip(ranks, row["values"]))
        for row in running_totals(counts, "value", ["n"], ["column"])
        .groupBy("column")
        .agg(F.array(*[F.min(F.when(F.col("n_upto") > r, F.col("value"))) for r in ranks]).alias("values"))
        .collect()
    }

    def interpolated(column: str, place: float) -> float:
        low, high = at_rank[column][math.floor(place)], at_rank[column][math.ceil(place)]
        return low + (high - low) * (place - math.floor(place))

    return {c: [interpolated(c, x) for x in places[c]] if c in places else None for c in cols}
