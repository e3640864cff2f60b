"""Profiles of the sign-up feature table: class balance, category shares,
crosstabs, density histograms, class means and approximate quantiles.

Every output is a small aggregate of the feature table. Category domains come
from fixed rule sets (a handful of labels), so per-class grids are built by
exploding small arrays rather than by joins that multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL = "signed_up"
MAIN_CHANNELS = ("Paid Search", "Organic Search", "Direct")
MAIN_LANDINGS = ("Home", "Explore", "Chat")
ENGAGEMENT_OUTLIER_SEC = 200


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows with no missing value."""
    return features.na.drop("any")


def class_balance(features: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per class and their percentage of all rows, to two decimals (half to even)."""
    counts = features.groupBy(label).agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return counts.select(label, "users", F.bround(F.col("users") * 100.0 / total, 2).alias("percent"))


def category_share(features: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Share of each category within each class, zero-filled across classes.

    The domain of a column is the union of values seen in either class; the grid
    of (class, category) pairs is built by exploding the two distinct-value
    arrays of a one-row aggregate.
    """
    parts = []
    for col in columns:
        counts = features.groupBy(label, F.col(col).alias("category")).agg(F.count(F.lit(1)).alias("users"))
        sets = counts.agg(F.collect_set(label).alias("classes"), F.collect_set("category").alias("domain"))
        grid = sets.select(F.explode("classes").alias(label), "domain").select(label, F.explode("domain").alias("category"))
        sizes = counts.groupBy(label).agg(F.sum("users").alias("class_size"))
        filled = (
            grid.join(counts, [label, "category"], "left")
            .join(sizes, label)
            .select(
                F.lit(col).alias("feature"),
                label,
                "category",
                F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                (F.coalesce("users", F.lit(0)) / F.col("class_size")).alias("share"),
            )
        )
        parts.append(filled)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def channel_crosstab(
    features: DataFrame,
    label: str = LABEL,
    row: str = "landing_page_category",
    col: str = "first_traffic_channel_group",
    row_values: Sequence[str] = MAIN_LANDINGS,
    col_values: Sequence[str] = MAIN_CHANNELS,
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Share of each ``col`` value among users of each (class, ``row`` value).

    Shares are taken over all ``col`` values and then cut to ``col_values``, so a
    row's shares can sum below 1; an absent (class, row) pair gives 0.
    """
    counts = features.groupBy(label, row, col).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(label, row).agg(F.sum("n").alias("row_total"))
    grid = features.sparkSession.createDataFrame(
        [(int(c), r, v) for c in classes for r in row_values for v in col_values],
        f"{label} bigint, {row} string, {col} string",
    )
    return (
        grid.join(counts, [label, row, col], "left")
        .join(totals, [label, row], "left")
        .select(
            label,
            row,
            col,
            F.coalesce(F.try_divide(F.col("n"), F.col("row_total")), F.lit(0.0)).cast("double").alias("share"),
        )
    )


def histogram(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    bins: int = 30,
) -> DataFrame:
    """Equal-width density histogram of ``value`` per series ``by``.

    Each series uses its own min and max (a constant series v spans v +/- 0.5);
    bins are closed on the left, the last also on the right; empty bins are rows
    with count 0; density = count / (series size * bin width). Bin assignment
    follows NumPy: floor of (x - lo) / (hi - lo) * bins, then corrected by one against the
    edges ``lo + i * (hi - lo) / bins``.
    """
    keys = list(by)
    stats = df.groupBy(*keys).agg(F.min(value).alias("vmin"), F.max(value).alias("vmax"), F.count(F.lit(1)).alias("n"))
    stats = stats.select(
        *keys,
        "n",
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(bins))

    def edge(i):
        return F.when(i >= F.lit(bins), F.col("hi")).otherwise(F.col("lo") + i * F.col("step"))

    # One statistics row per series; adaptive execution broadcasts it when small.
    x = F.col(value)
    with_stats = df.select(*keys, value).join(stats, keys)
    raw = F.floor(((x - F.col("lo")) / (F.col("hi") - F.col("lo"))) * F.lit(float(bins))).cast("int")
    clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    idx = with_stats.withColumn("i0", clamped)
    down = F.when(x < edge(F.col("i0")), F.col("i0") - 1).otherwise(F.col("i0"))
    idx = idx.withColumn("i1", F.greatest(down, F.lit(0)))
    up = F.when((x >= edge(F.col("i1") + 1)) & (F.col("i1") != bins - 1), F.col("i1") + 1).otherwise(F.col("i1"))
    counts = idx.select(*keys, (up + 1).alias("bin")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))

    grid = stats.select(*keys, "n", "lo", "hi", "step", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = edge(F.col("bin") - 1)
    upper = edge(F.col("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * (upper - lower))).alias("density"),
    )


def engagement_histogram(features: DataFrame, label: str = LABEL, below: float = ENGAGEMENT_OUTLIER_SEC) -> DataFrame:
    """Density histogram of engagement seconds per class, outliers removed."""
    rows = features.where(F.col("total_engagement_sec") < F.lit(below))
    return histogram(rows, "total_engagement_sec", [label])


def engagement_faceted_histogram(
    features: DataFrame,
    label: str = LABEL,
    below: float = ENGAGEMENT_OUTLIER_SEC,
    channels: Sequence[str] = MAIN_CHANNELS,
    landings: Sequence[str] = MAIN_LANDINGS,
) -> DataFrame:
    """Engagement histograms per class within main channel groups and landing categories.

    Each row is routed to at most two facets by exploding a two-entry array.
    """
    rows = features.where(F.col("total_engagement_sec") < F.lit(below))
    ch = F.col("first_traffic_channel_group")
    lp = F.col("landing_page_category")
    facets = F.array(
        F.when(ch.isin(list(channels)), F.struct(F.lit("first_traffic_channel_group").alias("c"), ch.alias("v"))),
        F.when(lp.isin(list(landings)), F.struct(F.lit("landing_page_category").alias("c"), lp.alias("v"))),
    )
    routed = rows.select(label, "total_engagement_sec", F.explode(F.filter(facets, lambda f: f.isNotNull())).alias("f")).select(
        F.col("f.c").alias("facet_column"), F.col("f.v").alias("facet_value"), label, "total_engagement_sec"
    )
    return histogram(routed, "total_engagement_sec", ["facet_column", "facet_value", label])


def class_means(features: DataFrame, label: str = LABEL) -> DataFrame:
    """Users and mean explore and shop page views per class."""
    return features.groupBy(label).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("explore_page_views").alias("mean_explore_page_views"),
        F.avg("shop_page_views").alias("mean_shop_page_views"),
    )


def approx_engagement_quantiles(features: DataFrame, label: str = LABEL, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of engagement seconds per
    (channel group, class); each is a value of the group (nearest rank)."""
    q = F.percentile_approx("total_engagement_sec", [0.5, 0.9, 0.99], accuracy)
    return features.groupBy("first_traffic_channel_group", label).agg(
        F.count(F.lit(1)).alias("users"), q.alias("q")
    ).select(
        "first_traffic_channel_group",
        label,
        "users",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
