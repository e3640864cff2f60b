"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that occurs in ``links`` (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger, then
    its smaller neighbours to the smallest one it knows. Links stay as many or get
    fewer, and the number of steps grows with the logarithm of the graph.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while before != (now := links.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 2**31)).first()):
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        lower = stars.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(lower.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
