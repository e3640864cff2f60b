"""Assigning documents to shards of nearly equal size, equal texts together.

Longest-processing-time scheduling: groups sorted by size, largest first, each
go to the shard that is least loaded so far, which a heap gives.

Only so many groups are scheduled one by one as the driver can always hold. With
``n`` shards, groups of at least 1/(256 n) of all bytes number 256 n at most. The
smaller ones are put by hash into 256 n bundles, each scheduled as one group.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import written

#: Scheduled items per shard, and slices in which the rows of a shard are numbered.
ITEMS_PER_SHARD = 256
SLICES = 1024


def longest_first(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """The shard of each (name, size), given out from the largest to the least loaded."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[name] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus ``overhead`` for its record. Slots
    number the rows of a shard without gaps from 0. Null counts as the empty text.
    Repeated rows are rows of their own, in one shard. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.sha2(text.cast("binary"), 256).alias("group"),
        ).withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int"))
    )
    items = shards * ITEMS_PER_SHARD
    bundle = F.pmod(F.xxhash64("group"), F.lit(items)).cast("string")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    item = F.when(F.col("size") * items >= total, F.col("group")).otherwise(bundle)
    sized = [tuple(r) for r in groups.groupBy(item.alias("item")).agg(F.sum("size")).collect()]
    placed = rows.sparkSession.createDataFrame(list(longest_first(sized, shards).items()), "item string, shard int")
    alone = F.broadcast(placed.select(F.col("item").alias("group"), F.col("shard").alias("own")))
    bundled = F.broadcast(placed.withColumnRenamed("shard", "shared"))
    rows = (
        rows.join(alone, "group", "left")
        .withColumn("item", bundle)
        .join(bundled, "item", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), "slice")
    )
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "slice").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    nth = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id")) - 1
    return (
        rows.withColumn("nth", nth)
        .join(starts, ["shard", "slice"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth")).cast("long").alias("slot"))
    )
