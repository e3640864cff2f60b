"""Mixing document sources to target weights by capped water-filling.

Every source gets a share of the wanted total by its weight, but no source is
repeated more than ``max_epochs`` times. What a capped source can't take is
shared again among the others by weight, until no source is above its cap.

A source whose target is, say, 2.3 times its size is taken twice in whole; the
remaining 0.3 are taken from its documents in a seeded random order until the
target is met, which cuts at most one document of a source.

Null or empty texts have size 0 and are never taken. Documents without a source
form a source of their own, the last one. Repeated rows count as rows of their
own. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import WORD, word_count, written

#: Slices of a source's random order, so that running sums of a large source are spread over tasks.
SLICES = 1024


def source_targets(totals: DataFrame, weights: tuple[int, ...], max_epochs: int, share: float = 1.0) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    ``weights`` go to the sources in order of their names, null last, and repeat.
    A source is at its cap if the level that the sources before it (those that
    fill up sooner) leave to the rest would fill it too.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sooner = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cap, weight = F.col("cap"), F.col("weight")
    before = lambda what: F.coalesce(F.sum(what).over(sooner), F.lit(0))
    free = lambda what: F.sum(F.when(~F.col("capped"), what)).over(everything)
    return (
        totals.withColumn("nth", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("nth") + 1))
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("full_at", cap / weight)
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("capped", cap * (F.sum(weight).over(everything) - before(weight)) <= (F.col("wanted") - before(cap)) * weight)
        .withColumn("left", F.col("wanted") - F.coalesce(F.sum(F.when(F.col("capped"), cap)).over(everything), F.lit(0)))
        .select("source", "source_size", F.when(F.col("capped"), cap.cast("double")).otherwise(weight * F.col("left") / free(weight)).alias("target"))
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """How many words of each document the mix takes.

    One row per document: doc_id, size (words), source_size, target (words wanted
    of its source) and taken (words taken, repetitions counted). The settings are
    those of ``mix_by_turn``.
    """
    return mix_by_turn(docs, **settings).select("doc_id", "size", "source_size", "target", "taken")


def mix_by_turn(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3, share: float = 1.0, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``mix`` with each document's source and its turn, by which a source's documents are taken."""
    sizes = written(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .withColumn("turn", _turn("doc_id", seed))
        .withColumn("slice", F.shiftrightunsigned("turn", 53))
    )
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs, share)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("earlier", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    plan = _by_source(slices, targets, "source").withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("more", F.round("target").cast("long") - F.col("epochs") * F.col("source_size") - F.col("earlier"))
    in_slice = Window.partitionBy("source", "slice").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.withColumn("ahead", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    extra = F.greatest(F.lit(0), F.least("size", F.col("more") - F.col("ahead")))
    return _by_source(rows, plan, "source", "slice").select(
        "source", "turn", "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + extra).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source", seed: int = 11, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    A document that ``mix`` takes in part comes whole or not at all, whichever is
    nearer to the target of its source. Rows that repeat an id are taken alike.

    All documents of a source come equally often, but for one more of those up to
    some turn. So texts are joined with a row for each source, and not by document.
    """
    taken = mix_by_turn(docs, text_col=text_col, id_col=id_col, source_col=source_col, seed=seed, **settings).where("size > 0")
    taken = written(taken.select("source", "turn", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")))
    least = taken.groupBy("source").agg(F.min("copies").alias("_mix_least"))
    last = _by_source(taken, least, "source").where("copies > _mix_least").groupBy("source").agg(F.max("turn").alias("_mix_last"))
    last = last.select(F.col("source").alias("_mix_other"), "_mix_last")
    plan = least.join(last, F.col("source").eqNullSafe(F.col("_mix_other")), "left").select(F.col("source").alias("_mix_source"), "_mix_least", "_mix_last")
    chosen = docs.where(F.col(text_col).rlike(WORD)).join(written(plan), docs[source_col].eqNullSafe(F.col("_mix_source")))
    one_more = F.coalesce(_turn(id_col, seed) <= F.col("_mix_last"), F.lit(False)).cast("int")
    copies = F.sequence(F.lit(0), F.col("_mix_least") + one_more)  # one too many, as a sequence can't be empty
    return chosen.withColumn("_mix_copy", F.explode(copies)).where("_mix_copy > 0").select(*docs.columns)


def _turn(id_col: str, seed: int) -> Column:
    """The place of a document in the random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 1)


def _by_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys``, where null equals null."""
    right = right.select(*(F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in right.columns))
    on: Column = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(right, on).drop(*(f"_{k}" for k in keys))
