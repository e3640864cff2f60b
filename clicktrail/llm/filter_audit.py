"""What each document filter removes in every order in which filters can run.

A document is described by the set of filters that it fails. In a given order the
first of these removes it. Orders are numbered as in a dictionary (their Lehmer
ranks), so all orders that begin alike lie side by side: the orders in which a set
of failures is removed at some step by some filter are a few intervals of ranks.
The documents of a set are added at the start of each interval and taken off at
its end; running sums over the ranks then give the numbers of all orders at once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import WORD, written

#: The filter that removes later copies of a text; the others look at one text alone.
COPIES = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Filters by name; true where a text fails.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of the
    characters are capitals from A to Z. D: has one of the symbols ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_intervals(filters: str) -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, end rank) for each run of orders in which a step removes what fails ``mask``.

    Bit i of a mask is the i-th filter. The end rank is exclusive.
    """
    found = []

    def walk(mask: int, used: tuple[int, ...], rank: int) -> None:
        free = [f for f in range(len(filters)) if f not in used]
        width = factorial(len(free) - 1)
        for smaller, f in enumerate(free):
            start = rank + smaller * width
            if mask >> f & 1:
                found.append((mask, len(used) + 1, start, start + width))
            else:
                walk(mask, (*used, f), start)

    for mask in range(1, 2 ** len(filters)):
        walk(mask, (), 0)
    return found


def count_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(part, mask, n_docs, n_good, n_toxic): documents by the set of filters that they fail.

    The last bit is set for a text that also stands under a smaller id, in any part.
    Copies are counted by text and part before they meet, so a text in a third of
    all rows is a few rows here. Rows that repeat an id count each, and don't make
    each other copies. A null id is neither smaller nor larger than another.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failed = text_filters(F.col("text"))
    mask = sum((F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(failed.values())), F.lit(0))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = texts.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")).groupBy("doc_id", "part", "mask", "digest").agg(F.count("*").alias("n"))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    alike = (
        rows.join(marks, "doc_id", "left")
        .na.fill(0, ["good", "toxic"])
        .groupBy("digest", "part", "mask", "good", "toxic")
        .agg(
            F.sum("n").alias("n"),
            F.min("doc_id").alias("first"),
            F.min_by("n", "doc_id").alias("n_first"),
            F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"),
        )
    )
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    originals = F.col("n_unnamed") + F.when(is_first, F.col("n_first")).otherwise(0)
    split = alike.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct(F.col("mask"), F.col("originals").alias("n")),
            F.struct((F.col("mask") + (1 << len(failed))).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
        )).alias("of"),
    )
    n = F.col("of.n")
    return split.where(n > 0).groupBy("part", F.col("of.mask").alias("mask")).agg(
        F.sum(n).alias("n_docs"), F.sum(n * F.col("good")).alias("n_good"), F.sum(n * F.col("toxic")).alias("n_toxic")
    )


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """For every part, order of ``filters`` and step, what the step removes and keeps.

    ``counts`` has the columns of ``count_failures``. ``redundant`` are documents
    that fail the step's filter but went earlier, ``unique_fails`` those that fail
    no other filter, and ``shapley`` is what the filter removes summed over all orders.
    A part has ``len(filters)! * len(filters)`` rows; no documents give no parts.
    """
    orders = ["".join(p) for p in permutations(filters)]
    bits = range(len(filters))
    per_filter = lambda chosen: F.array(*(F.sum(F.when(chosen(i), F.col("n_docs")).otherwise(0)) for i in bits))
    parts = counts.groupBy("part").agg(
        F.sum("n_docs").alias("total"),
        per_filter(lambda i: F.col("mask").bitwiseAND(1 << i) != 0).alias("fails"),
        per_filter(lambda i: F.col("mask") == 1 << i).alias("fails_alone"),
    )
    steps = (
        parts.select("*", F.posexplode(F.array(*map(F.lit, orders))).alias("rank", "filter_order"))
        .select("*", F.explode(F.array(*(F.lit(i + 1) for i in bits))).alias("step"))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    )
    intervals = counts.sparkSession.createDataFrame(removal_intervals(filters), "mask int, step int, start int, end int")
    changes = (
        counts.join(F.broadcast(intervals), "mask")
        .select("part", "step", "n_docs", "n_good", "n_toxic", F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))).alias("edge"))
        .groupBy("part", "step", F.col("edge.rank").alias("rank"))
        .agg(*(F.sum(F.col(c) * F.col("edge.sign")).alias(c) for c in ("n_docs", "n_good", "n_toxic")))
    )
    up_to_rank = Window.partitionBy("part", "step").orderBy("rank")
    running = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(up_to_rank)
    of_filter = F.expr(f"instr('{filters}', filter)")
    return (
        steps.join(changes, ["part", "step", "rank"], "left")
        .select("*", running("n_docs").alias("removed"), running("n_good").alias("good_lost"), running("n_toxic").alias("toxic_lost"))
        .withColumn("kept", F.col("total") - F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step")))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .select(
            "part", "filter_order", "step", "kept", "removed",
            (F.element_at("fails", of_filter) - F.col("removed")).alias("redundant"),
            F.element_at("fails_alone", of_filter).alias("unique_fails"),
            "good_lost", "toxic_lost", "shapley",
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The audit of the text filters A to D and the copy filter E over whole documents.

    ``labels`` has ``quality`` and ``toxic`` by document id; documents without a
    label count in no ``good_lost`` or ``toxic_lost``. Null texts count as empty,
    null parts as the part ''. Further columns are ignored.
    """
    counts = written(count_failures(docs, labels, **columns))
    return audit_orders(counts, "".join(text_filters(F.col("text"))) + COPIES)
