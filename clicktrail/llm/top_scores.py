"""The k rows with the highest inner product for each of many query vectors, exactly.

All scores are computed, but none is stored or sent. Tasks count them in histograms,
which are added up by query; the bucket that holds a query's k-th highest score is
the range of its next, finer histogram, until that score is known. Then each query
takes the rows above it, and of those that equal it the ones with the smallest ids.

Queries and rows are dealt into groups, and every group of queries meets every group
of rows in a cell of its own, so a task holds one group of queries and a few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import written

#: Stands for no score; all others are higher.
NONE = -(2**62)
#: Buckets of a histogram; queries and rows of a group; rows scored at once.
BUCKETS = 2048
QUERIES = 1024
ROWS = 2**17
BLOCK = 1024

#: Cell, ids and least scores of its queries, ids of some rows, and their scores (rows x queries).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def scored_blocks(batches: Iterable[pa.RecordBatch], exact: bool) -> Iterator[Block]:
    """Scores of the rows of each cell, a block at a time. A row has no score for a query of its own id.

    Batches are (cell, is_row, id, low, values) sorted by the first three. With
    ``exact`` the products are taken of integers, else of doubles, which is faster.
    """
    kind = np.int64 if exact else np.float64
    held, current = [], None
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            cells, is_row, ids, lows = (part.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            values = part.column(4).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(ids), -1)
            cuts = np.flatnonzero(np.diff(cells) | np.diff(is_row.astype(np.int64))) + 1
            for run in np.split(np.arange(len(ids)), cuts):
                cell = cells[run[0]]
                if cell != current:
                    held, current = [], cell
                if not is_row[run[0]]:
                    held.append((ids[run], lows[run], values[run]))
                elif held:
                    held = [tuple(map(np.concatenate, zip(*held)))]
                    queries, low, matrix = held[0]
                    scores = values[run] @ matrix.T
                    at = np.minimum(np.searchsorted(queries, ids[run]), len(queries) - 1)
                    own = np.flatnonzero(queries[at] == ids[run])
                    scores[own, at[own]] = NONE
                    yield cell, queries, low, ids[run], scores


def histograms(batches: Iterable[pa.RecordBatch], exact: bool, width: int, k: int) -> Iterator[pa.RecordBatch]:
    """(query_id, bucket, n) for each cell: how many scores lie in the buckets from ``low`` up, down to the cell's own k-th highest.

    The last bucket has all that lie above the others.
    """
    for _, blocks in groupby(scored_blocks(batches, exact), key=lambda block: block[0]):
        counts = 0
        for _, queries, low, _, scores in blocks:
            bucket = np.clip((scores - low) // width, -1, BUCKETS).astype(np.int64) + 1
            size = BUCKETS + 2
            counts = counts + np.bincount((bucket + np.arange(len(queries)) * size).ravel(), minlength=len(queries) * size)
        counts = counts.reshape(len(queries), -1)[:, 1:]
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bucket = np.nonzero((counts > 0) & (higher < k))
        yield pa.RecordBatch.from_arrays([pa.array(queries[query]), pa.array(bucket), pa.array(counts[query, bucket])], ["query_id", "bucket", "n"])


def chosen(batches: Iterable[pa.RecordBatch], exact: bool, k: int) -> Iterator[pa.RecordBatch]:
    """(query_id, vec_id, score) of the rows above ``low``, and the first k of a cell that equal it."""
    for _, blocks in groupby(scored_blocks(batches, exact), key=lambda block: block[0]):
        equal = 0
        for _, queries, low, ids, scores in blocks:
            ties = scores == low
            nth = np.cumsum(ties, axis=0) + equal
            equal = nth[-1]
            row, query = np.nonzero((scores > low) | ties & (nth <= k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[query]), pa.array(ids[row]), pa.array(scores[row, query].astype(np.int64))], ["query_id", "vec_id", "score"]
            )


def scaled_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, values): each component x as floor(scale * x).

    Rows with a null id, a null vector or a null or non-finite component are left out.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("values")
    )


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for each query, or all if there are fewer.

    Both tables have ``vec_id`` and integer ``values``; shorter vectors count as
    ending in zeros. A query's own id is no candidate. Equal scores go by ascending
    vec_id. Repeated rows are candidates of their own; of queries with the same id
    the one with the largest values counts. Products must stay
    under 2^61.
    """
    spark = vectors.sparkSession
    square = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size, length, largest = vectors.unionByName(queries).agg(F.count("*"), F.max(F.size("values")), F.max(square)).first()
    queries = queries.groupBy("vec_id").agg(F.max("values").alias("values"))
    asked = queries.count()
    query_groups = max(1, ceil(asked / QUERIES))
    row_groups = max(1, ceil(size / ROWS), ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / query_groups))
    bound = isqrt(int(largest or 0)) ** 2 + 2 * isqrt(int(largest or 0)) + 2  # over any score, by Cauchy and Schwarz
    exact = bound >= 2**53

    padded = F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(max(length or 0, 1)) - F.size("values"))).alias("values")
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.select(group(row_groups).alias("r"), every(query_groups).alias("q"), F.lit(True).alias("is_row"), "vec_id", F.lit(0).cast("long").alias("low"), padded)

    def dealt(lows: DataFrame) -> DataFrame:
        asking = queries.join(lows, "vec_id").select(every(row_groups).alias("r"), group(query_groups).alias("q"), F.lit(False).alias("is_row"), "vec_id", "low", padded)
        return (
            rows.unionByName(asking)
            .withColumn("cell", (F.col("r") * query_groups + F.col("q")).cast("int"))
            .repartitionById(row_groups * query_groups, "cell")
            .sortWithinPartitions("cell", "is_row", "vec_id")
            .select("cell", "is_row", "vec_id", "low", "values")
        )

    lows = queries.select("vec_id", F.lit(-bound).cast("long").alias("low"))
    width = 2 * bound + 1
    while width > 1:
        width = ceil(width / BUCKETS)
        counts = dealt(lows).mapInArrow(partial(histograms, exact=exact, width=width, k=k), "query_id long, bucket long, n long").groupBy("query_id", "bucket").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("query_id").orderBy(F.desc("bucket"))
        kth = counts.withColumn("reached", F.sum("n").over(from_top)).where(F.col("reached") >= k).groupBy(F.col("query_id").alias("vec_id")).agg(F.max("bucket").alias("bucket"))
        lows = written(lows.join(kth, "vec_id", "left").select("vec_id", (F.col("low") + F.coalesce("bucket", F.lit(0)) * width).alias("low")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        dealt(lows)
        .mapInArrow(partial(chosen, exact=exact, k=k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
