"""Helpers that the document operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.session import work_path

#: A word: what lies between ASCII white space. ``bytes.split()`` splits alike.
WORD = r"[^\x20\x09-\x0D]+"
#: Size of a bitmap that every task gets: 8 MB.
BITS = 2**26
#: Setting for the bytes of rows that Spark sends to Python at once, and what operators on texts set.
BATCH_BYTES, SENT_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 2**21


def send_small_batches(spark: SparkSession) -> None:
    """From now on Spark sends Python ``SENT_BYTES`` of rows at once, unless the session has a limit of its own.

    An executor holds each batch several times outside its heap, and the system gets
    little of that back. With whole texts, Spark's 10,000 rows are tens of megabytes.
    The setting stays, as a returned table is computed later.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, SENT_BYTES)


def written(df: DataFrame) -> DataFrame:
    """``df`` stored as Parquet in the session's shared folder and read back.

    Cuts the lineage, so a lost executor costs a read and not a rerun. The table
    is removed when the application ends.
    """
    spark = df.sparkSession
    path = work_path(spark, "tables")
    df.write.parquet(path)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(place)
    return spark.read.schema(df.schema).parquet(path)


def perhaps_among(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The rows whose ``key`` is, by a bitmap of ``BITS`` bits, among ``wanted``; few others while it isn't crowded.

    Keeps most rows with long texts that aren't wanted from being sent to a join.
    """
    bit = lambda name: F.xxhash64(name).bitwiseAND(BITS - 1)
    words = wanted.select(bit(wanted_key).alias("_bitmap_bit")).groupBy(F.shiftright("_bitmap_bit", 6).alias("_bitmap_word"))
    bits = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(_bitmap_bit & 63 as int))")).alias("_bitmap"))
    marked = rows.withColumn("_bitmap_bit", bit(key)).join(F.broadcast(bits), F.shiftright("_bitmap_bit", 6) == F.col("_bitmap_word"))
    return marked.where("shiftright(_bitmap, cast(_bitmap_bit & 63 as int)) & 1 = 1").select(*rows.columns)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256, size: int = 2**21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` and ``size`` bytes, to bound what a task holds at once. A longer row comes alone.

    Memory that Arrow no longer uses goes back to the system after each batch, as
    the Python worker lives on for other tasks.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            parts = [batch.slice(start, rows)]
            while parts:
                part = parts.pop()
                if part.num_rows == 1 or part.nbytes <= size:
                    yield part
                else:
                    half = part.num_rows // 2
                    parts += [part.slice(half), part.slice(0, half)]
        batch = part = None
        pa.default_memory_pool().release_unused()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as Python strings, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, seed: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """At most ``limit`` labelled documents as (doc_id, text, label).

    The rows are those with the smallest seeded hash of their id, so the choice is
    random but the same on every run. Rows with a null id or label are left out.
    Only ids and labels are sorted, and those kept are few enough to broadcast.
    """
    ids = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(limit)
    )
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.join(F.broadcast(ids), "doc_id")
