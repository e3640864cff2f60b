"""CSV and text interchange, written from the executors (never via the driver)."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.session import settings

#: Files that one task writes at the same time.
OPEN_FILES = 128

# Quotes are doubled inside quoted text, and white space, line breaks and
# backslashes stay as they are. NULL is written bare and empty text in quotes.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The reader takes '' for NULL even in quotes, so quoted empty text is read as this mark first.
QUOTED_EMPTY = "\0empty\0"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from CSV files with a header.

    Columns are found by name; a missing one is an error, and so is a file
    whose header differs from the others'. Text is never read as a number.
    """
    text = spark.read.options(**CSV_FORMAT, multiLine=True, enforceSchema=False, emptyValue=QUOTED_EMPTY).csv(path)
    missing = [c for c in schema.names if c not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    kept = text.replace(QUOTED_EMPTY, "")
    return kept.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header, replacing what is at ``path``."""
    df.write.mode("overwrite").options(**CSV_FORMAT, escapeQuotes=True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_shards(writer: DataFrameWriter, spark: SparkSession, path: str, partition_col: str = "shard_date") -> None:
    """Write Parquet partitioned by ``partition_col``.

    A task keeps a file open for each of its partitions, up to ``OPEN_FILES``. Otherwise
    it would first sort whole rows, which are many times larger than their files and
    spill to disk. Only the rows of further partitions are sorted.
    """
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        writer.partitionBy(partition_col).parquet(path)


def overwrite_shards(df: DataFrame, path: str, partition_col: str = "shard_date") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df``."""
    write_shards(df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), df.sparkSession, path, partition_col)


def read_lines(spark: SparkSession, path: str, column: str = "tags") -> DataFrame:
    """One row per line of text files, in a column named ``column``; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
