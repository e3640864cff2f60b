"""Tables that are built once and then read again while their sources stay the same."""

from __future__ import annotations

import json
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.session import work_path


def shard_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """A version for each daily shard of the table at ``path``, from the names, sizes and times of its files.

    Files that lie in no ``shard_date=`` folder have one version together, under ''.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    versions = files.groupBy(F.regexp_extract("path", "shard_date=([^/]+)", 1).alias("day")).agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("names"), F.count("*").alias("n")
    )
    return {r["day"]: f"{r['names']}-{r['n']}" for r in versions.collect()}


def stored_once(spark: SparkSession, name: str, source: str, settings: object, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` makes from the files at ``source``, read back from the session's shared folder.

    It is built only if there is none yet for these files, as they are now, and
    these ``settings`` (anything whose ``repr`` tells them apart). Only tables that
    were written to the end are read, so a job may stop at any point.
    """
    version = json.dumps([sorted(shard_versions(spark, source).items()), repr(settings)])
    key = sha256(version.encode()).hexdigest()[:32]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    marks = jvm.org.apache.hadoop.fs.Path(f"{work_path(spark, name, key, fresh=False)}/*/_SUCCESS")
    done = sorted(found.getPath().getParent().toString() for found in marks.getFileSystem(conf).globStatus(marks) or [])
    if done:
        return spark.read.parquet(done[0])
    table = build()
    path = work_path(spark, name, key)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
