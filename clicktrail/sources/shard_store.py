"""Tables of daily shards in which a load replaces whole shards, also by nothing.

A load writes its shards into a new folder. Then a new manifest says, for every
shard of every table, which load it is read from. So all tables of a load change
at once, a shard that has become empty leaves no old rows, and a load that stops
half way changes nothing. Folders of earlier loads stay where they are.

A table can be a *history*: partial values that combine, such as each user's first
shard. Its closed shards are combined into one snapshot, so that reading it costs
a row for each user and not for each user and day.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicktrail.sources.files import write_shards

SHARD = "shard_date"
#: How Spark names the folder of rows without a shard date.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class History:
    """A table of partial values. ``summarise`` makes those of each shard from events, with their ``shard_date``.
    ``combine`` makes one of many, of the same columns without ``shard_date``, whatever shards each stands for."""

    table: str
    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


class ShardStore:
    """The tables under ``path``. One load at a time; a second one that was begun meanwhile fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ manifest

    def _names(self, folder: str) -> list[str]:
        place = self._path(folder)
        return sorted(f.getPath().getName() for f in self._fs.listStatus(place)) if self._fs.exists(place) else []

    def manifest(self) -> dict:
        """``shards``: the load and source version of each day, by table. ``snapshots``: a load and the loads it combines, by table."""
        numbers = [n for n in self._names(f"{self.path}/manifest") if n.endswith(".json") and n[0] != "."]
        if not numbers:
            return {"number": 0, "shards": {}, "snapshots": {}}
        stream = self._fs.open(self._path(f"{self.path}/manifest/{numbers[-1]}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _switch(self, manifest: dict) -> None:
        """Makes ``manifest`` the current one. It is read only once it is whole."""
        manifest["number"] += 1
        target = self._path(f"{self.path}/manifest/{manifest['number']:08d}.json")
        draft = self._path(f"{self.path}/manifest/.{uuid.uuid4().hex}")
        out = self._fs.create(draft)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"another load has changed {self.path} meanwhile; run this one again")

    # ------------------------------------------------------------ tables

    def replace(self, tables: dict[str, DataFrame], covered: Callable[[dt.date | None], bool], versions: dict[str, str] | None = None) -> None:
        """Make ``tables`` all that there is of the ``covered`` days, in every table named.

        Each has a ``shard_date``; ``covered`` is asked with None for rows that lack
        it, and rows of other days aren't taken. ``versions`` are those of the source's
        shards, to tell later which have changed.
        """
        manifest, load, versions = self.manifest(), uuid.uuid4().hex, versions or {}
        day = lambda text: None if text == NO_DAY else dt.date.fromisoformat(text)
        for name, rows in tables.items():
            folder = f"{self.path}/{name}/load={load}"
            write_shards(rows.write, self.spark, folder, SHARD)
            written = {n.removeprefix(f"{SHARD}="): load for n in self._names(folder) if n.startswith(f"{SHARD}=")}
            found = dict.fromkeys(versions) | written
            kept = {d: entry for d, entry in manifest["shards"].get(name, {}).items() if not covered(day(d))}
            manifest["shards"][name] = kept | {d: {"load": found[d], "version": versions.get(d)} for d in found if covered(day(d))}
        self._switch(manifest)

    def days(self, table: str) -> dict[str, str | None]:
        """The shards loaded into a table, and the source version of each."""
        return {d: entry["version"] for d, entry in self.manifest()["shards"].get(table, {}).items()}

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The current rows of a table, with the columns of ``schema``."""
        return self._read_loads(table, schema, self._loads(self.manifest(), table))

    def _loads(self, manifest: dict, table: str) -> dict[str, str]:
        return {d: entry["load"] for d, entry in manifest["shards"].get(table, {}).items() if entry["load"]}

    def _read_loads(self, table: str, schema: T.StructType, loads: dict[str, str]) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], schema)
        base = f"{self.path}/{table}"
        folders = [f"{base}/load={load}/{SHARD}={d}" for d, load in sorted(loads.items())]
        return self.spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.names)

    # ------------------------------------------------------------ histories

    def history(self, history: History, schema: T.StructType) -> DataFrame:
        """All shards of a history combined: its snapshot with the shards that aren't in it. ``schema`` is that of the events."""
        manifest = self.manifest()
        snapshot = self._snapshot(manifest, history)
        loads = {d: load for d, load in self._loads(manifest, history.table).items() if d not in snapshot["of"]}
        return self._combined(history, schema, snapshot, loads)

    def _combined(self, history: History, schema: T.StructType, snapshot: dict, loads: dict[str, str]) -> DataFrame:
        partial = history.summarise(self.spark.createDataFrame([], schema)).schema
        rows = self._read_loads(history.table, partial, loads).drop(SHARD)
        if snapshot["of"]:
            rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(f"{self.path}/{history.table}-snapshots/{snapshot['load']}"))
        return history.combine(rows)

    def _snapshot(self, manifest: dict, history: History) -> dict:
        """The snapshot of a history; an empty one if a shard in it has been replaced since."""
        found, loads = manifest["snapshots"].get(history.table, {"of": {}}), self._loads(manifest, history.table)
        return found if found["of"].items() <= loads.items() else {"of": {}}

    def close_shards(self, history: History, schema: T.StructType, open_days: int = 7, least: int = 7) -> bool:
        """Take shards over ``open_days`` older than the newest into the snapshot, once there are ``least`` of them. Says whether it did.

        Until then late rows are expected, for which a shard is loaded again. A
        closed shard can be replaced too, but then the snapshot is made anew.
        """
        manifest = self.manifest()
        loads, snapshot = self._loads(manifest, history.table), self._snapshot(manifest, history)
        age = lambda d: (max(dt.date.fromisoformat(x) for x in loads if x != NO_DAY) - dt.date.fromisoformat(d)).days
        closing = {d: load for d, load in loads.items() if d not in snapshot["of"] and d != NO_DAY and age(d) > open_days}
        if len(closing) < least:
            return False
        load = uuid.uuid4().hex
        self._combined(history, schema, snapshot, closing).write.parquet(f"{self.path}/{history.table}-snapshots/{load}")
        manifest["snapshots"][history.table] = {"load": load, "of": snapshot["of"] | closing}
        self._switch(manifest)
        return True


def within(start: dt.date | None = None, end: dt.date | None = None) -> Callable[[dt.date | None], bool]:
    """Whether a day lies in start..end; an open range on both sides also covers rows without a day."""
    return lambda day: (start is None and end is None) if day is None else (start is None or day >= start) and (end is None or day <= end)
