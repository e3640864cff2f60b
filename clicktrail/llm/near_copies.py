"""Near duplicates: an exact Jaccard join of word shingles by PartEnum signatures.

Two sets of about the same size that are similar enough differ in few elements
only. So the domain of all shingles is cut into more parts than these can touch,
and at least one part, or set of parts, holds the same elements of both. A hash
of each is a signature, and similar sets share one.

- The allowed difference depends on size, so signatures are made per band of
  sizes. A set also signs for each higher band in which a similar set may lie.
- Parts with few elements or none agree by chance. There are spare parts, so two similar
  sets agree on more parts than are spare, and each set leaves out as many: those with
  the fewest elements. The largest part that two similar sets agree on is then kept by both.
- Most signatures occur once. A first pass only counts them, and a bitmap of the
  repeated ones keeps most others from being stored and sent along with their sets.
- The sets that share a signature meet in the task of the smallest of them, which
  all signatures with the same smallest set have in common. There they are compared
  exactly. Large meetings are dealt out as pairs of blocks.
- Before texts are fetched for that, sets without a plausible partner leave. Elements
  are counted in ``CELLS`` cells, and two sets differ in at least as many elements as
  their counts differ.
- Equal sets count as one until the end. Sets are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicktrail.llm.components import connected_components
from clicktrail.llm.tables import BITS, perhaps_among, send_small_batches, small_batches, texts_of, written

#: Shingles of the sets that one task compares.
BLOCK_SHINGLES = 2_000_000
CELLS = 64
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled one to one."""
    x = (x ^ (x >> np.uint64(32))) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A to Z in lower case.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    hashes = np.fromiter(map(xxh64_intdigest, text.encode().lower().split()), np.uint64)
    n = min(words, len(hashes))
    if not n:
        return hashes
    runs = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        runs = mixed(runs * ODD[2] + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(runs)


def size_bands(largest: int) -> np.ndarray:
    """Where bands of set sizes start, up to one beyond ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, starts[-1] * 7 // 5))
    return np.array(starts + [max(starts[-1] + 1, starts[-1] * 7 // 5)])


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of a set: any other with ``percent`` Jaccard similarity or more shares one.

    ``elements`` are sorted hashes, so equal ranges of hashes are parts of the domain.
    """
    size = len(elements)
    if not size:
        return elements
    starts = size_bands(size * 100 // percent)
    band = int(np.searchsorted(starts, size, side="right")) - 1
    totals = np.concatenate([[np.uint64(0)], np.cumsum(mixed(elements))])
    found = []
    highest = int(np.searchsorted(starts, size * 100 // percent, side="right")) - 1
    for b in range(band, highest + 1):
        most = int((100 - percent) * 2 * (starts[b + 1] - 1) // (100 + percent))  # elements in one of two similar sets only
        # Few differences: groups of three parts, of which one may differ, and two make a signature.
        inner = 3 if 0 < most <= 8 else 1
        spare = 1 + most * 3 // 20 if most else 0
        groups = (most // 2 if inner == 3 else most) + 1 + spare
        part = ((elements >> np.uint64(32)) * np.uint64(groups * inner)) >> np.uint64(32)
        ends = np.searchsorted(part, np.arange(groups * inner + 1, dtype=np.uint64))
        sums, counts = np.diff(totals[ends]).reshape(groups, inner), np.diff(ends).reshape(groups, inner)
        if inner == 3:
            sums, counts = sums.sum(axis=1, keepdims=True) - sums, counts.sum(axis=1, keepdims=True) - counts
        label = np.arange(groups * inner, dtype=np.uint64).reshape(groups, inner) + np.uint64(b << 40)
        signed = mixed(sums + mixed(label)).ravel()
        found.append(signed[np.argsort(counts.ravel(), kind="stable")[spare:]])
    return np.concatenate(found)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first of those that it is linked to, directly or over others.

    Every set outside the first one's group is compared with all; within that group
    nothing is left to find.
    """
    values = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, element = np.unique(values, return_inverse=True)
    root = np.arange(len(sets))
    has = np.zeros(element.max(initial=0) + 1, np.int64)
    for i in range(len(sets)):
        if i and root[i] == root[0]:
            continue
        mine = element[starts[i] : starts[i] + sizes[i]]
        has[mine] = 1
        common = np.add.reduceat(has[element], starts)
        has[mine] = 0
        near = np.unique(root[100 * common >= percent * (sizes + sizes[i] - common)])
        root[np.isin(root, near)] = near[0]
    return root


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents are linked when their sets of shingles (runs of ``words`` words) have a
    Jaccard similarity of ``percent`` or more. ``component_id`` is the smallest id
    that links lead to, the document's own included. Texts that are null or have no
    words are linked with nothing. Repeated rows fall into one group.
    """
    send_small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            signed = [signatures(shingles(t, words), percent) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signed).view(np.int64))], ["signature"])

    shared_bits = rows.sparkSession.sparkContext.broadcast(repeated_bits(rows.mapInArrow(sign, "signature long")))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(t, words) for t in texts_of(batch)]
            signed = [perhaps_repeated(signatures(s, percent), shared_bits.value).view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, signed)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(set_name, sets), pa.int64()), pa.array(map(cell_counts, sets), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(signed)))],
                ["doc_id", "n_shingles", "name", "cells", "signatures"],
            )

    sets = written(rows.mapInArrow(name, f"doc_id {kind}, n_shingles long, name long, cells binary, signatures array<long>"))
    signed = sets.select("name", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.min("name").alias("meeting"), F.max("name").alias("last")).where("meeting != last").drop("last")
    members = written(signed.join(written(shared), "signature").select("meeting", "name").distinct())
    links = _compare(rows, sets, members, words, percent)
    roots = connected_components(links)
    named = sets.select("doc_id", "n_shingles", "name").join(roots, sets["name"] == roots["node"], "left")
    named = named.select("doc_id", "n_shingles", F.coalesce("root", "name").alias("root"))
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return named.join(least, "root", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def repeated_bits(signed: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for every signature that occurs more than once."""
    bit = F.col("signature").bitwiseAND(BITS - 1)
    repeated = signed.groupBy("signature").count().where("count > 1").select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(63).cast("int").alias("bit"))
    table = repeated.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bits.view(np.uint64)


def perhaps_repeated(signed: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Those signatures whose bit is set: all repeated ones, and few others while the bitmap isn't crowded."""
    bit = signed & np.uint64(BITS - 1)
    return signed[(bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)]


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Documents that are linked with nothing stay, and so do those without an id.
    """
    groups = near_copy_groups(docs, id_col=id_col, **settings)
    others = written(groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)))  # stored, so that Spark knows its size
    return docs.join(others, id_col, "left_anti").select(*docs.columns)


def set_name(elements: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return int(np.uint64(xxh64_intdigest(elements.tobytes())).view(np.int64))


def cell_counts(elements: np.ndarray) -> bytes:
    """Number of elements in each cell of the domain, 255 at most."""
    cells = (elements & np.uint64(CELLS - 1)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=CELLS), 255).astype(np.uint8).tobytes()


def with_partner(sizes: np.ndarray, cells: np.ndarray, percent: int) -> np.ndarray:
    """Whether another set is there that may be similar, by sizes and cell counts."""
    found = np.zeros(len(sizes), bool)
    for i in range(len(sizes)):
        if not found[i]:
            near = (100 + percent) * np.abs(cells - cells[i]).sum(axis=1) <= (100 - percent) * (sizes + sizes[i])
            near[i] = False
            found |= near
            found[i] = near.any()
    return found


def _compare(rows: DataFrame, sets: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between names of sets that meet, enough to connect all similar ones."""
    each = F.min("doc_id").alias("of"), F.max("n_shingles").alias("n_shingles"), F.max("cells").alias("cells")
    members = members.join(sets.join(members.select("name").distinct(), "name").groupBy("name").agg(*each), "name")
    blocks = members.groupBy("meeting").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("name", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = members.join(blocks, "meeting").select("of", "name", "n_shingles", "cells", "meeting", block.alias("block"), other.alias("other"))
    tasks = tasks.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("block", "other")

    def prune(table: pa.Table) -> pa.Table:
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
        return table.select(kept).filter(pa.array(with_partner(table["n_shingles"].to_numpy(), cells, percent)))

    kept = ["of", "name", "meeting", "low", "high"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    tasks = tasks.groupBy("meeting", "low", "high").applyInArrow(prune, f"of {kind}, name long, meeting long, low int, high int")
    tasks = written(tasks.groupBy("of", "name").agg(F.collect_list(F.struct("meeting", "low", "high")).alias("tasks")))
    texts = perhaps_among(rows, "doc_id", tasks, "of").join(tasks, F.col("doc_id") == F.col("of")).select("name", "text", F.explode("tasks").alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        known = {}
        for name, text in zip(table["name"].to_pylist(), table["text"].to_pylist()):
            found = shingles(text or "", words)
            if set_name(found) == name:  # else another row with the same id
                known[name] = found
        names = np.array(sorted(known), np.int64)
        root = linked([known[n] for n in names.tolist()], percent) if len(names) else names
        pa.default_memory_pool().release_unused()
        return pa.table({"a": names[root != np.arange(len(names))], "b": names[root[root != np.arange(len(names))]]})

    return texts.groupBy("task").applyInArrow(compare, "a long, b long")
