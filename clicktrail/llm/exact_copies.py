"""Exact duplicates, found in compressed radix tries (Patricia tries) of whole texts.

Every task first collapses the copies among its own rows, so a text that fills a
third of the corpus is sent on once per task. Those texts are dealt out by length
and content hash, equal texts thus together, and inserted byte by byte into a
trie. Its terminal nodes hold the smallest identifier that ended there, which
names the group. Hashes only deal texts out; texts are equal when their bytes are.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.tables import send_small_batches, small_batches, written

#: Bytes of distinct text that a task's tries hold before a subtree goes to disk.
TRIE_BYTES = 150_000_000


class Node:
    __slots__ = ("label", "children", "names")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.names: list[int] = []  # of the texts that end here, the smallest first


class Trie:
    """Byte strings with shared beginnings stored once."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.bytes = 0

    def insert(self, text: bytes) -> Node:
        """The node at which ``text`` ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.bytes += len(child.label)
                return child
            if not text.startswith(child.label, at):
                common = shared_length(child.label, text, at)
                upper = Node(child.label[:common])
                child.label = child.label[common:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            at += len(child.label)
            node = child
        return node

    def parts_at(self) -> int:
        """Where texts that all begin alike first differ; 0 if there is one text only."""
        tops = list(self.root.children.values())
        return len(tops[0].label) if len(tops) == 1 and tops[0].children else 0

    def texts(self) -> Iterator[tuple[bytes, Node]]:
        """Each text with the node at which it ends."""
        stack = [(b"", self.root)]
        while stack:
            before, node = stack.pop()
            text = before + node.label
            if node.names:
                yield text, node
            stack += [(text, child) for child in node.children.values()]


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` are also in ``text`` from ``at``; fewer than all."""
    low, high = 0, len(label) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def owners(rows: Iterable[tuple[bytes, int]], memory: int = TRIE_BYTES, at: int = 0) -> Iterator[tuple[int, int]]:
    """(name, smallest name with the same text) for rows of text and name.

    Each byte that texts have at position ``at`` starts a subtree. When all of them
    exceed ``memory``, the largest goes to a file with whatever comes for it later,
    and is resolved afterwards, split up by a later byte.
    """
    subtrees: dict[bytes, Trie] = {}
    files: dict[bytes, tuple] = {}
    held = 0
    for text, name in rows:
        branch = text[at : at + 1]
        if branch in files:
            pickle.dump((text, name), files[branch][0])
            continue
        trie = subtrees.setdefault(branch, Trie())
        before = trie.bytes
        node = trie.insert(text)
        node.names.append(name)
        if name < node.names[0]:
            node.names[0], node.names[-1] = name, node.names[0]
        held += trie.bytes - before
        while held > memory and (sizes := {b: t.bytes for b, t in subtrees.items() if t.parts_at()}):
            branch = max(sizes, key=sizes.get)
            trie = subtrees.pop(branch)
            files[branch] = tempfile.TemporaryFile(), trie.parts_at()
            for stored, node in trie.texts():
                for n in node.names:
                    pickle.dump((stored, n), files[branch][0])
            held -= trie.bytes
    for trie in subtrees.values():
        for _, node in trie.texts():
            yield from ((name, node.names[0]) for name in node.names)
    subtrees.clear()
    for file, later in files.values():
        with file:
            file.seek(0)
            yield from owners(_unpickled(file), memory, later)


def _unpickled(file) -> Iterator[tuple[bytes, int]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _collapsed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows, with each task's copies of a text grouped.

    ``copy_group`` numbers a text of a task and ``copy_row`` a row; ``copy_text`` is
    there once for each group. ``copy_of`` has all columns but the text.
    """
    send_small_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    others = F.struct(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("sha256"), F.struct(*(c for c in docs.columns if c != text_col)).alias("columns"))
    rows = docs.select(others.alias("copy_of"), text.alias("copy_text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, row = Trie(), TaskContext.get().partitionId() << 40
        for batch in small_batches(batches):
            if trie.bytes > TRIE_BYTES // 2:
                trie = Trie()  # what it held may come again; the next step joins that
            groups, texts = [], []
            for text in batch.column("copy_text").to_pylist():
                node = trie.insert(text)
                texts.append(None if node.names else text)
                node.names = node.names or [row]
                groups.append(node.names[0])
                row += 1
            numbers = range(row - batch.num_rows, row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("copy_of"), pa.array(groups, pa.int64()), pa.array(numbers, pa.int64()), pa.array(texts, pa.binary())],
                ["copy_of", "copy_group", "copy_row", "copy_text"],
            )

    kinds = [rows.schema["copy_of"], T.StructField("copy_group", T.LongType()), T.StructField("copy_row", T.LongType()), T.StructField("copy_text", T.BinaryType())]
    return written(rows.mapInArrow(collapse, T.StructType(kinds)))


def _verdicts(rows: DataFrame, keep: str) -> DataFrame:
    """(copy_group, keep_id, keep_row, group_size) for the groups of ``_collapsed``."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for b in batches for pair in zip(b.column("copy_text").to_pylist(), b.column("copy_group").to_pylist()))
        part: list[tuple[int, int]] = []
        for pair in owners(pairs):
            part.append(pair)
            if len(part) == 10_000:
                yield pa.RecordBatch.from_pylist([{"copy_group": g, "owner": o} for g, o in part])
                part.clear()
        if part:
            yield pa.RecordBatch.from_pylist([{"copy_group": g, "owner": o} for g, o in part])

    texts = rows.where("copy_text is not null").select("copy_group", "copy_text")
    owned = texts.repartition(F.octet_length("copy_text"), F.xxhash64("copy_text")).mapInArrow(resolve, "copy_group long, owner long")
    best = F.max("best") if keep == "largest" else F.min("best")
    first = F.max("row") if keep == "largest" else F.min("row")
    in_task = rows.select("copy_group", F.struct("copy_of.doc_id", "copy_row").alias("row")).groupBy("copy_group").agg(first.alias("best"), F.count("row").alias("n"))
    owned = written(owned.join(in_task, "copy_group"))
    groups = owned.groupBy("owner").agg(best.alias("best"), F.sum("n").alias("group_size"))
    return owned.select("copy_group", "owner").join(groups, "owner").select(
        "copy_group", F.col("best.doc_id").alias("keep_id"), F.col("best.copy_row").alias("keep_row"), "group_size"
    )


def find_copies(docs: DataFrame, keep: str = "largest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the ``keep`` ("largest" or "smallest") id stays;
    null ids are the smallest. Of rows that share that id too, one stays. Null
    counts as the empty text.
    """
    rows = _collapsed(docs.select(id_col, text_col), id_col, text_col)
    return rows.select("copy_of.doc_id", "copy_of.sha256", "copy_group", "copy_row").join(_verdicts(rows, keep), "copy_group").select(
        "doc_id", "keep_id", "group_size", (F.col("copy_row") == F.col("keep_row")).alias("kept"), F.col("sha256").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, keep: str = "largest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, chosen as ``find_copies`` does, with all their columns.

    A null text that stays becomes an empty one.
    """
    rows = _collapsed(docs, id_col, text_col)
    stay = rows.select("copy_of", "copy_row", "copy_group").join(_verdicts(rows, keep), "copy_group").where("copy_row = keep_row")
    texts = rows.where("copy_text is not null").select("copy_group", F.col("copy_text").cast("string").alias("copy_text"))
    return texts.join(stay, "copy_group").select(
        *(F.col("copy_text").alias(c) if c == text_col else F.col("copy_of.columns").getField(c).alias(c) for c in docs.columns)
    )
