"""Passages that occur more than once in a corpus, found in FM-indexes.

A passage is repeated if its ``width`` words also start somewhere else. Shards are
made so that a window of words and its repetitions always share one: of the runs
of ``ANCHOR`` words in a window, the one with the smallest hash names its shard.
Windows in a row mostly have the same such anchor and travel as one segment; those
whose anchor occurs once in the corpus have no repetition and stay behind.

Each shard indexes its distinct segments: the words before each sorted suffix, in a
wavelet matrix. Segments are then searched backwards, word by word. The interval
of suffixes that begin with the last ``width`` words read says how often they
occur, and is widened to one word less before the next step.

An anchor in very many segments, such as that of a common notice, has several
shards. Each then also names its distinct windows, by hash, so that those found
once in each of two shards are known as repeated too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicktrail.llm.tables import small_batches, written

ANCHOR = 8
#: Words of text after which a task indexes what it has, at the next change of anchor.
INDEX_WORDS = 1_500_000
#: Segments with one anchor that go to one shard, about.
SHARD_SEGMENTS = 5000


class WaveletMatrix:
    """Counts of any symbol in any prefix of a sequence, from one row of bits per binary digit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            blocks = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(blocks), dtype=np.int64) - np.bitwise_count(blocks)
            self.levels.append((bit, blocks, before.astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for bit, blocks, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start, end = (self._step(at, one, blocks, before, zeros) for at in (start, end))
        return end - start

    @staticmethod
    def _step(at, one, blocks, before, zeros):
        block = at >> 6
        ones = before[block] + np.bitwise_count(blocks[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
        return np.where(one, zeros + ones, at - ones)


class WindowIndex:
    """FM-index of word numbers (0 parts segments) for patterns of at most ``width`` words.

    ``weights`` says how many times each position stands in the corpus.
    """

    def __init__(self, words: np.ndarray, weights: np.ndarray, width: int):
        rank, known = words, 1
        while known < width:
            shorter, sorted_by = rank, known
            more = min(known, width - known)
            rank = np.unique(rank * (rank.max() + 1) + ahead(rank, more), return_inverse=True)[1]
            known += more
        order = np.argsort(rank, kind="stable")
        self.width = width
        self.before = WaveletMatrix(words[order - 1], int(words.max()) + 1)
        self.first = np.cumsum(np.bincount(words)) - np.bincount(words)
        self.weight = np.concatenate([[0], np.cumsum(weights[order])])
        # Where suffixes differ from the one before in their first width - 1 words.
        begins, ends = shorter[order], ahead(shorter, width - 1 - sorted_by)[order]
        new = np.append(True, (begins[1:] != begins[:-1]) | (ends[1:] != ends[:-1]))
        edges = np.append(np.flatnonzero(new), len(order))
        block = np.cumsum(new) - 1
        self.low, self.high = edges[block], edges[block + 1]

    def occurrences(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each position of the segments in ``words``, how often the window from there occurs; 0 where none fits."""
        found = np.zeros(len(words), np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.low))
        for read in range(lengths[0]):
            n = int(np.searchsorted(-lengths, -read, side="left"))
            low, high = low[:n], high[:n]
            if read >= self.width:
                low, high = self.low[low], self.high[low]
            at = starts[:n] + lengths[:n] - 1 - read
            word = words[at]
            low, high = (self.first[word] + self.before.count(word, end) for end in (low, high))
            if read >= self.width - 1:
                found[at] = self.weight[high] - self.weight[low]
        return found


def ahead(x: np.ndarray, by: int) -> np.ndarray:
    """What stands ``by`` places further on; 0 beyond the end."""
    return np.concatenate([x[by:], np.zeros(min(by, len(x)), x.dtype)])


def segments(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and last window of each run of windows with one anchor."""
    size = min(ANCHOR, width)
    if len(words) < width:
        return (np.zeros(0, np.int64),) * 3
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    runs = mixed(hashes, size)
    span = width - size + 1
    anchor = np.lib.stride_tricks.sliding_window_view(runs, span).argmin(axis=1) + np.arange(len(words) - width + 1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return runs[anchor[first]].view(np.int64), first, np.append(first[1:], len(anchor)) - 1


def mixed(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` hashes."""
    n = len(hashes) - size + 1
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n + i]
    return runs ^ runs >> np.uint64(32)


def repeated_in_shard(texts: list[bytes], width: int, shared: list[bool]) -> tuple[list[list[tuple[int, int]]], tuple[np.ndarray, ...]]:
    """For each segment of a shard the stretches of words that repeated windows cover.

    Then, for segments marked in ``shared``, each distinct window: a segment that has
    it, its first word there, its hash, and 1 if it occurs once in this shard or else 2.
    """
    number: dict[bytes, int] = {}
    which = [number.setdefault(t, len(number)) for t in texts]
    split = [t.split() for t in number]
    lengths = np.array([len(w) for w in split])
    vocabulary: dict[bytes, int] = {}
    words = np.array([n for w in split for n in (*(vocabulary.setdefault(x, len(vocabulary) + 1) for x in w), 0)])
    starts = np.cumsum(lengths + 1) - lengths - 1
    index = WindowIndex(words, np.repeat(np.bincount(which), lengths + 1), width)
    times = index.occurrences(words, starts, lengths)
    again = times > 1
    edges = np.flatnonzero(np.diff(again, prepend=False, append=False)).reshape(-1, 2)
    found: list[list[tuple[int, int]]] = [[] for _ in split]
    for segment, a, b in zip((np.searchsorted(starts, edges[:, 0], side="right") - 1).tolist(), *edges.T.tolist()):
        found[segment].append((a - int(starts[segment]), b - int(starts[segment]) - 1 + width))
    owner = np.zeros(len(number), np.int64)
    owner[which[::-1]] = np.arange(len(which))[::-1]  # the first segment with each text
    of = np.repeat(np.arange(len(lengths)), lengths + 1)
    at = np.flatnonzero((times > 0) & np.array(shared)[owner][of])
    if len(at):
        hashes = np.array([0, *map(xxh64_intdigest, vocabulary)], np.uint64)
        keys, first = np.unique(mixed(hashes[words], width)[at], return_index=True)
        at = at[first]
    else:
        keys = np.zeros(0, np.uint64)
    return [found[i] for i in which], (owner[of[at]], at - starts[of[at]], keys.view(np.int64), np.minimum(times[at], 2))


def repeated_anchors(of_row: DataFrame, common: int = 1000) -> DataFrame:
    """``row`` and those of its ``anchors`` that occur more than once in all rows, each with its number of shards.

    Anchors with more than one in ``common`` of all repeated occurrences are joined by
    broadcast, so that no task gets all rows of one; there are fewer than ``common``.
    """
    each = of_row.select("row", F.explode("anchors").alias("anchor"))
    again = written(each.groupBy("anchor").count().where("count > 1"))
    total = again.agg(F.sum("count")).first()[0] or 0
    often = F.col("anchor").isin([r["anchor"] for r in again.where(F.col("count") * common > total).select("anchor").collect()])
    found = each.where(~often).join(again.where(~often), "anchor").unionByName(each.where(often).join(F.broadcast(again.where(often)), "anchor"))
    shards = F.ceil(F.col("count") / SHARD_SEGMENTS).cast("int").alias("shards")
    return found.groupBy("row").agg(F.collect_set(F.struct("anchor", shards)).alias("anchors"))


def remove_repeated_passages(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_sha256.

    Every word that a repeated window of ``width`` words covers is removed, at all its
    places; windows are judged on the texts as given. ``kept_sha256`` is the SHA-256 of
    the kept words joined by spaces, and ``with_text`` adds these as ``kept``. Null
    counts as the empty text. A row that repeats another repeats its passages too.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [segments(t.split() if t else [], width)[0] for t in _bytes(batch, "text")]
            ends = np.cumsum([0, *map(len, found)])
            values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), values], ["row", "anchors"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out: tuple[list, ...] = ([], [], [], [], [])
            for row, text, wanted in zip(batch.column("row").to_pylist(), _bytes(batch, "text"), batch.column("anchors").to_pylist()):
                words = text.split()
                shards = {w["anchor"]: w["shards"] for w in wanted}
                for anchor, a, b in zip(*(x.tolist() for x in segments(words, width))):
                    if n := shards.get(anchor):
                        shard = 0 if n == 1 else 1 + (row + a) % n  # 0: all that the anchor has
                        for column, value in zip(out, (anchor, shard, row, a, b" ".join(words[a : b + width]))):
                            column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["anchor", "shard", "row", "first", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[pa.RecordBatch]:
            parts, windows = repeated_in_shard(texts, width, [shard > 0 for _, shard, _, _ in places])
            stretches = [(row, first + a, first + b) for (_, _, row, first), part in zip(places, parts) for a, b in part]
            row, first, end = zip(*stretches) if stretches else ([], [], [])
            yield batch_of(row, first, end, row, first, [3] * len(row))
            segment, at, keys, times = windows
            for i in range(0, len(segment), 100_000):
                part = slice(i, i + 100_000)
                anchor, _, row, first = np.array([places[s] for s in segment[part]]).T
                yield batch_of(row, first + at[part], first + at[part] + width, anchor, keys[part], times[part])

        def batch_of(*columns) -> pa.RecordBatch:
            kinds = {"row": pa.int64(), "first": pa.int32(), "end": pa.int32(), "anchor": pa.int64(), "window": pa.int64(), "times": pa.int64()}
            return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds.values())], list(kinds))

        texts, places, held, last = [], [], 0, None
        for batch in small_batches(batches, 2000):
            for anchor, shard, row, first, words in zip(*(c.to_pylist() for c in batch.columns)):
                if held > 6 * INDEX_WORDS and (anchor, shard) != last:
                    yield from found()
                    texts, places, held = [], [], 0
                last = anchor, shard
                texts.append(words)
                places.append((anchor, shard, row, first))
                held += len(words)
        if texts:
            yield from found()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept = [], [], []
            for text, stretches in zip(_bytes(batch, "text"), batch.column("stretches").to_pylist()):
                words = text.split()
                stay = np.ones(len(words), bool)
                for s in stretches or []:
                    stay[s["first"] : s["end"]] = False
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stay.tolist()) if s) if removed[-1] else b" ".join(words))
            digests = [sha256(k).hexdigest() for k in kept]
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            if with_text:
                columns, names = [*columns, pa.array([k.decode() for k in kept])], [*names, "kept"]
            yield pa.RecordBatch.from_arrays(columns, names)

    of_row = written(rows.mapInArrow(anchors, "row long, anchors array<long>"))
    wanted = repeated_anchors(of_row)
    parts = rows.join(wanted, "row").mapInArrow(cut, "anchor long, shard int, row long, first int, words binary")
    by_shard = parts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    found = by_shard.mapInArrow(search, "row long, first int, end int, anchor long, window long, times long")
    # A window is named once by each shard that has it, so none has many rows. Stretches
    # known to be repeated pass by with three times. All in one plan, which shuffles texts once.
    place = F.when(F.col("times") != 2, F.struct("row", "first", "end"))
    windows = found.groupBy("anchor", "window").agg(F.sum("times").alias("times"), F.collect_list(place).alias("places"))
    repeated = windows.where("times > 1").select(F.inline("places"))
    stretches = repeated.groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("stretches"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    kept = ", kept string" if with_text else ""
    return rows.join(stretches, "row", "left").mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string{kept}")


def _bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column in UTF-8, null as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
