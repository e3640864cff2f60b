"""Quality rules: fixed limits on text statistics, and an isolation forest over them.

The statistics of a document are counted once and stored. Two fixed rules reject
very short and very repetitive texts. For the rest an isolation forest decides:
random splits separate an unusual document from the others after few steps, so a
short mean path means an outlier. Every labelled document is dealt to some of the
trees, which Spark grows in parallel, and the path length below which documents
are rejected is set on all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.tables import small_batches, texts_of, written

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?-_/=+@\"'()[]{}"

RULE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = (*RULE_COLUMNS, "n_marks")


def text_statistics(text: str) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text.

    word_chars are characters in words. n_dup_lines are lines with a word that
    equal an earlier line. n_repeat_words are words inside three-word windows that
    occur at least twice in the text.
    """
    raw = text.encode()
    count = lambda kinds: len(raw) - len(raw.translate(None, kinds))
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        end = 0  # of the words counted so far
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), len(text) - count(SPACES), count(SYMBOLS), len(lines) - len(set(lines)), repeated, count(MARKS)


def ratios(statistics: np.ndarray) -> np.ndarray:
    """What the forest splits on: mean word length, and symbols and punctuation per character."""
    s = statistics.astype(float)
    words, chars = np.maximum(s[:, 0], 1), np.maximum(s[:, 1], 1)
    return np.column_stack([chars / words, s[:, STATISTICS.index("n_symbols")] / chars, s[:, STATISTICS.index("n_marks")] / chars])


def mean_search_length(n: int) -> float:
    """Mean path length of a failed search among ``n`` keys of a random binary tree."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_tree(x: np.ndarray, good: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Column and split of each inner node, and the path length of each end, of one tree on rows in any order.

    Bad rows take part in the splits, but paths grow with the good rows at their end
    alone. So bad rows are soon separated, however many of them are alike.
    """
    column, split, path = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1), np.zeros(2**depth)

    def grow(node: int, rows: np.ndarray, level: int) -> None:
        usual = np.count_nonzero(good[rows])
        spread = np.flatnonzero(np.ptp(x[rows], axis=0) > 0) if usual and len(rows) > 1 else []
        if level == depth or not len(spread):
            first = (node + 1 << depth - level) - 2**depth  # all ends below this node
            path[first : first + 2 ** (depth - level)] = level + mean_search_length(usual)
            return
        c = column[node] = rng.choice(spread)
        s = split[node] = rng.uniform(x[rows, c].min(), x[rows, c].max())
        right = x[rows, c] > s
        grow(2 * node + 1, rows[~right], level + 1)
        grow(2 * node + 2, rows[right], level + 1)

    grow(0, np.arange(len(x)), 0)
    return column, split, path


@dataclass
class IsolationForest:
    """Trees as full binary heaps: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``. ``usual``: mean number of good rows of a tree."""

    column: np.ndarray
    split: np.ndarray
    path: np.ndarray
    depth: int
    usual: int

    @classmethod
    def fit(cls, labelled: DataFrame, trees: int = 200, least: int = 256, depth: int = 8, seed: int = 3) -> IsolationForest | None:
        """Grown on every row of ``labelled``, which has doc_id, label (1 good) and ``STATISTICS``; None without rows.

        Each row goes to one tree, or to as many as it takes for trees of ``least`` rows.
        """
        n, usual = labelled.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        if not n:
            return None
        times = min(trees, -(-least * trees // n))
        dealt = labelled.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))
        dealt = dealt.withColumn("tree", F.pmod(F.xxhash64("doc_id", F.lit(seed)) + F.col("tree"), F.lit(trees)).cast("int"))

        def grow(rows: pa.Table) -> pa.Table:
            tree = rows.column("tree")[0].as_py()
            x, good = ratios(np.column_stack([rows.column(c).to_numpy() for c in STATISTICS])), rows.column("label").to_numpy() == 1
            parts = grow_tree(x, good, depth, np.random.default_rng([seed, tree]))
            return pa.table({"tree": pa.array([tree], pa.int32())} | {k: [v.tolist()] for k, v in zip(("column", "split", "path"), parts)})

        grown = dealt.groupBy("tree").applyInArrow(grow, "tree int, column array<long>, split array<double>, path array<double>")
        found = sorted(grown.collect())
        return cls(*(np.array([r[k] for r in found]) for k in ("column", "split", "path")), depth, max(1, usual * times // trees))

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1 for each row, to four digits; outliers score high."""
        trees = np.arange(len(self.column))
        node = np.zeros((len(x), len(trees)), int)
        for _ in range(self.depth):
            right = x[np.arange(len(x))[:, None], self.column[trees, node]] > self.split[trees, node]
            node = 2 * node + 1 + right
        length = self.path[trees, node - (2**self.depth - 1)].mean(axis=1)
        return np.round(2.0 ** (-length / max(mean_search_length(self.usual), 1.0)), 4)


def outlier_limit(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, most_lost: float) -> float:
    """The score limit that parts bad from good rows best, from the number of both at each of the rising ``scores``.

    Best is the largest difference between the shares of bad and of good rows above
    it, among limits that at most ``most_lost`` of the good rows exceed.
    """
    lost, caught = (1 - np.cumsum(n) / max(1, n.sum()) for n in (good, bad))
    return float(scores[np.argmax(np.where(lost <= most_lost, caught - lost, -1))])


def judge_by_rules(
    docs: DataFrame, labels: DataFrame, min_words: int = 50, most_repeated: int = 50, most_lost: float = 0.01,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Statistics and verdict of every document.

    Returns doc_id, the five rule statistics, base_failed (fewer than ``min_words``
    words, or over ``most_repeated`` percent of them repeated), kept, and outlier, the
    forest's score. Forest and limit come from all labelled documents (``labels.quality``,
    1 good) that pass the fixed rules; of the good ones among them at most ``most_lost``
    are rejected. Without labelled rows only the fixed rules decide. Null counts as the
    empty text, which the fixed rules reject. Repeated rows are judged alike.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            s = np.array([text_statistics(t) for t in texts_of(batch)]).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, s)], ["doc_id", *STATISTICS])

    counted = written(rows.mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in STATISTICS)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col("quality").cast("int").alias("label")).dropna()
    labelled = written(counted.where(~failed).join(marks.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"))
    forest = IsolationForest.fit(labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            s = np.column_stack([batch.column(c).to_numpy() for c in STATISTICS])
            yield batch.append_column("outlier", pa.array(forest.score(ratios(s)) if forest else np.zeros(len(s))))

    def scored(table: DataFrame) -> DataFrame:
        return table.mapInArrow(score, T.StructType([*table.schema, T.StructField("outlier", T.DoubleType())]))

    limit = 1.0
    if forest:
        good = F.col("label") == 1
        at = scored(labelled).groupBy("outlier").agg(F.count_if(good), F.count_if(~good)).orderBy("outlier").collect()
        limit = outlier_limit(*np.array(at).T, most_lost)
    return scored(counted).select(
        "doc_id", *RULE_COLUMNS, failed.alias("base_failed"), (~failed & (F.col("outlier") <= limit)).alias("kept"), "outlier"
    )
