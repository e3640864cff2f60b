"""Quality classifier: attention-based multiple-instance learning over passages.

A label says whether a document is good, not which part of it is bad. So every
passage of a text is encoded, a gated attention layer learns how much each
passage matters, and the weighted mean of the encodings is scored. All weights
are learned together from the documents' labels.

A passage is a stretch of bytes, described by how often each kind of character
follows each other kind. That describes how a text is written and not what it is
about, and works for any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import labelled_sample, send_small_batches, small_batches, texts_of

PASSAGE_BYTES = 512
#: Longer texts are encoded so many bytes at a time.
BLOCK_BYTES = 2**20
#: Characters that are a kind of their own or share one; other ASCII signs are kind 0.
KINDS = (b" \t", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?", b"|", b"#*$%&<>", b"-_/", b"\"'()[]{}", b"@=+", bytes(range(128, 256)))
N_KINDS = 16
KIND_OF = np.zeros(256, np.int64)
for _kind, _members in enumerate(KINDS, 1):
    KIND_OF[list(_members)] = _kind


def passages(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where the passages of each text, given as UTF-8, start.

    Every text has one passage at least; an empty text has one of zeros.
    """
    sizes = np.array([len(r) for r in raws], int)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    starts = np.cumsum(counts) - counts
    kinds = KIND_OF[np.frombuffer(b"".join(raws), np.uint8)]
    at = np.arange(len(kinds)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(starts, sizes) + at // PASSAGE_BYTES
    same = passage[1:] == passage[:-1]
    pairs = (passage[:-1] * N_KINDS + kinds[:-1]) * N_KINDS + kinds[1:]
    x = np.bincount(pairs[same], minlength=int(counts.sum()) * N_KINDS**2).reshape(-1, N_KINDS**2)
    return np.sqrt(x / np.maximum(1, x.sum(axis=1, keepdims=True))), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionClassifier:
    """Weights: ``encode`` for passages, ``value`` and ``gate`` and ``attend`` for attention, ``out`` and ``bias`` for the score."""

    weights: dict[str, np.ndarray]

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights["encode"])

    def attend(self, h: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All values on the way from encoded passages to the scores ``p`` of their texts."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(h)]))
        v, g = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        logit = (v * g) @ w["attend"]
        e = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"bag": bag, "h": h, "v": v, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["bias"])}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        return self.attend(self.encode(x), starts)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        if not texts:
            return np.zeros(0)
        raws = [t.encode() for t in texts]
        if len(raws) > 1:
            return self.forward(*passages(raws))["p"]
        blocks = [raws[0][i : i + BLOCK_BYTES] for i in range(0, max(1, len(raws[0])), BLOCK_BYTES)]
        return self.attend(np.concatenate([self.encode(passages([b])[0]) for b in blocks]), np.zeros(1, int))["p"]

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self.forward(x, starts)
        d = (f["p"] - y) / len(y)
        dz = d[:, None] * w["out"]
        from_bag = dz[f["bag"]]
        da = (from_bag * f["h"]).sum(axis=1)
        dlogit = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[f["bag"]])
        dv = dlogit[:, None] * w["attend"] * f["g"] * (1 - f["v"] ** 2)
        dg = dlogit[:, None] * w["attend"] * f["v"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * from_bag + dv @ w["value"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ dh, "value": f["h"].T @ dv, "gate": f["h"].T @ dg,
            "attend": (f["v"] * f["g"]).T @ dlogit, "out": f["z"].T @ d, "bias": d.sum(),
        }

    @classmethod
    def fit(cls, bags: list[np.ndarray], y: np.ndarray, hidden: int = 24, epochs: int = 30, batch: int = 64, rate: float = 0.01, seed: int = 5) -> AttentionClassifier:
        """Adam on shuffled batches of documents."""
        rng = np.random.default_rng(seed)
        shapes = {"encode": (N_KINDS**2, hidden), "value": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden,), "out": (hidden,), "bias": ()}
        model = cls({k: rng.normal(0, 1 / np.sqrt(max(1, s[0] if s else 1)), s) * (k != "bias") for k, s in shapes.items()})
        mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for part in (order[i : i + batch] for i in range(0, len(order), batch)):
                step += 1
                sizes = np.array([len(bags[i]) for i in part])
                found = model.gradients(np.concatenate([bags[i] for i in part]), np.cumsum(sizes) - sizes, y[part])
                for k, g in found.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    model.weights[k] = model.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return model


def held_out(id_col: str = "doc_id"):
    """Whether labels of a document are kept for testing: a fifth, by a checksum of the id. Null ids are not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text") -> AttentionClassifier | None:
    """Learns from at most ``sample_rows`` labelled documents that aren't held out (``labels.quality``, 1 good).

    None if there is no such document.
    """
    send_small_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels.where(~held_out(id_col)), "quality", sample_rows, id_col=id_col, text_col=text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x, starts = passages([t.encode() for t in texts_of(batch)])
            bags = [b.astype(np.float16).tobytes() for b in np.split(x, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(bags, pa.binary())], ["doc_id", "label", "bag"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    seen = sorted(sample.mapInArrow(encode, f"doc_id {kind}, label int, bag binary").collect(), key=lambda r: (r.doc_id, r.bag))
    bags = [np.frombuffer(r.bag, np.float16).reshape(-1, N_KINDS**2).astype(float) for r in seen]
    return AttentionClassifier.fit(bags, np.array([r.label for r in seen], float)) if seen else None


def score_quality(docs: DataFrame, labels: DataFrame, accept: float = 0.3, id_col: str = "doc_id", text_col: str = "text", **training) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, from its whole text.

    ``predicted`` is 1 from a score of ``accept``. Null counts as the empty text.
    Repeated rows score alike. Without any label to learn from all documents score 1.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    model = train_classifier(docs, labels, id_col=id_col, text_col=text_col, **training)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            p = model.score(texts_of(batch)) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(p), pa.array((p >= accept).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, accept: float = 0.3, id_col: str = "doc_id", text_col: str = "text", **training) -> DataFrame:
    """The documents that ``score_quality`` accepts, with all their columns."""
    model = train_classifier(docs, labels, id_col=id_col, text_col=text_col, **training)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(model.score(texts_of(batch, text_col)) >= accept))

    return docs.mapInArrow(keep, docs.schema) if model else docs
