"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protobuf message. Its pieces, scores and settings are read
here and rebuilt as a fast tokenizer.
Unigram and BPE models are supported, with or without byte fallback.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, decoders, models, normalizers

from clicktrail.llm.tables import send_small_batches, small_batches, texts_of

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a model file says. Defaults are those of the format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_space: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, message: bytes) -> PieceModel:
        model = cls()
        for number, part in fields(message):
            if number == 1:
                piece = dict(fields(part))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(fields(part))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(fields(part))
                model.charsmap, model.add_space, model.squeeze_spaces = rules.get(2, b""), bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, the best-scored result first."""
        rank = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        found = []
        for piece, score, kind in self.pieces:
            if kind == NORMAL:
                halves = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in rank and piece[i:] in rank]
                found += [(-score, rank[piece], rank[a], rank[b], a, b) for a, b in halves]
        return [(a, b) for *_, a, b in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), None)
        if self.kind == BPE:
            vocab = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
            name = None if unknown is None else self.pieces[unknown][0]
            core = models.BPE(vocab, self.merges(), unk_token=name, fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            core = models.Unigram([(piece, score) for piece, score, _ in self.pieces], unknown, self.byte_fallback)
        built = Tokenizer(core)
        built.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
        built.add_tokens([AddedToken(p, normalized=False) for p, _, kind in self.pieces if kind == USER_DEFINED])
        return built

    def words_stand_alone(self) -> bool:
        """Whether no piece reaches over the start of a word, so that words can be encoded one by one."""
        return all(kind == NORMAL and SPACE not in piece.lstrip(SPACE) or kind not in (NORMAL, USER_DEFINED) for piece, _, kind in self.pieces)


class PieceCodec:
    """Encodes and decodes batches of texts as the model file asks.

    Words repeat a lot, so each is encoded once and then remembered, up to
    ``remembered`` words of at most ``longest`` characters.
    """

    def __init__(self, model: bytes, remembered: int = 50_000, longest: int = 32):
        self.model = PieceModel.parse(model)
        self.tokenizer = self.model.tokenizer()
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        self.silent = {i for i, p in enumerate(self.model.pieces) if p[2] == CONTROL}
        spelled = lambda p, kind: bytes([int(p[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL else p.replace(SPACE, " ").encode()
        self.bytes_of = {i: spelled(p, kind) for i, (p, _, kind) in enumerate(self.model.pieces)}
        self.by_word = self.model.words_stand_alone()
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if self.by_word else "(?s).+")
        self.known: dict[str, list[int]] = {}
        self.remembered, self.longest = remembered, longest

    def normalise(self, text: str) -> str:
        """The text as the pieces spell it: every space, and the start, marked."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.squeeze_spaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        return (" " * self.model.add_space + text).replace(" ", SPACE) if text else ""

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; none for an empty one."""
        split = [self.words.findall(self.normalise(t)) for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        new = {w for words in split for w in words}.difference(self.known)
        self.learn(new)
        ids = [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]
        for word in new:
            if len(word) > self.longest:
                del self.known[word]
        return ids

    def learn(self, words: set[str]) -> None:
        """Remembers the ids of new words.

        Short words go right to the model: what the tokenizer does around it takes longer
        than their encoding. It needs less memory for a long one.
        """
        tokenize = self.tokenizer.model.tokenize
        long = [w for w in words if len(w) > self.longest or not self.by_word]
        self.known.update((w, [piece.id for piece in tokenize(w)]) for w in words.difference(long))
        self.known.update(zip(long, (e.ids for e in self.tokenizer.encode_batch_fast(long, add_special_tokens=False))))

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts again, without the space that encoding put before them."""
        texts = map(self.joined, ids)
        return [t[1:] if self.model.add_space and t.startswith(" ") else t for t in texts]

    def joined(self, ids: list[int]) -> str:
        try:
            return b"".join(map(self.bytes_of.__getitem__, ids)).decode()
        except (KeyError, UnicodeDecodeError):  # ids without a piece, or bytes that are no text
            return self.tokenizer.decode([i for i in ids if i not in self.silent], skip_special_tokens=False)


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model file, kept for the next task of the same Python worker."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """(doc_id, ids, n_tokens) for every whole text.

    With ``decoded`` the ids are decoded again, and decoded_sha256 is the SHA-256 of
    the text they give. It differs from that of the document if the text doesn't
    come back. Null counts as the empty text, which has no ids. Repeated rows are encoded alike.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = _model(docs, model_path)
    send_small_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in small_batches(batches, 64):
            ids = codec.encode(texts_of(batch))
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32())), "n_tokens": pa.array(map(len, ids), pa.int32())}
            if decoded:
                columns["decoded_sha256"] = pa.array([sha256(t.encode()).hexdigest() for t in codec.decode(ids)], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_tokens int" + ", decoded_sha256 string" * decoded)


def decode_documents(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(doc_id, text) from rows of ids. Null ids give a null text."""
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
    shared = _model(encoded, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in small_batches(batches):
            ids = batch.column("ids").to_pylist()
            texts = [t if i is not None else None for i, t in zip(ids, codec.decode([i or [] for i in ids]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def _model(df: DataFrame, path: str):
    """The model file, sent to all executors, which may not see the driver's disk."""
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
