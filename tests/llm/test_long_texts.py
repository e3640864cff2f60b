"""Very long texts and white space, and the bounds that keep them from filling a task."""

from __future__ import annotations

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from clicktrail.llm import lengths, passage_quality, piece_codec, rule_outliers
from clicktrail.llm.tables import BATCH_BYTES, SENT_BYTES, small_batches


@pytest.fixture(scope="module")
def ranks():
    with open(lengths.ranks_path(), "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in f if line.strip())}


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("test", pat_str=lengths.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def merged(ranks: dict[bytes, int], text: str) -> int:
    """Tokens of a text by joining the best-ranked pair of neighbours until none is left."""
    n = 0
    for part in regex.findall(lengths.SPLIT_PATTERN, text):
        pieces = [bytes([b]) for b in part.encode()]
        while len(pieces) > 1:
            rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
            if rank == len(ranks):
                break
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        n += len(pieces)
    return n


def test_lengths_are_those_of_plain_merging(ranks, encoding, texts):
    for text in texts:
        if text and len(text) < 3000:
            assert lengths.token_count(encoding, text) == merged(ranks, text)


def test_long_white_space_counts_the_same(encoding, monkeypatch):
    monkeypatch.setattr(lengths, "LONG_SPACE", regex.compile(lengths.LONG_SPACE.pattern.replace("10000", "3")))
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice([" ", " ", "\n", "\t", "　", "\x85", "\x1f", "a", "it's", "7", "!"]) for _ in range(rng.randint(0, 25)))
        assert lengths.token_count(encoding, text) == len(encoding.encode_ordinary(text))


def test_batches_are_bounded_by_bytes():
    texts = ["a" * n for n in (10, 900, 900, 5000, 1, 1, 1, 1, 600)]
    batches = list(small_batches([pa.RecordBatch.from_pydict({"text": texts})], rows=4, size=1000))
    assert [t for b in batches for t in b.column("text").to_pylist()] == texts
    assert all(b.num_rows == 1 or b.num_rows <= 4 and b.nbytes <= 1000 for b in batches)


def test_whole_texts_go_to_python_in_small_batches(spark, make_docs):
    """10,000 rows at once would be all of these texts."""
    docs = make_docs(["some words of a text. " * 5000] * 100).coalesce(1)
    before = spark.conf.getAll.get(BATCH_BYTES)
    spark.conf.unset(BATCH_BYTES)
    piece_codec.encode_documents(docs, piece_codec.model_path())
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert len(sizes) > 4 and max(r.size for r in sizes) < SENT_BYTES + 150_000
    spark.conf.set(BATCH_BYTES, before or SENT_BYTES)


def test_words_are_remembered_within_bounds():
    with open(piece_codec.model_path(), "rb") as f:
        codec = piece_codec.PieceCodec(f.read(), remembered=20, longest=8)
    plain = piece_codec.codec_of(open(piece_codec.model_path(), "rb").read())
    rng = random.Random(1)
    for _ in range(20):
        batch = [" ".join("ab" * rng.randint(1, 9) for _ in range(10)) for _ in range(3)]
        assert codec.encode(batch) == plain.encode(batch)
        assert len(codec.known) <= 20 + 30 and max(map(len, codec.known)) <= 8


def test_short_words_are_encoded_without_the_tokenizer_around_the_model():
    with open(piece_codec.model_path(), "rb") as f:
        codec = piece_codec.PieceCodec(f.read(), longest=8)
    whole, sent = codec.tokenizer, []

    class Watched:
        model = whole.model

        def encode_batch_fast(self, words, **settings):
            sent.extend(words)
            return whole.encode_batch_fast(words, **settings)

    codec.tokenizer = Watched()
    text = "Some short words, 漢字 \U0001f600 and  extraordinarily long ones \n"
    assert codec.encode([text]) == [whole.encode(codec.normalise(text), add_special_tokens=False).ids]
    assert [w.strip("▁") for w in sent] == ["extraordinarily"]


def test_a_long_text_scores_as_one(monkeypatch):
    rng = np.random.default_rng(0)
    model = passage_quality.AttentionClassifier.fit([rng.random((2, 256))] * 4, np.array([0.0, 1, 1, 0]), epochs=2)
    text = "Some words, and 12 more.\n" * 900
    whole = model.score([text, text])[0]
    monkeypatch.setattr(passage_quality, "BLOCK_BYTES", 4096)
    assert model.score([text])[0] == pytest.approx(whole)
    assert model.score([""])[0] == pytest.approx(model.score(["", text])[0])


def test_jobs_take_long_texts(spark, make_docs):
    texts = [" " * 5_000_000, "\n" * 5_000_000, "a" + "\n " * 700_000 + "b", *["some words of a long text. " * 40_000] * 32]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(3, 1), (0, 0), (1, 0)], "doc_id long, quality int")
    assert {r.doc_id: r.length for r in lengths.encoded_lengths(docs, lengths.ranks_path()).collect()}[0] > 0
    assert passage_quality.score_quality(docs, labels).count() == len(texts)
    judged = rule_outliers.judge_by_rules(docs, labels)
    assert judged.columns[-3:] == ["base_failed", "kept", "outlier"] and judged.count() == len(texts)
