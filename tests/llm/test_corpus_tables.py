"""Shards, mixes, token counts and piece ids: their laws, brute force and round trips."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
import sentencepiece

from clicktrail.llm import jobs, lengths, mixing, piece_codec, shards


def test_shards(docs, texts):
    rows = shards.shard_documents(docs, 7).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t in enumerate(texts)}
    places, slots, loads, groups = defaultdict(set), defaultdict(list), Counter(), Counter()
    for r in rows:
        places[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
        groups[texts[r.doc_id] or ""] += r["size"]
    assert all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) <= max(4 / 3 * sum(loads.values()) / 7, max(groups.values()))


def test_longest_first_takes_the_least_loaded():
    assert shards.longest_first([("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_small_groups_are_bundled(make_docs, monkeypatch):
    monkeypatch.setattr(shards, "ITEMS_PER_SHARD", 8)
    loads = Counter()
    for r in shards.shard_documents(make_docs([f"text {i}" for i in range(2000)]), 4).collect():
        loads[r.shard] += r["size"]
    assert max(loads.values()) < 1.1 * min(loads.values())


def fill(sizes: list[int], weights: list[int], most: int, share: float) -> list[float]:
    """Shares by weight; what exceeds a cap is shared again."""
    targets, left, open_ = [0.0] * len(sizes), sum(sizes) * share, set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


@pytest.mark.parametrize("share", [1.0, 2.5])
def test_mix(docs, texts, share):
    rows = mixing.mix(docs, share=share).collect()
    assert rows and sorted(rows) == sorted(mixing.mix(docs, share=share).collect())
    source = lambda i: (None, "a", "b", "c")[i % 4]
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        n = len((texts[r.doc_id] or "").encode().split())
        assert r["size"] == n and 0 <= r.taken <= 3 * n
        sizes[source(r.doc_id)] += n
        taken[source(r.doc_id)] += r.taken
        target[source(r.doc_id)] = r.target
    order = ["a", "b", "c", None]
    assert [target[s] for s in order] == pytest.approx(fill([sizes[s] for s in order], [5, 2, 1, 5], 3, share))
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    mixed = mixing.mixed_documents(docs, share=share)
    assert mixed.columns == docs.columns
    copies, words = Counter(), Counter()
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]  # no document is cut
        copies[r.doc_id] += 1
        words[source(r.doc_id)] += len(r.text.encode().split())
    for r in rows:
        whole, part = divmod(r.taken, r["size"] or 1)
        assert copies[r.doc_id] == whole + (2 * part >= r["size"] > 0)
        if part:
            off = abs(words[source(r.doc_id)] - taken[source(r.doc_id)])
            assert off == min(part, r["size"] - part)


def test_token_counts(docs, texts):
    path = lengths.ranks_path()
    sizes = {r.doc_id: r.length for r in lengths.encoded_lengths(docs, path).collect()}
    assert sizes.keys() == set(range(len(texts))) and sizes[texts.index(None)] == sizes[texts.index("")] == 0
    n = sorted(sizes.values())
    table = lengths.length_histogram(lengths.encoded_lengths(docs, path)).cache()
    for r in table.collect():
        assert r.n_docs == n.count(r.length) and r.docs_over == sum(x > r.length for x in n)
        assert r.tokens_kept == sum(min(x, r.length) for x in n) and r.tokens_cut == sum(n) - r.tokens_kept
        assert r.share_within == pytest.approx(sum(x <= r.length for x in n) / len(n))
    for r in lengths.tokens_within(table, [0, 10, 77, 10**6]).collect():
        assert (r.docs_within, r.tokens_kept) == (sum(x <= r.limit for x in n), sum(min(x, r.limit) for x in n))
    for r in lengths.length_quantiles(table, [0.25, 0.5, 1.0]).collect():
        assert r.length == n[-(-int(r.share * len(n) * 1000) // 1000) - 1]


def test_pieces_are_those_of_the_original_library(docs, texts):
    path = piece_codec.model_path()
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_codec.encode_documents(docs, path).cache()
    for r in encoded.collect():
        assert list(r.ids) == original.encode(texts[r.doc_id] or "") and r.n_tokens == len(r.ids)
    assert {r.doc_id: r.text for r in piece_codec.decode_documents(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_every_document_is_decoded_again(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.decoded_sha256 for r in jobs.document_pieces(spark, str(tmp_path)).collect()}
    assert got == {i: sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_ids_in_any_order_are_decoded():
    with open(piece_codec.model_path(), "rb") as f:
        codec = piece_codec.PieceCodec(f.read())
    rng = random.Random(1)
    size = len(codec.model.pieces)
    rows = [[rng.choice([rng.randrange(size), rng.randrange(300)]) for _ in range(rng.randint(0, 12))] for _ in range(3000)] + [[size + 5, 400]]
    plain = [[i for i in row if i not in codec.silent] for row in rows]
    assert codec.decode(rows) == [t.removeprefix(" ") for t in codec.tokenizer.decode_batch(plain, skip_special_tokens=False)]


def test_odd_characters_are_encoded_alike():
    with open(piece_codec.model_path(), "rb") as f:
        model = f.read()
    original, codec = sentencepiece.SentencePieceProcessor(model_proto=model), piece_codec.PieceCodec(model)
    odd = [" ", "  a  b", "\n\n x\t", "<s> hi </s> <unk>", "▁a ▁▁b", "a\x00b", "é é", " lead", "trail ", "<0x41> A", " " * 300, "👩‍👩‍👧"]
    assert codec.encode(odd) == original.encode(odd)
    assert codec.decode(codec.encode(odd)) == original.decode(original.encode(odd))


def test_unigram_models_are_read():
    def part(number: int, value: bytes) -> bytes:
        return bytes([number << 3 | 2, len(value)]) + value

    import struct

    def piece(text: str, score: float, kind: int = 1) -> bytes:
        return part(1, part(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([3 << 3, kind]))

    model = piece("<unk>", 0, 2) + piece("▁", -3) + piece("▁ab", -1) + piece("c", -2) + piece("a", -4) + piece("b", -4) + part(2, bytes([3 << 3, 1]))
    codec = piece_codec.PieceCodec(model)
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in ("ab", "abc", "  ab   c ", "ba", ""):
        assert codec.encode([text]) == [original.encode(text)]


def test_empty_tables(no_docs):
    for found in (
        shards.shard_documents(no_docs), mixing.mix(no_docs), mixing.mixed_documents(no_docs), piece_codec.encode_documents(no_docs, piece_codec.model_path()),
        lengths.length_histogram(lengths.encoded_lengths(no_docs, os.path.join(os.environ["TOKENIZER_DIR"], lengths.RANKS_FILE))),
    ):
        assert found.count() == 0
