"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from clicktrail.llm import exact_copies, near_copies, repeated_passages
from clicktrail.llm.components import connected_components


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_copies.find_copies(docs).collect()} == want
    smallest = {r.doc_id: r.keep_id for r in exact_copies.find_copies(docs, keep="smallest").collect()}
    assert smallest == {i: min(g) for g in groups.values() for i in g}


def test_rows_without_copies_keep_their_columns(docs, texts):
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    last = {t or "": i for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in kept.collect()} == {i: t for t, i in last.items()}


def test_repeated_rows_and_null_ids_leave_one_row(make_docs):
    docs = make_docs(["a", "a", "a", "b", "b"], [3, 3, None, None, None])
    assert sorted((r.text, r.doc_id) for r in exact_copies.drop_copies(docs).collect()) == [("a", 3), ("b", None)]
    assert sum(r.kept for r in exact_copies.find_copies(docs).collect()) == 2


@pytest.mark.parametrize("memory", [10**9, 300, 20])
def test_tries_that_spill_find_the_same_owners(memory):
    rng = random.Random(1)
    for _ in range(60):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.choice([0, 1, 2, 3, 8]))) for _ in range(rng.randint(0, 50))]
        texts += [b"a" * 50 + t for t in texts[:9]]
        rows = list(zip(texts, rng.sample(range(1000), len(texts))))
        assert dict(exact_copies.owners(rows, memory)) == {n: min(m for u, m in rows if u == t) for t, n in rows}


def brute_shingles(text: str | None, words: int) -> set:
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies(docs, texts, words, percent):
    sets = [brute_shingles(t, words) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both, any_ = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if any_ and 100 * both >= percent * any_:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert len(set(root)) < len(texts) - 5
    kept = near_copies.drop_near_copies(docs, words=words, percent=percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


@pytest.mark.parametrize("percent", [50, 60, 70, 80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(1)
    pairs = 0
    for _ in range(4000):
        a = np.unique(near_copies.mixed(rng.integers(0, 2**63, int(np.exp(rng.uniform(0, 6)))).astype(np.uint64)))
        differ = int(rng.integers(0, (100 - percent) * 2 * len(a) // (100 + percent) + 2))
        gone = min(len(a), int(rng.integers(0, differ + 1)))
        new = near_copies.mixed(rng.integers(0, 2**63, differ - gone).astype(np.uint64))
        b = np.union1d(a[rng.permutation(len(a))[gone:]], new)
        both = len(np.intersect1d(a, b))
        if len(b) and 100 * both >= percent * (len(a) + len(b) - both):
            pairs += 1
            assert np.intersect1d(near_copies.signatures(a, percent), near_copies.signatures(b, percent)).size
    assert pairs > 1000


def test_blocks_of_a_large_meeting_lose_no_link(docs, monkeypatch):
    want = sorted(near_copies.near_copy_groups(docs, 3, 90).collect())
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 300)
    assert sorted(near_copies.near_copy_groups(docs, 3, 90).collect()) == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(300, 299), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 120)}, 299: 299, 300: 299}


def check_passages(docs, texts, width):
    words = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeated_passages(docs, width, with_text=True).collect()}
    removed = 0
    for i, w in enumerate(words):
        covered = {j + k for j in range(len(w) - width + 1) if times[tuple(w[j : j + width])] > 1 for k in range(width)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in covered)
        removed += len(covered)
        assert got[i] == (len(w), len(covered), sha256(kept).hexdigest(), kept.decode())
    assert removed > 300


@pytest.mark.parametrize("width", [35, 5])
def test_repeated_passages(docs, texts, width):
    check_passages(docs, texts, width)


@pytest.mark.parametrize("segments", [1, 7])
def test_anchors_over_several_shards_lose_no_passage(make_docs, monkeypatch, segments):
    """A made-up notice of 45 words stands in a third of the texts, at times cut short or with a word changed."""
    rng = np.random.default_rng(2)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 500, n)]
    notice, texts = word(45), []
    for i in range(150):
        part = notice[rng.integers(0, 4) : 45 - rng.integers(0, 4)] if i % 3 == 0 else []
        if i % 15 == 0:
            part[rng.integers(0, len(part))] = "changed"
        texts.append(" ".join(word(rng.integers(0, 60)) + part + word(rng.integers(0, 60))))
    monkeypatch.setattr(repeated_passages, "SHARD_SEGMENTS", segments)
    monkeypatch.setattr(repeated_passages, "INDEX_WORDS", 20)
    check_passages(make_docs(texts), texts, 35)


def test_index_built_in_parts_finds_the_same(docs, monkeypatch):
    want = sorted(repeated_passages.remove_repeated_passages(docs).collect())
    monkeypatch.setattr(repeated_passages, "INDEX_WORDS", 20)
    assert sorted(repeated_passages.remove_repeated_passages(docs).collect()) == want


def test_empty_tables(no_docs):
    for found in (exact_copies.find_copies(no_docs), near_copies.near_copy_groups(no_docs), repeated_passages.remove_repeated_passages(no_docs)):
        assert found.count() == 0
