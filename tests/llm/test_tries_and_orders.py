"""The conversation trie, exact top scores and filter orders against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import filter_audit, top_scores
from clicktrail.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string, shard long"


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    found = set()
    for node, ids in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in ids if len(convs[c]) == len(node))
        found.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in subtree),
            sum(not any(m[:-1] == n and m for m in members) for n in subtree),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
            sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("shard", [{}, {"shard_convs": 3, "shard_turns": 7}])
def test_conversation_trie(spark, shard):
    # Conversations made up for the test: few different turns, so that many begin alike.
    rng = random.Random(3)
    convs = {c * 7: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.choice([0, 1, 2, 3, 4, 12]))] for c in range(60)}
    convs |= {1000 + c: [("user", "same")] * 5 for c in range(30)}
    rows = [(c, None if at == 0 else at, role or None, text or None, "x", 1) for c, turns in convs.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "x", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*convs, None]], "conv_id long")
    got = conversation_trie(turns, ids, **shard).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_trie(convs)
    assert conversation_trie(turns.limit(0)).count() == 0


def test_repeated_turns_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a", "", 0)] * 2 + [(2, 1, "user", "a", "", 0)], TURNS)
    got = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in conversation_trie(turns).collect()}
    assert got == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0)}


def plain_top(vectors: list[tuple[int, list[int]]], k: int) -> list[tuple]:
    found = []
    for query, values in vectors:
        if query % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(values, other)), i) for i, other in vectors if i != query)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest", [3, 500, 2**29])
def test_top_scores(spark, largest):
    rng = np.random.default_rng(5)
    vectors = [(i * 3 - 100, rng.integers(-largest, largest, 6).tolist()) for i in range(200)]
    vectors += [(5000 + i, vectors[7][1]) for i in range(100)] + [(6000, []), (6005, [1, 2])]
    table = spark.createDataFrame(vectors, "vec_id long, values array<long>")
    got = top_scores.top_scores(table, table.where("vec_id % 5 = 0"), k=12).collect()
    assert sorted(map(tuple, got)) == plain_top(vectors, 12)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(5, [1]), (6, [2]), (7, [2])], "vec_id long, values array<long>")
    got = top_scores.top_scores(table, table.where("vec_id = 5")).collect()
    assert [tuple(r) for r in got] == [(5, 1, 6, 2), (5, 2, 7, 2)]
    assert top_scores.top_scores(table.limit(0), table.limit(0)).count() == 0


def test_scaled_vectors_leave_out_odd_ones(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [0.1, None]), (4, [float("nan"), 0.0]), (5, [float("-inf"), 0.0]), (None, [1.0, 1.0])]
    got = top_scores.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in got.collect()] == [(1, [512, -1])]


def failures(text: str, first: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": not first,
    }
    return {f for f in failed if failed[f]}


def test_filter_orders(spark, make_docs, texts):
    texts = [*texts, *["Over and Over"] * 20, *(f"{t} #1" for t in texts[:30] if t), texts[-3]]
    docs = make_docs(texts).unionByName(make_docs([texts[0]], ids=[0]))  # one row twice
    good, toxic = {i for i in range(0, len(texts), 2)}, {i for i in range(0, len(texts), 3)}
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic) if i % 4 else None) for i in range(len(texts) - 9)] * 2, "doc_id long, quality int, toxic int")
    seen, parts = {}, defaultdict(list)
    for i, text in [*enumerate(texts), (0, texts[0])]:
        failed = failures(text or "", seen.setdefault(text or "", i) == i)
        labelled = i < len(texts) - 9
        parts[(None, "a", "b", "c")[i % 4] or ""].append((failed, labelled and i in good, labelled and i in toxic and i % 4 > 0))
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(docs, labels).collect()}
    assert len(got) == len(parts) * 600
    for part, rows in parts.items():
        removed = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[0]], [x for x in left if f not in x[0]]
                removed[f] += len(gone)
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed, r.good_lost, r.toxic_lost) == (len(left), len(gone), sum(x[1] for x in gone), sum(x[2] for x in gone))
                assert (r.redundant, r.unique_fails) == (sum(f in x[0] for x in rows) - len(gone), sum(x[0] == {f} for x in rows))
        assert all(r.shapley == removed[r.filter_order[r.step - 1]] for r in got.values() if r.part == part)


def test_intervals_are_those_of_the_orders():
    orders = list(permutations(range(4)))
    found = {(mask, rank): step for mask, step, start, end in filter_audit.removal_intervals("wxyz") for rank in range(start, end)}
    assert found == {(mask, rank): next(s for s, f in enumerate(order, 1) if mask >> f & 1) for mask in range(1, 16) for rank, order in enumerate(orders)}


def test_no_documents_give_no_orders(no_docs):
    labels = no_docs.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert filter_audit.audit_filters(no_docs, labels).count() == 0
