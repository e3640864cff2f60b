"""Classifiers and the finder of personal data: brute-force counts and held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from clicktrail.llm import passage_quality, personal_data, rule_outliers
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def labelled(spark, make_docs):
    """Clean texts, and junk: shouting, symbols after words, or bars between them."""
    rng = random.Random(2)
    texts, good = [], []
    for i in range(600):
        text = ". ".join(sentence(rng, 9).capitalize() for _ in range(rng.randint(7, 30)))
        good.append(i % 6 != 0)
        if not good[-1]:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "%%% "), text.replace(" ", " | ")])
        texts.append(text)
    labels = spark.createDataFrame([(i, int(g), 0) for i, g in enumerate(good)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    return make_docs(texts).cache(), labels, good


def test_quality_of_held_out_documents(labelled):
    docs, labels, good = labelled
    got = passage_quality.score_quality(docs, labels).collect()
    test = [r for r in got if r.held_out]
    assert len(got) == len(good) and 60 < len(test) < 180
    assert np.mean([r.predicted == good[r.doc_id] for r in test]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    kept = passage_quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.predicted}


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = passage_quality.AttentionClassifier.fit([rng.random((2, 256))], np.ones(1), hidden=3, epochs=1)
    x, starts, y = rng.random((7, 256)), np.array([0, 2, 3]), np.array([1.0, 0, 1])

    def loss() -> float:
        p = model.forward(x, starts)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, slope in model.gradients(x, starts, y).items():
        kept = model.weights[name]
        at = tuple(0 for _ in kept.shape)
        step = np.zeros_like(kept)
        step[at] = 1e-5
        model.weights[name] = kept + step
        above = loss()
        model.weights[name] = kept - step
        assert np.isclose((above - loss()) / 2e-5, np.asarray(slope)[at], atol=1e-6)
        model.weights[name] = kept


def test_rules(labelled):
    docs, labels, good = labelled
    got = rule_outliers.judge_by_rules(docs, labels).collect()
    assert all(not r.base_failed for r in got)
    assert np.mean([r.kept for r in got if good[r.doc_id]]) >= 0.98
    assert np.mean([r.kept for r in got if not good[r.doc_id]]) < 0.1


def test_a_rare_kind_of_bad_document_is_rejected(spark, make_docs):
    """One labelled text in a hundred has symbols after its words, made up for the test."""
    rng = random.Random(8)
    texts = [". ".join(sentence(rng, 9).capitalize() for _ in range(rng.randint(7, 30))) for _ in range(1000)]
    texts = [t if i % 100 else t.replace(" ", "%%% ") for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 100 > 0)) for i in range(1000)], "doc_id long, quality int")
    got = rule_outliers.judge_by_rules(make_docs(texts), labels).collect()
    assert not any(r.kept for r in got if r.doc_id % 100 == 0)
    assert np.mean([r.kept for r in got if r.doc_id % 100]) >= 0.99


def test_every_labelled_document_counts(spark):
    """Statistics made up for the test: one row in 20,000 is far from the others, and its tree must know of it."""
    rows = spark.range(20_000).selectExpr("id doc_id", "1 label", "100L n_words", "if(id = 12345, 9000L, 500L) word_chars", *(f"0L {c}" for c in rule_outliers.STATISTICS[2:]))
    forest = rule_outliers.IsolationForest.fit(rows, trees=50)
    assert np.count_nonzero(forest.split[:, 0]) == 1 and forest.usual == 400
    few = rule_outliers.IsolationForest.fit(rows.where("doc_id between 12300 and 12399"), trees=50)
    assert np.count_nonzero(few.split[:, 0]) == 50 and few.usual == 100


def test_odd_rows_are_judged(docs, no_docs, labelled, texts):
    labels = labelled[1]
    judged = {r.doc_id: r for r in rule_outliers.judge_by_rules(docs, labels.limit(0)).collect()}
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (t or "").split("\n") if re.search(r"[^ \t-\r]", line)]
        r = judged[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert (r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) == (not r.kept)
    assert passage_quality.score_quality(docs, labels).count() == len(texts)
    assert {r.score for r in passage_quality.score_quality(docs, labels.limit(0)).collect()} == {1.0}
    for found in (rule_outliers.judge_by_rules(no_docs, labels), passage_quality.score_quality(no_docs, labels), personal_data.find_personal_data(no_docs)):
        assert found.count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_spans(text: str) -> list[str]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]


def test_patterns_on_random_strings():
    rng = random.Random(5)
    parts = ["a", "b1", ".", "@", "-", " ", "+", "(", ")", "4", "12", "255", "300", "4111111111111111", "4111 1111 1111 1111", "é", "\n", "_"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 16)))
        assert [f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in personal_data.fixed_spans(text)] == brute_spans(text), text


def test_personal_data(make_docs):
    """Addresses, cards and numbers here are made up for the test."""
    rng = random.Random(6)

    def phone() -> str:
        return f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    makers = [phone, lambda: f"ann.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com", lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)), lambda: "4111111111111111", lambda: ""]
    texts = [f"{sentence(rng, 12)} {rng.choice(makers)()} {sentence(rng, 12)}\nVersion 3." for _ in range(500)]
    missed = f"{sentence(rng, 8)} {phone()[3:]} {sentence(rng, 8)}"  # without its country code
    orders = [f"{sentence(rng, 8)} {number} {sentence(rng, 8)}" for number in ("4111111111111112", "4111 1111 1111 1112", "9876543210123")]  # wrong check digits
    texts += [missed, None, "", "1" * 20_000, "a@" * 5000, *orders]
    got = {r.doc_id: r for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    for i, t in enumerate(texts):
        want = brute_spans(t or "")
        assert got[i].base_sha256 == sha256(",".join(want).encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
        assert set(want) <= set(got[i].spans.split(",")) or not want
    assert "likely_phone" in got[500].spans
    assert not any("likely" in got[505 + i].spans for i in range(len(orders)))
    assert sum("likely" in got[i].spans for i in range(500)) < 5


def test_an_address_at_the_end_of_a_long_link_is_seen():
    """The link is made up for the test. The field here takes every word with an @ for an address."""
    field = personal_data.ShapeField()
    field.emit[1, :, 1] = personal_data.shape_features("a@a") - personal_data.shape_features("a")
    link = "http://lists.example.com/" + "/".join(["leave"] * 20) + "?who=ann@mailhost"
    [(fixed, added)] = personal_data.Finder(field).spans([f"see {link} here"])
    assert not fixed and added == [(4, len(personal_data.KINDS), 4 + len(link))]


def test_decoding_is_the_best_path():
    rng = np.random.default_rng(3)
    field = personal_data.ShapeField()
    field.emit, field.move = rng.normal(size=field.emit.shape), rng.normal(size=field.move.shape)
    features = rng.random((6, personal_data.N_FEATURES))
    lengths = np.array([3, 1, 4])
    shapes = rng.integers(0, 6, lengths.sum())
    got = np.split(field.decode(shapes, lengths, features), np.cumsum(lengths)[:-1])
    for line, tags in zip(np.split(shapes, np.cumsum(lengths)[:-1]), got):
        score = np.einsum("twf,wfk->tk", field.around(features[line][None])[0], field.emit)
        paths = np.indices((5,) * len(line)).reshape(len(line), -1).T
        value = [sum(score[t, p[t]] for t in range(len(line))) + sum(field.move[a, b] for a, b in zip(p, p[1:])) for p in paths]
        assert tuple(paths[np.argmax(value)]) == tuple(tags)
