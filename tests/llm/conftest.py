"""Small tables of documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, name string, label int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def build_texts(seed: int = 4) -> list[str | None]:
    """Copies, near copies, shared passages, blanks, repeated lines and one long text."""
    rng = random.Random(seed)
    texts: list[str | None] = [sentence(rng, rng.randint(1, 150)) for _ in range(60)]
    passage = sentence(rng, 50)
    texts += [f"{sentence(rng, 20)} {passage}\n{sentence(rng, 9)}" for _ in range(6)]
    base = sentence(rng, 120).split()
    for changes in (0, 0, 0, 1, 1, 2, 3, 4, 8, 20):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = sentence(rng, 1)
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), texts[0] + " ", None, None, "", "", " \n\t ", "one", "One", "two words", "ünï cödé 日本 🎉 " * 12]
    texts += ["same line here\n" * 40, sentence(rng, 6000), "x" * 30_000, "la " * 500]
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return build_texts()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids from 0, three sources and a null one, and columns whose names operators use themselves."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", (None, "a", "b", "c")[(i or 0) % 4], len(t or ""), 7, "x", None, 1) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def docs(make_docs, texts):
    return make_docs(texts).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
