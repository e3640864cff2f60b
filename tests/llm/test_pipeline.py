"""The corpus pipeline stage by stage, on odd texts."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from clicktrail.llm.tables import written


@pytest.fixture(scope="module")
def folder(spark, docs, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i % 5 > 0), 0) for i in range(len(texts))]
    docs.write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_every_stage_works_on_what_the_one_before_kept(spark, docs, texts, folder):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = Counter(kept.collect()), written(stage(spark, kept, folder))
        after = Counter(kept.collect())
        assert kept.columns == docs.columns and after
        if name != "mixing sources to target weights":  # which repeats rows, and sets their lengths anew
            assert after <= before
        if name == "exact dedup":
            assert len({r.text or "" for r in after}) == len(after) == len({r.text or "" for r in before})
    encoded = {r.doc_id: r.n_tokens for r in corpus_pipeline.encoded(spark, kept, folder).collect()}
    assert encoded.keys() == {r.doc_id for r in after} and min(encoded.values()) > 0
    assert corpus_pipeline.run(spark, folder).count() == sum(after.values())


def test_no_documents_give_no_rows(spark, no_docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).count() == 0
