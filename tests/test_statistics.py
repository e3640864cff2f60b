"""Encoding, scaling, class weights, model metrics, histograms and tag counts
on small hand-worked inputs."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from clicktrail.operators import models, preprocess, profile, reviews


def test_one_hot_sorted_categories_and_unseen_values(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",)], "c string")
    cats = preprocess.fit_one_hot(fit, ["c"])
    assert cats == {"c": ["a", "b"]}
    enc = preprocess.Encoding(categories=cats, quartiles={}, numeric=(), categorical=("c",))
    rows = preprocess.apply_encoding(spark.createDataFrame([("a",), ("z",)], "c string"), enc, keep=())
    assert rows.columns == ["c_a", "c_b"]
    assert [tuple(r) for r in rows.collect()] == [(1.0, 0.0), (0.0, 0.0)]


def _scaled(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    q = preprocess.fit_robust_scale(df, ["x"])
    enc = preprocess.Encoding(categories={}, quartiles=q, numeric=("x",), categorical=())
    return [r["x"] for r in preprocess.apply_encoding(df, enc, keep=()).collect()]


def test_robust_scale_interpolated_quartiles(spark):
    assert _scaled(spark, [1, 2, 3, 4, 5, 10]) == pytest.approx([-1, -0.6, -0.2, 0.2, 0.6, 2.6])


def test_robust_scale_zero_iqr_keeps_values(spark):
    assert _scaled(spark, [0, 0, 0, 0, 0, 7]) == pytest.approx([0, 0, 0, 0, 0, 7])


def test_balanced_class_weights(spark):
    train = spark.createDataFrame([(v,) for v in (0, 0, 1, 0, 1, 0)], "signed_up int")
    got = {r["signed_up"]: r["weight"] for r in preprocess.class_weights(train).collect()}
    assert got == pytest.approx({0: 0.75, 1: 1.5})


def test_weighted_logistic_matches_penalised_objective(spark):
    x1 = [1, 2, 3, 4, 5, 10]
    x2 = [0, 0, 0, 0, 0, 7]
    y = [0, 0, 1, 0, 1, 0]
    w = {0: 0.75, 1: 1.5}
    df = spark.createDataFrame(
        [(float(a), float(b), float(c), w[c]) for a, b, c in zip(x1, x2, y)],
        f"x1 double, x2 double, signed_up double, {models.WEIGHT} double",
    )
    est = models.logistic_estimator(len(y)).setTol(1e-10)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=["x1", "x2"], outputCol="features"), est]).fit(df)
    lr = fitted.stages[-1]
    assert list(lr.coefficients.toArray()) == pytest.approx([0.432606, -0.711653], abs=1e-4)
    assert lr.intercept == pytest.approx(-1.197224, abs=1e-4)


def _scored(spark):
    labels = [1, 1, 1, 0, 0]
    scores = [0.9, 0.6, 0.4, 0.6, 0.1]
    return spark.createDataFrame(
        [(f"u{i}", y, 1.0 if s > 0.5 else 0.0, s) for i, (y, s) in enumerate(zip(labels, scores))],
        "user_pseudo_id string, signed_up bigint, prediction double, probability double",
    )


def test_confusion_matrix_and_report(spark):
    scored = _scored(spark)
    counts = models.confusion_counts(scored)
    assert counts == {"tp": 2, "fp": 1, "tn": 1, "fn": 1}
    cells = {(r["actual"], r["predicted"]): r["users"] for r in models.confusion_matrix(scored).collect()}
    assert cells == {(1, 1): 2, (1, 0): 1, (0, 1): 1, (0, 0): 1}
    values = {(m, c): v for m, c, v in models.report_values(counts, models.exact_roc_auc(scored))}
    assert values[("f1", "1")] == pytest.approx(2 / 3)
    assert values[("f1", "0")] == pytest.approx(1 / 2)
    assert values[("accuracy", None)] == pytest.approx(0.6)
    assert values[("roc_auc", None)] == pytest.approx(0.75)


def test_roc_auc_matches_pairwise_count_across_buckets(spark):
    # Many distinct and tied scores over several range buckets; the pairwise
    # definition is computed directly in Python for comparison.
    rows = [(f"u{i}", (i * 7) % 3 == 0, round(((i * 37) % 101) / 100, 2)) for i in range(400)]
    df = spark.createDataFrame([(u, int(y), s) for u, y, s in rows], "user_pseudo_id string, signed_up bigint, probability double")
    pos = [s for _, y, s in rows if y]
    neg = [s for _, y, s in rows if not y]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert models.exact_roc_auc(df, buckets=8) == pytest.approx(want)


def test_roc_auc_undefined_with_one_class(spark):
    df = spark.createDataFrame([("a", 1, 0.3), ("b", 1, 0.6)], "user_pseudo_id string, signed_up bigint, probability double")
    assert models.exact_roc_auc(df) is None


def test_histogram_bins_and_density(spark):
    df = spark.createDataFrame([("s", float(v)) for v in (0, 1, 1, 4)], "g string, x double")
    rows = profile.histogram(df, "x", ["g"], bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 2, 0, 1]
    assert [r["density"] for r in rows] == pytest.approx([0.25, 0.5, 0.0, 0.25])


def test_histogram_constant_series(spark):
    df = spark.createDataFrame([("s", 5.0), ("s", 5.0)], "g string, x double")
    rows = profile.histogram(df, "x", ["g"], bins=2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"]) for r in rows] == [(4.5, 5.0), (5.0, 5.5)]
    assert [r["count"] for r in rows] == [0, 2]


def test_histogram_densities_integrate_to_one(spark):
    df = spark.range(1000).select(F.lit("s").alias("g"), (F.col("id") % 97 * 1.7).alias("x"))
    rows = profile.histogram(df, "x", ["g"], bins=30).collect()
    assert sum(r["density"] * (r["upper"] - r["lower"]) for r in rows) == pytest.approx(1.0)


def test_tag_counts(spark):
    df = spark.createDataFrame([("a, b",), ("",), ("a,,a",), ("b, ",)], "tags string")
    assert [tuple(r) for r in reviews.tag_counts(df).collect()] == [("a", 3), ("b", 2), ("", 1)]
