"""Percentiles, curves, tuning and stored models, against NumPy or paper results."""

from __future__ import annotations

import numpy as np
import pytest

from clicktrail.operators import models, ranks
from clicktrail.operators.features import FEATURE_COLUMNS
from clicktrail.plans import scoring
from clicktrail.sources import files

FEATURES = (
    "user_pseudo_id string, signed_up bigint, total_sessions bigint, total_engagement_sec double, "
    "first_traffic_channel_group string, explore_page_views bigint, shop_page_views bigint, landing_page_category string"
)


def _features(spark, n=60, signed_up=lambda i: i % 3 == 0):
    rows = [
        (f"{i}.10", int(signed_up(i)), i % 5, float(i * 7 % 50), ("Direct", "Other")[i % 2], i % 4, i % 3, "Home")
        for i in range(n)
    ]
    return spark.createDataFrame(rows, FEATURES)


def test_percentiles_equal_numpy_with_ties_and_nulls(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-20, 20, 999).astype(float)
    b = rng.normal(size=999)
    df = spark.createDataFrame([(float(x), float(y), None) for x, y in zip(a, b)] + [(None, None, None)],
                               "a double, b double, c double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = ranks.exact_percentiles(df, ["a", "b", "c"], probs)
    assert got["a"] == pytest.approx(list(np.quantile(a, probs)))
    assert got["b"] == pytest.approx(list(np.quantile(b, probs)))
    assert got["c"] is None


def _scored(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.7), ("m", 1, 0.7), ("m", 0, 0.2), ("one", 0, 0.5)]
    return spark.createDataFrame(rows, "model string, signed_up bigint, probability double")


def test_roc_curve_by_hand(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in models.roc_curve(_scored(spark)).collect()}
    assert got == {
        ("m", None): (0.0, 0.0), ("m", 0.9): (0.0, 0.5), ("m", 0.7): (0.5, 1.0), ("m", 0.2): (1.0, 1.0),
        ("one", None): (0.0, None), ("one", 0.5): (1.0, None),
    }


def test_precision_recall_by_hand(spark):
    got = {(r[0], r[1]): tuple(r[2:]) for r in models.precision_recall_curve(_scored(spark)).collect()}
    assert got == {
        ("m", 0.9): (1, 1, 1.0, 0.5), ("m", 0.7): (3, 2, pytest.approx(2 / 3), 1.0), ("m", 0.2): (4, 2, 0.5, 1.0),
        ("one", 0.5): (1, 0, 0.0, 0.0),
    }


def test_tuning_without_a_second_class_uses_no_fold(spark):
    train = spark.createDataFrame([(str(i), 0, float(i)) for i in range(20)], "user_pseudo_id string, signed_up bigint, x double")
    assert models.tune_logistic(train, (0.1, 1.0)) == [(0.1, 0, None, False), (1.0, 0, None, False)]


def test_tuning_finds_a_separating_feature(spark):
    train = spark.createDataFrame(
        [(str(i), i % 2, float(i % 2)) for i in range(60)], "user_pseudo_id string, signed_up bigint, x double"
    )
    assert models.tune_logistic(train, (0.1, 1.0)) == [(0.1, 5, 1.0, True), (1.0, 5, 1.0, False)]


def test_stored_model_scores_each_user_alone(spark, tmp_path):
    feats = _features(spark)
    scoring.train_and_store(feats.where("total_sessions < 4"), str(tmp_path))
    every = {r[0]: r["probability"] for r in scoring.score_new_users(spark, feats, str(tmp_path)).collect()}
    few = scoring.score_new_users(spark, feats.where("signed_up = 1"), str(tmp_path)).collect()
    assert len(every) == 60 and {r[0]: r["probability"] for r in few}.items() <= every.items()


@pytest.mark.parametrize("label", [0, 1])
def test_training_users_of_one_class_give_that_class(spark, tmp_path, label):
    feats = _features(spark, 10, lambda i: label)
    scoring.train_and_store(feats, str(tmp_path))
    assert {r["probability"] for r in scoring.score_new_users(spark, feats, str(tmp_path)).collect()} == {float(label)}


def test_feature_csv_round_trip_keeps_text_and_types(spark, tmp_path):
    # Made-up texts with everything that CSV files tend to lose.
    texts = ["1000000010.1767600000", "", " a ", 'q"u"o', "a,b", "back\\slash", "\\", '\\"', "line\nbreak", "cr\rlf\r\n", "\té日", '"']
    rows = [(t, 1, 2, 0.1 + 0.2, None if i % 2 else t, 3, 4, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, FEATURES)
    files.write_csv(df, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert back.dtypes == df.dtypes
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    swapped = df.select(*reversed(FEATURE_COLUMNS))
    files.write_csv(swapped, str(tmp_path / "swapped"))
    assert sorted(map(repr, files.read_csv(spark, str(tmp_path / "swapped"), df.schema).collect())) == sorted(map(repr, df.collect()))
    files.write_csv(df.drop("signed_up"), str(tmp_path / "short"))
    with pytest.raises(ValueError, match="signed_up"):
        files.read_csv(spark, str(tmp_path / "short"), df.schema)
