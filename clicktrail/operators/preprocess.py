"""Encoding of the sign-up feature table for model fitting.

- One indicator column ``<column>_<value>`` per sorted category, none dropped;
  an unseen value gives all zeros.
- Robust scaling ``(x - median) / IQR`` with linearly interpolated quartiles; a
  zero IQR is replaced by 1 so that sparse counts are centred, not erased.

Fitting returns small driver-side parameters (category lists, three quartiles
per column); applying them is a single ``select`` over the rows. Fitting and
applying are separate, so callers can fit on training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from clicktrail.operators.ranks import exact_percentiles

LABEL = "signed_up"
ID = "user_pseudo_id"


@dataclass(frozen=True)
class Encoding:
    categories: dict[str, list[str]]
    quartiles: dict[str, tuple[float, float, float]]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for col in self.categorical:
            names += [f"{col}_{v}" for v in self.categories[col]]
        return names


def fit_one_hot(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each column, aggregated before they reach the driver."""
    return {c: sorted(r[0] for r in df.select(c).dropna().distinct().collect()) for c in cols}


def fit_robust_scale(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float, float]]:
    """First quartile, median and third quartile of each column, linearly
    interpolated; a column without values is left as it is."""
    quartiles = exact_percentiles(df, cols, [0.25, 0.5, 0.75])
    return {c: tuple(quartiles[c] or (0.0, 0.0, 0.0)) for c in cols}


def fit_encoding(
    df: DataFrame,
    numeric: Sequence[str] = tuple(NUMERIC_FEATURES),
    categorical: Sequence[str] = tuple(CATEGORICAL_FEATURES),
) -> Encoding:
    return Encoding(
        categories=fit_one_hot(df, categorical),
        quartiles=fit_robust_scale(df, numeric),
        numeric=tuple(numeric),
        categorical=tuple(categorical),
    )


def apply_encoding(df: DataFrame, enc: Encoding, keep: Sequence[str] = (ID, LABEL)) -> DataFrame:
    """Kept columns, scaled numerics, then indicator columns, in that order."""
    out = [F.col(c) for c in keep if c in df.columns]
    for c in enc.numeric:
        q1, med, q3 = enc.quartiles[c]
        iqr = q3 - q1
        scale = iqr if iqr != 0 else 1.0
        out.append(((F.col(c).cast("double") - F.lit(med)) / F.lit(scale)).alias(c))
    for c in enc.categorical:
        for v in enc.categories[c]:
            out.append(F.col(c).eqNullSafe(F.lit(v)).cast("double").alias(f"{c}_{v}"))
    return df.select(*out)


def signup_feature_encoding(features: DataFrame) -> tuple[DataFrame, Encoding]:
    """Encode the feature table with parameters fitted on all of its rows."""
    enc = fit_encoding(features)
    return apply_encoding(features, enc), enc


def in_test_set(seed: int = 42, test_percent: int = 20, key: str = ID):
    """True when the first eight hex digits of md5('<seed>:<id>'), as an
    integer, modulo 100 are below ``test_percent``; depends on the id alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket < F.lit(test_percent)


def test_split(df: DataFrame, seed: int = 42, test_percent: int = 20, key: str = ID) -> DataFrame:
    """Seeded hash assignment of every row to the training or test set."""
    return df.select(key, F.lit(seed).cast("int").alias("seed"), in_test_set(seed, test_percent, key).alias("in_test"))


def split_rows(encoded: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of the encoded table, rows with a NULL dropped."""
    flagged = encoded.na.drop("any").withColumn("_in_test", in_test_set(seed))
    return (
        flagged.where(~F.col("_in_test")).drop("_in_test"),
        flagged.where(F.col("_in_test")).drop("_in_test"),
    )


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weight per class present: total rows / (classes x class rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    return counts.select(
        label,
        "rows",
        (F.sum("rows").over(every) / (F.count(F.lit(1)).over(every) * F.col("rows"))).alias("weight"),
    )


def with_class_weights(train: DataFrame, label: str = LABEL, weight_col: str = "weight") -> DataFrame:
    """Training rows with their balanced class weight. The weight table has one
    row per class (at most two), so it is broadcast."""
    weights = class_weights(train, label).select(label, F.col("weight").alias(weight_col))
    return train.join(F.broadcast(weights), label)
