"""Sign-up models that are trained once, stored, and used later on new users."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.models import score_rows, train_pipeline
from clicktrail.operators.preprocess import ID, LABEL, Encoding, apply_encoding, fit_encoding


def train_and_store(features: DataFrame, path: str) -> None:
    """Fit encoding and logistic model on all rows of a feature table and write both under ``path``."""
    encoding = fit_encoding(features)
    model = train_pipeline(apply_encoding(features, encoding), "logistic")
    model.write().overwrite().save(f"{path}/model")
    stored = features.sparkSession.createDataFrame([(json.dumps(asdict(encoding)),)], "encoding string")
    stored.write.mode("overwrite").text(f"{path}/encoding")


def score_new_users(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Class, probability and prediction of each user by the model stored under
    ``path``. A user's probability depends on their own features alone."""
    encoding = Encoding(**json.loads(spark.read.text(f"{path}/encoding").first()[0]))
    scores = score_rows(PipelineModel.load(f"{path}/model"), apply_encoding(features, encoding))
    return scores.select(ID, LABEL, "probability", "prediction")
