"""Sign-up classifiers on MLlib: fit, score, evaluate and explain.

Three class-weighted models share one flow: encoded rows are split by a seeded
hash of the user id, training rows get balanced class weights, and the fitted
pipeline scores the test rows. Metrics are aggregates over the scored rows; the
only values that reach the driver are counts, a few quantiles and the fitted
model itself (which MLlib keeps on the driver by design).

Settings that matter for matching the intended models:

- Logistic regression minimises weighted log-loss plus half the squared
  coefficient norm with C = 1. MLlib scales the loss by 1 / sum(weights), so
  ``regParam = 1 / (C * sum(weights))``; balanced weights make the sum equal to
  the number of training rows. Features are not standardised.
- Trees: Gini, depth at most 30 (MLlib's limit), more bins than the default so
  that thresholds sit close to the exact split points.
- Forest: 100 bootstrap trees, floor(sqrt(p)) candidate features per split.
- Both tree learners cache each row's current node id between levels instead
  of walking every tree from the root again (``cacheNodeIds``), which matters
  for deep trees; that cache is checkpointed every ten levels to the session's
  shared checkpoint folder, so a lost executor does not replay the whole fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.preprocess import ID, LABEL, split_rows, with_class_weights
from clicktrail.operators.ranks import exact_percentiles, running_totals
from clicktrail.session import shared_dir

WEIGHT = "class_weight"
SPLIT_SEED = {"logistic": 42, "tree": 43, "forest": 43}


def feature_columns(encoded: DataFrame) -> list[str]:
    """Every encoded column except the id and the label, in table order."""
    return [c for c in encoded.columns if c not in (ID, LABEL)]


def logistic_estimator(n_train: int, c: float = 1.0) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        weightCol=WEIGHT,
        regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )


def tree_estimator(seed: int = 43, max_depth: int = 30, max_bins: int = 256, min_instances: int = 1) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol=LABEL,
        weightCol=WEIGHT,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_instances,
        cacheNodeIds=True,
        checkpointInterval=10,
        seed=seed,
    )


def forest_estimator(
    n_features: int,
    seed: int = 43,
    num_trees: int = 100,
    max_depth: int = 30,
    max_bins: int = 256,
    min_instances: int = 1,
) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL,
        weightCol=WEIGHT,
        impurity="gini",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_instances,
        featureSubsetStrategy=str(max(1, math.isqrt(n_features))),
        bootstrap=True,
        subsamplingRate=1.0,
        cacheNodeIds=True,
        checkpointInterval=10,
        seed=seed,
    )


@dataclass
class FittedModel:
    kind: str
    pipeline: PipelineModel
    features: list[str]
    train: DataFrame
    test: DataFrame

    @property
    def classifier(self):
        return self.pipeline.stages[-1]


def fit_signup_model(encoded: DataFrame, kind: str, seed: int | None = None, **params) -> FittedModel:
    """Split, weight and fit one of 'logistic', 'tree' or 'forest'."""
    if kind not in SPLIT_SEED:
        raise ValueError(f"unknown model {kind!r}; expected one of {sorted(SPLIT_SEED)}")
    seed = SPLIT_SEED[kind] if seed is None else seed
    train, test = split_rows(encoded, seed)
    return FittedModel(kind, train_pipeline(train, kind, **params), feature_columns(encoded), train, test)


def train_pipeline(train: DataFrame, kind: str, **params) -> PipelineModel:
    """Fit one model on all of ``train`` with balanced class weights."""
    shared_dir(train.sparkSession)
    feats = feature_columns(train)
    weighted = with_class_weights(train, LABEL, WEIGHT).withColumn(LABEL, F.col(LABEL).cast("double")).persist()
    if kind == "logistic":
        est = logistic_estimator(weighted.count(), **params)
    elif kind == "tree":
        est = tree_estimator(**params)
    else:
        est = forest_estimator(len(feats), **params)
    assembler = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="error")
    model = Pipeline(stages=[assembler, est]).fit(weighted)
    weighted.unpersist()
    return model


def score(fitted: FittedModel, rows: DataFrame | None = None) -> DataFrame:
    """Per user: actual class, probability of class 1, and prediction (p > 0.5)."""
    return score_rows(fitted.pipeline, fitted.test if rows is None else rows)


def score_rows(pipeline: PipelineModel, rows: DataFrame) -> DataFrame:
    """``score`` for encoded rows and a pipeline of their own."""
    p1 = vector_to_array(F.col("probability"))[1]
    return pipeline.transform(rows).select(
        ID,
        F.col(LABEL).cast("bigint").alias(LABEL),
        F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"),
        p1.alias("probability"),
    )


def confusion_counts(scored: DataFrame) -> dict[str, int]:
    """tp, fp, tn, fn of the scored rows (one aggregate, four numbers)."""
    y = F.col(LABEL) == 1
    p = F.col("prediction") == 1.0
    row = scored.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    ).first()
    return {k: int(row[k] or 0) for k in ("tp", "fp", "tn", "fn")}


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Users per (actual, predicted) class, the four cells always present."""
    counts = scored.groupBy(F.col(LABEL).alias("actual"), F.col("prediction").cast("bigint").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = scored.sparkSession.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "actual bigint, predicted bigint")
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("users")
    )


def _by_score(scored: DataFrame, label: str, score_col: str, by: Sequence[str]) -> DataFrame:
    """Positive and negative rows per distinct score."""
    return scored.groupBy(*by, score_col).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def exact_roc_auc(scored: DataFrame, label: str = LABEL, score_col: str = "probability", buckets: int = 64) -> float | None:
    """Exact area under the ROC curve, ties counting half; None with one class.

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (P * N).
    """
    counts = _by_score(scored.withColumn("_all", F.lit(0)), label, score_col, ["_all"])
    ranked = running_totals(counts, score_col, ["neg"], ["_all"], buckets)
    row = ranked.agg(
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
        F.sum(F.col("pos") * (F.col("neg_upto") - 0.5 * F.col("neg"))).alias("s"),
    ).first()
    if not row["p"] or not row["n"]:
        return None
    return float(row["s"]) / (float(row["p"]) * float(row["n"]))


def threshold_counts(scored: DataFrame, by: str = "model") -> DataFrame:
    """Per model and distinct probability: signed-up (``pos_upto``) and other users
    (``neg_upto``) scored at least that high, beside the model's totals ``p`` and ``n``."""
    counts = _by_score(scored, LABEL, "probability", [by]).withColumn("_falling", -F.col("probability"))
    totals = counts.groupBy(by).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    ranked = running_totals(counts, "_falling", ["pos", "neg"], [by])
    return ranked.join(F.broadcast(totals), by).withColumnRenamed("probability", "threshold")


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points of each model in ``scored``, one per distinct probability, after a
    starting point (NULL threshold) at which nobody counts as positive. A rate
    whose class has no user is NULL."""
    points = threshold_counts(scored).select("model", "threshold", "neg_upto", "pos_upto", "n", "p")
    start = points.select("model", F.lit(None).cast("double"), F.lit(0), F.lit(0), "n", "p").distinct()
    return start.toDF(*points.columns).unionByName(points).select(
        "model",
        "threshold",
        F.try_divide("neg_upto", "n").alias("false_positive_rate"),
        F.try_divide("pos_upto", "p").alias("true_positive_rate"),
    )


def precision_recall_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall of each model at every distinct probability; recall is 0 when nobody signed up."""
    predicted = F.col("pos_upto") + F.col("neg_upto")
    return threshold_counts(scored).select(
        "model",
        "threshold",
        predicted.alias("predicted_positives"),
        F.col("pos_upto").alias("true_positives"),
        (F.col("pos_upto") / predicted).alias("precision"),
        F.coalesce(F.try_divide("pos_upto", "p"), F.lit(0.0)).alias("recall"),
    )


def tune_logistic(train: DataFrame, strengths: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0), folds: int = 5) -> list[tuple]:
    """(c, folds used, mean ROC AUC, best) for each inverse regularisation strength.

    Users fall into folds by a hash of their id. A fold is left out when it, or
    the rest, lacks a class. The smallest of equally good strengths is best.
    The fits don't depend on each other, so as many run at once as there are folds.
    """
    fold = F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), F.col(ID))), 1, 8), 16, 10).cast("bigint") % folds
    rows = train.withColumn("_fold", fold).persist()
    sizes = {(r["_fold"], r[LABEL]): r["count"] for r in rows.groupBy("_fold", LABEL).count().collect()}
    usable = [
        f for f in range(folds)
        if all((f, y) in sizes and any((g, y) in sizes for g in range(folds) if g != f) for y in (0, 1))
    ]

    def area(f: int, c: float) -> float:
        rest, held_out = (rows.where(cond).drop("_fold") for cond in (F.col("_fold") != f, F.col("_fold") == f))
        return exact_roc_auc(score_rows(train_pipeline(rest, "logistic", c=c), held_out))

    with ThreadPoolExecutor(folds) as pool:
        areas = {c: [pool.submit(area, f, c) for f in usable] for c in strengths}
        means = {c: sum(a.result() for a in of_c) / len(of_c) if of_c else None for c, of_c in areas.items()}
    rows.unpersist()
    best = max(sorted(means), key=lambda c: means[c]) if usable else None
    return [(c, len(usable), means[c], c == best) for c in strengths]


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def report_values(counts: dict[str, int], auc: float | None) -> list[tuple[str, str | None, float | None]]:
    """Per-class precision, recall, F1 and support; accuracy; macro and
    weighted averages; ROC AUC. 0/0 is 0."""
    tp, fp, tn, fn = counts["tp"], counts["fp"], counts["tn"], counts["fn"]
    n = tp + fp + tn + fn
    per = {}
    for cls, (hit, false_pos, miss) in {"0": (tn, fn, fp), "1": (tp, fp, fn)}.items():
        prec = _div(hit, hit + false_pos)
        rec = _div(hit, hit + miss)
        per[cls] = {"precision": prec, "recall": rec, "f1": _div(2 * prec * rec, prec + rec), "support": float(hit + miss)}
    rows: list[tuple[str, str | None, float | None]] = []
    for cls in ("0", "1"):
        for m in ("precision", "recall", "f1", "support"):
            rows.append((m, cls, per[cls][m]))
    rows.append(("accuracy", None, _div(tp + tn, n)))
    for m in ("precision", "recall", "f1"):
        rows.append((f"macro_avg_{m}", None, (per["0"][m] + per["1"][m]) / 2))
        rows.append((f"weighted_avg_{m}", None, _div(per["0"][m] * per["0"]["support"] + per["1"][m] * per["1"]["support"], n)))
    rows.append(("roc_auc", None, auc))
    return rows


def classification_report(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Report rows from the scored test rows; they are kept (memory, then disk)
    across the metric passes so the model is applied once, and recomputed from
    lineage if an executor holding them is lost."""
    kept = scored.persist()
    rows = report_values(confusion_counts(kept), exact_roc_auc(kept))
    kept.unpersist()
    return spark.createDataFrame(rows, "metric string, class_label string, value double")


def model_summary(kind: str, scored: DataFrame) -> dict:
    """Test size, positives, ROC AUC, class-1 F1 and accuracy of one model, from the stored scores of its test users."""
    counts = confusion_counts(scored)
    auc = exact_roc_auc(scored)
    values = {(m, c): v for m, c, v in report_values(counts, auc)}
    return {
        "model": kind,
        "test_rows": counts["tp"] + counts["fp"] + counts["tn"] + counts["fn"],
        "positive_rows": counts["tp"] + counts["fn"],
        "roc_auc": auc,
        "f1_signed_up": values[("f1", "1")],
        "accuracy": values[("accuracy", None)],
    }


def coefficients(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """Signed coefficient per feature plus the intercept, ranked descending."""
    lr = fitted.classifier
    rows = [(f, float(w)) for f, w in zip(fitted.features, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return _ranked(spark, rows, "coefficient")


def feature_importance(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """Normalised impurity-decrease importance per feature, ranked descending."""
    imp = fitted.classifier.featureImportances.toArray()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(fitted.features)]
    return _ranked(spark, rows, "importance")


def _ranked(spark: SparkSession, rows: Sequence[tuple[str, float]], value: str) -> DataFrame:
    """A model's per-feature values (one row per feature) with a 1-based rank."""
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(f, v, i + 1) for i, (f, v) in enumerate(ordered)], f"feature string, {value} double, rank int"
    )


def dependence_grid(rows: DataFrame, feature: str = "total_engagement_sec", resolution: int = 100) -> list[float]:
    """``resolution`` even steps from the 5th to the 95th percentile of ``feature``
    (linear interpolation), or its sorted distinct values when there are fewer."""
    values = rows.select(F.col(feature).cast("double").alias("v")).dropna().distinct()
    few = sorted(r["v"] for r in values.limit(resolution).collect())
    if len(few) < resolution:
        return few
    lo, hi = exact_percentiles(rows, [feature], [0.05, 0.95])[feature]
    step = (hi - lo) / (resolution - 1)
    return sorted({lo + i * step for i in range(resolution - 1)} | {hi})


def partial_dependence(fitted: FittedModel, grid: Sequence[float] | None = None, feature: str = "total_engagement_sec") -> DataFrame:
    """Mean class-1 probability over the test rows with ``feature`` forced to each
    grid value (by default the grid of the test rows themselves).

    Users who are alike in all other features are scored once per grid value
    and weighted by their number.
    """
    grid = dependence_grid(fitted.test, feature) if grid is None else grid
    if not grid:
        return fitted.test.sparkSession.createDataFrame([], "grid_value double, mean_probability double")
    alike = fitted.test.groupBy(*[f for f in fitted.features if f != feature]).agg(F.count(F.lit(1)).alias("_users"))
    forced = alike.withColumn("grid_value", F.explode(F.array(*[F.lit(g) for g in grid]))).withColumn(
        feature, F.col("grid_value")
    )
    p1 = vector_to_array(F.col("probability"))[1]
    return (
        fitted.pipeline.transform(forced)
        .groupBy("grid_value")
        .agg((F.sum(p1 * F.col("_users")) / F.sum("_users")).alias("mean_probability"))
    )


def tree_nodes(spark: SparkSession, fitted: FittedModel, path: str, max_depth: int = 5) -> DataFrame:
    """Nodes of the fitted tree down to ``max_depth``: split, impurity, rows and
    class weights, numbered in preorder.

    The model is saved to ``path`` and its node table read back; MLlib stores
    nodes in preorder with child ids. The levels of the cut tree are walked
    over ``(id, left, right)`` rows of the kept nodes only: the cut tree has at
    most ``2 ** (max_depth + 1) - 1`` nodes, so each level's ids are a bounded
    list, and the node table is then scanned once for those ids. Preorder ids
    of the cut tree are ranks of the stored ids among the kept nodes.
    """
    fitted.classifier.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    links = nodes.select("id", "leftChild", "rightChild")
    kept: list[tuple[int, int | None, int]] = [(0, None, 0)]
    frontier = [0]
    for d in range(1, max_depth + 1):
        if not frontier:
            break
        rows = links.where(F.col("id").isin(frontier)).collect()
        children = [(int(c), int(r["id"])) for r in rows for c in (r["leftChild"], r["rightChild"]) if c >= 0]
        kept += [(c, parent, d) for c, parent in children]
        frontier = [c for c, _ in children]
    order = {node: i for i, node in enumerate(sorted(n for n, _, _ in kept))}
    shape = spark.createDataFrame(
        [(n, order[n], None if p is None else order[p], d) for n, p, d in kept],
        "id long, node_id int, parent_id int, depth int",
    )
    names = F.array(*[F.lit(f) for f in fitted.features])
    is_leaf = F.col("leftChild") < 0
    return (
        nodes.join(shape, nodes["id"].cast("long") == shape["id"])
        .select(
            F.col("node_id"),
            F.col("parent_id"),
            F.col("depth"),
            F.when(~is_leaf, F.get(names, F.col("split.featureIndex"))).alias("feature"),
            F.when(~is_leaf, F.get(F.col("split.leftCategoriesOrThreshold"), 0)).alias("threshold"),
            F.col("impurity").alias("gini"),
            F.col("rawCount").cast("bigint").alias("rows"),
            F.get(F.col("impurityStats"), 0).alias("weight_0"),
            F.get(F.col("impurityStats"), 1).alias("weight_1"),
        )
    )
