"""Model training helpers on MLlib: deterministic folds, cross-validated metrics, classifier families.

Folds are a seeded hash of the row key, so they do not depend on
partitioning. Every fold's fit is a distributed MLlib job; independent fits
are submitted from a few driver threads so the cluster stays busy.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.evaluation import roc_auc
from quarry.operators.sampling import fold_of


def add_folds(df: DataFrame, key: str, folds: int, seed: int = 7) -> DataFrame:
    return df.withColumn("fold", fold_of(F.col(key), folds, seed))


def scaled_features(features: list[str], with_scaler: bool = True) -> list:
    stages = [VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")]
    if with_scaler:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    return stages


def positive_probability(df: DataFrame, col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def binary_metrics(scored: DataFrame, label: str = "label", score: Column | None = None) -> dict:
    """Accuracy, precision, recall, F1 (class 1) and exact ROC AUC of a scored frame."""
    score = score if score is not None else positive_probability(scored)
    pred = F.col("prediction")
    m = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(pred == F.col(label)).alias("ok"),
                   F.count_if((pred == 1) & (F.col(label) == 1)).alias("tp"),
                   F.count_if((pred == 1) & (F.col(label) == 0)).alias("fp"),
                   F.count_if((pred == 0) & (F.col(label) == 1)).alias("fn")).first()
    prec = m["tp"] / (m["tp"] + m["fp"]) if m["tp"] + m["fp"] else 0.0
    rec = m["tp"] / (m["tp"] + m["fn"]) if m["tp"] + m["fn"] else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    auc = roc_auc(scored, score, F.col(label))
    return {"rows": m["n"], "accuracy": m["ok"] / m["n"] if m["n"] else 0.0, "precision": prec, "recall": rec,
            "f1": f1, "roc_auc": auc}


def cross_validate(estimator_stages: list, data: DataFrame, folds: int, label: str = "label",
                   score_col: str = "probability", parallelism: int = 4) -> list[dict]:
    """Fit the pipeline on all folds but one and score the held-out fold, for every fold."""
    def one(f: int) -> dict:
        start = time.perf_counter()
        model = Pipeline(stages=estimator_stages).fit(data.where(F.col("fold") != f))
        fit_s = time.perf_counter() - start
        scored = model.transform(data.where(F.col("fold") == f))
        score = positive_probability(scored, score_col) if score_col == "probability" else \
            vector_to_array(F.col(score_col))[1]
        out = binary_metrics(scored, label, score)
        out.update({"fold": f, "fit_seconds": fit_s})
        return out

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, range(folds)))


def classifier_families(seed: int = 42) -> dict[str, list]:
    """The nine base classifier families compared on a binary task (stage lists on 'features')."""
    def tree_stage(est):
        return [est]

    return {
        "logistic_regression": tree_stage(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)),
        "decision_tree": tree_stage(DecisionTreeClassifier(featuresCol="features", labelCol="label", seed=seed)),
        "random_forest": tree_stage(RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100,
                                                           seed=seed)),
        "gradient_boosting": tree_stage(GBTClassifier(featuresCol="features", labelCol="label", maxIter=50,
                                                      seed=seed)),
        "column_sampled_boosting_half": tree_stage(GBTClassifier(featuresCol="features", labelCol="label",
                                                                 maxIter=50, featureSubsetStrategy="0.5",
                                                                 subsamplingRate=0.8, seed=seed)),
        "column_sampled_boosting_most": tree_stage(GBTClassifier(featuresCol="features", labelCol="label",
                                                                 maxIter=80, stepSize=0.05, maxDepth=4,
                                                                 featureSubsetStrategy="0.7", seed=seed)),
        "support_vector_machine": tree_stage(LinearSVC(featuresCol="features", labelCol="label", regParam=0.01)),
    }


def save_pipeline(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
