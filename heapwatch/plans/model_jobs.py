"""Jobs that train, evaluate and apply the memory-pressure classifier.

Two labels are modelled: the current breach (``memory_rate >= 0.8``) and
the breach five rows ahead (``target_memory_rate >= 0.8``), the forecasting
target. Both use the same 52 features and the same pod split.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.ml import classifier as C
from heapwatch.plans.feature_jobs import features_of
from heapwatch.plans.features import build_features, scoring_rows
from heapwatch.plans.panel_jobs import panel_of
from heapwatch.sources.panel_files import write_parquet
from heapwatch.sources.workspace import run_dir, saved, shared_root
from heapwatch.spec import ENTITY, TIME, feature_columns


# Parts of the training rows for each core of the cluster.
CORE_PARTS = 3


def training_rows(panel: DataFrame, label: str = "current") -> DataFrame:
    """Complete feature rows of a panel, checkpointed to the shared folder: boosting
    passes over them many times, and scoring and evaluation read them again,
    so the panel's windows run once.

    Each of some hundred passes takes as long as its busiest core. So the pods are dealt
    out evenly first, while their rows are still narrow."""
    shared_root(panel.sparkSession)
    parts = CORE_PARTS * panel.sparkSession.sparkContext.defaultParallelism
    return build_features(panel.repartition(parts, ENTITY), label=label).checkpoint(eager=True)


def training_features(spark: SparkSession, folder: str, label: str = "current") -> DataFrame:
    """The training rows of the exports in ``folder``."""
    return training_rows(panel_of(spark, folder), label)


def split_pods_80_20_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each pod with complete feature rows and its side, train or test."""
    return C.split_pods(features_of(spark, folder))


def fit_gbt_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifier on the train pods and describe the fitted trees."""
    sided = C.with_side(training_features(spark, folder))
    model = C.fit(sided.where(F.col("side") == "train"))
    gbt = model.stages[-1]
    weights = gbt.treeWeights
    rows = [
        (i, float(weights[i]), int(t.depth), int(t.numNodes)) for i, t in enumerate(gbt.trees)
    ]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int")


def feature_importance(model: PipelineModel, lags: int = 5) -> list[tuple[int, str, float]]:
    """``(slot, feature, importance)`` of a fitted pipeline's boosted trees, in
    slot order; importances are normalised to sum to 1."""
    weights = model.stages[-1].featureImportances.toArray()
    return [(i, name, float(weights[i])) for i, name in enumerate(feature_columns(lags))]


def gbt_feature_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the 52 features the five-rows-ahead breach model leans on:
    lags, deltas, rolling windows or per-request ratios. Fitted on the train
    pods; one row per feature (at most 52, whatever the data size)."""
    sided = C.with_side(training_features(spark, folder, "future"))
    model = C.fit(sided.where(F.col("side") == "train"))
    return spark.createDataFrame(
        feature_importance(model), "slot int, feature string, importance double"
    )


def train_and_evaluate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the current-breach classifier on the held-out pods."""
    return C.train_and_evaluate(training_features(spark, folder, "current")).metrics()


def train_future_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the five-rows-ahead breach classifier on the held-out pods."""
    return C.train_and_evaluate(training_features(spark, folder, "future")).metrics()


def score_test_pods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label, predicted class and probability of every test-pod feature row."""
    return C.train_and_evaluate(training_features(spark, folder, "current")).predictions.orderBy(
        ENTITY, TIME
    )


def prediction_report_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` test predictions by pod and time, with both class
    probabilities."""
    preds = C.train_and_evaluate(training_features(spark, folder, "current")).predictions
    return (
        preds.orderBy(ENTITY, TIME)
        .limit(n)
        .select(
            ENTITY,
            TIME,
            "label",
            "prediction",
            F.array(F.lit(1.0) - F.col("probability"), F.col("probability")).alias("probability"),
        )
    )


def batch_score(
    spark: SparkSession, panel: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score each pod's newest fully featured row with a saved model and
    write ``pod_name, start_time, probability`` to ``output_path``."""
    model = PipelineModel.load(model_path)
    rows = scoring_rows(panel).select(ENTITY, TIME, *feature_columns())
    newest = C.latest_rows(rows)
    scored = C.score(model, newest, [ENTITY, TIME]).select(ENTITY, TIME, "probability")
    write_parquet(scored, output_path)
    return spark.read.parquet(output_path)


def batch_score_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the forecasting model, save it, load it back and score each
    pod's newest bucket that has all features."""
    work, panel = run_dir(spark, "batch-score"), saved(panel_of(spark, folder), "panel")
    evaluation = C.train_and_evaluate(training_rows(panel, "future"))
    model_path = os.path.join(work, "model")
    evaluation.model.write().overwrite().save(model_path)
    return batch_score(spark, panel, model_path, os.path.join(work, "scores"))
