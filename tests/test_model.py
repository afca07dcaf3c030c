"""The pod split, the classifier and its evaluation."""

from __future__ import annotations

import math
import os
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from heapwatch.ml import classifier as C
from heapwatch.plans import model_jobs, panel_jobs
from heapwatch.spec import feature_columns
from tests.conftest import data_root


@pytest.fixture(scope="module")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_split_share_and_repeatability(spark):
    # Made-up pod names, many enough to measure the test share.
    n = 20000
    pods = spark.range(n).select(F.concat(F.lit("pod-"), F.col("id").cast("string")).alias("pod_name"))
    sides = C.split_pods(pods)
    test = sides.where("side = 'test'").count()
    sd = math.sqrt(n * 0.2 * 0.8)
    assert abs(test - 0.2 * n) < 3 * sd
    again = C.split_pods(pods.repartition(7).orderBy(F.rand(1)))
    assert sides.exceptAll(again).count() == 0
    other_seed = C.split_pods(pods, C.TrainConfig(seed=7))
    assert sides.exceptAll(other_seed).count() > 0


def test_split_covers_training_pods_once(spark, small_dir):
    sides = model_jobs.split_pods_80_20_job(spark, small_dir)
    assert sides.count() == sides.select("pod_name").distinct().count()
    assert {r.side for r in sides.collect()} <= {"train", "test"}


def test_train_and_evaluate(spark, medium_dir):
    features = model_jobs.training_features(spark, medium_dir, "current")
    ev = C.train_and_evaluate(features)
    metrics = {r.metric: r for r in ev.metrics().collect()}
    assert set(metrics) == {"areaUnderROC", "accuracy", "weightedPrecision", "weightedRecall", "f1"}
    for r in metrics.values():
        assert 0.0 <= r.value <= 1.0
    assert metrics["weightedRecall"].value == pytest.approx(metrics["accuracy"].value)
    assert metrics["accuracy"].value >= 0.99
    preds = ev.predictions
    test_pods = {r.pod_name for r in preds.select("pod_name").distinct().collect()}
    train_pods = {
        r.pod_name
        for r in C.with_side(features).where("side = 'train'").select("pod_name").distinct().collect()
    }
    assert not test_pods & train_pods
    assert metrics["accuracy"].test_pods == len(test_pods)
    assert metrics["accuracy"].test_rows == preds.count()
    agree = preds.where(F.col("prediction") == F.col("label").cast("double")).count()
    assert agree >= 0.99 * preds.count()


def test_batch_score_latest(spark, small_dir):
    scores = model_jobs.batch_score_latest_job(spark, small_dir)
    rows = scores.collect()
    assert len(rows) == len({r.pod_name for r in rows})
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_feature_importance_covers_every_slot(spark, small_dir):
    rows = model_jobs.gbt_feature_importance_job(spark, small_dir).orderBy("slot").collect()
    assert [r.feature for r in rows] == feature_columns()
    assert all(r.importance >= 0.0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_batch_scoring_builds_the_panel_once(spark, small_dir, monkeypatch):
    built, build = [], panel_jobs.build_panel
    monkeypatch.setattr(panel_jobs, "build_panel", lambda exports: built.append(exports) or build(exports))
    monkeypatch.setattr(C, "train_and_evaluate", lambda rows: MagicMock())
    monkeypatch.setattr(model_jobs, "batch_score", lambda spark, panel, *paths: panel)
    assert model_jobs.batch_score_latest_job(spark, small_dir).count()
    assert len(built) == 1


def test_training_rows_are_spread_over_all_cores(spark, small_dir):
    rows = model_jobs.training_features(spark, small_dir)
    assert rows.rdd.getNumPartitions() == model_jobs.CORE_PARTS * spark.sparkContext.defaultParallelism
