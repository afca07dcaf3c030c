"""The command line: ETL from four exports, then training on its CSV panel."""

from __future__ import annotations

import os

from heapwatch.cli import main
from heapwatch.plans.panel_jobs import build_panel_job
from heapwatch.sources.exports import export_path
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import CPU, MEMORY, REQUESTS, THREADS


def test_etl_then_train(spark, small_dir):
    out = run_dir(spark, "test-cli")
    # The command takes memory, busy threads, CPU and requests, in that order.
    tables = (MEMORY, THREADS, CPU, REQUESTS)
    args = [export_path(small_dir, m.table) for m in tables]
    assert main(["etl", *args, os.path.join(out, "panel"), "--preview", "3"]) == 0

    want = build_panel_job(spark, small_dir)
    written = spark.read.parquet(os.path.join(out, "panel.parquet"))
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0

    model_dir = os.path.join(out, "model")
    assert main(["train", os.path.join(out, "panel.csv"), model_dir, "--iterations", "3"]) == 0
    metrics = spark.read.parquet(os.path.join(model_dir, "metrics"))
    names = {r.metric for r in metrics.collect()}
    assert names == {"areaUnderROC", "accuracy", "weightedPrecision", "weightedRecall", "f1"}
    predictions = spark.read.parquet(os.path.join(model_dir, "predictions"))
    assert predictions.count() == metrics.first().test_rows
