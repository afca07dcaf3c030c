"""The definitions of the series, feature and evaluation operators, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heapwatch.functions.columns import per_request
from heapwatch.operators import evaluate as E
from heapwatch.operators.features import delta_columns, lag_columns, rolling_columns
from heapwatch.operators.series import next_observation, previous_observation
from heapwatch.plans.panel import derive_panel
from heapwatch.spec import CPU, LAG_SOURCES, MEMORY, REQUESTS, ROLLING_SOURCES, THREADS

COUNTER = [None, 100.0, None, 160.0, 190.0, 20.0, None]
STEPS = [1.0, 3.0, 5.0, 7.0, 9.0, 11.0, 31.0]


def pod(spark, values: list, *names: str):
    """One pod's series under several column names, beside another pod that must not matter."""
    rows = [(name, i, v) for name, series in (("a", values), ("b", [7.0] * 9)) for i, v in enumerate(series)]
    df = spark.createDataFrame(rows, "pod_name string, i int, v double")
    return df.select("pod_name", F.timestamp_seconds(F.col("i") * 120).alias("start_time"), *(F.col("v").alias(n) for n in names))


def column(df, name: str) -> list:
    return [r[0] for r in df.where("pod_name = 'a'").orderBy("start_time").select(name).collect()]


def test_observations_around_gaps(spark):
    rows = pod(spark, COUNTER, "x").withColumns({"before": previous_observation("x"), "after": next_observation("x")})
    assert column(rows, "before") == [None, None, 100, 100, 160, 190, 20]
    assert column(rows, "after") == [100, 100, 160, 160, 190, 20, None]


def test_counter_differences_fill_the_rows_before_them(spark):
    panel = derive_panel(pod(spark, COUNTER, *(m.metric for m in (CPU, MEMORY, REQUESTS, THREADS))))
    assert column(panel, CPU.metric) == [60, 60, 60, 60, 30, -170, None]
    assert column(panel, REQUESTS.metric) == [None, None, None, None, 30, -170, None]
    assert column(panel, "target_memory") == [20, None, None, None, None, None, None]


def test_lags_deltas_and_rolling_statistics(spark):
    rows = pod(spark, STEPS, *{*LAG_SOURCES.values(), *ROLLING_SOURCES.values()}).withColumns(lag_columns() | delta_columns() | rolling_columns())
    assert column(rows, "mem_lag_5") == [None] * 5 + [1, 3]
    assert column(rows, "thr_delta_1") == [None, 2, 2, 2, 2, 2, 20]
    assert column(rows, "req_delta_5") == [None] * 5 + [10, 28]
    assert column(rows, "cpu_mean") == [1, 2, 3, 4, 5, 6, 11]
    assert column(rows, "cpu_min") == [1, 1, 1, 1, 1, 1, 3]


def test_bytes_per_request(spark):
    requests = spark.createDataFrame([(9.0,), (0.0,), (-3.0,), (-1.0,), (None,)], "r double")
    assert [r[0] for r in requests.select(per_request(F.lit(1000.0), "r")).collect()] == [100, 1000, -500, None, None]


LABELS = [1, 1, 0, 0, 1, 0, 0, 0]


def test_exact_auc_counts_ties_half(spark):
    scores = [0.9, 0.8, 0.7, 0.6, 0.4, 0.4, 0.2, 0.1]
    found = E.auc_exact(spark.createDataFrame(list(zip(LABELS, scores)), "label int, score double")).first()
    assert tuple(found) == (pytest.approx(12.5 / 15), 3, 5)


def test_weighted_metrics(spark):
    rows = spark.createDataFrame(list(zip(LABELS, [1.0] * 4 + [0.0] * 4)), "label int, prediction double")
    found = E.weighted_metrics(E.confusion_counts(rows)).first()
    assert tuple(found) == (0.625, 0.65625, 0.625, pytest.approx(0.630952, abs=1e-6), 8)
