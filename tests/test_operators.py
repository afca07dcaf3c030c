"""Operators checked against brute-force Python over small made-up rows.

The rows include the awkward cases: tied scores, NULL scores and labels, a
class that is never predicted, NULL readings inside a series, and pods with
a single row.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from heapwatch.functions.columns import floor_to_bucket
from heapwatch.operators import evaluate as E
from heapwatch.operators import memory as M
from heapwatch.operators.clean import clean_samples
from heapwatch.operators.series import (
    counter_delta,
    lead_value,
    next_observation,
    previous_observation,
)
from heapwatch.plans.memory_jobs import distinct_pods_approx_job
from heapwatch.sources.exports import export_path, read_export
from heapwatch.spec import MEMORY

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def brute_auc(rows):
    pos = [s for s, y in rows if s is not None and y == 1]
    neg = [s for s, y in rows if s is not None and y == 0]
    if not pos or not neg:
        return None, len(pos), len(neg)
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg)), len(pos), len(neg)


def scored_df(spark, rows):
    return spark.createDataFrame(rows, "score double, label int")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_exact_equals_pair_count(spark, seed):
    rnd = random.Random(seed)
    # Scores on a coarse grid, so many ties; some NULL scores and labels.
    rows = [(rnd.randint(0, 30) / 10.0, rnd.randint(0, 1)) for _ in range(400)]
    rows += [(None, 1), (0.5, None), (None, None)]
    want, pos, neg = brute_auc(rows)
    got = E.auc_exact(scored_df(spark, rows), ranges=4).first()
    assert (got.positives, got.negatives) == (pos, neg)
    assert got.auc == pytest.approx(want, abs=1e-12)


def test_auc_exact_one_class_and_empty(spark):
    got = E.auc_exact(scored_df(spark, [(0.1, 1), (0.2, 1)])).first()
    assert got.auc is None and (got.positives, got.negatives) == (2, 0)
    got = E.auc_exact(scored_df(spark, [])).first()
    assert got.auc is None and (got.positives, got.negatives) == (0, 0)


def test_auc_binned_close_to_exact(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(5000):
        y = rnd.random() < 0.3
        rows.append((rnd.gauss(1.0 if y else 0.0, 1.0), int(y)))
    df = scored_df(spark, rows)
    exact = E.auc_exact(df).first()
    binned = E.auc_binned(df, bins=1000).first()
    assert (binned.positives, binned.negatives) == (exact.positives, exact.negatives)
    assert abs(binned.auc - exact.auc) < 0.01


def test_weighted_metrics_by_definition(spark):
    # Class 1 is never predicted: its precision counts as 0.
    pairs = [(0, 0)] * 7 + [(1, 0)] * 3
    df = spark.createDataFrame(pairs, "label int, prediction int")
    got = E.weighted_metrics(E.confusion_counts(df)).first()
    n = len(pairs)
    p0, r0 = 7 / 10, 7 / 7
    f0 = 2 * p0 * r0 / (p0 + r0)
    assert got.accuracy == pytest.approx(7 / n)
    assert got.weighted_precision == pytest.approx(0.7 * p0 + 0.3 * 0.0)
    assert got.weighted_recall == pytest.approx(0.7 * r0 + 0.3 * 0.0)
    assert got.weighted_f1 == pytest.approx(0.7 * f0)
    assert got.rows == n


def series_rows():
    # Two made-up pods; "a" has NULL readings inside and at both ends.
    a = [None, 10.0, None, None, 16.0, 15.0, None, 30.0, None]
    b = [5.0]
    rows = [("a", T0 + dt.timedelta(minutes=2 * i), v) for i, v in enumerate(a)]
    rows += [("b", T0 + dt.timedelta(minutes=2 * i), v) for i, v in enumerate(b)]
    return rows


def test_series_operators_by_loop(spark):
    rows = series_rows()
    df = spark.createDataFrame(rows, "pod_name string, start_time timestamp, v double")
    got = {
        (r.pod_name, r.start_time): r
        for r in df.select(
            "pod_name",
            "start_time",
            previous_observation("v").alias("prev"),
            next_observation("v").alias("next"),
            counter_delta("v").alias("delta"),
            lead_value("v", 2).alias("lead2"),
        ).collect()
    }
    for pod in ("a", "b"):
        series = sorted((t, v) for p, t, v in rows if p == pod)
        values = [v for _, v in series]
        for i, (t, v) in enumerate(series):
            before = [x for x in values[:i] if x is not None]
            after = [x for x in values[i:] if x is not None]
            r = got[(pod, t)]
            assert r.prev == (before[-1] if before else None)
            assert r.next == (after[0] if after else None)
            prior = values[i - 1] if i > 0 else None
            assert r.delta == (v - prior if v is not None and prior is not None else None)
            assert r.lead2 == (values[i + 2] if i + 2 < len(values) else None)


def test_breach_episodes_by_loop(spark):
    # Made-up memory rates per pod; a gap in the buckets splits a run.
    rates = {
        "a": [0.9, 0.85, None, 0.7, 0.8, 0.95, 0.81, 0.2],
        "b": [0.79, 0.8],
        "c": [0.1],
    }
    skip = {("a", 2)}
    rows = [
        (pod, T0 + dt.timedelta(minutes=2 * i), r)
        for pod, rs in rates.items()
        for i, r in enumerate(rs)
        if (pod, i) not in skip
    ]
    df = spark.createDataFrame(rows, "pod_name string, start_time timestamp, memory_rate double")
    got = sorted(
        (r.pod_name, r.episode_start, r.episode_end, r.buckets)
        for r in M.breach_episodes(df).collect()
    )
    want = []
    for pod, rs in rates.items():
        run = []
        for i, r in enumerate(rs + [None]):
            if (pod, i) not in skip and r is not None and r >= 0.8:
                run.append(i)
                continue
            if run:
                want.append((pod, T0 + dt.timedelta(minutes=2 * run[0]),
                             T0 + dt.timedelta(minutes=2 * run[-1]), len(run)))
            run = []
    assert got == sorted(want)


def test_rate_quantiles_exact_on_small_input(spark):
    rnd = random.Random(9)
    rows = [("p", T0, rnd.random()) for _ in range(101)] + [("q", T0, 0.5)]
    df = spark.createDataFrame(rows, "pod_name string, start_time timestamp, memory_rate double")
    got = {r.pod_name: r for r in M.rate_quantiles(df).collect()}
    values = sorted(v for p, _, v in rows if p == "p")
    for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        # The smallest value with at least q of the rows at or below it.
        k = max(0, math.ceil(q * len(values)) - 1)
        assert getattr(got["p"], name) == pytest.approx(values[k])
        assert getattr(got["q"], name) == 0.5


def test_distinct_pods_approx_near_exact(spark, small_dir):
    samples = clean_samples(read_export(spark, export_path(small_dir, MEMORY.table)), MEMORY)
    exact = {
        r.hour: r.pods
        for r in samples.groupBy(floor_to_bucket("sample_time", 3600).alias("hour"))
        .agg(F.count_distinct("pod_name").alias("pods"))
        .collect()
    }
    approx = {r.hour: r.pods for r in distinct_pods_approx_job(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for hour, n in exact.items():
        assert abs(approx[hour] - n) <= max(1, 0.05 * n)
