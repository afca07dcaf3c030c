"""Restarts, lives and usage of pods on small series that are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from heapwatch.operators.memory import by_real_pod, pool_growth, real_pod_columns
from heapwatch.operators.restarts import lives, restarts, survival_curve
from heapwatch.operators.usage import daily_usage
from heapwatch.plans.pod_jobs import memory_and_cpu
from heapwatch.spec import CPU, MEMORY

LIMIT = 12 * 2**30


def at(minute: int) -> datetime:
    return datetime(2024, 3, 4, minute // 60, minute % 60)


def export(spark, metric: str, rows: list[tuple]):
    """Rows of cluster, namespace, minute and value of pods that are all called web-0."""
    return spark.createDataFrame(
        [(f"x/{metric}/kind", at(minute), "web-0", cluster, namespace, "heap", "old", float(value)) for cluster, namespace, minute, value in rows],
        "metric_type string, start_time timestamp, metric_pod string, resource_cluster string, resource_namespace string, metric_area string, metric_id string, sample_value double",
    )


def test_pods_of_one_name_restart_on_their_own(spark):
    # "shop" restarts at minute 10, after a pause, and at 14, when no memory is read any more.
    # "bank" only ever grows, but its counter is lower than that of "shop".
    cpu = [("c", "shop", 0, 500), ("c", "shop", 4, 600), ("c", "shop", 10, 3), ("c", "shop", 12, 9), ("c", "shop", 14, 1)]
    cpu += [("c", "bank", m, m) for m in range(1, 20, 2)] + [("d", "shop", 2, 7), ("d", "shop", 4, 5), (None, "shop", 6, 1)]
    memory = [("c", "shop", 2, 0.9 * LIMIT), ("c", "shop", 6, 0.2 * LIMIT), ("c", "bank", 4, 0.1 * LIMIT), ("d", "shop", 4, 0.95 * LIMIT)]
    exports = {t: by_real_pod(export(spark, m, rows)) for t, m, rows in ((CPU.table, CPU.metric, cpu), (MEMORY.table, MEMORY.metric, memory))}
    found = real_pod_columns(restarts(memory_and_cpu(exports))).orderBy("cluster", "restart_time").collect()
    assert [tuple(r) for r in found] == [
        ("c", "shop", "web-0", at(10), at(4), pytest.approx(0.9), True),
        ("c", "shop", "web-0", at(14), at(12), pytest.approx(0.2), False),
        ("d", "shop", "web-0", at(4), at(2), None, None),
    ]


def test_lives_end_at_a_breach_or_a_restart(spark):
    rates = {0: 0.1, 2: 0.5, 4: 0.9, 6: 0.95, 8: 0.2, 10: 0.3, 12: None, 14: 0.8}
    counter = {0: 5, 2: 6, 4: None, 6: 9, 8: 1, 10: 2, 12: 0, 14: 3}
    rows = [("p", at(m), None if r is None else r * LIMIT, None if counter[m] is None else float(counter[m])) for m, r in rates.items()]
    wide = spark.createDataFrame(rows, f"pod_name string, start_time timestamp, {MEMORY.metric} double, {CPU.metric} double")
    assert sorted((r.age, r.breached) for r in lives(wide).collect()) == [(0, True), (1, False), (2, True)]


def test_survival_counts_lives_only_while_they_are_seen(spark):
    rows = [("a", 1, True), ("a", 1, True), ("a", 2, False), ("a", 4, True), ("a", 9, False), (None, 3, True), ("b", 5, False)]
    curve = survival_curve(spark.createDataFrame(rows, "app string, age long, breached boolean"), "app").collect()
    assert sorted(((r.app or "", *r[1:]) for r in curve)) == [("", 3, 1, 1, 0.0), ("a", 1, 5, 2, pytest.approx(0.6)), ("a", 4, 2, 1, pytest.approx(0.3))]


def test_usage_across_a_restart_and_midnight(spark):
    def sample(table: str, component: str, minute: int, value: float):
        return (table, "p", datetime(2024, 3, 4 + minute // 1440, minute % 1440 // 60, minute % 60), component, value)

    rows = [sample("cpu_export", "", m, v) for m, v in ((1436, 10), (1438, 14), (1440, 3), (1450, 5))]
    rows += [sample("request_export", c, m, v) for c, m, v in (("a", 1438, 100), ("b", 1438, 5), ("a", 1440, 101), ("b", 1440, 9))]
    rows += [sample("mem_export", c, 1438, 15 * 2**30) for c in ("old", "new")]
    latest = spark.createDataFrame([(*r[:4], float(r[4])) for r in rows], "table_name string, pod_name string, start_time timestamp, component string, value double")
    found = daily_usage(latest).orderBy("usage_day").select("usage_day", *(F.round(c, 9) for c in ("cpu_seconds", "memory_gib_hours", "requests"))).collect()
    assert [tuple(r) for r in found] == [(date(2024, 3, 4), 4.0, 1.0, 0.0), (date(2024, 3, 5), 5.0, 0.0, 5.0)]


def test_pools_that_grew_before_a_breach(spark):
    # Pools by minute in GiB, made up for the test. The pod pauses before minute 20; the second
    # episode comes after a gap of one bucket.
    series = {("heap", "old"): {0: 1, 2: 1, 4: 2, 6: 3, 8: 4, 20: 9, 22: 9, 26: 9}, ("heap", None): {2: 0.5, 20: 1, 26: 0.25}, ("heap", ""): {0: 0.25, 20: 0.5, 26: 1}}
    rows = [("x/jvm_memory_used_bytes/gauge", at(m), "p", area, name, gib * 2.0**30) for (area, name), its in series.items() for m, gib in its.items()]
    # An earlier reading of a bucket doesn't count, nor does another metric.
    rows += [("x/jvm_memory_used_bytes/gauge", at(21), "q", "heap", "old", 11.0 * 2**30), ("x/jvm_memory_committed_bytes/gauge", at(2), "p", "heap", "old", 12.0 * 2**30)]
    export = spark.createDataFrame(rows, "metric_type string, start_time timestamp, metric_pod string, metric_area string, metric_id string, sample_value double")
    found = {(r.pod_name, r.episode_start.minute, r.metric_id): (r.pool_bytes / 2**30, r.growth_bytes and r.growth_bytes / 2**30) for r in pool_growth(export).collect()}
    assert found == {
        ("p", 20, "old"): (9, 8), ("p", 20, None): (1, None), ("p", 20, ""): (0.5, 0.25),
        ("p", 26, "old"): (9, 7), ("p", 26, None): (0.25, None), ("p", 26, ""): (1, None),
        ("q", 20, "old"): (11, None),
    }
