"""Aligning metrics on (pod, bucket): collision resolution, component sums,
the wide pivot, and the full outer join in which repeated keys multiply."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.spec import CPU, ENTITY, MEMORY, METRICS, REQUESTS, THREADS, TIME, MetricSpec

SERIES_KEYS = ("table_name", "pod_name", "start_time", "component")
BUCKET_KEYS = (ENTITY, TIME)


def latest_per_component(samples: DataFrame, by: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Resolve bucket collisions: each series keeps its latest sample per bucket,
    ties going to the larger value.

    Samples are dealt out by series and bucket first, or by fewer of these columns if
    ``by`` says so, for what follows to find its rows together. Few buckets hold a second sample,
    so combining them before the shuffle would save little, and Spark would have to sort
    all samples of an input split for it. The result is idempotent under re-aggregation,
    which the incremental stores rely on.
    """
    return (
        samples.repartition(*by)
        .groupBy(*SERIES_KEYS)
        .agg(F.max(F.struct("sample_time", "value")).alias("_latest"))
        .select(*SERIES_KEYS, F.col("_latest.sample_time"), F.col("_latest.value"))
    )


def metric_values(latest: DataFrame) -> DataFrame:
    """Sum the components of each metric per (table, pod, bucket)."""
    return latest.groupBy("table_name", ENTITY, TIME).agg(F.sum("value").alias("value"))


def wide_metrics(latest: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """One row per pod and bucket with any metric, each metric the sum of its
    components' latest values (NULL when it has none).

    ``latest`` must come from :func:`latest_per_component`. Dealt out by ``BUCKET_KEYS``
    there, it is not shuffled again: windows that follow move the few wide rows, not
    every component.
    """
    names = names or {m.table: m.metric for m in METRICS}
    return latest.groupBy(ENTITY, TIME).agg(
        *[
            F.sum(F.when(F.col("table_name") == F.lit(table), F.col("value"))).alias(out)
            for table, out in names.items()
        ]
    )


# Column names of the raw wide pivot.
PIVOT_NAMES = {
    THREADS.table: "threads",
    MEMORY.table: "memory_bytes",
    CPU.table: "cpu_total",
    REQUESTS.table: "requests_total",
}


def sum_memory_components(cleaned: DataFrame) -> DataFrame:
    """Memory over raw readings: after de-duplication, sum ``sample_value``
    per (start_time, metric_pod, metric_type). Two distinct readings in one
    bucket both count; NULL keys form their own groups; NaN propagates."""
    return cleaned.groupBy("start_time", "metric_pod", "metric_type").agg(
        F.sum("sample_value").alias("sample_value")
    )


def metric_to_column(df: DataFrame, spec: MetricSpec, value: str = "sample_value") -> DataFrame:
    """Reshape a one-metric table to ``(start_time, pod_name, <metric name>)``."""
    return df.select(
        F.col("start_time"), F.col("metric_pod").alias(ENTITY), F.col(value).alias(spec.metric)
    )


def align_full_outer(frames: list[DataFrame]) -> DataFrame:
    """Full outer equi-join of metric columns on (start_time, pod_name), in order.

    Keys take the first non-NULL side, absent metrics are NULL, k and m rows
    with one key give k*m rows, and NULL keys never match. For unique keys
    :func:`wide_metrics` gives the same rows with one aggregate.
    """
    return reduce(lambda a, b: a.join(b, on=[TIME, ENTITY], how="full"), frames)
