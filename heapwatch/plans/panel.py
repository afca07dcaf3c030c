"""From four raw metric exports to the per-pod panel of 2-minute buckets.

Plan shape: usable samples of the four exports are unioned in long form;
each series keeps its latest sample per bucket;
components are summed into one wide row per pod and bucket; and one window
stage per pod adds counter deltas, the backfilled CPU difference and the
memory target five rows ahead. Two exchanges in total: one of the samples by pod
and bucket, shared by the collision aggregate and the pivot, and one of the wide
rows by pod, shared by every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.functions.columns import utilization
from heapwatch.operators.align import BUCKET_KEYS, SERIES_KEYS, latest_per_component, metric_values, wide_metrics
from heapwatch.operators.clean import samples_of
from heapwatch.operators.series import counter_delta, lead_value, next_observation, previous_observation
from heapwatch.spec import (
    CPU,
    DEFAULT_CONFIG,
    ENTITY,
    MEMORY,
    METRICS,
    PANEL_COLUMNS,
    REQUESTS,
    THREADS,
    TIME,
    PanelConfig,
)


def latest_samples(exports: dict[str, DataFrame], specs=METRICS, by: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Each series' latest sample per pod, component and bucket."""
    return latest_per_component(samples_of(exports, specs), by)


def raw_panel(latest: DataFrame) -> DataFrame:
    """One row per pod and bucket with the summed raw value of each metric."""
    return wide_metrics(latest, {m.table: m.metric for m in METRICS})


def derive_panel(wide: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counter deltas, utilisation rates, the memory target and the breach flag.

    CPU becomes its difference from the previous observation, then every row
    takes the first difference at or after it, so gap rows and a pod's first
    row copy the next difference. Requests become the plain difference from
    the row before. The memory target is the memory ``config.horizon`` rows
    ahead.
    """
    cpu, req, mem, thr = CPU.metric, REQUESTS.metric, MEMORY.metric, THREADS.metric
    forward = wide.select(
        F.col(TIME),
        F.col(ENTITY),
        F.col(thr),
        F.col(mem),
        F.col(cpu),
        counter_delta(req).alias(req),
        lead_value(mem, config.horizon).alias("target_memory"),
        previous_observation(cpu).alias("_prev_cpu"),
    )
    diffed = forward.withColumn("_cpu_diff", F.col(cpu) - F.col("_prev_cpu"))
    filled = diffed.withColumn(cpu, next_observation("_cpu_diff"))
    return filled.select(
        TIME,
        ENTITY,
        thr,
        mem,
        cpu,
        req,
        utilization(cpu, config.cpu_capacity).alias("cpu_rate"),
        "target_memory",
        utilization(mem, config.memory_capacity).alias("memory_rate"),
        utilization("target_memory", config.memory_capacity).alias("target_memory_rate"),
        (utilization(mem, config.memory_capacity) >= F.lit(config.threshold)).alias(
            "threshold_passed"
        ),
    ).select(*PANEL_COLUMNS)


def build_panel(exports: dict[str, DataFrame], config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 11-column panel from the four raw exports, keyed by table name."""
    return derive_panel(raw_panel(latest_samples(exports, by=BUCKET_KEYS)), config)


def memory_by_bucket(mem_export: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Summed JVM memory per pod and bucket: ``pod_name, start_time,
    jvm_memory_used_bytes, memory_rate``. Buckets without memory are absent."""
    latest = latest_samples({MEMORY.table: mem_export}, [MEMORY])
    return metric_values(latest).select(
        ENTITY,
        TIME,
        F.col("value").alias(MEMORY.metric),
        utilization("value", config.memory_capacity).alias("memory_rate"),
    )


def flag_threshold(df: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``threshold_passed``: ``memory_rate >= threshold``, NULL when memory is."""
    return df.withColumn("threshold_passed", F.col("memory_rate") >= F.lit(config.threshold))


def filter_breaches(df: DataFrame) -> DataFrame:
    """Keep rows at or over the threshold; false and NULL flags are dropped."""
    return df.where(F.col("threshold_passed"))
