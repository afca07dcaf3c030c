"""Metric specifications, capacities and column names.

A monitoring export is one table per metric. Each :class:`MetricSpec` names
the metric path segment that identifies its rows, the panel column it
becomes, whether it is a gauge (a level) or a counter (a running total that
is differenced before use), and the columns that tell its components apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Memory capacity of a JVM pod, 12 GiB.
MEMORY_CAPACITY_BYTES = 12 * 1024**3
# CPU capacity of a bucket in CPU seconds, 12 * 60 * 10.
CPU_CAPACITY_SECONDS = 12 * 60 * 10
# Size of the Tomcat thread pool.
THREAD_POOL_SIZE = 200
# Memory rate at or above which a bucket is a breach.
BREACH_THRESHOLD = 0.8
# Width of a time bucket.
BUCKET_SECONDS = 120
# Rows ahead of the memory target, and depth of lags, deltas and rolling frames.
TARGET_HORIZON = 5
LAGS = 5

# The literal that marks a header line left inside concatenated export files.
HEADER_MARKER = "metric_type"

# Descriptive export columns that the ingest step drops.
EXPORT_METADATA_COLUMNS = (
    "metric_kind",
    "value_type",
    "resource_type",
    "end_time",
    "metric_top_level_controller_name",
    "metric_top_level_controller_type",
    "resource_cluster",
    "resource_instance",
    "resource_job",
    "resource_location",
    "resource_namespace",
    "resource_project_id",
)


@dataclass(frozen=True)
class MetricSpec:
    """One exported metric.

    ``table`` is the export table's name, ``metric`` the second-to-last path
    segment of ``metric_type`` that its rows carry, ``kind`` is ``"gauge"`` or
    ``"counter"`` and ``components`` lists the columns whose values tell the
    series of one pod apart (memory pools, connectors).
    """

    table: str
    metric: str
    short_name: str
    kind: str
    components: tuple[str, ...] = field(default_factory=tuple)


MEMORY = MetricSpec(
    "mem_export", "jvm_memory_used_bytes", "mem_bytes", "gauge", ("metric_area", "metric_id")
)
THREADS = MetricSpec(
    "thread_export",
    "catalina_threadpool_currentthreadsbusy",
    "threads_busy",
    "gauge",
    ("metric_connector",),
)
CPU = MetricSpec("cpu_export", "process_cpu_seconds_total", "cpu_seconds", "counter")
REQUESTS = MetricSpec(
    "request_export",
    "catalina_globalrequestprocessor_requestcount",
    "request_count",
    "counter",
    ("metric_connector",),
)

# The four metrics, in the column order of the panel (threads, memory, CPU, requests).
METRICS: tuple[MetricSpec, ...] = (THREADS, MEMORY, CPU, REQUESTS)
BY_TABLE = {m.table: m for m in METRICS}
BY_METRIC = {m.metric: m for m in METRICS}


@dataclass(frozen=True)
class PanelConfig:
    """Capacities and window depths of the panel and its features."""

    memory_capacity: float = MEMORY_CAPACITY_BYTES
    cpu_capacity: float = CPU_CAPACITY_SECONDS
    thread_capacity: float = THREAD_POOL_SIZE
    threshold: float = BREACH_THRESHOLD
    horizon: int = TARGET_HORIZON
    lags: int = LAGS
    bucket_seconds: int = BUCKET_SECONDS


DEFAULT_CONFIG = PanelConfig()

ENTITY = "pod_name"
TIME = "start_time"

PANEL_COLUMNS = (
    "start_time",
    "pod_name",
    THREADS.metric,
    MEMORY.metric,
    CPU.metric,
    REQUESTS.metric,
    "cpu_rate",
    "target_memory",
    "memory_rate",
    "target_memory_rate",
    "threshold_passed",
)

PANEL_DDL = (
    "start_time TIMESTAMP, pod_name STRING, "
    "catalina_threadpool_currentthreadsbusy DOUBLE, jvm_memory_used_bytes DOUBLE, "
    "process_cpu_seconds_total DOUBLE, catalina_globalrequestprocessor_requestcount DOUBLE, "
    "cpu_rate DOUBLE, target_memory DOUBLE, memory_rate DOUBLE, target_memory_rate DOUBLE, "
    "threshold_passed BOOLEAN"
)

# Short names of the four panel metrics, used by the training features.
SHORT_NAMES = {m.metric: m.short_name for m in METRICS}

# Feature prefixes and the panel column each one lags and differences.
LAG_SOURCES = {
    "mem": "memory_rate",
    "cpu": "cpu_rate",
    "req": "request_count",
    "thr": "threads_rate",
}
# Rolling statistics use the raw quantity for mem and cpu.
ROLLING_SOURCES = {
    "mem": "mem_bytes",
    "cpu": "cpu_seconds",
    "req": "request_count",
    "thr": "threads_rate",
}


def feature_columns(lags: int = LAGS) -> list[str]:
    """The model's feature slots in their fixed order (52 for five lags)."""
    prefixes = list(LAG_SOURCES)
    return (
        [
            "memory_rate",
            "cpu_rate",
            "request_count",
            "threads_rate",
            "mem_mean",
            "mem_max",
            "mem_min",
            "cpu_mean",
            "req_mean",
            "thr_mean",
            "mem_per_req",
            "cpu_per_req",
        ]
        + [f"{p}_lag_{i}" for p in prefixes for i in range(1, lags + 1)]
        + [f"{p}_delta_{i}" for p in prefixes for i in range(1, lags + 1)]
    )
