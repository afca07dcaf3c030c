"""Jobs over real pods, told apart by cluster, namespace and name: restarts, how long
pods run until memory fills up, and what each tenant uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.operators.align import BUCKET_KEYS, wide_metrics
from heapwatch.operators.clean import sample_filter
from heapwatch.operators.memory import by_real_pod, real_pod_columns
from heapwatch.operators.restarts import lives, restarts, survival_curve
from heapwatch.operators.usage import daily_usage
from heapwatch.plans import sql_views as V
from heapwatch.plans.panel import latest_samples
from heapwatch.sources.exports import export_path, read_export
from heapwatch.spec import CPU, ENTITY, MEMORY, REQUESTS


def real_pod_exports(spark: SparkSession, folder: str, specs) -> dict[str, DataFrame]:
    return {s.table: by_real_pod(read_export(spark, export_path(folder, s.table))) for s in specs}


def memory_and_cpu(exports: dict[str, DataFrame]) -> DataFrame:
    """One row per real pod and bucket with its memory and CPU counter."""
    return wide_metrics(latest_samples(exports, [MEMORY, CPU], BUCKET_KEYS), {s.table: s.metric for s in (MEMORY, CPU)})


def restarts_under_pressure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pod restarts with the memory use just before each: which of them followed memory
    pressure."""
    return real_pod_columns(restarts(memory_and_cpu(real_pod_exports(spark, folder, [MEMORY, CPU]))))


_RESTARTS_CTE = V.real_pod_cte([MEMORY, CPU]) + """, memory AS (
  SELECT pod_name, start_time, sum(value) / 12884901888 AS memory_rate
  FROM latest WHERE table_name = 'mem_export' GROUP BY ALL
), counters AS (
  SELECT pod_name, start_time, value, lag(value) OVER w AS before, lag(start_time) OVER w AS last_seen
  FROM latest WHERE table_name = 'cpu_export' WINDOW w AS (PARTITION BY pod_name ORDER BY start_time)
), restarts AS (SELECT * FROM counters WHERE value < before)"""

RESTARTS_UNDER_PRESSURE_SQL = V.with_(_RESTARTS_CTE) + """
SELECT split_part(r.pod_name, chr(31), 1) AS cluster, split_part(r.pod_name, chr(31), 2) AS namespace,
  split_part(r.pod_name, chr(31), 3) AS pod_name, r.start_time AS restart_time, r.last_seen,
  m.memory_rate, m.memory_rate >= 0.8 AS under_pressure
FROM restarts r ASOF LEFT JOIN memory m ON r.pod_name = m.pod_name AND m.start_time <= r.last_seen
"""


def time_to_breach_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, the share of pods that still run below the memory threshold at each
    age, to time planned restarts. The application is the pod's top-level controller."""
    exports = real_pod_exports(spark, folder, [MEMORY, CPU])
    owner = exports[MEMORY.table].where(sample_filter(MEMORY)).groupBy(F.col("metric_pod").alias(ENTITY))
    owners = owner.agg(F.max("metric_top_level_controller_name").alias("controller_name"))
    owned = lives(memory_and_cpu(exports)).join(owners, ENTITY)
    return survival_curve(owned, "controller_name").withColumnRenamed("age", "age_buckets")


TIME_TO_BREACH_CURVE_SQL = V.with_(_RESTARTS_CTE) + f""", owners AS (
  SELECT {V.REAL_POD_EXPR} AS pod_name, max(metric_top_level_controller_name) AS controller_name
  FROM mem_export
  WHERE {V.metric_name()} = 'jvm_memory_used_bytes' AND start_time IS NOT NULL
    AND sample_value IS NOT NULL AND NOT isnan(sample_value)
  GROUP BY ALL
), aged AS (
  SELECT m.*, (SELECT count(*) FROM restarts r WHERE r.pod_name = m.pod_name AND r.start_time <= m.start_time) AS life
  FROM memory m
), lives AS (
  SELECT pod_name, life, min(start_time) AS born, max(start_time) AS seen,
    min(start_time) FILTER (WHERE memory_rate >= 0.8) AS breach
  FROM aged GROUP BY ALL
), ends AS (
  SELECT controller_name, breach IS NOT NULL AS breached,
    CAST((epoch(coalesce(breach, seen)) - epoch(born)) / 120 AS BIGINT) AS age
  FROM lives JOIN owners USING (pod_name)
), steps AS (
  SELECT e.controller_name, e.age, count(*) AS breached,
    (SELECT count(*) FROM ends x WHERE x.controller_name IS NOT DISTINCT FROM e.controller_name AND x.age >= e.age) AS at_risk
  FROM ends e WHERE e.breached GROUP BY ALL
)
SELECT controller_name, age AS age_buckets, at_risk, breached,
  (SELECT product(1 - x.breached / x.at_risk) FROM steps x
   WHERE x.controller_name IS NOT DISTINCT FROM s.controller_name AND x.age <= s.age) AS unbreached_share
FROM steps s
"""


def namespace_usage_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each cluster and namespace used each day: CPU seconds, memory GiB-hours and
    requests, right across restarts. Request samples without a connector are left out."""
    exports = real_pod_exports(spark, folder, [MEMORY, CPU, REQUESTS])
    exports[REQUESTS.table] = exports[REQUESTS.table].where("metric_connector is not null")
    pods = real_pod_columns(daily_usage(latest_samples(exports, [MEMORY, CPU, REQUESTS])))
    return pods.groupBy("usage_day", "cluster", "namespace").agg(*(F.sum(c).alias(c) for c in ("cpu_seconds", "memory_gib_hours", "requests")))


_WITH_CONNECTOR = V.real_pod_cte([MEMORY, CPU, REQUESTS]).replace("FROM request_export WHERE", "FROM request_export WHERE metric_connector IS NOT NULL AND")

NAMESPACE_USAGE_DAILY_SQL = V.with_(_WITH_CONNECTOR) + """, steps AS (
  SELECT *, lag(value) OVER (PARTITION BY table_name, pod_name, component ORDER BY start_time) AS before FROM latest
)
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS usage_day, split_part(pod_name, chr(31), 1) AS cluster,
  split_part(pod_name, chr(31), 2) AS namespace,
  coalesce(sum(CASE WHEN value < before THEN value ELSE value - before END) FILTER (WHERE table_name = 'cpu_export'), 0) AS cpu_seconds,
  coalesce(sum(value / 1073741824 / 30) FILTER (WHERE table_name = 'mem_export'), 0) AS memory_gib_hours,
  coalesce(sum(CASE WHEN value < before THEN value ELSE value - before END) FILTER (WHERE table_name = 'request_export'), 0) AS requests
FROM steps GROUP BY ALL
"""
