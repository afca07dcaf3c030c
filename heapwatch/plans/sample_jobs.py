"""Jobs over usable samples: collision resolution, the raw wide pivot,
collision and bucket reports, coverage, gaps and counter resets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.operators import quality
from heapwatch.operators.align import BUCKET_KEYS, PIVOT_NAMES, latest_per_component, metric_values, wide_metrics
from heapwatch.operators.clean import samples_of
from heapwatch.plans import sql_views as V
from heapwatch.sources.exports import read_exports
from heapwatch.spec import CPU, METRICS, REQUESTS


def usable_samples(spark: SparkSession, folder: str, specs=METRICS) -> DataFrame:
    """Usable samples of the exports in ``folder``, in long form."""
    exports = read_exports(spark, folder)
    return samples_of(exports, specs)


def latest_sample_per_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' latest sample per pod, component and bucket."""
    return latest_per_component(usable_samples(spark, folder)).select(
        "table_name", "pod_name", "start_time", "component", "sample_time", "value"
    )


LATEST_SAMPLE_PER_BUCKET_SQL = V.with_(V.samples_cte()) + "SELECT * FROM latest"


def metric_wide_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pod and bucket with the summed raw value of each metric."""
    latest = latest_per_component(usable_samples(spark, folder), BUCKET_KEYS)
    return wide_metrics(latest, PIVOT_NAMES).select(
        "pod_name", "start_time", "threads", "memory_bytes", "cpu_total", "requests_total"
    )


METRIC_WIDE_PIVOT_SQL = V.with_(V.samples_cte()) + """
SELECT pod_name, start_time,
  sum(CASE WHEN table_name = 'thread_export' THEN value END) AS threads,
  sum(CASE WHEN table_name = 'mem_export' THEN value END) AS memory_bytes,
  sum(CASE WHEN table_name = 'cpu_export' THEN value END) AS cpu_total,
  sum(CASE WHEN table_name = 'request_export' THEN value END) AS requests_total
FROM latest GROUP BY pod_name, start_time
"""


def bucket_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose bucket holds more than one distinct reading."""
    return quality.collisions(usable_samples(spark, folder))


BUCKET_COLLISIONS_SQL = V.with_(V.samples_cte()) + """
SELECT table_name, pod_name, start_time, component, count(*) AS samples,
  count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM samples GROUP BY ALL HAVING count(DISTINCT value) >= 2
"""


def bucket_sample_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples, series and distinct values per table, pod and bucket."""
    return quality.bucket_counts(usable_samples(spark, folder))


BUCKET_SAMPLE_COUNTS_SQL = V.with_(V.samples_cte()) + """
SELECT table_name, pod_name, start_time, count(*) AS samples,
  count(DISTINCT component) AS series, count(DISTINCT value) AS distinct_values
FROM samples GROUP BY ALL
"""


def sample_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per pod: lifetime in buckets and buckets with each metric and all four."""
    return quality.coverage(usable_samples(spark, folder))


SAMPLE_COVERAGE_SQL = V.with_(V.samples_cte()) + """, present AS (
  SELECT pod_name, start_time,
    max(CASE WHEN table_name = 'mem_export' THEN 1 ELSE 0 END) AS m,
    max(CASE WHEN table_name = 'thread_export' THEN 1 ELSE 0 END) AS t,
    max(CASE WHEN table_name = 'cpu_export' THEN 1 ELSE 0 END) AS c,
    max(CASE WHEN table_name = 'request_export' THEN 1 ELSE 0 END) AS r
  FROM samples GROUP BY pod_name, start_time)
SELECT pod_name, min(start_time) AS first_bucket, max(start_time) AS last_bucket,
  CAST((epoch(max(start_time)) - epoch(min(start_time))) / 120 + 1 AS BIGINT) AS span_buckets,
  CAST(sum(m) AS BIGINT) AS memory_buckets, CAST(sum(t) AS BIGINT) AS thread_buckets,
  CAST(sum(c) AS BIGINT) AS cpu_buckets, CAST(sum(r) AS BIGINT) AS request_buckets,
  count(*) FILTER (WHERE m + t + c + r = 4) AS complete_buckets
FROM present GROUP BY pod_name
"""


def gap_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing buckets inside each pod's series, per metric."""
    return quality.gaps(usable_samples(spark, folder))


GAP_REPORT_SQL = V.with_(V.samples_cte()) + """, present AS (
  SELECT DISTINCT table_name, pod_name, start_time FROM samples
), stepped AS (
  SELECT *, lag(start_time) OVER (PARTITION BY table_name, pod_name ORDER BY start_time) AS prev
  FROM present)
SELECT table_name, pod_name, prev + INTERVAL 120 SECOND AS gap_start,
  start_time - INTERVAL 120 SECOND AS gap_end,
  CAST((epoch(start_time) - epoch(prev)) / 120 - 1 AS BIGINT) AS missing_buckets
FROM stepped WHERE prev IS NOT NULL AND (epoch(start_time) - epoch(prev)) / 120 - 1 > 0
"""


def counter_resets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets where a pod's CPU or request counter fell since its previous bucket."""
    latest = latest_per_component(usable_samples(spark, folder, [CPU, REQUESTS]))
    return quality.resets(metric_values(latest))


COUNTER_RESETS_SQL = V.with_(V.samples_cte([CPU, REQUESTS])) + """, counters AS (
  SELECT table_name, pod_name, start_time, sum(value) AS value FROM latest GROUP BY ALL
), stepped AS (
  SELECT *, lag(value) OVER (PARTITION BY table_name, pod_name ORDER BY start_time) AS previous_value
  FROM counters)
SELECT table_name, pod_name, start_time, previous_value, value FROM stepped
WHERE value < previous_value
"""
