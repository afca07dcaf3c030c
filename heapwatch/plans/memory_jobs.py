"""Jobs over summed memory per pod and bucket: threshold flags, breaches,
episodes, per-pod summaries, fleet totals, quantiles, histogram and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.functions.columns import floor_to_bucket
from heapwatch.operators import memory as M
from heapwatch.operators.clean import clean_samples, sample_filter
from heapwatch.plans import sql_views as V
from heapwatch.plans.panel import filter_breaches, flag_threshold, memory_by_bucket
from heapwatch.sources.exports import export_path, read_export
from heapwatch.spec import MEMORY


def memory_of(spark: SparkSession, folder: str) -> DataFrame:
    """Summed JVM memory and its rate per pod and bucket."""
    return memory_by_bucket(read_export(spark, export_path(folder, MEMORY.table)))


def memory_threshold_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pod bucket with memory, flagged when at or above 80% of 12 GiB."""
    return flag_threshold(memory_of(spark, folder))


MEMORY_THRESHOLD_FLAGS_SQL = V.with_(V.memory_cte()) + (
    "SELECT pod_name, start_time, jvm_memory_used_bytes, memory_rate, "
    "memory_rate >= 0.8 AS threshold_passed FROM memory"
)


def memory_breaches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which pods were at or above 80% of their memory limit, and when."""
    flagged = flag_threshold(memory_of(spark, folder))
    return filter_breaches(flagged).drop("threshold_passed")


MEMORY_BREACHES_SQL = V.with_(V.memory_cte()) + (
    "SELECT pod_name, start_time, jvm_memory_used_bytes, memory_rate FROM memory "
    "WHERE memory_rate >= 0.8"
)


def breach_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive breach buckets per pod with length and peak."""
    return M.breach_episodes(memory_of(spark, folder))


BREACH_EPISODES_SQL = V.with_(V.memory_cte()) + """, runs AS (
  SELECT *, epoch(start_time) / 120 - row_number() OVER (PARTITION BY pod_name ORDER BY start_time) AS run
  FROM memory WHERE memory_rate >= 0.8)
SELECT pod_name, min(start_time) AS episode_start, max(start_time) AS episode_end,
  count(*) AS buckets, max(memory_rate) AS peak_memory_rate
FROM runs GROUP BY pod_name, run
"""


def breach_pool_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which memory pools filled up before each breach episode: a heap leak, classes and
    code, or short-lived memory."""
    return M.pool_growth(read_export(spark, export_path(folder, MEMORY.table)))


BREACH_POOL_GROWTH_SQL = f"""
WITH pools AS (
  SELECT metric_pod AS pod_name, {V.bucket()} AS bucket, metric_area, metric_id, arg_max(sample_value, (start_time, sample_value)) AS pool_bytes
  FROM mem_export
  WHERE {V.metric_name()} = 'jvm_memory_used_bytes' AND metric_pod IS NOT NULL AND start_time IS NOT NULL
    AND sample_value IS NOT NULL AND NOT isnan(sample_value)
  GROUP BY ALL
), buckets AS (
  SELECT pod_name, bucket, sum(pool_bytes) / 12884901888 >= 0.8 AS breach,
    row_number() OVER (PARTITION BY pod_name ORDER BY bucket) AS place
  FROM pools GROUP BY pod_name, bucket
), starts AS (
  SELECT * FROM buckets b WHERE breach AND NOT EXISTS (
    FROM buckets x WHERE x.pod_name = b.pod_name AND x.breach AND x.bucket = b.bucket - INTERVAL 2 MINUTE)
), earlier AS (
  SELECT b.place + 5 AS place, p.* FROM buckets b JOIN pools p USING (pod_name, bucket)
)
SELECT s.pod_name, s.bucket AS episode_start, p.metric_area, p.metric_id, p.pool_bytes, p.pool_bytes - e.pool_bytes AS growth_bytes
FROM starts s JOIN pools p USING (pod_name, bucket)
LEFT JOIN earlier e ON e.pod_name = s.pod_name AND e.place = s.place
  AND e.metric_area IS NOT DISTINCT FROM p.metric_area AND e.metric_id IS NOT DISTINCT FROM p.metric_id
"""


def pod_breach_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per pod: buckets observed and in breach, share, first and last breach, peak."""
    return M.pod_breach_summary(memory_of(spark, folder))


POD_BREACH_SUMMARY_SQL = V.with_(V.memory_cte()) + """
SELECT pod_name, count(*) AS memory_buckets,
  count(*) FILTER (WHERE memory_rate >= 0.8) AS breach_buckets,
  (count(*) FILTER (WHERE memory_rate >= 0.8)) / count(*) AS breach_share,
  min(start_time) FILTER (WHERE memory_rate >= 0.8) AS first_breach,
  max(start_time) FILTER (WHERE memory_rate >= 0.8) AS last_breach,
  max(memory_rate) AS peak_memory_rate
FROM memory GROUP BY pod_name
"""


def top_pods_by_memory_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pods with the highest peak memory rate."""
    return M.top_pods_by_peak(memory_of(spark, folder), 10)


TOP_PODS_BY_MEMORY_SQL = V.with_(V.memory_cte()) + """, peaks AS (
  SELECT pod_name, max(memory_rate) AS peak_memory_rate FROM memory GROUP BY pod_name)
SELECT CAST(row_number() OVER (ORDER BY peak_memory_rate DESC, pod_name) AS INTEGER) AS rank,
  pod_name, peak_memory_rate
FROM peaks ORDER BY peak_memory_rate DESC, pod_name LIMIT 10
"""


def fleet_memory_by_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide memory per bucket: pods, total bytes, mean rate, pods in breach."""
    return M.fleet_by_bucket(memory_of(spark, folder))


FLEET_MEMORY_BY_BUCKET_SQL = V.with_(V.memory_cte()) + """
SELECT start_time, count(*) AS pods, sum(jvm_memory_used_bytes) AS total_bytes,
  avg(memory_rate) AS mean_memory_rate,
  count(*) FILTER (WHERE memory_rate >= 0.8) AS breached_pods
FROM memory GROUP BY start_time
"""


def memory_rate_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of memory rate per pod."""
    return M.rate_quantiles(memory_of(spark, folder))


def distinct_pods_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct pods reporting memory per UTC hour.

    HyperLogLog++ sketches merge map-side, so a hot hour costs no more than
    any other.
    """
    samples = clean_samples(read_export(spark, export_path(folder, MEMORY.table)), MEMORY)
    return samples.groupBy(floor_to_bucket("sample_time", 3600).alias("hour")).agg(
        F.approx_count_distinct("pod_name", rsd=0.01).alias("pods")
    )


def memory_rate_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pod buckets per tenth of memory utilisation."""
    return M.rate_histogram(memory_of(spark, folder))


MEMORY_RATE_HISTOGRAM_SQL = V.with_(V.memory_cte()) + """
SELECT CAST(least(floor(memory_rate * 10), 10) AS INTEGER) AS bin, count(*) AS pod_buckets
FROM memory GROUP BY ALL
"""


def memory_growth_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares slope of memory rate per hour, per pod with three buckets."""
    return M.growth_trend(memory_of(spark, folder))


MEMORY_GROWTH_TREND_SQL = V.with_(V.memory_cte()) + """
SELECT pod_name, count(*) AS n,
  regr_slope(memory_rate, epoch_us(start_time) / 3600000000.0) AS slope_per_hour
FROM memory GROUP BY pod_name HAVING count(*) >= 3
"""


def controller_memory_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory pressure per owning workload (namespace, controller type and
    name): which deployments and stateful sets run out of memory, on how many
    pods and how often. Pods of other clusters or namespaces that share a name are pods
    of their own. Owners come from the usable memory samples."""
    export = M.by_real_pod(read_export(spark, export_path(folder, MEMORY.table)))
    owners = M.pod_owners(export.where(sample_filter(MEMORY)))
    return M.owner_rollup(memory_by_bucket(export), owners)


CONTROLLER_MEMORY_ROLLUP_SQL = V.with_(V.real_pod_memory_cte()) + f""", owners AS (
  SELECT pod_name, nullif(ns, '') AS resource_namespace,
    nullif(ct, '') AS metric_top_level_controller_type,
    nullif(cn, '') AS metric_top_level_controller_name
  FROM (
    SELECT {V.REAL_POD_EXPR} AS pod_name, coalesce(resource_namespace, '') AS ns,
      coalesce(metric_top_level_controller_type, '') AS ct,
      coalesce(metric_top_level_controller_name, '') AS cn,
      row_number() OVER (PARTITION BY {V.REAL_POD_EXPR} ORDER BY ns DESC, ct DESC, cn DESC) AS rn
    FROM mem_export
    WHERE {V.metric_name()} = 'jvm_memory_used_bytes' AND {V.REAL_POD_EXPR} IS NOT NULL
      AND start_time IS NOT NULL AND sample_value IS NOT NULL AND NOT isnan(sample_value)
  ) WHERE rn = 1
), per_pod AS (
  SELECT pod_name, count(*) AS buckets, count(*) FILTER (WHERE memory_rate >= 0.8) AS breaches,
    max(memory_rate) AS peak, sum(memory_rate) AS rate_sum
  FROM memory GROUP BY pod_name
)
SELECT resource_namespace, metric_top_level_controller_type, metric_top_level_controller_name,
  count(*) AS pods, count(*) FILTER (WHERE breaches > 0) AS breached_pods,
  CAST(sum(buckets) AS BIGINT) AS memory_buckets, CAST(sum(breaches) AS BIGINT) AS breach_buckets,
  sum(breaches) / sum(buckets) AS breach_share, max(peak) AS peak_memory_rate,
  sum(rate_sum) / sum(buckets) AS mean_memory_rate
FROM per_pod LEFT JOIN owners USING (pod_name)
GROUP BY ALL
"""


def real_pod_memory_breaches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory pressure per cluster, namespace and pod: pods that merely share a name are
    kept apart."""
    export = M.by_real_pod(read_export(spark, export_path(folder, MEMORY.table)))
    return M.real_pod_columns(M.pod_breach_summary(memory_by_bucket(export)).drop("breach_share"))


REAL_POD_MEMORY_BREACHES_SQL = V.with_(V.real_pod_memory_cte()) + """
SELECT split_part(pod_name, chr(31), 1) AS cluster, split_part(pod_name, chr(31), 2) AS namespace,
  split_part(pod_name, chr(31), 3) AS pod_name, count(*) AS memory_buckets,
  count(*) FILTER (WHERE memory_rate >= 0.8) AS breach_buckets,
  min(start_time) FILTER (WHERE memory_rate >= 0.8) AS first_breach,
  max(start_time) FILTER (WHERE memory_rate >= 0.8) AS last_breach,
  max(memory_rate) AS peak_memory_rate
FROM memory GROUP BY memory.pod_name
"""


def memory_headroom_eta_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many buckets each pod has left before its memory reaches the threshold, at its
    recent growth."""
    return M.memory_headroom(memory_of(spark, folder))


MEMORY_HEADROOM_ETA_SQL = V.with_(V.memory_cte()) + """, recent AS (
  SELECT *, max(start_time) OVER (PARTITION BY pod_name) AS newest FROM memory
  QUALIFY row_number() OVER (PARTITION BY pod_name ORDER BY start_time DESC) <= 6
), slopes AS (
  SELECT pod_name, max(start_time) AS start_time, arg_max(memory_rate, start_time) AS memory_rate,
    CASE WHEN count(*) > 1 THEN regr_slope(memory_rate, (epoch(start_time) - epoch(newest)) / 120.0) END AS slope
  FROM recent GROUP BY pod_name
), rounded AS (SELECT * REPLACE (CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope) FROM slopes)
SELECT pod_name, start_time, memory_rate, slope AS slope_per_bucket,
  CASE WHEN slope > 0 THEN CASE WHEN memory_rate >= 0.8 THEN 0 ELSE (0.8 - memory_rate) / slope END END AS buckets_to_threshold
FROM rounded
"""
