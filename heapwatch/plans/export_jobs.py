"""Jobs over the raw exports: header and metadata removal, bucketing,
de-duplication, validation with quarantine, volume and duplicate reports,
and the raw-sample memory sum and full outer alignment, in which every distinct
reading of a bucket counts and repeated keys multiply.

Each job takes a session and a dataset folder holding the four exports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.functions.columns import floor_to_bucket, is_header_line
from heapwatch.operators import quality
from heapwatch.operators.align import align_full_outer, metric_to_column, sum_memory_components
from heapwatch.operators.clean import (
    clean_export_samples,
    dedup_with_copies,
    drop_export_metadata,
    drop_repeated_headers,
    with_validation,
)
from heapwatch.plans import sql_views as V
from heapwatch.sources.exports import export_path, read_export, read_exports
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import CPU, MEMORY, METRICS, REQUESTS, THREADS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def drop_repeated_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory export rows without header lines or NULL metric types."""
    return drop_repeated_headers(read_export(spark, export_path(folder, MEMORY.table)))


DROP_REPEATED_HEADERS_SQL = (
    "SELECT * FROM mem_export WHERE metric_type IS NOT NULL AND metric_type <> 'metric_type'"
)


def drop_export_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory export rows with the twelve descriptive columns removed."""
    return drop_export_metadata(read_export(spark, export_path(folder, MEMORY.table)))


DROP_EXPORT_METADATA_SQL = (
    "SELECT metric_type, start_time, metric_pod, metric_area, metric_id, sample_value "
    "FROM mem_export"
)


def clean_export_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """The CPU export cleaned as the ingest step does."""
    return clean_export_samples(read_export(spark, export_path(folder, CPU.table)))


CLEAN_EXPORT_SAMPLES_SQL = f"""
SELECT DISTINCT metric_type, {V.bucket()} AS start_time, metric_pod, sample_value
FROM cpu_export WHERE metric_type IS NOT NULL AND metric_type <> 'metric_type'
"""


def dedup_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned memory samples with the number of raw rows behind each."""
    return dedup_with_copies(read_export(spark, export_path(folder, MEMORY.table)))


DEDUP_SAMPLES_SQL = f"""
SELECT metric_type, {V.bucket()} AS start_time, metric_pod, metric_area, metric_id,
       sample_value, count(*) AS copies
FROM mem_export WHERE metric_type IS NOT NULL AND metric_type <> 'metric_type'
GROUP BY ALL
"""


def export_metric_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metric paths per export with the name taken from each and its row count."""
    exports = read_exports(spark, folder)
    return _union([quality.metric_names(exports[m.table], m.table) for m in METRICS])


EXPORT_METRIC_NAMES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m.table}' AS table_name, metric_type, {V.metric_name()} AS metric_name, "
    f"count(*) AS rows FROM {m.table} WHERE metric_type IS NOT NULL GROUP BY metric_type"
    for m in METRICS
)


def floor_to_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sample time of the CPU export with its 2-minute bucket."""
    times = read_export(spark, export_path(folder, CPU.table)).select("start_time").distinct()
    return times.select("start_time", floor_to_bucket("start_time").alias("bucket_start"))


FLOOR_TO_BUCKET_SQL = (
    f"SELECT DISTINCT start_time, {V.bucket()} AS bucket_start FROM cpu_export"
)


def validated_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row of the four exports with its table and first problem."""
    exports = read_exports(spark, folder)
    return _union(
        [
            with_validation(exports[m.table], m).select(
                F.lit(m.table).alias("table_name"),
                "reason",
                F.to_json(F.struct(*exports[m.table].columns)).alias("row"),
            )
            for m in METRICS
        ]
    )


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write every row that is not ``ok`` with its reason, partitioned by table."""
    (
        rows.where(F.col("reason") != F.lit("ok"))
        .write.mode("overwrite")
        .partitionBy("table_name")
        .parquet(path)
    )


def validate_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per table and first problem; bad rows go to a quarantine table."""
    rows = validated_exports(spark, folder)
    write_quarantine(rows, run_dir(spark, "quarantine"))
    return rows.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


VALIDATE_EXPORTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m.table}' AS table_name, CASE
  WHEN metric_type = 'metric_type' THEN 'header_line'
  WHEN metric_type IS NULL THEN 'null_metric_type'
  WHEN {V.metric_name()} <> '{m.metric}' THEN 'other_metric'
  WHEN metric_pod IS NULL THEN 'null_pod'
  WHEN start_time IS NULL THEN 'null_time'
  WHEN sample_value IS NULL OR isnan(sample_value) THEN 'bad_value'
  ELSE 'ok' END AS reason, count(*) AS rows FROM {m.table} GROUP BY ALL"""
    for m in METRICS
)


def export_volume_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, header lines, incomplete and repeated rows per table and UTC hour."""
    exports = read_exports(spark, folder)
    return _union([quality.volume_by_hour(exports[m.table], m.table) for m in METRICS])


def _volume_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, hour, sum(n) AS rows,
  sum(CASE WHEN metric_type = 'metric_type' THEN n ELSE 0 END) AS header_lines,
  sum(CASE WHEN coalesce(metric_type = 'metric_type', false) THEN 0
           WHEN metric_type IS NULL OR metric_pod IS NULL OR sample_value IS NULL
                OR isnan(sample_value) THEN n ELSE 0 END) AS incomplete,
  sum(n - 1) AS repeated
FROM (SELECT {V.hour()} AS hour, metric_type, metric_pod, sample_value, n
      FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL))
GROUP BY hour"""


EXPORT_VOLUME_REPORT_SQL = "\nUNION ALL\n".join(_volume_sql(m.table) for m in METRICS)


# Columns that identify one exported memory sample, ignoring the export end time.
DUPLICATE_KEYS = [
    "metric_type",
    "start_time",
    "metric_pod",
    "metric_area",
    "metric_id",
    "resource_cluster",
    "resource_namespace",
    "sample_value",
]


def duplicate_sample_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory samples exported more than once, ignoring the export end time."""
    mem = read_export(spark, export_path(folder, MEMORY.table))
    return quality.repeated_samples(mem, DUPLICATE_KEYS)


DUPLICATE_SAMPLE_REPORT_SQL = f"""
SELECT {", ".join(DUPLICATE_KEYS)}, count(*) AS copies FROM mem_export
WHERE metric_type IS NULL OR metric_type <> 'metric_type'
GROUP BY ALL HAVING count(*) > 1
"""


def pod_name_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pod names used under more than one cluster and namespace."""
    exports = read_exports(spark, folder)
    located = _union(
        [
            exports[m.table]
            .where(F.col("metric_pod").isNotNull() & ~F.coalesce(is_header_line(), F.lit(False)))
            .select("metric_pod", "resource_cluster", "resource_namespace")
            for m in METRICS
        ]
    )
    return quality.name_conflicts(located)


POD_NAME_CONFLICTS_SQL = (
    "SELECT metric_pod AS pod_name, "
    "count(DISTINCT CASE WHEN resource_cluster IS NOT NULL AND resource_namespace IS NOT NULL "
    "THEN resource_cluster || chr(0) || resource_namespace END) AS locations, count(*) AS rows "
    "FROM ("
    + " UNION ALL ".join(
        f"SELECT metric_pod, resource_cluster, resource_namespace FROM {m.table} "
        "WHERE metric_pod IS NOT NULL AND (metric_type IS NULL OR metric_type <> 'metric_type')"
        for m in METRICS
    )
    + ") GROUP BY metric_pod HAVING locations > 1"
)


def _distinct_readings(spark: SparkSession, folder: str, spec) -> DataFrame:
    """Distinct cleaned readings of one export, every one of a bucket kept."""
    return clean_export_samples(read_export(spark, export_path(folder, spec.table)), spec.metric)


def sum_memory_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory summed over every distinct reading per bucket, pod and metric path."""
    return sum_memory_components(_distinct_readings(spark, folder, MEMORY))


def _distinct_readings_sql(spec) -> str:
    cols = {"mem_export": ", metric_area, metric_id", "thread_export": ", metric_connector",
            "request_export": ", metric_connector", "cpu_export": ""}[spec.table]
    return (
        f"SELECT DISTINCT metric_type, {V.bucket()} AS start_time, metric_pod{cols}, sample_value "
        f"FROM {spec.table} WHERE metric_type IS NOT NULL AND metric_type <> 'metric_type' "
        f"AND {V.metric_name()} = '{spec.metric}'"
    )


SUM_MEMORY_COMPONENTS_SQL = f"""
SELECT start_time, metric_pod, metric_type, sum(sample_value) AS sample_value
FROM ({_distinct_readings_sql(MEMORY)}) GROUP BY ALL
"""


def align_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Threads, memory, CPU and requests joined full outer on bucket and pod."""
    threads = metric_to_column(_distinct_readings(spark, folder, THREADS), THREADS)
    memory = metric_to_column(sum_memory_components_job(spark, folder), MEMORY)
    cpu = metric_to_column(_distinct_readings(spark, folder, CPU), CPU)
    requests = metric_to_column(_distinct_readings(spark, folder, REQUESTS), REQUESTS)
    return align_full_outer([threads, memory, cpu, requests])


ALIGN_METRICS_SQL = f"""
WITH t AS (SELECT start_time, metric_pod AS pod_name,
             sample_value AS catalina_threadpool_currentthreadsbusy FROM ({_distinct_readings_sql(THREADS)})),
m AS (SELECT start_time, metric_pod AS pod_name, sum(sample_value) AS jvm_memory_used_bytes
      FROM ({_distinct_readings_sql(MEMORY)}) GROUP BY start_time, metric_pod, metric_type),
c AS (SELECT start_time, metric_pod AS pod_name,
             sample_value AS process_cpu_seconds_total FROM ({_distinct_readings_sql(CPU)})),
r AS (SELECT start_time, metric_pod AS pod_name,
             sample_value AS catalina_globalrequestprocessor_requestcount FROM ({_distinct_readings_sql(REQUESTS)})),
tm AS (SELECT coalesce(t.start_time, m.start_time) AS start_time,
              coalesce(t.pod_name, m.pod_name) AS pod_name,
              catalina_threadpool_currentthreadsbusy, jvm_memory_used_bytes
       FROM t FULL OUTER JOIN m ON t.start_time = m.start_time AND t.pod_name = m.pod_name),
tmc AS (SELECT coalesce(tm.start_time, c.start_time) AS start_time,
               coalesce(tm.pod_name, c.pod_name) AS pod_name,
               catalina_threadpool_currentthreadsbusy, jvm_memory_used_bytes, process_cpu_seconds_total
        FROM tm FULL OUTER JOIN c ON tm.start_time = c.start_time AND tm.pod_name = c.pod_name)
SELECT coalesce(tmc.start_time, r.start_time) AS start_time,
       coalesce(tmc.pod_name, r.pod_name) AS pod_name,
       catalina_threadpool_currentthreadsbusy, jvm_memory_used_bytes, process_cpu_seconds_total,
       catalina_globalrequestprocessor_requestcount
FROM tmc FULL OUTER JOIN r ON tmc.start_time = r.start_time AND tmc.pod_name = r.pod_name
"""
