"""Jobs over the per-pod panel, and the ETL entry point that writes it.

The ETL reads four exports (one path per metric), builds the panel, writes it
once as Parquet and reads that copy back for the CSV copy and the reports,
so the panel is computed once however many outputs are taken from it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heapwatch.functions.columns import utilization
from heapwatch.operators.align import BUCKET_KEYS
from heapwatch.operators.series import next_observation, previous_observation
from heapwatch.plans import sql_views as V
from heapwatch.plans.panel import build_panel, filter_breaches, latest_samples, raw_panel
from heapwatch.sources.exports import read_export, read_export_csv, read_exports
from heapwatch.sources.panel_files import read_panel_csv, write_parquet, write_single_csv
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import CPU, DEFAULT_CONFIG, ENTITY, MEMORY, PANEL_COLUMNS, REQUESTS, THREADS, TIME

PANEL_SQL = V.with_(V.panel_cte()) + "SELECT * FROM panel"


def panel_of(spark: SparkSession, folder: str) -> DataFrame:
    """The panel of the four exports in a dataset folder."""
    return build_panel(read_exports(spark, folder))


def build_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 11-column per-pod panel of 2-minute buckets."""
    return panel_of(spark, folder)


@dataclass
class EtlResult:
    """What one ETL run produced: the written panel and its reports."""

    panel: DataFrame
    parquet_path: str
    csv_path: str
    rows: int
    peak_cpu_rate: float | None
    breaches: DataFrame


def run_etl(
    spark: SparkSession,
    memory_path: str,
    busy_path: str,
    cpu_path: str,
    request_path: str,
    output_path: str,
    fmt: str = "parquet",
    single_csv: bool = True,
) -> EtlResult:
    """Four raw exports to the panel, written as ``<output>.parquet`` and as
    CSV with a header row in ``<output>.csv``, with the row count, the peak
    ``cpu_rate`` and the breach rows as reports.

    ``fmt`` is ``"parquet"`` or ``"csv"``; CSV exports are read as text,
    cleaned of header lines and cast by column name.
    """
    reader = read_export if fmt == "parquet" else read_export_csv
    exports = {
        MEMORY.table: reader(spark, memory_path),
        THREADS.table: reader(spark, busy_path),
        CPU.table: reader(spark, cpu_path),
        REQUESTS.table: reader(spark, request_path),
    }
    parquet_path, csv_path = output_path + ".parquet", output_path + ".csv"
    write_parquet(build_panel(exports), parquet_path)
    panel = spark.read.parquet(parquet_path)
    write_single_csv(panel, csv_path, single_file=single_csv)
    summary = panel.agg(F.count(F.lit(1)).alias("rows"), F.max("cpu_rate").alias("peak")).first()
    return EtlResult(
        panel=panel,
        parquet_path=parquet_path,
        csv_path=csv_path,
        rows=summary["rows"],
        peak_cpu_rate=summary["peak"],
        breaches=filter_breaches(panel),
    )


def panel_row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The number of panel rows, one per pod and bucket with any metric."""
    return panel_of(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


PANEL_ROW_COUNT_SQL = V.with_(V.panel_cte()) + "SELECT count(*) AS rows FROM panel"


def peak_cpu_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """The highest CPU utilisation anywhere in the panel."""
    return panel_of(spark, folder).agg(F.max("cpu_rate").alias("peak_cpu_rate"))


PEAK_CPU_RATE_SQL = V.with_(V.panel_cte()) + "SELECT max(cpu_rate) AS peak_cpu_rate FROM panel"


def preview(df: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``keys`` order with their position 1..n.

    ``orderBy().limit()`` is a distributed top-n; the positions are then
    numbered over at most ``n`` rows.
    """
    top = df.orderBy(*keys).limit(n)
    pos = F.row_number().over(Window.orderBy(*keys)).cast("int")
    return top.select(pos.alias("position"), *df.columns)


def panel_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 panel rows by time, then pod name."""
    return preview(panel_of(spark, folder), [TIME, ENTITY], 20)


PANEL_PREVIEW_SQL = V.with_(V.panel_cte()) + """
SELECT CAST(row_number() OVER (ORDER BY start_time, pod_name) AS INTEGER) AS position, *
FROM panel ORDER BY start_time, pod_name LIMIT 20
"""


def _cpu_counters(spark: SparkSession, folder: str) -> DataFrame:
    wide = raw_panel(latest_samples(read_exports(spark, folder), by=BUCKET_KEYS))
    return wide.select(ENTITY, TIME, F.col(CPU.metric).alias("counter"))


def previous_observation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel row, the latest CPU counter on an earlier row of the pod."""
    return _cpu_counters(spark, folder).withColumn(
        "previous_counter", previous_observation("counter")
    )


_WIDE_SQL = V.with_(V.panel_cte())

PREVIOUS_OBSERVATION_SQL = _WIDE_SQL + """
SELECT pod_name, start_time, cpu AS counter,
  last_value(cpu IGNORE NULLS) OVER (PARTITION BY pod_name ORDER BY start_time
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_counter
FROM wide
"""


def backfill_next_observation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel row, the CPU counter of this or the nearest later row with one."""
    return _cpu_counters(spark, folder).withColumn("next_counter", next_observation("counter"))


BACKFILL_NEXT_OBSERVATION_SQL = _WIDE_SQL + """
SELECT pod_name, start_time, cpu AS counter,
  first_value(cpu IGNORE NULLS) OVER (PARTITION BY pod_name ORDER BY start_time
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_counter
FROM wide
"""


def cpu_counter_delta_filled_job(spark: SparkSession, folder: str) -> DataFrame:
    """CPU seconds used per row, the next difference copied back over gaps."""
    return panel_of(spark, folder).select(ENTITY, TIME, F.col(CPU.metric).alias("cpu_seconds"))


CPU_COUNTER_DELTA_FILLED_SQL = _WIDE_SQL + (
    "SELECT pod_name, start_time, process_cpu_seconds_total AS cpu_seconds FROM panel"
)


def request_counter_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per row: the counter's difference from the row before."""
    return panel_of(spark, folder).select(
        ENTITY, TIME, F.col(REQUESTS.metric).alias("request_delta")
    )


REQUEST_COUNTER_DELTA_SQL = _WIDE_SQL + (
    "SELECT pod_name, start_time, catalina_globalrequestprocessor_requestcount AS request_delta "
    "FROM panel"
)


def cpu_utilization_job(spark: SparkSession, folder: str) -> DataFrame:
    """CPU use per panel row as a share of 7200 CPU seconds."""
    return panel_of(spark, folder).select(ENTITY, TIME, "cpu_rate")


CPU_UTILIZATION_SQL = _WIDE_SQL + "SELECT pod_name, start_time, cpu_rate FROM panel"


def memory_utilization_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory use per panel row and five rows ahead, as a share of 12 GiB."""
    return panel_of(spark, folder).select(ENTITY, TIME, "memory_rate", "target_memory_rate")


MEMORY_UTILIZATION_SQL = _WIDE_SQL + (
    "SELECT pod_name, start_time, memory_rate, target_memory_rate FROM panel"
)


def thread_utilization_job(spark: SparkSession, folder: str) -> DataFrame:
    """Busy threads per panel row as a share of a 200-thread pool."""
    return panel_of(spark, folder).select(
        ENTITY,
        TIME,
        utilization(THREADS.metric, DEFAULT_CONFIG.thread_capacity).alias("threads_rate"),
    )


THREAD_UTILIZATION_SQL = _WIDE_SQL + (
    "SELECT pod_name, start_time, catalina_threadpool_currentthreadsbusy / 200.0 AS threads_rate "
    "FROM panel"
)


def lead_memory_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel row, the memory of the same pod five rows later."""
    return panel_of(spark, folder).select(ENTITY, TIME, MEMORY.metric, "target_memory")


LEAD_MEMORY_TARGET_SQL = _WIDE_SQL + (
    "SELECT pod_name, start_time, jvm_memory_used_bytes, target_memory FROM panel"
)


def correlation_by_pod(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """Pearson correlation of CPU and memory rate per pod over rows with both."""
    both = panel.where(F.col("cpu_rate").isNotNull() & F.col("memory_rate").isNotNull())
    stats = both.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("cpu_rate", "memory_rate").alias("_r"),
        F.var_pop("cpu_rate").alias("_vc"),
        F.var_pop("memory_rate").alias("_vm"),
    )
    valid = (F.col("n") >= min_rows) & (F.col("_vc") > 0) & (F.col("_vm") > 0)
    return stats.select(ENTITY, "n", F.when(valid, F.col("_r")).alias("correlation"))


def cpu_memory_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per pod, how closely CPU and memory utilisation move together."""
    return correlation_by_pod(panel_of(spark, folder))


CPU_MEMORY_CORRELATION_SQL = _WIDE_SQL + """
SELECT pod_name, count(*) AS n,
  CASE WHEN count(*) >= 3 AND var_pop(cpu_rate) > 0 AND var_pop(memory_rate) > 0
       THEN corr(cpu_rate, memory_rate) END AS correlation
FROM panel WHERE cpu_rate IS NOT NULL AND memory_rate IS NOT NULL GROUP BY pod_name
"""


def hourly_profile(panel: DataFrame, thread_capacity: float = DEFAULT_CONFIG.thread_capacity):
    """Per UTC hour of day: non-negative request deltas summed, mean thread share."""
    hour = F.pmod(F.floor(F.unix_seconds(F.col(TIME)) / F.lit(3600)), F.lit(24)).cast("int")
    req = F.col(REQUESTS.metric)
    return panel.groupBy(hour.alias("hour_of_day")).agg(
        F.sum(F.when(req >= 0, req)).alias("requests"),
        F.avg(utilization(THREADS.metric, thread_capacity)).alias("mean_threads_rate"),
    )


def hourly_request_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet traffic per hour of day: requests served and mean busy-thread share."""
    return hourly_profile(panel_of(spark, folder))


HOURLY_REQUEST_PROFILE_SQL = _WIDE_SQL + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour_of_day,
  sum(CASE WHEN catalina_globalrequestprocessor_requestcount >= 0
      THEN catalina_globalrequestprocessor_requestcount END) AS requests,
  avg(catalina_threadpool_currentthreadsbusy / 200.0) AS mean_threads_rate
FROM panel GROUP BY ALL
"""


def reload_panel_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """The panel after a round trip through a CSV folder with a header row."""
    path = os.path.join(run_dir(spark, "panel-csv"), "panel.csv")
    write_single_csv(panel_of(spark, folder), path, single_file=False)
    return read_panel_csv(spark, path).select(*PANEL_COLUMNS)


RELOAD_PANEL_CSV_SQL = PANEL_SQL
