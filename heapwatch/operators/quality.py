"""Data-quality reports over raw exports and usable samples.

Counts that need DISTINCT are written as two aggregates (first by the
distinct key, then by the report key) so that repeated rows are combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.functions.columns import floor_to_bucket, is_header_line, metric_name_of
from heapwatch.operators.align import SERIES_KEYS
from heapwatch.spec import BUCKET_SECONDS, ENTITY, TIME

HOUR_SECONDS = 3600


def metric_names(df: DataFrame, table: str) -> DataFrame:
    """Each distinct non-NULL metric path with its metric name and row count."""
    return (
        df.where(F.col("metric_type").isNotNull())
        .groupBy("metric_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(table).alias("table_name"),
            "metric_type",
            metric_name_of().alias("metric_name"),
            "rows",
        )
    )


def row_digest(df: DataFrame) -> Column:
    """The SHA-256 of a row's values: the same for rows that are equal in every column, NULLs
    equal. A row with a dozen texts takes 32 bytes of a grouping."""

    def text(name: str, kind: str) -> Column:
        if kind == "timestamp":
            return F.unix_micros(name).cast("string")
        # Adding zero makes -0.0 and 0.0 the same.
        return (F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)).cast("string")

    return F.unhex(F.sha2(F.to_json(F.array(*(text(*column) for column in df.dtypes))), 256))


def volume_by_hour(df: DataFrame, table: str) -> DataFrame:
    """Rows, header lines, incomplete rows and repeated rows per UTC hour.

    ``repeated`` is rows minus distinct rows over all columns: rows are first
    grouped by a digest of every column (so copies collapse map-side), then by hour.
    """
    value = F.col("sample_value")
    header = F.coalesce(is_header_line(), F.lit(False))
    incomplete = (~header) & (
        F.col("metric_type").isNull()
        | F.col("metric_pod").isNull()
        | value.isNull()
        | F.isnan(value)
    )
    rows = df.select(
        floor_to_bucket("start_time", HOUR_SECONDS).alias("hour"),
        header.alias("_header"),
        incomplete.alias("_incomplete"),
        row_digest(df).alias("_row"),
    )
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("hour").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_header"), F.col("_n")).otherwise(0)).alias("header_lines"),
        F.sum(F.when(F.col("_incomplete"), F.col("_n")).otherwise(0)).alias("incomplete"),
        F.sum(F.col("_n") - 1).alias("repeated"),
    ).select(F.lit(table).alias("table_name"), "*")


def repeated_samples(df: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of non-header rows equal on ``keys`` (NULLs equal) that occur more
    than once, with ``copies``.

    Rows are dealt out by ``keys`` before they are counted. Most occur once, so counting
    them within an input split would combine little and hold the whole split in memory."""
    rows = df.where(~F.coalesce(is_header_line(), F.lit(False)))
    return (
        rows.select(*keys)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def name_conflicts(df: DataFrame) -> DataFrame:
    """Pod names seen under more than one (cluster, namespace) location.

    ``df`` holds ``metric_pod, resource_cluster, resource_namespace`` rows of
    every export, header lines removed.
    """
    per_location = df.groupBy("metric_pod", "resource_cluster", "resource_namespace").agg(
        F.count(F.lit(1)).alias("_n")
    )
    located = F.col("resource_cluster").isNotNull() & F.col("resource_namespace").isNotNull()
    return (
        per_location.groupBy(F.col("metric_pod").alias(ENTITY))
        .agg(
            F.count(F.when(located, 1)).alias("locations"),
            F.sum("_n").alias("rows"),
        )
        .where(F.col("locations") > 1)
    )


def collisions(samples: DataFrame) -> DataFrame:
    """Series whose bucket holds at least two distinct readings."""
    per_value = samples.groupBy(*SERIES_KEYS, "value").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy(*SERIES_KEYS)
        .agg(
            F.sum("_n").alias("samples"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def bucket_counts(samples: DataFrame) -> DataFrame:
    """Samples, distinct series and distinct values per table, pod and bucket.

    Counting two columns' distinct values at once would shuffle every row once for each of
    them. Instead, all rows of a bucket meet once: each series is counted at its
    first value, then each value once.
    """
    keys = ["table_name", ENTITY, TIME]
    per_value = samples.groupBy(*keys, "component", "value").agg(F.count(F.lit(1)).alias("_n"))
    first = F.row_number().over(Window.partitionBy(*keys, "component").orderBy("value")) == 1
    marked = per_value.repartition(ENTITY, TIME).withColumn("_first", first.cast("long"))
    values = marked.groupBy(*keys, "value").agg(F.sum("_n").alias("_n"), F.sum("_first").alias("_first"))
    return values.groupBy(*keys).agg(
        F.sum("_n").alias("samples"),
        F.sum("_first").alias("series"),
        F.count(F.lit(1)).alias("distinct_values"),
    )


def coverage(samples: DataFrame) -> DataFrame:
    """Per pod: lifetime in buckets and buckets carrying each metric and all four."""
    present = samples.groupBy(ENTITY, TIME).agg(
        *[
            F.max((F.col("table_name") == F.lit(t)).cast("int")).alias(f"_{t}")
            for t in ("mem_export", "thread_export", "cpu_export", "request_export")
        ]
    )
    all_four = (
        F.col("_mem_export")
        + F.col("_thread_export")
        + F.col("_cpu_export")
        + F.col("_request_export")
    ) == 4
    return present.groupBy(ENTITY).agg(
        F.min(TIME).alias("first_bucket"),
        F.max(TIME).alias("last_bucket"),
        (
            (F.unix_seconds(F.max(TIME)) - F.unix_seconds(F.min(TIME))) / F.lit(BUCKET_SECONDS) + 1
        ).cast("bigint").alias("span_buckets"),
        F.sum("_mem_export").cast("bigint").alias("memory_buckets"),
        F.sum("_thread_export").cast("bigint").alias("thread_buckets"),
        F.sum("_cpu_export").cast("bigint").alias("cpu_buckets"),
        F.sum("_request_export").cast("bigint").alias("request_buckets"),
        F.count(F.when(all_four, 1)).alias("complete_buckets"),
    )


def gaps(samples: DataFrame) -> DataFrame:
    """Runs of missing buckets strictly between two present buckets, per table and pod."""
    present = samples.select("table_name", ENTITY, TIME).distinct()
    w = Window.partitionBy("table_name", ENTITY).orderBy(TIME)
    step = F.lit(BUCKET_SECONDS)
    prev = F.lag(F.col(TIME)).over(w)
    with_prev = present.withColumn("_prev", prev)
    missing = (
        (F.unix_seconds(F.col(TIME)) - F.unix_seconds(F.col("_prev"))) / step - 1
    ).cast("bigint")
    return (
        with_prev.withColumn("missing_buckets", missing)
        .where(F.col("missing_buckets") > 0)
        .select(
            "table_name",
            ENTITY,
            (F.col("_prev") + F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS")).alias("gap_start"),
            (F.col(TIME) - F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS")).alias("gap_end"),
            "missing_buckets",
        )
    )


def resets(counters: DataFrame) -> DataFrame:
    """Buckets where a counter is lower than at the pod's previous bucket.

    ``counters`` holds ``table_name, pod_name, start_time, value`` with one row
    per bucket that has a counter.
    """
    w = Window.partitionBy("table_name", ENTITY).orderBy(TIME)
    return (
        counters.withColumn("previous_value", F.lag("value").over(w))
        .where(F.col("value") < F.col("previous_value"))
        .select("table_name", ENTITY, TIME, "previous_value", "value")
    )
