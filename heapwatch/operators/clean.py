"""Cleaning raw exports: header lines, metadata, bucketing, de-duplication,
row validation, and the definition of a usable sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.functions.columns import component_of, floor_to_bucket, is_header_line, metric_name_of
from heapwatch.spec import EXPORT_METADATA_COLUMNS, MetricSpec

# Columns that identify a sample once metadata is dropped.
SAMPLE_IDENTITY_COLUMNS = ("metric_type", "start_time", "metric_pod", "sample_value")
COMPONENT_COLUMNS = ("metric_area", "metric_id", "metric_connector")

# Problems a raw export row can have, in the order they are checked.
VALIDATION_REASONS = (
    "header_line",
    "null_metric_type",
    "other_metric",
    "null_pod",
    "null_time",
    "bad_value",
    "ok",
)


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Remove header lines left inside concatenated files, and rows with a NULL
    ``metric_type``. Comparison is exact, so ``'Metric_Type'`` stays."""
    return df.where(F.col("metric_type").isNotNull() & ~is_header_line())


def drop_export_metadata(df: DataFrame) -> DataFrame:
    """Drop the twelve descriptive export columns; absent ones are ignored and
    columns outside the list are kept."""
    return df.drop(*EXPORT_METADATA_COLUMNS)


def identity_columns(df: DataFrame) -> list[str]:
    """The sample-identity columns of an export, component columns included."""
    keep = list(SAMPLE_IDENTITY_COLUMNS[:3]) + [c for c in COMPONENT_COLUMNS if c in df.columns]
    return keep + ["sample_value"]


def bucketed_samples(df: DataFrame, metric: str | None = None) -> DataFrame:
    """The ingest cleaning before de-duplication.

    Drops header lines and NULL metric types, optionally keeps only rows of
    ``metric``, projects the identity columns and floors ``start_time`` to
    its 2-minute bucket. Rows with NULL pod, time or value are kept.
    """
    out = drop_repeated_headers(df)
    if metric is not None:
        out = out.where(metric_name_of() == F.lit(metric))
    cols = identity_columns(out)
    return out.select(
        *[floor_to_bucket("start_time").alias(c) if c == "start_time" else F.col(c) for c in cols]
    )


def clean_export_samples(df: DataFrame, metric: str | None = None) -> DataFrame:
    """Ingest cleaning: headers and metadata dropped, times bucketed, whole-row
    DISTINCT with NULLs equal. Unequal readings in one bucket both stay."""
    return bucketed_samples(df, metric).dropDuplicates()


def dedup_with_copies(df: DataFrame, metric: str | None = None) -> DataFrame:
    """One row per distinct cleaned sample with ``copies``, the raw rows it
    stands for. Pre-aggregates map-side, so a hot group of copies is reduced
    before the shuffle."""
    cleaned = bucketed_samples(df, metric)
    return cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("copies"))


def validation_reason(spec: MetricSpec) -> F.Column:
    """The first problem of a raw export row, or ``'ok'``."""
    value = F.col("sample_value")
    return (
        F.when(is_header_line(), "header_line")
        .when(F.col("metric_type").isNull(), "null_metric_type")
        .when(metric_name_of() != F.lit(spec.metric), "other_metric")
        .when(F.col("metric_pod").isNull(), "null_pod")
        .when(F.col("start_time").isNull(), "null_time")
        .when(value.isNull() | F.isnan(value), "bad_value")
        .otherwise("ok")
    )


def with_validation(df: DataFrame, spec: MetricSpec) -> DataFrame:
    """Every raw row of an export with its ``reason``."""
    return df.withColumn("reason", validation_reason(spec))


def sample_filter(spec: MetricSpec) -> F.Column:
    """True for a usable sample of ``spec``: its metric, with pod, time and a
    non-NaN value. Header lines fail it."""
    value = F.col("sample_value")
    return (
        (metric_name_of() == F.lit(spec.metric))
        & F.col("metric_pod").isNotNull()
        & F.col("start_time").isNotNull()
        & value.isNotNull()
        & ~F.isnan(value)
    )


def clean_samples(df: DataFrame, spec: MetricSpec) -> DataFrame:
    """Usable samples of one export in a common long form.

    Columns: ``table_name, pod_name, start_time`` (the bucket),
    ``component, sample_time`` (the raw time) and ``value``.
    """
    return df.where(sample_filter(spec)).select(
        F.lit(spec.table).alias("table_name"),
        F.col("metric_pod").alias("pod_name"),
        floor_to_bucket("start_time").alias("start_time"),
        component_of(spec, df.columns).alias("component"),
        F.col("start_time").alias("sample_time"),
        F.col("sample_value").alias("value"),
    )


def samples_of(exports: dict[str, DataFrame], specs) -> DataFrame:
    """Usable samples of several exports, unioned in the common long form."""
    frames = [clean_samples(exports[s.table], s) for s in specs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
