"""Training features over the panel: short names, lags, rolling statistics,
deltas, per-request ratios, labels, completeness and the feature vector.

All window expressions share one ordering (pod, time), so Spark evaluates
them in one window stage over the panel's existing pod partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.functions.columns import per_request, utilization
from heapwatch.operators.series import ordered
from heapwatch.spec import (
    DEFAULT_CONFIG,
    ENTITY,
    LAG_SOURCES,
    ROLLING_SOURCES,
    SHORT_NAMES,
    TIME,
    PanelConfig,
    feature_columns,
)

STAT_FUNCTIONS = (("mean", F.avg), ("max", F.max), ("min", F.min))


def rename_metrics(panel: DataFrame) -> DataFrame:
    """Give the four metric columns their short names; absent ones are skipped."""
    present = {k: v for k, v in SHORT_NAMES.items() if k in panel.columns}
    return panel.withColumnsRenamed(present)


def parse_start_time(df: DataFrame) -> DataFrame:
    """Make ``start_time`` a timestamp if it was read as text."""
    if dict(df.dtypes).get(TIME) == "string":
        return df.withColumn(TIME, F.try_to_timestamp(F.col(TIME)))
    return df


def with_thread_rate(df: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``threads_rate``: busy threads over the pool size."""
    return df.withColumn("threads_rate", utilization("threads_busy", config.thread_capacity))


def lag_columns(lags: int = 5, entity: str = ENTITY, time: str = TIME) -> dict:
    """``{mem,cpu,req,thr}_lag_{1..lags}``."""
    w = ordered(entity, time)
    return {
        f"{p}_lag_{i}": F.lag(F.col(src), i).over(w)
        for p, src in LAG_SOURCES.items()
        for i in range(1, lags + 1)
    }


def rolling_columns(lags: int = 5, entity: str = ENTITY, time: str = TIME) -> dict:
    """Mean, max and min over this row and the ``lags`` rows before it."""
    w = ordered(entity, time).rowsBetween(-lags, Window.currentRow)
    return {
        f"{p}_{name}": fn(F.col(src)).over(w)
        for p, src in ROLLING_SOURCES.items()
        for name, fn in STAT_FUNCTIONS
    }


def delta_columns(depth: int = 5, entity: str = ENTITY, time: str = TIME) -> dict:
    """``x - x[i rows earlier]`` for i in 1..depth."""
    w = ordered(entity, time)
    return {
        f"{p}_delta_{i}": F.col(src) - F.lag(F.col(src), i).over(w)
        for p, src in LAG_SOURCES.items()
        for i in range(1, depth + 1)
    }


def ratio_columns() -> dict:
    """Memory bytes and CPU rate per request served in the bucket."""
    return {
        "mem_per_req": per_request("mem_bytes", "request_count"),
        "cpu_per_req": per_request("cpu_rate", "request_count"),
    }


def threshold_label(source: str = "memory_rate", threshold: float = 0.8) -> F.Column:
    """1 when ``source >= threshold``, 0 below, NULL when ``source`` is NULL."""
    return (F.col(source) >= F.lit(threshold)).cast("int")


def label_source(kind: str) -> str:
    """The panel column a label tests: ``"current"`` memory or ``"future"``."""
    return {"current": "memory_rate", "future": "target_memory_rate"}[kind]


def feature_rows(
    panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG, label: str = "current"
) -> DataFrame:
    """Every panel row with its 67 feature-table columns (not yet filtered)."""
    base = with_thread_rate(parse_start_time(rename_metrics(panel)), config)
    window_cols = {
        **lag_columns(config.lags),
        **rolling_columns(config.lags),
        **delta_columns(config.lags),
    }
    return base.withColumns(window_cols).withColumns(
        {
            **ratio_columns(),
            "label": threshold_label(label_source(label), config.threshold),
        }
    )


def completeness(columns: list[str], dtypes: dict[str, str]) -> F.Column:
    """True when none of ``columns`` is NULL or NaN."""
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if dtypes[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return cond


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any column of ``subset`` (all by default)."""
    cols = subset or df.columns
    return df.where(completeness(cols, dict(df.dtypes)))


def assemble_features(df: DataFrame, lags: int = 5, output: str = "features") -> DataFrame:
    """Pack the model features into one ML vector in their fixed slot order."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=feature_columns(lags), outputCol=output).transform(df)


def feature_array(lags: int = 5) -> F.Column:
    """The model features as ``array<double>`` in their fixed slot order."""
    return F.array(*[F.col(c).cast("double") for c in feature_columns(lags)])

