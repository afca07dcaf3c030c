"""Jobs over the training features of the panel, and the persistence
baseline that every classifier of memory pressure has to beat.

The feature windows share the panel's ordering (pod, time), so the panel's
pod exchange carries through the feature stage: no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.operators import evaluate as E
from heapwatch.operators.features import (
    feature_array,
    feature_rows,
    parse_start_time,
    rename_metrics,
    threshold_label,
    with_thread_rate,
)
from heapwatch.operators.features import lag_columns, ratio_columns, rolling_columns, delta_columns
from heapwatch.plans import sql_views as V
from heapwatch.plans.features import build_features
from heapwatch.plans.panel_jobs import panel_of
from heapwatch.sources.workspace import shared_root
from heapwatch.spec import DEFAULT_CONFIG, ENTITY, LAG_SOURCES, ROLLING_SOURCES, TIME


def features_of(spark: SparkSession, folder: str, label: str = "current") -> DataFrame:
    """Complete feature rows of the exports in a dataset folder."""
    return build_features(panel_of(spark, folder), DEFAULT_CONFIG, label)


def _renamed(spark: SparkSession, folder: str) -> DataFrame:
    return with_thread_rate(parse_start_time(rename_metrics(panel_of(spark, folder))))


def rename_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with its four metric columns under their short names."""
    return rename_metrics(panel_of(spark, folder))


RENAME_METRICS_SQL = V.with_(V.panel_cte()) + """
SELECT start_time, pod_name, catalina_threadpool_currentthreadsbusy AS threads_busy,
  jvm_memory_used_bytes AS mem_bytes, process_cpu_seconds_total AS cpu_seconds,
  catalina_globalrequestprocessor_requestcount AS request_count, cpu_rate, target_memory,
  memory_rate, target_memory_rate, threshold_passed
FROM panel
"""

_FEAT_SQL = V.with_(V.features_cte())


def _feature_select(names: list[str]) -> str:
    return _FEAT_SQL + "SELECT pod_name, start_time, " + ", ".join(names) + " FROM feat_all"


LAG_NAMES = [f"{p}_lag_{i}" for p in LAG_SOURCES for i in range(1, 6)]
STAT_NAMES = [f"{p}_{s}" for p in ROLLING_SOURCES for s in ("mean", "max", "min")]
DELTA_NAMES = [f"{p}_delta_{i}" for p in LAG_SOURCES for i in range(1, 6)]


def lag_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory rate, CPU rate, request delta and thread rate of the five previous rows."""
    return _renamed(spark, folder).select(ENTITY, TIME, *[c.alias(n) for n, c in lag_columns(5).items()])


LAG_FEATURES_SQL = _feature_select(LAG_NAMES)


def rolling_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, maximum and minimum over this row and the five before it."""
    return _renamed(spark, folder).select(
        ENTITY, TIME, *[c.alias(n) for n, c in rolling_columns(5).items()]
    )


ROLLING_STATS_SQL = _feature_select(STAT_NAMES)


def delta_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each lagged series against each of the five previous rows."""
    return _renamed(spark, folder).select(
        ENTITY, TIME, *[c.alias(n) for n, c in delta_columns(5).items()]
    )


DELTA_FEATURES_SQL = _feature_select(DELTA_NAMES)


def per_request_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    """Memory bytes and CPU rate per request served in the bucket."""
    return _renamed(spark, folder).select(
        ENTITY, TIME, *[c.alias(n) for n, c in ratio_columns().items()]
    )


PER_REQUEST_RATIOS_SQL = _feature_select(["mem_per_req", "cpu_per_req"])


def threshold_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """1 when the row's memory rate is at or above 0.8, else 0."""
    return panel_of(spark, folder).select(
        ENTITY, TIME, threshold_label("memory_rate", DEFAULT_CONFIG.threshold).alias("label")
    )


THRESHOLD_LABEL_SQL = V.with_(V.panel_cte()) + (
    "SELECT pod_name, start_time, CAST(memory_rate >= 0.8 AS INTEGER) AS label FROM panel"
)


def future_threshold_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """1 when memory five rows later is at or above 0.8 of 12 GiB, else 0."""
    return panel_of(spark, folder).select(
        ENTITY, TIME, threshold_label("target_memory_rate", DEFAULT_CONFIG.threshold).alias("label")
    )


FUTURE_THRESHOLD_LABEL_SQL = V.with_(V.panel_cte()) + (
    "SELECT pod_name, start_time, CAST(target_memory_rate >= 0.8 AS INTEGER) AS label FROM panel"
)


def feature_row_survival_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per pod: panel rows, and how many of them are complete feature rows."""
    panel = panel_of(spark, folder)
    rows = feature_rows(panel)
    from heapwatch.operators.features import completeness

    complete = completeness(rows.columns, dict(rows.dtypes))
    return rows.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.count(F.when(complete, 1)).alias("complete_rows"),
    )


FEATURE_ROW_SURVIVAL_SQL = _FEAT_SQL + """
SELECT f.pod_name, count(*) AS panel_rows,
  count(*) FILTER (WHERE f.start_time IN (SELECT start_time FROM features g WHERE g.pod_name = f.pod_name)) AS complete_rows
FROM feat_all f GROUP BY f.pod_name
"""


def assemble_feature_vector_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 52 model features of each complete row, packed in their slot order."""
    return features_of(spark, folder).select(
        ENTITY, TIME, feature_array(DEFAULT_CONFIG.lags).alias("features"), "label"
    )


def distinct_training_pods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pods that keep at least one complete feature row, with how many."""
    return features_of(spark, folder).groupBy(ENTITY).agg(F.count(F.lit(1)).alias("feature_rows"))


DISTINCT_TRAINING_PODS_SQL = _FEAT_SQL + (
    "SELECT pod_name, count(*) AS feature_rows FROM features GROUP BY pod_name"
)


# --- The persistence baseline: "memory stays where it is" as a forecast of a
# breach five rows ahead, scored over every complete feature row.


def persistence_scores(features: DataFrame, threshold: float = DEFAULT_CONFIG.threshold):
    """Label = future breach, score = current memory rate, prediction = current breach."""
    return features.select(
        threshold_label("target_memory_rate", threshold).alias("label"),
        F.col("memory_rate").alias("score"),
        threshold_label("memory_rate", threshold).alias("prediction"),
    )


def _persistence(spark: SparkSession, folder: str) -> DataFrame:
    return persistence_scores(features_of(spark, folder))


def confusion_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by true and predicted class of the persistence forecast."""
    return E.confusion_counts(_persistence(spark, folder))


_PERSIST_SQL = _FEAT_SQL + """, scored AS (
  SELECT CAST(target_memory_rate >= 0.8 AS INTEGER) AS label, memory_rate AS score,
         CAST(memory_rate >= 0.8 AS INTEGER) AS prediction FROM features
)"""

CONFUSION_COUNTS_SQL = _PERSIST_SQL + (
    " SELECT label, prediction, count(*) AS rows FROM scored GROUP BY ALL"
)

_CLASS_SQL = _PERSIST_SQL + """, c AS (
  SELECT count(*)::DOUBLE AS n,
    count(*) FILTER (WHERE label = 0)::DOUBLE AS n0, count(*) FILTER (WHERE label = 1)::DOUBLE AS n1,
    count(*) FILTER (WHERE prediction = 0)::DOUBLE AS p0, count(*) FILTER (WHERE prediction = 1)::DOUBLE AS p1,
    count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS t0,
    count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS t1
  FROM scored
), pr AS (
  SELECT *, CASE WHEN p0 > 0 THEN t0 / p0 ELSE 0 END AS pp0, CASE WHEN p1 > 0 THEN t1 / p1 ELSE 0 END AS pp1,
    CASE WHEN n0 > 0 THEN t0 / n0 ELSE 0 END AS rr0, CASE WHEN n1 > 0 THEN t1 / n1 ELSE 0 END AS rr1
  FROM c
), m AS (
  SELECT CASE WHEN n > 0 THEN (t0 + t1) / n END AS accuracy,
    CASE WHEN n > 0 THEN n0 / n * pp0 + n1 / n * pp1 END AS weighted_precision,
    CASE WHEN n > 0 THEN n0 / n * rr0 + n1 / n * rr1 END AS weighted_recall,
    CASE WHEN n > 0 THEN n0 / n * (CASE WHEN pp0 + rr0 > 0 THEN 2 * pp0 * rr0 / (pp0 + rr0) ELSE 0 END)
                       + n1 / n * (CASE WHEN pp1 + rr1 > 0 THEN 2 * pp1 * rr1 / (pp1 + rr1) ELSE 0 END) END
      AS weighted_f1,
    CAST(n AS BIGINT) AS rows, CAST(n1 AS BIGINT) AS positives, CAST(n0 AS BIGINT) AS negatives
  FROM pr
)"""


def classification_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 of the persistence forecast."""
    return E.weighted_metrics(E.confusion_counts(_persistence(spark, folder)))


CLASSIFICATION_METRICS_SQL = _CLASS_SQL + (
    " SELECT accuracy, weighted_precision, weighted_recall, weighted_f1, rows FROM m"
)

_AUC_SQL = _PERSIST_SQL + """, per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
), ranked AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per
), a AS (
  SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
    sum(pos * (below + neg * 0.5)) AS wins FROM ranked
), auc AS (
  SELECT CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives::DOUBLE * negatives) END AS auc,
    positives, negatives FROM a
)"""


def auc_roc_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the persistence score against the future breach label."""
    return E.auc_exact(_persistence(spark, folder))


AUC_ROC_EXACT_SQL = _AUC_SQL + " SELECT auc, positives, negatives FROM auc"


def auc_roc_binned_job(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of the persistence score over at most 1000 score bins."""
    return E.auc_binned(_persistence(spark, folder), bins=1000)


def persistence_baseline_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, accuracy, weighted metrics and class counts of the persistence forecast."""
    # Two results are taken from the scored rows: derive them from the exports once.
    shared_root(spark)
    scored = _persistence(spark, folder).checkpoint(eager=True)
    auc = E.auc_exact(scored)
    metrics = E.weighted_metrics(E.confusion_counts(scored))
    # Both sides are single-row aggregates.
    return auc.crossJoin(metrics).select(
        "auc",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "positives",
        "negatives",
    )


PERSISTENCE_BASELINE_METRICS_SQL = _AUC_SQL.replace(_PERSIST_SQL, _CLASS_SQL) + (
    " SELECT auc.auc, accuracy, weighted_precision, weighted_recall, weighted_f1, "
    "auc.positives, auc.negatives FROM auc, m"
)
