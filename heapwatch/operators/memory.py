"""Memory-pressure analytics over summed memory per pod and bucket.

Input is :func:`heapwatch.plans.panel.memory_by_bucket`: one row per pod and
bucket with ``jvm_memory_used_bytes`` and ``memory_rate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.functions.columns import floor_to_bucket
from heapwatch.operators.clean import sample_filter
from heapwatch.operators.series import ordered
from heapwatch.spec import BREACH_THRESHOLD, BUCKET_SECONDS, ENTITY, LAGS, MEMORY, MEMORY_CAPACITY_BYTES, TIME


def breach_episodes(memory: DataFrame, threshold: float = BREACH_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive breach buckets per pod.

    Gaps and islands: within a pod, a breach bucket's index (epoch seconds
    over the bucket width) minus its rank among the pod's breach buckets is
    constant along a run of adjacent buckets. A pod's series is bounded by
    its time range, so the window partition stays small.
    """
    breaches = memory.where(F.col("memory_rate") >= F.lit(threshold))
    index = F.floor(F.unix_seconds(F.col(TIME)) / F.lit(BUCKET_SECONDS))
    run = index - F.row_number().over(Window.partitionBy(ENTITY).orderBy(TIME))
    return (
        breaches.withColumn("_run", run)
        .groupBy(ENTITY, "_run")
        .agg(
            F.min(TIME).alias("episode_start"),
            F.max(TIME).alias("episode_end"),
            F.count(F.lit(1)).alias("buckets"),
            F.max("memory_rate").alias("peak_memory_rate"),
        )
        .drop("_run")
    )


def pod_breach_summary(memory: DataFrame, threshold: float = BREACH_THRESHOLD) -> DataFrame:
    """Per pod: buckets with memory, breach buckets, their share, first and last
    breach, and the peak rate."""
    breach = F.col("memory_rate") >= F.lit(threshold)
    return memory.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("memory_buckets"),
        F.count(F.when(breach, 1)).alias("breach_buckets"),
        (F.count(F.when(breach, 1)) / F.count(F.lit(1))).alias("breach_share"),
        F.min(F.when(breach, F.col(TIME))).alias("first_breach"),
        F.max(F.when(breach, F.col(TIME))).alias("last_breach"),
        F.max("memory_rate").alias("peak_memory_rate"),
    )


def top_pods_by_peak(memory: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pods with the highest peak memory rate, ties by name.

    ``orderBy().limit()`` plans a per-partition top-k merged on one task, so
    only ``k`` rows per partition move; the final ranking is over ``k`` rows.
    """
    peaks = memory.groupBy(ENTITY).agg(F.max("memory_rate").alias("peak_memory_rate"))
    top = peaks.orderBy(F.col("peak_memory_rate").desc(), F.col(ENTITY).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("peak_memory_rate").desc(), F.col(ENTITY)))
    return top.select(rank.cast("int").alias("rank"), ENTITY, "peak_memory_rate")


def fleet_by_bucket(memory: DataFrame, threshold: float = BREACH_THRESHOLD) -> DataFrame:
    """Per bucket: pods reporting memory, total bytes, mean rate, pods in breach."""
    return memory.groupBy(TIME).agg(
        F.count(F.lit(1)).alias("pods"),
        F.sum("jvm_memory_used_bytes").alias("total_bytes"),
        F.avg("memory_rate").alias("mean_memory_rate"),
        F.count(F.when(F.col("memory_rate") >= F.lit(threshold), 1)).alias("breached_pods"),
    )


def rate_quantiles(
    memory: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the memory rate per pod (rank error 1/accuracy)."""
    q = F.percentile_approx("memory_rate", list(quantiles), accuracy)
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return (
        memory.groupBy(ENTITY)
        .agg(q.alias("_q"))
        .select(ENTITY, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def rate_histogram(memory: DataFrame, bins: int = 10) -> DataFrame:
    """Pod buckets per tenth of memory rate; rates of 1 and above share the top bin."""
    b = F.least(F.floor(F.col("memory_rate") * F.lit(bins)), F.lit(bins)).cast("int")
    return memory.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("pod_buckets"))


def growth_trend(memory: DataFrame, min_buckets: int = 3) -> DataFrame:
    """Least-squares slope of memory rate per hour, for pods with enough buckets."""
    hours = F.unix_micros(F.col(TIME)) / F.lit(3_600_000_000.0)
    return (
        memory.groupBy(ENTITY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope(F.col("memory_rate"), hours).alias("slope_per_hour"),
        )
        .where(F.col("n") >= F.lit(min_buckets))
    )


# A pod's name is unique only within its cluster and namespace.
REAL_POD = {"resource_cluster": "cluster", "resource_namespace": "namespace", "metric_pod": ENTITY}


def by_real_pod(export: DataFrame) -> DataFrame:
    """An export whose ``metric_pod`` tells apart pods that share a name.

    It holds cluster, namespace and name as JSON, so every operator that is keyed by pod
    can be used as it is; :func:`real_pod_columns` takes them apart again. Rows that
    lack one of the three are left out.
    """
    return export.dropna(subset=list(REAL_POD)).withColumn("metric_pod", F.to_json(F.struct(*REAL_POD)))


def real_pod_columns(rows: DataFrame) -> DataFrame:
    """``cluster``, ``namespace`` and ``pod_name`` in place of the combined key."""
    key = F.from_json(ENTITY, ", ".join(f"{c} string" for c in REAL_POD))
    others = [c for c in rows.columns if c != ENTITY]
    return rows.withColumn(ENTITY, key).select(*(F.col(ENTITY)[c].alias(name) for c, name in REAL_POD.items()), *others)


def memory_headroom(memory: DataFrame, threshold: float = BREACH_THRESHOLD, recent: int = 6) -> DataFrame:
    """Per pod: its latest memory rate, the least-squares slope over its ``recent`` latest
    buckets with memory, and the buckets until ``threshold`` at that slope.

    The slope is NULL for a single bucket, and 0 when smaller than 1e-9. A pod that does
    not grow has no time to the threshold.
    """
    newest = Window.partitionBy(ENTITY).orderBy(F.col(TIME).desc())
    latest = memory.withColumns({"_rank": F.row_number().over(newest), "_last": F.max(TIME).over(Window.partitionBy(ENTITY))})
    step = (F.unix_seconds(TIME) - F.unix_seconds("_last")) / F.lit(float(BUCKET_SECONDS))
    slopes = latest.where(F.col("_rank") <= recent).groupBy(ENTITY).agg(
        F.max(TIME).alias(TIME), F.max_by("memory_rate", TIME).alias("memory_rate"), F.regr_slope("memory_rate", step).alias("_slope")
    )
    slope, rate = F.col("slope_per_bucket"), F.col("memory_rate")
    ahead = F.when(slope > 0, F.when(rate >= threshold, 0.0).otherwise((threshold - rate) / slope))
    return (
        slopes.withColumn("slope_per_bucket", F.when(F.abs("_slope") < 1e-9, 0.0).otherwise(F.col("_slope")))
        .drop("_slope")
        .withColumn("buckets_to_threshold", ahead)
    )


def pool_growth(mem_export: DataFrame, rows_back: int = LAGS, capacity: float = MEMORY_CAPACITY_BYTES, threshold: float = BREACH_THRESHOLD) -> DataFrame:
    """For each breach episode, the size of each memory pool in its first bucket, and how
    much the pool has grown since the pod's row ``rows_back`` rows earlier.

    A pool is a pair of ``metric_area`` and ``metric_id``, in which NULL equals only NULL.
    ``growth_bytes`` is NULL if there is no such row or the pool is not in it. A row
    carries the few pools of its bucket, so no join is needed to look back.
    """
    pool = ["metric_area", "metric_id"]
    keys = [F.col("metric_pod").alias(ENTITY), floor_to_bucket(TIME).alias(TIME), *pool]
    latest = mem_export.where(sample_filter(MEMORY)).groupBy(*keys).agg(F.max(F.struct(F.col(TIME).alias("at"), "sample_value")).alias("_latest"))
    pools = latest.repartition(ENTITY).select(ENTITY, TIME, F.struct(*pool, F.col("_latest.sample_value").alias("pool_bytes")).alias("pool"))
    buckets = pools.groupBy(ENTITY, TIME).agg(F.collect_list("pool").alias("pools"), (F.sum("pool.pool_bytes") / capacity >= threshold).alias("breach"))
    adjacent = F.unix_seconds(TIME) - F.lag(F.unix_seconds(TIME)).over(ordered()) == BUCKET_SECONDS
    follows = F.coalesce(adjacent & F.lag("breach").over(ordered()), F.lit(False))
    starts = buckets.withColumns({"earlier": F.lag("pools", rows_back).over(ordered()), "follows": follows}).where("breach and not follows")
    same = F.filter("earlier", lambda p: p.metric_area.eqNullSafe(F.col("metric_area")) & p.metric_id.eqNullSafe(F.col("metric_id")))
    return starts.select(ENTITY, F.col(TIME).alias("episode_start"), "earlier", F.inline("pools")).select(
        ENTITY, "episode_start", *pool, "pool_bytes", (F.col("pool_bytes") - F.get(same, F.lit(0)).pool_bytes).alias("growth_bytes")
    )


# Export columns naming the workload that owns a pod.
OWNER_COLUMNS = (
    "resource_namespace",
    "metric_top_level_controller_type",
    "metric_top_level_controller_name",
)


def pod_owners(samples: DataFrame) -> DataFrame:
    """One owner per pod: namespace, controller type and controller name.

    A pod that reports more than one owner (a name reused across namespaces)
    keeps the greatest, compared as text with a missing part read as ''.
    The aggregate combines map-side, so a pod with many rows moves one row
    per task.
    """
    owner = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in OWNER_COLUMNS])
    return samples.groupBy(F.col("metric_pod").alias(ENTITY)).agg(
        F.max(owner).alias("_o")
    ).select(ENTITY, *[F.nullif(F.col(f"_o.{c}"), F.lit("")).alias(c) for c in OWNER_COLUMNS])


def owner_rollup(
    memory: DataFrame, owners: DataFrame, threshold: float = BREACH_THRESHOLD
) -> DataFrame:
    """Memory pressure per owning workload: pods, pods that breached, buckets
    with memory and in breach, the breach share, the peak and the mean rate.

    Buckets are first reduced to one row per pod, then joined to the pods'
    owners on the pod (both sides are keyed by pod, so the join needs no
    further shuffle) and summed per owner; a workload with many pods costs
    one partial row per task.
    """
    breach = F.col("memory_rate") >= F.lit(threshold)
    per_pod = memory.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("_buckets"),
        F.count(F.when(breach, 1)).alias("_breaches"),
        F.max("memory_rate").alias("_peak"),
        F.sum("memory_rate").alias("_rate_sum"),
    )
    owned = per_pod.join(owners, ENTITY, "left")
    return owned.groupBy(*OWNER_COLUMNS).agg(
        F.count(F.lit(1)).alias("pods"),
        F.count(F.when(F.col("_breaches") > 0, 1)).alias("breached_pods"),
        F.sum("_buckets").cast("bigint").alias("memory_buckets"),
        F.sum("_breaches").cast("bigint").alias("breach_buckets"),
        (F.sum("_breaches") / F.sum("_buckets")).alias("breach_share"),
        F.max("_peak").alias("peak_memory_rate"),
        (F.sum("_rate_sum") / F.sum("_buckets")).alias("mean_memory_rate"),
    )
