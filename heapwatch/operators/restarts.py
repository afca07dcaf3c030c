"""Restarts of pods, what memory was like before them, and how long pods run until
memory fills up.

Input is one row per pod and bucket with the CPU counter and the memory in it, either of
which may be missing (:func:`heapwatch.operators.align.wide_metrics`). Both series are
matched by position in the pod's own order, so no join on time ranges is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.functions.columns import utilization
from heapwatch.operators.series import ordered
from heapwatch.spec import BUCKET_SECONDS, CPU, DEFAULT_CONFIG, ENTITY, MEMORY, TIME, PanelConfig


def with_last_counter(wide: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``memory_rate``, and ``last``: the pod's previous CPU reading with its
    ``last_seen`` time, its ``counter`` and the newest ``memory_rate`` known by then."""
    so_far = ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered().rowsBetween(Window.unboundedPreceding, -1)
    rated = wide.withColumn("memory_rate", utilization(MEMORY.metric, config.memory_capacity))
    known = rated.withColumn("_known", F.last("memory_rate", ignorenulls=True).over(so_far))
    reading = F.struct(F.col(TIME).alias("last_seen"), F.col(CPU.metric).alias("counter"), F.col("_known").alias("memory_rate"))
    last = F.last(F.when(F.col(CPU.metric).isNotNull(), reading), ignorenulls=True).over(before)
    return known.withColumn("last", last).drop("_known")


def is_restart() -> Column:
    """A process counts its CPU seconds from zero, so a lower reading is a new process."""
    return F.coalesce(F.col(CPU.metric) < F.col("last.counter"), F.lit(False))


def restarts(wide: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per restart: ``restart_time``, the bucket before it that has a CPU reading
    (``last_seen``), the latest ``memory_rate`` up to then, and whether that was
    ``under_pressure``. The last two are NULL if no memory was seen before."""
    found = with_last_counter(wide, config).where(is_restart())
    return found.select(
        ENTITY,
        F.col(TIME).alias("restart_time"),
        "last.last_seen",
        "last.memory_rate",
        (F.col("last.memory_rate") >= config.threshold).alias("under_pressure"),
    )


def lives(wide: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row for each stretch between restarts that has memory readings.

    ``age`` is how many buckets after the first reading it breached the threshold or, if
    ``breached`` is false, was last seen. A bucket with a restart opens the new life.
    """
    rows = with_last_counter(wide, config).withColumn("_restart", is_restart().cast("int"))
    life = F.sum("_restart").over(ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = rows.withColumn("_life", life).where("memory_rate is not null")
    breach = F.min(F.when(F.col("memory_rate") >= config.threshold, F.col(TIME)))
    ends = seen.groupBy(ENTITY, "_life").agg(F.min(TIME).alias("_first"), breach.alias("_breach"), F.max(TIME).alias("_last"))
    age = (F.unix_seconds(F.coalesce("_breach", "_last")) - F.unix_seconds("_first")) / BUCKET_SECONDS
    return ends.select(ENTITY, age.cast("long").alias("age"), F.col("_breach").isNotNull().alias("breached"))


def survival_curve(lives: DataFrame, group: str) -> DataFrame:
    """The share of lives that last beyond each age without a breach (Kaplan-Meier).

    One row for each ``group`` and age at which a life breaches. Lives that end without
    a breach count for as long as they were seen.
    """
    ages = lives.groupBy(group, "age").agg(F.count(F.lit(1)).alias("_ended"), F.count(F.when(F.col("breached"), 1)).alias("breached"))
    older = Window.partitionBy(group).orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = ages.withColumn("at_risk", F.sum("_ended").over(older)).where("breached > 0")
    up_to = Window.partitionBy(group).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("breached") / F.col("at_risk")).over(up_to)
    return at_risk.select(group, "age", "at_risk", "breached", share.alias("unbreached_share"))
