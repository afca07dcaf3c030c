"""A stored panel kept up to date as export batches arrive.

The store holds three Parquet tables:

``latest``
    each series' latest sample per pod, component and 2-minute bucket, the
    input of the panel. Taking the latest sample is an associative,
    idempotent aggregate, so folding a batch into it gives the same table as
    aggregating all rows at once, and folding the same batch twice changes
    nothing.
``days``
    how many buckets each pod has on each day, and how many with a CPU
    reading: a few numbers a day, from which the reach of a change follows.
``panel``
    the 11-column panel.

``latest`` and ``panel`` are partitioned by UTC day and a hash bucket of the pod
name (``part``), ``latest`` by export table as well, so that a batch of one metric
leaves the samples of the others alone. A panel row depends on its pod's neighbouring rows: the row before,
the memory a few rows ahead, and the nearest CPU readings on both sides. So a
batch changes the days it has rows of, and those whose rows are near enough to
them, which for most pods are the day before and the day after. Only these days
are derived again, from their own samples and those of the neighbouring rows they
look at. Pods that paused are no exception: their days reach as far as the pause.

Each table is rewritten with dynamic partition overwrite, so a failed merge leaves
other partitions as they were, and rerunning it (or a replayed micro-batch)
converges to the same store.
"""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heapwatch.functions.columns import utc_day
from heapwatch.operators.align import SERIES_KEYS, latest_per_component
from heapwatch.operators.clean import samples_of
from heapwatch.plans.panel import derive_panel, raw_panel
from heapwatch.sources.workspace import shared_root
from heapwatch.spec import BY_TABLE, CPU, DEFAULT_CONFIG, ENTITY, PANEL_COLUMNS, PANEL_DDL, TIME, PanelConfig
from heapwatch.streaming.keyed_store import DAY, PART, KeyedStore, hash_part

# Hash buckets of pod names within a day. A merge rewrites whole buckets, so more
# buckets make small merges cheaper; a cluster would size this to the pod count.
DEFAULT_PARTS = 64

LATEST_DDL = "table_name STRING, pod_name STRING, start_time TIMESTAMP, component STRING, sample_time TIMESTAMP, value DOUBLE"
DAYS_DDL = f"{ENTITY} STRING, {DAY} DATE, buckets LONG, cpu_buckets LONG, {PART} INT"

Partition = tuple[date, int]


def within(partitions: list[Partition]) -> Column:
    """True for rows in one of the partitions; prunes the folders of all others."""
    days = defaultdict(set)
    for day, part in partitions:
        days[part].add(day)
    # Most hash buckets have the same days.
    parts = defaultdict(list)
    for part, its in days.items():
        parts[tuple(sorted(its))].append(part)
    each = [F.col(DAY).isin(*its) & F.col(PART).isin(*some) for its, some in parts.items()]
    return reduce(lambda a, b: a | b, each, F.lit(False))


def between(count: str, marked: Column) -> tuple[Column, Column]:
    """How much of ``count`` a pod has between a day and the nearest marked day before
    it, and after it. NULL if there is none."""
    of_pod = Window.partitionBy(ENTITY)
    end = F.col(f"{count}_so_far")
    before = F.max(F.when(marked, end)).over(of_pod.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(marked, end - F.col(count))).over(of_pod.orderBy(F.desc(DAY)).rowsBetween(Window.unboundedPreceding, -1))
    return end - F.col(count) - before, after - end


def reached_by(changed: Column, horizon: int) -> Column:
    """Can a pod's panel rows of a day depend on its samples of a changed day?"""
    since, until = between("buckets", changed)
    cpu_since, cpu_until = between("cpu_buckets", changed & (F.col("cpu_buckets") > 0))
    # A row takes the first CPU difference at or after it, and a difference needs two readings.
    return changed | (since == 0) | (until < horizon) | (cpu_since == 0) | (cpu_until < 2)


def looked_at_by(derived: Column, horizon: int) -> Column:
    """Do the panel rows of a derived day look at the pod's samples of this day?"""
    since, until = between("buckets", derived)
    cpu_since, cpu_until = between("cpu_buckets", derived)
    return derived | (since < horizon) | (until == 0) | (F.col("cpu_buckets") > 0) & ((cpu_since < 2) | (cpu_until == 0))


class PanelStore:
    """A panel stored under ``root/panel`` and merged batch by batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        parts: int = DEFAULT_PARTS,
        config: PanelConfig = DEFAULT_CONFIG,
    ) -> None:
        shared_root(spark)
        self.spark = spark
        self.config = config
        self.parts = parts
        self.latest = KeyedStore(spark, os.path.join(root, "latest"), T.StructType.fromDDL(LATEST_DDL), list(SERIES_KEYS), TIME, ENTITY, parts, by=("table_name",))
        self.stored = KeyedStore(spark, os.path.join(root, "panel"), T.StructType.fromDDL(PANEL_DDL), [ENTITY, TIME], TIME, ENTITY, parts)
        self.days_path = os.path.join(root, "days")

    def _update_days(self, touched: list[Partition]) -> DataFrame:
        """Count the touched partitions anew; all days of the pods in their hash buckets."""
        has_cpu = F.max((F.col("table_name") == CPU.table).cast("int")).alias("has_cpu")
        buckets = self.latest.partitions(within(touched)).groupBy(ENTITY, TIME, DAY, PART).agg(has_cpu)
        fresh = buckets.groupBy(ENTITY, DAY, PART).agg(F.count(F.lit(1)).alias("buckets"), F.sum("has_cpu").alias("cpu_buckets"))
        days = fresh.select(ENTITY, DAY, "buckets", "cpu_buckets", PART)
        if self.latest.exists(self.days_path):
            old = self.spark.read.schema(DAYS_DDL).parquet(self.days_path)
            days = days.unionByName(old.where(F.col(PART).isin({part for _, part in touched}) & ~within(touched)))
        # Cut from the files it was read from, which are then overwritten.
        days = days.hint("rebalance", PART).checkpoint(eager=True)
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self.days_path)
        return days

    def _partitions(self, days: DataFrame, wanted: Column) -> list[Partition]:
        """The partitions with a wanted day of some pod: as many as there are folders."""
        so_far = Window.partitionBy(ENTITY).orderBy(DAY)
        counted = days.withColumns({f"{c}_so_far": F.sum(c).over(so_far) for c in ("buckets", "cpu_buckets")})
        rows = counted.withColumn("wanted", wanted).where("wanted").select(DAY, PART).distinct().collect()
        return [(r[DAY], r[PART]) for r in rows]

    def merge_samples(self, samples: DataFrame) -> list[Partition]:
        """Fold usable samples into the store and derive the panel of every day they
        reach again. Returns the partitions of the panel that were rewritten."""
        touched = self.latest.fold(samples, latest_per_component)
        if not touched:
            return []
        days = self._update_days(touched)
        derived = self._partitions(days, reached_by(within(touched), self.config.horizon))
        sources = self._partitions(days, looked_at_by(within(derived), self.config.horizon))
        # By pod, so that the pivot and every window share one exchange.
        latest = self.latest.partitions(within(sources)).drop(DAY, PART).repartition(ENTITY)
        panel = derive_panel(raw_panel(latest), self.config)
        part = hash_part(ENTITY, self.parts)
        self.stored.overwrite(panel.withColumns({DAY: utc_day(TIME), PART: part}).where(within(derived)))
        return derived

    def merge_exports(self, batch: dict[str, DataFrame]) -> list[Partition]:
        """Fold a batch of raw export rows, keyed by table name, into the store.

        A batch may hold any subset of rows of any of the four exports."""
        specs = [BY_TABLE[t] for t in batch]
        return self.merge_samples(samples_of(batch, specs)) if specs else []

    def panel(self) -> DataFrame:
        """The stored panel in the 11 panel columns; empty before the first merge."""
        return self.stored.read().select(*PANEL_COLUMNS)
