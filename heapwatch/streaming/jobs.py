"""Streaming jobs: bucket counts, memory breach alerts and the panel.

Each job reads exports with the file stream source and keeps its result in
a stored table through ``foreachBatch``. Progress lives in the query's
checkpoint folder, so a stopped query resumes where it left off; a batch
that ran but did not commit is replayed, and every sink merge is idempotent,
so a replay counts nothing twice. No watermark is set: a row is never too
late, whatever its time, and the stored rows of its bucket are revised.

``start_*`` functions start a query for any trigger (``available_now`` for
a catch-up run, ``processing_time`` for a continuous one). The ``*_job``
functions run one catch-up over a dataset folder and return the result.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heapwatch.functions.columns import utilization
from heapwatch.operators.align import latest_per_component
from heapwatch.operators.clean import samples_of
from heapwatch.plans.panel_store import PanelStore, within
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import BY_TABLE, DEFAULT_CONFIG, ENTITY, MEMORY, TIME, PanelConfig
from heapwatch.streaming.keyed_store import DAY, PART, KeyedStore
from heapwatch.streaming.sources import checkpoint_path, export_paths, read_export_streams

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField(ENTITY, T.StringType()),
        T.StructField(TIME, T.TimestampType()),
        T.StructField("samples", T.LongType()),
    ]
)
POOL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField(ENTITY, T.StringType()),
        T.StructField(TIME, T.TimestampType()),
        T.StructField("component", T.StringType()),
        T.StructField("sample_time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)
MEMORY_SCHEMA = T.StructType(
    [
        T.StructField(ENTITY, T.StringType()),
        T.StructField(TIME, T.TimestampType()),
        T.StructField(MEMORY.metric, T.DoubleType()),
        T.StructField("memory_rate", T.DoubleType()),
        T.StructField("alert", T.BooleanType()),
    ]
)


def _start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read by several actions of the merge; keep it
        # once rather than re-reading the files.
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        df.writeStream.outputMode("append")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ----------------------------------------------------------------- counts


class BucketCounts:
    """Sample rows per table, pod and bucket, repeats included.

    Each micro-batch leaves its own partial counts, and reading adds them up, so the
    stream itself keeps no state, however long it runs. Every ``MERGE`` batches are merged
    into one range of the next level, every ``MERGE`` ranges of that into one of the level
    above, and so on: after n batches there are at most 2 * ``MERGE`` folders for each of
    log(n) levels, and a row was rewritten log(n) times.

    A range is merged before the folders of its parts are used again, which is
    ``MERGE`` ranges later. Until it is whole, its parts count. A replayed batch writes
    the same counts and merges to the same folders, so it changes nothing.
    """

    MERGE = 16

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.path = os.path.join(root, "counts")

    def add(self, samples: DataFrame, batch_id: int) -> None:
        self._write(samples.withColumn("samples", F.lit(1)), 0, batch_id)
        level, done = 0, batch_id + 1
        while done % self.MERGE == 0:
            parts = self._stored([(level, i) for i in range(done - self.MERGE, done)])
            level, done = level + 1, done // self.MERGE
            self._write(parts, level, done - 1)

    def _write(self, counts: DataFrame, level: int, number: int) -> None:
        """Write the sums of ``counts`` as a level's range of that number."""
        folder = os.path.join(self.path, f"level={level}", f"slot={number % (2 * self.MERGE)}")
        _added_up(counts).withColumn("range", F.lit(number)).write.mode("overwrite").parquet(folder)

    def _stored(self, ranges: list[tuple[int, int]] | None = None) -> DataFrame:
        """The rows of whole ranges: of some, or else of all that no larger one holds."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        whole = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "level=*", "slot=*", "_SUCCESS"))
        folders = [f.getPath().getParent().toString() for f in whole.getFileSystem(conf).globStatus(whole) or ()]
        schema = T.StructType([*COUNT_SCHEMA, *(T.StructField(c, T.IntegerType()) for c in ("range", "level", "slot"))])
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        if ranges is None:
            ranges, held = [], 0
            for level, number in sorted(map(tuple, rows.select("level", "range").distinct().collect()), key=lambda r: (-r[0], r[1])):
                # All batches before the end of a range are in ranges of its level or above.
                if number * self.MERGE**level >= held:
                    ranges.append((level, number))
                    held = (number + 1) * self.MERGE**level
        numbers = defaultdict(list)
        for level, number in ranges:
            numbers[level].append(number)
        return rows.where(reduce(lambda a, b: a | b, ((F.col("level") == level) & F.col("range").isin(its) for level, its in numbers.items()), F.lit(False)))

    def read(self) -> DataFrame:
        return _added_up(self._stored())


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("table_name", ENTITY, TIME).agg(F.sum("samples").alias("samples"))


def start_bucket_counts(
    spark: SparkSession,
    paths: dict[str, str],
    root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count samples of the exports at ``paths`` into ``root/counts``."""
    streams = read_export_streams(spark, paths, max_files_per_trigger)
    return _start(
        samples_of(streams, [BY_TABLE[t] for t in paths]),
        BucketCounts(spark, root).add,
        checkpoint_path(root, "counts"),
        trigger=trigger,
    )


def streaming_bucket_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sample counts per table, pod and bucket of the four exports read as streams."""
    root = run_dir(spark, "streaming-counts")
    _finish(start_bucket_counts(spark, export_paths(folder), root))
    return BucketCounts(spark, root).read()


# ----------------------------------------------------------------- alerts


class BreachAlertSink:
    """Memory per pod and bucket kept from a stream of memory samples.

    ``pools`` holds each memory pool's latest sample per pod and bucket
    (ties to the larger value), folded batch by batch with the same
    idempotent aggregate as the batch jobs. ``memory`` holds the pools' sum
    per pod and bucket with its rate and alert flag, recomputed for the days and
    hash buckets a batch touches. Alerts are the flagged rows; a bucket whose memory is
    revised below the threshold keeps its row with the flag cleared.
    """

    def __init__(self, spark: SparkSession, root: str, config: PanelConfig = DEFAULT_CONFIG):
        self.config = config
        self.pools = KeyedStore(
            spark,
            os.path.join(root, "pools"),
            POOL_SCHEMA,
            ["table_name", ENTITY, TIME, "component"],
            TIME,
            ENTITY,
        )
        self.memory = KeyedStore(
            spark, os.path.join(root, "memory"), MEMORY_SCHEMA, [ENTITY, TIME], TIME, ENTITY
        )

    def merge(self, samples: DataFrame) -> None:
        """Fold memory samples in long form into the store."""
        touched = self.pools.fold(samples, latest_per_component)
        if not touched:
            return
        pools = self.pools.partitions(within(touched))
        total = F.sum("value")
        sums = pools.groupBy(ENTITY, TIME, DAY, PART).agg(
            total.alias(MEMORY.metric),
            utilization(total, self.config.memory_capacity).alias("memory_rate"),
        )
        self.memory.overwrite(
            sums.withColumn("alert", F.col("memory_rate") >= F.lit(self.config.threshold))
        )

    def alerts(self) -> DataFrame:
        """One row per pod and bucket at or over the threshold."""
        return self.memory.read().where(F.col("alert")).drop("alert")


def start_breach_alerts(
    spark: SparkSession,
    path: str,
    root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    config: PanelConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Raise memory breach alerts from the memory export at ``path`` into ``root``."""
    streams = read_export_streams(spark, {MEMORY.table: path}, max_files_per_trigger)
    sink = BreachAlertSink(spark, root, config)
    return _start(
        samples_of(streams, [MEMORY]),
        lambda batch, _: sink.merge(batch),
        checkpoint_path(root, "alerts"),
        trigger=trigger,
    )


def streaming_breach_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Breach alerts per pod and bucket from the memory export read as a stream."""
    root = run_dir(spark, "streaming-alerts")
    _finish(start_breach_alerts(spark, export_paths(folder)[MEMORY.table], root))
    return BreachAlertSink(spark, root).alerts()


# ------------------------------------------------------------------ panel


def start_panel_stream(
    spark: SparkSession,
    paths: dict[str, str],
    root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    parts: int = 16,
    config: PanelConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Build the panel of the four exports at ``paths`` continuously into a
    :class:`PanelStore` under ``root/store``. Every micro-batch is merged
    like a batch of the incremental panel, which is idempotent."""
    streams = read_export_streams(spark, paths, max_files_per_trigger)
    store = PanelStore(spark, os.path.join(root, "store"), parts=parts, config=config)
    return _start(
        samples_of(streams, [BY_TABLE[t] for t in paths]),
        lambda batch, _: store.merge_samples(batch),
        checkpoint_path(root, "panel"),
        trigger=trigger,
    )


def streaming_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """The panel of the four exports read as streams."""
    root = run_dir(spark, "streaming-panel")
    _finish(start_panel_stream(spark, export_paths(folder), root))
    return PanelStore(spark, os.path.join(root, "store"), parts=16).panel()

