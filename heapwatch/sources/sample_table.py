"""A stored table of clean samples that raw export batches are appended to.

Each batch is checked against the export schema first; rows that are not
usable samples (header lines, other metrics, missing pod or time, NULL or
NaN values) go to a quarantine table with the reason, and the samples are
appended only where the table does not already hold them. Reruns of a batch
and exports that overlap earlier ones therefore add nothing twice.

Layout under ``root``:

``samples``
    ``metric_name, pod_name, component, sample_time, bucket, value``,
    partitioned by ``metric_name`` and the UTC ``day`` of the bucket. The
    duplicate check reads only the (metric, day) folders a batch touches,
    so its cost follows the batch, not the history.
``quarantine``
    the rejected raw rows with ``reason``, partitioned by ``table_name`` and
    ``batch_id``; a rerun of a batch under the same id replaces its rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heapwatch.functions.columns import component_of, floor_to_bucket, utc_day
from heapwatch.operators.clean import sample_filter, validation_reason
from heapwatch.spec import MetricSpec

SAMPLE_KEY = ("metric_name", "pod_name", "component", "sample_time", "value")
SAMPLE_COLUMNS = ("metric_name", "pod_name", "component", "sample_time", "bucket", "value")

# Export columns a batch must carry, with the types they must have.
REQUIRED_TYPES = {
    "metric_type": T.StringType(),
    "metric_pod": T.StringType(),
    "start_time": T.TimestampType(),
    "sample_value": T.DoubleType(),
}


class SchemaMismatch(ValueError):
    """A batch lacks a required export column or carries it with another type."""


def check_schema(batch: DataFrame, spec: MetricSpec) -> None:
    """Raise :class:`SchemaMismatch` unless ``batch`` has every column a sample
    of ``spec`` is read from, with its declared type."""
    fields = {f.name: f.dataType for f in batch.schema.fields}
    wanted = dict(REQUIRED_TYPES)
    wanted.update({c: T.StringType() for c in spec.components})
    problems = []
    for name, kind in wanted.items():
        if name not in fields:
            problems.append(f"missing {name}")
        elif fields[name] != kind and not (
            kind == T.TimestampType() and fields[name] == T.TimestampNTZType()
        ):
            problems.append(f"{name} is {fields[name].simpleString()}, not {kind.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{spec.table}: " + "; ".join(problems))


def batch_samples(batch: DataFrame, spec: MetricSpec) -> DataFrame:
    """The usable samples of a raw batch in the stored columns, plus ``day``."""
    bucket = floor_to_bucket("start_time")
    return batch.where(sample_filter(spec)).select(
        F.lit(spec.metric).alias("metric_name"),
        F.col("metric_pod").alias("pod_name"),
        component_of(spec, batch.columns).alias("component"),
        F.col("start_time").cast("timestamp").alias("sample_time"),
        bucket.alias("bucket"),
        F.col("sample_value").alias("value"),
        utc_day(bucket).alias("day"),
    )


class SampleTable:
    """Clean samples stored under ``root/samples``, rejected rows under
    ``root/quarantine``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.samples_path = os.path.join(root, "samples")
        self.quarantine_path = os.path.join(root, "quarantine")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def append(self, batch: DataFrame, spec: MetricSpec, batch_id: str | None = None) -> None:
        """Check, quarantine and append one raw export batch of ``spec``."""
        check_schema(batch, spec)
        batch_id = batch_id or uuid.uuid4().hex
        self._quarantine(batch, spec, batch_id)
        rows = batch_samples(batch, spec)
        # (metric, day) folders the batch touches: four metrics times the days
        # the export spans, a small bounded list.
        touched = [r["day"] for r in rows.select("day").distinct().collect()]
        new = self._distinct(rows)
        if not touched:
            return
        if self._exists(os.path.join(self.samples_path, f"metric_name={spec.metric}")):
            stored = self.spark.read.parquet(self.samples_path).where(
                (F.col("metric_name") == F.lit(spec.metric)) & F.col("day").isin(touched)
            )
            cond = [new[c].eqNullSafe(stored[c]) for c in SAMPLE_KEY]
            new = new.join(stored, on=cond, how="left_anti")
        (
            # Few files a day, but as many tasks as the day's size asks for.
            new.hint("rebalance", "day")
            .write.mode("append")
            .partitionBy("metric_name", "day")
            .parquet(self.samples_path)
        )

    @staticmethod
    def _distinct(rows: DataFrame) -> DataFrame:
        """Each sample once. Samples are dealt out first: few come twice, so looking for them
        within an input split would drop little and hold the whole split in memory."""
        return rows.repartition("pod_name", "component", "sample_time").dropDuplicates(list(SAMPLE_KEY))

    def _quarantine(self, batch: DataFrame, spec: MetricSpec, batch_id: str) -> None:
        rejected = batch.where(~F.coalesce(sample_filter(spec), F.lit(False))).select(
            *batch.columns,
            validation_reason(spec).alias("reason"),
            F.lit(spec.table).alias("table_name"),
            F.lit(batch_id).alias("batch_id"),
        )
        (
            rejected.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "batch_id")
            .parquet(self.quarantine_path)
        )

    def samples(self) -> DataFrame:
        """The stored samples in their six columns."""
        if not self._exists(self.samples_path):
            raise FileNotFoundError(f"no samples stored under {self.root}")
        return self.spark.read.parquet(self.samples_path).select(*SAMPLE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every rejected raw row with its reason, table and batch id."""
        return self.spark.read.option("mergeSchema", True).parquet(self.quarantine_path)
