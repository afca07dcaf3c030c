"""A Parquet table of keyed rows that micro-batches are merged into.

Rows are partitioned by the UTC ``day`` of a time column and a hash bucket
(``part``) of an entity column. A merge reads only the partitions its rows
fall in, combines old and new rows there, and rewrites those partitions
with dynamic partition overwrite; the rest of the table is not touched.
Streams over time-ordered exports touch the recent days only, so a merge
costs in proportion to the batch, not to the history.

Both merges are idempotent: replaying a micro-batch after a failure, as
Structured Streaming does when a batch did not commit, leaves the table as
the first run left it. Keys are never removed, so a touched partition
always keeps at least one row and dynamic overwrite replaces it whole.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heapwatch.functions.columns import utc_day
from heapwatch.sources.workspace import shared_root

DAY = "day"
PART = "part"


def hash_part(entity: str, parts: int) -> Column:
    """The hash bucket of a row's entity."""
    return F.pmod(F.xxhash64(F.col(entity)), F.lit(parts)).cast("int")


class KeyedStore:
    """Rows with unique ``keys`` stored under ``path``.

    ``schema`` is the rows' schema without the partition columns; ``time``
    and ``entity`` name the columns the partitions are derived from. Columns named in
    ``by``, which are never NULL and have few values, divide the table further.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: list[str],
        time: str,
        entity: str,
        parts: int = 16,
        by: tuple[str, ...] = (),
    ) -> None:
        shared_root(spark)
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.time = time
        self.entity = entity
        self.parts = parts
        self.folders = [*by, DAY, PART]

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(f.name) for f in self.schema.fields],
            utc_day(self.time).alias(DAY),
            hash_part(self.entity, self.parts).alias(PART),
        )

    def exists(self, path: str | None = None) -> bool:
        """Is there a folder at ``path``, or else at the store's own?"""
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path or self.path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def _stored(self) -> DataFrame:
        full = T.StructType(
            self.schema.fields
            + [T.StructField(DAY, T.DateType()), T.StructField(PART, T.IntegerType())]
        )
        return self.spark.read.schema(full).parquet(self.path)

    def partitions(self, wanted: Column) -> DataFrame:
        """Stored rows with ``day`` and ``part``, where a condition on these two holds."""
        return self._stored().where(wanted)

    def _merge(self, rows: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[tuple[date, int]]:
        new = self._partitioned(rows)
        # Days and hash buckets the batch touches: a bounded, small list.
        touched = [tuple(r) for r in new.select(*self.folders).distinct().collect()]
        if not touched:
            return []
        old = None
        if self.exists():
            old = self._stored()
            for name, values in zip(self.folders, zip(*touched)):
                old = old.where(F.col(name).isin(sorted(set(values))))
            old = old.drop(DAY, PART)
        # The files read here are replaced only when every task has written its own.
        self.overwrite(self._partitioned(combine(old, new.drop(DAY, PART))))
        return sorted({folder[-2:] for folder in touched})

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` (with ``day`` and ``part``) lie in."""
        (
            rows.hint("rebalance", *self.folders)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.folders)
            .parquet(self.path)
        )

    def replace(self, rows: DataFrame) -> None:
        """Upsert: the stored rows of the keys in ``rows`` become ``rows``."""

        def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
            if old is None:
                return new
            kept = old.join(new.select(*self.keys), on=self._key_match(old, new), how="left_anti")
            return kept.unionByName(new)

        self._merge(rows, combine)

    def fold(self, rows: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> list[tuple[date, int]]:
        """Combine ``rows``, of which several may have one key, with the stored rows by
        ``reduce``, which must give one row per key and be idempotent (``reduce(reduce(x) + y)`` equal to
        ``reduce(x + y)``, and ``y`` applied twice equal to once).

        Returns the day and hash bucket of each partition that ``rows`` lie in."""
        return self._merge(rows, lambda old, new: reduce(new if old is None else old.unionByName(new)))

    def _key_match(self, old: DataFrame, new: DataFrame):
        return [old[k].eqNullSafe(new[k]) for k in self.keys]

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Stored rows matching ``keys`` on the key columns it has, reading
        only their partitions. ``keys`` must hold the time and entity columns."""
        part_keys = self._partitioned_keys(keys)
        touched = part_keys.select(DAY, PART).distinct().collect()
        if not touched or not self.exists():
            return self.spark.createDataFrame([], self.schema)
        days = sorted({r[DAY] for r in touched})
        parts = sorted({r[PART] for r in touched})
        stored = self._stored().where(F.col(DAY).isin(days) & F.col(PART).isin(parts))
        # ``keys`` may hold a leading part of the key, such as the pod and
        # bucket of rows keyed by pod, bucket and memory pool.
        on = [k for k in self.keys if k in keys.columns]
        return stored.join(keys.select(*on).distinct(), on=on, how="left_semi").drop(DAY, PART)

    def _partitioned_keys(self, keys: DataFrame) -> DataFrame:
        return keys.select(
            utc_day(self.time).alias(DAY),
            hash_part(self.entity, self.parts).alias(PART),
        )

    def read(self) -> DataFrame:
        """The stored rows, without the partition columns."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self._stored().drop(DAY, PART)
