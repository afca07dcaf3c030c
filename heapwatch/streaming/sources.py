"""Reading metric exports as streams.

The file stream source takes a folder that new export files land in. A
single export file is read through a glob that matches only that file, so
the same job runs over a landing folder and over one stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from heapwatch.sources.exports import export_path
from heapwatch.spec import METRICS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file stream source accepts it: a folder as it is, a
    file as a glob (its last character in brackets) matching only itself."""
    if _is_dir(spark, path):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_export_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An export folder or file read as a stream of Parquet files.

    Without ``schema`` the schema is taken from the files present now (only
    their footers are read). ``max_files_per_trigger`` bounds the files per
    micro-batch; files are taken oldest first.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def export_paths(folder: str) -> dict[str, str]:
    """Paths of the four exports of a dataset folder, keyed by table name."""
    return {m.table: export_path(folder, m.table) for m in METRICS}


def read_export_streams(
    spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """Several exports as streams, keyed by table name."""
    return {
        table: read_export_stream(spark, p, max_files_per_trigger=max_files_per_trigger)
        for table, p in paths.items()
    }


def checkpoint_path(root: str, name: str) -> str:
    """Where a streaming query under ``root`` keeps its progress."""
    return os.path.join(root, "checkpoints", name)
