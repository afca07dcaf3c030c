"""Reading raw metric exports.

A dataset folder holds one Parquet table per metric export
(``<folder>/<table>.parquet``). CSV exports are read as strings first, header
lines are removed, and columns are then cast by name, so a header line quoted
differently cannot turn every column into a string.
"""

from __future__ import annotations

import csv
import os
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heapwatch.spec import BY_TABLE, HEADER_MARKER, METRICS, MetricSpec

# Declared types of the export columns that are not strings.
EXPORT_TYPES = {
    "start_time": "timestamp",
    "end_time": "timestamp",
    "sample_value": "double",
}


CSV_OPTIONS = {
    "header": True,
    "enforceSchema": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Stands for an empty field, so that it differs from quoted empty text.
    "nullValue": "\u0001",
}


def export_path(folder: str, table: str) -> str:
    """Location of one export table inside a dataset folder."""
    return os.path.join(folder, f"{table}.parquet")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read one export table stored as Parquet."""
    return spark.read.parquet(path)


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four metric exports of a dataset folder, keyed by table name."""
    return {m.table: read_export(spark, export_path(folder, m.table)) for m in METRICS}


def library_name(column: str) -> str:
    """The name this library gives a column of a raw export: the monitoring system
    writes ``metric:pod``, ``resource:cluster`` and ``value``."""
    return "sample_value" if column == "value" else column.replace(":", "_", 1)


def utc_time(text: str) -> Column:
    """A timestamp written as text; without an offset it means UTC. NULL if unreadable."""
    bare = F.col(text).rlike(r"^\S+[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$")
    return F.try_to_timestamp(F.when(bare, F.concat(text, F.lit("Z"))).otherwise(F.col(text)))


def csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` with the hash of its first line, and whether a record in it
    spans several lines. Spark would sort all lines to keep a text of each file instead."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start").withColumn("place", F.monotonically_increasing_id())
    # Only a record that goes on in the next line has an odd number of quotes.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.groupBy("file_path").agg(
        F.min_by(F.xxhash64("value"), F.when(F.col("file_block_start") == 0, F.col("place"))).alias("header"), F.max(quotes % 2 == 1).alias("spans")
    )


def csv_layouts(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files under ``path`` by their header line, and by whether a record in them spans
    several lines.

    The files are looked through once, as lines. Few layouts and the file names, which
    Spark lists itself to read them, are all that comes back. One file of each layout is
    asked for its header line.
    """
    found, headers = defaultdict(list), {}
    for r in csv_files(spark, path).collect():
        # The reader takes its paths as patterns.
        file = re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(r.file_path))
        if r.header not in headers:
            headers[r.header] = spark.read.text(file).where("_metadata.file_block_start = 0").first().value.strip("\ufeff")
        found[headers[r.header], r.spans].append(file)
    return found


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob of CSV exports with a header row.

    Each file's columns go by its own header, so files may differ in their order, and
    a column that a file lacks is NULL. Names are the monitoring system's or this
    library's. A quoted field may hold line breaks; files with such fields are each
    read by one task, all others are split. An empty field is NULL, a quoted one empty text.

    Every column is read as a string; header lines repeated inside concatenated files are
    dropped, then the time and value columns are cast to their declared types by name
    (unparseable text becomes NULL). Times without an offset are UTC.
    """
    parts = []
    for (header, spans), files in csv_layouts(spark, path).items():
        names = [library_name(name) for name in next(csv.reader([header]))]
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        parts.append(spark.read.schema(schema).options(multiLine=spans, **CSV_OPTIONS).csv(files))
    if not parts:
        raise FileNotFoundError(f"no export with a header line at {path}")
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    raw = raw.where(F.col("metric_type").isNull() | (F.col("metric_type") != HEADER_MARKER))
    casts = {"timestamp": utc_time, "double": lambda name: F.col(name).try_cast("double")}
    return raw.withColumns({name: casts[kind](name) for name, kind in EXPORT_TYPES.items() if name in raw.columns})


def spec_of(table: str) -> MetricSpec:
    """The metric specification of an export table."""
    return BY_TABLE[table]
