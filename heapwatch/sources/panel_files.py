"""Sinks and readers for the panel: Parquet, and CSV with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.spec import PANEL_DDL

# Timestamps written to and parsed from CSV: ISO-8601 with microseconds and offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": True,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def escape_text(text: str) -> F.Column:
    """Text on one line: ``\\n`` and ``\\r`` for line breaks, ``\\e`` for the empty text
    (an empty field is NULL) and a doubled backslash. Files so stay splittable."""
    one_line = F.replace(F.replace(F.replace(F.col(text), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.when(F.col(text) == "", "\\e").otherwise(one_line)


def unescape_text(text: str) -> F.Column:
    """The inverse of :func:`escape_text`."""

    def breaks(part: F.Column) -> F.Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    parts = F.transform(F.split(F.col(text), r"\\\\", -1), breaks)
    return F.when(F.col(text) == "\\e", "").otherwise(F.array_join(parts, "\\"))


def _on_text(df: DataFrame, change) -> DataFrame:
    return df.withColumns({name: change(name) for name, kind in df.dtypes if kind == "string"})


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row.

    ``single_file`` gives one part file, as a downstream tool reading one
    file expects; it funnels the write through one task, so turn it off for
    large panels. The upstream stages keep their parallelism either way.
    """
    out = df.repartition(1) if single_file else df
    _on_text(out, escape_text).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_panel_csv(spark: SparkSession, path: str, schema: str = PANEL_DDL) -> DataFrame:
    """Read a panel written as CSV with a declared schema.

    Lines that repeat the header inside the files (from concatenation) are
    dropped: they are the rows whose ``pod_name`` reads ``pod_name`` and
    whose timestamp did not parse.
    """
    df = spark.read.schema(schema).options(mode="PERMISSIVE", **CSV_OPTIONS).csv(path)
    header_like = (F.col("pod_name") == F.lit("pod_name")) & F.col("start_time").isNull()
    return _on_text(df.where(~F.coalesce(header_like, F.lit(False))), unescape_text)
