"""Where jobs keep the tables and checkpoints they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that it survives the loss of an executor. Only
a local-mode session without that setting gets a fresh temporary folder; a
cluster session without it is an error, since a folder on one machine is
not visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[int, str] = {}
#: The folders of tables that :func:`saved` wrote, for :func:`discard`.
_SAVED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Lets Spark remove a query's shuffle files as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of the Arrow batches in which Python gets its rows.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; in local mode, a temporary one
    if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        key = id(sc)
        if key not in _LOCAL_ROOT:
            _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="heapwatch-")
        root = _LOCAL_ROOT[key]
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint writes under the context's folder.
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root.

    It is not there yet, so that a writer can create it. The folder around it
    is new as well, and goes when the application ends.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    around = jvm.org.apache.hadoop.fs.Path(os.path.join(shared_root(spark), "heapwatch", f"{name}-{uuid.uuid4().hex}"))
    store = around.getFileSystem(conf)
    store.mkdirs(around)
    store.deleteOnExit(around)
    return os.path.join(around.toString(), "data")


def saved(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and read it back.

    What follows no longer depends on how ``df`` was made, so a lost executor
    costs no more than its own tasks. Shuffle files that the write needed go
    when it is done, and don't pile up over a job of many steps.

    Spark hands 10,000 rows at a time to Python, however long their texts are;
    ``batch_bytes`` bounds their size as well.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, name)
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(folder)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    table = spark.read.schema(df.schema).parquet(folder)
    _SAVED[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that :func:`saved` returned, once nothing reads them any
    more. Other DataFrames are left alone."""
    for table in tables:
        if folder := _SAVED.pop(table, None):
            spark = table.sparkSession
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
