"""Jobs that keep stored tables up to date as export batches arrive.

``incremental_panel_merge`` folds each export into a :class:`PanelStore`
as its own batch, the way exports land one metric at a time, and returns
the stored panel. ``export_ingest_append`` appends each export to a
:class:`SampleTable` of clean samples. Both write under a fresh folder of
the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heapwatch.plans import sql_views as V
from heapwatch.plans.panel_jobs import PANEL_SQL
from heapwatch.plans.panel_store import PanelStore
from heapwatch.sources.exports import read_exports
from heapwatch.sources.sample_table import SampleTable
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import METRICS

# Hash buckets of the store a job run writes; a long-lived store on a cluster
# sizes this to its pod count.
JOB_PARTS = 16


def merge_exports_one_by_one(store: PanelStore, exports: dict[str, DataFrame]) -> DataFrame:
    """Merge each export into ``store`` as a separate batch; the stored panel."""
    for table, df in exports.items():
        store.merge_exports({table: df})
    return store.panel()


def incremental_panel_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """The panel kept in a store that the four exports were merged into one
    after another; equal to the panel built from all rows at once."""
    store = PanelStore(spark, run_dir(spark, "panel-store"), parts=JOB_PARTS)
    return merge_exports_one_by_one(store, read_exports(spark, folder))


# The stored panel equals the panel built from all rows at once.
INCREMENTAL_PANEL_MERGE_SQL = PANEL_SQL


def ingest_exports(table: SampleTable, exports: dict[str, DataFrame]) -> DataFrame:
    """Append each export to ``table`` as a batch; the stored samples."""
    for spec in METRICS:
        if spec.table in exports:
            table.append(exports[spec.table], spec, batch_id=spec.table)
    return table.samples()


def export_ingest_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean samples of the four exports appended to a stored table, one row
    per distinct (metric, pod, component, sample time, value)."""
    table = SampleTable(spark, run_dir(spark, "sample-table"))
    return ingest_exports(table, read_exports(spark, folder))


EXPORT_INGEST_APPEND_SQL = "\nUNION\n".join(
    f"SELECT '{spec.metric}' AS metric_name, pod_name, component, sample_time, "
    f"start_time AS bucket, value FROM ({V.samples_select(spec)})"
    for spec in METRICS
)
