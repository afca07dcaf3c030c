"""Streaming jobs end where the batch jobs over the whole tables end.

Each export is cut into pieces by a row hash and the pieces land as new
files in a landing folder, in two waves. The query catches up on the first
wave, stops, and resumes from its checkpoint for the second, reading one
file per micro-batch. Rows of early buckets arrive in the second wave, so
late rows are kept and revise what the first run stored.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from heapwatch.operators.clean import samples_of
from heapwatch.plans.memory_jobs import memory_breaches_job
from heapwatch.plans.panel_jobs import build_panel_job
from heapwatch.plans.panel_store import PanelStore
from heapwatch.plans.sample_jobs import bucket_sample_counts_job
from heapwatch.sources.exports import read_exports
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import MEMORY
from heapwatch.streaming import jobs as S

PIECES = 4


def land(exports, landing: str, wave: int) -> dict[str, str]:
    """Append wave 0 (the first half of the pieces) or wave 1 (the rest) of
    every export to ``landing/<table>``, one file per piece."""
    paths = {}
    for table, df in exports.items():
        key = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(PIECES))
        path = os.path.join(landing, table)
        for i in range(wave * PIECES // 2, (wave + 1) * PIECES // 2):
            df.where(key == i).coalesce(1).write.mode("append").parquet(path)
        paths[table] = path
    return paths


def same(got, want):
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def run_twice(spark, odd_dir, start):
    """Land and catch up twice with one checkpoint; return the run's root."""
    exports = read_exports(spark, odd_dir)
    root = run_dir(spark, "test-stream")
    landing = os.path.join(root, "landing")
    for wave in (0, 1):
        paths = land(exports, landing, wave)
        query = start(paths, root)
        query.awaitTermination()
        assert query.exception() is None
    return root


def test_bucket_counts_resume_and_late_rows(spark, odd_dir):
    root = run_twice(
        spark,
        odd_dir,
        lambda paths, root: S.start_bucket_counts(spark, paths, root, max_files_per_trigger=1),
    )
    want = bucket_sample_counts_job(spark, odd_dir).select(
        "table_name", "pod_name", "start_time", "samples"
    )
    same(S.BucketCounts(spark, root).read(), want)


def test_breach_alerts_resume_and_late_rows(spark, odd_dir):
    root = run_twice(
        spark,
        odd_dir,
        lambda paths, root: S.start_breach_alerts(
            spark, paths[MEMORY.table], root, max_files_per_trigger=1
        ),
    )
    want = memory_breaches_job(spark, odd_dir)
    same(S.BreachAlertSink(spark, root).alerts().select(*want.columns), want)


def test_panel_stream_resume_and_late_rows(spark, odd_dir):
    root = run_twice(
        spark,
        odd_dir,
        lambda paths, root: S.start_panel_stream(
            spark, paths, root, max_files_per_trigger=1, parts=4
        ),
    )
    want = build_panel_job(spark, odd_dir)
    got = PanelStore(spark, os.path.join(root, "store"), parts=4).panel()
    same(got.select(*want.columns), want)


def test_alert_sink_replay_changes_nothing(spark, small_dir):
    samples = samples_of(read_exports(spark, small_dir), [MEMORY])
    sink = S.BreachAlertSink(spark, run_dir(spark, "test-alert-replay"))
    sink.merge(samples)
    first = sink.alerts()
    first = spark.createDataFrame(first.collect(), first.schema)
    sink.merge(samples)
    same(sink.alerts(), first)


def test_counts_of_many_batches_stay_in_few_folders(spark, monkeypatch):
    monkeypatch.setattr(S.BucketCounts, "MERGE", 2)
    root = run_dir(spark, "test-compaction")
    counts = S.BucketCounts(spark, root)
    times = "timestamp_seconds(1709510400 + 120 * (id % 3)) as start_time"
    for batch in range(13):
        # Made up: batch number n has n samples, so every sum tells which batches it holds.
        samples = spark.range(batch).selectExpr("'t' as table_name", "'p' as pod_name", times)
        counts.add(samples, batch)
        if batch in (3, 7, 10):
            # A batch that was not committed runs again.
            counts.add(samples, batch)
        assert counts.read().agg(F.sum("samples")).first()[0] == (sum(range(batch + 1)) or None)
    folders = [os.path.join(level, slot) for level in glob.glob(f"{counts.path.removeprefix('file:')}/level=*") for slot in os.listdir(level)]
    assert len(folders) == 4 + 4 + 3 + 1
    assert counts.read().count() == 3
    # A merge that was cut off leaves a folder without its mark; its parts count instead.
    monkeypatch.setattr(S.BucketCounts, "_write", lambda self, rows, level, number, write=S.BucketCounts._write: write(self, rows, level, number) if level == 0 else None)
    for batch in (13, 14, 15):
        counts.add(spark.range(batch).selectExpr("'t' as table_name", "'p' as pod_name", times), batch)
    assert counts.read().agg(F.sum("samples")).first()[0] == sum(range(16))


def test_store_keeps_one_row_a_key_from_its_first_batch_on(spark, tmp_path):
    # Made-up samples of one memory pool.
    row = "'mem_export' table_name, 'a' pod_name, timestamp'2024-03-04 00:00:00' start_time, 'heap' component"
    samples = spark.sql(f"SELECT {row}, timestamp'2024-03-04 00:00:01' sample_time, value FROM VALUES (1D), (2D) AS t(value)")
    pools = S.BreachAlertSink(spark, str(tmp_path)).pools
    for _ in range(2):
        pools.fold(samples, S.latest_per_component)
        assert [r.value for r in pools.read().collect()] == [2.0]
