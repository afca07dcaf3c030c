"""Raw CSV exports, the panel's CSV round trip, stores under another time zone, and
pods that share a name. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from heapwatch.operators import memory as M
from heapwatch.plans.panel import build_panel, memory_by_bucket
from heapwatch.sources.exports import csv_files, read_export_csv, read_exports
from heapwatch.sources.panel_files import read_panel_csv, write_single_csv
from heapwatch.sources.sample_table import SampleTable
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import MEMORY, METRICS


def raw_name(column: str) -> str:
    """The monitoring system's name for a column."""
    if column == "sample_value":
        return "value"
    for prefix in ("metric", "resource"):
        if column.startswith(f"{prefix}_") and column not in ("metric_type", "metric_kind", "resource_type"):
            return column.replace("_", ":", 1)
    return column


def test_panel_from_raw_csv_equals_the_panel_from_parquet(spark, small_dir):
    exports, read = read_exports(spark, small_dir), {}
    for spec in METRICS:
        folder = os.path.join(run_dir(spark, "test-raw-csv"), spec.table)
        rows = exports[spec.table].repartition(2)
        rows = rows.toDF(*map(raw_name, rows.columns))
        rows.write.options(header=True, escape='"', timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder)
        read[spec.table] = read_export_csv(spark, folder)
        assert set(read[spec.table].columns) == set(exports[spec.table].columns)
    want, got = build_panel(exports), build_panel(read)
    assert want.count() == got.count() > 0
    assert want.exceptAll(got).count() == 0


def test_each_csv_file_goes_by_its_own_header(spark, tmp_path, other_zone):
    # Made up: the second file has another column order, a repeated header and fewer columns.
    (tmp_path / "a b.csv").write_text(
        'metric_type,metric:pod,start_time,value,metric:area\n'
        'x/m/gauge," two\nlines, ""q"" ",2024-03-04T10:00:00.123456Z,1.5,\n'
        'x/m/gauge,back\\slash,2024-03-04 10:02:00,2,""\n'
    )
    (tmp_path / "[c].csv").write_text("value,start_time,metric_type,metric:pod\n3,2024-03-04T12:04:00+02:00,x/m/gauge,web-0\nvalue,start_time,metric_type,metric:pod\nbad,never,,\n")
    other_zone()
    micros = F.unix_micros("start_time") - 1709546400000000
    rows = read_export_csv(spark, str(tmp_path)).select("metric_pod", micros, "sample_value", "metric_area").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (" two\nlines, \"q\" ", 123456, 1.5, None),
        ("back\\slash", 120_000_000, 2.0, ""),
        ("web-0", 240_000_000, 3.0, None),
        (None, None, None, None),
    ]


def test_large_csv_files_are_split_unless_a_record_spans_lines(spark, tmp_path):
    line = "x/m/gauge,pod,2024-03-04T10:00:00Z,1\n"
    (tmp_path / "a.csv").write_text("metric_type,metric:pod,start_time,value\n" + line * 20_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = read_export_csv(spark, str(tmp_path))
        assert rows.count() == 20_000 and rows.rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_names_survive_the_csv_round_trip(spark):
    names = [" lead", "trail ", "", "a,b", 'say "hi"', "back\\slash", "two\nlines", "cr\r\n", "\\n", "\\\\", "\\e", "tail\\", '"', "é", None]
    time = datetime(2024, 3, 4, 23, 59, 59, 123456)
    rows = [(time, name, float(i), None) for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, "start_time timestamp, pod_name string, memory double, rate double")
    for single in (True, False):
        path = run_dir(spark, "test-csv")
        write_single_csv(df, path, single_file=single)
        back = read_panel_csv(spark, path, df.schema.simpleString()[7:-1].replace(":", " ")).orderBy("memory").collect()
        assert [tuple(r) for r in back] == rows


@pytest.fixture
def other_zone(spark):
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_rerun_in_another_time_zone_adds_nothing(spark, small_dir, other_zone):
    batch = read_exports(spark, small_dir)[MEMORY.table].where("hour(start_time) < 6")
    batch = spark.createDataFrame(batch.limit(300).toPandas(), batch.schema)
    table = SampleTable(spark, run_dir(spark, "test-zones"))
    table.append(batch, MEMORY, "one")
    before = table.samples().count()
    other_zone()
    table.append(batch, MEMORY, "one")
    assert table.samples().count() == before > 0


def test_one_large_day_is_written_by_several_tasks(spark, small_dir):
    batch = read_exports(spark, small_dir)[MEMORY.table].where("to_date(start_time) = '2024-03-04'")
    table = SampleTable(spark, run_dir(spark, "test-day"))
    # As if the small day were many times the size of a task.
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        table.append(batch, MEMORY)
    finally:
        for name in small:
            spark.conf.unset(name)
    assert len(spark.read.parquet(table.samples_path).inputFiles()) > 1


def test_pods_that_share_a_name_are_kept_apart(spark):
    limit = 12 * 2**30
    metric = f"metrics.example/{MEMORY.metric}/gauge"

    def row(cluster, namespace, minute, share):
        return (metric, datetime(2024, 3, 4, 0, minute), "web-0", cluster, namespace, "StatefulSet", "web", "heap", "old", share * limit)

    rows = [row("c1", "shop", 0, 0.5), row("c1", "shop", 2, 0.9), row("c1", "bank", 0, 0.1), row("c2", "shop", 1, 0.2), row(None, "shop", 1, 0.99)]
    export = M.by_real_pod(
        spark.createDataFrame(
            rows,
            "metric_type string, start_time timestamp, metric_pod string, resource_cluster string, resource_namespace string, "
            "metric_top_level_controller_type string, metric_top_level_controller_name string, metric_area string, metric_id string, sample_value double",
        )
    )
    memory = memory_by_bucket(export)
    pods = M.real_pod_columns(M.pod_breach_summary(memory)).select("cluster", "namespace", "pod_name", "memory_buckets", "breach_buckets").collect()
    assert sorted(map(tuple, pods)) == [("c1", "bank", "web-0", 1, 0), ("c1", "shop", "web-0", 2, 1), ("c2", "shop", "web-0", 1, 0)]
    owners = {r.resource_namespace: (r.pods, r.breached_pods, r.memory_buckets) for r in M.owner_rollup(memory, M.pod_owners(export)).collect()}
    assert owners == {"bank": (1, 0, 1), "shop": (2, 1, 3)}


def test_headroom_of_growing_flat_and_new_pods(spark):
    series = {"grows": [0.1, 0.5, 0.52, 0.54, 0.56, 0.58, 0.6], "flat": [0.9] * 4, "falls": [0.7, 0.6], "new": [0.5], "over": [0.7, 0.9]}
    rows = [(pod, datetime(2024, 3, 4, 0, 2 * i), 0.0, rate) for pod, rates in series.items() for i, rate in enumerate(rates)]
    memory = spark.createDataFrame(rows, "pod_name string, start_time timestamp, jvm_memory_used_bytes double, memory_rate double")
    found = {r.pod_name: (r.slope_per_bucket, r.buckets_to_threshold) for r in M.memory_headroom(memory).collect()}
    assert found["grows"] == (pytest.approx(0.02), pytest.approx(10))
    assert found["flat"] == (0, None) and found["new"] == (None, None) and found["over"] == (pytest.approx(0.2), 0)
    assert found["falls"] == (pytest.approx(-0.1), None)


def test_csv_headers_are_found_without_sorting_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("metric_type,value\nx,1\n")
    plan = csv_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
