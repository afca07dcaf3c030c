"""Physical plan shapes that the jobs rely on to scale.

Checked with adaptive execution off, so the plan is the static one: the
panel and the feature rows need two shuffles, scans read only the columns
used, samples are reduced to the latest ones before they are shuffled by bucket, and no
plan runs Python per row or pairs every row with every other.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from heapwatch.plans import panel_jobs
from heapwatch.plans.export_jobs import duplicate_sample_report_job, export_volume_report_job
from heapwatch.plans.feature_jobs import features_of, future_threshold_label_job
from heapwatch.plans.memory_jobs import controller_memory_rollup_job, memory_breaches_job
from heapwatch.plans.panel_jobs import build_panel_job
from heapwatch.plans.sample_jobs import bucket_sample_counts_job, latest_sample_per_bucket_job
from heapwatch.sources.exports import read_exports
from heapwatch.sources.sample_table import SampleTable
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import MEMORY

SLOW_OPERATORS = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def physical(spark, df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_plans(spark):
    # Static plans, with scan metadata printed in full.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.maxMetadataStringLength": "10000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize("job", [build_panel_job, features_of])
def test_panel_and_features_shuffle_twice(spark, small_dir, static_plans, job):
    plan = physical(spark, job(spark, small_dir))
    assert shuffles(plan) == 2
    assert not any(op in plan for op in SLOW_OPERATORS)


def test_panel_sums_components_before_pods_meet(spark, small_dir, static_plans):
    plan = physical(spark, build_panel_job(spark, small_dir))
    by_pod = re.search(r"Exchange hashpartitioning\(pod_name#\d+, \d+\)", plan)
    assert "Aggregate" not in plan[: by_pod.start()]


def test_scans_read_only_used_columns(spark, small_dir, static_plans):
    plan = physical(spark, build_panel_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 4
    for schema in schemas:
        assert "resource_project_id" not in schema and "end_time" not in schema


def test_latest_sample_combines_before_shuffle(spark, small_dir, static_plans):
    plan = physical(spark, memory_breaches_job(spark, small_dir))
    # The partial aggregate sits below (after, in the text) the first exchange.
    first_exchange = plan.index("Exchange hashpartitioning")
    assert "partial_max" in plan[first_exchange:]


@pytest.mark.parametrize(
    "job",
    [
        duplicate_sample_report_job,
        panel_jobs.backfill_next_observation_job,
        future_threshold_label_job,
        panel_jobs.hourly_request_profile_job,
        latest_sample_per_bucket_job,
        panel_jobs.lead_memory_target_job,
        panel_jobs.memory_utilization_job,
    ],
)
def test_input_splits_are_not_sorted(spark, small_dir, static_plans, job):
    plan = physical(spark, job(spark, small_dir))
    # What a task does with its input split comes last in the text.
    read = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "Scan parquet" in read and "Sort" not in read and "Aggregate" not in read


def test_ingest_does_not_hold_input_splits(spark, small_dir, static_plans, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **named: (plans.append(physical(spark, self._df)), write(self, *args, **named)))
    SampleTable(spark, run_dir(spark, "test-splits")).append(read_exports(spark, small_dir)[MEMORY.table], MEMORY)
    samples = plans[-1]
    read = samples[samples.rindex("Exchange hashpartitioning") :]
    assert "Scan parquet" in read and "Aggregate" not in read


def test_owner_rollup_has_no_slow_operators(spark, small_dir, static_plans):
    # The owners side carries no broadcast hint: Spark broadcasts it only when
    # its size estimate (at most the memory export's) is under the threshold.
    plan = physical(spark, controller_memory_rollup_job(spark, small_dir))
    assert not any(op in plan for op in SLOW_OPERATORS)


def test_volume_report_shuffles_no_descriptive_columns(spark, small_dir, static_plans):
    plan = physical(spark, export_volume_report_job(spark, small_dir))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)", plan)
    assert len(keys) == 8
    assert not any("resource_project_id" in k for k in keys)


def test_bucket_counts_do_not_multiply_rows(spark, small_dir, static_plans):
    plan = physical(spark, bucket_sample_counts_job(spark, small_dir))
    assert "Expand" not in plan
    assert shuffles(plan) == 2
