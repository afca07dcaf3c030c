"""Every job with reference SQL returns the same rows as that SQL run by DuckDB.

Runs on the small tables and on the odd tables, which carry nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from heapwatch.plans import (
    export_jobs,
    feature_jobs,
    incremental_jobs,
    memory_jobs,
    panel_jobs,
    pod_jobs,
    sample_jobs,
)
from tests.oracle import assert_same, duck

MODULES = (export_jobs, feature_jobs, incremental_jobs, memory_jobs, panel_jobs, pod_jobs, sample_jobs)


def _pairs():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_job") and not name.startswith("_"):
                sql = getattr(mod, name[: -len("_job")].upper() + "_SQL", None)
                if sql is not None:
                    yield pytest.param(getattr(mod, name), sql, id=name[: -len("_job")])


PAIRS = list(_pairs())


@pytest.mark.parametrize("job,sql", PAIRS)
def test_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql, digits=6)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, digits=6)
