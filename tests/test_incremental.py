"""Stores fed batch by batch end where one pass over all rows ends.

Each export is cut into batches by a hash of the row, the batches are fed
in a shuffled order, and one is fed twice; the stored result must equal
the batch job over the whole tables.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from heapwatch.plans.incremental_jobs import EXPORT_INGEST_APPEND_SQL
from heapwatch.plans.panel import build_panel
from heapwatch.plans.panel_store import PanelStore
from heapwatch.sources.exports import read_exports
from heapwatch.sources.sample_table import SampleTable, SchemaMismatch
from heapwatch.sources.workspace import run_dir
from heapwatch.spec import BY_TABLE, CPU, MEMORY, METRICS
from tests.oracle import assert_same, duck


def batches(exports, pieces: int, seed: int):
    """(table, rows) batches: every export cut into ``pieces`` by a row hash,
    shuffled, with the first batch repeated at the end."""
    out = []
    for table, df in exports.items():
        key = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(pieces))
        out += [(table, df.where(key == i)) for i in range(pieces)]
    random.Random(seed).shuffle(out)
    return out + out[:1]


def test_panel_merge_in_batches_equals_panel(spark, odd_dir):
    exports = read_exports(spark, odd_dir)
    store = PanelStore(spark, run_dir(spark, "test-panel-store"), parts=4)
    for table, rows in batches(exports, 3, seed=7):
        store.merge_exports({table: rows})
    got, want = store.panel(), build_panel(exports)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_panel_merge_twice_changes_nothing(spark, small_dir):
    exports = read_exports(spark, small_dir)
    store = PanelStore(spark, run_dir(spark, "test-panel-twice"), parts=4)
    store.merge_exports(exports)
    first = spark.createDataFrame(store.panel().collect(), store.panel().schema)
    store.merge_exports({MEMORY.table: exports[MEMORY.table]})
    again = store.panel()
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_panel_merge_leaves_samples_of_other_metrics(spark, small_dir):
    exports = read_exports(spark, small_dir)
    store = PanelStore(spark, run_dir(spark, "test-panel-metrics"), parts=2)
    store.merge_exports({MEMORY.table: exports[MEMORY.table]})
    files = set(store.latest.read().inputFiles())
    store.merge_exports({CPU.table: exports[CPU.table]})
    assert files and files < set(store.latest.read().inputFiles())


def test_panel_merge_leaves_absent_pods(spark, small_dir):
    exports = read_exports(spark, small_dir)
    store = PanelStore(spark, run_dir(spark, "test-panel-absent"), parts=8)
    store.merge_exports(exports)
    before = store.panel()
    pods = [r[0] for r in before.select("pod_name").distinct().orderBy("pod_name").limit(1).collect()]
    before = spark.createDataFrame(before.collect(), before.schema)
    # A batch touching one pod only.
    one = {t: df.where(F.col("metric_pod").isin(pods)) for t, df in exports.items()}
    store.merge_exports(one)
    after = store.panel()
    others = F.col("pod_name").isin(pods)
    assert before.where(~others).exceptAll(after.where(~others)).count() == 0
    assert after.count() == before.count()


def made_up_exports(spark, days: int, seed: int):
    """Exports of a few pods over some days, with a handful of buckets a day. Pods pause
    for days, and some lack CPU readings for long."""
    rng, rows = random.Random(seed), {spec.table: [] for spec in METRICS}
    for pod in range(6):
        total, off = 0.0, set(rng.sample(range(days), rng.choice([0, 2, 5])))
        no_cpu = set(rng.sample(range(days), rng.choice([0, 3, days - 1, days])))
        for day in range(days):
            for bucket in sorted(rng.sample(range(720), rng.choice([1, 2, 7]))) if day not in off else ():
                at = datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(days=day, minutes=2 * bucket)
                total += rng.random()
                for spec in METRICS:
                    if rng.random() < 0.8 and not (spec is CPU and day in no_cpu):
                        rows[spec.table].append((f"x/{spec.metric}/gauge", f"pod-{pod}", at, total * 1e9, None, None, None))
    schema = "metric_type string, metric_pod string, start_time timestamp, sample_value double, metric_area string, metric_id string, metric_connector string"
    return {table: spark.createDataFrame(found, schema) for table, found in rows.items()}


@pytest.mark.parametrize("seed", [1])
def test_days_merged_in_any_order_equal_the_panel(spark, seed):
    exports = made_up_exports(spark, 9, seed)
    store = PanelStore(spark, run_dir(spark, "test-panel-days"), parts=2)
    order = random.Random(seed).sample(range(9), 9)
    for day in order + order[3:4]:
        late = F.pmod(F.xxhash64("start_time", "metric_pod"), F.lit(5)) == 0
        store.merge_exports({t: df.where((F.dayofmonth("start_time") == day + 1) & ~late) for t, df in exports.items()})
    store.merge_exports({t: df.where(late) for t, df in exports.items()})
    got, want = store.panel(), build_panel(exports)
    assert got.count() == want.count() > 50
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_day_leaves_distant_days_untouched(spark):
    # Made up: one pod with a reading of each metric every hour.
    at = F.timestamp_seconds(F.lit(1709251200) + F.col("id") * 3600)
    empty = {c: F.lit(None).cast("string") for c in ("metric_area", "metric_id", "metric_connector")}
    hours = spark.range(10 * 24).select(F.lit("pod").alias("metric_pod"), at.alias("start_time"), F.col("id").cast("double").alias("sample_value")).withColumns(empty)
    exports = {spec.table: hours.withColumn("metric_type", F.lit(f"x/{spec.metric}/gauge")) for spec in METRICS}
    root = run_dir(spark, "test-panel-distant")
    store = PanelStore(spark, root, parts=1)
    store.merge_exports(exports)

    def files() -> dict[str, set[str]]:
        found = defaultdict(set)
        for path in store.panel().inputFiles():
            found[path.split("day=")[1][:10]].add(path)
        return found

    before = files()
    changed = {t: df.where(F.dayofmonth("start_time") == 5).withColumn("sample_value", F.col("sample_value") + 1e9) for t, df in exports.items()}
    store.merge_exports(changed)
    after = files()
    assert len(before) == 10 and [day for day in sorted(before) if before[day] != after[day]] == ["2024-03-04", "2024-03-05", "2024-03-06"]
    want = build_panel({t: exports[t].union(changed[t].select(exports[t].columns)) for t in exports})
    assert store.panel().exceptAll(want).count() == 0 == want.exceptAll(store.panel()).count()


def test_ingest_in_batches_with_repeats(spark, odd_dir):
    exports = read_exports(spark, odd_dir)
    table = SampleTable(spark, run_dir(spark, "test-ingest"))
    for i, (name, rows) in enumerate(batches(exports, 3, seed=11)):
        table.append(rows, BY_TABLE[name], batch_id=f"{name}-{i}")
    assert_same(table.samples(), duck(odd_dir), EXPORT_INGEST_APPEND_SQL, digits=6)


def test_ingest_quarantines_non_samples(spark, odd_dir):
    exports = read_exports(spark, odd_dir)
    table = SampleTable(spark, run_dir(spark, "test-quarantine"))
    mem = exports[MEMORY.table]
    table.append(mem, MEMORY, batch_id="m")
    table.append(mem, MEMORY, batch_id="m")
    kept = table.samples().count()
    rejected = table.quarantine()
    assert rejected.where("reason = 'ok'").count() == 0
    clean = mem.where(
        F.col("metric_pod").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("sample_value").isNotNull()
        & ~F.isnan("sample_value")
        & (F.regexp_extract("metric_type", r"/([^/]*)/[^/]*$", 1) == MEMORY.metric)
    )
    assert rejected.count() == mem.count() - clean.count()
    assert kept <= clean.count()


def test_ingest_rejects_wrong_schema(spark, small_dir):
    exports = read_exports(spark, small_dir)
    table = SampleTable(spark, run_dir(spark, "test-schema"))
    bad = exports[MEMORY.table].withColumn("sample_value", F.col("sample_value").cast("string"))
    with pytest.raises(SchemaMismatch):
        table.append(bad, MEMORY)
    with pytest.raises(SchemaMismatch):
        table.append(exports[MEMORY.table].drop("metric_area"), MEMORY)
