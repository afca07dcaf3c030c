"""Forecasts: what they may learn from, how early they warn, and whether they beat the
assumption that memory stays where it is."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from heapwatch.ml import classifier as C
from heapwatch.ml import forecasts
from heapwatch.operators.drift import daily_drift
from heapwatch.operators.lookahead import with_next_episode, with_target_time
from heapwatch.plans import forecast_jobs, memory_jobs, panel_jobs
from heapwatch.spec import feature_columns
from tests.conftest import data_root

START = datetime(2024, 3, 4, 23, 0)


def series(spark, rates: dict[str, dict[int, float | None]]):
    """A made-up panel: memory rates of pods by minute after eleven at night."""
    rows = [(pod, START + timedelta(minutes=m), rate) for pod, its in rates.items() for m, rate in its.items()]
    return spark.createDataFrame(rows, "pod_name string, start_time timestamp, memory_rate double")


def test_rows_warn_of_the_episode_they_lie_before(spark):
    # Row 8 is the first of an episode of three; row 11 comes after a gap and is another one.
    rates = {2 * i: 0.9 if i in (8, 9, 10) else 0.1 for i in range(11)} | {40: 0.85, 42: None, 44: 0.1}
    rows = with_next_episode(series(spark, {"p": rates})).orderBy("start_time").collect()
    minute = [None if r.warns_of is None else int((r.warns_of - START).total_seconds()) // 60 for r in rows]
    assert minute == [None] * 3 + [16, 16, 16, 40] + [None] * 7
    assert [r.lead_rows for r in rows] == [None] * 3 + [5, 4, 3, 5] + [None] * 7


def test_no_label_is_learned_before_it_is_known(spark):
    rows = with_target_time(series(spark, {"p": {2 * i: 0.1 for i in range(40)}, "q": {56: 0.1, 58: 0.1}}))
    known = rows.where(forecasts.known_before(date(2024, 3, 5))).collect()
    # Rows until 23:48 have their target five rows later, at 23:58 at the latest.
    assert max(r.start_time for r in known) == START + timedelta(minutes=48)
    assert len(known) == 25 and all(r.target_time < datetime(2024, 3, 5) for r in known)


@pytest.fixture(scope="module")
def quick(spark) -> C.TrainConfig:
    return C.TrainConfig(max_iter=3, max_depth=3)


def feature_table(spark, days: int, pods: int = 8):
    """Made-up complete feature rows: memory breaches five rows after its rate passes 0.6."""
    rows = spark.range(days * 24 * pods).select(
        F.concat(F.lit("pod-"), F.col("id") % pods).alias("pod_name"),
        F.timestamp_seconds(F.lit(1709510400) + F.floor(F.col("id") / pods) * 3600).alias("start_time"),
        (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("memory_rate"),
    )
    others = {c: F.lit(0.0) for c in feature_columns() if c != "memory_rate"}
    future = {"label": (F.col("memory_rate") > 0.6).cast("int"), "target_time": F.col("start_time") + F.expr("interval 5 hours")}
    return rows.withColumns(others | future)


def test_backtest_has_one_model_a_day(spark, quick):
    rows = feature_table(spark, 3)
    report = forecasts.backtest_daily(rows, quick).collect()
    # On the first day nothing is known. Of each day before, the last five hours are not.
    assert [(r.test_day, r.train_rows, r.test_rows) for r in report] == [(date(2024, 3, 5), 19 * 8, 192), (date(2024, 3, 6), 43 * 8, 192)]
    for r in report:
        day = rows.where(F.to_date("start_time") == F.lit(r.test_day))
        assert r.breaches == day.where("label = 1").count()
        assert r.persistence_accuracy == pytest.approx(day.where("(memory_rate >= 0.8) = (label = 1)").count() / 192)
        assert r.accuracy > 0.95 > r.persistence_accuracy and r.auc > 0.95


def test_days_of_one_class_have_no_auc(spark, quick):
    report = forecasts.backtest_daily(feature_table(spark, 2).withColumn("label", F.lit(0)), quick).collect()
    assert [(r.breaches, r.auc, r.accuracy) for r in report] == [(0, None, 1.0)]
    assert forecasts.backtest_daily(feature_table(spark, 1), quick).count() == 0


def test_lead_time_is_that_of_the_earliest_warning(spark, quick):
    model = C.fit(feature_table(spark, 3), quick)
    # The model predicts a breach from rates over 0.6.
    before = {"early": [0.1, 0.7, 0.1, 0.7, 0.1, 0.1], "late": [0.1] * 5 + [0.7], "never": [0.1] * 6, "new": []}
    panel = with_next_episode(series(spark, {pod: {2 * i: r for i, r in enumerate(rates + [0.9] * 5)} for pod, rates in before.items()}))
    panel = panel.withColumns({c: F.lit(0.0) for c in feature_columns() if c != "memory_rate"})
    # One row lacks a feature, so it can't be scored.
    panel = panel.withColumn("cpu_rate", F.when((F.col("pod_name") == "never") & (F.minute("start_time") == 4), None).otherwise(0.0))
    found = {r.pod_name: r for r in forecasts.lead_times(panel, panel.where("pod_name != 'new'"), model).collect()}
    assert {pod: (r.scored_rows, r.lead_rows) for pod, r in found.items()} == {"early": (5, 5), "late": (5, 1), "never": (4, None), "new": (0, None)}
    assert found["new"].side is None and found["early"].side in ("train", "test")


def test_every_episode_has_a_lead_time_row(spark, small_dir):
    episodes = memory_jobs.breach_episodes_job(spark, small_dir).select("pod_name", "episode_start")
    found = forecast_jobs.forecast_lead_time_job(spark, small_dir)
    assert found.columns == ["pod_name", "episode_start", "side", "scored_rows", "lead_rows"]
    assert found.count() == episodes.count() > 0 and episodes.exceptAll(found.select("pod_name", "episode_start")).count() == 0
    assert found.where("scored_rows not between 0 and 5 or lead_rows not between 1 and 5").count() == 0


def test_alerts_come_from_the_newest_complete_row(spark, quick):
    model = C.fit(feature_table(spark, 3), quick)
    # The model predicts a breach from rates over 0.6. "over" was higher before, "gap" has no newer complete row.
    panel = series(spark, {"hot": {0: 0.1, 2: 0.9}, "over": {0: 0.9, 2: 0.1}, "gap": {0: 0.7}})
    rows = panel.withColumns({c: F.lit(0.0) for c in feature_columns() if c != "memory_rate"})
    found = {r.pod_name: r for r in forecasts.alerts(model, rows, 0.5).collect()}
    assert {pod: (r.start_time, r.memory_rate) for pod, r in found.items()} == {"hot": (START + timedelta(minutes=2), 0.9), "gap": (START, 0.7)}
    assert all(0.5 < r.probability <= 1 for r in found.values())
    assert forecasts.alerts(model, rows, 1.0).count() == 0


def test_cutoff_curve_counts_alerts_and_new_breaches(spark):
    rows = [(1, 0.9, 0.97), (1, 0.5, 0.5), (1, 0.5, 0.02), (0, 0.85, 0.6), (0, 0.1, 0.1)]
    curve = {r.cutoff_percent: tuple(r)[1:] for r in forecasts.cutoff_curve(spark.createDataFrame(rows, "label int, memory_rate double, probability double")).collect()}
    assert list(curve) == list(range(5, 100, 5))
    assert curve[5] == (4, 2, 3, 2, 1, 0.5, pytest.approx(2 / 3))
    assert curve[50] == (2, 1, 3, 2, 0, 0.5, pytest.approx(1 / 3))
    assert curve[95] == (1, 1, 3, 2, 0, 1.0, pytest.approx(1 / 3))
    nothing = forecasts.cutoff_curve(spark.createDataFrame([], "label int, memory_rate double, probability double"))
    assert {tuple(r)[1:] for r in nothing.collect()} == {(0, 0, 0, 0, 0, None, None)}


def test_drift_is_the_largest_difference_of_shares(spark):
    random = np.random.default_rng(3)
    # Many ties, a day that lies above all others, a day without rows, and a day of one row.
    days = {4: random.integers(0, 5, 3000), 5: random.normal(2, 2, 1700), 6: np.full(40, 99), 8: np.array([2]), 9: random.integers(0, 5, 900)}
    rows = [(datetime(2024, 3, day, 23, 59), float(v), 1.0) for day, its in days.items() for v in its]
    found = {(r.day.day, r.feature): r for r in daily_drift(spark.createDataFrame(rows, "start_time timestamp, x double, same double"), ["x", "same"]).collect()}
    assert set(found) == {(day, f) for day in (5, 6, 8, 9) for f in ("x", "same")}
    for (day, feature), r in found.items():
        past = np.sort(np.concatenate([its for d, its in days.items() if d < day]))
        assert (r.day_rows, r.past_rows) == (len(days[day]), len(past))
        at = np.union1d(past, days[day])
        shares = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (days[day], past)]
        assert r.distance == pytest.approx(np.abs(shares[0] - shares[1]).max() if feature == "x" else 0, abs=0.005)
    assert found[6, "x"].distance == pytest.approx(1)


def test_memory_forecast_beats_unchanged_memory(spark):
    rows = forecast_jobs.forecast_memory_rate_job(spark, os.path.join(data_root(), "sf0.01"))
    rows = rows.checkpoint()
    assert rows.where("forecast_rate is null or isnan(forecast_rate)").count() == 0 < rows.where("target_memory_rate is null").count()
    errors = {r.side: r for r in forecasts.forecast_errors(rows).collect()}
    assert errors["test"].forecast_error < errors["test"].unchanged_error


def test_training_and_scoring_share_one_panel(spark, small_dir, monkeypatch):
    built, build = [], panel_jobs.build_panel
    monkeypatch.setattr(panel_jobs, "build_panel", lambda exports: built.append(exports) or build(exports))
    monkeypatch.setattr(C, "fit", lambda rows: None)
    monkeypatch.setattr(forecasts, "lead_times", lambda panel, rows, model: panel)
    assert forecast_jobs.forecast_lead_time_job(spark, small_dir).count() == build(panel_jobs.read_exports(spark, small_dir)).count()
    assert len(built) == 1
