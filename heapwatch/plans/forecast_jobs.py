"""Jobs that judge the forecast of memory breaches, and forecast memory itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heapwatch.ml import classifier as C
from heapwatch.ml import forecasts
from heapwatch.operators.drift import daily_drift
from heapwatch.operators.features import feature_rows
from heapwatch.operators.lookahead import with_next_episode, with_target_time
from heapwatch.plans.feature_jobs import features_of
from heapwatch.plans.features import build_features, scoring_rows
from heapwatch.plans.model_jobs import training_features, training_rows
from heapwatch.plans.panel_jobs import panel_of
from heapwatch.sources.workspace import saved, shared_root
from heapwatch.spec import ENTITY, TIME, feature_columns


def forecast_daily_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """How a breach forecast that is trained again each midnight, on the past alone, would
    have done on the day that followed."""
    shared_root(spark)
    rows = build_features(with_target_time(panel_of(spark, folder)), label="future")
    return forecasts.backtest_daily(saved(rows, "backtest-rows"))


def forecast_lead_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows before each breach episode the forecasting model first predicted it."""
    panel = saved(panel_of(spark, folder), "panel")
    rows = training_rows(panel, "future")
    model = C.fit(C.with_side(rows).where("side = 'train'"))
    return forecasts.lead_times(feature_rows(with_next_episode(panel), label="future"), rows, model)


def forecast_memory_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """How full each pod's memory will be five rows ahead, also for its newest rows."""
    panel = saved(panel_of(spark, folder), "panel")
    rows = training_rows(panel, "future")
    model = forecasts.fit_memory(C.with_side(rows).where("side = 'train'"))
    ahead = forecasts.forecast_memory(model, scoring_rows(panel))
    return ahead.join(C.split_pods(rows), ENTITY, "left").select(ENTITY, TIME, "side", "memory_rate", "target_memory_rate", "forecast_rate")


def breach_forecast_alerts_job(spark: SparkSession, folder: str, cutoff: float = 0.5) -> DataFrame:
    """Early warnings: pods whose newest complete row gives a breach five rows later a
    probability over ``cutoff``."""
    panel = saved(panel_of(spark, folder), "panel")
    model = C.fit(C.with_side(training_rows(panel, "future")).where("side = 'train'"))
    return forecasts.alerts(model, scoring_rows(panel), cutoff)


def forecast_cutoff_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each alert cut-off would catch, miss and raise falsely on held-out pods."""
    rows = C.with_side(training_features(spark, folder, "future"))
    model = C.fit(rows.where("side = 'train'"))
    return forecasts.cutoff_curve(C.score(model, rows.where("side = 'test'"), ["label", "memory_rate"]))


def feature_drift_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature has moved from the past each day, to tell when the model
    needs to be trained again."""
    return daily_drift(features_of(spark, folder), feature_columns())
