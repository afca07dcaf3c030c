"""How good and how early forecasts of memory pressure are, and forecasts of memory itself.

All use the features, the pod split and the settings of the classifier that predicts a
breach a few rows ahead.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heapwatch.functions.columns import utc_day
from heapwatch.ml import classifier as C
from heapwatch.operators import evaluate as E
from heapwatch.operators.features import completeness
from heapwatch.spec import DEFAULT_CONFIG, ENTITY, TIME, PanelConfig, feature_columns

BACKTEST_DDL = "test_day date, train_rows long, test_rows long, breaches long, auc double, accuracy double, persistence_accuracy double"


def known_before(day: date) -> Column:
    """True for rows whose target lies before a UTC day, so that their label is known when
    the day begins."""
    return utc_day("target_time") < F.lit(day)


def backtest_daily(rows: DataFrame, config: C.TrainConfig = C.DEFAULT_TRAIN, panel_config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Train a classifier for each UTC day on what was known when it began, and test it on
    the rows of that day.

    ``rows`` are complete feature rows with the future label and ``target_time``; they are
    read several times a day and should be checkpointed. Days without anything to learn
    from are left out. Returns one row a day: the numbers of rows, the model's AUC (NULL if
    the day has one class only) and accuracy, and the accuracy of assuming that memory
    stays where it is.
    """
    days = sorted(r.day for r in rows.select(utc_day(TIME).alias("day")).distinct().collect())
    report = []
    for day in days:
        known = rows.where(known_before(day))
        n_known = known.count()
        if not n_known:
            continue
        stays = (F.col("memory_rate") >= panel_config.threshold).cast("int").alias("stays")
        test = rows.where(utc_day(TIME) == F.lit(day))
        scored = C.score(C.fit(known, config), test, ["label", stays]).checkpoint(eager=True)
        auc = E.auc_exact(scored, score="probability").first()
        right = [F.avg((F.col(c) == F.col("label")).cast("double")) for c in ("prediction", "stays")]
        report.append((day, n_known, auc.positives + auc.negatives, auc.positives, auc.auc, *scored.agg(*right).first()))
    return rows.sparkSession.createDataFrame(report, BACKTEST_DDL)


def lead_times(panel: DataFrame, pods: DataFrame, model: PipelineModel, config: C.TrainConfig = C.DEFAULT_TRAIN) -> DataFrame:
    """For each breach episode, how many rows before its start ``model`` first predicted it.

    ``panel`` has the features and the columns of
    :func:`heapwatch.operators.lookahead.with_next_episode`; ``pods`` lists the pods that
    were split. ``scored_rows`` counts the rows that could warn and have all features,
    ``lead_rows`` is NULL if none of them did.
    """
    ready = completeness(feature_columns(config.lags), dict(panel.dtypes))
    warnings = C.score(model, panel.where(F.col("warns_of").isNotNull() & ready), [ENTITY, F.col("warns_of").alias("episode_start"), "lead_rows"])
    warned = warnings.select(ENTITY, "episode_start", F.lit(1).alias("scored"), F.when(F.col("prediction") == 1, F.col("lead_rows")).alias("lead_rows"))
    starts = panel.where(F.col("episode_start") == F.col(TIME)).select(ENTITY, "episode_start", F.lit(0).alias("scored"), F.lit(None).cast("long").alias("lead_rows"))
    found = starts.unionByName(warned).groupBy(ENTITY, "episode_start").agg(F.sum("scored").alias("scored_rows"), F.max("lead_rows").alias("lead_rows"))
    return found.join(C.split_pods(pods, config), ENTITY, "left").select(ENTITY, "episode_start", "side", "scored_rows", "lead_rows")


def fit_memory(train_rows: DataFrame, config: C.TrainConfig = C.DEFAULT_TRAIN) -> PipelineModel:
    """Boosted regression trees that learn how much memory changes until the target row.

    Trees can only answer with what they have seen. The change is alike for pods at any
    level, and a forecast of none is that memory stays where it is.
    """
    names = feature_columns(config.lags)
    trees = GBTRegressor(featuresCol="features", labelCol="change", predictionCol="change_ahead", maxIter=config.max_iter, maxDepth=config.max_depth, seed=config.seed)
    data = train_rows.select(*names, (F.col("target_memory_rate") - F.col("memory_rate")).alias("change"))
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(data)


def forecast_memory(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``forecast_rate``, the memory rate expected at the target row."""
    return model.transform(rows).withColumn("forecast_rate", F.col("memory_rate") + F.col("change_ahead"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """The mean absolute error of the forecasts on each side of the split, beside that of
    unchanged memory."""
    target = F.col("target_memory_rate")
    return forecasts.where(target.isNotNull()).groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("forecast_rate") - target)).alias("forecast_error"),
        F.avg(F.abs(F.col("memory_rate") - target)).alias("unchanged_error"),
    )


def alerts(model: PipelineModel, rows: DataFrame, cutoff: float, config: C.TrainConfig = C.DEFAULT_TRAIN) -> DataFrame:
    """Pods whose newest row of ``rows`` has a probability of a breach over ``cutoff``.
    Pods that are in breach already are listed as well."""
    newest = C.latest_rows(rows.select(ENTITY, TIME, *feature_columns(config.lags)))
    return C.score(model, newest, [ENTITY, TIME, "memory_rate"]).drop("prediction").where(F.col("probability") > cutoff)


def cutoff_curve(scored: DataFrame, percents: range = range(5, 100, 5), threshold: float = DEFAULT_CONFIG.threshold) -> DataFrame:
    """For each cut-off in per cent, how many scored rows raise an alert, and how many of
    these are followed by a breach.

    A breach is new if the row's own memory is still below ``threshold``. All cut-offs are
    counted in one aggregate. ``precision`` and ``recall`` are NULL where there is nothing to divide by.
    """
    breach = F.col("label") == 1
    new = breach & (F.col("memory_rate") < threshold)

    def counts(percent: int) -> Column:
        alert = F.col("probability") > percent / 100
        return F.struct(
            F.lit(percent).alias("cutoff_percent"),
            F.count_if(alert).alias("alerts"),
            F.count_if(alert & breach).alias("true_alerts"),
            F.count_if(alert & new).alias("caught_new_breaches"),
        )

    total = scored.agg(F.array(*map(counts, percents)).alias("curve"), F.count_if(breach).alias("breaches"), F.count_if(new).alias("new_breaches"))
    return total.select(F.inline("curve"), "breaches", "new_breaches").select(
        "cutoff_percent", "alerts", "true_alerts", "breaches", "new_breaches", "caught_new_breaches",
        F.try_divide("true_alerts", "alerts").alias("precision"), F.try_divide("true_alerts", "breaches").alias("recall"),
    )
