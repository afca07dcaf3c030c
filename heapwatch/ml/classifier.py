"""Training, scoring and evaluating the memory-pressure classifier.

Pods, not rows, are split into train and test: a pod's rows are strongly
autocorrelated, so letting one pod sit on both sides would leak its future
into training. The side of a pod is a hash of its name and a seed, so it
depends neither on the data, nor on row order or partitioning, and every run
agrees.

The model is Spark ML's gradient-boosted tree classifier: distributed
training over the rows of the training pods, with features assembled into
one vector in the fixed slot order of :func:`heapwatch.spec.feature_columns`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heapwatch.operators import evaluate as E
from heapwatch.sources.workspace import shared_root
from heapwatch.spec import ENTITY, TIME, feature_columns

# Hash buckets of the split: a pod is on the test side when its bucket falls
# below ``test_share * SPLIT_BUCKETS``.
SPLIT_BUCKETS = 1_000_000


@dataclass(frozen=True)
class TrainConfig:
    """Hyper-parameters of the classifier and of the pod split."""

    test_share: float = 0.2
    seed: int = 42
    max_iter: int = 50
    max_depth: int = 5
    lags: int = 5


DEFAULT_TRAIN = TrainConfig()


def pod_side(pod: Column, test_share: float = 0.2, seed: int = 42) -> Column:
    """``'test'`` for about ``test_share`` of pods, ``'train'`` for the rest.

    A 64-bit hash of the seed and the pod name picks the side, so a pod is
    always on the same side for the same seed, whatever else is in the data.
    """
    h = F.pmod(F.xxhash64(F.lit(str(seed)), pod), F.lit(SPLIT_BUCKETS))
    return F.when(h < F.lit(int(round(test_share * SPLIT_BUCKETS))), F.lit("test")).otherwise(
        F.lit("train")
    )


def split_pods(features: DataFrame, config: TrainConfig = DEFAULT_TRAIN) -> DataFrame:
    """One row per pod with feature rows, and its side."""
    return (
        features.select(ENTITY)
        .distinct()
        .select(ENTITY, pod_side(F.col(ENTITY), config.test_share, config.seed).alias("side"))
    )


def with_side(features: DataFrame, config: TrainConfig = DEFAULT_TRAIN) -> DataFrame:
    """Feature rows with the side of their pod, computed row by row (no join)."""
    return features.withColumn("side", pod_side(F.col(ENTITY), config.test_share, config.seed))


def classifier_pipeline(config: TrainConfig = DEFAULT_TRAIN) -> Pipeline:
    """Vector assembly of the model features, then 50 rounds of boosted trees."""
    assembler = VectorAssembler(
        inputCols=feature_columns(config.lags), outputCol="features", handleInvalid="error"
    )
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label_d",
        maxIter=config.max_iter,
        maxDepth=config.max_depth,
        lossType="logistic",
        seed=config.seed,
    )
    return Pipeline(stages=[assembler, gbt])


def fit(train_rows: DataFrame, config: TrainConfig = DEFAULT_TRAIN) -> PipelineModel:
    """Fit the classifier on labelled feature rows (``label`` 0 or 1)."""
    cols = feature_columns(config.lags)
    data = train_rows.select(*cols, F.col("label").cast("double").alias("label_d"))
    return classifier_pipeline(config).fit(data)


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of each row with the probability of class 1 and the
    predicted class (1.0 when that probability is above 0.5)."""
    scored = model.transform(rows)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        *keep,
        F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        p1.alias("probability"),
    )


def metrics_report(scored: DataFrame) -> DataFrame:
    """Five metrics over scored rows, one row each, with the rows and pods scored.

    The AUC ranks rows by the probability of class 1; accuracy and the
    class-weighted precision, recall and F1 follow from the confusion counts.
    All are distributed aggregates.
    """
    auc = E.auc_exact(scored.select("label", F.col("probability").alias("score"))).select("auc")
    weighted = E.weighted_metrics(E.confusion_counts(scored))
    sizes = scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.countDistinct(ENTITY).alias("test_pods")
    )
    # All three are single-row aggregates.
    wide = auc.crossJoin(weighted).crossJoin(sizes)
    pairs = [
        ("areaUnderROC", "auc"),
        ("accuracy", "accuracy"),
        ("weightedPrecision", "weighted_precision"),
        ("weightedRecall", "weighted_recall"),
        ("f1", "weighted_f1"),
    ]
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                for name, col in pairs
            ]
        )
    ).alias("m")
    return wide.select(stack, "test_rows", "test_pods").select(
        "m.metric", "m.value", F.col("test_rows").cast("long"), F.col("test_pods").cast("long")
    )


@dataclass
class Evaluation:
    """The fitted model and the scored test rows."""

    model: PipelineModel
    predictions: DataFrame

    def metrics(self) -> DataFrame:
        """The metric report. The rows are scored once for all of its parts."""
        shared_root(self.predictions.sparkSession)
        return metrics_report(self.predictions.checkpoint(eager=True))


def train_and_evaluate(features: DataFrame, config: TrainConfig = DEFAULT_TRAIN) -> Evaluation:
    """Split by pod, fit on the train pods only, score and evaluate the test pods."""
    sided = with_side(features, config)
    model = fit(sided.where(F.col("side") == "train"), config)
    test = sided.where(F.col("side") == "test")
    predictions = score(model, test, [ENTITY, TIME, F.col("label").cast("int").alias("label")])
    return Evaluation(model=model, predictions=predictions)


def latest_rows(rows: DataFrame) -> DataFrame:
    """Each pod's newest row: a map-side combinable max over (time, row)."""
    cols = [c for c in rows.columns if c not in (ENTITY, TIME)]
    newest = rows.groupBy(ENTITY).agg(F.max(F.struct(TIME, *cols)).alias("_r"))
    return newest.select(ENTITY, *[F.col(f"_r.{c}").alias(c) for c in [TIME, *cols]])
