"""Binary classification metrics as distributed aggregates.

Every metric is computed from small aggregates of the scored rows, never
from rows gathered on the driver:

* accuracy and the class-weighted precision, recall and F1 come from the
  confusion counts (at most four rows);
* the exact AUC is the rank-sum statistic with mid-ranks for ties. Rows are
  first reduced to one row per distinct score, those are cut into score
  ranges at approximate quantiles, and the negatives below each score are a
  within-range running sum plus the total of the ranges below it;
* the binned AUC traces the ROC curve over at most ``bins`` thresholds taken
  at approximate quantiles of the rows' scores.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.sources.workspace import shared_root

CLASSES = (0, 1)


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction"):
    """Rows per (label, prediction) pair that occurs."""
    return scored.groupBy(
        F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def _class_terms(c: int) -> dict[str, Column]:
    rows = F.col("rows")
    return {
        f"_n{c}": F.sum(F.when(F.col("label") == c, rows).otherwise(0)),
        f"_p{c}": F.sum(F.when(F.col("prediction") == c, rows).otherwise(0)),
        f"_tp{c}": F.sum(F.when((F.col("label") == c) & (F.col("prediction") == c), rows).otherwise(0)),
    }


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy and class-share-weighted precision, recall and F1 from confusion
    counts, as MLlib's multiclass evaluator defines them: a class never
    predicted has precision 0, and an F1 term is 0 when P + R = 0. One row;
    the metrics are NULL when there are no rows."""
    terms = {}
    for c in CLASSES:
        terms.update(_class_terms(c))
    sums = confusion.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        *[F.coalesce(v, F.lit(0)).alias(k) for k, v in terms.items()],
    )
    n = F.col("rows").cast("double")
    prec, rec, f1 = [], [], []
    for c in CLASSES:
        share = F.col(f"_n{c}") / n
        p = F.when(F.col(f"_p{c}") > 0, F.col(f"_tp{c}") / F.col(f"_p{c}")).otherwise(F.lit(0.0))
        r = F.when(F.col(f"_n{c}") > 0, F.col(f"_tp{c}") / F.col(f"_n{c}")).otherwise(F.lit(0.0))
        f = F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))
        prec.append(share * p)
        rec.append(share * r)
        f1.append(share * f)
    has_rows = F.col("rows") > 0
    correct = sum((F.col(f"_tp{c}") for c in CLASSES), F.lit(0))
    return sums.select(
        F.when(has_rows, correct / n).alias("accuracy"),
        F.when(has_rows, prec[0] + prec[1]).alias("weighted_precision"),
        F.when(has_rows, rec[0] + rec[1]).alias("weighted_recall"),
        F.when(has_rows, f1[0] + f1[1]).alias("weighted_f1"),
        F.col("rows"),
    )


def _per_score(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score; combined map-side, so a score
    shared by a third of the rows arrives as one partial count per task."""
    y = F.col(label).cast("int")
    return scored.where(F.col(score).isNotNull() & y.isNotNull()).groupBy(
        F.col(score).cast("double").alias("score")
    ).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(y == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def _cut_points(rows: DataFrame, ranges: int) -> list[float]:
    """At most ``ranges - 1`` distinct finite approximate quantiles of ``score``,
    ascending. The list is bounded by ``ranges``, not by the data, so it is
    fetched to the driver and handed back to the plan as constants."""
    probs = [i / ranges for i in range(1, ranges)]
    first = rows.agg(F.percentile_approx("score", probs, 10 * ranges).alias("cuts")).first()
    cuts = (first["cuts"] if first else None) or []
    return sorted({float(c) for c in cuts if c is not None and math.isfinite(c)})


def _with_range(rows: DataFrame, cuts: list[float], output: str) -> DataFrame:
    """``rows`` with the index of the score range holding ``score``: ranges
    are ``[cut_(i-1), cut_i)``, the first and last open-ended, NaN last. The
    index is a binary search in the JVM over the bounded cut list."""
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="score", outputCol=output, handleInvalid="keep")
    return bucketizer.transform(rows).withColumn(output, F.col(output).cast("int"))


def auc_exact(scored: DataFrame, label: str = "label", score: str = "score", ranges: int = 1000):
    """Exact ROC AUC with ties counting one half: one row of ``auc, positives,
    negatives``; ``auc`` is NULL when a class is absent.

    Distinct scores are range-partitioned at ``ranges`` approximate quantiles,
    so the running sums run in parallel ranges; the per-range totals (at most
    ``ranges + 1`` rows) give each range its offset.
    """
    # Read three times below (cut points, range totals, running sums): cut
    # from the scored rows' plan once, into the shared checkpoint folder.
    shared_root(scored.sparkSession)
    per_score = _per_score(scored, label, score).checkpoint(eager=True)
    ranged = _with_range(per_score, _cut_points(per_score, ranges), "range")
    totals = ranged.groupBy("range").agg(F.sum("neg").alias("range_neg"))
    below = totals.select(
        "range",
        F.coalesce(
            F.sum("range_neg").over(
                Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("neg_before_range"),
    )
    within = Window.partitionBy("range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    pairs = ranged.join(F.broadcast(below), "range").select(
        "pos",
        "neg",
        (F.col("neg_before_range") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias(
            "neg_below"
        ),
    )
    return pairs.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(
            F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))
        ).alias("_wins"),
    ).select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
        "positives",
        "negatives",
    )


def auc_binned(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 1000):
    """ROC AUC over at most ``bins`` thresholds: rows are cut into groups of about
    equal size at approximate score quantiles, each group counts as one point
    of the curve, and the area is the trapezoidal sum from (0, 0) to (1, 1).

    The cut points are at most ``bins - 1`` numbers, so the plan carries a
    bounded list and the curve itself is at most ``bins`` rows.
    """
    y = F.col(label).cast("int")
    # Read twice (cut points, then bins): cut from the plan once.
    shared_root(scored.sparkSession)
    rows = (
        scored.where(F.col(score).isNotNull() & y.isNotNull())
        .select(F.col(score).cast("double").alias("score"), y.alias("y"))
        .checkpoint(eager=True)
    )
    binned = (
        _with_range(rows, _cut_points(rows, bins), "bin")
        .groupBy("bin")
        .agg(
            F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).alias("pos"),
            F.sum(F.when(F.col("y") == 1, 0).otherwise(1)).alias("neg"),
        )
    )
    # Thresholds run from the highest scores down: a bin's point counts the
    # positives and negatives of it and every higher bin.
    down = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    curve = binned.select(
        "pos",
        "neg",
        F.coalesce(F.sum("pos").over(down), F.lit(0)).alias("tp_before"),
        F.coalesce(F.sum("neg").over(down), F.lit(0)).alias("fp_before"),
    )
    return curve.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(
            F.col("neg").cast("double") * (F.col("tp_before") + F.col("pos") * F.lit(0.5))
        ).alias("_area"),
    ).select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
        "positives",
        "negatives",
    )
