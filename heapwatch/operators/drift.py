"""How far features move over time, from small summaries of each day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.functions.columns import utc_day
from heapwatch.spec import TIME

DRIFT_DDL = "day date, feature string, distance double, day_rows long, past_rows long"
#: Points that stand for the values of one feature on one day. Each distribution is off by
#: no more than one part in so many.
POINTS = 500


def day_summaries(rows: DataFrame, features: list[str], points: int = POINTS) -> DataFrame:
    """Per UTC day and feature: the number of rows and ``points`` quantiles of the values,
    rounded to nine decimals. One aggregate that combines before it shuffles."""
    shares = [i / points for i in range(1, points + 1)]
    values = {c: F.percentile_approx(F.round(c, 9), shares, 10_000) for c in features}
    days = rows.groupBy(utc_day(TIME).alias("day")).agg(F.count(F.lit(1)).alias("day_rows"), *(v.alias(c) for c, v in values.items()))
    return days.unpivot(["day", "day_rows"], features, "feature", "quantiles")


def _drift_of_feature(days: pd.DataFrame) -> pd.DataFrame:
    """The distance of each day's distribution from that of all earlier days together."""
    days = days.sort_values("day", ignore_index=True)
    points = np.stack(days["quantiles"])
    values, place = np.unique(points, return_inverse=True)
    past, past_rows, found = np.zeros(len(values)), 0, []
    for i, at in enumerate(place.reshape(points.shape)):
        n = days["day_rows"][i]
        today = np.bincount(at, minlength=len(values)) / points.shape[1]
        if past_rows:
            distance = np.abs(np.cumsum(today - past / past_rows)).max()
            found.append((days["day"][i], days["feature"][i], min(float(distance), 1.0), n, past_rows))
        past, past_rows = past + today * n, past_rows + n
    return pd.DataFrame(found, columns=["day", "feature", "distance", "day_rows", "past_rows"])


def daily_drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """For each UTC day but the first, and each feature, the largest difference between the
    share of the day's rows with at most some value and that of all rows of earlier days.

    The distance is 0 for equal distributions and 1 if they don't overlap. It is off by
    two parts in ``POINTS`` at most. A task gets the summaries of one feature, whose size
    depends on the number of days only.
    """
    return day_summaries(rows, features).groupBy("feature").applyInPandas(_drift_of_feature, DRIFT_DDL)
