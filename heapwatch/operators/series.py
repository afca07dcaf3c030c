"""Per-pod time-series operators over the panel.

Every window is partitioned by pod and ordered by bucket; offsets count rows,
not minutes. A pod has at most one row per bucket, so a window partition is
bounded by the time range over the bucket width however many raw samples
arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from heapwatch.spec import ENTITY, TIME


def ordered(entity: str = ENTITY, time: str = TIME) -> WindowSpec:
    """Rows of one pod in time order."""
    return Window.partitionBy(entity).orderBy(time)


def reversed_order(entity: str = ENTITY, time: str = TIME) -> WindowSpec:
    """Rows of one pod in reverse time order."""
    return Window.partitionBy(entity).orderBy(F.col(time).desc())


def previous_observation(value: str, entity: str = ENTITY, time: str = TIME) -> Column:
    """The latest non-NULL ``value`` strictly before this row."""
    frame = ordered(entity, time).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(F.col(value), ignorenulls=True).over(frame)


def next_observation(value: str, entity: str = ENTITY, time: str = TIME) -> Column:
    """The first non-NULL ``value`` at or after this row, however far ahead.

    Computed over the reversed order with a growing frame, which Spark
    evaluates in one pass; a frame ending at unboundedFollowing would be
    re-evaluated for every row.
    """
    frame = reversed_order(entity, time).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(F.col(value), ignorenulls=True).over(frame)


def counter_delta(value: str, entity: str = ENTITY, time: str = TIME, lag: int = 1) -> Column:
    """``value`` minus its value ``lag`` rows earlier; NULL if either is NULL."""
    return F.col(value) - F.lag(F.col(value), lag).over(ordered(entity, time))


def lead_value(value: str, rows: int, entity: str = ENTITY, time: str = TIME) -> Column:
    """``value`` of the row ``rows`` rows later; NULL on a pod's last rows."""
    return F.lead(F.col(value), rows).over(ordered(entity, time))
