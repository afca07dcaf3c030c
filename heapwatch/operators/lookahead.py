"""What lies a few rows ahead of each panel row: when its target is known, and which
breach episode it can warn of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.operators.series import lead_value, ordered
from heapwatch.spec import BUCKET_SECONDS, DEFAULT_CONFIG, TIME, PanelConfig


def with_target_time(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``target_time``: the bucket whose memory is the row's target. Before it is
    over, nobody can know the row's future label."""
    return panel.withColumn("target_time", lead_value(TIME, config.horizon))


def with_next_episode(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``episode_start`` to breach rows, and ``warns_of`` and ``lead_rows`` to rows that
    can warn of an episode.

    An episode is a run of breach rows in adjacent buckets. A row warns of it if the row
    ``config.horizon`` rows later belongs to it and the row itself lies before its first
    row, ``lead_rows`` rows before. All is by position in the pod's series, which needs no
    join.
    """
    breach = F.coalesce(F.col("memory_rate") >= config.threshold, F.lit(False))
    adjacent = F.unix_seconds(TIME) - F.lag(F.unix_seconds(TIME)).over(ordered()) == BUCKET_SECONDS
    follows = F.coalesce(adjacent & F.lag(breach).over(ordered()), F.lit(False))
    so_far = ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = panel.withColumn("_first", F.when(breach & ~follows, F.col(TIME)))
    held = first.withColumn("episode_start", F.when(breach, F.last("_first", ignorenulls=True).over(so_far)))
    ahead = held.withColumns({"_ahead": lead_value("episode_start", config.horizon), "_ahead_time": lead_value(TIME, config.horizon)})
    into = (F.unix_seconds("_ahead_time") - F.unix_seconds("_ahead")) / BUCKET_SECONDS
    warns = F.col("_ahead") > F.col(TIME)
    return ahead.withColumns(
        {"warns_of": F.when(warns, F.col("_ahead")), "lead_rows": F.when(warns, config.horizon - into.cast("long"))}
    ).drop("_first", "_ahead", "_ahead_time")
