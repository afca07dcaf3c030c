"""Gapless numbers for the rows of a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.sources.workspace import saved


def numbered(df: DataFrame, order: list[str], name: str, within: str | None = None) -> DataFrame:
    """Add column ``name``: 0, 1, 2 ... in the order of columns ``order``.

    With ``within``, which must be the first column of ``order``, numbers start
    again at 0 for each of its values.

    The rows are range-partitioned and sorted once. Each partition then only
    needs to know how many rows lie before it, from one count a partition, so
    no task sees more than its own range.
    """
    part, place = f"{name}__part", f"{name}__place"
    group = [within] if within else []
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(
        ranged.withColumns({part: F.spark_partition_id(), place: F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), "numbered"
    )
    counts = rows.groupBy(part, *group).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("start"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition (and group): small enough for every task to hold.
    bases = counts.select(F.col(part).alias("part"), *(F.col(g).alias("group") for g in group), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("base"))
    same = F.col(part) == F.col("part")
    if within:
        same &= F.col(within).eqNullSafe(F.col("group"))
    return rows.join(F.broadcast(bases), same).select(*df.columns, (F.col(place) + F.col("base")).alias(name))
