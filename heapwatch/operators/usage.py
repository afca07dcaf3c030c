"""What pods have used: counters added up across restarts, and memory held over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.functions.columns import utc_day
from heapwatch.spec import BUCKET_SECONDS, CPU, ENTITY, MEMORY, REQUESTS, TIME

GIB = float(1 << 30)


def daily_usage(latest: DataFrame) -> DataFrame:
    """CPU seconds, memory GiB-hours and requests of each pod and UTC day.

    ``latest`` has each series' latest sample per bucket. A counter adds its growth since
    its previous bucket, however long ago. One that is lower than before started again
    from zero and adds all it shows. Memory counts for the length of its bucket, so
    missing buckets add nothing.
    """
    series = Window.partitionBy("table_name", ENTITY, "component").orderBy(TIME)
    growth = F.col("value") - F.lag("value").over(series)
    used = F.when(growth < 0, F.col("value")).otherwise(growth)
    held = F.col("value") / GIB * (BUCKET_SECONDS / 3600)
    amounts = latest.select(ENTITY, utc_day(TIME).alias("usage_day"), "table_name", F.when(F.col("table_name") == MEMORY.table, held).otherwise(used).alias("_amount"))

    def total(table: str):
        return F.coalesce(F.sum(F.when(F.col("table_name") == table, F.col("_amount"))), F.lit(0.0))

    return amounts.groupBy(ENTITY, "usage_day").agg(
        total(CPU.table).alias("cpu_seconds"), total(MEMORY.table).alias("memory_gib_hours"), total(REQUESTS.table).alias("requests")
    )
