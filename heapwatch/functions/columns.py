"""Column expressions shared by the operators.

All are JVM-side expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heapwatch.spec import BUCKET_SECONDS, HEADER_MARKER, MetricSpec

# Second-to-last '/' segment of a metric path; no match gives ''.
_METRIC_NAME_PATTERN = r"/([^/]*)/[^/]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metric_name_of(metric_type: str | Column = "metric_type") -> Column:
    """The metric name in ``prefix/<name>/suffix``: the text between the last two
    slashes, ``''`` when the path has fewer than two slashes, NULL for NULL."""
    return F.regexp_extract(_col(metric_type), _METRIC_NAME_PATTERN, 1)


def is_header_line(metric_type: str | Column = "metric_type") -> Column:
    """True on a header line left inside concatenated files (exact, case-sensitive)."""
    return _col(metric_type) == F.lit(HEADER_MARKER)


def floor_to_bucket(ts: str | Column = "start_time", seconds: int = BUCKET_SECONDS) -> Column:
    """Floor a timestamp to the start of its ``seconds``-wide bucket, on the UTC epoch.

    For 120 seconds this is the time truncated to the minute, minus one minute
    when that minute is odd. NULL stays NULL. Epoch arithmetic makes the result
    independent of the session time zone.
    """
    width = seconds * 1_000_000
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_day(ts: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts).cast("timestamp")) / 86_400).cast("int"))


def component_of(spec: MetricSpec, available: list[str] | None = None) -> Column:
    """The text that tells one series of a pod apart from its others.

    Memory pools are ``metric_area + '/' + metric_id``, connectors are the
    ``metric_connector`` text; a metric without components gives ``''``.
    A NULL part counts as ``''``.
    """
    cols = [c for c in spec.components if available is None or c in available]
    if not cols:
        return F.lit("")
    parts = [F.coalesce(F.col(c), F.lit("")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("/", *parts)


def utilization(value: str | Column, capacity: float) -> Column:
    """A reading as a share of a fixed capacity; not clamped, NULL stays NULL."""
    return _col(value) / F.lit(float(capacity))


def per_request(value: str | Column, requests: str | Column) -> Column:
    """``value / (requests + 1)``; NULL where ``requests`` is -1 instead of an error."""
    return F.try_divide(_col(value), _col(requests) + F.lit(1.0))
