"""Scalar column expressions, all built-in Spark functions (no Python UDF)."""

from heapwatch.functions.columns import (
    component_of,
    floor_to_bucket,
    is_header_line,
    metric_name_of,
    per_request,
    utilization,
)

__all__ = [
    "component_of",
    "floor_to_bucket",
    "is_header_line",
    "metric_name_of",
    "per_request",
    "utilization",
]
