"""From the panel to complete, labelled feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heapwatch.operators.features import drop_incomplete, feature_rows
from heapwatch.spec import DEFAULT_CONFIG, PanelConfig, feature_columns


def build_features(
    panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG, label: str = "current"
) -> DataFrame:
    """Complete feature rows: no NULL or NaN in any of the 67 columns.

    A pod loses its first six rows (the request delta is lagged five times)
    and its last five (the memory target), so training keeps only rows whose
    history and future are both known.
    """
    return drop_incomplete(feature_rows(panel, config, label))


def scoring_rows(panel: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows with all model features present; target and label may be NULL, so
    a pod's newest rows can be scored."""
    rows = feature_rows(panel, config, label="future")
    return drop_incomplete(rows, feature_columns(config.lags))
