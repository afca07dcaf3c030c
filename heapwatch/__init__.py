"""heapwatch: service-telemetry analytics on Spark.

Raw per-pod metric exports (JVM memory, busy Tomcat threads, CPU seconds,
request counts) are cleaned, aligned on 2-minute buckets, turned into a
per-pod panel of deltas and utilisation rates, expanded into lag, delta and
rolling-window features, and used to train and evaluate gradient-boosted
classifiers of memory pressure on held-out pods.

Every operator is a lazy ``DataFrame -> DataFrame`` function on the public
DataFrame / MLlib API; nothing collects to the driver.
"""

from heapwatch.spec import METRICS, MetricSpec, PanelConfig

__all__ = ["METRICS", "MetricSpec", "PanelConfig"]
