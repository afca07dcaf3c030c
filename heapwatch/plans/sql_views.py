"""Reference SQL, in DuckDB's dialect, for the views the jobs build on.

Queries over the export tables (registered as views under their table
names) state independently what each job must return; the tests compare the
Spark jobs with them. The fragments are ``WITH`` clauses that a query body
follows.
"""

from __future__ import annotations

from heapwatch.spec import METRICS

# Floor of a timestamp to its 2-minute bucket on the UTC epoch.
BUCKET_EXPR = "to_timestamp((epoch_us({ts}) // 120000000) * 120)"
# Floor to the UTC hour.
HOUR_EXPR = "to_timestamp((epoch_us({ts}) // 3600000000) * 3600)"
# Metric name: the text between the last two slashes.
METRIC_NAME_EXPR = "regexp_extract({mt}, '/([^/]*)/[^/]*$', 1)"


def bucket(ts: str = "start_time") -> str:
    return BUCKET_EXPR.format(ts=ts)


def hour(ts: str = "start_time") -> str:
    return HOUR_EXPR.format(ts=ts)


def metric_name(mt: str = "metric_type") -> str:
    return METRIC_NAME_EXPR.format(mt=mt)


def _component(spec) -> str:
    if not spec.components:
        return "''"
    return " || '/' || ".join(f"coalesce({c}, '')" for c in spec.components)


def samples_select(spec) -> str:
    """Usable samples of one export in the common long form."""
    return (
        f"SELECT '{spec.table}' AS table_name, metric_pod AS pod_name, "
        f"{bucket()} AS start_time, {_component(spec)} AS component, "
        f"start_time AS sample_time, sample_value AS value FROM {spec.table} "
        f"WHERE {metric_name()} = '{spec.metric}' AND metric_pod IS NOT NULL "
        "AND start_time IS NOT NULL AND sample_value IS NOT NULL AND NOT isnan(sample_value)"
    )


def samples_cte(specs=METRICS) -> str:
    """``samples`` and ``latest``: usable samples and each series' latest
    sample per bucket (ties to the larger value)."""
    union = "\n  UNION ALL ".join(samples_select(s) for s in specs)
    return f"""samples AS (
  {union}
), latest AS (
  SELECT table_name, pod_name, start_time, component, sample_time, value FROM (
    SELECT *, row_number() OVER (
      PARTITION BY table_name, pod_name, start_time, component
      ORDER BY sample_time DESC, value DESC) AS rn
    FROM samples) WHERE rn = 1
)"""


def memory_cte() -> str:
    """``memory``: summed pool memory per pod and bucket, with its rate."""
    mem = [m for m in METRICS if m.table == "mem_export"]
    return (
        samples_cte(mem)
        + """, memory AS (
  SELECT pod_name, start_time, sum(value) AS jvm_memory_used_bytes,
         sum(value) / 12884901888 AS memory_rate
  FROM latest GROUP BY pod_name, start_time
)"""
    )


# Tells apart pods that share a name: cluster, namespace and name, or NULL.
REAL_POD_EXPR = "(resource_cluster || chr(31) || resource_namespace || chr(31) || metric_pod)"


def by_real_pod(cte: str) -> str:
    """The same views with ``REAL_POD_EXPR`` as ``pod_name``."""
    return cte.replace("metric_pod AS pod_name", f"{REAL_POD_EXPR} AS pod_name").replace("metric_pod IS NOT NULL", f"{REAL_POD_EXPR} IS NOT NULL")


def real_pod_cte(specs) -> str:
    """``samples`` and ``latest`` with ``REAL_POD_EXPR`` as ``pod_name``."""
    return by_real_pod(samples_cte(specs))


def real_pod_memory_cte() -> str:
    """``memory`` with ``REAL_POD_EXPR`` as ``pod_name``."""
    return by_real_pod(memory_cte())


def panel_cte() -> str:
    """``wide`` and ``panel``: the 11-column per-pod panel."""
    return (
        samples_cte()
        + """, wide AS (
  SELECT pod_name, start_time,
    sum(CASE WHEN table_name = 'thread_export' THEN value END) AS threads,
    sum(CASE WHEN table_name = 'mem_export' THEN value END) AS memory,
    sum(CASE WHEN table_name = 'cpu_export' THEN value END) AS cpu,
    sum(CASE WHEN table_name = 'request_export' THEN value END) AS requests
  FROM latest GROUP BY pod_name, start_time
), stepped AS (
  SELECT *,
    cpu - last_value(cpu IGNORE NULLS) OVER (PARTITION BY pod_name ORDER BY start_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cpu_diff,
    requests - lag(requests) OVER (PARTITION BY pod_name ORDER BY start_time) AS req_delta,
    lead(memory, 5) OVER (PARTITION BY pod_name ORDER BY start_time) AS target_memory
  FROM wide
), panel AS (
  SELECT start_time, pod_name,
    threads AS catalina_threadpool_currentthreadsbusy,
    memory AS jvm_memory_used_bytes,
    first_value(cpu_diff IGNORE NULLS) OVER (PARTITION BY pod_name ORDER BY start_time
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS process_cpu_seconds_total,
    req_delta AS catalina_globalrequestprocessor_requestcount,
    first_value(cpu_diff IGNORE NULLS) OVER (PARTITION BY pod_name ORDER BY start_time
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / 7200.0 AS cpu_rate,
    target_memory,
    memory / 12884901888 AS memory_rate,
    target_memory / 12884901888 AS target_memory_rate,
    memory / 12884901888 >= 0.8 AS threshold_passed
  FROM stepped
)"""
    )


def features_cte() -> str:
    """``feat_all`` (every panel row with its 67 columns) and ``features``
    (the complete rows)."""
    lag_src = {"mem": "memory_rate", "cpu": "cpu_rate", "req": "request_count", "thr": "threads_rate"}
    roll_src = {"mem": "mem_bytes", "cpu": "cpu_seconds", "req": "request_count", "thr": "threads_rate"}
    w = "OVER (PARTITION BY pod_name ORDER BY start_time)"
    wr = "OVER (PARTITION BY pod_name ORDER BY start_time ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)"
    lags = ",\n    ".join(
        f"lag({src}, {i}) {w} AS {p}_lag_{i}" for p, src in lag_src.items() for i in range(1, 6)
    )
    stats = ",\n    ".join(
        f"{fn}({src}) {wr} AS {p}_{name}"
        for p, src in roll_src.items()
        for fn, name in (("avg", "mean"), ("max", "max"), ("min", "min"))
    )
    deltas = ",\n    ".join(
        f"{src} - lag({src}, {i}) {w} AS {p}_delta_{i}"
        for p, src in lag_src.items()
        for i in range(1, 6)
    )
    cols = feature_table_columns()
    complete = " AND ".join(
        f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c not in ("start_time", "pod_name", "threshold_passed", "label") else "")
        for c in cols
    )
    return (
        panel_cte()
        + f""", renamed AS (
  SELECT start_time, pod_name,
    catalina_threadpool_currentthreadsbusy AS threads_busy,
    jvm_memory_used_bytes AS mem_bytes,
    process_cpu_seconds_total AS cpu_seconds,
    catalina_globalrequestprocessor_requestcount AS request_count,
    cpu_rate, target_memory, memory_rate, target_memory_rate, threshold_passed,
    catalina_threadpool_currentthreadsbusy / 200.0 AS threads_rate
  FROM panel
), feat_all AS (
  SELECT *,
    {lags},
    {stats},
    {deltas},
    CASE WHEN request_count + 1 <> 0 THEN mem_bytes / (request_count + 1) END AS mem_per_req,
    CASE WHEN request_count + 1 <> 0 THEN cpu_rate / (request_count + 1) END AS cpu_per_req,
    CAST(memory_rate >= 0.8 AS INTEGER) AS label
  FROM renamed
), features AS (
  SELECT * FROM feat_all WHERE {complete}
)"""
    )


def feature_table_columns() -> list[str]:
    """The 67 columns of a feature row, the columns that must be complete."""
    base = [
        "start_time", "pod_name", "threads_busy", "mem_bytes", "cpu_seconds", "request_count",
        "cpu_rate", "target_memory", "memory_rate", "target_memory_rate", "threshold_passed",
        "threads_rate",
    ]
    prefixes = ["mem", "cpu", "req", "thr"]
    lags = [f"{p}_lag_{i}" for p in prefixes for i in range(1, 6)]
    stats = [f"{p}_{s}" for p in prefixes for s in ("mean", "max", "min")]
    deltas = [f"{p}_delta_{i}" for p in prefixes for i in range(1, 6)]
    return base + lags + stats + deltas + ["mem_per_req", "cpu_per_req", "label"]


def with_(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + "\n"
