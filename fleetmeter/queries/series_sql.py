"""DuckDB definitions of the queries in ``series``."""

from fleetmeter.queries.shared_sql import series_key_expr, number

_IS_COUNTER = "regexp_matches(metric, '_(total|sum|count|bucket)$')"
IS_POD_METRIC = (
    "regexp_matches(metric, '^(kube_pod_|container_|node_namespace_pod_container)')"
)
IS_CHARGE_METRIC = "metric = 'powerexporter_power_consumption_ampere_seconds_total'"

_SERIES_KEYS = "cluster_name, metric, series_key"


def _deduplicated_samples(where: str) -> str:
    return f"""
    SELECT cluster_name, metric, {series_key_expr()} AS series_key, epoch_us(ts) AS t,
           any_value(labels) AS labels, max(value) AS v
    FROM metric_samples WHERE isfinite(value) AND {where} GROUP BY ALL"""


def _ceil_to_step(micros_expr: str, seconds: int) -> str:
    return f"({micros_expr} + {seconds}000000 - 1) // {seconds}000000 * {seconds}000000"


def step_samples(where: str, every: int = 60) -> str:
    """Build SQL for each selected series' latest sample at multiples of ``every`` seconds (five-minute lookback)."""
    return f"""
    SELECT {_SERIES_KEYS}, make_timestamptz(step) AS ts, any_value(labels) AS labels,
           make_timestamptz(max(t)) AS sample_ts, arg_max(v, t) AS value
    FROM (SELECT *, unnest(range({_ceil_to_step("t", every)}, t + 300000000, {every}000000)) AS step
          FROM ({_deduplicated_samples(where)}))
    GROUP BY ALL"""


def _consecutive_samples(where: str) -> str:
    return f"""
    SELECT *, lag(t) OVER minute AS t0, lag(v) OVER minute AS v0
    FROM (SELECT *, {_ceil_to_step("t", 60)} AS step FROM ({_deduplicated_samples(where)}))
    WINDOW minute AS (PARTITION BY {_SERIES_KEYS}, step ORDER BY t)"""


def instant_rates(where: str) -> str:
    """Build SQL for the rate between the last two samples per selected series and minute."""
    return f"""
    SELECT {_SERIES_KEYS}, make_timestamptz(step) AS ts, any_value(labels) AS labels,
           arg_max(CASE WHEN v < v0 THEN v ELSE v - v0 END / ((t - t0) / 1e6), t) AS value
    FROM ({_consecutive_samples(where)}) WHERE t0 IS NOT NULL GROUP BY ALL"""


def increases(where: str) -> str:
    """Build SQL for the extrapolated increase per selected series and minute."""
    return f"""
    WITH minutes AS (
        SELECT {_SERIES_KEYS}, step, any_value(labels) AS labels, count(*) - 1 AS intervals, max(t) - min(t) AS span,
               min(t) - min(step) + 60000000 AS head, min(step) - max(t) AS tail, arg_min(v, t) AS opening,
               arg_max(v, t) - arg_min(v, t) + coalesce(sum(v0) FILTER (v < v0), 0) AS raw
        FROM ({_consecutive_samples(where)}) GROUP BY ALL HAVING count(*) >= 2
    ),
    extended AS (
        SELECT * REPLACE (CASE WHEN 10 * head * intervals >= 11 * span THEN span / intervals / 2 ELSE head END AS head,
                          CASE WHEN 10 * tail * intervals >= 11 * span THEN span / intervals / 2 ELSE tail END AS tail)
        FROM minutes
    )
    SELECT {_SERIES_KEYS}, make_timestamptz(step) AS ts, labels,
           raw * (span + tail + CASE WHEN raw > 0 AND opening >= 0 THEN least(head, span * opening / raw) ELSE head END)
               / span AS value
    FROM extended"""


def deltas(where: str) -> str:
    """Build SQL for the delta between the last two ten-second steps per selected series and minute."""
    return f"""
    SELECT {_SERIES_KEYS}, make_timestamptz({_ceil_to_step("epoch_us(ts)", 60)}) AS ts, any_value(labels) AS labels,
           list(value ORDER BY ts DESC)[1] - list(value ORDER BY ts DESC)[2] AS value
    FROM ({step_samples(where, every=10)}) GROUP BY ALL HAVING count(*) >= 2"""


def _quantile_expr(quantile: float) -> str:
    return f"""
    CASE WHEN count(*) >= 2 AND isinf(max(le)) AND max(total) > 0 THEN arg_min(
        CASE WHEN isinf(le) THEN le0 WHEN le0 IS NULL AND le <= 0 THEN le
             ELSE coalesce(le0, 0) + (le - coalesce(le0, 0)) * ({quantile} * total - n0) / (n - n0) END, le)
        FILTER (n >= {quantile} * total * (1 - 1e-9)) END"""


def quantiles(where: str) -> str:
    """Build SQL for p50, p90 and p99 per selected histogram and minute."""
    partition_clause = f"PARTITION BY {_SERIES_KEYS}, ts"
    return f"""
    WITH buckets AS (
        SELECT cluster_name, metric, ts,
               {series_key_expr("list_filter(map_entries(labels), lambda p: p.key != 'le')")} AS series_key,
               CASE labels['le'] WHEN '+Inf' THEN 'inf'::DOUBLE ELSE {number("labels['le']")} END AS le,
               any_value(labels) AS labels, sum(value / 60) AS rate
        FROM ({increases(where)}) GROUP BY ALL
    ),
    raised AS (
        SELECT *, max(rate) OVER ({partition_clause} ORDER BY le) AS n, max(rate) OVER ({partition_clause}) AS total
        FROM buckets WHERE le IS NOT NULL
    )
    SELECT {_SERIES_KEYS}, ts, any_value(labels) AS labels,
           {_quantile_expr(0.5)} AS p50, {_quantile_expr(0.9)} AS p90, {_quantile_expr(0.99)} AS p99
    FROM (SELECT *, lag(le) OVER upwards AS le0, lag(n, 1, 0) OVER upwards AS n0
          FROM raised WINDOW upwards AS ({partition_clause} ORDER BY le))
    GROUP BY ALL"""


INGEST_SAMPLES = f"""
SELECT cluster_name, metric, {series_key_expr()} AS series_key, ts, max(value) AS value, min(received_at) AS received_at,
       count(*) AS deliveries
FROM metric_samples WHERE isfinite(value) GROUP BY ALL"""

SELECT_SERIES = f"""
SELECT cluster_name, metric, {series_key_expr()} AS series_key, ts, CASE WHEN isfinite(value) THEN value END AS value
FROM metric_samples
WHERE metric = 'container_fs_writes_bytes_total' AND labels['job'] = 'kubelet'
  AND labels['metrics_path'] = '/metrics/cadvisor' AND labels['container'] != ''
  AND contains(labels['namespace'], 'openfaas-fn')
  AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 300 SECOND"""

SAMPLE_AT_STEPS = (
    f"SELECT {_SERIES_KEYS}, ts, sample_ts, value FROM ({step_samples('true')})"
)

COUNTER_INCREASE = f"SELECT {_SERIES_KEYS}, ts, value AS increase, value / 60 AS rate FROM ({increases(_IS_COUNTER)})"

INSTANT_RATE = (
    f"SELECT {_SERIES_KEYS}, ts, value AS rate FROM ({instant_rates(_IS_COUNTER)})"
)

RESAMPLED_DELTA = f"SELECT cluster_name, series_key, ts, value AS delta FROM ({deltas(IS_CHARGE_METRIC)})"

AGGREGATE_BY_LABELS = f"""
SELECT cluster_name, metric, coalesce(labels['pod'], '') AS pod, coalesce(labels['node'], '') AS node, ts,
       sum(value) AS total, count(*) AS series_count
FROM ({step_samples(IS_POD_METRIC)}) GROUP BY ALL"""

HISTOGRAM_QUANTILES = (
    f"""SELECT * EXCLUDE (labels) FROM ({quantiles("suffix(metric, '_bucket')")})"""
)

GATEWAY_SERIES_LATENCY = f"""
SELECT cluster_name, series_key, ts, seconds.value / nullif(calls.value, 0) AS latency
FROM ({increases("metric = 'gateway_functions_seconds_sum'")}) AS seconds
JOIN ({increases("metric = 'gateway_functions_seconds_count'")}) AS calls USING (cluster_name, series_key, ts)"""

SERIES_HEALTH = f"""
WITH keyed AS MATERIALIZED (SELECT cluster_name, metric, {series_key_expr()} AS series_key, ts, value FROM metric_samples),
totals AS (
    SELECT cluster_name, metric, count(*) AS row_count, count(DISTINCT series_key) AS series_count,
           count(*) FILTER (isfinite(value) IS NOT TRUE) AS bad_values
    FROM keyed GROUP BY ALL
),
samples AS (
    SELECT {_SERIES_KEYS}, ts, count(DISTINCT value) > 1 AS conflict, max(value) < lag(max(value)) OVER along AS fell,
           ts > lag(ts) OVER along + INTERVAL 60 SECOND AS paused
    FROM keyed WHERE isfinite(value) GROUP BY {_SERIES_KEYS}, ts
    WINDOW along AS (PARTITION BY {_SERIES_KEYS} ORDER BY ts)
)
SELECT cluster_name, metric, row_count, series_count, bad_values, count(ts) AS sample_count,
       count(*) FILTER (conflict) AS conflicts, CASE WHEN {_IS_COUNTER} THEN count(*) FILTER (fell) END AS resets,
       count(*) FILTER (paused) AS gaps
FROM totals LEFT JOIN samples USING (cluster_name, metric)
GROUP BY cluster_name, metric, row_count, series_count, bad_values"""

EXACT_SERIES_CARDINALITY = f"""
SELECT cluster_name, entry.key AS label_name, count(*) AS row_count, count(DISTINCT (metric, series_key)) AS series,
       count(DISTINCT entry.value) AS label_values
FROM (SELECT cluster_name, metric, {series_key_expr()} AS series_key, unnest(map_entries(labels)) AS entry FROM metric_samples)
GROUP BY ALL"""
