"""DuckDB reference SQL for the reports and model inputs in ``insights``."""

from fleetmeter.queries.shared_sql import expand_template
from fleetmeter.queries.stored_sql import FUNCTION_POINTS, SYSTEM_POINTS

_PER_INVOCATION_FIELDS = [
    "error_500_invocations",
    "error_502_invocations",
    "init_time",
    "wait_time",
    "average_execution_time",
]

PER_INVOCATION_FILL = f"""
SELECT cluster_name, function_name, ts,
       {expand_template("last_value(@ / nullif(success_invocations, 0) IGNORE NULLS) OVER along AS @_per_call", _PER_INVOCATION_FIELDS)}
FROM ({FUNCTION_POINTS}) WINDOW along AS (PARTITION BY cluster_name, function_name ORDER BY ts)"""

FUNCTION_ERROR_RATES = f"""
SELECT cluster_name, function_name, date_trunc('hour', ts) AS bucket, sum(success_invocations) AS successes,
       sum(coalesce(error_500_invocations, 0)) AS errors_500, sum(coalesce(error_502_invocations, 0)) AS errors_502,
       (errors_500 + errors_502) / nullif(successes + errors_500 + errors_502, 0) AS error_rate
FROM ({FUNCTION_POINTS})
WHERE success_invocations IS NOT NULL AND (error_500_invocations IS NOT NULL OR error_502_invocations IS NOT NULL)
GROUP BY 1, 2, 3"""

FASTEST_CLUSTER_PER_FUNCTION = f"""
SELECT *, row_number() OVER (PARTITION BY function_name ORDER BY round(mean_latency, 9), cluster_name) AS latency_rank,
       mean_latency / min(mean_latency) OVER (PARTITION BY function_name) AS slowdown
FROM (SELECT function_name, cluster_name, cluster_type, sum(success_invocations) AS invocations,
             sum(average_execution_time * success_invocations) / sum(success_invocations) AS mean_latency
      FROM ({FUNCTION_POINTS}) LEFT JOIN cluster_configs USING (cluster_name)
      WHERE success_invocations > 0 AND average_execution_time > 0 AND function_name NOT IN ('System', '')
      GROUP BY ALL)"""

CPU_RIGHTSIZING = f"""
SELECT *, CASE WHEN cpu_request > 0 THEN p95_cpu / cpu_request END AS request_use
FROM (SELECT cluster_name, function_name, count(pods_cpu_sum) AS point_count, avg(pods_cpu_sum) AS mean_cpu,
             list(pods_cpu_sum ORDER BY pods_cpu_sum NULLS LAST)[(95 * count(pods_cpu_sum) + 99) // 100] AS p95_cpu,
             arg_max(pods_cpu_requests, ts) AS cpu_request, arg_max(pods_cpu_limits, ts) AS cpu_limit
      FROM ({FUNCTION_POINTS}) GROUP BY ALL)
WHERE point_count > 0"""

ENERGY_PER_INVOCATION = f"""
SELECT *, ampere_seconds / nullif(invocations, 0) AS per_invocation,
       ampere_seconds / nullif(sum(ampere_seconds) OVER (PARTITION BY cluster_name, usage_date), 0) AS cluster_share
FROM (SELECT cluster_name, function_name, ts::DATE AS usage_date, sum(6 * pods_power_usage_sum) AS ampere_seconds,
             sum(success_invocations) AS invocations
      FROM ({FUNCTION_POINTS}) WHERE pods_power_usage_sum >= 0 AND success_invocations >= 0 GROUP BY ALL)"""

COLD_START_IMPACT = f"""
SELECT cluster_name, function_name, sum(cold_starts) / sum(calls) AS cold_share,
       count(*) FILTER (cold) AS cold_points, count(*) FILTER (NOT cold) AS warm_points,
       sum(response * calls) FILTER (cold) / sum(calls) FILTER (cold) AS cold_response,
       sum(response * calls) FILTER (NOT cold) / sum(calls) FILTER (NOT cold) AS warm_response
FROM (SELECT *, success_invocations AS calls, cold_starts > 0 AS cold, wait_time + average_execution_time AS response
      FROM ({FUNCTION_POINTS}))
WHERE calls > 0 AND cold IS NOT NULL AND response IS NOT NULL GROUP BY ALL"""

LATENCY_UNDER_CLUSTER_LOAD = f"""
SELECT f.cluster_name, function_name, count(*) AS point_count, avg(latency) AS mean_latency, avg(busy) AS mean_busy,
       CASE WHEN count(*) >= 3 AND count(DISTINCT latency) > 1 AND count(DISTINCT busy) > 1 THEN corr(latency, busy) END
           AS correlation
FROM (SELECT *, average_execution_time AS latency FROM ({FUNCTION_POINTS})
      WHERE success_invocations > 0 AND latency IS NOT NULL) AS f
ASOF JOIN (SELECT *, 1 - avg_cpu_idle AS busy FROM ({SYSTEM_POINTS}) WHERE busy IS NOT NULL) AS s
    ON f.cluster_name = s.cluster_name AND f.ts >= s.ts
WHERE s.ts > f.ts - INTERVAL 300 SECOND GROUP BY ALL"""

CLUSTER_POWER_MODEL = f"""
WITH fits AS (
    SELECT cluster_name, count(*) AS point_count, count(*) >= 3 AND count(DISTINCT x) > 1 AS usable,
           count(DISTINCT y) > 1 AS varies, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_r2(y, x) AS r2
    FROM (SELECT cluster_name, avg_power_consumption AS y, 1 - avg_cpu_idle AS x FROM ({SYSTEM_POINTS}))
    WHERE x + y IS NOT NULL GROUP BY ALL
)
SELECT cluster_name, point_count, CASE WHEN usable THEN a END AS idle_amperes,
       CASE WHEN usable THEN b END AS amperes_per_busy, CASE WHEN usable AND varies THEN r2 END AS r_squared
FROM fits"""

WORKLOAD_VECTORS = f"""
SELECT cluster_name, function_name, log10(avg(success_invocations)) AS log_calls,
       log10(avg(average_execution_time)) AS log_latency, log10(avg(pods_mem_sum_bytes)) AS log_memory
FROM ({FUNCTION_POINTS})
WHERE success_invocations > 0 AND average_execution_time > 0 AND pods_mem_sum_bytes > 0 GROUP BY ALL"""

POWER_EXAMPLES = f"""
SELECT cluster_name, ts, avg_cpu_user, avg_cpu_system, avg_power_consumption AS measured,
       CASE WHEN measured IS NULL THEN 'unmetered' WHEN minute(ts) % 5 = 0 THEN 'test' ELSE 'train' END AS data_role
FROM ({SYSTEM_POINTS}) WHERE avg_cpu_user IS NOT NULL AND avg_cpu_system IS NOT NULL"""

FORECAST_EXAMPLES = f"""
SELECT cluster_name, function_name, ts,
       CASE WHEN ts > (SELECT max(ts) - INTERVAL 1 HOUR FROM function_writes) THEN 'test' ELSE 'train' END AS data_role,
       success_invocations AS actual, lag(actual) OVER along AS previous
FROM ({FUNCTION_POINTS}) WHERE actual IS NOT NULL
WINDOW along AS (PARTITION BY cluster_name, function_name ORDER BY ts)
QUALIFY ts <= lag(ts) OVER along + INTERVAL 300 SECOND"""
