"""DuckDB definitions of the queries in ``panels``."""

from fleetmeter.plans.dashboard import FUNCTION_PANELS
from fleetmeter.queries.shared_sql import bucket, expand_template
from fleetmeter.queries.stored_sql import FUNCTION_POINTS, SYSTEM_POINTS

_CPU_MODE_FIELDS = ["avg_cpu_user", "avg_cpu_system", "avg_cpu_idle", "avg_cpu_iowait"]
_RESOURCE_FIELDS = [
    "avg_memory_usage_percent",
    "disk_read_iops",
    "disk_write_iops",
    "disk_writes_bytes",
    "avg_power_consumption",
]


def _gap_filled_means(
    points_sql: str,
    group_keys: str,
    fields: list[str],
    bucket_seconds: int,
    table: str,
    start_expr: str = "min(ts)",
) -> str:
    buckets_expr = f"generate_series({bucket(start_expr, bucket_seconds)}, max(ts), INTERVAL {bucket_seconds} SECOND)"
    return f"""
    WITH means AS MATERIALIZED (
        SELECT {group_keys}, {bucket("ts", bucket_seconds)} AS bucket, {expand_template("avg(@) AS @", fields)}
        FROM ({points_sql}) WHERE coalesce({", ".join(fields)}) IS NOT NULL GROUP BY ALL
    )
    FROM (SELECT *, unnest((SELECT {buckets_expr} FROM {table})) AS bucket FROM (SELECT DISTINCT {group_keys} FROM means))
    LEFT JOIN means USING ({group_keys}, bucket)"""


def _unpivot_fields(fields: list[str], points_sql: str = SYSTEM_POINTS) -> str:
    return f"FROM ({points_sql}) UNPIVOT (value FOR field IN ({', '.join(fields)}))"


def _select_function_field(field: str) -> str:
    return f"SELECT *, {field} AS value FROM ({FUNCTION_POINTS})"


_HOUR_AGO = "max(ts) - INTERVAL 3600 SECOND"
_SYSTEM_LAST_HOUR = f"{_unpivot_fields(_CPU_MODE_FIELDS + _RESOURCE_FIELDS)} WHERE ts >= (SELECT {_HOUR_AGO} FROM system_writes)"

DASHBOARD_REFRESH = f"""
WITH charts AS MATERIALIZED ({_gap_filled_means(_SYSTEM_LAST_HOUR, "cluster_name, field", ["value"], 60, "system_writes", _HOUR_AGO)})
SELECT CASE field WHEN 'avg_memory_usage_percent' THEN 'memory' WHEN 'disk_read_iops' THEN 'read_iops'
                  WHEN 'disk_write_iops' THEN 'write_iops' WHEN 'disk_writes_bytes' THEN 'write_bytes'
                  WHEN 'avg_power_consumption' THEN 'power' ELSE 'cpu' END AS panel, *
FROM charts
UNION ALL
SELECT 'gauge', cluster_name, field, max(bucket), arg_max(value, bucket)
FROM charts WHERE field = 'avg_cpu_user' AND value IS NOT NULL GROUP BY ALL"""

_FUNCTIONS_LAST_HOUR = f"""
{_unpivot_fields(list(FUNCTION_PANELS), FUNCTION_POINTS)} WHERE ts >= (SELECT {_HOUR_AGO} FROM function_writes)"""
_FUNCTION_SERIES_KEYS = "cluster_name, function_name, field"

FUNCTION_DASHBOARD_REFRESH = f"""
SELECT MAP {FUNCTION_PANELS}[field] AS panel, *
FROM ({_gap_filled_means(_FUNCTIONS_LAST_HOUR, _FUNCTION_SERIES_KEYS, ["value"], 60, "function_writes", _HOUR_AGO)})"""

FUNCTION_BUCKET_MEANS = f"""
SELECT function_name, {bucket("ts", 300)} AS bucket, avg(average_execution_time) AS value, count(*) AS point_count
FROM ({FUNCTION_POINTS})
WHERE average_execution_time IS NOT NULL AND (prefix(cluster_name, 'edge-') OR prefix(cluster_name, 'cloud-'))
GROUP BY ALL"""

FUNCTION_INVOCATION_PANEL = _gap_filled_means(
    _select_function_field("success_invocations"),
    "cluster_name, function_name",
    ["value"],
    900,
    "function_writes",
)

FUNCTION_CPU_PANEL = _gap_filled_means(
    _select_function_field("pods_cpu_sum"),
    "cluster_name",
    ["value"],
    300,
    "function_writes",
)

RESOURCE_PANELS = _gap_filled_means(
    SYSTEM_POINTS, "cluster_name", _RESOURCE_FIELDS, 300, "system_writes"
)

CPU_MODE_PANEL = f"""
SELECT cluster_name, upper(field[9]) || field[10:] AS mode, bucket,
       'CPU-' || mode || '-' || cluster_name AS series_name, value
FROM ({_gap_filled_means(_unpivot_fields(_CPU_MODE_FIELDS), "cluster_name, field", ["value"], 300, "system_writes")})"""


def gauges(bucket_seconds: int) -> str:
    """Build SQL for each cluster's mean user CPU usage in its latest bucket of width ``bucket_seconds``."""
    return f"""
    SELECT *, CASE WHEN value >= 100 THEN 'red' ELSE 'green' END AS band
    FROM (SELECT cluster_name, {bucket("ts", bucket_seconds)} AS bucket, avg(avg_cpu_user) AS value
          FROM ({SYSTEM_POINTS}) WHERE avg_cpu_user IS NOT NULL GROUP BY ALL)
    QUALIFY bucket = max(bucket) OVER (PARTITION BY cluster_name)"""


CPU_GAUGE = gauges(300)

TAG_VALUES = f"""
WITH tags AS MATERIALIZED (
    SELECT 'cluster_name' AS tag_key, cluster_name AS tag_value, ts FROM function_writes
    UNION ALL SELECT 'function_name', function_name, ts FROM function_writes
    UNION ALL SELECT 'cluster_name', cluster_name, ts FROM system_writes
)
SELECT DISTINCT tag_key, tag_value FROM tags WHERE tag_value != '' AND ts >= (SELECT {_HOUR_AGO} FROM tags)"""

MEMORY_THRESHOLD_EPISODES = f"""
WITH marked AS (
    SELECT cluster_name, ts, avg_memory_usage_percent AS used,
           (lag(used) OVER along >= 80 AND ts <= lag(ts) OVER along + INTERVAL 300 SECOND) IS NOT TRUE AS opens
    FROM ({SYSTEM_POINTS}) WHERE used IS NOT NULL WINDOW along AS (PARTITION BY cluster_name ORDER BY ts)
)
SELECT cluster_name, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS point_count, max(used) AS peak
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY cluster_name ORDER BY ts) AS episode FROM marked)
WHERE used >= 80 GROUP BY cluster_name, episode"""

LONG_RANGE_DASHBOARD = f"""
WITH points AS (
    SELECT cluster_name, field, ts, value FROM ({_unpivot_fields(_CPU_MODE_FIELDS + _RESOURCE_FIELDS)})
    UNION ALL SELECT cluster_name, field, ts, value FROM ({_unpivot_fields(["pods_cpu_sum"], FUNCTION_POINTS)})
),
views AS (
    SELECT range_seconds::BIGINT AS range_seconds, bucket_seconds::BIGINT AS bucket_seconds,
           to_seconds(bucket_seconds) AS width, newest - to_seconds(range_seconds) AS oldest, newest
    FROM (VALUES (86400, 300), (604800, 3600), (2592000, 21600)) AS _(range_seconds, bucket_seconds),
         (SELECT max(ts) AS newest FROM (SELECT ts FROM system_writes UNION ALL SELECT ts FROM function_writes))
),
means AS MATERIALIZED (
    SELECT range_seconds, cluster_name, field, time_bucket(width, ts) AS bucket, avg(value) AS value, count(*) AS n
    FROM points JOIN views ON ts BETWEEN oldest AND newest GROUP BY ALL
),
slots AS (
    SELECT *, unnest(generate_series(time_bucket(width, oldest), newest, width)) AS bucket
    FROM (SELECT DISTINCT range_seconds, cluster_name, field FROM means) JOIN views USING (range_seconds)
)
SELECT range_seconds, cluster_name, field, bucket, bucket_seconds, value, coalesce(n, 0) AS point_count
FROM slots LEFT JOIN means USING (range_seconds, cluster_name, field, bucket)"""
