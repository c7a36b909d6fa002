"""DuckDB reference SQL for the queries in ``cloud``."""

from fleetmeter.queries.metrics_sql import (
    BACKFILL_OPENFAAS_USAGE,
    BACKFILL_OPENWHISK_USAGE,
)
from fleetmeter.queries.polls_sql import LOG_REPORTS, POLLED_FUNCTION_USAGE
from fleetmeter.queries.shared_sql import (
    IS_AWS_CLUSTER,
    IS_GCF_CLUSTER,
    GCF_FIELDS,
    GCF_METRICS,
    LAMBDA_METRICS,
    LOG_VALUE_FIELDS,
    distribution_mean,
    expand_template,
    union_function_usage,
    series_key_expr,
    number,
)

_DISTINCT_OBSERVATIONS = f"""
SELECT DISTINCT * EXCLUDE (received_at) FROM lambda_observations
WHERE function_name IS NOT NULL AND isfinite(value) AND metric IN ({expand_template("'@'", LAMBDA_METRICS.values())})"""

_DISTINCT_GCF_POINTS = f"""
SELECT DISTINCT * EXCLUDE (received_at, labels), {series_key_expr()} AS series_key, {number("labels['memory']")} AS memory
FROM gcf_points WHERE function_name IS NOT NULL AND region IS NOT NULL"""


def _distinct_log_reports(predicate: str = "true") -> str:
    return f"SELECT DISTINCT * EXCLUDE (response_id, record_pos, poll_id, polled_at) FROM ({LOG_REPORTS}) WHERE {predicate}"


def log_minute_means(predicate: str) -> str:
    """Build SQL for the per-minute means of the log reports matching ``predicate``."""
    return f"""
    SELECT cluster_name, function_name, date_trunc('minute', ts) AS ts, {expand_template("avg(@) AS @", LOG_VALUE_FIELDS)}
    FROM ({_distinct_log_reports(predicate)}) GROUP BY ALL HAVING {expand_template("count(@) > 0", LOG_VALUE_FIELDS, " AND ")}"""


LAMBDA_LOG_USAGE = log_minute_means("true")

LAMBDA_PERIOD_STATISTICS = f"""
SELECT cluster_name, function_name, date_trunc('minute', ts) AS ts,
       sum(value) FILTER (metric = 'Invocations') AS success_invocations,
       avg(value) FILTER (metric = 'ConcurrentExecutions') AS replicas,
       avg(value) FILTER (metric = 'PostRuntimeExtensionsDuration') AS post_runtime_duration,
       avg(value) FILTER (metric = 'Duration') / 1000 AS average_execution_time
FROM ({_DISTINCT_OBSERVATIONS}) GROUP BY ALL"""

_STATISTIC_EXPR = "CASE metric WHEN 'Invocations' THEN sum(value) ELSE avg(value) END"

LAMBDA_RANKED_SERIES = f"""
WITH minutes AS (
    SELECT cluster_name, metric, function_name, date_trunc('minute', ts) AS ts, {_STATISTIC_EXPR} AS value
    FROM ({_DISTINCT_OBSERVATIONS}) GROUP BY 1, 2, 3, 4
),
overall AS (
    SELECT cluster_name, metric, function_name, {_STATISTIC_EXPR} AS range_value FROM ({_DISTINCT_OBSERVATIONS}) GROUP BY 1, 2, 3
)
SELECT *,
       dense_rank() OVER (PARTITION BY cluster_name, metric ORDER BY round(range_value, 6) DESC, function_name)
           AS function_rank,
       row_number() OVER (PARTITION BY cluster_name, metric, function_name ORDER BY ts DESC) AS point_rank
FROM minutes JOIN overall USING (cluster_name, metric, function_name)"""

LAMBDA_BILLED_USAGE = f"""
SELECT cluster_name, function_name, ts::DATE AS usage_date, count(*) AS reports,
       sum(billed_duration / 1000) AS billed_seconds, sum(billed_duration / 1000 * pods_mem_limits / 1e9) AS gb_seconds,
       max(pods_mem_sum_bytes / pods_mem_limits) FILTER (pods_mem_limits > 0) AS peak_memory_share
FROM ({_distinct_log_reports()}) GROUP BY ALL"""

SORTED_HOURLY_DURATIONS = f"""
SELECT cluster_name, function_name, date_trunc('hour', ts) AS bucket, list(value ORDER BY value) AS durations
FROM ({_DISTINCT_OBSERVATIONS}) WHERE metric = 'Duration' GROUP BY ALL"""

BACKFILL_LAMBDA_USAGE = f"""
WITH kept AS MATERIALIZED (
    FROM ({LAMBDA_PERIOD_STATISTICS}) WHERE {IS_AWS_CLUSTER}
    QUALIFY {expand_template("(@ IS NOT NULL OR count(@) OVER (PARTITION BY cluster_name) = 0)", LAMBDA_METRICS, " AND ")}
),
minutes AS MATERIALIZED (FROM ({LAMBDA_LOG_USAGE}) SEMI JOIN kept USING (cluster_name, function_name)),
joined AS (
    SELECT *, replace(function_name, '-', '') AS name
    FROM kept LEFT JOIN minutes USING (cluster_name, function_name, ts)
    WHERE billed_duration IS NOT NULL OR cluster_name NOT IN (SELECT cluster_name FROM minutes)
    QUALIFY function_name = max(function_name) OVER (PARTITION BY cluster_name, name, ts)
)
SELECT cluster_name, name AS function_name, ts, 'functions_usage' AS measurement_category,
       {", ".join([*LAMBDA_METRICS, *LOG_VALUE_FIELDS])}
FROM joined"""

GCF_ALIGNED_SERIES = f"""
SELECT cluster_name, function_name, region, metric, series_key, date_trunc('minute', ts) AS ts,
       sum(int_value)::BIGINT AS int_value, sum(dist_count)::BIGINT AS dist_count,
       {distribution_mean("true")} AS dist_mean
FROM ({_DISTINCT_GCF_POINTS}) GROUP BY ALL"""

BACKFILL_GCF_USAGE = f"""
WITH points AS (
    SELECT *, metric AS field, count(DISTINCT metric) OVER (PARTITION BY cluster_name) AS collected
    FROM ({_DISTINCT_GCF_POINTS}) WHERE {IS_GCF_CLUSTER} AND metric IN {GCF_METRICS}
),
kept AS (
    SELECT function_name AS raw_name, cluster_name, replace(function_name, '-', '') AS function_name, region,
           date_trunc('minute', CASE field WHEN 'active_instances' THEN ts - INTERVAL 60 SECOND ELSE ts END) AS ts,
           'function_usage' AS measurement_category, {GCF_FIELDS}
    FROM points GROUP BY ALL HAVING count(DISTINCT field) = max(collected)
)
SELECT * EXCLUDE (raw_name) FROM kept
QUALIFY raw_name = max(raw_name) OVER (PARTITION BY cluster_name, function_name, region, ts)"""

_GCF_USAGE_MAX_REGION = f"""
FROM ({BACKFILL_GCF_USAGE}) QUALIFY region = max(region) OVER (PARTITION BY cluster_name, function_name, ts)"""

BACKFILL_ALL_CLUSTERS = union_function_usage(
    BACKFILL_OPENFAAS_USAGE,
    BACKFILL_OPENWHISK_USAGE,
    BACKFILL_LAMBDA_USAGE,
    _GCF_USAGE_MAX_REGION,
)

REPAIR_COLLECTION_GAPS = f"""
WITH polled_rows AS MATERIALIZED ({POLLED_FUNCTION_USAGE})
SELECT *, 'collected' AS origin FROM polled_rows
UNION ALL
SELECT *, 'rebuilt' FROM ({BACKFILL_ALL_CLUSTERS}) AS new
WHERE NOT EXISTS (
    FROM polled_rows AS old WHERE old.cluster_name = new.cluster_name AND old.function_name = new.function_name
    AND old.ts >= new.ts AND old.ts < new.ts + INTERVAL 60 SECOND
)"""

LAMBDA_LOG_INDEX = f"SELECT response_id, min(ts) AS first_ts, max(ts) AS last_ts FROM ({LOG_REPORTS}) GROUP BY ALL"
