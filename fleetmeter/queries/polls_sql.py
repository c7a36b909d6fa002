"""DuckDB definitions of the queries in ``polls``."""

from fleetmeter.functions.naming import AWS, GCF, OPENFAAS, OPENWHISK
from fleetmeter.plans.usage import PLATFORM_FIELDS
from fleetmeter.queries.shared_sql import (
    ACTION_NAME,
    IS_AWS_CLUSTER,
    DEPLOYMENT_NAME,
    GATEWAY_NAME,
    IS_GCF_CLUSTER,
    GCF_FIELDS,
    GCF_METRICS,
    GUEST_NAME,
    LAMBDA_METRICS,
    LOG_VALUE_FIELDS,
    IS_METERED_CLUSTER,
    IS_OPENFAAS_CLUSTER,
    OPENFAAS_FUNCTION,
    IS_OPENWHISK_CLUSTER,
    IS_SELF_HOSTED_CLUSTER,
    expand_template,
    union_function_usage,
    series_key_expr,
    number,
)
from fleetmeter.queries.stored_sql import FUNCTION_POINTS
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE
from fleetmeter.sources.responses import USAGE_SOURCES

# JSON path to the results array in each source's response body.
_RESULT_PATHS = {
    "range_payloads": "data.result",
    "instant_payloads": "data.result",
    "lambda_metric_payloads": "MetricDataResults",
    "lambda_log_payloads": "results",
    "gcf_payloads": "time_series",
}

_VALID_JSON_BODY = "CASE WHEN json_valid(body) THEN body END"
_LATEST_NON_NULL = "arg_max(@, poll_id) FILTER (@ IS NOT NULL) AS @"


def _unnest_entries(table: str, position_col: str, where: str = "true") -> str:
    return f"""
    SELECT * EXCLUDE (body, list), unnest(list) AS entry, (generate_subscripts(list, 1) - 1)::INT AS {position_col}
    FROM (SELECT *, json_extract({_VALID_JSON_BODY}, '$.{_RESULT_PATHS[table]}[*]') AS list
          FROM (SELECT DISTINCT * FROM {table}) WHERE status = 200 AND {where})"""


def _unnest_points(series_query: str, json_path: str) -> str:
    return f"""
    SELECT * EXCLUDE (list), unnest(list) AS point, (generate_subscripts(list, 1) - 1)::INT AS point_pos
    FROM (SELECT *, json_extract(entry, '$.{json_path}[*]') AS list FROM ({series_query}))"""


def _parse_epoch_timestamp(sample_expr: str) -> str:
    return f"make_timestamptz(round(try_cast({sample_expr} ->> 0 AS DOUBLE) * 1000)::BIGINT * 1000)"


def _entries_with_labels(table: str) -> str:
    return f"SELECT *, (entry -> 'metric')::MAP(VARCHAR, VARCHAR) AS labels FROM ({_unnest_entries(table, 'series_pos')})"


_RANGE_POINTS = f"""
SELECT * FROM (SELECT *, {_parse_epoch_timestamp("point")} AS ts, {number("point ->> 1")} AS value
               FROM ({_unnest_points(_entries_with_labels("range_payloads"), "values")}))
WHERE ts IS NOT NULL"""

DECODE_RANGE_PAYLOADS = f"""
SELECT response_id, series_pos, point_pos, poll_id, cluster_name, category, field, {series_key_expr()} AS series_key, ts, value
FROM ({_RANGE_POINTS})"""

DECODE_INSTANT_PAYLOADS = f"""
SELECT response_id, series_pos, poll_id, cluster_name, category, field, {series_key_expr()} AS series_key,
       coalesce(labels['node'], 'test') AS node, {_parse_epoch_timestamp("entry -> 'value'")} AS ts,
       {number("entry -> 'value' ->> 1")} AS value
FROM ({_entries_with_labels("instant_payloads")})
WHERE ts IS NOT NULL"""

DECODE_LAMBDA_METRICS = f"""
SELECT response_id, series_pos, point_pos, poll_id, cluster_name, field,
       string_split(entry ->> 'Label', ' ')[-1] AS function_name, try_cast(point ->> '$' AS TIMESTAMPTZ) AS ts,
       {number("entry -> 'Values' ->> point_pos")} AS value
FROM ({_unnest_points(_unnest_entries("lambda_metric_payloads", "series_pos"), "Timestamps")})
WHERE ts IS NOT NULL AND function_name IS NOT NULL"""

_IS_FINISHED = (
    f"json_extract_string({_VALID_JSON_BODY}, '$.status') IS DISTINCT FROM 'Running'"
)

LOG_REPORTS = f"""
WITH pairs AS (
    SELECT response_id, record_pos, poll_id, cluster_name, function_name, polled_at, point_pos,
           point ->> 'value' AS text,
           list_filter(['@timestamp', '@billedDuration', '@maxMemoryUsed', '@memorySize'],
                       lambda name: contains(json_extract_string(point, 'field'), name))[1] AS target
    FROM (SELECT *, unnest(entry::JSON[]) AS point, generate_subscripts(entry::JSON[], 1) AS point_pos
          FROM ({_unnest_entries("lambda_log_payloads", "record_pos", _IS_FINISHED)}))
    QUALIFY row_number() OVER (PARTITION BY response_id, record_pos, target ORDER BY point_pos DESC) = 1
)
SELECT response_id, record_pos, poll_id, cluster_name, function_name, polled_at,
       max(try_cast(text AS TIMESTAMPTZ)) FILTER (target = '@timestamp') AS ts,
       max({number("text")}) FILTER (target = '@billedDuration') AS billed_duration,
       max({number("text")}) FILTER (target = '@maxMemoryUsed') AS pods_mem_sum_bytes,
       max({number("text")}) FILTER (target = '@memorySize') AS pods_mem_limits
FROM pairs GROUP BY ALL HAVING ts IS NOT NULL AND billed_duration != 0"""

DECODE_LAMBDA_LOGS = f"SELECT * EXCLUDE (polled_at) FROM ({LOG_REPORTS})"

DECODE_GCF_SERIES = f"""
SELECT response_id, series_pos, point_pos, poll_id, cluster_name, field,
       entry ->> '$.resource.labels.function_name' AS function_name, entry ->> '$.resource.labels.region' AS region,
       {number("entry ->> '$.metric.labels.memory'")} AS memory,
       date_trunc('second', try_cast(point ->> '$.interval.start_time' AS TIMESTAMPTZ)) AS ts,
       try_cast(point ->> '$.value.int64_value' AS BIGINT) AS int_value,
       try_cast(point ->> '$.value.distribution_value.count' AS BIGINT) AS dist_count,
       {number("point ->> '$.value.distribution_value.mean'")} AS dist_mean
FROM ({_unnest_points(_unnest_entries("gcf_payloads", "series_pos"), "points")})
WHERE ts IS NOT NULL"""

STACK_SYSTEM_SERIES = f"""
WITH shared AS (
    SELECT response_id, bool_and(labels['cpu'] IS NOT NULL) AS all_cpu, bool_and(labels['mode'] IS NOT NULL) AS all_mode
    FROM ({_entries_with_labels("range_payloads")}) WHERE {IS_OPENFAAS_CLUSTER} GROUP BY ALL
)
SELECT response_id, series_pos, point_pos, cluster_name, field, coalesce(labels['instance'], 'test') AS node,
       CASE WHEN all_cpu THEN labels['cpu'] END AS cpu, CASE WHEN all_mode THEN labels['mode'] END AS mode, ts, value
FROM ({_RANGE_POINTS}) LEFT JOIN shared USING (response_id)
WHERE category = 'system_usage' AND {IS_SELF_HOSTED_CLUSTER}"""

POLLED_FUNCTION_ENERGY = f"""
WITH metered AS MATERIALIZED (SELECT * FROM ({_RANGE_POINTS}) WHERE {IS_METERED_CLUSTER}),
used AS (
    SELECT cluster_name, poll_id, ts, {DEPLOYMENT_NAME} AS raw_name, coalesce(labels['node'], 'test') AS node,
           sum(value) AS cpu
    FROM metered WHERE field = 'function_cpu_per_node' GROUP BY ALL
),
nodes AS (
    SELECT cluster_name, poll_id, ts, coalesce(labels['instance'], 'test') AS node,
           sum(value) FILTER (field = 'node_busy_cpu') AS busy, avg(value) FILTER (field = 'node_energy') AS charge
    FROM metered WHERE field IN ('node_busy_cpu', 'node_energy') GROUP BY ALL HAVING count(DISTINCT field) = 2
)
SELECT cluster_name, poll_id, raw_name, ts, coalesce(sum(cpu / nullif(busy, 0) * charge), 0) AS pods_power_usage_sum
FROM used JOIN nodes USING (cluster_name, poll_id, ts, node) GROUP BY ALL"""


def _self_hosted_usage(
    points_query: str, platform: str, function_name_expr: str
) -> str:
    fields = PLATFORM_FIELDS[platform]
    zero_fill_template = "CASE WHEN list_contains(collected, '@') THEN coalesce(max(value) FILTER (field = '@'), 0) END AS @"
    return f"""
    WITH cells AS MATERIALIZED (
        SELECT cluster_name, poll_id, raw_name, ts, field,
               CASE WHEN field = 'replicas' THEN sum(value) ELSE avg(value) END AS value
        FROM ({points_query}) WHERE field IN ({expand_template("'@'", fields)}) GROUP BY cluster_name, poll_id, raw_name, ts, field
    ),
    polls AS (SELECT cluster_name, poll_id, list(DISTINCT field) AS collected FROM cells GROUP BY ALL),
    wide AS (
        SELECT cluster_name, poll_id, raw_name, {function_name_expr} AS function_name, ts, {expand_template(zero_fill_template, fields)}
        FROM cells JOIN polls USING (cluster_name, poll_id) WHERE raw_name != 'None'
        GROUP BY cluster_name, poll_id, raw_name, ts, collected
    )
    SELECT cluster_name, function_name, ts, 'function_usage' AS measurement_category, {expand_template(_LATEST_NON_NULL, fields)}
    FROM (FROM wide QUALIFY raw_name = max(raw_name) OVER (PARTITION BY cluster_name, poll_id, function_name, ts))
    GROUP BY ALL"""


_IS_POD_FIELD = "(field = 'replicas' OR prefix(field, 'pods_'))"

OPENFAAS_FUNCTION_USAGE = _self_hosted_usage(
    f"""
    SELECT cluster_name, poll_id, CASE WHEN {_IS_POD_FIELD} THEN {DEPLOYMENT_NAME} ELSE {GATEWAY_NAME} END AS raw_name, ts,
           CASE field WHEN 'pods_fs_write_bytes' THEN value / 1048576 ELSE value END AS value,
           replace(field, 'pods_fs_write_bytes', 'pods_fs_write_mega_bytes') AS field
    FROM ({_RANGE_POINTS})
    WHERE category = 'function_usage' AND {IS_OPENFAAS_CLUSTER} AND (NOT contains(field, 'iops') OR {IS_METERED_CLUSTER})
    UNION ALL
    SELECT *, 'pods_power_usage_sum' FROM ({POLLED_FUNCTION_ENERGY})""",
    OPENFAAS,
    OPENFAAS_FUNCTION,
)

OPENWHISK_FUNCTION_USAGE = _self_hosted_usage(
    f"""
    WITH named AS MATERIALIZED (
        SELECT cluster_name, poll_id, CASE WHEN {_IS_POD_FIELD} THEN {GUEST_NAME} ELSE {ACTION_NAME} END AS raw_name, ts,
               field, CASE field WHEN 'pod_mem_limits' THEN value * 1048576 ELSE value END AS value
        FROM ({_RANGE_POINTS}) WHERE category = 'function_usage' AND {IS_OPENWHISK_CLUSTER}
    )
    FROM named
    UNION ALL
    SELECT * REPLACE ('pods_fs_read_mega_bytes' AS field, value / 1048576 AS value)
    FROM named WHERE field = 'pods_fs_read_bytes'""",
    OPENWHISK,
    "raw_name",
)

_SYSTEM_MEAN_FIELDS = [
    field for field in INFRASTRUCTURE.fields if field != "total_avg_mem_per_node"
]

CLUSTER_SYSTEM_USAGE = f"""
WITH points AS MATERIALIZED (
    SELECT cluster_name, poll_id, ts, field, coalesce(labels['instance'], 'test') AS instance, value,
           count(DISTINCT field) OVER (PARTITION BY cluster_name, poll_id) AS collected
    FROM ({_RANGE_POINTS})
    WHERE category = 'system_usage' AND {IS_SELF_HOSTED_CLUSTER} AND field IN ({expand_template("'@'", INFRASTRUCTURE.fields)})
      AND (field NOT IN ('avg_power_consumption', 'avg_current_usage') OR {IS_OPENFAAS_CLUSTER})
),
kept AS (
    SELECT cluster_name, poll_id, ts, {expand_template("avg(value) FILTER (field = '@') AS @", _SYSTEM_MEAN_FIELDS)},
           max(instance) FILTER (field = 'total_avg_mem_per_node') AS node,
           first(value ORDER BY instance DESC, value DESC NULLS LAST) FILTER (field = 'total_avg_mem_per_node')
               AS total_avg_mem_per_node
    FROM points GROUP BY ALL HAVING count(DISTINCT field) = max(collected)
)
SELECT cluster_name, ts, {expand_template(_LATEST_NON_NULL, ["node"])}, 'system_usage' AS measurement_category,
       {expand_template(_LATEST_NON_NULL, INFRASTRUCTURE.fields)}
FROM kept GROUP BY ALL"""

LAMBDA_FUNCTION_USAGE = f"""
WITH points AS (
    SELECT *, count(DISTINCT field) OVER (PARTITION BY cluster_name, poll_id) AS collected
    FROM ({DECODE_LAMBDA_METRICS}) WHERE {IS_AWS_CLUSTER} AND field IN ({expand_template("'@'", LAMBDA_METRICS.values())})
),
kept AS MATERIALIZED (
    SELECT cluster_name, poll_id, function_name, ts,
           avg(value) FILTER (field = 'Invocations') AS success_invocations,
           avg(value) FILTER (field = 'ConcurrentExecutions') AS replicas,
           avg(value) FILTER (field = 'PostRuntimeExtensionsDuration') AS post_runtime_duration,
           avg(value) FILTER (field = 'Duration') / 1000 AS average_execution_time
    FROM points GROUP BY ALL HAVING count(DISTINCT field) = max(collected)
),
minutes AS MATERIALIZED (
    SELECT cluster_name, poll_id, function_name, date_trunc('minute', ts) AS ts, {expand_template("avg(@) AS @", LOG_VALUE_FIELDS)}
    FROM ({LOG_REPORTS}) SEMI JOIN kept USING (cluster_name, poll_id, function_name)
    GROUP BY ALL HAVING {expand_template("count(@) > 0", LOG_VALUE_FIELDS, " AND ")}
),
joined AS (
    SELECT *, replace(function_name, '-', '') AS name
    FROM kept LEFT JOIN minutes USING (cluster_name, poll_id, function_name, ts)
    WHERE billed_duration IS NOT NULL
       OR NOT EXISTS (FROM minutes m WHERE m.cluster_name = kept.cluster_name AND m.poll_id = kept.poll_id)
    QUALIFY function_name = max(function_name) OVER (PARTITION BY cluster_name, poll_id, name, ts)
)
SELECT cluster_name, name AS function_name, ts, 'functions_usage' AS measurement_category,
       {expand_template(_LATEST_NON_NULL, PLATFORM_FIELDS[AWS])}
FROM joined GROUP BY ALL"""

GCF_FUNCTION_USAGE = f"""
WITH points AS (
    SELECT * REPLACE (CASE field WHEN 'active_instances' THEN ts - INTERVAL 60 SECOND ELSE ts END AS ts),
           count(DISTINCT field) OVER (PARTITION BY cluster_name, poll_id) AS collected
    FROM ({DECODE_GCF_SERIES})
    WHERE {IS_GCF_CLUSTER} AND function_name IS NOT NULL AND region IS NOT NULL AND field IN {GCF_METRICS}
),
kept AS (
    SELECT cluster_name, poll_id, function_name, replace(function_name, '-', '') AS name, region, ts, {GCF_FIELDS}
    FROM points GROUP BY ALL HAVING count(DISTINCT field) = max(collected)
),
winners AS (
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY cluster_name, poll_id, name, ts
                               ORDER BY region DESC, function_name DESC) = 1
)
SELECT cluster_name, name AS function_name, ts, {expand_template(_LATEST_NON_NULL, ["region"])}, 'function_usage' AS measurement_category,
       {expand_template(_LATEST_NON_NULL, PLATFORM_FIELDS[GCF])}
FROM winners GROUP BY ALL"""

POLLED_FUNCTION_USAGE = union_function_usage(
    OPENFAAS_FUNCTION_USAGE,
    OPENWHISK_FUNCTION_USAGE,
    LAMBDA_FUNCTION_USAGE,
    GCF_FUNCTION_USAGE,
)


def _usage_by_poll(query: str) -> str:
    """Rewrite a usage query to return per-poll results by treating each poll as a separate cluster."""
    select_with_poll_prefix = (
        "SELECT * REPLACE (poll_id || ' ' || cluster_name AS cluster_name)"
    )
    polls_query = " UNION ".join(
        f"SELECT cluster_name, poll_id FROM {source}" for source in USAGE_SOURCES
    )
    for source in USAGE_SOURCES:
        query = query.replace(
            f"FROM {source}", f"FROM ({select_with_poll_prefix} FROM {source})"
        )
    configs_from_clause = f"FROM ({select_with_poll_prefix} FROM cluster_configs JOIN ({polls_query}) USING (cluster_name))"
    return f"""
    SELECT split_part(cluster_name, ' ', 1)::BIGINT AS poll_id,
           * REPLACE (cluster_name[strpos(cluster_name, ' ') + 1:] AS cluster_name)
    FROM ({query.replace("FROM cluster_configs", configs_from_clause)})"""


# Expected values in the line protocol output for each forwarded poll.
FUNCTION_ROWS_BY_POLL = _usage_by_poll(POLLED_FUNCTION_USAGE)
SYSTEM_ROWS_BY_POLL = _usage_by_poll(CLUSTER_SYSTEM_USAGE)

COLLECT_ALL_CLUSTERS = f"""
SELECT cluster_name, function_name, ts, {expand_template("coalesce(new.@, old.@) AS @", [*FUNCTIONS.texts, *FUNCTIONS.fields])}
FROM ({FUNCTION_POINTS}) AS old FULL JOIN ({POLLED_FUNCTION_USAGE}) AS new USING (cluster_name, function_name, ts)"""

_OUTCOMES = ("failed", "malformed", "empty_results", "usable")
_CLASSIFIED_RESPONSES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, cluster_name, poll_id, response_id, polled_at,
               CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
                    WHEN json_type({_VALID_JSON_BODY}, '$.{path}') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
                    WHEN json_array_length({_VALID_JSON_BODY}, '$.{path}') = 0 THEN 'empty_results' ELSE 'usable' END AS class
        FROM {source}""" for source, path in _RESULT_PATHS.items()
)

POLL_HEALTH = f"""
SELECT source, cluster_name, count(DISTINCT poll_id) AS polls, count(DISTINCT response_id) AS responses,
       count(*) - count(DISTINCT response_id) AS repeats,
       {expand_template("count(DISTINCT response_id) FILTER (class = '@') AS @", _OUTCOMES)},
       max(polled_at) FILTER (class = 'usable') AS last_usable_at
FROM ({_CLASSIFIED_RESPONSES}) GROUP BY ALL"""

COLLECTION_GAPS = """
WITH polls AS (
    SELECT cluster_name, polled_at FROM range_payloads WHERE status = 200
    UNION SELECT cluster_name, polled_at FROM lambda_metric_payloads WHERE status = 200
    UNION SELECT cluster_name, polled_at FROM gcf_payloads WHERE status = 200
)
SELECT cluster_name, lag(polled_at) OVER (PARTITION BY cluster_name ORDER BY polled_at) AS last_poll_at,
       polled_at AS next_poll_at, (epoch_us(polled_at) - epoch_us(last_poll_at)) / 1e6 AS gap_seconds,
       greatest(gap_seconds - 300, 0) AS lost_seconds
FROM polls QUALIFY gap_seconds > 60"""

UNASSIGNED_CLUSTERS = f"""
SELECT cluster_name, cluster_type, CASE WHEN cluster_type IS NULL THEN 'unregistered' ELSE 'unknown_type' END AS reason,
       count(polled_at) AS landed_rows, max(polled_at) AS last_polled_at
FROM ({expand_template("SELECT cluster_name, polled_at FROM @", USAGE_SOURCES, " UNION ALL ")})
FULL JOIN cluster_configs USING (cluster_name)
WHERE coalesce(cluster_type, '') NOT IN ('OPENFAAS', 'OPENWHISK', 'AWS', 'GCF')
GROUP BY ALL"""
