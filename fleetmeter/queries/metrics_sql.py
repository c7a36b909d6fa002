"""DuckDB definitions of the queries in ``metrics``. Each field has its own subquery in long format (name, value)."""

from collections.abc import Iterable, Mapping

from fleetmeter.functions.naming import OPENFAAS, OPENWHISK
from fleetmeter.plans.usage import PLATFORM_FIELDS
from fleetmeter.queries.series_sql import (
    IS_CHARGE_METRIC,
    IS_POD_METRIC,
    deltas,
    increases,
    quantiles,
    step_samples,
    instant_rates,
)
from fleetmeter.queries.shared_sql import (
    ACTION_NAME,
    DEPLOYMENT_NAME,
    GATEWAY_NAME,
    GUEST_NAME,
    IS_METERED_CLUSTER,
    IS_OPENFAAS_CLUSTER,
    OPENFAAS_FUNCTION,
    IS_OPENWHISK_CLUSTER,
    IS_SELF_HOSTED_CLUSTER,
    expand_template,
    series_key_expr,
)
from fleetmeter.schemas import INFRASTRUCTURE

_POD_FUNCTION_NAME = (
    f"CASE WHEN {IS_OPENFAAS_CLUSTER} THEN {DEPLOYMENT_NAME} ELSE {GUEST_NAME} END"
)
_POD_CPU_METRIC = (
    "node_namespace_pod_container:container_cpu_usage_seconds_total:sum_irate"
)
_IS_USER_ACTION = "contains(labels['container'], 'user-action')"
_HAS_CONTAINER_NAME = "labels['container'] != ''"
_IS_CADVISOR = (
    "labels['job'] = 'kubelet' AND labels['metrics_path'] = '/metrics/cadvisor'"
)
_IS_CPU_RESOURCE = "labels['resource'] = 'cpu'"


def _pod_filter(
    metric: str, common: str = "true", openfaas: str = "true", openwhisk: str = "true"
) -> str:
    return f"""metric = '{metric}' AND {common}
        AND ({IS_OPENFAAS_CLUSTER} AND contains(labels['namespace'], 'openfaas-fn') AND {openfaas}
             OR {IS_OPENWHISK_CLUSTER} AND contains(labels['pod'], 'guest') AND {openwhisk})"""


def _gateway_filter(metric: str) -> str:
    return f"metric = 'gateway_{metric}' AND {IS_OPENFAAS_CLUSTER}"


def _action_filter(metric: str) -> str:
    return f"metric = 'openwhisk_action_{metric}' AND {IS_OPENWHISK_CLUSTER}"


def _aggregate_by_name(
    vector_sql: str, name_expr: str, agg_expr: str = "avg(value)"
) -> str:
    named_sql = f"SELECT *, {name_expr} AS raw_name FROM ({vector_sql})"
    return f"SELECT cluster_name, raw_name, ts, {agg_expr} AS value FROM ({named_sql}) GROUP BY ALL"


def _aggregate_by_pod(vector_sql: str) -> str:
    pod_sums_sql = f"""SELECT cluster_name, labels['pod'], coalesce(labels['node'], ''), ts, any_value(labels) AS labels,
                      sum(value) AS value FROM ({vector_sql}) GROUP BY ALL"""
    return _aggregate_by_name(pod_sums_sql, _POD_FUNCTION_NAME)


def _average_by_cluster(vector_sql: str) -> str:
    return (
        f"SELECT cluster_name, ts, avg(value) AS value FROM ({vector_sql}) GROUP BY ALL"
    )


def _divide_series(dividend: str, divisor: str) -> str:
    return f"""SELECT cluster_name, a.labels, ts, a.value / nullif(b.value, 0) AS value
               FROM ({dividend}) AS a JOIN ({divisor}) AS b USING (cluster_name, series_key, ts)"""


def _replace_value(source_sql: str, value_expr: str) -> str:
    return f"SELECT * REPLACE ({value_expr} AS value) FROM ({source_sql})"


def _union_fields(field_queries: Mapping[str, str], names: Iterable[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS field FROM ({field_queries[name]})" for name in names
    )


def _pivot_fields(
    field_queries: Mapping[str, str], group_keys: str, names: Iterable[str]
) -> str:
    columns = expand_template("max(value) FILTER (field = '@') AS @", names)
    return f"SELECT {group_keys}, {columns} FROM ({_union_fields(field_queries, names)}) GROUP BY {group_keys}"


FUNCTION_NODE_ENERGY = f"""
WITH used AS (
    SELECT cluster_name, {DEPLOYMENT_NAME} AS raw_name, coalesce(labels['node'], 'test') AS node, ts,
           sum(value) AS function_cpu
    FROM ({step_samples(_pod_filter(_POD_CPU_METRIC, IS_METERED_CLUSTER))}) GROUP BY ALL
),
busy AS (
    SELECT cluster_name, coalesce(labels['instance'], 'test') AS node, ts, sum(value) AS node_busy_cpu
    FROM ({instant_rates("metric = 'node_cpu_seconds_total' AND labels['mode'] IS DISTINCT FROM 'idle'")}) GROUP BY ALL
),
drawn AS (
    SELECT cluster_name, coalesce(labels['instance'], 'test') AS node, ts, avg(value) AS node_energy
    FROM ({deltas(IS_CHARGE_METRIC)}) GROUP BY ALL
)
SELECT *, function_cpu / nullif(node_busy_cpu, 0) * node_energy AS attributed_energy
FROM used JOIN busy USING (cluster_name, node, ts) JOIN drawn USING (cluster_name, node, ts)"""

FUNCTION_ENERGY = f"""
SELECT cluster_name, raw_name, ts, coalesce(sum(attributed_energy), 0) AS pods_power_usage_sum, count(*) AS nodes
FROM ({FUNCTION_NODE_ENERGY}) GROUP BY ALL"""


def _gateway_invocations(status_code: int) -> str:
    return _aggregate_by_name(
        increases(
            f"{_gateway_filter('function_invocation_total')} AND labels['code'] = '{status_code}'"
        ),
        GATEWAY_NAME,
    )


def _mean_action_time(metric_prefix: str) -> str:
    invocation_counts_sql = increases(_action_filter("duration_seconds_count"))
    return _aggregate_by_name(
        _divide_series(
            increases(_action_filter(f"{metric_prefix}_seconds_sum")),
            invocation_counts_sql,
        ),
        ACTION_NAME,
    )


_FS_READ_RATE = _aggregate_by_pod(
    instant_rates(
        _pod_filter(
            "container_fs_reads_bytes_total",
            _IS_CADVISOR,
            _HAS_CONTAINER_NAME,
            _IS_USER_ACTION,
        )
    )
)
_FS_WRITE_RATE = _aggregate_by_pod(
    instant_rates(
        _pod_filter(
            "container_fs_writes_bytes_total",
            _IS_CADVISOR,
            _HAS_CONTAINER_NAME,
            _IS_USER_ACTION,
        )
    )
)
_WORKING_SET_METRIC = "node_namespace_pod_container:container_memory_working_set_bytes"

_POD_FIELDS = {
    "replicas": _aggregate_by_name(
        step_samples(_pod_filter("kube_pod_info")),
        _POD_FUNCTION_NAME,
        "count(*)::DOUBLE",
    ),
    "pods_cpu_sum": _aggregate_by_pod(
        step_samples(_pod_filter(_POD_CPU_METRIC, openwhisk=_IS_USER_ACTION))
    ),
    "pods_cpu_requests": _aggregate_by_pod(
        step_samples(
            _pod_filter(
                "kube_pod_container_resource_requests",
                _IS_CPU_RESOURCE,
                "true",
                _IS_USER_ACTION,
            )
        )
    ),
    "pods_cpu_limits": _aggregate_by_pod(
        step_samples(
            _pod_filter(
                "kube_pod_container_resource_limits",
                _IS_CPU_RESOURCE,
                "true",
                _IS_USER_ACTION,
            )
        )
    ),
    "pods_mem_sum_bytes": _aggregate_by_pod(
        step_samples(
            _pod_filter(
                _WORKING_SET_METRIC, "true", _HAS_CONTAINER_NAME, _IS_USER_ACTION
            )
        )
    ),
    "pods_file_descp_sum": _aggregate_by_name(
        instant_rates(
            _pod_filter("container_file_descriptors", openwhisk=_IS_USER_ACTION)
        ),
        _POD_FUNCTION_NAME,
    ),
    "pods_iops_reads_sum": _aggregate_by_pod(
        instant_rates(_pod_filter("container_fs_reads_total", _IS_CADVISOR))
    ),
    "pods_iops_writes_sum": _aggregate_by_pod(
        instant_rates(_pod_filter("container_fs_writes_total", _IS_CADVISOR))
    ),
    "pods_fs_read_bytes": _FS_READ_RATE,
    "pods_fs_read_mega_bytes": _replace_value(
        _FS_READ_RATE, f"CASE WHEN {IS_OPENWHISK_CLUSTER} THEN value / 1048576 END"
    ),
    "pods_fs_write_bytes": _replace_value(
        _FS_WRITE_RATE, f"CASE WHEN {IS_OPENWHISK_CLUSTER} THEN value END"
    ),
    "pods_fs_write_mega_bytes": _replace_value(
        _FS_WRITE_RATE, f"CASE WHEN {IS_OPENFAAS_CLUSTER} THEN value / 1048576 END"
    ),
    "pods_network_transmit_bytes": _aggregate_by_pod(
        instant_rates(
            _pod_filter("container_network_transmit_bytes_total", _IS_CADVISOR)
        )
    ),
    "pods_network_receive_bytes": _aggregate_by_pod(
        instant_rates(
            _pod_filter("container_network_receive_bytes_total", _IS_CADVISOR)
        )
    ),
}
_OPENFAAS_FIELDS = {
    **_POD_FIELDS,
    "average_execution_time": _aggregate_by_name(
        _divide_series(
            increases(_gateway_filter("functions_seconds_sum")),
            increases(_gateway_filter("functions_seconds_count")),
        ),
        GATEWAY_NAME,
    ),
    "percentile_90_exec_time": _aggregate_by_name(
        quantiles(_gateway_filter("functions_seconds_bucket")), GATEWAY_NAME, "avg(p90)"
    ),
    "success_invocations": _gateway_invocations(200),
    "error_500_invocations": _gateway_invocations(500),
    "error_502_invocations": _gateway_invocations(502),
    "pods_power_usage_sum": f"SELECT * EXCLUDE (nodes) RENAME (pods_power_usage_sum AS value) FROM ({FUNCTION_ENERGY})",
}
_OPENWHISK_FIELDS = {
    **_POD_FIELDS,
    "success_invocations": _aggregate_by_name(
        increases(_action_filter("activations_total")), ACTION_NAME
    ),
    "cold_starts": _aggregate_by_name(
        increases(_action_filter("coldStarts_total")), ACTION_NAME
    ),
    "pod_mem_limits": _aggregate_by_name(
        step_samples(_action_filter("memory")), ACTION_NAME, "avg(value) * 1048576"
    ),
    "average_execution_time": _mean_action_time("duration"),
    "init_time": _mean_action_time("initTime"),
    "wait_time": _mean_action_time("waitTime"),
}

_TOTAL_MEMORY = step_samples("metric = 'node_memory_MemTotal_bytes'")
_AVAILABLE_MEMORY_RATIO = _divide_series(
    step_samples("metric = 'node_memory_MemAvailable_bytes'"), _TOTAL_MEMORY
)
_CPU_MODE_FIELDS = {
    f"avg_cpu_{mode}": _average_by_cluster(
        instant_rates(
            f"metric = 'node_cpu_seconds_total' AND labels['mode'] = '{mode}'"
        )
    )
    for mode in ("system", "user", "iowait", "idle")
}
_DISK_AND_NETWORK_FIELDS = {
    "network_bytes_transmitted": _average_by_cluster(
        instant_rates("metric = 'container_network_transmit_bytes_total'")
    ),
    "disk_writes_bytes": _average_by_cluster(
        instant_rates("metric = 'node_disk_written_bytes_total'")
    ),
    "disk_read_bytes": _average_by_cluster(
        instant_rates("metric = 'node_disk_read_bytes_total'")
    ),
    "disk_read_iops": _average_by_cluster(
        instant_rates("metric = 'node_disk_reads_completed_total'")
    ),
    "disk_write_iops": _average_by_cluster(
        instant_rates("metric = 'node_disk_writes_completed_total'")
    ),
}
_POWER_FIELDS = {
    "avg_power_consumption": _average_by_cluster(
        instant_rates(f"{IS_CHARGE_METRIC} AND {IS_OPENFAAS_CLUSTER}")
    ),
    "avg_current_usage": _average_by_cluster(
        instant_rates(
            f"metric = 'powerexporter_current_ampere' AND {IS_OPENFAAS_CLUSTER}"
        )
    ),
}
_MEMORY_FIELDS = {
    "total_avg_mem_per_node": _average_by_cluster(_TOTAL_MEMORY),
    "avg_memory_usage_percent": _average_by_cluster(
        _replace_value(_AVAILABLE_MEMORY_RATIO, "(1 - value) * 100")
    ),
}

_FUNCTION_KEYS = "cluster_name, raw_name, ts"
_INVOCATION_FIELDS = [
    "success_invocations",
    "error_500_invocations",
    "error_502_invocations",
]
_CPU_AND_MEMORY_FIELDS = [
    "pods_cpu_sum",
    "pods_cpu_requests",
    "pods_cpu_limits",
    "pods_mem_sum_bytes",
]

GATEWAY_MEAN_LATENCY = _pivot_fields(
    _OPENFAAS_FIELDS, _FUNCTION_KEYS, ["average_execution_time"]
)
GATEWAY_P90_LATENCY = _pivot_fields(
    _OPENFAAS_FIELDS, _FUNCTION_KEYS, ["percentile_90_exec_time"]
)
GATEWAY_INVOCATIONS = _pivot_fields(
    _OPENFAAS_FIELDS, _FUNCTION_KEYS, _INVOCATION_FIELDS
)
ACTION_ACTIVITY = _pivot_fields(
    _OPENWHISK_FIELDS,
    _FUNCTION_KEYS,
    ["success_invocations", "cold_starts", "pod_mem_limits"],
)
ACTION_TIMINGS = _pivot_fields(
    _OPENWHISK_FIELDS,
    _FUNCTION_KEYS,
    ["average_execution_time", "init_time", "wait_time"],
)
POD_REPLICAS = _pivot_fields(_POD_FIELDS, _FUNCTION_KEYS, ["replicas"])
POD_CPU_AND_MEMORY = _pivot_fields(_POD_FIELDS, _FUNCTION_KEYS, _CPU_AND_MEMORY_FIELDS)
POD_FILE_DESCRIPTORS = _pivot_fields(
    _POD_FIELDS, _FUNCTION_KEYS, ["pods_file_descp_sum"]
)
POD_DISK_IO = _pivot_fields(
    _POD_FIELDS,
    _FUNCTION_KEYS,
    [name for name in _POD_FIELDS if "_iops_" in name or "_fs_" in name],
)
POD_NETWORK = _pivot_fields(
    _POD_FIELDS,
    _FUNCTION_KEYS,
    ["pods_network_transmit_bytes", "pods_network_receive_bytes"],
)
NODE_CPU_MODES = _pivot_fields(_CPU_MODE_FIELDS, "cluster_name, ts", _CPU_MODE_FIELDS)
NODE_DISK_AND_NETWORK = _pivot_fields(
    _DISK_AND_NETWORK_FIELDS, "cluster_name, ts", _DISK_AND_NETWORK_FIELDS
)
NODE_POWER = _pivot_fields(_POWER_FIELDS, "cluster_name, ts", _POWER_FIELDS)

NODE_MEMORY = f"""
SELECT cluster_name, coalesce(labels['instance'], 'test') AS node, ts, max(total.value) AS total_avg_mem_per_node,
       max(used.value) AS avg_memory_usage_percent
FROM ({_TOTAL_MEMORY}) AS total LEFT JOIN ({_MEMORY_FIELDS["avg_memory_usage_percent"]}) AS used USING (cluster_name, ts)
GROUP BY ALL"""

NODE_CPU_CORES = f"""
SELECT cluster_name, {series_key_expr()} AS series_key, coalesce(labels['node'], 'test') AS node,
       first(value ORDER BY ts DESC, value DESC) AS machine_cpu_cores
FROM metric_samples WHERE metric = 'machine_cpu_cores' AND isfinite(value) GROUP BY ALL"""

RESOLVE_FUNCTION_NAMES = f"""
SELECT *, CASE WHEN {IS_OPENFAAS_CLUSTER} THEN {OPENFAAS_FUNCTION} ELSE raw_name END AS function_name
FROM (SELECT DISTINCT cluster_name, metric, {series_key_expr()} AS series_key,
             CASE WHEN {IS_POD_METRIC} THEN {_POD_FUNCTION_NAME} WHEN {IS_OPENFAAS_CLUSTER} THEN {GATEWAY_NAME} ELSE {ACTION_NAME} END
                 AS raw_name
      FROM metric_samples
      WHERE {IS_SELF_HOSTED_CLUSTER} AND ({IS_POD_METRIC} OR regexp_matches(metric, '^(gateway_|openwhisk_action_)')))
WHERE raw_name != 'None'"""


def _backfill_query(
    field_queries: Mapping[str, str],
    platform: str,
    predicate: str,
    function_name_expr: str,
    scope: str,
) -> str:
    fields = PLATFORM_FIELDS[platform]
    zero_fill_template = "CASE WHEN list_contains(collected, '@') THEN coalesce(max(value) FILTER (field = '@'), 0) END AS @"
    return f"""
    WITH cells AS MATERIALIZED (FROM ({_union_fields(field_queries, fields)}) WHERE {predicate}),
    scopes AS (SELECT {scope}, list(DISTINCT field) AS collected FROM cells GROUP BY ALL),
    wide AS (
        SELECT cluster_name, raw_name, {function_name_expr} AS function_name, ts, {expand_template(zero_fill_template, fields)}
        FROM cells JOIN scopes USING ({scope}) WHERE raw_name != 'None' GROUP BY cluster_name, raw_name, ts, collected
    )
    SELECT cluster_name, function_name, ts, 'function_usage' AS measurement_category, {", ".join(fields)}
    FROM wide QUALIFY raw_name = max(raw_name) OVER (PARTITION BY cluster_name, function_name, ts)"""


def openfaas_usage(scope: str) -> str:
    """Build SQL for the OpenFaaS functions table, checking field presence per group of ``scope`` columns."""
    predicate = f"{IS_OPENFAAS_CLUSTER} AND (NOT contains(field, 'iops') OR {IS_METERED_CLUSTER})"
    return _backfill_query(
        _OPENFAAS_FIELDS, OPENFAAS, predicate, OPENFAAS_FUNCTION, scope
    )


def openwhisk_usage(scope: str) -> str:
    """Build SQL for the OpenWhisk functions table, checking field presence per group of ``scope`` columns."""
    return _backfill_query(
        _OPENWHISK_FIELDS, OPENWHISK, IS_OPENWHISK_CLUSTER, "raw_name", scope
    )


def system_usage(scope: str) -> str:
    """Build SQL for the infrastructure table, checking field presence per group of ``scope`` columns."""
    fields = INFRASTRUCTURE.fields
    field_values_sql = _union_fields(
        {
            **_CPU_MODE_FIELDS,
            **_MEMORY_FIELDS,
            **_DISK_AND_NETWORK_FIELDS,
            **_POWER_FIELDS,
        },
        fields,
    )
    cluster_fields = [field for field in fields if field != "total_avg_mem_per_node"]
    return f"""
    WITH cells AS (
        SELECT *, count(DISTINCT field) OVER (PARTITION BY {scope}) AS collected
        FROM ({field_values_sql}) WHERE {IS_SELF_HOSTED_CLUSTER}
    ),
    kept AS (
        SELECT cluster_name, ts, {expand_template("max(value) FILTER (field = '@') AS @", cluster_fields)}
        FROM cells GROUP BY ALL HAVING count(*) = max(collected)
    )
    SELECT cluster_name, node, ts, 'system_usage' AS measurement_category, {", ".join(fields)}
    FROM kept LEFT JOIN (SELECT * EXCLUDE (avg_memory_usage_percent) FROM ({NODE_MEMORY})) USING (cluster_name, ts)"""


BACKFILL_OPENFAAS_USAGE = openfaas_usage("cluster_name")
BACKFILL_OPENWHISK_USAGE = openwhisk_usage("cluster_name")
BACKFILL_SYSTEM_USAGE = system_usage("cluster_name")

COLOCATION_GROUPS = f"""
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT DISTINCT cluster_name, {_POD_FUNCTION_NAME} AS raw_name, labels['node'] AS node
    FROM metric_samples WHERE {_pod_filter("kube_pod_info", "labels['pod'] != '' AND labels['node'] != ''")}
),
reached AS (
    SELECT cluster_name, raw_name, raw_name AS other FROM placed
    UNION
    SELECT r.cluster_name, r.raw_name, b.raw_name
    FROM reached r
    JOIN placed a ON a.cluster_name = r.cluster_name AND a.raw_name = r.other
    JOIN placed b ON b.cluster_name = a.cluster_name AND b.node = a.node
)
SELECT r.cluster_name, r.raw_name, min(other) AS group_name, count(DISTINCT other) AS group_functions,
       count(DISTINCT node) AS group_nodes
FROM reached r JOIN placed p ON p.cluster_name = r.cluster_name AND p.raw_name = r.other
GROUP BY ALL"""
