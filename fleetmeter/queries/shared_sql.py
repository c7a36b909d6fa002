"""DuckDB SQL fragments shared across query definitions. The session time zone must be UTC."""

from collections.abc import Iterable

from fleetmeter.schemas import FUNCTIONS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def series_key_expr(entries: str = "map_entries(labels)") -> str:
    """Build the series key expression for a list of label entries."""
    label_pair_expr = (
        r"""e.key || '="' || replace(replace(e.value, '\', '\\'), '"', '\"') || '"'"""
    )
    return f"coalesce(array_to_string(list_transform(list_sort({entries}), lambda e: {label_pair_expr}), ','), '')"


def number(expr: str) -> str:
    """Build an expression that casts a string to a double, yielding null if it is invalid or non-finite."""
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def bucket(ts_expr: str, seconds: int) -> str:
    """Build an expression that floors a timestamp to the start of its epoch-aligned bucket."""
    return f"make_timestamptz(epoch_us({ts_expr}) // {seconds}000000 * {seconds}000000)"


def clusters(condition: str) -> str:
    """Build a predicate matching rows whose cluster configuration meets the condition."""
    return (
        f"cluster_name IN (SELECT cluster_name FROM cluster_configs WHERE {condition})"
    )


def union_function_usage(*platform_queries: str) -> str:
    """Union the per-platform queries by column name and select the columns of the functions table."""
    union_query = " UNION ALL BY NAME ".join(
        f"FROM ({query})" for query in platform_queries
    )
    return f"SELECT {', '.join(FUNCTIONS.types)} FROM ({union_query})"


def with_on_time_rows(query: str, table: str) -> str:
    """Rewrite the query to read only the rows of ``table`` received within five minutes of their event time."""
    on_time_subquery = (
        f"(SELECT * FROM {table} WHERE received_at <= ts + INTERVAL 300 SECOND)"
    )
    return query.replace(f"FROM {table}", f"FROM {on_time_subquery}")


IS_OPENFAAS_CLUSTER = clusters("cluster_type = 'OPENFAAS'")
IS_OPENWHISK_CLUSTER = clusters("cluster_type = 'OPENWHISK'")
IS_SELF_HOSTED_CLUSTER = clusters("cluster_type IN ('OPENFAAS', 'OPENWHISK')")
IS_METERED_CLUSTER = clusters("cluster_type = 'OPENFAAS' AND power_collection = 'True'")
IS_AWS_CLUSTER = clusters("cluster_type = 'AWS'")
IS_GCF_CLUSTER = clusters("cluster_type = 'GCF'")

DEPLOYMENT_NAME = """CASE WHEN labels['pod'] IS NULL THEN 'None'
    ELSE regexp_extract(labels['pod'], '(?s)^(.*)-[^-]*-[^-]*$', 1) || '.openfaas-fn' END"""
GUEST_NAME = "coalesce(replace(regexp_replace(labels['pod'], '(?s)^.*-guest-', ''), '-', ''), 'None')"
GATEWAY_NAME = "coalesce(labels['function_name'], labels['faas_function'], labels['container'], 'System')"
ACTION_NAME = "coalesce(replace(labels['action'], '-', ''), 'None')"
OPENFAAS_FUNCTION = """CASE WHEN suffix(raw_name, '.openfaas-fn')
    THEN replace(split_part(raw_name, '.openfaas-fn', 1), '-', '') ELSE raw_name END"""

LAMBDA_METRICS = {
    "success_invocations": "Invocations",
    "replicas": "ConcurrentExecutions",
    "post_runtime_duration": "PostRuntimeExtensionsDuration",
    "average_execution_time": "Duration",
}
LOG_VALUE_FIELDS = ("billed_duration", "pods_mem_sum_bytes", "pods_mem_limits")

GCF_METRICS = (
    "('execution_times', 'user_memory_bytes', 'active_instances', 'network_egress')"
)


def distribution_mean(condition: str) -> str:
    """Build an aggregate expression for the count-weighted mean of the distributions that meet the condition."""
    filter_clause = f"FILTER ({condition} AND dist_count > 0 AND isfinite(dist_mean))"
    return (
        f"sum(dist_mean * dist_count) {filter_clause} / sum(dist_count) {filter_clause}"
    )


GCF_FIELDS = f"""
    sum(coalesce(dist_count, 0)::DOUBLE) FILTER (field = 'execution_times') AS success_invocations,
    {distribution_mean("field = 'execution_times'")} / 1e9 AS average_execution_time,
    max(memory) FILTER (field = 'execution_times') AS pods_mem_limits,
    {distribution_mean("field = 'user_memory_bytes'")} AS pods_mem_sum_bytes,
    sum(coalesce(int_value, 0)::DOUBLE) FILTER (field = 'active_instances') AS replicas,
    sum(coalesce(int_value, 0)::DOUBLE) FILTER (field = 'network_egress') AS pods_network_transmit_bytes"""
