"""The fields of the two usage tables and the schemas of all input tables."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class UsageLayout:
    """The columns of a usage table.

    A *point* is one combination of ``tags`` and ``ts``. ``place`` names the text column that says where a row
    was measured; it is not part of the key, but decides between two rows of one write.
    """

    measurement: str
    tags: tuple[str, ...]
    place: str
    fields: tuple[str, ...]

    def named(self, measurement: str) -> "UsageLayout":
        """The same columns under another measurement name."""
        return replace(self, measurement=measurement)

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that identify a point."""
        return (*self.tags, "ts")

    @property
    def texts(self) -> tuple[str, ...]:
        """The text columns outside the key."""
        return (self.place, "measurement_category")

    @property
    def types(self) -> dict[str, str]:
        """The type of every column of a point, in table order."""
        return {
            **dict.fromkeys(self.tags, "string"),
            "ts": "timestamp",
            **dict.fromkeys(self.texts, "string"),
            **dict.fromkeys(self.fields, "double"),
        }


FUNCTIONS = UsageLayout(
    measurement="functions_usage_table",
    tags=("cluster_name", "function_name"),
    place="region",
    fields=(
        "success_invocations",
        "average_execution_time",
        "replicas",
        "percentile_90_exec_time",
        "error_500_invocations",
        "error_502_invocations",
        "cold_starts",
        "init_time",
        "wait_time",
        "pod_mem_limits",
        "pods_mem_limits",
        "pods_mem_sum_bytes",
        "pods_cpu_sum",
        "pods_cpu_requests",
        "pods_cpu_limits",
        "pods_file_descp_sum",
        "pods_iops_reads_sum",
        "pods_iops_writes_sum",
        "pods_network_transmit_bytes",
        "pods_network_receive_bytes",
        "pods_fs_write_bytes",
        "pods_fs_write_mega_bytes",
        "pods_fs_read_bytes",
        "pods_fs_read_mega_bytes",
        "pods_power_usage_sum",
        "post_runtime_duration",
        "billed_duration",
    ),
)

INFRASTRUCTURE = UsageLayout(
    measurement="infra_usage_table",
    tags=("cluster_name",),
    place="node",
    fields=(
        "avg_cpu_system",
        "avg_cpu_user",
        "avg_cpu_iowait",
        "avg_cpu_idle",
        "total_avg_mem_per_node",
        "avg_memory_usage_percent",
        "network_bytes_transmitted",
        "disk_writes_bytes",
        "disk_read_iops",
        "disk_write_iops",
        "avg_power_consumption",
        "avg_current_usage",
    ),
)


def to_ddl(types: dict[str, str]) -> str:
    """Column names and types as a schema string."""
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


def _responses(request_columns: str) -> str:
    return (
        "response_id bigint, poll_id bigint, cluster_name string, polled_at timestamp, "
        f"{request_columns}, status int, body string"
    )


RAW_SAMPLE_TYPES = {
    "cluster_name": "string",
    "metric": "string",
    "labels": "map<string,string>",
    "ts": "timestamp",
    "value": "double",
    "received_at": "timestamp",
}

INPUT_SCHEMAS = {
    "cluster_configs": "cluster_name string, cluster_type string, power_collection string, cluster_region string",
    "metric_samples": to_ddl(RAW_SAMPLE_TYPES),
    "range_payloads": _responses("category string, field string"),
    "instant_payloads": _responses("category string, field string"),
    "lambda_metric_payloads": _responses("field string"),
    "lambda_log_payloads": _responses("function_name string"),
    "gcf_payloads": _responses("field string"),
    "lambda_observations": (
        "invocation_id bigint, cluster_name string, function_name string, metric string, ts timestamp, "
        "value double, received_at timestamp"
    ),
    "gcf_points": (
        "cluster_name string, function_name string, region string, metric string, labels map<string,string>, "
        "ts timestamp, int_value bigint, dist_count bigint, dist_mean double, received_at timestamp"
    ),
    "function_writes": f"write_seq bigint, written_at timestamp, {to_ddl(FUNCTIONS.types)}",
    "system_writes": f"write_seq bigint, written_at timestamp, {to_ddl(INFRASTRUCTURE.types)}",
}

# The column of each growing input table that says when a row arrived.
ARRIVAL_COLUMNS = {
    "metric_samples": "received_at",
    "range_payloads": "polled_at",
    "instant_payloads": "polled_at",
    "lambda_metric_payloads": "polled_at",
    "lambda_log_payloads": "polled_at",
    "gcf_payloads": "polled_at",
    "lambda_observations": "received_at",
    "gcf_points": "received_at",
    "function_writes": "written_at",
    "system_writes": "written_at",
}
