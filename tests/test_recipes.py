"""Test each recipe's metric, label matchers and unit against hand-computed results.

Each metric has a distinct value and is accompanied by decoy series that fail exactly one matcher.
"""

import pytest

from fleetmeter.queries.catalog import QUERIES
from tests.builders import CLUSTERS, write_input_tables, series, values

MEBIBYTE, DECOY = 1024**2, 1e9
CADVISOR_LABELS = {"job": "kubelet", "metrics_path": "/metrics/cadvisor"}
POD_CPU_METRIC = (
    "node_namespace_pod_container:container_cpu_usage_seconds_total:sum_irate"
)
POD_MEMORY_METRIC = "node_namespace_pod_container:container_memory_working_set_bytes"


def gauge(
    metric: str, value: float, cluster: str = "faas", **labels: str
) -> list[dict]:
    return series(metric, {30: DECOY, 60: value}, cluster, **labels)


def counter_samples(
    metric: str, per_minute: float, cluster: str = "faas", **labels: str
) -> list[dict]:
    """Build a counter that rises by ``per_minute / 2`` within 30 seconds and ends flat, so rate and irate differ."""
    points = {15: DECOY, 30: DECOY + per_minute / 2, 45: DECOY + per_minute / 2}
    return series(metric, points, cluster, **labels)


def slope(
    metric: str, per_second: float, cluster: str = "faas", **labels: str
) -> list[dict]:
    """Build a counter that rises only in the last ten seconds, so rate and irate differ."""
    return series(metric, {40: 0, 50: 0, 60: 10 * per_second}, cluster, **labels)


def pod_samples(cluster: str, scale: int, **pod: str) -> list[dict]:
    def build_scaled(builder, metric, value, **labels):
        return builder(metric, value * scale, cluster, **{**pod, **labels})

    rows = (
        build_scaled(gauge, "kube_pod_info", 7)
        + build_scaled(gauge, POD_CPU_METRIC, 0.125)
        + build_scaled(gauge, POD_MEMORY_METRIC, 50)
    )
    rows += build_scaled(slope, "container_file_descriptors", 1) + build_scaled(
        gauge, POD_MEMORY_METRIC, DECOY, container=""
    )
    for kind, cores in (("requests", 0.25), ("limits", 0.5)):
        rows += build_scaled(
            gauge, f"kube_pod_container_resource_{kind}", cores, resource="cpu"
        )
        rows += build_scaled(
            gauge, f"kube_pod_container_resource_{kind}", DECOY, resource="memory"
        )
    disk_rates = {
        "fs_reads": 2,
        "fs_writes": 3,
        "fs_reads_bytes": MEBIBYTE,
        "fs_writes_bytes": 2 * MEBIBYTE,
    }
    for name, rate in {
        **disk_rates,
        "network_transmit_bytes": 4,
        "network_receive_bytes": 5,
    }.items():
        metric = f"container_{name}_total"
        for device in "ab":
            rows += build_scaled(
                slope, metric, rate / 2, device=device, **CADVISOR_LABELS
            )
        for label in CADVISOR_LABELS:
            rows += build_scaled(
                slope, metric, DECOY, **{**CADVISOR_LABELS, label: "other"}
            )
        if name in ("fs_reads_bytes", "fs_writes_bytes"):
            rows += build_scaled(slope, metric, DECOY, container="", **CADVISOR_LABELS)
    return rows


def all_samples() -> list[dict]:
    gateway_labels = {"function_name": "my-fn.openfaas-fn"}
    rows = counter_samples("gateway_functions_seconds_sum", 30, **gateway_labels)
    rows += counter_samples("gateway_functions_seconds_count", 120, **gateway_labels)
    for upper_bound, invocations in (("1", 60), ("2", 120), ("+Inf", 120)):
        rows += counter_samples(
            "gateway_functions_seconds_bucket",
            invocations,
            le=upper_bound,
            **gateway_labels,
        )
    status_counts = (
        ("200", "a", 90),
        ("200", "b", 110),
        ("500", "a", 6),
        ("502", "a", 4),
        ("404", "a", 9),
    )
    for code, instance, invocations in status_counts:
        rows += counter_samples(
            "gateway_function_invocation_total",
            invocations,
            code=code,
            instance=instance,
            **gateway_labels,
        )

    counts = {
        "activations_total": 40,
        "coldStarts_total": 2,
        "duration_seconds_count": 20,
    }
    sums = {
        "duration_seconds_sum": 10,
        "initTime_seconds_sum": 4,
        "waitTime_seconds_sum": 2,
    }
    for name, increase in (counts | sums).items():
        rows += counter_samples(
            f"openwhisk_action_{name}", increase, "whisk", action="my-fn"
        )
    rows += gauge("openwhisk_action_memory", 256, "whisk", action="my-fn")

    # The second pod has three times the values of the first, so the mean is twice the first's.
    for scale in (1, 3):
        rows += pod_samples(
            "faas",
            scale,
            pod=f"my-fn-x-{scale}",
            namespace="openfaas-fn",
            node="n",
            container="c",
        )
        rows += pod_samples(
            "whisk",
            scale,
            pod=f"w{scale}-guest-my-fn",
            node="n",
            container="user-action",
        )
    rows += gauge("kube_pod_info", 1, pod="my-fn-x-9", namespace="default")
    rows += gauge("kube_pod_info", 1, "whisk", pod="myfn")
    sidecar_rows = pod_samples(
        "whisk", DECOY, pod="w1-guest-my-fn", node="n", container="sidecar"
    )
    container_agnostic_prefixes = (
        "kube_pod_info",
        "container_fs_reads_total",
        "container_fs_writes_total",
        "container_network",
    )
    rows += [
        row
        for row in sidecar_rows
        if not row["metric"].startswith(container_agnostic_prefixes)
    ]

    for core in "01":
        for mode, share in (
            ("system", 0.1),
            ("user", 0.25),
            ("iowait", 0.05),
            ("idle", 0.5),
            ("steal", 0.1),
        ):
            rows += slope(
                "node_cpu_seconds_total", share, instance="n", cpu=core, mode=mode
            )
    for name, rate in (
        ("read_bytes", 11),
        ("written_bytes", 12),
        ("reads_completed", 13),
        ("writes_completed", 14),
    ):
        rows += slope(f"node_disk_{name}_total", rate - 1, "bare", device="a")
        rows += slope(f"node_disk_{name}_total", rate + 1, "bare", device="b")
    rows += slope("container_network_transmit_bytes_total", 15, "bare")
    for cluster in ("faas", "whisk"):
        rows += slope(
            "powerexporter_power_consumption_ampere_seconds_total",
            3,
            cluster,
            instance="n",
        )
        rows += slope("powerexporter_current_ampere", 0.5, cluster, instance="n")
    rows += gauge("node_memory_MemTotal_bytes", 80, instance="n") + gauge(
        "machine_cpu_cores", 2, node="n"
    )
    return rows + gauge("node_memory_MemAvailable_bytes", 20, instance="n")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("recipes"),
        cluster_configs=CLUSTERS,
        metric_samples=all_samples(),
    )


CLUSTER_KEY = {"cluster_name": "faas"}
OPENFAAS_KEY = {"cluster_name": "faas", "raw_name": "my-fn.openfaas-fn"}
OPENWHISK_KEY = {"cluster_name": "whisk", "raw_name": "myfn"}
INVOCATION_FIELDS = {
    "success_invocations": 100,
    "error_500_invocations": 6,
    "error_502_invocations": 4,
}
CPU_AND_MEMORY_FIELDS = {
    "pods_cpu_sum": 0.25,
    "pods_cpu_requests": 0.5,
    "pods_cpu_limits": 1,
    "pods_mem_sum_bytes": 100,
}
DISK_FIELDS = {
    "pods_iops_reads_sum": 4,
    "pods_iops_writes_sum": 6,
    "pods_fs_read_bytes": 2 * MEBIBYTE,
}
NETWORK_FIELDS = {"pods_network_transmit_bytes": 8, "pods_network_receive_bytes": 10}
CPU_SHARE_FIELDS = {
    "avg_cpu_system": 0.1,
    "avg_cpu_user": 0.25,
    "avg_cpu_iowait": 0.05,
    "avg_cpu_idle": 0.5,
}
OPENFAAS_ROW = {
    "cluster_name": "faas",
    "function_name": "myfn",
    "measurement_category": "function_usage",
    "average_execution_time": 0.25,
    "percentile_90_exec_time": 1.8,
    "replicas": 2,
    "pods_file_descp_sum": 2,
    "pods_fs_write_mega_bytes": 4,
    "pods_power_usage_sum": 15,
    **(INVOCATION_FIELDS | CPU_AND_MEMORY_FIELDS | DISK_FIELDS | NETWORK_FIELDS),
}
EXPECTED_FIRST_MINUTE = {
    "gateway_mean_latency": [OPENFAAS_KEY | {"average_execution_time": 0.25}],
    "gateway_p90_latency": [OPENFAAS_KEY | {"percentile_90_exec_time": 1.8}],
    "gateway_invocations": [OPENFAAS_KEY | INVOCATION_FIELDS],
    "action_activity": [
        OPENWHISK_KEY
        | {
            "success_invocations": 40,
            "cold_starts": 2,
            "pod_mem_limits": 256 * MEBIBYTE,
        }
    ],
    "action_timings": [
        OPENWHISK_KEY
        | {"average_execution_time": 0.5, "init_time": 0.2, "wait_time": 0.1}
    ],
    "pod_replicas": [OPENFAAS_KEY | {"replicas": 2}, OPENWHISK_KEY | {"replicas": 2}],
    "pod_cpu_and_memory": [
        OPENFAAS_KEY | CPU_AND_MEMORY_FIELDS,
        OPENWHISK_KEY | CPU_AND_MEMORY_FIELDS,
    ],
    "pod_file_descriptors": [
        OPENFAAS_KEY | {"pods_file_descp_sum": 2},
        OPENWHISK_KEY | {"pods_file_descp_sum": 2},
    ],
    "pod_disk_io": [
        OPENFAAS_KEY | DISK_FIELDS | {"pods_fs_write_mega_bytes": 4},
        OPENWHISK_KEY
        | DISK_FIELDS
        | {"pods_fs_read_mega_bytes": 2, "pods_fs_write_bytes": 4 * MEBIBYTE},
    ],
    "pod_network": [OPENFAAS_KEY | NETWORK_FIELDS, OPENWHISK_KEY | NETWORK_FIELDS],
    "node_cpu_modes": [CLUSTER_KEY | CPU_SHARE_FIELDS],
    "node_memory": [
        CLUSTER_KEY
        | {"node": "n", "total_avg_mem_per_node": 80, "avg_memory_usage_percent": 75}
    ],
    "node_power": [
        CLUSTER_KEY | {"avg_power_consumption": 3, "avg_current_usage": 0.5}
    ],
    "function_node_energy": [
        OPENFAAS_KEY
        | {
            "node": "n",
            "function_cpu": 0.5,
            "node_busy_cpu": 1,
            "node_energy": 30,
            "attributed_energy": 15,
        }
    ],
    "function_energy": [OPENFAAS_KEY | {"pods_power_usage_sum": 15, "nodes": 1}],
    "backfill_openfaas_usage": [OPENFAAS_ROW],
    "stream_openfaas_usage": [OPENFAAS_ROW],
}


def get_first_minute_rows(df) -> list[dict]:
    rows = (dict(zip(df.columns, row)) for row in values(df))
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
        if row.pop("ts") == 60
    ]


@pytest.mark.parametrize("name", EXPECTED_FIRST_MINUTE)
def test_first_minute_matches_expected_values(spark, folder, name):
    assert (
        get_first_minute_rows(QUERIES[name](spark, folder))
        == EXPECTED_FIRST_MINUTE[name]
    )


def test_node_disk_and_network_are_averaged_without_label_matchers(spark, folder):
    result_df = QUERIES["node_disk_and_network"](spark, folder).filter(
        "cluster_name = 'bare'"
    )
    fields = (
        "disk_read_bytes",
        "disk_writes_bytes",
        "disk_read_iops",
        "disk_write_iops",
        "network_bytes_transmitted",
    )
    assert values(result_df, "ts", *fields) == [(60, 11, 12, 13, 14, 15)]


def test_node_cpu_cores_uses_latest_sample(spark, folder):
    assert values(QUERIES["node_cpu_cores"](spark, folder)) == [
        ("faas", 'node="n"', "n", 2)
    ]


def test_pod_and_platform_series_resolve_to_same_function_name(spark, folder):
    names_df = QUERIES["resolve_function_names"](spark, folder).select(
        "cluster_name", "raw_name", "function_name"
    )
    assert values(names_df.distinct()) == [
        ("faas", "my-fn.openfaas-fn", "myfn"),
        ("whisk", "myfn", "myfn"),
    ]
