"""Declarative definitions of all metrics collected from the self-hosted platforms.

To collect another metric, add a ``Recipe`` here or pass your own to ``plans.measures.compute_measures``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from fleetmeter.functions.labels import label_contains, label_not_equals, label_equals
from fleetmeter.functions.naming import (
    EXPORTER_NODE,
    OPENFAAS,
    OPENWHISK,
    POD_NODE,
    SELF_HOSTED_PLATFORMS,
    function_from_labels,
    function_from_pod,
)
from fleetmeter.functions.sql import case_when
from fleetmeter.operators.grid import Grid
from fleetmeter.operators.range_functions import (
    RangeFunction,
    increase,
    last_resampled_change,
    last_slope,
    reading,
)
from fleetmeter.operators.vectors import (
    SERIES_MAX,
    SERIES_MEAN,
    SERIES_COUNT,
    SERIES_SUM,
    SeriesAggregation,
    divided_by,
    quantile,
    sum_by,
)


@dataclass(frozen=True)
class Recipe:
    """Specification for computing one field from raw samples.

    Filters, ``raw_name`` and ``node`` are SQL over ``labels`` and the cluster's ``platform`` and ``metered``.

    Attributes:
        name: Identifier, unique among recipes that run together.
        field: Name of the output measure.
        metric: Name of the input metric.
        function: Builds the range function evaluated for each series and step.
        combination: Aggregation across the series of one function or node. If it produces several groups, such
            as pods, the usage table reports their mean.
        scope: Filters applied to every sample before the shuffle; they should be cheap and highly selective.
        matchers: Additional filters, applied once per block.
        raw_name: Expression for the function that a series belongs to, if any.
        node: Expression for the node that a series belongs to, if needed.
    """

    name: str
    field: str
    metric: str
    function: Callable[[Grid], RangeFunction]
    combination: SeriesAggregation = SERIES_MEAN
    scope: tuple[str, ...] = ()
    matchers: tuple[str, ...] = ()
    raw_name: str = "string(NULL)"
    node: str = "string(NULL)"

    @property
    def metrics(self) -> tuple[str, ...]:
        """The input metric and any additional metrics required by the aggregation."""
        return (self.metric, *self.combination.partners)

    def within(self, *scope: str) -> "Recipe":
        """Return a copy of this recipe with additional scope filters."""
        return replace(self, scope=(*self.scope, *scope))


def _switch_by_platform(openfaas: str = "true", openwhisk: str = "true") -> str:
    return case_when("platform", {OPENFAAS: openfaas, OPENWHISK: openwhisk})


ON_OPENFAAS = f"platform = '{OPENFAAS}'"
ON_OPENWHISK = f"platform = '{OPENWHISK}'"
POD_OWNER = case_when(
    "platform",
    {platform: function_from_pod(platform) for platform in SELF_HOSTED_PLATFORMS},
)

# Filters for function pods, their user-code containers, and the authoritative exporter.
FUNCTION_POD = _switch_by_platform(
    label_contains("namespace", "openfaas-fn"), label_contains("pod", "guest")
)
_ACTION_CONTAINER = _switch_by_platform(
    openwhisk=label_contains("container", "user-action")
)
_NAMED_CONTAINER = _switch_by_platform(openfaas=label_not_equals("container", ""))
_CADVISOR = (
    label_equals("job", "kubelet"),
    label_equals("metrics_path", "/metrics/cadvisor"),
)

# Metrics shared by multiple recipes or reports.
POD_INFO = "kube_pod_info"
POD_CPU = "node_namespace_pod_container:container_cpu_usage_seconds_total:sum_irate"
POD_TRANSMITTED = "container_network_transmit_bytes_total"
NODE_CPU = "node_cpu_seconds_total"
NODE_CORES = "machine_cpu_cores"
NODE_MEMORY_TOTAL = "node_memory_MemTotal_bytes"
NODE_CHARGE = "powerexporter_power_consumption_ampere_seconds_total"
GATEWAY_SECONDS = "gateway_functions_seconds_sum"
GATEWAY_TIMED_CALLS = "gateway_functions_seconds_count"
GATEWAY_BUCKETS = "gateway_functions_seconds_bucket"

_gateway_recipe = partial(
    Recipe, scope=(ON_OPENFAAS,), raw_name=function_from_labels(OPENFAAS)
)
_gateway_calls_recipe = partial(
    _gateway_recipe, metric="gateway_function_invocation_total", function=increase
)
_action_recipe = partial(
    Recipe, scope=(ON_OPENWHISK,), raw_name=function_from_labels(OPENWHISK)
)
_action_time_recipe = partial(
    _action_recipe,
    function=increase,
    combination=divided_by("openwhisk_action_duration_seconds_count"),
)
_pod_recipe = partial(
    Recipe, combination=sum_by("pod", "node"), scope=(FUNCTION_POD,), raw_name=POD_OWNER
)
_pod_cpu_setting_recipe = partial(
    _pod_recipe,
    function=reading,
    matchers=(_ACTION_CONTAINER, label_equals("resource", "cpu")),
)
_pod_io_recipe = partial(_pod_recipe, function=last_slope, matchers=_CADVISOR)
_container_io_recipe = partial(
    _pod_io_recipe, matchers=(*_CADVISOR, _ACTION_CONTAINER, _NAMED_CONTAINER)
)
_node_rate_recipe = partial(Recipe, function=last_slope)

# Increases give the same ratios and quantiles as rates because the range duration cancels out.
_PER_CALL = divided_by(GATEWAY_TIMED_CALLS)
GATEWAY_MEAN_LATENCY = (
    _gateway_recipe(
        "gateway_mean_latency",
        "average_execution_time",
        GATEWAY_SECONDS,
        increase,
        _PER_CALL,
    ),
)
GATEWAY_P90_LATENCY = (
    _gateway_recipe(
        "gateway_p90_latency",
        "percentile_90_exec_time",
        GATEWAY_BUCKETS,
        increase,
        quantile(0.9),
    ),
)
GATEWAY_INVOCATIONS = (
    _gateway_calls_recipe(
        "gateway_successes",
        "success_invocations",
        matchers=(label_equals("code", "200"),),
    ),
    _gateway_calls_recipe(
        "gateway_errors_500",
        "error_500_invocations",
        matchers=(label_equals("code", "500"),),
    ),
    _gateway_calls_recipe(
        "gateway_errors_502",
        "error_502_invocations",
        matchers=(label_equals("code", "502"),),
    ),
)

ACTION_ACTIVITY = (
    _action_recipe(
        "action_invocations",
        "success_invocations",
        "openwhisk_action_activations_total",
        increase,
    ),
    _action_recipe(
        "action_cold_starts",
        "cold_starts",
        "openwhisk_action_coldStarts_total",
        increase,
    ),
    _action_recipe(
        "action_memory_limit", "pod_mem_limits", "openwhisk_action_memory", reading
    ),
)
ACTION_TIMINGS = (
    _action_time_recipe(
        "action_mean_duration",
        "average_execution_time",
        "openwhisk_action_duration_seconds_sum",
    ),
    _action_time_recipe(
        "action_init_time", "init_time", "openwhisk_action_initTime_seconds_sum"
    ),
    _action_time_recipe(
        "action_wait_time", "wait_time", "openwhisk_action_waitTime_seconds_sum"
    ),
)

POD_REPLICAS = (
    _pod_recipe(
        "pod_replicas", "replicas", POD_INFO, reading, combination=SERIES_COUNT
    ),
)
POD_CPU_AND_MEMORY = (
    _pod_recipe(
        "pod_cpu_usage", "pods_cpu_sum", POD_CPU, reading, matchers=(_ACTION_CONTAINER,)
    ),
    _pod_cpu_setting_recipe(
        "pod_cpu_requests", "pods_cpu_requests", "kube_pod_container_resource_requests"
    ),
    _pod_cpu_setting_recipe(
        "pod_cpu_limits", "pods_cpu_limits", "kube_pod_container_resource_limits"
    ),
    _pod_recipe(
        "pod_memory",
        "pods_mem_sum_bytes",
        "node_namespace_pod_container:container_memory_working_set_bytes",
        reading,
        matchers=(_ACTION_CONTAINER, _NAMED_CONTAINER),
    ),
)
POD_FILE_DESCRIPTORS = (
    _pod_recipe(
        "pod_file_descriptors",
        "pods_file_descp_sum",
        "container_file_descriptors",
        last_slope,
        combination=SERIES_MEAN,
        matchers=(_ACTION_CONTAINER,),
    ),
)
POD_DISK_OPERATIONS = (
    _pod_io_recipe("pod_read_iops", "pods_iops_reads_sum", "container_fs_reads_total"),
    _pod_io_recipe(
        "pod_write_iops", "pods_iops_writes_sum", "container_fs_writes_total"
    ),
)
POD_DISK_BYTES = (
    _container_io_recipe(
        "pod_fs_read", "pods_fs_read_bytes", "container_fs_reads_bytes_total"
    ),
    _container_io_recipe(
        "pod_fs_write", "pods_fs_write_bytes", "container_fs_writes_bytes_total"
    ),
)
POD_NETWORK = (
    _pod_io_recipe(
        "pod_network_transmit", "pods_network_transmit_bytes", POD_TRANSMITTED
    ),
    _pod_io_recipe(
        "pod_network_receive",
        "pods_network_receive_bytes",
        "container_network_receive_bytes_total",
    ),
)

NODE_CPU_MODES = tuple(
    _node_rate_recipe(
        f"node_cpu_{mode}",
        f"avg_cpu_{mode}",
        NODE_CPU,
        matchers=(label_equals("mode", mode),),
    )
    for mode in ("system", "user", "iowait", "idle")
)
NODE_MEMORY = (
    Recipe(
        "node_memory_total",
        "total_avg_mem_per_node",
        NODE_MEMORY_TOTAL,
        reading,
        SERIES_MAX,
        node=EXPORTER_NODE,
    ),
    Recipe(
        "node_memory_percent",
        "avg_memory_usage_percent",
        "node_memory_MemAvailable_bytes",
        reading,
        divided_by(NODE_MEMORY_TOTAL, "(1 - {ratio}) * 100"),
    ),
)
NODE_NETWORK = (
    _node_rate_recipe(
        "node_network_transmit", "network_bytes_transmitted", POD_TRANSMITTED
    ),
)
NODE_DISK_WRITTEN = (
    _node_rate_recipe(
        "node_disk_write_bytes", "disk_writes_bytes", "node_disk_written_bytes_total"
    ),
)
NODE_DISK_READ = (
    _node_rate_recipe(
        "node_disk_read_bytes", "disk_read_bytes", "node_disk_read_bytes_total"
    ),
)
NODE_DISK_OPERATIONS = (
    _node_rate_recipe(
        "node_disk_read_iops", "disk_read_iops", "node_disk_reads_completed_total"
    ),
    _node_rate_recipe(
        "node_disk_write_iops", "disk_write_iops", "node_disk_writes_completed_total"
    ),
)
NODE_POWER = (
    _node_rate_recipe("node_power", "avg_power_consumption", NODE_CHARGE).within(
        ON_OPENFAAS
    ),
    _node_rate_recipe(
        "node_current", "avg_current_usage", "powerexporter_current_ampere"
    ).within(ON_OPENFAAS),
)

# The three inputs that ``plans.energy`` uses to attribute a node's charge to functions.
_FUNCTION_CPU = _pod_recipe(
    "function_cpu_per_node",
    "function_cpu_per_node",
    POD_CPU,
    reading,
    combination=SERIES_SUM,
    node=POD_NODE,
)
_BUSY_CPU = _node_rate_recipe(
    "node_busy_cpu",
    "node_busy_cpu",
    NODE_CPU,
    combination=SERIES_SUM,
    matchers=(label_not_equals("mode", "idle"),),
    node=EXPORTER_NODE,
)
_CHARGE = Recipe(
    "node_energy", "node_energy", NODE_CHARGE, last_resampled_change, node=EXPORTER_NODE
)
ENERGY_INPUTS = tuple(
    recipe.within(ON_OPENFAAS, "metered")
    for recipe in (_FUNCTION_CPU, _BUSY_CPU, _CHARGE)
)

_POD_BASICS = (
    *POD_REPLICAS,
    *POD_CPU_AND_MEMORY,
    *POD_FILE_DESCRIPTORS,
    *POD_DISK_BYTES,
    *POD_NETWORK,
)

# Recipes that populate each usage table.
FUNCTION_RECIPES = {
    OPENFAAS: (
        *GATEWAY_MEAN_LATENCY,
        *GATEWAY_P90_LATENCY,
        *GATEWAY_INVOCATIONS,
        *_POD_BASICS,
        *(recipe.within("metered") for recipe in POD_DISK_OPERATIONS),
        *ENERGY_INPUTS,
    ),
    OPENWHISK: (*ACTION_ACTIVITY, *ACTION_TIMINGS, *_POD_BASICS, *POD_DISK_OPERATIONS),
}
SYSTEM_RECIPES = (
    *NODE_CPU_MODES,
    *NODE_MEMORY,
    *NODE_NETWORK,
    *NODE_DISK_WRITTEN,
    *NODE_DISK_OPERATIONS,
    *NODE_POWER,
)
