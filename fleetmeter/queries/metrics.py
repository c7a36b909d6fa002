"""Per-minute metrics and backfills for the self-hosted platforms, computed from raw samples."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.naming import OPENFAAS, OPENWHISK
from fleetmeter.jobs import backfill
from fleetmeter.plans import energy, placement, recipes, scraped
from fleetmeter.plans.measures import compute_measures
from fleetmeter.plans.scraped import cluster_metrics, function_metrics
from fleetmeter.plans.usage import CLUSTER_SCOPE, platform_columns
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE
from fleetmeter.session import new_scratch_dir
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sources.clusters import filter_by_platform
from fleetmeter.sources.tables import read_samples, read_table


def resolve_function_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each series to the function it belongs to."""
    return scraped.resolve_function_names(*_read_inputs(spark, data_dir))


def gateway_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean execution time of each OpenFaaS function."""
    return function_metrics(
        *_read_inputs(spark, data_dir), recipes.GATEWAY_MEAN_LATENCY
    )


def gateway_p90_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p90 execution time of each OpenFaaS function, averaged across its gateways."""
    return function_metrics(*_read_inputs(spark, data_dir), recipes.GATEWAY_P90_LATENCY)


def gateway_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful and failed invocations for each OpenFaaS function, averaged across its gateways."""
    return function_metrics(*_read_inputs(spark, data_dir), recipes.GATEWAY_INVOCATIONS)


def action_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activations, cold starts and the memory limit for each OpenWhisk action."""
    return function_metrics(*_read_inputs(spark, data_dir), recipes.ACTION_ACTIVITY)


def action_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return execution, initialization and wait time per activation for each OpenWhisk action."""
    return function_metrics(*_read_inputs(spark, data_dir), recipes.ACTION_TIMINGS)


def pod_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pod count for each function."""
    return function_metrics(*_read_inputs(spark, data_dir), recipes.POD_REPLICAS)


def pod_cpu_and_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-pod CPU usage, CPU requests and limits, and working set memory for each function."""
    return function_metrics(*_read_inputs(spark, data_dir), recipes.POD_CPU_AND_MEMORY)


def pod_file_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which each function's containers open file descriptors."""
    return function_metrics(
        *_read_inputs(spark, data_dir), recipes.POD_FILE_DESCRIPTORS
    )


def pod_disk_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-pod disk IOPS and throughput for each function."""
    return scraped.pod_disk_io(*_read_inputs(spark, data_dir))


def pod_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-pod bytes sent and received per second for each function."""
    return function_metrics(*_read_inputs(spark, data_dir), recipes.POD_NETWORK)


def node_cpu_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's fraction of CPU time in system, user, iowait and idle mode."""
    return cluster_metrics(
        read_table(spark, data_dir, "metric_samples"), recipes.NODE_CPU_MODES
    )


def node_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's total memory and its cluster's memory utilization in percent."""
    return scraped.node_memory(read_table(spark, data_dir, "metric_samples"))


def node_disk_and_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's mean outbound network traffic, disk throughput and disk operations."""
    io_recipes = (
        *recipes.NODE_NETWORK,
        *recipes.NODE_DISK_WRITTEN,
        *recipes.NODE_DISK_READ,
        *recipes.NODE_DISK_OPERATIONS,
    )
    return cluster_metrics(read_table(spark, data_dir, "metric_samples"), io_recipes)


def node_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return power draw and change in current, averaged across each OpenFaaS cluster's metered nodes."""
    return cluster_metrics(
        filter_by_platform(*_read_inputs(spark, data_dir), OPENFAAS), recipes.NODE_POWER
    )


def node_cpu_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CPU core count for each node."""
    return scraped.node_cpu_cores(read_table(spark, data_dir, "metric_samples"))


def function_node_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU usage and attributed electric charge per function and node, with the node's busy CPU and total charge."""
    value_columns = (
        "function_cpu",
        "node_busy_cpu",
        "node_energy",
        "attributed_energy",
    )
    rows = energy.join_node_context(
        _compute_energy_inputs(spark, data_dir), CLUSTER_SCOPE
    )
    return rows.select("cluster_name", "raw_name", "node", "ts", *value_columns)


def function_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electric charge attributed to each function across all its nodes."""
    return energy.function_energy(
        _compute_energy_inputs(spark, data_dir), CLUSTER_SCOPE
    )


def backfill_openfaas_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the functions table for the full history of the OpenFaaS clusters."""
    return _run_backfill(spark, data_dir, OPENFAAS)


def backfill_openwhisk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the functions table for the full history of the OpenWhisk clusters."""
    return _run_backfill(spark, data_dir, OPENWHISK)


def backfill_system_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the infrastructure table for the full history and return the per-node source rows."""
    table = UsageTable(spark, new_scratch_dir(spark, "infrastructure"), INFRASTRUCTURE)
    return backfill.backfill_system_usage(*_read_job_inputs(spark, data_dir), table)


def colocation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group functions that share nodes, directly or transitively (connected components)."""
    return placement.colocation_groups(
        placement.function_placements(*_read_inputs(spark, data_dir))
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "metric_samples"), read_table(
        spark, data_dir, "cluster_configs"
    )


def _read_job_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_samples(spark, data_dir), read_table(spark, data_dir, "cluster_configs")


def _compute_energy_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_measures(
        filter_by_platform(*_read_inputs(spark, data_dir), OPENFAAS),
        recipes.ENERGY_INPUTS,
    )


def _run_backfill(spark: SparkSession, data_dir: str, platform: str) -> DataFrame:
    table = UsageTable(spark, new_scratch_dir(spark, "functions"), FUNCTIONS)
    backfill.backfill_function_usage(
        *_read_job_inputs(spark, data_dir), platform, table
    )
    return table.read().select(*platform_columns(platform))
