"""Reports and models built on the usage tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.models.anomalies import train_anomaly_profiles
from fleetmeter.models.forecast import train_forecast
from fleetmeter.models.power import train_power_model
from fleetmeter.models.workloads import train_workload_classes
from fleetmeter.operators.selection import time_extent
from fleetmeter.plans import reports
from fleetmeter.session import new_scratch_dir
from fleetmeter.sources.tables import read_table
from fleetmeter.sources.writes import read_function_points, read_system_points


def per_invocation_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors and timings per invocation, forward-filled over points with no invocations."""
    fields = [
        "error_500_invocations",
        "error_502_invocations",
        "init_time",
        "wait_time",
        "average_execution_time",
    ]
    return reports.per_invocation(read_function_points(spark, data_dir), fields)


def function_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly error rate of each function."""
    return reports.error_rates(read_function_points(spark, data_dir))


def fastest_cluster_per_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clusters that run each function by mean latency, lowest first."""
    return reports.rank_clusters_by_latency(
        read_function_points(spark, data_dir),
        read_table(spark, data_dir, "cluster_configs"),
    )


def cpu_rightsizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each function's CPU usage with its CPU request."""
    return reports.cpu_rightsizing(read_function_points(spark, data_dir))


def energy_per_invocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's daily charge (ampere-seconds), per invocation and as a share of the cluster total."""
    return reports.energy_per_invocation(read_function_points(spark, data_dir))


def cold_start_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's cold start rate and its response time with and without cold starts."""
    return reports.cold_start_impact(read_function_points(spark, data_dir))


def latency_under_cluster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each function's latency with its cluster's CPU utilization."""
    return reports.latency_under_load(
        read_function_points(spark, data_dir), read_system_points(spark, data_dir)
    )


def cluster_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metered cluster's idle power draw and draw per unit of CPU load by linear regression."""
    return reports.power_lines(read_system_points(spark, data_dir))


def workload_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deployed functions into four workload classes by traffic, latency and memory."""
    return train_workload_classes(
        read_function_points(spark, data_dir),
        new_scratch_dir(spark, "workload-classes"),
    )


def estimate_unmetered_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate power draw for both metered and unmetered infrastructure points."""
    return train_power_model(
        read_system_points(spark, data_dir), new_scratch_dir(spark, "power-model")
    )


def invocation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each function's invocations one step ahead, holding out the last hour as the test set."""
    test_cutoff = time_extent(
        read_table(spark, data_dir, "function_writes")
    ).end - timedelta(hours=1)
    return train_forecast(
        read_function_points(spark, data_dir),
        new_scratch_dir(spark, "forecast-model"),
        test_cutoff,
    )


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's anomaly score relative to its function's profile, and the top contributing signal."""
    points = read_function_points(spark, data_dir), read_system_points(spark, data_dir)
    return train_anomaly_profiles(*points, new_scratch_dir(spark, "anomaly-profiles"))
