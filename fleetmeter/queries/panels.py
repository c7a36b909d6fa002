"""Queries for dashboard panels and filter options, using the default settings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.times import DAY, MINUTE, TimeRange
from fleetmeter.jobs.maintain import get_hourly_table, roll_up_hours
from fleetmeter.operators.joins import union_all
from fleetmeter.operators.selection import time_extent
from fleetmeter.plans import dashboard
from fleetmeter.plans.dashboard import DEFAULT_RANGE_SECONDS, View
from fleetmeter.plans.long_range import (
    FUNCTION_FIELDS,
    INFRASTRUCTURE_FIELDS,
    History,
    long_range_panels,
)
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE, UsageLayout
from fleetmeter.session import truncate_lineage, run_concurrently, new_scratch_dir
from fleetmeter.sources.tables import read_table
from fleetmeter.sources.writes import read_function_points, read_system_points


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all infrastructure panels for every cluster over the last hour, in 1-minute buckets."""
    last_hour = TimeRange.trailing(
        _get_time_range(spark, data_dir, "system_writes").end, DEFAULT_RANGE_SECONDS
    )
    return dashboard.refresh(
        read_system_points(spark, data_dir), View(last_hour, MINUTE)
    )


def function_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all function panels for every function over the last hour, in 1-minute buckets."""
    last_hour = TimeRange.trailing(
        _get_time_range(spark, data_dir, "function_writes").end, DEFAULT_RANGE_SECONDS
    )
    return dashboard.refresh_functions(
        read_function_points(spark, data_dir), View(last_hour, MINUTE)
    )


def long_range_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard for the last 1, 7 and 30 days. The 7- and 30-day ranges use stored hourly rollups."""

    def build_history_source(
        points: DataFrame, layout: UsageLayout, fields: tuple[str, ...]
    ) -> History:
        panel_points = truncate_lineage(points.select(*layout.key, *fields))
        hourly_table = get_hourly_table(spark, new_scratch_dir(spark, "hourly"), layout)
        roll_up_hours(panel_points, hourly_table, layout=replace(layout, fields=fields))
        return History(
            fields,
            lambda time_range: panel_points.filter(time_range.holds("ts")),
            hourly_table.read,
        )

    *history_sources, extent = run_concurrently(
        spark,
        lambda: build_history_source(
            read_system_points(spark, data_dir), INFRASTRUCTURE, INFRASTRUCTURE_FIELDS
        ),
        lambda: build_history_source(
            read_function_points(spark, data_dir), FUNCTIONS, FUNCTION_FIELDS
        ),
        lambda: time_extent(
            *(
                read_table(spark, data_dir, name)
                for name in ("function_writes", "system_writes")
            )
        ),
    )
    time_ranges = {
        days * DAY: TimeRange.trailing(extent.end, days * DAY) for days in (1, 7, 30)
    }
    return union_all(
        long_range_panels(history_sources, time_range).selectExpr(
            f"{range_seconds}L AS range_seconds", "*"
        )
        for range_seconds, time_range in time_ranges.items()
    )


def function_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's mean execution time per 5-minute bucket on the edge and cloud clusters."""
    view = View(tags={"cluster_name": ["edge-.*", "cloud-.*"]})
    return dashboard.bucket_mean(
        read_function_points(spark, data_dir),
        "average_execution_time",
        ["function_name"],
        view,
    )


def function_invocation_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's invocation series in 15-minute buckets over the full history, including empty buckets."""
    view = View(_get_time_range(spark, data_dir, "function_writes"), 15 * MINUTE)
    return dashboard.field_panel(
        read_function_points(spark, data_dir),
        "success_invocations",
        FUNCTIONS.tags,
        view,
    )


def function_cpu_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's mean function CPU usage over the full history, including empty buckets."""
    view = View(_get_time_range(spark, data_dir, "function_writes"))
    return dashboard.field_panel(
        read_function_points(spark, data_dir), "pods_cpu_sum", ["cluster_name"], view
    )


def cpu_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's latest CPU reading and its threshold colour."""
    return dashboard.cpu_gauge(read_system_points(spark, data_dir), View())


def cpu_mode_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's four CPU mode series over the full history, including empty buckets."""
    return dashboard.cpu_mode_panel(
        read_system_points(spark, data_dir),
        View(_get_time_range(spark, data_dir, "system_writes")),
    )


def resource_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's memory, disk and power usage over the full history, including empty buckets."""
    return dashboard.resource_panels(
        read_system_points(spark, data_dir),
        View(_get_time_range(spark, data_dir, "system_writes")),
    )


def tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cluster and function names seen in the last hour."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("function_writes", "system_writes")
    ]
    last_hour = TimeRange.trailing(time_extent(*tables).end, DEFAULT_RANGE_SECONDS)
    return dashboard.tag_values(tables, FUNCTIONS.tags, last_hour)


def memory_threshold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a cluster's memory usage was at or above the panel's red threshold."""
    return dashboard.memory_episodes(read_system_points(spark, data_dir))


def _get_time_range(spark: SparkSession, data_dir: str, table: str) -> TimeRange:
    return time_extent(read_table(spark, data_dir, table))
