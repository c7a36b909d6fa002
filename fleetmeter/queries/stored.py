"""Queries that load, audit, compact, downsample, expire and export historical agent writes."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.folders import Folder
from fleetmeter.functions.times import DAY
from fleetmeter.jobs import exchange, maintain, retention
from fleetmeter.operators.joins import union_all
from fleetmeter.plans import quality
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE, UsageLayout
from fleetmeter.session import new_scratch_dir
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sources.tables import Landing, read_table
from fleetmeter.sources.writes import read_function_points, read_system_points
from fleetmeter.streaming.forwarding import (
    CYCLE_ORDER_COLUMNS,
    Export,
    start_cycle_export,
)
from fleetmeter.streaming.runtime import StreamOptions


def store_function_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all writes and return the functions table."""
    return _load_usage_table(spark, data_dir, "function_writes", FUNCTIONS).read()


def store_system_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all writes and return the infrastructure table."""
    return _load_usage_table(spark, data_dir, "system_writes", INFRASTRUCTURE).read()


def compact_function_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all writes and return the compacted functions table. Compaction must not change any point."""
    compacted = UsageTable(spark, new_scratch_dir(spark, "compacted"), FUNCTIONS)
    _load_usage_table(spark, data_dir, "function_writes", FUNCTIONS).compact_into(
        compacted
    )
    return compacted.read()


def export_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both usage tables as line protocol and return the exported lines."""
    tables = {
        FUNCTIONS: read_function_points(spark, data_dir),
        INFRASTRUCTURE: read_system_points(spark, data_dir),
    }
    return exchange.export_line_protocol(
        tables, new_scratch_dir(spark, "export"), reread=True
    )


def incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both usage tables incrementally after each collection cycle and return the lines sent."""
    outboxes = Export(spark, new_scratch_dir(spark, "export"), CYCLE_ORDER_COLUMNS)
    with Folder.temporary(spark, "checkpoint") as checkpoint:
        start_cycle_export(
            Landing(spark, data_dir), outboxes, StreamOptions(checkpoint, None)
        ).awaitTermination()
    return outboxes.sent()


def expire_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-day retention to both usage tables and return recent points plus hourly rollups of expired ones."""
    tables = {
        "functions": _load_usage_table(spark, data_dir, "function_writes", FUNCTIONS),
        "infrastructure": _load_usage_table(
            spark, data_dir, "system_writes", INFRASTRUCTURE
        ),
    }
    retention.expire_points(list(tables.values()), DAY)
    histories = {
        source: retention.read_history(table) for source, table in tables.items()
    }
    return union_all(
        history.selectExpr(f"'{source}' AS source", "*")
        for source, history in histories.items()
    )


def hourly_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of hourly statistics per function and field."""
    table = maintain.get_hourly_table(spark, new_scratch_dir(spark, "hourly"))
    maintain.roll_up_hours(read_function_points(spark, data_dir), table)
    return table.read()


def revision_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each cluster's function fields are revised and how long they take to reach their final value."""
    return quality.revision_lag(
        read_table(spark, data_dir, "function_writes"), FUNCTIONS
    )


def _load_usage_table(
    spark: SparkSession, data_dir: str, source: str, layout: UsageLayout
) -> UsageTable:
    table = UsageTable(spark, new_scratch_dir(spark, layout.measurement), layout)
    maintain.apply_write_log(read_table(spark, data_dir, source), table)
    return table
