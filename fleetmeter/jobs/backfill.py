"""Backfill the usage tables for a historical time range from raw telemetry, upserting into existing data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.naming import (
    AWS,
    GCF,
    OPENFAAS,
    OPENWHISK,
    SELF_HOSTED_PLATFORMS,
)
from fleetmeter.functions.times import ALL_TIME, MINUTE, TimeRange, floor_micros
from fleetmeter.operators.grid import MINUTE_GRID, Grid
from fleetmeter.operators.merge import deduplicate_by_order
from fleetmeter.plans import aws, gcf
from fleetmeter.plans.measures import compute_measures
from fleetmeter.plans.recipes import FUNCTION_RECIPES, SYSTEM_RECIPES
from fleetmeter.plans.scraped import system_usage
from fleetmeter.plans.usage import CLUSTER_SCOPE, align_usage, fill_and_finalize_usage
from fleetmeter.session import truncate_lineage, run_concurrently
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sinks.warehouse import Warehouse
from fleetmeter.sources.cloudwatch import scan_lambda_logs
from fleetmeter.sources.clusters import filter_by_platform
from fleetmeter.sources.tables import Registry, read_samples, read_table


def backfill_all_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, grid: Grid = MINUTE_GRID
) -> None:
    """Run every platform's backfill for the steps in ``grid.span``. New values overwrite existing ones."""
    _run_backfills(spark, data_dir, warehouse, grid)


def backfill_gaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, grid: Grid = MINUTE_GRID
) -> None:
    """Backfill only the steps in which polling stored no point for the function or cluster.

    Existing points are never modified, including their null fields, so the job is idempotent.
    """
    functions_table = _GapFillingTable(warehouse.functions, grid)
    system_table = _GapFillingTable(warehouse.infrastructure, grid)
    _run_backfills(
        spark,
        data_dir,
        replace(warehouse, functions=functions_table, infrastructure=system_table),
        grid,
    )


def backfill_function_usage(
    samples: DataFrame,
    configs: DataFrame,
    platform: str,
    table: UsageTable,
    grid: Grid = MINUTE_GRID,
) -> None:
    """Upsert the function usage of a self-hosted platform for every step in ``grid.span``."""
    measures = compute_measures(
        filter_by_platform(samples, configs, platform), FUNCTION_RECIPES[platform], grid
    )
    # Materialize: this is no larger than the result and is read twice, for its values and for each cluster's available fields.
    aligned = truncate_lineage(align_usage(measures, platform, CLUSTER_SCOPE))
    table.upsert(fill_and_finalize_usage(aligned, platform, CLUSTER_SCOPE), merged=True)


def backfill_system_usage(
    samples: DataFrame, configs: DataFrame, table: UsageTable, grid: Grid = MINUTE_GRID
) -> DataFrame:
    """Upsert the infrastructure row of the node that sorts last for each step in ``grid.span``; return all nodes' rows."""
    measures = compute_measures(
        filter_by_platform(samples, configs, *SELF_HOSTED_PLATFORMS),
        SYSTEM_RECIPES,
        grid,
    )
    return _write_max_location_rows(system_usage(measures, CLUSTER_SCOPE), table)


def backfill_lambda_usage(
    observations: DataFrame,
    log_responses: DataFrame,
    configs: DataFrame,
    table: UsageTable,
    span: TimeRange = ALL_TIME,
    period: float = MINUTE,
) -> None:
    """Upsert the function usage of AWS clusters from raw observations and landed log responses.

    Log lines are bucketed by event time, regardless of how late they were polled. Use ``LogIndex.covering`` to select
    the responses relevant to a time range.
    """
    reports = filter_by_platform(scan_lambda_logs(log_responses), configs, AWS)
    table.upsert(
        aws.observed_usage(
            filter_by_platform(observations, configs, AWS), reports, span, period
        ),
        merged=True,
    )


def backfill_gcf_usage(
    points: DataFrame,
    configs: DataFrame,
    table: UsageTable,
    span: TimeRange = ALL_TIME,
    period: float = MINUTE,
) -> DataFrame:
    """Upsert the row of the region that sorts last for each GCF function and period; return all regions' rows."""
    return _write_max_location_rows(
        gcf.observed_usage(filter_by_platform(points, configs, GCF), span, period),
        table,
    )


class _GapFillingTable(UsageTable):
    """A usage table that inserts a row only if no existing point has the same tags within the same grid step."""

    def __init__(self, table: UsageTable, grid: Grid) -> None:
        super().__init__(table.spark, table.path, table.layout)
        step_start_expr = f"timestamp_micros({floor_micros('unix_micros(ts)', grid.step, grid.origin)}) AS ts"
        existing_df = table.read(grid.span.widened(after=grid.step))
        self._taken = truncate_lineage(
            existing_df.selectExpr(*table.layout.tags, step_start_expr)
        )

    def upsert(self, rows: DataFrame, merged: bool = False) -> None:
        super().upsert(
            rows.join(self._taken, list(self.layout.key), "left_anti"), merged
        )


def _run_backfills(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, grid: Grid
) -> None:
    if grid.origin % grid.step:
        raise ValueError(
            "the cloud platforms' periods are aligned to the epoch, and so must the steps be"
        )
    samples = read_samples(spark, data_dir)
    table_names = ("lambda_observations", "lambda_log_payloads", "gcf_points")
    observations, logs, points = (
        read_table(samples.sparkSession, data_dir, name) for name in table_names
    )
    configs = Registry(spark, data_dir).current()
    functions_table = warehouse.functions
    system_table = warehouse.infrastructure

    def backfill_lambda() -> None:
        relevant_logs = warehouse.log_index.covering(
            logs, grid.span.widened(after=grid.step)
        )
        backfill_lambda_usage(
            observations, relevant_logs, configs, functions_table, grid.span, grid.step
        )

    run_concurrently(
        spark,
        lambda: backfill_function_usage(
            samples, configs, OPENFAAS, functions_table, grid
        ),
        lambda: backfill_function_usage(
            samples, configs, OPENWHISK, functions_table, grid
        ),
        backfill_lambda,
        lambda: backfill_gcf_usage(
            points, configs, functions_table, grid.span, grid.step
        ),
        lambda: backfill_system_usage(samples, configs, system_table, grid),
    )


def _write_max_location_rows(rows: DataFrame, table: UsageTable) -> DataFrame:
    rows = truncate_lineage(rows)
    table.upsert(
        deduplicate_by_order(rows, table.layout.key, [table.layout.place]), merged=True
    )
    return rows
