"""Streaming jobs over raw samples. State holds one row per open step; a ``Backlog`` buffers samples on disk.

The usage streams buffer samples from every cluster, registered or not, and only query the registry when a step is
finalized, using the version in effect at that step. As a result, registry changes need no restart and never affect
earlier steps, and samples from before a cluster's registration are available to its first steps. A registry version
must land before the first step it applies to is finalized.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.functions.labels import series_key
from fleetmeter.functions.naming import SELF_HOSTED_PLATFORMS
from fleetmeter.functions.numbers import MICROS_PER_SECOND
from fleetmeter.functions.sql import assign, named, deduplicate_names
from fleetmeter.functions.times import (
    MINUTE,
    TimeRange,
    bucket_start,
    micros_literal,
    seconds_between,
)
from fleetmeter.operators.grid import (
    MINUTE_GRID,
    DEDUPLICATE_SAMPLES,
    Grid,
    assign_blocks,
    collect_blocks,
    with_labels,
)
from fleetmeter.plans.measures import (
    recipe_metric_filter,
    max_lookback_seconds,
    mark_wanted,
    compute_block_measures,
    lookback_micros_expr,
)
from fleetmeter.plans.recipes import FUNCTION_RECIPES, SYSTEM_RECIPES, Recipe
from fleetmeter.plans.scraped import system_usage
from fleetmeter.plans.usage import STEP_SCOPE, self_hosted_usage
from fleetmeter.schemas import RAW_SAMPLE_TYPES
from fleetmeter.session import run_concurrently
from fleetmeter.sinks.tables import BatchTable
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sinks.warehouse import Warehouse
from fleetmeter.sources.clusters import filter_by_platform
from fleetmeter.sources.tables import Registry
from fleetmeter.streaming.backlog import Backlog
from fleetmeter.streaming.clock import (
    Arrivals,
    aggregate_until_finalized,
    for_each_finalized_batch,
    is_on_time,
)
from fleetmeter.streaming.runtime import StreamOptions, start_stateless_stream

_LATENESS_STATS_TYPES = {
    "cluster_name": "string",
    "ts": "timestamp",
    "accepted": "bigint",
    "too_late": "bigint",
    "max_delay_seconds": "double",
}


@dataclass(frozen=True)
class _UsageJob:
    platforms: Sequence[str]
    recipes: Sequence[Recipe]
    to_rows: Callable[[DataFrame], DataFrame]
    table: UsageTable


def start_fleet_usage(
    samples: DataFrame,
    registry: Registry,
    warehouse: Warehouse,
    options: StreamOptions,
    grid: Grid = MINUTE_GRID,
) -> StreamingQuery:
    """Combine ``start_function_usage`` for both platforms and ``start_system_usage`` in one query with shared state."""
    jobs = [
        *(
            _build_function_usage_job(name, warehouse.functions)
            for name in SELF_HOSTED_PLATFORMS
        ),
        _build_system_usage_job(warehouse.infrastructure),
    ]
    return _start_usage_stream(samples, registry, jobs, options, grid)


def start_function_usage(
    samples: DataFrame,
    registry: Registry,
    table: UsageTable,
    options: StreamOptions,
    platform: str,
    grid: Grid = MINUTE_GRID,
) -> StreamingQuery:
    """Write a self-hosted platform's function usage rows for each finalized step.

    The output matches a backfill, except that the set of collected fields is determined per step.
    """
    return _start_usage_stream(
        samples, registry, [_build_function_usage_job(platform, table)], options, grid
    )


def start_system_usage(
    samples: DataFrame,
    registry: Registry,
    table: UsageTable,
    options: StreamOptions,
    grid: Grid = MINUTE_GRID,
) -> StreamingQuery:
    """Write one infrastructure row per node for each finalized step with at least one populated field."""
    return _start_usage_stream(
        samples, registry, [_build_system_usage_job(table)], options, grid
    )


def unique_sample_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table for ``start_deduplication``."""
    column_types = {
        name: data_type
        for name, data_type in RAW_SAMPLE_TYPES.items()
        if name != "received_at"
    }
    return BatchTable(
        spark, path, {**column_types, "series_key": "string"}, order=["ts"]
    )


def start_deduplication(
    samples: DataFrame, table: BatchTable, options: StreamOptions
) -> StreamingQuery:
    """Write each sample exactly once, keeping the maximum finite value among its on-time duplicates."""
    lookback_expr = micros_literal(MINUTE)

    def write_deduplicated(
        buffered_df: DataFrame, step_range: TimeRange, batch_id: int
    ) -> None:
        blocks_df = collect_blocks(
            assign_blocks(buffered_df, Grid(span=step_range), lookback_expr)
        )
        keyed_df = with_labels(assign(blocks_df, series_key=series_key("label_set")))
        deduplicated_df = keyed_df.selectExpr("*", f"inline({DEDUPLICATE_SAMPLES})")
        table.write(
            assign(deduplicated_df, ts="timestamp_micros(t)", value="v"),
            batch_id,
            options.upkeep,
        )

    return _for_each_finalized_span(
        samples,
        partial(assign, wanted="true"),
        MINUTE_GRID,
        lookback_expr,
        MINUTE,
        options,
        write_deduplicated,
    )


class LatenessTables:
    """Output tables for ``start_lateness_ledger``: per-batch lateness statistics and the late rows."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self.tallies = BatchTable(
            spark, f"{root_dir}/tallies", _LATENESS_STATS_TYPES, order=["ts"]
        )
        self.late_rows = BatchTable(
            spark, f"{root_dir}/late_samples", RAW_SAMPLE_TYPES, order=["ts"]
        )

    def totals(self) -> DataFrame:
        """Return the ``accepted`` and ``too_late`` counts and the maximum delay per cluster and event-time minute."""
        return _aggregate_lateness_stats(self.tallies.read())

    def leftovers(self) -> list[str]:
        """Return stale directories from other runs that new readers no longer use."""
        return [*self.tallies.leftovers(), *self.late_rows.leftovers()]


def start_lateness_ledger(
    samples: DataFrame, ledger: LatenessTables, options: StreamOptions
) -> StreamingQuery:
    """Start a stateless query that counts on-time and late samples and stores the late ones for backfill."""
    on_time_expr = is_on_time(options)

    def record_lateness(batch_df: DataFrame, batch_id: int) -> None:
        lateness_df = batch_df.selectExpr(
            "cluster_name",
            f"{bucket_start('ts', MINUTE)} AS ts",
            f"IF({on_time_expr}, 1L, 0L) AS accepted",
            f"IF({on_time_expr}, 0L, 1L) AS too_late",
            f"{seconds_between('ts', 'received_at')} AS max_delay_seconds",
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: ledger.tallies.write(
                _aggregate_lateness_stats(lateness_df), batch_id, options.upkeep
            ),
            lambda: ledger.late_rows.write(
                batch_df.filter(f"NOT ({on_time_expr})"), batch_id, options.upkeep
            ),
        )

    return start_stateless_stream(samples, options, record_lateness)


def _build_function_usage_job(platform: str, table: UsageTable) -> _UsageJob:
    to_rows = partial(self_hosted_usage, platform=platform, scope=STEP_SCOPE)
    return _UsageJob([platform], FUNCTION_RECIPES[platform], to_rows, table)


def _build_system_usage_job(table: UsageTable) -> _UsageJob:
    return _UsageJob(
        SELF_HOSTED_PLATFORMS,
        SYSTEM_RECIPES,
        partial(system_usage, scope=STEP_SCOPE),
        table,
    )


def _start_usage_stream(
    samples: DataFrame,
    registry: Registry,
    jobs: Sequence[_UsageJob],
    options: StreamOptions,
    grid: Grid,
) -> StreamingQuery:
    recipes = [recipe for job in jobs for recipe in job.recipes]
    platforms = deduplicate_names(
        *(platform for job in jobs for platform in job.platforms)
    )

    def run_job(job: _UsageJob, buffered_df: DataFrame, step_range: TimeRange) -> None:
        for validity_range, configs in registry.during(step_range):
            version_grid = replace(grid, span=step_range.within(validity_range))
            registered_df = filter_by_platform(
                buffered_df.filter(recipe_metric_filter(job.recipes)),
                configs,
                *job.platforms,
            )
            blocks_df = collect_blocks(
                assign_blocks(
                    registered_df, version_grid, lookback_micros_expr(job.recipes, grid)
                )
            )
            job.table.upsert(
                job.to_rows(
                    compute_block_measures(blocks_df, job.recipes, version_grid)
                )
            )

    def write_usage(
        buffered_df: DataFrame, step_range: TimeRange, _batch_id: int
    ) -> None:
        run_concurrently(
            buffered_df.sparkSession,
            *(partial(run_job, job, buffered_df, step_range) for job in jobs),
        )
        for table in dict.fromkeys(job.table for job in jobs):
            table.tidy(step_range, options.upkeep)

    flag_samples = partial(mark_wanted, recipes=recipes, platforms=platforms)
    lookback_expr = f"IF({recipe_metric_filter(recipes)}, {lookback_micros_expr(recipes, grid)}, 0L)"
    return _for_each_finalized_span(
        samples,
        flag_samples,
        grid,
        lookback_expr,
        max_lookback_seconds(recipes, grid),
        options,
        write_usage,
    )


def _for_each_finalized_span(
    samples: DataFrame,
    flag_samples: Callable[[DataFrame], DataFrame],
    grid: Grid,
    lookback_expr: str,
    history_seconds: float,
    options: StreamOptions,
    span_handler: Callable[[DataFrame, TimeRange, int], None],
) -> StreamingQuery:
    """Call ``span_handler`` with each batch's range of finalized steps and the on-time samples in their lookback.

    ``flag_samples`` adds the ``wanted`` column. ``lookback_expr`` gives each sample's lookback in microseconds, at most
    ``history_seconds`` long. Steps are finalized in order and only once, so the ranges never overlap.
    """
    source = Arrivals.of("metric_samples", samples, options)
    backlog = Backlog(samples.sparkSession, options.checkpoint)
    on_time_expr = is_on_time(options)
    in_span_expr = grid.span.widened(before=history_seconds).holds("ts")
    step_arrivals_df = assign_blocks(
        samples.filter(on_time_expr), replace(grid, steps_per_block=1), lookback_expr
    ).select("block", "received_at")
    finalized_df = aggregate_until_finalized(
        step_arrivals_df, ["block"], "block", source, options, samples="count(*)"
    )

    def buffer_samples(batch_df: DataFrame) -> DataFrame:
        return backlog.add(
            assign(
                flag_samples(batch_df),
                wanted=f"{on_time_expr} AND {in_span_expr} AND wanted",
            )
        )

    def process_finalized_steps(steps_df: DataFrame, batch_id: int) -> None:
        first_step, last_step = steps_df.selectExpr("min(block)", "max(block)").first()
        cutoff_micros = first_step - round(history_seconds * MICROS_PER_SECOND)
        backlog.forget(cutoff_micros)
        span_handler(
            backlog.read(cutoff_micros, last_step),
            TimeRange.covering(first_step, last_step),
            batch_id,
        )

    return for_each_finalized_batch(
        finalized_df, [source], options, process_finalized_steps, buffer_samples
    )


def _aggregate_lateness_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy("cluster_name", "ts").agg(
        *named(
            accepted="sum(accepted)",
            too_late="sum(too_late)",
            max_delay_seconds="max(max_delay_seconds)",
        )
    )
