"""Streaming per-minute statistics for the cloud platforms. State holds only the minutes that are still open."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import MINUTE, micros_literal
from fleetmeter.operators.joins import union_all
from fleetmeter.plans import aws, gcf
from fleetmeter.session import run_concurrently
from fleetmeter.sinks.tables import BatchTable
from fleetmeter.sinks.warehouse import Quarantine
from fleetmeter.sources.cloudwatch import (
    IS_REPORT,
    LOGS_BODY_FORMAT,
    REPORT_VALUE_FIELDS,
)
from fleetmeter.sources.responses import (
    IS_REJECTED,
    REJECTED_COLUMNS,
    parse_deliveries,
    union_responses,
)
from fleetmeter.streaming.clock import (
    Arrivals,
    deduplicate_until_finalized,
    for_each_finalized_batch,
)
from fleetmeter.streaming.runtime import StreamOptions

_SORT_COLUMNS = ("ts", "cluster_name", "function_name")
_LAMBDA_MINUTE_TYPES = {
    "cluster_name": "string",
    "function_name": "string",
    "ts": "timestamp",
    **dict.fromkeys(aws.METRIC_FIELDS, "double"),
}


class LogJoinTables:
    """Output tables of ``start_lambda_log_join``: the joined ``minutes`` and a ``quarantine`` for log responses."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        types = {**_LAMBDA_MINUTE_TYPES, **dict.fromkeys(REPORT_VALUE_FIELDS, "double")}
        self.minutes = BatchTable(spark, f"{root}/minutes", types, _SORT_COLUMNS)
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def leftovers(self) -> list[str]:
        """Return the directories created by other runs that new readers no longer use."""
        return [*self.minutes.leftovers(), *self.quarantine.leftovers()]


def lambda_minutes_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of ``start_lambda_minutes``."""
    return BatchTable(spark, path, _LAMBDA_MINUTE_TYPES, _SORT_COLUMNS)


def gcf_minutes_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of ``start_gcf_minutes``."""
    value_types = {
        "ts": "timestamp",
        "int_value": "bigint",
        "dist_count": "bigint",
        "dist_mean": "double",
    }
    return BatchTable(
        spark,
        path,
        {**dict.fromkeys((*gcf.SERIES_KEYS, "series_key"), "string"), **value_types},
        _SORT_COLUMNS,
    )


def start_lambda_minutes(
    observations: DataFrame,
    table: BatchTable,
    options: StreamOptions,
    period: float = MINUTE,
) -> StreamingQuery:
    """Write the invocations, concurrency and durations of every AWS function for each finalized period."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(aws.period_statistics(batch_df, period), batch_id, options.upkeep)

    source = Arrivals.of("lambda_observations", observations, options)
    return for_each_finalized_batch(
        _finalized_observations(source, period, options), [source], options, write_batch
    )


def start_gcf_minutes(
    points: DataFrame, table: BatchTable, options: StreamOptions, period: float = MINUTE
) -> StreamingQuery:
    """Write the sums and merged distributions of every GCF series for each finalized period."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(gcf.align_sum(batch_df, period), batch_id, options.upkeep)

    source = Arrivals.of("gcf_points", points, options)
    finalized_df = deduplicate_until_finalized(
        gcf.filter_valid_points(points), gcf.POINT_COLUMNS, period, source, options
    )
    return for_each_finalized_batch(finalized_df, [source], options, write_batch)


def start_lambda_log_join(
    observations: DataFrame,
    log_responses: DataFrame,
    tables: LogJoinTables,
    options: StreamOptions,
    period: float = MINUTE,
) -> StreamingQuery:
    """Write the inner join of each AWS function's metrics and log means for each finalized period.

    Both streams share the slower stream's watermark, so the two sides of a period are finalized and joined in the same
    batch. Every log poll advances the watermark, including failed and empty polls. After a restart, the watermark
    advances again once both sides have received a row or a heartbeat is sent.

    Each log body is parsed only once: rejected responses pass through the state store alongside the reports, and are
    quarantined as soon as the watermark has passed their period.
    """
    observation_source = Arrivals.of("lambda_observations", observations, options)
    log_source = Arrivals.of(LOGS_BODY_FORMAT.source, log_responses, options)
    log_records_df = _extract_reports_and_rejections(log_responses, options)
    join_sides = {
        "observation": _finalized_observations(observation_source, period, options),
        "log": deduplicate_until_finalized(
            log_records_df,
            [*aws.REPORT_COLUMNS, "rejected"],
            period,
            log_source,
            options,
        ),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = aws.period_statistics(
            batch_df.filter("side = 'observation'"), period
        )
        log_means_df = aws.resample_mean(
            batch_df.filter("side = 'log' AND rejected IS NULL"), period=period
        )
        rejected_df = batch_df.filter("rejected IS NOT NULL").select("rejected.*")
        run_concurrently(
            batch_df.sparkSession,
            lambda: tables.minutes.write(
                metrics_df.join(log_means_df, list(aws.FUNCTION_PERIOD_KEYS)),
                batch_id,
                options.upkeep,
            ),
            lambda: tables.quarantine.add_batch(rejected_df, options.upkeep),
        )

    combined_df = union_all(
        assign(df, side=f"'{name}'") for name, df in join_sides.items()
    )
    return for_each_finalized_batch(
        combined_df, [observation_source, log_source], options, write_batch
    )


def _finalized_observations(
    source: Arrivals, period: float, options: StreamOptions
) -> DataFrame:
    return deduplicate_until_finalized(
        aws.filter_valid_observations(source.rows),
        aws.OBSERVATION_COLUMNS,
        period,
        source,
        options,
    )


def _extract_reports_and_rejections(
    log_responses: DataFrame, options: StreamOptions
) -> DataFrame:
    """Return one row per report and per ``rejected`` response. Rejections get the earliest on-time ``ts``."""
    parsed_df = parse_deliveries(
        union_responses(lambda _: log_responses, [LOGS_BODY_FORMAT.source]),
        LOGS_BODY_FORMAT,
    )
    rejected_expr = (
        f"IF({IS_REJECTED}, struct({', '.join(REJECTED_COLUMNS)}), NULL) AS rejected"
    )
    metadata_columns = ("cluster_name", "function_name", "polled_at")
    lines_df = parsed_df.selectExpr(
        *metadata_columns,
        rejected_expr,
        f"explode_outer({LOGS_BODY_FORMAT.column}) AS line",
    )
    records_df = lines_df.filter(f"rejected IS NOT NULL OR {IS_REPORT}").select(
        *metadata_columns, "rejected", "line.*"
    )
    earliest_ts = f"timestamp_micros(unix_micros(polled_at) - {micros_literal(options.horizon_seconds)})"
    return assign(records_df, ts=f"coalesce(ts, {earliest_ts})")
