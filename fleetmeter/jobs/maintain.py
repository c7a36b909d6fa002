"""Maintenance jobs for the usage tables: apply write logs, publish and downsample."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.times import ALL_TIME, HOUR, TimeRange
from fleetmeter.jobs.retention import ExpiredHourlyStats, merge_statistics
from fleetmeter.operators.joins import union_all
from fleetmeter.plans.dashboard import downsample
from fleetmeter.schemas import FUNCTIONS, UsageLayout
from fleetmeter.sinks.tables import DatedTable
from fleetmeter.sinks.usage_table import UsageTable

_HOURLY_TYPES = {
    "bucket": "timestamp",
    "field": "string",
    "point_count": "bigint",
    **dict.fromkeys(("total", "minimum", "maximum", "mean"), "double"),
}


def apply_write_log(write_log: DataFrame, table: UsageTable) -> None:
    """Apply a log of agent writes to a new or existing table. An empty log is a no-op."""
    table.append(write_log.drop("written_at"))


def publish_points(
    table: UsageTable,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Overwrite date partitions of a plain Parquet copy with one row per point, for tools that cannot merge on read."""
    date_range = TimeRange.of_days(first_day, last_day)
    DatedTable(table.spark, path, table.layout.types, order=table.layout.key).replace(
        table.read(date_range), date_range
    )


def get_hourly_table(
    spark: SparkSession, path: str, layout: UsageLayout = FUNCTIONS
) -> DatedTable:
    """Return the hourly rollup table that ``roll_up_hours`` maintains for a usage table."""
    column_types = {**dict.fromkeys(layout.tags, "string"), **_HOURLY_TYPES}
    return DatedTable(
        spark, path, column_types, time="bucket", order=["field"], hourly=True
    )


def roll_up_hours(
    points: DataFrame,
    hourly_table: DatedTable,
    span: TimeRange = ALL_TIME,
    layout: UsageLayout = FUNCTIONS,
) -> None:
    """Recompute the statistics of merged points for every hour overlapping ``span``, including hours that are now empty."""
    hourly_table.replace(
        downsample(points.filter(span.whole(HOUR).holds("ts")), layout, HOUR), span
    )


def roll_up_table(
    usage_table: UsageTable, hourly_table: DatedTable, span: TimeRange = ALL_TIME
) -> None:
    """Like ``roll_up_hours``, but read from a stored table and include the statistics of its expired points."""
    hour_span = span.whole(HOUR)
    stats_df = union_all(
        [
            downsample(usage_table.read(hour_span), usage_table.layout, HOUR),
            ExpiredHourlyStats(usage_table).read(hour_span),
        ]
    )
    hourly_table.replace(merge_statistics(stats_df, usage_table.layout), span)
