"""Apply a retention period to the usage tables: expired points are rolled up into hourly statistics and removed."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import named
from fleetmeter.functions.times import (
    ALL_TIME,
    HOUR,
    MICROSECOND,
    TimeRange,
    bucket_start,
    floor_time,
    to_micros,
)
from fleetmeter.operators.joins import union_all
from fleetmeter.plans.dashboard import downsample
from fleetmeter.schemas import UsageLayout
from fleetmeter.session import truncate_lineage, run_concurrently
from fleetmeter.sinks.tables import DatedTable
from fleetmeter.sinks.usage_table import UsageTable

_STATISTICS_TYPES = {
    "point_count": "bigint",
    "total": "double",
    "minimum": "double",
    "maximum": "double",
}
_EXPIRY_MANIFEST_TYPES = {"ts": "timestamp", "counted_fields": "bigint"}


class ExpiredHourlyStats:
    """Hourly statistics of the points that have expired from a usage table.

    Each run atomically appends one part per affected hour. Alongside the statistics, a part stores a manifest of a few
    bytes per point: a bitmask of the fields that were counted, without their values. This makes appends idempotent,
    so a value replayed after an interrupted run or a reloaded log is never double-counted.
    """

    def __init__(self, table: UsageTable) -> None:
        self.layout = table.layout
        column_types = {
            **dict.fromkeys((*self.layout.tags, "field"), "string"),
            "bucket": "timestamp",
            **_STATISTICS_TYPES,
        }
        path = f"{table.path}/_meta/expired"
        sort_cols = ["field", *self.layout.key]
        self._table = DatedTable(
            table.spark,
            path,
            {**column_types, **_EXPIRY_MANIFEST_TYPES},
            time="bucket",
            order=sort_cols,
            hourly=True,
        )

    def read(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return the statistics of the hours that start in ``span``, combined with ``merge_statistics``."""
        return merge_statistics(
            self._table.read(span).filter("field IS NOT NULL"), self.layout
        )

    def absorb(self, points: DataFrame) -> None:
        """Add merged points to the statistics, skipping any field already counted for the same point."""
        layout = self.layout
        points = truncate_lineage(points)
        field_masks = {
            field: f"{1 << position}L" for position, field in enumerate(layout.fields)
        }
        manifest_df = self._table.read_all(
            self._table.spans_of(points.selectExpr("ts AS bucket"))
        ).filter("field IS NULL")
        counted_df = manifest_df.groupBy(*layout.key).agg(
            *named(counted_fields="bit_or(counted_fields)")
        )
        uncounted_exprs = (
            f"IF(counted_fields & {mask} != 0, NULL, {field}) AS {field}"
            for field, mask in field_masks.items()
        )
        uncounted_df = points.join(counted_df, list(layout.key), "left").selectExpr(
            *layout.key, *uncounted_exprs
        )
        bitmask_expr = " + ".join(
            f"IF({field} IS NULL, 0L, {mask})" for field, mask in field_masks.items()
        )
        new_manifest_df = uncounted_df.selectExpr(
            *layout.key,
            f"{bucket_start('ts', HOUR)} AS bucket",
            f"{bitmask_expr} AS counted_fields",
        )
        self._table.append(
            union_all(
                [
                    downsample(uncounted_df, layout, HOUR),
                    new_manifest_df.filter("counted_fields != 0"),
                ]
            )
        )


def merge_statistics(stats_df: DataFrame, layout: UsageLayout) -> DataFrame:
    """Combine partial statistics of disjoint points into one row per tags, ``bucket`` and ``field``, with the ``mean``."""
    return stats_df.groupBy(*layout.tags, "bucket", "field").agg(
        *named(
            point_count="sum(point_count)",
            total="sum(total)",
            minimum="min(minimum)",
            maximum="max(maximum)",
            mean="sum(total) / sum(point_count)",
        )
    )


def expire_points(
    tables: Sequence[UsageTable], retention_seconds: float, now: datetime | None = None
) -> datetime:
    """Move points older than the cutoff into each table's ``ExpiredHourlyStats``, and return the cutoff.

    The cutoff is the latest timestamp across all tables minus the retention period, floored to the hour. Pass ``now``
    to stop a future-dated point from advancing it. Concurrent writes are safe, but only one job may expire a table at
    a time.

    Whole hours are dropped, so no file is rewritten. Files created by the current run of the program are deleted;
    files from earlier runs are never read again and are listed by ``UsageTable.leftovers``.
    """
    if retention_seconds < 0:
        raise ValueError(
            f"the retention period must not be negative, got {retention_seconds}"
        )
    latest_ts = max(table.newest_time() for table in tables)
    cutoff = floor_time(
        min(latest_ts, now or latest_ts, key=to_micros)
        - timedelta(seconds=retention_seconds),
        HOUR,
    )
    expired_range = TimeRange(datetime.min.replace(tzinfo=UTC), cutoff - MICROSECOND)
    run_concurrently(
        tables[0].spark,
        *(partial(_expire_table_points, table, expired_range) for table in tables),
    )
    return cutoff


def read_history(table: UsageTable) -> DataFrame:
    """Return a table's full history, with each value in one tier: ``hour`` statistics if expired, otherwise ``point``."""
    layout = table.layout
    hourly_df = (
        ExpiredHourlyStats(table)
        .read()
        .selectExpr(
            *layout.tags, "field", "bucket AS ts", "'hour' AS tier", *_STATISTICS_TYPES
        )
    )
    unpivoted_df = (
        table.read()
        .unpivot(list(layout.key), list(layout.fields), "field", "total")
        .filter("total IS NOT NULL")
    )
    points_df = unpivoted_df.selectExpr(
        "*",
        "'point' AS tier",
        "1L AS point_count",
        "total AS minimum",
        "total AS maximum",
    )
    return union_all([hourly_df, points_df])


def _expire_table_points(table: UsageTable, old: TimeRange) -> None:
    # List the parts before reading them, so that a concurrently added part is not retired without being counted.
    if parts := table.stored_parts(old):
        ExpiredHourlyStats(table).absorb(table.read(old))
    table.retire(parts, old)
    table.free(grace_seconds=0)
