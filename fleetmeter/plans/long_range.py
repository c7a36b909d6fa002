"""Dashboard panels for arbitrary time ranges, with the bucket width derived from the range length."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import named, is_in
from fleetmeter.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    TimeRange,
    bucket_start,
    floor_time,
    to_micros,
)
from fleetmeter.operators.buckets import fill_null_buckets
from fleetmeter.operators.joins import union_all
from fleetmeter.operators.selection import TagSelection, select_points
from fleetmeter.plans.dashboard import CPU_MODES, RESOURCE_PANELS

BUCKET_WIDTHS = (MINUTE, 5 * MINUTE, 15 * MINUTE, HOUR, 6 * HOUR, DAY)
MAX_BUCKETS = 300

# Fields from each usage table shown on the long-range dashboard.
INFRASTRUCTURE_FIELDS = (*CPU_MODES, *RESOURCE_PANELS)
FUNCTION_FIELDS = ("pods_cpu_sum",)

_SERIES_KEYS = ["cluster_name", "field"]


@dataclass(frozen=True)
class History:
    """Selected fields of a usage table, with readers for its merged points and hourly statistics by time range."""

    fields: Sequence[str]
    points: Callable[[TimeRange], DataFrame]
    hours: Callable[[TimeRange], DataFrame]


def choose_bucket_width(span: TimeRange, max_buckets: int = MAX_BUCKETS) -> int:
    """Return the smallest standard width in seconds that covers the range in ``max_buckets``, capped at one day."""
    duration_micros = to_micros(span.end) - to_micros(span.start)
    return next(
        (
            width
            for width in BUCKET_WIDTHS
            if timedelta(seconds=width) * max_buckets >= duration_micros * MICROSECOND
        ),
        DAY,
    )


def long_range_panels(
    sources: Sequence[History],
    span: TimeRange,
    max_buckets: int = MAX_BUCKETS,
    tags: TagSelection | None = None,
) -> DataFrame:
    """Compute the mean ``value`` and ``point_count`` per cluster, field and bucket (null and 0 for empty buckets).

    For buckets of an hour or more, full hours within the range are read from the hourly statistics, which must be
    up to date. Only the partial hours at each end are read from points. All points are weighted equally in both
    cases. Each tag filter applies only to tables that have that tag.
    """
    width = choose_bucket_width(span, max_buckets)
    full_hours_start = floor_time(span.start - MICROSECOND, HOUR) + timedelta(hours=1)
    full_hours_end = floor_time(span.end + MICROSECOND, HOUR)
    point_ranges, hourly_ranges = [span], []
    if width % HOUR == 0 and full_hours_start < full_hours_end:
        hourly_ranges = [TimeRange(full_hours_start, full_hours_end - MICROSECOND)]
        partial_hours = (span.start, full_hours_start - MICROSECOND), (
            full_hours_end,
            span.end,
        )
        point_ranges = [
            TimeRange(start, end)
            for start, end in partial_hours
            if to_micros(start) <= to_micros(end)
        ]

    def filter_by_tags(df: DataFrame) -> DataFrame:
        return select_points(
            df,
            tags={
                tag: selection
                for tag, selection in (tags or {}).items()
                if tag in df.columns
            },
        )

    dfs = []
    for source in sources:
        for point_range in point_ranges:
            points = filter_by_tags(source.points(point_range))
            unpivoted = points.unpivot(
                ["cluster_name", "ts"], list(source.fields), "field", "total"
            )
            dfs.append(
                unpivoted.filter("total IS NOT NULL").selectExpr(
                    "*", "1L AS point_count"
                )
            )
        for hourly_range in hourly_ranges:
            hourly_stats = filter_by_tags(source.hours(hourly_range)).filter(
                is_in("field", source.fields)
            )
            dfs.append(
                hourly_stats.selectExpr(
                    *_SERIES_KEYS, "bucket AS ts", "total", "point_count"
                )
            )

    buckets = union_all(dfs).groupBy(
        *_SERIES_KEYS, *named(bucket=bucket_start("ts", width))
    )
    means = buckets.agg(
        *named(value="sum(total) / sum(point_count)", point_count="sum(point_count)")
    )
    return fill_null_buckets(means, _SERIES_KEYS, width, span).selectExpr(
        *_SERIES_KEYS,
        "bucket",
        f"{width}L AS bucket_seconds",
        "value",
        "coalesce(point_count, 0L) AS point_count",
    )
