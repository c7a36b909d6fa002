"""Google Cloud Functions: align integer and distribution points and build usage rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import LABEL_SET, label, series_key
from fleetmeter.functions.naming import GCF
from fleetmeter.functions.numbers import NANOS_PER_SECOND, parse_number, weighted_mean
from fleetmeter.functions.sql import assign, named
from fleetmeter.functions.times import (
    ALL_TIME,
    MINUTE,
    TimeRange,
    bucket_start,
    micros_literal,
)
from fleetmeter.operators.align import Rollup, align_inner, rollup, rollup_sum
from fleetmeter.operators.grid import with_labels
from fleetmeter.operators.selection import select_periods
from fleetmeter.plans.usage import CLUSTER_SCOPE, finalize_usage
from fleetmeter.sources.responses import POLL_KEYS

SERIES_KEYS = ("cluster_name", "function_name", "region", "metric")
POINT_COLUMNS = (
    *SERIES_KEYS,
    "label_set",
    "ts",
    "int_value",
    "dist_count",
    "dist_mean",
)

_HAS_FUNCTION_AND_REGION = "function_name IS NOT NULL AND region IS NOT NULL"


def _rollup_weighted_mean(source: str) -> Rollup:
    return Rollup(
        source, weighted_mean("dist_mean", "dist_count", where=f"field = '{source}'")
    )


_ROLLUPS = {
    "success_invocations": rollup_sum("execution_times", "dist_count"),
    "average_execution_time": _rollup_weighted_mean("execution_times").per(
        NANOS_PER_SECOND
    ),
    "pods_mem_limits": rollup("execution_times", "max(memory)"),
    "pods_mem_sum_bytes": _rollup_weighted_mean("user_memory_bytes"),
    "replicas": rollup_sum("active_instances", "int_value"),
    "pods_network_transmit_bytes": rollup_sum("network_egress", "int_value"),
}


def filter_valid_points(points_df: DataFrame) -> DataFrame:
    """Keep raw points that have a function name and region, and add a normalized ``label_set`` for comparisons."""
    return assign(points_df.filter(_HAS_FUNCTION_AND_REGION), label_set=LABEL_SET)


def deduplicate_points(points_df: DataFrame) -> DataFrame:
    """Return the valid raw points with duplicate deliveries removed, ignoring label order."""
    return filter_valid_points(points_df).select(*POINT_COLUMNS).distinct()


def align_sum(points_df: DataFrame, period: float = MINUTE) -> DataFrame:
    """Sum integer values and merge distributions per series and period. The points must already be deduplicated."""
    grouped = assign(points_df, ts=bucket_start("ts", period)).groupBy(
        *SERIES_KEYS, "label_set", "ts"
    )
    aggregated_df = grouped.agg(
        *named(
            int_value="try_sum(int_value)",
            dist_count="try_sum(dist_count)",
            dist_mean=weighted_mean("dist_mean", "dist_count"),
        )
    )
    key_expr = f"{series_key('label_set')} AS series_key"
    return aggregated_df.selectExpr(
        *SERIES_KEYS, key_expr, "ts", "int_value", "dist_count", "dist_mean"
    )


def polled_usage(points_df: DataFrame) -> DataFrame:
    """Build function usage rows for each poll from its parsed points.

    For a function in multiple regions, keep the row whose region sorts last.
    """
    measures_df = _normalize_to_period_start(
        points_df.filter(_HAS_FUNCTION_AND_REGION), MINUTE
    )
    return finalize_usage(
        _align_complete_rows(measures_df, POLL_KEYS), GCF, POLL_KEYS, prefer=["region"]
    )


def observed_usage(
    points_df: DataFrame, time_range: TimeRange = ALL_TIME, period: float = MINUTE
) -> DataFrame:
    """Build usage rows from raw points, one per function, region and period starting in ``time_range``."""
    in_range_df = points_df.filter(time_range.widened(after=2 * period).holds("ts"))
    labelled_df = assign(
        with_labels(deduplicate_points(in_range_df)),
        field="metric",
        memory=parse_number(label("memory")),
    )
    measures_df = assign(
        select_periods(
            _normalize_to_period_start(labelled_df, period), time_range, period
        ),
        ts=bucket_start("ts", period),
    )
    return finalize_usage(
        _align_complete_rows(measures_df, CLUSTER_SCOPE),
        GCF,
        [*CLUSTER_SCOPE, "region"],
    )


def _normalize_to_period_start(points_df: DataFrame, period: float) -> DataFrame:
    """Shift ``active_instances`` timestamps from the end of the period to its start, to match the other metrics."""
    period_start = f"IF(field = 'active_instances', timestamp_micros(unix_micros(ts) - {micros_literal(period)}), ts)"
    return assign(points_df, ts=period_start)


def _align_complete_rows(measures_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    renamed_df = measures_df.withColumnRenamed("function_name", "raw_name")
    return align_inner(
        renamed_df, [*scope, "raw_name", "region", "ts"], _ROLLUPS, scope
    )
