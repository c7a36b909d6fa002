"""Dashboard queries over merged points, such as those returned by ``UsageTable.read``."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import assign, literal, named, case_when
from fleetmeter.functions.times import ALL_TIME, HOUR, TimeRange, bucket_start
from fleetmeter.operators.buckets import bucket_means, fill_null_buckets
from fleetmeter.operators.joins import union_all
from fleetmeter.operators.merge import deduplicate_by_order
from fleetmeter.operators.ordered import find_episodes, over
from fleetmeter.operators.selection import TagSelection, select_points
from fleetmeter.schemas import FUNCTIONS, UsageLayout

DEFAULT_RANGE_SECONDS = HOUR

# Thresholds at which panels turn red. CPU usage is a fraction, so its gauge only turns red with a lower threshold.
CPU_ALERT_THRESHOLD = 100
MEMORY_ALERT_THRESHOLD = 80

CPU_MODES = {
    "avg_cpu_user": "User",
    "avg_cpu_system": "System",
    "avg_cpu_idle": "Idle",
    "avg_cpu_iowait": "Iowait",
}
RESOURCE_PANELS = {
    "avg_memory_usage_percent": "memory",
    "disk_read_iops": "read_iops",
    "disk_write_iops": "write_iops",
    "disk_writes_bytes": "write_bytes",
    "avg_power_consumption": "power",
}
GAUGE_FIELD = "avg_cpu_user"
FUNCTION_PANELS = {
    "success_invocations": "invocations",
    "error_500_invocations": "errors",
    "error_502_invocations": "errors",
    "average_execution_time": "latency",
    "percentile_90_exec_time": "latency",
    "cold_starts": "cold_starts",
    "replicas": "replicas",
    "pods_cpu_sum": "cpu",
    "pods_mem_sum_bytes": "memory",
}


@dataclass(frozen=True)
class View:
    """User-selected dashboard settings: time range, bucket width and filter patterns per tag.

    Panels that show empty buckets require a ``span`` bounded on both ends.
    """

    span: TimeRange = ALL_TIME
    bucket_seconds: float = 300
    tags: TagSelection = field(default_factory=dict)

    def means(
        self,
        points_df: DataFrame,
        fields: Sequence[str],
        by: Sequence[str],
        **extra_aggs: str,
    ) -> DataFrame:
        """Compute per-bucket means of the points that match this view's filters."""
        return bucket_means(
            select_points(points_df, self.span, self.tags),
            fields,
            by,
            self.bucket_seconds,
            **extra_aggs,
        )

    def with_gaps(self, means_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add a null-valued row for every empty bucket in this view's time range."""
        return fill_null_buckets(means_df, by, self.bucket_seconds, self.span)


def bucket_mean(
    points_df: DataFrame, field_name: str, by: Sequence[str], view: View
) -> DataFrame:
    """Compute a field's mean ``value`` and ``point_count`` per tag and bucket, ordered by series and time."""
    means_df = view.means(points_df, [field_name], by, point_count="count(*)")
    return means_df.withColumnRenamed(field_name, "value").orderBy(*by, "bucket")


def field_panel(
    points_df: DataFrame, field_name: str, by: Sequence[str], view: View
) -> DataFrame:
    """Compute a field's mean ``value`` per tag for every bucket in the view, with nulls for empty buckets."""
    return view.with_gaps(
        view.means(points_df, [field_name], by), by
    ).withColumnRenamed(field_name, "value")


def cpu_gauge(
    system: DataFrame, view: View, threshold: float = CPU_ALERT_THRESHOLD
) -> DataFrame:
    """Return each cluster's latest bucket with user CPU data, including its mean ``value`` and colour ``band``."""
    means_df = view.means(system, [GAUGE_FIELD], ["cluster_name"]).withColumnRenamed(
        GAUGE_FIELD, "value"
    )
    latest_df = deduplicate_by_order(means_df, ["cluster_name"], ["bucket"])
    return assign(latest_df, band=f"IF(value >= {threshold}D, 'red', 'green')")


def cpu_mode_panel(system: DataFrame, view: View) -> DataFrame:
    """Return one series per cluster and CPU mode, named ``CPU-<mode>-<cluster>``."""
    series_df = assign(
        _field_series(system, list(CPU_MODES), view), mode=_map_field_names(CPU_MODES)
    )
    name_expr = "concat('CPU-', mode, '-', cluster_name) AS series_name"
    return series_df.selectExpr("cluster_name", "mode", "bucket", name_expr, "value")


def resource_panels(system: DataFrame, view: View) -> DataFrame:
    """Compute mean memory, disk and power metrics per cluster and bucket, with one column per panel."""
    return view.with_gaps(
        view.means(system, list(RESOURCE_PANELS), ["cluster_name"]), ["cluster_name"]
    )


def refresh(system: DataFrame, view: View) -> DataFrame:
    """Compute all infrastructure dashboard data: one ``value`` per ``panel``, cluster, ``field`` and bucket."""
    panel_by_field = {**dict.fromkeys(CPU_MODES, "cpu"), **RESOURCE_PANELS}
    last_non_null_bucket = (
        f"max(IF(value IS NULL, NULL, bucket)) {over(['cluster_name', 'field'])}"
    )
    series_df = assign(
        _field_series(system, list(panel_by_field), view),
        last_valued=last_non_null_bucket,
    )
    gauge_expr = f"IF(field = '{GAUGE_FIELD}' AND bucket = last_valued, 'gauge', NULL)"
    panel_expr = f"explode(array_compact(array({_map_field_names(panel_by_field)}, {gauge_expr}))) AS panel"
    return series_df.selectExpr(panel_expr, "cluster_name", "field", "bucket", "value")


def refresh_functions(functions: DataFrame, view: View) -> DataFrame:
    """Compute all functions dashboard data: one ``value`` per ``panel``, function, ``field`` and bucket."""
    series_df = _field_series(functions, list(FUNCTION_PANELS), view, FUNCTIONS.tags)
    return series_df.selectExpr(
        f"{_map_field_names(FUNCTION_PANELS)} AS panel",
        *FUNCTIONS.tags,
        "field",
        "bucket",
        "value",
    )


def tag_values(
    dfs: Sequence[DataFrame], tags: Sequence[str], time_range: TimeRange
) -> DataFrame:
    """Return filter dropdown options: each ``tag_key``'s distinct non-empty ``tag_value`` in range in any input."""
    tag_dfs = [
        select_points(df, time_range).unpivot(
            [], [tag for tag in tags if tag in df.columns], "tag_key", "tag_value"
        )
        for df in dfs
        if set(tags) & set(df.columns)
    ]
    return union_all(tag_dfs).filter("tag_value != ''").distinct()


def downsample(
    points_df: DataFrame, layout: UsageLayout, bucket_seconds: float = HOUR
) -> DataFrame:
    """Compute count, sum, min, max and mean per series, bucket and field.

    The count and sum can be re-aggregated to derive means for coarser buckets.
    """
    agg_functions = {
        "point_count": "count",
        "total": "sum",
        "minimum": "min",
        "maximum": "max",
    }
    long_df = points_df.unpivot(
        list(layout.key), list(layout.fields), "field", "value"
    ).filter("value IS NOT NULL")
    grouped = long_df.groupBy(
        *layout.tags, *named(bucket=bucket_start("ts", bucket_seconds)), "field"
    )
    summary_df = grouped.agg(
        *named(
            **{name: f"{function}(value)" for name, function in agg_functions.items()}
        )
    )
    return assign(summary_df, mean="total / point_count")


def memory_episodes(
    system: DataFrame, threshold: float = MEMORY_ALERT_THRESHOLD, max_pause: float = 300
) -> DataFrame:
    """Find the intervals in which a cluster's memory usage stayed at or above the threshold."""
    return find_episodes(
        system, ["cluster_name"], "avg_memory_usage_percent", threshold, max_pause
    )


def _field_series(
    points_df: DataFrame,
    fields: list[str],
    view: View,
    by: Sequence[str] = ("cluster_name",),
) -> DataFrame:
    means_df = view.means(points_df, fields, by).unpivot(
        [*by, "bucket"], fields, "field", "value"
    )
    return view.with_gaps(means_df.filter("value IS NOT NULL"), [*by, "field"])


def _map_field_names(mapping: dict[str, str]) -> str:
    return case_when(
        "field", {field_name: literal(name) for field_name, name in mapping.items()}
    )
