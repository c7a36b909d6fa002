"""Tests for poll, panel and report queries on small datasets with hand-calculated results."""

import pytest

from fleetmeter.functions.times import DAY, HOUR, TimeRange
from fleetmeter.jobs.maintain import get_hourly_table, roll_up_hours
from fleetmeter.operators.buckets import fill_null_buckets
from fleetmeter.plans.long_range import History, choose_bucket_width, long_range_panels
from fleetmeter.queries.catalog import QUERIES
from tests.builders import (
    CLUSTERS,
    at,
    create_df,
    write_input_tables,
    log_report_fields,
    log_response,
    response,
    system_response,
    values,
    write,
)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a catalog query against the given input tables."""
    return lambda name, **tables: QUERIES[name](
        spark, write_input_tables(tmp_path, cluster_configs=CLUSTERS, **tables)
    )


def gcf_response(poll_id: int, field: str, *points: tuple) -> dict:
    """Build a GCF response with one time series per (region, seconds, memory, count[, mean]) point.

    The value is a distribution if a mean is given, and an integer otherwise.
    """

    def build_series(region, seconds, memory, count, mean=None):
        value = (
            {"int64_value": count}
            if mean is None
            else {"distribution_value": {"count": count, "mean": mean}}
        )
        return {
            "resource": {"labels": {"function_name": "my-fn", "region": region}},
            "metric": {"labels": {"memory": memory}},
            "points": [
                {"interval": {"start_time": at(seconds).isoformat()}, "value": value}
            ],
        }

    return response(
        "gcf",
        poll_id,
        {"time_series": [build_series(*point) for point in points]},
        field=field,
    )


def test_gcf_usage_merges_series_keeps_max_region_and_applies_revisions(query):
    durations = (
        ("west", 0, "128", 1, 4e9),
        ("west", 0, "256", 3, 2e9),
        ("east", 0, "512", 9, 9e9),
        ("west", 60, "1", 1, 1),
    )
    responses = [
        gcf_response(1, "execution_times", *durations),
        gcf_response(
            1,
            "user_memory_bytes",
            ("west", 0, "", 1, 10),
            ("west", 0, "", 3, 50),
            ("east", 0, "", 1, 1),
        ),
        gcf_response(
            1,
            "active_instances",
            ("west", 60, "", 2),
            ("west", 60, "", 3),
            ("east", 60, "", 1),
        ),
        gcf_response(1, "network_egress", ("west", 0, "", 700), ("east", 0, "", 1)),
        gcf_response(2, "network_egress", ("west", 0, "", 600)),
    ]
    rows = values(query("gcf_function_usage", gcf_payloads=responses))
    assert rows == [
        ("gcf", "myfn", 0, "west", "function_usage", 4, 2.5, 256, 40, 5, 600)
    ]


def test_gcf_stream_drops_duplicate_and_late_points_and_aggregates_by_minute(query):
    def build_point(seconds, count, mean, delay=1):
        return (
            "gcf",
            "f",
            "west",
            "execution_times",
            {"memory": "128"},
            seconds,
            None,
            count,
            mean,
            seconds + delay,
        )

    points = [
        build_point(0, 1, 4),
        build_point(0, 1, 4, delay=300),
        build_point(59, 3, 2),
        build_point(30, 9, 9, delay=301),
        build_point(60, 5, 7),
    ]
    minutes_df = query("stream_gcf_minutes", gcf_points=points)
    assert values(minutes_df, "ts", "dist_count", "dist_mean") == [
        (0, 4, 2.5),
        (60, 5, 7),
    ]


def test_stack_system_series_keeps_only_labels_shared_by_all_series_in_openfaas_response(
    query,
):
    series = ({"instance": "n", "cpu": "0", "mode": "user"}, {0: 1}), (
        {"mode": "idle"},
        {0: 2},
    )
    responses = [
        system_response(cluster, 1, "avg_cpu_user", *series)
        for cluster in ("faas", "whisk")
    ]
    points_df = query("stack_system_series", range_payloads=responses)
    assert values(points_df, "cluster_name", "node", "cpu", "mode", "value") == [
        ("faas", "n", None, "user", 1),
        ("faas", "test", None, "idle", 2),
        ("whisk", "n", None, None, 1),
        ("whisk", "test", None, None, 2),
    ]


def test_collection_gaps_report_data_loss_beyond_five_minute_lookback(query):
    statuses = {0: 200, 2: 200, 5: 200, 10: 503, 25: 200}
    responses = [
        system_response("faas", poll_id, "avg_cpu_user", status=status)
        for poll_id, status in statuses.items()
    ]
    gaps_df = query(
        "collection_gaps",
        range_payloads=responses,
        lambda_metric_payloads=[],
        gcf_payloads=[],
    )
    assert values(gaps_df) == [("faas", 60, 150, 90, 0), ("faas", 150, 750, 600, 300)]


def test_lambda_billing_deduplicates_reports(query):
    reports = log_report_fields(1, 500, used=1e9, size=2e9), log_report_fields(
        2, 2000, used=3e8, size=5e8
    )
    billed_df = query(
        "lambda_billed_usage",
        lambda_log_payloads=[
            log_response(poll_id, "f", *reports) for poll_id in (1, 2)
        ],
    )
    assert values(
        billed_df, "reports", "billed_seconds", "gb_seconds", "peak_memory_share"
    ) == [(2, 2.5, 2, 0.6)]


def test_cpu_mode_panel_names_series_and_fills_gaps_with_nulls(query):
    rows = [
        write(1, 0, avg_cpu_user=0.1),
        write(1, 299, avg_cpu_user=0.3),
        write(1, 300, avg_cpu_iowait=0.4),
    ]
    assert values(
        query("cpu_mode_panel", system_writes=rows), "series_name", "bucket", "value"
    ) == [
        ("CPU-Iowait-faas", 0, None),
        ("CPU-Iowait-faas", 300, 0.4),
        ("CPU-User-faas", 0, 0.2),
        ("CPU-User-faas", 300, None),
    ]


def test_resource_panels_share_time_buckets(query):
    disk_metrics = {"disk_read_iops": 1, "disk_write_iops": 2, "disk_writes_bytes": 3}
    rows = [
        write(1, 0, avg_memory_usage_percent=40),
        write(1, 60, avg_memory_usage_percent=60, **disk_metrics),
    ]
    panel_rows = values(
        query(
            "resource_panels",
            system_writes=[*rows, write(1, 600, avg_power_consumption=7)],
        )
    )
    assert panel_rows == [
        ("faas", 0, 50, 1, 2, 3, None),
        ("faas", 300, *[None] * 5),
        ("faas", 600, *[None] * 4, 7),
    ]


def test_tag_values_cover_last_hour_of_function_and_system_tables(query):
    function_rows = [
        write(1, 99, "old", "gone"),
        write(1, 100, "a", "f"),
        write(1, 200, "a", ""),
    ]
    tags_df = query(
        "tag_values", function_writes=function_rows, system_writes=[write(1, 3700, "b")]
    )
    assert values(tags_df) == [
        ("cluster_name", "a"),
        ("cluster_name", "b"),
        ("function_name", "f"),
    ]


def test_function_dashboard_averages_latest_revisions_in_last_hour(query):
    rows = [
        write(1, 29, replicas=99),
        write(1, 30, replicas=9),
        write(2, 30, replicas=1),
        write(1, 50, replicas=2),
    ]
    panels_df = query(
        "function_dashboard_refresh",
        function_writes=[*rows, write(1, 3630, error_502_invocations=4)],
    )
    assert values(panels_df.dropna(), "panel", "bucket", "value") == [
        ("errors", 3600, 4),
        ("replicas", 0, 1.5),
    ]
    assert panels_df.count() == 2 * 61


def test_fill_null_buckets_fills_long_gaps_without_duplicates(spark):
    means_df = create_df(
        spark, "name string, bucket timestamp, value double", [("a", 600_000, 1)]
    )
    filled_df = fill_null_buckets(
        means_df, ["name"], 60, TimeRange(at(0), at(1_200_000))
    )
    assert values(filled_df, "count(*)", "count(DISTINCT bucket)", "count(value)") == [
        (20_001, 20_001, 1)
    ]


@pytest.mark.parametrize(
    ("seconds", "width"),
    [(0, 60), (18_000, 60), (18_001, 300), (7 * DAY, HOUR), (10**8, DAY)],
)
def test_bucket_width_scales_with_time_range(seconds, width):
    assert choose_bucket_width(TimeRange(at(0), at(seconds))) == width


def test_long_range_panels_use_rollups_for_full_hours_and_raw_points_for_partial_hours(
    spark, tmp_path
):
    cpu_by_time = {
        1799: 99,
        1800: 1,
        3600: 2,
        3660: 2,
        7199: 2,
        7200: 8,
        23_400: 5,
        23_401: 99,
    }
    rows = [
        write(1, seconds, pods_cpu_sum=value) for seconds, value in cpu_by_time.items()
    ]
    points_df = create_df(
        spark,
        "function_writes",
        [*rows, write(1, 3600, function="other", pods_cpu_sum=99)],
    )
    hourly_table = get_hourly_table(spark, str(tmp_path))
    scan_durations = []
    roll_up_hours(points_df, hourly_table)

    def read_points(time_range):
        scan_durations.append((time_range.end - time_range.start).total_seconds())
        return points_df.filter(time_range.holds("ts"))

    history = History(["pods_cpu_sum"], read_points, hourly_table.read)
    panels_df = long_range_panels(
        [history], TimeRange(at(1800), at(23_400)), 2, {"function_name": ["f"]}
    )
    assert values(panels_df, "bucket", "value", "point_count") == [
        (0, 3, 5),
        (21_600, 5, 1),
    ]
    assert sum(scan_durations) <= HOUR


def test_clusters_are_ranked_by_invocation_weighted_latency(query):
    points = [
        ("faas", 0, 1, 4),
        ("faas", 60, 3, 2),
        ("faas", 120, 5, 0),
        ("aws", 0, 2, 0.5),
    ]
    rows = [
        write(1, t, cluster, success_invocations=n, average_execution_time=latency)
        for cluster, t, n, latency in points
    ]
    ranked_rows = values(query("fastest_cluster_per_function", function_writes=rows))
    assert ranked_rows == [
        ("f", "aws", "AWS", 2, 0.5, 1, 1),
        ("f", "faas", "OPENFAAS", 4, 2.5, 2, 5),
    ]


def test_energy_per_invocation_extrapolates_ten_second_samples_to_one_minute(query):
    points = [("f", 0, 1, 4), ("f", 60, 2, 5), ("g", 0, 1, 0), ("g", 60, -1, 9)]
    rows = [
        write(1, t, function=name, pods_power_usage_sum=charge, success_invocations=n)
        for name, t, charge, n in points
    ]
    report_df = query("energy_per_invocation", function_writes=rows).drop(
        "cluster_name", "usage_date"
    )
    assert values(report_df) == [("f", 18, 9, 2, 0.75), ("g", 6, 0, None, 0.25)]


def test_cold_start_impact_compares_minutes_with_and_without_cold_starts(query):
    fields = "success_invocations", "cold_starts", "wait_time", "average_execution_time"
    minute_metrics = [(1, 1, 3, 1), (3, 1, 1, 1), (6, 0, 0.25, 0.25), (0, 5, 9, 9)]
    rows = [
        write(1, 60 * minute, **dict(zip(fields, metrics)))
        for minute, metrics in enumerate(minute_metrics)
    ]
    assert values(query("cold_start_impact", function_writes=rows)) == [
        ("faas", "f", 0.2, 2, 1, 2.5, 0.5)
    ]


def test_latency_is_asof_joined_to_cluster_load_within_tolerance(query):
    latencies = {10: 3, 60: 2, 419: 1, 420: 99}
    function_rows = [
        write(1, t, success_invocations=1, average_execution_time=latency)
        for t, latency in latencies.items()
    ]
    system_rows = [
        write(1, t, avg_cpu_idle=idle)
        for t, idle in {0: 0.75, 60: 0.5, 120: 0.25}.items()
    ]
    report_df = query(
        "latency_under_cluster_load",
        function_writes=function_rows,
        system_writes=system_rows,
    )
    assert values(report_df) == [("faas", "f", 3, 2, 0.5, -1)]


def test_revision_lag_uses_first_arrival_of_final_value(query):
    arrivals = [(1, 0, 10, 1), (2, 0, 40, 2), (3, 0, 70, 2), (3, 60, 80, 5)]
    rows = [
        write(seq, t, written_at=written_at, replicas=n)
        for seq, t, written_at, n in arrivals
    ]
    assert values(query("revision_lag", function_writes=rows)) == [
        ("faas", "replicas", 2, 1, 30, 40)
    ]
