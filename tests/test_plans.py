"""Tests for platform-specific rules and reports against hand-computed results."""

import pytest

from fleetmeter.functions.naming import AWS, OPENFAAS, OPENWHISK
from fleetmeter.functions.times import TimeRange
from fleetmeter.operators.grid import Grid
from fleetmeter.operators.merge import upsert_points
from fleetmeter.operators.range_functions import last_slope, reading
from fleetmeter.plans import (
    aws,
    dashboard,
    gcf,
    placement,
    polled,
    quality,
    recipes,
    reports,
    scraped,
)
from fleetmeter.plans.dashboard import View
from fleetmeter.plans.recipes import Recipe
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE
from tests.builders import (
    CLUSTERS,
    NAN,
    at,
    create_df,
    log_report_fields,
    log_response,
    metric_response,
    observation,
    range_response,
    series,
    create_stacked_responses,
    system_response,
    values,
    write,
)

FIRST_MINUTE = Grid(span=TimeRange(at(60), at(60)))


@pytest.fixture
def configs(spark):
    return create_df(spark, "cluster_configs", CLUSTERS)


def function_points(spark, writes):
    return upsert_points(create_df(spark, "function_writes", writes), FUNCTIONS)


def system_points(spark, writes):
    return upsert_points(create_df(spark, "system_writes", writes), INFRASTRUCTURE)


def test_pod_metrics_sum_containers_then_average_pods(spark, configs):
    containers = [
        ("f-1-a", "x", 0.1, "openfaas-fn"),
        ("f-1-a", "y", 0.3, "openfaas-fn"),
    ]
    containers += [("f-1-b", "x", 0.2, "openfaas-fn"), ("f-1-c", "x", 9, "kube-system")]
    rows = [
        series(recipes.POD_CPU, {30: v}, pod=pod, container=c, namespace=ns)[0]
        for pod, c, v, ns in containers
    ]
    samples_df = create_df(spark, "metric_samples", rows)
    result_df = scraped.function_metrics(
        samples_df, configs, recipes.POD_CPU_AND_MEMORY, FIRST_MINUTE
    )
    assert values(result_df, "raw_name", "pods_cpu_sum", "pods_cpu_limits") == [
        ("f.openfaas-fn", 0.3, None)
    ]


def test_memory_percent_averages_nodes_with_nonzero_memory(spark):
    rows = []
    for node, available, total in (("a", 2, 8), ("b", 8, 16), ("c", 0, 0)):
        rows += series("node_memory_MemAvailable_bytes", {30: available}, instance=node)
        rows += series(recipes.NODE_MEMORY_TOTAL, {30: total}, instance=node)
    result_df = scraped.node_memory(
        create_df(spark, "metric_samples", rows), FIRST_MINUTE
    )
    assert values(result_df.drop("cluster_name", "ts")) == [
        ("a", 8, 62.5),
        ("b", 16, 62.5),
        ("c", 0, 62.5),
    ]


def test_custom_recipes_can_read_same_metric_with_different_lookbacks(spark):
    custom_recipes = [
        Recipe("level", "level", "queue", reading),
        Recipe("growth", "growth", "queue", last_slope),
    ]
    samples_df = create_df(spark, "metric_samples", series("queue", {500: 4, 510: 9}))
    result_df = scraped.cluster_metrics(samples_df, custom_recipes)
    assert values(result_df, "ts", "level", "growth") == [
        (540, 9, 0.5),
        *((t, 9, None) for t in (600, 660, 720, 780)),
    ]


def test_energy_is_allocated_by_busy_cpu_share_excluding_idle_and_unmetered_nodes(
    spark, configs
):
    def build_node_series(**readings):
        return [({"instance": node}, {0: value}) for node, value in readings.items()]

    pods = [
        ("f", "n0", 0.5),
        ("g", "n0", 0.5),
        ("f", "n1", 0.25),
        ("f", "idle", 1),
        ("h", "idle", 1),
        ("i", "bare", 1),
    ]
    cpu_series = [
        ({"pod": f"{name}-1-2", "node": node}, {0: value}) for name, node, value in pods
    ]
    rows = [
        range_response("faas", 1, "function_cpu_per_node", *cpu_series),
        system_response(
            "faas", 1, "node_busy_cpu", *build_node_series(n0=2, n1=1, idle=0, bare=1)
        ),
        system_response(
            "faas", 1, "node_energy", *build_node_series(n0=10, n1=4, idle=3)
        ),
    ]
    energy_df = polled.polled_function_energy(
        create_stacked_responses(spark, range_payloads=rows), configs
    )
    assert values(energy_df, "left(raw_name, 1)", "pods_power_usage_sum") == [
        ("f", 3.5),
        ("g", 2.5),
        ("h", 0),
    ]


def test_openfaas_names_collide_after_zero_fill_and_iops_require_power_flag(
    spark, configs
):
    def build_poll(cluster):
        invocations = [
            ({"function_name": f"{name}.openfaas-fn"}, {0: n})
            for name, n in (("a-b", 1), ("ab", 2))
        ]
        return [
            range_response(cluster, 1, "success_invocations", *invocations),
            range_response(cluster, 1, "replicas", ({"pod": "a-b-1-2"}, {0: 1})),
            range_response(cluster, 1, "pods_iops_reads_sum", ({}, {0: 5})),
        ]

    result_df = polled.function_rows(
        create_stacked_responses(
            spark, range_payloads=build_poll("faas") + build_poll("unmetered")
        ),
        configs,
        [OPENFAAS],
    )
    columns = (
        "cluster_name",
        "function_name",
        "success_invocations",
        "replicas",
        "pods_iops_reads_sum",
        "pods_cpu_sum",
    )
    assert values(result_df, *columns) == [
        ("faas", "ab", 2, 0, 0, None),
        ("unmetered", "ab", 2, 0, None, None),
    ]


def test_openwhisk_names_are_normalized_before_aggregation(spark, configs):
    limits = ({"action": "a-b"}, {0: 1}), ({"action": "ab"}, {0: 3}), ({}, {0: 9})
    rows = [
        range_response("whisk", 1, "pod_mem_limits", *limits),
        range_response(
            "whisk",
            1,
            "replicas",
            ({"pod": "w-guest-a-b"}, {0: 1}),
            ({"pod": "x-guest-ab"}, {0: 1}),
        ),
    ]
    result_df = polled.function_rows(
        create_stacked_responses(spark, range_payloads=rows), configs, [OPENWHISK]
    )
    assert values(result_df, "function_name", "pod_mem_limits", "replicas") == [
        ("ab", 2 * 2**20, 2)
    ]


def test_system_rows_require_all_polled_fields_and_use_memory_of_last_node_by_name(
    spark, configs
):
    memory_series = ({"instance": "worker-10"}, {0: 16, 60: 16, 120: 16}), (
        {"instance": "worker-9"},
        {0: 8, 60: "NaN"},
    )
    rows = [
        system_response("whisk", 1, "total_avg_mem_per_node", *memory_series),
        system_response(
            "whisk", 1, "avg_cpu_user", ({}, {0: 0.2, 60: "NaN"}), ({}, {0: 0.4})
        ),
        system_response("whisk", 1, "avg_power_consumption", ({}, {180: 1})),
    ]
    result_df = polled.system_rows(
        create_stacked_responses(spark, range_payloads=rows), configs
    )
    assert values(
        result_df,
        "ts",
        "node",
        "total_avg_mem_per_node",
        "avg_cpu_user",
        "avg_power_consumption",
    ) == [
        (0, "worker-9", 8, 0.3, None),
        (60, "worker-9", None, None, None),
    ]


def test_lambda_rows_require_logs_only_when_poll_has_logs_for_active_function(
    spark, configs
):
    metrics = [
        metric_response(poll_id, "Duration", {"f": {0: 500}, "g": {0: 250}})
        for poll_id in (1, 2)
    ]
    lines = (
        log_report_fields(5, 100),
        log_report_fields(20, 0),
        log_report_fields(59, 300),
        log_report_fields(60, 50),
    )
    logs = [log_response(1, "f", *lines), log_response(2, "retired", *lines)]
    responses_df = create_stacked_responses(
        spark, lambda_metric_payloads=metrics, lambda_log_payloads=logs
    )
    result_df = polled.function_rows(responses_df, configs, [AWS])
    assert values(
        result_df,
        "poll_id",
        "function_name",
        "average_execution_time",
        "billed_duration",
    ) == [
        (1, "f", 0.5, 200),
        (2, "f", 0.5, None),
        (2, "g", 0.25, None),
    ]


def test_function_logs_are_ignored_without_complete_metrics_row(spark, configs):
    durations = {"f": {0: 500, 60: 500}, "g": {0: 250}}
    metrics = [metric_response(poll_id, "Duration", durations) for poll_id in (1, 2)]
    metrics.append(metric_response(1, "Invocations", {"g": {0: 3}}))
    metrics.append(metric_response(2, "Invocations", {"f": {60: 1}, "g": {0: 3}}))
    logs = [log_response(poll_id, "f", log_report_fields(5, 100)) for poll_id in (1, 2)]
    responses_df = create_stacked_responses(
        spark, lambda_metric_payloads=metrics, lambda_log_payloads=logs
    )
    result_df = polled.function_rows(responses_df, configs, [AWS])
    assert values(
        result_df, "poll_id", "function_name", "success_invocations", "billed_duration"
    ) == [(1, "g", 3, None)]


def test_function_ranking_uses_all_observations_and_breaks_ties_by_name(spark):
    invocations = [("b", 0, 1), ("b", 1, 1), ("b", 60, 7), ("a", 0, 3), ("c", 0, 3.5)]
    rows = [
        observation(i, function, "Duration", t, value)
        for i, (function, t, value) in enumerate(invocations)
    ]
    ranked_df = aws.rank_series(
        create_df(spark, "lambda_observations", rows + rows[:1])
    )
    assert values(
        ranked_df,
        "function_rank",
        "point_rank",
        "function_name",
        "value",
        "range_value",
    ) == [
        (1, 1, "c", 3.5, 3.5),
        (2, 1, "a", 3, 3),
        (3, 1, "b", 7, 3),
        (3, 2, "b", 1, 3),
    ]


def test_distribution_means_are_weighted_by_positive_counts(spark):
    distributions = [(1, 10), (3, 30), (3, 30), (0, 99), (2, NAN)]
    rows = [
        ("gcf", "f", "r", "execution_times", {}, 5, None, *stats, i)
        for i, stats in enumerate(distributions)
    ]
    aligned_df = gcf.align_sum(
        gcf.deduplicate_points(create_df(spark, "gcf_points", rows))
    )
    assert values(aligned_df, "ts", "int_value", "dist_count", "dist_mean") == [
        (0, None, 6, 25)
    ]


def test_series_health_counts_issues_across_blocks_without_valid_samples(spark):
    rows = series("a_total", {590: 5, 595: 3, 700: NAN, 1300: 1, 1360: 2}) + series(
        "a_total", {595: 4}
    )
    health_df = quality.series_health(
        create_df(spark, "metric_samples", rows + series("gauge", {0: None}))
    )
    assert values(health_df.drop("cluster_name")) == [
        ("a_total", 6, 1, 1, 4, 1, 2, 1),
        ("gauge", 1, 1, 1, 0, 0, None, 0),
    ]


def test_functions_are_grouped_by_shared_nodes_within_each_cluster(spark):
    rows = [
        ("x", "c", "1"),
        ("x", "b", "1"),
        ("x", "c", "2"),
        ("x", "a", "2"),
        ("x", "d", "3"),
        ("y", "e", "1"),
    ]
    groups_df = placement.colocation_groups(
        create_df(spark, "cluster_name string, raw_name string, node string", rows)
    )
    colocated_rows = [("x", name, "a", 3, 2) for name in "abc"]
    assert values(groups_df) == [
        *colocated_rows,
        ("x", "d", "d", 1, 1),
        ("y", "e", "e", 1, 1),
    ]


def test_cpu_gauge_applies_time_range_cluster_filter_and_threshold(spark):
    readings = {10: 0.1, 70: 0.6, 80: 0.8, 130: None, 500: 0.2}
    writes = [
        write(1, t, cluster, avg_cpu_user=v)
        for t, v in readings.items()
        for cluster in ("edge-1", "old-edge-1")
    ]
    view = View(TimeRange(at(0), at(200)), 60, {"cluster_name": ["edge-.*"]})
    assert values(dashboard.cpu_gauge(system_points(spark, writes), view, 0.7)) == [
        ("edge-1", 60, 0.7, "red")
    ]


def test_per_invocation_forward_fills_idle_points_within_each_function(spark):
    points = [(0, 10, 2), (7200, 0, 0), (7260, 9, 3)]
    writes = [
        write(1, t, wait_time=wait_time, success_invocations=invocations)
        for t, wait_time, invocations in points
    ]
    result_df = reports.per_invocation(
        function_points(spark, [*writes, write(1, 60, function="g")]), ["wait_time"]
    )
    assert values(result_df, "ts", "wait_time_per_call") == [
        (0, 5),
        (60, None),
        (7200, 5),
        (7260, 3),
    ]


def test_cpu_rightsizing_uses_exact_percentile_and_latest_non_null_settings(spark):
    writes = [
        write(1, t, pods_cpu_sum=max(t - 9, 0), pods_cpu_requests=1, pods_cpu_limits=8)
        for t in range(21)
    ]
    result_df = reports.cpu_rightsizing(
        function_points(spark, [*writes, write(1, 99, pods_cpu_requests=4)])
    )
    assert values(
        result_df, "point_count", "p95_cpu", "cpu_request", "cpu_limit", "request_use"
    ) == [(21, 10, 4, 8, 2.5)]


def test_power_regression_requires_three_points_and_varying_load(spark):
    points_by_cluster = {
        "line": [(1, 2), (0.5, 4), (0, 6)],
        "flat": [(1, 2), (0.5, 2), (0, 2)],
        "idle": [(0.9, 1), (0.9, 2), (0.9, 3)],
        "short": [(1, 2), (0, 6)],
    }
    writes = [
        write(1, t, cluster, avg_cpu_idle=idle, avg_power_consumption=amperes)
        for cluster, points in points_by_cluster.items()
        for t, (idle, amperes) in enumerate(points)
    ]
    assert values(reports.power_lines(system_points(spark, writes))) == [
        ("flat", 3, 2, 0, None),
        ("idle", 3, None, None, None),
        ("line", 3, 2, 4, 1),
        ("short", 2, None, None, None),
    ]
