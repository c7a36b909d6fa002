"""Tests for batch job output, time range filtering and reruns."""

from datetime import date

import pytest

from fleetmeter.functions.naming import OPENWHISK
from fleetmeter.functions.times import ALL_TIME, DAY, TimeRange
from fleetmeter.jobs import backfill, maintain
from fleetmeter.jobs.collect import collect_all_clusters, collect_system_usage
from fleetmeter.jobs.ingest import SampleStore, deduplicate_samples, ingest_samples
from fleetmeter.operators.grid import Grid
from fleetmeter.operators.merge import upsert_points
from fleetmeter.schemas import FUNCTIONS
from fleetmeter.sinks.warehouse import Warehouse
from tests.builders import (
    CLUSTERS,
    INF,
    NAN,
    at,
    create_df,
    write_input_tables,
    log_report_fields,
    log_response,
    metric_response,
    observation,
    range_response,
    series,
    system_response,
    values,
    write,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.under(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configs(spark):
    return create_df(spark, "cluster_configs", CLUSTERS)


def test_collection_upserts_into_existing_tables_and_recovers_from_partial_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    invocation_series = {"function_name": "f"}, {0: 3}
    responses = [
        range_response(cluster, 1, "success_invocations", invocation_series)
        for cluster in ("faas", "misspelt", "stranger")
    ]
    responses.append(system_response("faas", 1, "avg_cpu_user", ({}, {0: 0.5})))
    responses.append(range_response("faas", 1, "replicas", status=503))
    data_dir = write_input_tables(
        tmp_path / "input",
        cluster_configs=CLUSTERS,
        range_payloads=responses,
        lambda_metric_payloads=[metric_response(1, "Invocations", {"f": {0: 4}})],
        lambda_log_payloads=[],
        gcf_payloads=[],
    )
    existing_writes = [
        write(99, 0, cluster, success_invocations=9, replicas=2)
        for cluster in ("faas", "misspelt")
    ]
    maintain.apply_write_log(
        create_df(spark, "function_writes", existing_writes), warehouse.functions
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.infrastructure, "upsert", lambda *_, **__: 1 / 0)
        collect_all_clusters(spark, data_dir, warehouse)
    unassigned_df = collect_all_clusters(spark, data_dir, warehouse)

    function_rows = values(
        warehouse.functions.read(), "cluster_name", "success_invocations", "replicas"
    )
    assert function_rows == [("aws", 4, None), ("faas", 3, 2), ("misspelt", 9, 2)]
    assert values(warehouse.infrastructure.read(), "cluster_name", "avg_cpu_user") == [
        ("faas", 0.5)
    ]
    assert values(warehouse.quarantine.read(), "field", "status", "reason") == [
        ("replicas", 503, "failed")
    ]
    assert values(unassigned_df, "cluster_name", "reason") == [
        ("misspelt", "unknown_type"),
        ("stranger", "unregistered"),
    ]


def test_time_range_selects_whole_polls_and_empty_result_writes_no_files(
    spark, warehouse, tmp_path
):
    responses = [
        system_response("faas", 1, "avg_cpu_user", ({}, {0: 0.1})),
        system_response("faas", 2, "avg_cpu_user", ({}, {0: 0.2})),
        system_response("faas", 2, "avg_cpu_idle", ({}, {60: 0.8}), polled_at=65),
    ]
    data_dir = write_input_tables(
        tmp_path / "input", cluster_configs=CLUSTERS, range_payloads=responses
    )
    collect_system_usage(spark, data_dir, warehouse, TimeRange(at(31), at(60)))
    assert list((tmp_path / "warehouse").rglob("*.parquet")) == []


@pytest.mark.parametrize("span", [ALL_TIME, TimeRange(at(31), at(60))])
def test_response_retried_after_ten_minutes_is_grouped_with_original_poll(
    spark, warehouse, tmp_path, span
):
    responses = [
        system_response("faas", 2, "avg_cpu_user", ({}, {0: 0.2, 60: 0.3})),
        system_response("faas", 2, "avg_cpu_idle", ({}, {60: 0.7}), polled_at=660),
    ]
    data_dir = write_input_tables(
        tmp_path / "input", cluster_configs=CLUSTERS, range_payloads=responses
    )
    collect_system_usage(spark, data_dir, warehouse, span)
    assert values(
        warehouse.infrastructure.read(), "ts", "avg_cpu_user", "avg_cpu_idle"
    ) == [(60, 0.3, 0.7)]


def test_late_polled_point_overwrites_stored_value_and_range_without_polls_is_noop(
    spark, warehouse, tmp_path
):
    late_response = system_response(
        "faas", 1, "avg_cpu_user", ({}, {0: 0.2}), polled_at=3 * DAY
    )
    data_dir = write_input_tables(
        tmp_path / "input", cluster_configs=CLUSTERS, range_payloads=[late_response]
    )
    maintain.apply_write_log(
        create_df(spark, "system_writes", [write(99, 0, avg_cpu_user=0.9)]),
        warehouse.infrastructure,
    )
    for days, expected in ((2, 0.9), (3, 0.2)):
        collect_system_usage(
            spark, data_dir, warehouse, TimeRange(at(days * DAY), at(days * DAY))
        )
        assert values(warehouse.infrastructure.read(), "avg_cpu_user") == [(expected,)]


@pytest.mark.parametrize("span", [ALL_TIME, TimeRange(at(0), at(60))])
def test_backfill_includes_log_line_polled_two_days_late(
    spark, configs, warehouse, span
):
    invocations_df = create_df(
        spark,
        "lambda_observations",
        [observation(1, name, "Invocations", 5, 1) for name in "fg"],
    )
    logs = [
        log_response(1, "f", log_report_fields(5, 100)),
        log_response(2 * DAY // 30, "g", log_report_fields(5, 200)),
    ]
    backfill.backfill_lambda_usage(
        invocations_df,
        create_df(spark, "lambda_log_payloads", logs),
        configs,
        warehouse.functions,
        span,
    )
    assert values(warehouse.functions.read(), "function_name", "billed_duration") == [
        ("f", 100),
        ("g", 200),
    ]


def test_gap_backfill_fills_only_missing_steps_and_is_idempotent(
    spark, warehouse, tmp_path
):
    samples = series("kube_pod_info", {110: 1}, "whisk", pod="w-guest-f")
    samples += series("node_memory_MemTotal_bytes", {110: 8}, "whisk", instance="n")
    empty_tables = dict.fromkeys(
        ("lambda_observations", "lambda_log_payloads", "gcf_points"), []
    )
    data_dir = write_input_tables(
        tmp_path / "input",
        cluster_configs=CLUSTERS,
        metric_samples=samples,
        **empty_tables,
    )
    maintain.apply_write_log(
        create_df(spark, "function_writes", [write(1, 239, "whisk")]),
        warehouse.functions,
    )
    maintain.apply_write_log(
        create_df(spark, "system_writes", [write(1, 240, "whisk")]),
        warehouse.infrastructure,
    )
    for time_range in (TimeRange(at(0), at(240)), ALL_TIME):
        backfill.backfill_gaps(
            spark, data_dir, warehouse, Grid(step=120, span=time_range)
        )
    assert values(warehouse.functions.writes(), "ts", "replicas") == [
        (239, None),
        (240, 1),
        (360, 1),
    ]
    assert values(warehouse.infrastructure.writes(), "ts", "node") == [
        (120, "n"),
        (240, None),
        (360, "n"),
    ]


def test_backfill_reads_lookback_samples_before_range_start(spark, configs, warehouse):
    samples_df = create_df(
        spark,
        "metric_samples",
        series("kube_pod_info", {10: 1}, "whisk", pod="w-guest-f"),
    )
    grid = Grid(span=TimeRange(at(200), at(900)))
    backfill.backfill_function_usage(
        samples_df, configs, OPENWHISK, warehouse.functions, grid
    )
    assert values(warehouse.functions.read(), "ts", "replicas", "cold_starts") == [
        (240, 1, None),
        (300, 1, None),
    ]


def test_system_backfill_stores_lexicographically_last_node(spark, configs, warehouse):
    memory_by_node = {"worker-9": 8, "worker-10": 16}
    rows = [
        series("node_memory_MemTotal_bytes", {60: size}, instance=node)[0]
        for node, size in memory_by_node.items()
    ]
    samples_df = create_df(spark, "metric_samples", rows)
    nodes_df = backfill.backfill_system_usage(
        samples_df, configs, warehouse.infrastructure, Grid(lookback=60)
    )
    assert dict(values(nodes_df, "node", "total_avg_mem_per_node")) == memory_by_node
    assert values(
        warehouse.infrastructure.read(), "node", "total_avg_mem_per_node"
    ) == [("worker-9", 8)]


def test_cloud_backfills_cover_whole_minutes_and_store_full_row_of_lexicographically_last_region(
    spark, configs, warehouse
):
    first_minute = TimeRange(at(0), at(0))
    invocations_df = create_df(
        spark,
        "lambda_observations",
        [observation(t, "f", "Invocations", t, 1) for t in (-1, 0, 59, 60)],
    )
    empty_logs_df = create_df(spark, "lambda_log_payloads", [])
    backfill.backfill_lambda_usage(
        invocations_df, empty_logs_df, configs, warehouse.functions, first_minute
    )
    points = []
    for region, labels, count in (("east", {"memory": "256"}, 9), ("west", {}, 4)):
        points.append(
            ("gcf", "f", region, "execution_times", labels, 59, None, count, 1e9, 59)
        )
        points += [
            ("gcf", "f", region, "active_instances", {}, t, t, None, None, t)
            for t in (59, 119, 120)
        ]
    backfill.backfill_gcf_usage(
        create_df(spark, "gcf_points", points),
        configs,
        warehouse.functions,
        first_minute,
    )
    stored_rows = values(
        warehouse.functions.read(),
        "region",
        "ts",
        "success_invocations",
        "replicas",
        "pods_mem_limits",
    )
    assert stored_rows == [(None, 0, 2, None, None), ("west", 0, 4, 119, None)]


def test_ingestion_accounts_for_every_row_and_rerun_overwrites_only_its_date_partitions(
    spark, tmp_path
):
    sample_values = (NAN, 1, 2, 2, None, None, INF)
    deliveries = [
        series("m", {0: value}, delay=delay)[0]
        for delay, value in enumerate(sample_values)
    ]
    scrapes_df = create_df(spark, "metric_samples", deliveries + series("m", {-1: 7}))
    store = SampleStore(spark, str(tmp_path))
    ingest_samples(scrapes_df, store)
    ingest_samples(
        scrapes_df, store, first_day=date(2024, 1, 1), last_day=date(2024, 1, 1)
    )
    assert values(store.samples.read(), "ts", "value", "received_at", "deliveries") == [
        (-1, 7, 0, 1),
        (0, 2, 1, 3),
    ]
    rejection_counts = dict(values(store.rejected.read().groupBy("reason").count()))
    assert rejection_counts == {"infinite": 1, "not_a_number": 1, "null_value": 2}
    ingest_samples(create_df(spark, "metric_samples", series("m", {5: 1})), store)
    assert values(store.samples.read(), "ts") == [(-1,), (5,)]
    assert store.rejected.read().isEmpty()


def test_rollup_fully_overwrites_only_hours_overlapping_time_range(spark, tmp_path):
    def create_points_df(replicas):
        writes = [write(1, t, replicas=replicas) for t in (0, 3600, 7199)]
        return upsert_points(create_df(spark, "function_writes", writes), FUNCTIONS)

    table = maintain.get_hourly_table(spark, str(tmp_path))
    maintain.roll_up_hours(create_points_df(1), table)
    maintain.roll_up_hours(create_points_df(5), table, TimeRange(at(4000), at(4001)))
    assert values(table.read(), "bucket", "point_count", "total") == [
        (0, 1, 1),
        (3600, 2, 10),
    ]
    maintain.roll_up_hours(create_points_df(None), table, TimeRange(at(10), at(10)))
    assert values(table.read(), "bucket", "point_count", "total") == [(3600, 2, 10)]


@pytest.mark.parametrize("pods", [1000, 4000])
def test_deduplication_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, pods
):
    monkeypatch.setattr("fleetmeter.jobs.ingest._SCRAPES_PER_TASK", 200)
    scrapes = [
        row
        for n in range(pods)
        for value in (1, 2)
        for row in series("m", {5: value}, delay=value, pod=str(n))
    ]
    deduplicated_df = deduplicate_samples(create_df(spark, "metric_samples", scrapes))
    expected = sorted((f'pod="{n}"', str(n), 2, 6, 2) for n in range(pods))
    assert (
        values(
            deduplicated_df,
            "series_key",
            "labels.pod",
            "value",
            "received_at",
            "deliveries",
        )
        == expected
    )
    partition_sizes_df = (
        deduplicated_df.selectExpr("spark_partition_id() AS task", "deliveries")
        .groupBy("task")
        .sum("deliveries")
    )
    assert max(size for _, size in values(partition_sizes_df)) < 300
