"""Test streaming queries across micro-batch boundaries, stops, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from fleetmeter.functions.naming import OPENWHISK
from fleetmeter.jobs.collect import collect_system_usage
from fleetmeter.jobs.maintain import apply_write_log
from fleetmeter.sinks.warehouse import Warehouse
from fleetmeter.sources.responses import USAGE_SOURCES
from fleetmeter.streaming import cloud, feeds, samples, writes
from fleetmeter.streaming.archive import PollExtent, ResponseArchive
from fleetmeter.streaming.clock import END_OF_TIME, advance_clock, late_rows_table
from fleetmeter.streaming.collection import start_collection
from fleetmeter.streaming.replay import replay
from fleetmeter.streaming.runtime import request_stop, run_until_stopped
from tests.builders import (
    CLUSTERS,
    NAN,
    at,
    create_df,
    write_input_tables,
    log_report_fields,
    log_response,
    observation,
    response,
    series,
    system_response,
    values,
    write,
)
from tests.rig import inject_failure_after


def count_state_rows(query) -> int:
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def test_window_closes_by_arrival_time_despite_clock_skew(spark, rig):
    table = samples.unique_sample_table(spark, rig.output)

    def start_query():
        return samples.start_deduplication(
            rig.stream("metric_samples"), table, rig.options
        )

    future_rows = series("ahead", {9000: 1}, delay=360 - 9000)
    rig.run(
        start_query, metric_samples=series("m", {60: 1}, a="1", b="2") + future_rows
    )
    assert table.read().isEmpty()

    on_time_rows, late_rows = (
        series("m", {60: v}, delay=d, b="2", a="1") for v, d in ((2, 300), (3, 300.001))
    )
    query = rig.run(
        start_query,
        metric_samples=on_time_rows + late_rows + series("m", {360: 4, 361: NAN}),
    )
    assert values(table.read(), "ts", "value") == [(60, 2)]
    assert count_state_rows(query) == 2

    advance_clock(spark, rig.options, END_OF_TIME)
    assert count_state_rows(rig.run(start_query)) == 0
    assert values(table.read(), "ts", "value") == [(60, 2), (360, 4), (9000, 1)]


def test_usage_windows_are_emitted_on_close_and_heartbeat_closes_idle_windows(
    spark, rig
):
    registry = rig.landing.registry
    table = rig.warehouse.functions
    write_input_tables(rig.folder, cluster_configs=CLUSTERS)

    def start_query():
        return samples.start_function_usage(
            rig.stream("metric_samples"), registry, table, rig.options, OPENWHISK
        )

    def build_activations(points, delay=1):
        return series(
            "openwhisk_action_activations_total", points, "whisk", delay, action="f"
        )

    rig.run(
        start_query,
        metric_samples=build_activations({30: 100})
        + series("kube_pod_info", {30: 1}, "whisk", pod="w-guest-g"),
    )
    advance_clock(spark, rig.options, at(421))
    rig.run(start_query, metric_samples=build_activations({60: 130}, delay=200))
    assert values(
        table.read(), "ts", "function_name", "success_invocations", "replicas"
    ) == [
        (60, "f", 60, 0),
        (60, "g", 0, 1),
        (120, "g", None, 1),
    ]


def test_batch_retry_is_idempotent_after_post_write_failure(spark, rig, monkeypatch):
    table = cloud.lambda_minutes_table(spark, rig.output)

    def start_query():
        return cloud.start_lambda_minutes(
            rig.stream("lambda_observations"), table, rig.options
        )

    rows = [
        observation(n, "f", "Invocations", t, 1, delay)
        for n, t, delay in ((1, 0, 1), (1, 0, 299), (2, 59, 1))
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated failure"
    ):
        inject_failure_after(patch, table, "write")
        rig.run(
            start_query,
            lambda_observations=[*rows, observation(3, "f", "Invocations", 400, 1)],
        )
    advance_clock(spark, rig.options, END_OF_TIME)
    rig.run(start_query)
    assert values(table.read(), "ts", "success_invocations") == [(0, 2), (360, 1)]


def test_log_join_waits_for_slower_stream_and_quarantines_malformed_responses(
    spark, rig
):
    tables = cloud.LogJoinTables(spark, rig.output)

    def start_query():
        streams = rig.stream("lambda_observations"), rig.stream("lambda_log_payloads")
        return cloud.start_lambda_log_join(*streams, tables, rig.options)

    observations = [
        observation(1, "f", "Duration", 5, 500),
        observation(2, "f", "Duration", 5000, 1),
    ]
    rig.run(start_query, lambda_observations=observations, lambda_log_payloads=[])
    logs = [
        log_response(1, "f", log_report_fields(5, 100)),
        log_response(2, "f", log_report_fields(5, 100), log_report_fields(50, 400)),
    ]
    logs += [
        response("aws", 3, "<html>", function_name="f"),
        log_response(20, "f", log_report_fields(6, 9), log_report_fields(599, 1)),
    ]
    query = rig.run(
        start_query,
        lambda_log_payloads=logs,
        lambda_observations=[observation(3, "f", "Duration", 5001, 1)],
    )
    assert (
        query._jsq.streamingQuery().analyzedPlan().toString().count("from_json(") == 1
    )
    assert values(
        tables.minutes.read(), "ts", "average_execution_time", "billed_duration"
    ) == [(0, 0.5, 250)]
    assert values(tables.quarantine.read(), "poll_id", "reason") == [(3, "malformed")]


def test_log_join_state_stays_bounded_when_polls_have_no_reports(spark, rig):
    tables = cloud.LogJoinTables(spark, rig.output)
    options = replace(rig.options, period_seconds=0)
    state_sizes = []
    write_input_tables(
        rig.folder,
        lambda_observations=[],
        lambda_log_payloads=[log_response(1, "f", log_report_fields(5, 100))],
    )
    streams = rig.stream("lambda_observations"), rig.stream("lambda_log_payloads")
    polls_without_reports = [
        log_response(120, "f"),
        {**log_response(240, "f"), "status": 503},
        log_response(360, "f", log_report_fields(1, 0)),
    ]
    query = cloud.start_lambda_log_join(*streams, tables, options)
    try:
        for hour, poll in enumerate(polls_without_reports):
            observations = [
                observation(t, "f", "Duration", t, 500)
                for t in range(3600 * hour, 3600 * (hour + 1), 60)
            ]
            write_input_tables(
                rig.folder, lambda_observations=observations, lambda_log_payloads=[poll]
            )
            query.processAllAvailable()
            query.processAllAvailable()
            state_sizes.append(count_state_rows(query))
    finally:
        query.stop()
    # The failed response stays in the state store until the next poll advances the watermark.
    assert (
        state_sizes == [state_sizes[0], state_sizes[0] + 1, state_sizes[0]]
        and state_sizes[0] < 10
    )
    assert values(tables.quarantine.read(), "poll_id", "reason") == [(240, "failed")]
    assert values(tables.minutes.read(), "ts", "billed_duration") == [(0, 100)]


def test_row_for_closed_window_is_written_to_late_rows_table(spark, rig):
    table = cloud.lambda_minutes_table(spark, rig.output)

    def start_query():
        return cloud.start_lambda_minutes(
            rig.stream("lambda_observations"), table, rig.options
        )

    unused_metric_row = observation(2, "f", "Errors", 900, 1)
    rig.run(
        start_query,
        lambda_observations=[
            observation(1, "f", "Invocations", 0, 1),
            unused_metric_row,
        ],
    )
    rig.run(
        start_query,
        lambda_observations=[
            observation(n, "f", "Invocations", t, 1) for n, t in ((3, 30), (4, 910))
        ],
    )
    assert values(table.read(), "ts", "success_invocations") == [(0, 1)]
    assert values(
        late_rows_table(spark, rig.options, "lambda_observations").read(),
        "invocation_id",
        "ts",
    ) == [(3, 30)]


def test_running_stream_records_only_rows_behind_watermark_as_late(spark, rig):
    table = cloud.lambda_minutes_table(spark, rig.output)
    options = replace(rig.options, period_seconds=0)
    write_input_tables(
        rig.folder,
        lambda_observations=[
            observation(t, "f", "Invocations", t, 1) for t in (0, 900)
        ],
    )
    query = cloud.start_lambda_minutes(
        rig.stream("lambda_observations"), table, replace(options, disorder_seconds=60)
    )
    try:
        query.processAllAvailable()
        write_input_tables(
            rig.folder,
            lambda_observations=[
                observation(t, "f", "Invocations", t, 1) for t in (30, 839, 840)
            ],
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        late_rows_table(spark, options, "lambda_observations").read(), "received_at"
    ) == [(31,), (840,)]


def test_running_stream_applies_each_registry_version_from_its_effective_time(
    spark, rig
):
    def build_registry_update(effective_from: int, *clusters: str):
        configs_df = create_df(
            spark,
            "cluster_configs",
            [(name, OPENWHISK, None, None) for name in clusters],
        )
        return at(effective_from), lambda: rig.landing.registry.publish(
            configs_df, at(effective_from)
        )

    def build_samples(cluster: str) -> list[dict]:
        pod_rows = series("kube_pod_info", {50: 1, 290: 1}, cluster, pod="w-guest-f")
        return pod_rows + series(
            "node_memory_MemTotal_bytes", {50: 8}, cluster, instance="n"
        )

    data_dir = write_input_tables(
        rig.folder,
        cluster_configs=CLUSTERS,
        metric_samples=build_samples("whisk") + build_samples("new"),
    )
    updates = [
        build_registry_update(240),
        build_registry_update(120, "nobody"),
        build_registry_update(120, "new"),
    ]
    warehouse = replay(spark, data_dir, feeds.FLEET_USAGE, rig.output, events=updates)
    expected = [("new", 120), ("new", 180), ("whisk", 60)]
    assert (
        values(warehouse.functions.read().filter("replicas = 1"), "cluster_name", "ts")
        == expected
    )
    assert values(warehouse.infrastructure.read(), "cluster_name", "ts") == expected


def test_replay_runs_single_query_over_balanced_slices_despite_outlier_arrival_time(
    spark, rig
):
    queries = []

    def start_query(*args):
        queries.append(feeds.LAMBDA_MINUTES.start(*args))
        return queries[-1]

    observations = [
        observation(t, "f", "Invocations", t, 1) for t in (-(10**9), *range(1200))
    ]
    data_dir = write_input_tables(rig.folder, lambda_observations=observations)
    table = replay(
        spark,
        data_dir,
        replace(feeds.LAMBDA_MINUTES, start=start_query),
        rig.output,
        slices=4,
    )
    assert values(table.read(), "count(*)", "sum(success_invocations)") == [(21, 1201)]
    (query,) = queries
    batch_sizes = [
        progress["numInputRows"]
        for progress in query.recentProgress
        if progress["numInputRows"]
    ]
    assert len(batch_sizes) == 4 and max(batch_sizes) < 1.5 * min(batch_sizes)


def test_late_rows_are_recorded_and_counted_once_after_failure(spark, rig, monkeypatch):
    tables = samples.LatenessTables(spark, rig.output)

    def start_query():
        return samples.start_lateness_ledger(
            rig.stream("metric_samples"), tables, rig.options
        )

    rig.run(
        start_query,
        metric_samples=series("m", {0: NAN}, delay=-2) + series("m", {1: 1}, delay=300),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated failure"
    ):
        inject_failure_after(patch, tables.tallies, "write")
        rig.run(start_query, metric_samples=series("m", {2: 7}, delay=300.5))
    rig.run(start_query)
    assert values(tables.totals()) == [("faas", 0, 2, 1, 300.5)]
    assert values(tables.late_rows.read(), "ts", "value") == [(2, 7)]


def test_cpu_gauge_applies_updates_only_to_latest_minute(spark, rig):
    tables = writes.CpuGaugeTables(spark, rig.output)

    def run_and_read_gauges(*rows):
        rig.run(
            lambda: writes.start_cpu_gauge(
                rig.stream("system_writes"), tables, rig.options
            ),
            system_writes=rows,
        )
        return values(tables.current(), "cluster_name", "bucket", "value")

    initial_writes = (
        write(5, 60, avg_cpu_user=0.2),
        write(5, 90, avg_cpu_user=0.4),
        write(1, 0, "quiet", avg_cpu_user=0.9),
    )
    assert run_and_read_gauges(*initial_writes) == [
        ("faas", 60, 0.3),
        ("quiet", 0, 0.9),
    ]
    ignored_writes = (
        write(9, 0, avg_cpu_user=1),
        write(4, 60, avg_cpu_user=1),
        write(9, 120, avg_cpu_user=NAN),
    )
    assert run_and_read_gauges(write(6, 90, avg_cpu_user=0), *ignored_writes) == [
        ("faas", 60, 0.1),
        ("quiet", 0, 0.9),
    ]


def test_late_response_can_retract_rows_from_its_poll(spark, rig):
    def start_query():
        return start_collection(rig.landing, rig.warehouse, rig.options)

    write_input_tables(
        rig.folder, cluster_configs=CLUSTERS, **dict.fromkeys(USAGE_SOURCES, [])
    )
    older_poll = system_response("faas", 1, "avg_cpu_user", ({}, {0: 0.1}))
    partial_poll = system_response(
        "faas", 2, "avg_cpu_user", ({}, {0: 0.2, 60: 0.2, 120: 0.2})
    )
    rig.run(
        start_query,
        range_payloads=[
            older_poll,
            partial_poll,
            system_response("faas", 9000, "avg_cpu_user", status=500),
        ],
    )
    table = rig.warehouse.infrastructure
    assert values(table.read(), "ts", "avg_cpu_user") == [
        (0, 0.2),
        (60, 0.2),
        (120, 0.2),
    ]

    rig.run(
        start_query,
        range_payloads=[
            system_response("faas", 2, "avg_cpu_idle", ({}, {60: 0.7})),
            partial_poll,
        ],
    )
    assert values(table.read(), "ts", "avg_cpu_user", "avg_cpu_idle") == [
        (0, 0.1, None),
        (60, 0.2, 0.7),
    ]
    assert values(rig.warehouse.quarantine.read(), "poll_id") == [(9000,)]


def test_collection_stream_and_batch_jobs_share_write_order_across_restarts(spark, rig):
    def start_query():
        return start_collection(rig.landing, rig.warehouse, rig.options)

    table = rig.warehouse.infrastructure
    batch_warehouse = Warehouse.under(spark, rig.output)
    for target_table in (table, batch_warehouse.infrastructure):
        apply_write_log(
            create_df(
                spark,
                "system_writes",
                [write(10**15, t, avg_cpu_user=0.9) for t in (0, 600)],
            ),
            target_table,
        )
    data_dir = write_input_tables(
        rig.folder, cluster_configs=CLUSTERS, **dict.fromkeys(USAGE_SOURCES, [])
    )
    rig.run(
        start_query,
        range_payloads=[
            system_response(
                "faas", 5, "avg_cpu_user", ({}, {0: 0.2, 60: 0.2, 120: 0.2})
            )
        ],
    )
    collect_system_usage(spark, data_dir, batch_warehouse)
    assert values(table.read()) == values(batch_warehouse.infrastructure.read())

    updates_df = create_df(
        spark, "system_writes", [write(0, t, avg_cpu_user=0.15) for t in (60, 120)]
    )
    table.upsert(updates_df.drop("write_seq", "written_at"))
    older_poll = system_response("faas", 4, "avg_cpu_user", ({}, {0: 0.8, 60: 0.8}))
    rig.run(
        start_query,
        range_payloads=[
            older_poll,
            system_response("faas", 6, "avg_cpu_user", ({}, {120: 0.1})),
        ],
    )
    assert values(table.read(), "ts", "avg_cpu_user") == [
        (0, 0.2),
        (60, 0.15),
        (120, 0.1),
        (600, 0.9),
    ]

    apply_write_log(
        create_df(
            spark,
            "system_writes",
            [write(10**15 + 1, t, avg_cpu_user=0.05) for t in (0, 120)],
        ),
        table,
    )
    rig.run(
        start_query,
        range_payloads=[system_response("faas", 7, "avg_cpu_user", ({}, {120: 0.01}))],
    )
    assert values(table.read(), "ts", "avg_cpu_user") == [
        (0, 0.05),
        (60, 0.15),
        (120, 0.01),
        (600, 0.9),
    ]


def test_old_poll_lookup_prunes_archive_partitions(spark, tmp_path):
    def create_polls_df(*poll_ids):
        schema = "source string, cluster_name string, response_id bigint, poll_id bigint, rejected_body string"
        return create_df(
            spark,
            schema,
            [
                ("range_payloads", "faas", poll_id, poll_id, None)
                for poll_id in poll_ids
            ],
        )

    archive = ResponseArchive(spark, str(tmp_path))
    for batch_id, first_id in enumerate((10, 10**6, 10**12)):
        archive.add(
            create_polls_df(first_id, first_id + 1),
            batch_id,
            PollExtent(first_id + 1, first_id, 0, 0),
        )
    later_files = list(tmp_path.rglob("at=1000000*/*.parquet"))
    assert later_files
    for file in later_files:
        # Corrupt the file so that the test fails if a later partition is read.
        file.write_text("not Parquet")
    assert values(
        archive.earlier_parts(create_polls_df(11, 10**13), 3, 11), "poll_id"
    ) == [(11,)]
    assert archive.last_poll() == 10**12 + 1


def test_live_dashboard_applies_updates_over_sliding_time_range(spark, rig):
    tables = writes.DashboardTables(spark, rig.output)

    def start_query():
        stream = rig.stream("system_writes")
        return writes.start_dashboard(
            stream,
            tables,
            rig.options,
            range_seconds=100,
            tags={"cluster_name": ["f.*"]},
        )

    def run_and_read_panels(*rows):
        rig.run(start_query, system_writes=rows)
        return values(tables.current(), "bucket", "value")

    def build_iops_row(seq, seconds, value, cluster="faas"):
        return write(seq, seconds, cluster, disk_read_iops=value)

    assert run_and_read_panels(
        build_iops_row(5, 10, 2),
        build_iops_row(5, 50, 4),
        build_iops_row(5, 100, 9, "whisk"),
    ) == [(0, 3), (60, None)]
    assert run_and_read_panels(
        build_iops_row(6, 50, 8), build_iops_row(4, 50, 1), build_iops_row(7, 130, 5)
    ) == [(0, 8), (60, None), (120, 5)]
    assert run_and_read_panels(build_iops_row(8, 9000, None)) == []


def test_periodic_stream_runs_until_stop_is_requested(spark, rig):
    table = rig.warehouse.functions
    options = replace(rig.options, period_seconds=0.5)
    write_input_tables(rig.folder, function_writes=[write(2, 0, replicas=1)])
    request_stop(spark, options.checkpoint)

    def start_query():
        return writes.start_upsert(rig.stream("function_writes"), table, options)

    def wait_for(expected):
        deadline = time.monotonic() + 180
        while values(table.read(), "replicas", "wait_time") != expected:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_until_stopped, spark, options.checkpoint, start_query)
        try:
            wait_for([(1, None)])
            write_input_tables(
                rig.folder, function_writes=[write(1, 0, replicas=9, wait_time=3)]
            )
            wait_for([(1, 3)])
        finally:
            request_stop(spark, options.checkpoint)
        future.result(timeout=60)
    assert spark.streams.active == []
