"""Test that sample streams track open minutes in state and buffer samples on disk. All samples are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetmeter.functions.times import to_micros
from fleetmeter.streaming import feeds
from fleetmeter.streaming.backlog import Backlog
from fleetmeter.streaming.clock import END_OF_TIME, advance_clock
from tests.builders import CLUSTERS, at, write_input_tables, series, values
from tests.rig import inject_failure_after, simulate_restart
from tests.test_streaming import count_state_rows


def drain_backlog(spark, rig, job: feeds.StreamingJob, samples: list[dict]):
    """Return the state row count while samples are buffered, and the job's output after a restart flushes them."""
    write_input_tables(rig.folder, cluster_configs=CLUSTERS)
    output = job.output(spark, rig.output)

    def start_query():
        return job.start(rig.landing, output, rig.options)

    num_state_rows = count_state_rows(rig.run(start_query, metric_samples=samples))
    advance_clock(spark, rig.options, END_OF_TIME)
    rig.run(start_query)
    return num_state_rows, output


def test_fleet_stream_keeps_one_state_row_per_open_minute(spark, rig):
    samples = [
        row
        for n in range(40)
        for row in series("kube_pod_info", {50: 1}, "whisk", pod=f"w{n}-guest-f")
    ]
    num_state_rows, warehouse = drain_backlog(spark, rig, feeds.FLEET_USAGE, samples)
    assert num_state_rows == 5
    assert values(warehouse.functions.read(), "ts", "replicas") == [
        (60 * minute, 40) for minute in range(1, 6)
    ]


def test_backlog_evicts_processed_samples_and_retains_early_samples_across_failure_and_restart(
    spark, rig, monkeypatch
):
    table = feeds.UNIQUE_SAMPLES.output(spark, rig.output)
    backlog = Backlog(spark, rig.options.checkpoint)
    partitions_dir = Path(rig.options.checkpoint, "backlog", "shelves")

    def start_query():
        return feeds.UNIQUE_SAMPLES.start(rig.landing, table, rig.options)

    rig.run(
        start_query,
        metric_samples=series("m", {10: 1}) + series("ahead", {9000: 9}, delay=-8990),
    )
    previous_run_partitions = {partition.name for partition in partitions_dir.iterdir()}
    simulate_restart(monkeypatch)
    rig.run(start_query, metric_samples=series("m", {1000: 2}))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated failure"
    ):
        inject_failure_after(patch, Backlog, "forget")
        rig.run(start_query, metric_samples=series("m", {2000: 3}))
    advance_clock(spark, rig.options, END_OF_TIME)
    rig.run(start_query)
    assert values(table.read(), "ts", "value") == [
        (10, 1),
        (1000, 2),
        (2000, 3),
        (9000, 9),
    ]
    assert values(backlog.read(0, to_micros(at(9000))), "ts") == [(2000,), (9000,)]
    assert {Path(path).name for path in backlog.leftovers()} == previous_run_partitions
    assert not list(partitions_dir.glob(f"at={to_micros(at(1001))}_*"))


def test_deduplication_keeps_one_state_row_per_open_minute(spark, rig):
    duplicates = [
        row
        for n in range(40)
        for value in (1, 2)
        for row in series("m", {50: value, 70: 3}, pod=str(n))
    ]
    num_state_rows, table = drain_backlog(spark, rig, feeds.UNIQUE_SAMPLES, duplicates)
    assert num_state_rows == 2
    expected = sorted(
        (f'pod="{n}"', str(n), ts, value)
        for n in range(40)
        for ts, value in ((50, 2), (70, 3))
    )
    assert values(table.read(), "series_key", "labels.pod", "ts", "value") == expected


def test_openfaas_stream_keeps_one_state_row_per_open_minute(spark, rig):
    metric = "gateway_function_invocation_total"
    names = [f"f{n:02}" for n in range(40)]
    samples = [
        row
        for name in names
        for row in series(metric, {30: 100, 60: 130}, function_name=name, code="200")
    ]
    num_state_rows, table = drain_backlog(spark, rig, feeds.OPENFAAS_USAGE, samples)
    assert num_state_rows == 1
    assert values(table.read(), "function_name", "ts", "success_invocations") == [
        (name, 60, 60) for name in names
    ]


def test_openwhisk_stream_keeps_one_state_row_per_open_minute(spark, rig):
    metric = "openwhisk_action_activations_total"
    names = [f"f{n:02}" for n in range(40)]
    samples = [
        row
        for name in names
        for row in series(metric, {30: 100, 60: 130}, "whisk", action=name)
    ]
    num_state_rows, table = drain_backlog(spark, rig, feeds.OPENWHISK_USAGE, samples)
    assert num_state_rows == 1
    assert values(table.read(), "function_name", "ts", "success_invocations") == [
        (name, 60, 60) for name in names
    ]


def test_system_stream_keeps_one_state_row_per_open_minute(spark, rig):
    metric = "node_cpu_seconds_total"
    samples = [
        row
        for n in range(40)
        for row in series(metric, {30: 0, 60: 15}, mode="user", cpu=str(n))
    ]
    num_state_rows, table = drain_backlog(spark, rig, feeds.SYSTEM_USAGE, samples)
    assert num_state_rows == 1
    assert values(table.read(), "cluster_name", "ts", "avg_cpu_user") == [
        ("faas", 60, 0.5)
    ]


def test_unused_samples_advance_clock_but_are_not_buffered(spark, rig):
    write_input_tables(rig.folder, cluster_configs=CLUSTERS)
    table = feeds.OPENWHISK_USAGE.output(spark, rig.output)
    activations = series(
        "openwhisk_action_activations_total", {30: 100, 60: 130}, "whisk", action="f"
    )
    unused = series("node_load1", dict.fromkeys(range(500), 1), "whisk")
    rig.run(
        lambda: feeds.OPENWHISK_USAGE.start(rig.landing, table, rig.options),
        metric_samples=activations + unused,
    )
    assert values(table.read(), "function_name", "ts", "success_invocations") == [
        ("f", 60, 60)
    ]
    (partition,) = Path(rig.options.checkpoint, "backlog", "shelves").glob(
        f"at={to_micros(at(500))}_*"
    )
    assert spark.read.parquet(str(partition)).count() == len(activations)
