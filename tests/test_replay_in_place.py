"""Test that replay reads files in place when they are ordered by arrival time. All samples are synthetic."""

import os
from dataclasses import replace

from fleetmeter.functions.times import DAY
from fleetmeter.streaming import feeds
from fleetmeter.streaming.replay import replay
from tests.builders import CLUSTERS, write_input_tables, series, values

EXPECTED_CALLS_PER_MINUTE = [(60 * minute, 60) for minute in range(1, 61)]


def calls(timestamps, delay: float = 1) -> list[dict]:
    counter = {ts: 1000 + ts for ts in timestamps}
    return series(
        "gateway_function_invocation_total",
        counter,
        delay=delay,
        function_name="f",
        code="200",
    )


def run_replay(spark, rig) -> tuple[set[str], list[tuple]]:
    """Run a replay and return the stream's source directories and per-minute invocation counts."""
    source_dirs = set()

    def start_query(landing, *args):
        source_dirs.add(landing.folder)
        return feeds.OPENFAAS_USAGE.start(landing, *args)

    data_dir = write_input_tables(rig.folder, cluster_configs=CLUSTERS)
    table = replay(
        spark, data_dir, replace(feeds.OPENFAAS_USAGE, start=start_query), rig.output
    )
    return source_dirs, values(table.read(), "ts", "success_invocations")


def test_ordered_files_are_read_in_place_without_loss_despite_overlap_or_old_mtime(
    spark, rig
):
    # The second file overlaps the first by ten minutes, and its modification time is a year earlier.
    write_input_tables(rig.folder, metric_samples=calls([1200, *range(1830, 3601, 30)]))
    (second_file,) = rig.folder.glob("metric_samples.parquet/*.parquet")
    os.utime(second_file, (second_file.stat().st_mtime - 365 * DAY,) * 2)
    write_input_tables(
        rig.folder,
        metric_samples=calls(set(range(30, 1801, 30)) - {1200})
        + calls([45, 105], delay=301),
    )
    assert run_replay(spark, rig) == ({str(rig.folder)}, EXPECTED_CALLS_PER_MINUTE)


def test_fully_overlapping_files_are_staged_as_slices(spark, rig):
    for start_ts in (30, 60):
        write_input_tables(rig.folder, metric_samples=calls(range(start_ts, 3601, 60)))
    source_dirs, calls_per_minute = run_replay(spark, rig)
    assert str(rig.folder) not in source_dirs
    assert calls_per_minute == EXPECTED_CALLS_PER_MINUTE
