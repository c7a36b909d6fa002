"""The cloud, lateness and unique-sample stream tables store each row exactly once, in a bounded number of directories."""

from dataclasses import replace
from pathlib import Path

import pytest

from fleetmeter.cli import parse_arguments
from fleetmeter.sinks.tables import BatchTable
from fleetmeter.sinks.upkeep import CompactionPolicy
from fleetmeter.streaming.feeds import LATENESS, UNIQUE_SAMPLES
from tests.builders import write_input_tables, series, values
from tests.rig import inject_failure_after, simulate_restart

EAGER_MAINTENANCE = CompactionPolicy(most_parts=2, grace_seconds=0)


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), {"id": "bigint"}, order=["id"])


def add(
    table: BatchTable,
    batch_id: int,
    value: int,
    policy: CompactionPolicy = EAGER_MAINTENANCE,
) -> None:
    table.write(table.spark.range(value, value + 1, numPartitions=1), batch_id, policy)


def folders(table: BatchTable) -> set[str]:
    return set(map(str, Path(table.path).iterdir()))


def test_compaction_bounds_small_part_count_and_skips_full_parts():
    policy = CompactionPolicy(full_bytes=500)
    sizes = []
    rewritten_bytes = 0
    for _ in range(5000):
        sizes.append(1)
        if count := policy.latest_to_pack(reversed(sizes)):
            assert max(sizes[-count:]) < policy.full_bytes
            sizes[-count:] = [sum(sizes[-count:])]
            rewritten_bytes += sizes[-1]
    assert (
        sum(sizes) == 5000
        and len(sizes) <= 5000 // 500 + policy.most_parts
        and rewritten_bytes < 6 * 5000
    )


def test_compaction_preserves_duplicate_rows_and_bounds_directory_count(table):
    assert table.read().isEmpty()
    for batch_id in range(9):
        add(table, batch_id, batch_id % 3)
        assert len(folders(table)) <= EAGER_MAINTENANCE.most_parts + 1
    assert values(table.read()) == [(n // 3,) for n in range(9)] and values(
        table.read(8)
    ) == [(2,)]


def test_batch_retry_after_compaction_failure_overwrites_its_rows(table, monkeypatch):
    for batch_id in range(3):
        add(table, batch_id, batch_id)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated failure"
    ):
        inject_failure_after(patch, BatchTable, "_pack")
        add(table, 3, 99)
    assert values(table.read()) == [(0,), (1,), (2,), (99,)]

    simulate_restart(monkeypatch)
    previous_run_dirs = folders(table)
    add(table, 3, 3)
    assert values(table.read()) == [(0,), (1,), (2,), (3,)]
    assert len(table.leftovers()) == 4 and set(
        table.leftovers()
    ) < previous_run_dirs < folders(table)


def test_grace_period_retains_superseded_directories_for_active_readers(table):
    grace_policy = replace(EAGER_MAINTENANCE, grace_seconds=600)
    for batch_id in range(3):
        add(table, batch_id, batch_id, grace_policy)
    snapshot_df = table.read()
    add(table, 3, 3, grace_policy)
    assert (
        values(snapshot_df) == [(0,), (1,), (2,)]
        and len(table.read().inputFiles()) == 2
    )
    add(table, 4, 4)
    assert len(folders(table)) == 3 and not table.leftovers()


def test_stream_compacts_tables_and_cli_lists_leftovers_from_previous_run(
    spark, rig, monkeypatch, capsys
):
    sink = LATENESS.output(spark, rig.output)
    source = replace(rig.landing, files_per_batch=1)
    options = replace(rig.options, upkeep=CompactionPolicy(most_parts=2))
    for second in range(4):
        write_input_tables(
            rig.folder, metric_samples=series("m", {second: 7}, delay=400)
        )
    rig.run(lambda: LATENESS.start(source, sink, options))
    assert (
        values(sink.totals()) == [("faas", 0, 0, 4, 400)]
        and len(sink.late_rows.read().inputFiles()) == 2
    )

    simulate_restart(monkeypatch)
    path_args = (
        "--warehouse",
        rig.output,
        "--stream",
        options.checkpoint,
        "--export",
        f"{rig.output}/lines",
    )
    args = parse_arguments(["leftovers", *path_args])
    args.run(spark, args)
    listed_paths = capsys.readouterr().out.split()
    assert listed_paths == sink.leftovers() and len(listed_paths) == 2 * 3


def test_unique_samples_stream_deduplicates_and_bounds_directory_count(spark, rig):
    sink = UNIQUE_SAMPLES.output(spark, rig.output)
    source = replace(rig.landing, files_per_batch=1)
    seconds = [3600 * hour for hour in range(1, 7)]
    for second in seconds:
        write_input_tables(
            rig.folder,
            metric_samples=series("m", {second: 1}) + series("m", {second: 2}),
        )
    rig.run(
        lambda: UNIQUE_SAMPLES.start(
            source, sink, replace(rig.options, upkeep=EAGER_MAINTENANCE)
        )
    )
    assert values(sink.read(), "ts", "value") == [
        (second, 2) for second in seconds[:-1]
    ]
    assert len(folders(sink)) <= EAGER_MAINTENANCE.most_parts + 1
