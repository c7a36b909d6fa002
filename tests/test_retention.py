"""Test that compaction, point retention and response archive retention keep storage bounded."""

from dataclasses import replace
from pathlib import Path

import pytest

from fleetmeter.functions.times import DAY, HOUR, TimeRange
from fleetmeter.jobs import maintain
from fleetmeter.jobs.retention import ExpiredHourlyStats, expire_points, read_history
from fleetmeter.sinks.tables import SnapshotTable
from fleetmeter.sinks.upkeep import CompactionPolicy
from fleetmeter.sources.responses import USAGE_SOURCES
from fleetmeter.streaming.collection import open_response_archive, start_collection
from fleetmeter.streaming.writes import start_upsert
from tests.builders import (
    CLUSTERS,
    at,
    create_df,
    write_input_tables,
    system_response,
    values,
    write,
)
from tests.rig import inject_failure_after, simulate_restart


def load(table, *writes):
    return table.append(
        create_df(table.spark, "function_writes", list(writes)).drop("written_at")
    )


def history(table) -> list[tuple]:
    return values(
        read_history(table),
        "ts",
        "tier",
        "field",
        "point_count",
        "total",
        "minimum",
        "maximum",
    )


def list_stored_files(table, pattern: str = "date=*") -> list[Path]:
    return sorted(Path(table.path).glob(f"{pattern}/**/*.parquet"))


def test_compaction_bounds_part_count_and_write_amplification():
    policy = CompactionPolicy()
    part_sizes = {}
    rows_rewritten = 0
    for batch_id in range(2000):
        part_sizes[f"batch{batch_id}"] = 1
        if len(part_sizes) > policy.most_parts:
            part_sizes[f"pack{batch_id}"] = sum(
                part_sizes.pop(part) for part in policy.parts_to_pack(part_sizes)
            )
            rows_rewritten += part_sizes[f"pack{batch_id}"]
        assert len(part_sizes) <= policy.most_parts
    assert sum(part_sizes.values()) == 2000 and rows_rewritten < 8 * 2000


def test_stream_compacts_hourly_partitions_and_merges_completed_date(rig):
    table = rig.warehouse.functions
    options = replace(
        rig.options, upkeep=CompactionPolicy(most_parts=3, grace_seconds=0)
    )
    landing = replace(rig.landing, files_per_batch=1)
    yesterday = TimeRange(end=at(-1))

    def start_query():
        return start_upsert(landing.stream("function_writes"), table, options)

    for seq in range(12):
        write_input_tables(
            rig.folder,
            function_writes=[
                write(seq, -60, replicas=seq),
                write(seq, -4000 - seq, replicas=1),
            ],
        )
    assert rig.run(start_query).lastProgress["batchId"] == 11
    assert len(table.read().inputFiles()) == len(list_stored_files(table)) <= 2 * 3
    points = values(table.read(), "ts", "replicas")
    assert points == [*((-4011 + n, 1) for n in range(12)), (-60, 11)]

    rig.run(start_query, function_writes=[write(12, HOUR, replicas=1)])
    assert (
        len(table.read(yesterday).inputFiles()) == 1
        and values(table.read(yesterday), "ts", "replicas") == points
    )
    rig.run(start_query, function_writes=[write(13, -60, replicas=0)])
    assert values(table.read(yesterday), "ts", "replicas") == [*points[:-1], (-60, 0)]


def test_cleanup_defers_deleting_compacted_parts_and_only_lists_previous_run_parts(
    rig, monkeypatch
):
    table = rig.warehouse.functions
    load(table, write(1, 0, replicas=1, wait_time=4))
    (previous_run_file,) = list_stored_files(table)
    simulate_restart(monkeypatch)
    append_result = load(table, write(2, 0, replicas=2))
    pre_compaction_df = table.read()
    table.tidy(append_result, CompactionPolicy(most_parts=1))
    assert (
        values(pre_compaction_df, "replicas", "wait_time") == [(2, 4)]
        and len(list_stored_files(table)) == 3
    )

    table.free(grace_seconds=0)
    assert previous_run_file.exists() and len(list_stored_files(table)) == 2
    assert (
        table.leftovers()[0] == str(previous_run_file.parent)
        and len(table.leftovers()) == 2
    )
    assert len(table.read().inputFiles()) == 1 and values(
        table.read(), "replicas", "wait_time"
    ) == [(2, 4)]


def test_snapshot_table_retains_only_latest_snapshots(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), {"id": "bigint"}, kept=2)
    for batch_id in range(4):
        table.write(spark.range(batch_id, 3), batch_id)
    assert (values(table.latest()), values(table.latest(before=3))) == ([], [(2,)])
    assert len(list(tmp_path.iterdir())) == 2


def test_expired_points_are_deleted_regardless_of_earlier_run_with_longer_retention(
    spark, rig, tmp_path
):
    table = rig.warehouse.functions
    tables = [rig.warehouse.functions, rig.warehouse.infrastructure]
    points = {-2 * HOUR: 5, -60: 0, -1: 4, 0: 7}
    load(
        table,
        write(0, -60, replicas=9),
        *(write(1, t, replicas=value) for t, value in points.items()),
    )
    maintain.apply_write_log(
        create_df(spark, "system_writes", [write(1, DAY + HOUR - 1)]),
        rig.warehouse.infrastructure,
    )
    table.compact()
    assert [
        expire_points(tables, retention) for retention in (DAY + HOUR, DAY, DAY)
    ] == [at(-HOUR), at(0), at(0)]
    assert history(table) == [
        (-2 * HOUR, "hour", "replicas", 1, 5, 5, 5),
        (-HOUR, "hour", "replicas", 2, 4, 0, 4),
        (0, "point", "replicas", 1, 7, 7, 7),
    ]
    assert (
        list_stored_files(table, "date=2023-12-31")
        == list_stored_files(table, "_meta/compacted/date=2023-12-31")
        == []
    )
    hourly_table = maintain.get_hourly_table(spark, str(tmp_path / "hourly"))
    maintain.roll_up_table(table, hourly_table)
    assert values(hourly_table.read(), "bucket", "mean") == [
        (-2 * HOUR, 5),
        (-HOUR, 2),
        (0, 7),
    ]


def test_expiry_counts_values_exactly_once_after_failure_reload_and_late_writes(
    rig, monkeypatch
):
    table = rig.warehouse.functions
    write_log = [
        write(1, 0, replicas=1),
        write(1, 9 * DAY),
        write(1, 2 * DAY, replicas=3),
    ]
    load(table, *write_log)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated failure"
    ):
        inject_failure_after(patch, ExpiredHourlyStats, "absorb")
        expire_points([table], DAY, now=at(2 * DAY))
    simulate_restart(monkeypatch)
    load(table, *write_log, write(2, 0, wait_time=6), write(2, 60, replicas=2))
    expire_points([table], DAY, now=at(2 * DAY))
    assert history(table) == [
        (0, "hour", "replicas", 2, 3, 1, 2),
        (0, "hour", "wait_time", 1, 6, 6, 6),
        (2 * DAY, "point", "replicas", 1, 3, 3, 3),
    ]
    assert [
        str(file.parent) for file in list_stored_files(table, "date=2024-01-01")
    ] == table.leftovers()[:1]


def test_archive_stays_bounded_and_expired_responses_are_quarantined(
    spark, rig, caplog, monkeypatch
):
    options = replace(rig.options, retention_seconds=1.5 * HOUR)
    archive_sizes = []
    write_input_tables(
        rig.folder, cluster_configs=CLUSTERS, **dict.fromkeys(USAGE_SOURCES, [])
    )

    def run_collection(*responses) -> None:
        rig.run(
            lambda: start_collection(rig.landing, rig.warehouse, options),
            range_payloads=responses,
        )
        archive_sizes.append(
            len(list(Path(options.checkpoint).glob("responses/shelves/*")))
        )

    def build_response(hour: int, field: str = "avg_cpu_user") -> dict:
        return system_response("faas", 120 * hour, field, ({}, {hour * HOUR: 0.5}))

    for hour in range(3):
        run_collection(build_response(hour))
    assert archive_sizes == [1, 2, 2]

    simulate_restart(monkeypatch)
    expired_response = build_response(0, "avg_cpu_idle")
    run_collection(
        expired_response,
        build_response(1, "avg_cpu_idle"),
        {**build_response(3), "poll_id": -5},
    )
    points = values(
        rig.warehouse.infrastructure.read(), "ts", "avg_cpu_user", "avg_cpu_idle"
    )
    assert points == [
        (0, 0.5, None),
        (HOUR, 0.5, 0.5),
        (2 * HOUR, 0.5, None),
        (3 * HOUR, 0.5, None),
    ]
    assert values(rig.warehouse.quarantine.read(), "body", "reason") == [
        (expired_response["body"], "expired")
    ]
    assert "1 response(s) landed after the retention period" in caplog.text
    assert len(open_response_archive(spark, options.checkpoint).leftovers()) == 1
