"""Tests for usage table writes, reads and compaction."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import TimeRange
from fleetmeter.jobs.maintain import apply_write_log
from fleetmeter.schemas import FUNCTIONS
from fleetmeter.session import run_concurrently
from fleetmeter.sinks.upkeep import CompactionPolicy
from fleetmeter.sinks.usage_table import SchemaMismatchError, UsageTable
from tests.builders import INF, at, create_df, values, write


@pytest.fixture
def table(spark, tmp_path):
    return UsageTable(spark, str(tmp_path / "functions"), FUNCTIONS)


def writes(spark, *rows):
    return create_df(spark, "function_writes", list(rows)).drop("written_at")


def polls(spark, *rows):
    """Create a DataFrame of collection loop rows, using each write sequence number as the poll ID."""
    return assign(writes(spark, *rows), poll_id="write_seq", write_seq="0L", run="1L")


def create_job_rows_df(spark, seconds=0, **fields):
    return writes(spark, write(0, seconds, **fields)).drop("write_seq")


def test_apply_write_log_is_order_independent_and_idempotent(spark, table):
    first_df = writes(spark, write(1, 0, replicas=1, wait_time=2))
    second_df = writes(spark, write(2, 0, replicas=5))
    for batch_df in (second_df, first_df, first_df):
        apply_write_log(batch_df, table)
    assert values(table.read(), "replicas", "wait_time") == [(5, 2)]


def test_upsert_overrides_stored_values_and_preserves_omitted_columns(spark, table):
    table.append(writes(spark, write(10**15, 0, replicas=9, wait_time=2)))
    table.upsert(
        writes(spark, write(0, 0, replicas=1)).select(*FUNCTIONS.key, "replicas")
    )
    assert values(table.read(), "replicas", "wait_time", "measurement_category") == [
        (1, 2, "usage")
    ]


@pytest.mark.parametrize("earlier", [[], [write(5, 0, replicas=9, wait_time=9)]])
def test_new_agent_writes_override_upserts_but_replayed_writes_do_not(
    spark, table, earlier
):
    later = [write(999_999, 0, replicas=0.5)]
    apply_write_log(writes(spark, *earlier), table)
    table.upsert(create_job_rows_df(spark, replicas=1, wait_time=1))
    for write_log in (later, earlier, later):
        apply_write_log(writes(spark, *write_log), table)
        assert values(table.read(), "replicas", "wait_time") == [(0.5, 1)]
    table.upsert(create_job_rows_df(spark, replicas=0.25))
    apply_write_log(writes(spark, *earlier, *later), table)
    assert values(table.read(), "replicas", "wait_time") == [(0.25, 1)]


def test_read_skips_merge_until_premerged_hour_is_updated(spark, table):
    for seconds in (0, 3600):
        table.upsert(
            create_job_rows_df(spark, seconds, replicas=2, wait_time=INF), merged=True
        )
    assert "Aggregate" not in table.read()._jdf.queryExecution().analyzed().toString()
    assert table.read().columns == list(FUNCTIONS.types)
    table.upsert(create_job_rows_df(spark, replicas=1), merged=True)
    assert values(table.read(), "ts", "replicas", "wait_time") == [
        (0, 1, None),
        (3600, 2, None),
    ]


def test_append_and_compaction_handle_out_of_range_timestamps(spark, table):
    for seq in range(2):
        df = assign(
            writes(spark, write(seq, 0, replicas=seq)), ts="timestamp_seconds(4e11)"
        )
        table.tidy(table.append(df), CompactionPolicy(most_parts=1))
    assert (
        values(table.read(), "replicas") == [(1,)]
        and len(table.read().inputFiles()) == 1
    )


def test_concurrent_appends_write_all_rows_to_files_sorted_by_key(
    spark, table, tmp_path
):
    batches = [
        writes(spark, *(write(1, -t, function=str(job_id)) for t in range(1, 51)))
        for job_id in range(6)
    ]
    run_concurrently(spark, *(partial(table.append, batch_df) for batch_df in batches))
    assert table.read().count() == 300
    for file in tmp_path.rglob("*.parquet"):
        timestamps = pq.read_table(file)["ts"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_empty_write_log_creates_no_files(spark, table, tmp_path):
    apply_write_log(writes(spark), table)
    assert list(tmp_path.iterdir()) == []
    assert table.read().columns == list(FUNCTIONS.types)
    assert table.read().isEmpty()


def test_append_rejects_schema_mismatches_and_null_keys(spark, table):
    df = writes(spark, write(1, 0))
    with pytest.raises(
        SchemaMismatchError,
        match="ts is missing; replicas is string, not double; colour is not a column",
    ):
        table.append(assign(df.drop("ts"), replicas="'many'", colour="'red'"))
    with pytest.raises(Exception, match="function_name must not be null"):
        table.append(writes(spark, write(1, 0, function=None)))
    assert table.read().isEmpty()


def test_restating_poll_without_value_restores_previous_value(spark, table):
    initial_rows = (
        write(1, 0, replicas=1),
        write(2, 0, replicas=2),
        write(2, 0, "other", replicas=7),
    )
    table.append_polls(polls(spark, *initial_rows), revision=0)
    table.append(writes(spark, write(2, 120, replicas=4)))
    table.append_polls(polls(spark, write(2, 60, replicas=3)), revision=1)
    table.tidy(TimeRange(at(0), at(0)), CompactionPolicy(most_parts=1))
    table.restate(polls(spark, write(2, 0)), revision=1)
    stored_rows = values(table.read(), "cluster_name", "ts", "replicas")
    assert stored_rows == [
        ("faas", 0, 1),
        ("faas", 60, 3),
        ("faas", 120, 4),
        ("other", 0, 7),
    ]


def test_compact_into_copies_only_latest_writes_in_range(spark, table, tmp_path):
    table.append(
        writes(
            spark, *(write(seq, t, replicas=seq) for seq in range(6) for t in (-60, 0))
        )
    )
    target = UsageTable(spark, str(tmp_path / "compacted"), FUNCTIONS)
    table.compact_into(target, TimeRange(end=at(0) - timedelta(microseconds=1)))
    assert values(target.writes(), "write_seq", "ts", "replicas") == [(5, -60, 5)]
    assert [
        partition.name for partition in (tmp_path / "compacted").glob("date=*")
    ] == ["date=2023-12-31"]


def test_range_read_prunes_files_from_older_batches_and_restatements(spark, table):
    def append_and_restate(batch_id: int, seconds: int) -> None:
        table.append_polls(
            polls(spark, write(batch_id, seconds, replicas=batch_id)), revision=batch_id
        )
        table.restate(polls(spark, write(batch_id, seconds)), revision=batch_id)

    last_hour = TimeRange(at(7300), at(10_900))
    append_and_restate(9, 9000)
    initial_files = sorted(table.read(last_hour).inputFiles())
    for batch_id, seconds in enumerate((-90_000, -60, 0, 7199)):
        append_and_restate(batch_id, seconds)
    assert (
        sorted(table.read(last_hour).inputFiles()) == initial_files
        and len(initial_files) == 2
    )
    assert table.newest_time() == at(9000)


def test_read_uses_compacted_date_partition_until_it_changes(spark, table):
    for seq in range(3):
        table.append_polls(
            polls(spark, write(seq, -60, replicas=seq), write(seq, 0, replicas=seq)),
            revision=0,
        )
    expected_rows = values(table.read())
    yesterday = TimeRange(end=at(-1))
    table.compact(yesterday)
    assert values(table.read()) == expected_rows
    assert ["/compacted/" in file for file in table.read(yesterday).inputFiles()] == [
        True
    ]
    table.restate(polls(spark, write(2, -60)), revision=1)
    assert values(table.read(), "ts", "replicas") == [(-60, 1), (0, 2)]


def test_compact_into_preserves_append_and_upsert_precedence(spark, table, tmp_path):
    target = UsageTable(spark, str(tmp_path / "compacted"), FUNCTIONS)
    initial_df = writes(spark, write(10**15, 0, replicas=7))
    table.append(initial_df)
    table.upsert(create_job_rows_df(spark, replicas=9))
    table.upsert(create_job_rows_df(spark, replicas=5))
    table.compact_into(target)
    target.append(initial_df)
    assert values(target.read(), "replicas") == [(5,)]
    target.upsert(create_job_rows_df(spark, replicas=1))
    assert values(target.read(), "replicas") == [(1,)]
    target.append(writes(spark, write(10**15 + 1, 0, replicas=0)))
    assert values(target.read(), "replicas") == [(0,)]
