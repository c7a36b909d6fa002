"""Tests for forwarding agent writes and collected polls as line protocol, covering late files, duplicates and failures."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import bucket_start, to_micros
from fleetmeter.operators.merge import upsert_points
from fleetmeter.queries import polls, polls_sql, stored, stored_sql
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE
from fleetmeter.sinks.line_protocol import encode_lines
from fleetmeter.sinks.outbox import Outbox
from fleetmeter.sources.responses import USAGE_SOURCES
from fleetmeter.streaming.forwarding import (
    CYCLE_ORDER_COLUMNS,
    POLL_ORDER_COLUMNS,
    Export,
    start_cycle_export,
    start_poll_forwarding,
    get_unsent_point_states,
)
from tests.builders import (
    CLUSTERS,
    NAN,
    at,
    create_df,
    write_input_tables,
    system_response,
    values,
    write,
)
from tests.compare import run_sql
from tests.rig import inject_failure_after
from tests.test_line_protocol import to_expected_point, parse_line

LINE_PREFIX = r"my\ usage,cluster_name=faas,function_name="


def files(output_dir: str, measurement: str) -> dict[Path, str]:
    return {
        file: file.read_text()
        for file in sorted(Path(output_dir).glob(f"measurement={measurement}/*/part-*"))
    }


def lines(
    file_contents: dict[Path, str], without: dict[Path, str] | None = None
) -> list[str]:
    """Return the lines of all files not in ``without``, asserting that the excluded files are unchanged."""
    without = without or {}
    assert without.items() <= file_contents.items()
    return "".join(
        text for file, text in file_contents.items() if file not in without
    ).splitlines()


def cycle(seconds: int) -> str:
    return f"# cycle_start={to_micros(at(seconds)) // 1000}"


def arrival(seq: int, seconds: float, function: str = "f", **fields) -> dict:
    return write(
        seq,
        0,
        function=function,
        written_at=seconds,
        measurement_category=None,
        **fields,
    )


@pytest.fixture
def by_cycle(spark, rig):
    outboxes = Export(
        spark,
        rig.output,
        CYCLE_ORDER_COLUMNS,
        (FUNCTIONS.named("my usage"), INFRASTRUCTURE),
    )

    def run_export(*writes) -> dict[Path, str]:
        rig.run(
            lambda: start_cycle_export(rig.landing, outboxes, rig.options),
            function_writes=writes,
            system_writes=[],
        )
        return files(rig.output, "my usage")

    return run_export


def test_each_cycle_exports_point_state_as_of_cycle_end(spark, tiny_data_dir):
    sql_by_layout = {
        FUNCTIONS: stored_sql.FUNCTION_POINTS_BY_CYCLE,
        INFRASTRUCTURE: stored_sql.SYSTEM_POINTS_BY_CYCLE,
    }
    expected = {
        (
            to_micros(row.pop("cycle_start")),
            frozenset(to_expected_point(row, layout).items()),
        )
        for layout, sql in sql_by_layout.items()
        for row in run_sql(tiny_data_dir, sql).to_pylist()
    }
    sent_rows = values(
        stored.incremental_export(spark, tiny_data_dir),
        "unix_micros(cycle_start)",
        "line",
    )
    assert len(sent_rows) == len(expected)
    assert {
        (start, frozenset(parse_line(line).items())) for start, line in sent_rows
    } == expected


def test_cycles_export_merged_state_and_later_runs_are_append_only(by_cycle, rig):
    writes = arrival(2, 29, replicas=2), arrival(1, 30, replicas=1, wait_time=5)
    first_output = by_cycle(*writes, *writes)
    assert lines(first_output) == [
        cycle(0),
        f"{LINE_PREFIX}f replicas=2.0 1704067200000",
        cycle(30),
        f"{LINE_PREFIX}f replicas=2.0,wait_time=5.0 1704067200000",
    ]
    second_output = by_cycle(*writes, arrival(3, 200, replicas=2))
    assert lines(second_output, without=first_output) == [
        cycle(180),
        f"{LINE_PREFIX}f replicas=2.0,wait_time=5.0 1704067200000",
    ]
    rig.options = replace(rig.options, checkpoint=f"{rig.options.checkpoint}-new")
    with pytest.raises(FileExistsError, match="not made with the checkpoint"):
        by_cycle()


def test_late_file_is_sent_exactly_once_without_overwriting_newer_state(
    by_cycle, monkeypatch
):
    first_output = by_cycle(arrival(1, 10, replicas=1), arrival(3, 31, replicas=3))
    late_writes = arrival(2, 29, replicas=2, wait_time=5), arrival(
        2, 29, "g", replicas=7
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated failure"
    ):
        inject_failure_after(patch, Outbox, "send")
        by_cycle(*late_writes)
    assert lines(by_cycle(), without=first_output) == [
        cycle(0),
        f"{LINE_PREFIX}g replicas=7.0 1704067200000",
        cycle(30),
        f"{LINE_PREFIX}f replicas=3.0,wait_time=5.0 1704067200000",
    ]


def test_receiver_matches_merged_state_after_each_batch_regardless_of_arrival_order(
    spark,
):
    rng = random.Random(1)
    receiver_state = {}
    processed_writes = []

    def create_write_log(rows: list[dict]):
        return assign(
            create_df(spark, "function_writes", rows),
            cycle_start=bucket_start("written_at", 30),
        )

    def make_random_write() -> dict:
        fields = {
            name: rng.choice([None, NAN, 1, 2, 3]) for name in ("replicas", "wait_time")
        }
        return arrival(
            rng.randrange(6), rng.randrange(150), str(rng.randrange(60)), **fields
        )

    columns = "function_name", "replicas", "wait_time"
    for _ in range(4):
        batch_writes = [make_random_write() for _ in range(100)] + processed_writes[:20]
        sent_rows = values(
            get_unsent_point_states(
                create_write_log(batch_writes),
                create_write_log(processed_writes),
                FUNCTIONS,
            ),
            "cycle_start",
            *columns,
        )
        assert len({row[:2] for row in sent_rows}) == len(sent_rows)
        receiver_state |= {name: (name, *fields) for _, name, *fields in sent_rows}
        processed_writes += batch_writes
        assert sorted(receiver_state.values()) == values(
            upsert_points(create_write_log(processed_writes), FUNCTIONS), *columns
        )
    assert get_unsent_point_states(
        create_write_log(processed_writes),
        create_write_log(processed_writes),
        FUNCTIONS,
    ).isEmpty()


def test_single_cycle_is_partitioned_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points_df = create_df(
        session, "function_writes", [write(1, 0, function=f"f{i}") for i in range(800)]
    )
    encoded_df = encode_lines(
        points_df.withColumnRenamed("written_at", "cycle_start"),
        FUNCTIONS,
        ["cycle_start"],
    )
    Outbox(session, str(tmp_path), FUNCTIONS, CYCLE_ORDER_COLUMNS).send(encoded_df, 0)
    file_contents = files(str(tmp_path), FUNCTIONS.measurement)
    assert (
        len(file_contents) == 8
        and max(text.count("\n") for text in file_contents.values()) < 200
    )
    assert lines(file_contents)[0] == cycle(0) and len(set(lines(file_contents))) == 801


def test_rows_are_forwarded_per_poll_and_match_collected_tables_when_merged_in_order(
    spark, tiny_data_dir
):
    def get_point_key(point: dict) -> tuple:
        return tuple(
            point.get(name) for name in ("poll_id", "measurement", *FUNCTIONS.key)
        )

    def get_expected_points(*queries: str) -> dict:
        layout_queries = zip((FUNCTIONS, INFRASTRUCTURE), queries)
        points = (
            to_expected_point(row, layout)
            for layout, sql in layout_queries
            for row in run_sql(tiny_data_dir, sql).to_pylist()
        )
        return {
            get_point_key(point): {
                name: pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for name, v in point.items()
            }
            for point in points
        }

    sent_rows = values(
        polls.forward_collected_polls(spark, tiny_data_dir), "poll_id", "line"
    )
    merged_points = {}
    per_poll_points = {
        get_point_key(point): point
        for point in (
            parse_line(line) | {"poll_id": poll_id} for poll_id, line in sent_rows
        )
    }
    assert len(per_poll_points) == len(sent_rows)
    assert per_poll_points == get_expected_points(
        polls_sql.FUNCTION_ROWS_BY_POLL, polls_sql.SYSTEM_ROWS_BY_POLL
    )
    for point in (parse_line(line) for _, line in sent_rows):
        merged_points.setdefault(get_point_key(point), {}).update(point)
    assert merged_points == get_expected_points(
        polls_sql.POLLED_FUNCTION_USAGE, polls_sql.CLUSTER_SYSTEM_USAGE
    )


def test_polls_are_sent_exactly_once_even_if_late_and_late_responses_send_only_changed_points(
    spark, rig
):
    outboxes = Export(spark, rig.output, POLL_ORDER_COLUMNS)
    write_input_tables(
        rig.folder, cluster_configs=CLUSTERS, **dict.fromkeys(USAGE_SOURCES, [])
    )

    def run_forwarding(*responses) -> dict[Path, str]:
        rig.run(
            lambda: start_poll_forwarding(rig.landing, outboxes, rig.options),
            range_payloads=responses,
        )
        return files(rig.output, INFRASTRUCTURE.measurement)

    def format_line(fields: str) -> str:
        return f'infra_usage_table,cluster_name=faas {fields},measurement_category="system_usage" 1704067200000'

    def make_cpu_response(poll_id: int, cluster: str = "faas", **overrides) -> dict:
        return system_response(
            cluster, poll_id, "avg_cpu_user", ({}, {0: 0.5}), **overrides
        )

    duplicate_response = make_cpu_response(8)
    first_output = run_forwarding(
        duplicate_response,
        make_cpu_response(9),
        make_cpu_response(9, "stranger"),
        make_cpu_response(10, status=500),
    )
    assert lines(first_output) == [
        "# poll_id=8",
        format_line("avg_cpu_user=0.5"),
        "# poll_id=9",
        format_line("avg_cpu_user=0.5"),
    ]
    second_output = run_forwarding(
        duplicate_response,
        make_cpu_response(7),
        system_response("faas", 9, "avg_cpu_idle", ({}, {0: 0.25})),
    )
    merged_line = format_line("avg_cpu_idle=0.25,avg_cpu_user=0.5")
    assert lines(second_output, without=first_output) == [
        "# poll_id=7",
        format_line("avg_cpu_user=0.5"),
        "# poll_id=9",
        merged_line,
    ]
    assert values(outboxes.quarantine.read(), "poll_id", "reason") == [(10, "failed")]


def test_assembly_and_sort_parallelism_scales_with_poll_count(spark, rig, monkeypatch):
    monkeypatch.setattr("fleetmeter.sources.responses._RESPONSES_PER_TASK", 20)
    monkeypatch.setattr("fleetmeter.sinks.outbox._LINES_PER_TASK", 20)
    outboxes = Export(spark, rig.output, POLL_ORDER_COLUMNS)
    write_input_tables(
        rig.folder, cluster_configs=CLUSTERS, **dict.fromkeys(USAGE_SOURCES, [])
    )
    responses = [
        system_response("faas", poll_id, "avg_cpu_user", ({}, {0: 0.5}))
        for poll_id in range(600)
    ]
    rig.run(
        lambda: start_poll_forwarding(rig.landing, outboxes, rig.options),
        range_payloads=responses,
    )
    rows_per_task_df = (
        outboxes.infrastructure.sent()
        .selectExpr("input_file_name() AS task")
        .groupBy("task")
        .count()
    )
    assert max(values(rows_per_task_df, "count")) < (40,)
    file_contents = files(rig.output, INFRASTRUCTURE.measurement)
    assert len(file_contents) >= 30
    assert lines(file_contents)[::2] == [
        f"# poll_id={poll_id}" for poll_id in range(600)
    ]
