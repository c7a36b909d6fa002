"""Tests for using the log index to skip responses outside a time range."""

import pytest

from fleetmeter.functions.times import DAY, HOUR, TimeRange
from fleetmeter.jobs.backfill import backfill_all_clusters
from fleetmeter.operators.grid import Grid
from fleetmeter.sinks.tables import DatedTable
from fleetmeter.sources.tables import read_table
from tests.builders import (
    CLUSTERS,
    at,
    write_input_tables,
    log_report_fields,
    log_response,
    observation,
    response,
    values,
)
from tests.rig import inject_failure_after

FIRST_HOUR = TimeRange.of_bucket(at(0), HOUR)
TWO_DAYS_LATE = 2 * DAY // 30


def count_scanned_files(df) -> int:
    """Return the number of files read by the scan of the ``body`` column."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    (scan,) = (
        leaves.apply(i)
        for i in range(leaves.size())
        if "body#" in leaves.apply(i).toString()
    )
    return scan.selectedPartitions().totalNumberOfFiles()


def test_reads_only_responses_overlapping_range_and_indexes_each_file_once(
    spark, rig, monkeypatch
):
    def write_and_query(*responses, time_range=FIRST_HOUR):
        data_dir = write_input_tables(rig.folder, lambda_log_payloads=responses)
        return rig.warehouse.log_index.covering(
            read_table(spark, data_dir, "lambda_log_payloads"), time_range
        )

    out_of_range = log_response(
        1, "f", log_report_fields(-1, 1), log_report_fields(5, 0)
    ), log_response(2, "f", log_report_fields(HOUR, 1))
    write_input_tables(
        rig.folder,
        lambda_log_payloads=[
            *out_of_range,
            response("aws", 3, "<html>", function_name="f"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated failure"
    ):
        inject_failure_after(patch, DatedTable, "append")
        write_and_query(
            log_response(4, "f", log_report_fields(-DAY, 1), log_report_fields(0, 1)),
            log_response(5, "f", log_report_fields(2 * HOUR, 1)),
        )
    matched_df = write_and_query(
        log_response(
            TWO_DAYS_LATE,
            "f",
            log_report_fields(HOUR - 1, 1),
            log_report_fields(2 * DAY, 1),
        )
    )
    assert values(matched_df, "poll_id") == [(4,), (TWO_DAYS_LATE,)]
    assert count_scanned_files(matched_df) == 2

    monkeypatch.setattr("fleetmeter.sinks.log_index.parse_deliveries", None)
    assert write_and_query(time_range=TimeRange(at(3 * DAY))).isEmpty()
    monkeypatch.setattr("fleetmeter.sinks.log_index._MOST_BROADCAST_IDS", 1)
    assert values(write_and_query(), "poll_id") == [(4,), (5,), (TWO_DAYS_LATE,)]


def test_one_minute_backfill_includes_log_line_polled_two_days_late(spark, rig):
    lines_by_poll = {
        1: ("f", 5, 100),
        TWO_DAYS_LATE: ("g", 59, 200),
        300: ("f", 9000, 300),
    }
    data_dir = write_input_tables(
        rig.folder,
        cluster_configs=CLUSTERS,
        lambda_observations=[
            observation(1, name, "Invocations", 5, 1) for name in "fg"
        ],
        lambda_log_payloads=[
            log_response(poll_id, name, log_report_fields(*line))
            for poll_id, (name, *line) in lines_by_poll.items()
        ],
        metric_samples=[],
        gcf_points=[],
    )
    backfill_all_clusters(
        spark, data_dir, rig.warehouse, Grid(span=TimeRange(at(0), at(0)))
    )
    assert values(
        rig.warehouse.functions.read(), "function_name", "billed_duration"
    ) == [("f", 100), ("g", 200)]
    assert values(rig.warehouse.log_index.entries(), "first_ts") == [
        (5,),
        (59,),
        (9000,),
    ]
