"""Test response parsing. The malformed bodies are synthetic."""

import json

from fleetmeter.plans.quality import poll_health, with_outcome
from fleetmeter.sources.cloud_monitoring import scan_gcf_series
from fleetmeter.sources.cloudwatch import scan_lambda_logs, scan_lambda_metrics
from fleetmeter.sources.prometheus import scan_instant_payloads, scan_range_payloads
from tests.builders import (
    create_df,
    log_report_fields,
    log_response,
    response,
    create_stacked_responses,
    values,
)

VALID_BODY = '{"data":{"result":[{"metric":{"a":"b"},"values":[[1704067260,"1"]]}]}}'
MALFORMED_BODIES = [
    None,
    "null",
    "[]",
    "{}",
    "<html>sign in</html>",
    '{"data":{"result":null}}',
    VALID_BODY + "}",
    VALID_BODY + "]}",
    VALID_BODY + " and more",
    VALID_BODY + '],"x":[1',
    VALID_BODY + ',{"seal":1}],"x":[1',
    '{}],"documents":[{},' + VALID_BODY,
    f"{VALID_BODY},{VALID_BODY}",
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace('"1"', "NaN"),
    VALID_BODY.replace('"1"]', '"1",]'),
    *(VALID_BODY[:length] for length in range(len(VALID_BODY))),
]


def range_row(body, **columns):
    return response(
        "faas", 1, body, category="function_usage", field="replicas", **columns
    )


def test_only_valid_responses_produce_rows(spark):
    valid_row = range_row(f" {VALID_BODY}\n")
    rows = [
        valid_row,
        valid_row,
        range_row(VALID_BODY, status=500),
        range_row(VALID_BODY, status=None),
        *map(range_row, MALFORMED_BODIES),
    ]
    points_df = scan_range_payloads(create_df(spark, "range_payloads", rows))
    assert values(points_df, "response_id", "series_key", "ts", "value") == [
        (valid_row["response_id"], 'a="b"', 60, 1)
    ]


def test_invalid_bodies_are_classified_as_malformed(spark):
    outcomes_df = with_outcome(
        create_stacked_responses(
            spark, range_payloads=list(map(range_row, MALFORMED_BODIES))
        )
    )
    assert values(outcomes_df.filter("outcome != 'malformed'"), "response_id") == []


def test_keys_from_other_sources_do_not_invalidate_body(spark):
    rows = [
        range_row(
            VALID_BODY[:-1] + ',"results":1,"time_series":"x","seal":[1],"corrupt":2}'
        )
    ]
    assert values(
        with_outcome(create_stacked_responses(spark, range_payloads=rows)),
        "outcome",
        "rejected_body",
    ) == [("usable", None)]


def test_poll_health_counts_each_response_under_first_matching_outcome(spark):
    valid_row = range_row(VALID_BODY)
    rows = [
        valid_row,
        valid_row,
        range_row("<html>", status=503),
        range_row("{"),
        range_row({"data": {"result": []}}),
    ]
    health_df = poll_health(
        with_outcome(create_stacked_responses(spark, range_payloads=rows))
    )
    assert values(health_df) == [("range_payloads", "faas", 1, 4, 1, 1, 1, 1, 1, 30)]


def test_range_points_preserve_positions_and_allow_null_values(spark):
    pairs = [
        [],
        [None, "1"],
        [1704067200.5, "+Inf"],
        [1704067260],
        None,
        [1704067320, "2e3"],
    ]
    body = {
        "data": {
            "result": [{"metric": {"a": "b"}}, {"values": pairs, "other": {"key": [1]}}]
        }
    }
    points_df = scan_range_payloads(
        create_df(spark, "range_payloads", [range_row(body)])
    )
    assert values(
        points_df, "series_pos", "point_pos", "series_key", "ts", "value"
    ) == [
        (1, 2, "", 0.5, None),
        (1, 3, "", 60, None),
        (1, 5, "", 120, 2000),
    ]


def test_instant_series_require_timestamp(spark):
    body = {
        "data": {
            "result": [
                {"metric": {"node": "n"}},
                {"value": []},
                {"value": [1704067200.208, "NaN"]},
            ]
        }
    }
    points_df = scan_instant_payloads(
        create_df(spark, "instant_payloads", [range_row(body)])
    )
    assert values(points_df, "series_pos", "ts", "value") == [(2, 0.208, None)]


def test_lambda_timestamps_and_values_are_paired_by_position(spark):
    first_ts = "2024-01-01T00:01:00Z"
    second_ts = "2024-01-01T00:02:00Z"
    results = [
        {
            "Label": "1 - My-fn",
            "Timestamps": [second_ts, "unknown", first_ts],
            "Values": [2.5, 9],
        },
        {"Label": "bare", "Timestamps": [first_ts], "Values": [1, 9]},
        {"Label": "no values ", "Timestamps": [first_ts]},
        {"Timestamps": [first_ts], "Values": [9]},
    ]
    rows = [response("aws", 1, {"MetricDataResults": results}, field="Duration")]
    points_df = scan_lambda_metrics(create_df(spark, "lambda_metric_payloads", rows))
    assert values(
        points_df, "series_pos", "point_pos", "function_name", "ts", "value"
    ) == [
        (0, 0, "My-fn", 120, 2.5),
        (0, 2, "My-fn", 60, None),
        (1, 0, "bare", 60, 1),
        (2, 0, "", 60, None),
    ]


def test_log_fields_match_by_substring_and_use_last_match(spark):
    def build_report_with_field(field, value):
        return [*log_report_fields(1, 100), {"field": field, "value": value}]

    log_records = [
        log_report_fields(5.25, 100, used=None, size="2.56E8"),
        build_report_with_field("corrected.@billedDuration", "7"),
        build_report_with_field("@memorySize or @maxMemoryUsed", "9"),
        build_report_with_field("@billedDuration", "n/a"),
        build_report_with_field("@timestamp", "unknown"),
        log_report_fields(1, 0),
        [],
    ]
    rows = [
        log_response(1, "f", *log_records, search="Timeout"),
        log_response(1, "g", *log_records, search="Running"),
    ]
    reports_df = scan_lambda_logs(create_df(spark, "lambda_log_payloads", rows))
    assert values(
        reports_df,
        "record_pos",
        "ts",
        "billed_duration",
        "pods_mem_sum_bytes",
        "pods_mem_limits",
    ) == [
        (0, 5.25, 100, None, 256e6),
        (1, 1, 7, 64, 128),
        (2, 1, 100, 9, 128),
    ]


def test_gcf_points_are_retained_when_optional_fields_are_missing(spark):
    interval = {"start_time": "2024-01-01T00:01:00.750Z"}
    full_series = {
        "resource": {"labels": {"function_name": "a-b", "region": "r"}},
        "metric": {"labels": {"memory": "256"}},
        "points": [
            {
                "interval": interval,
                "value": {"distribution_value": {"count": 4, "mean": 2.5e8}},
            },
            {"value": {}},
        ],
    }
    minimal_series = {
        "metric": {"labels": {"memory": "unset"}},
        "points": [{"interval": interval, "value": {"int64_value": 2**62}}],
    }
    rows = [
        response(
            "gcf",
            1,
            json.dumps({"time_series": [full_series, minimal_series]}),
            field="execution_times",
        )
    ]
    points_df = scan_gcf_series(create_df(spark, "gcf_payloads", rows))
    assert values(
        points_df,
        "function_name",
        "region",
        "memory",
        "ts",
        "int_value",
        "dist_count",
        "dist_mean",
    ) == [
        (None, None, None, 60, 2**62, None, None),
        ("a-b", "r", 256, 60, None, 4, 2.5e8),
    ]
