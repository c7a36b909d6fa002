"""Tests for scalar functions against hand-computed expected values."""

from datetime import date, datetime

import pytest

from fleetmeter.functions import labels, naming
from fleetmeter.functions.histograms import bucket_quantile, sort_and_merge_buckets
from fleetmeter.functions.numbers import magnitude_bucket, parse_number
from fleetmeter.functions.sql import literal
from fleetmeter.functions.times import (
    TimeRange,
    bucket_start,
    parse_epoch_seconds,
    parse_instant,
    utc_date,
)
from tests.builders import INF, BASE_TIMESTAMP, at, create_df, values


def apply(spark, expression: str, column_ddl: str, inputs) -> list:
    df = create_df(spark, f"position int, {column_ddl}", list(enumerate(inputs)))
    return [result for _, result in values(df, "position", f"{expression} AS result")]


def assert_expression_results(
    spark, expression: str, cases: dict, column_ddl: str = "x string"
) -> None:
    assert dict(zip(cases, apply(spark, expression, column_ddl, cases))) == cases


def apply_to_labels(spark, expression: str, *label_sets: dict) -> list:
    return apply(spark, expression, "labels map<string,string>", label_sets)


def test_string_literals_round_trip_special_characters(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "line\nfeed",
        "100%_\\%",
        "é{2}",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


def test_function_from_deployment_pod_strips_last_two_tokens(spark):
    cases = {
        "node-info-5d8f-x2k": "node-info.openfaas-fn",
        "é-1-2": "é.openfaas-fn",
        "a--": "a.openfaas-fn",
        "a-b": ".openfaas-fn",
        "": ".openfaas-fn",
        None: "None",
    }
    assert_expression_results(spark, naming.function_from_deployment_pod("x"), cases)


def test_function_from_guest_pod_uses_suffix_after_last_marker(spark):
    cases = {
        "wsk-1-guest-a-guest-b-c": "bc",
        "myguest-x": "myguestx",
        "w-guest-": "",
        None: "None",
    }
    assert_expression_results(spark, naming.function_from_guest_pod("x"), cases)


def test_only_suffixed_openfaas_names_are_normalized(spark):
    cases = {
        "a-b.openfaas-fn": "ab",
        "a.openfaas-fn.b.openfaas-fn": "a",
        ".openfaas-fn": "",
        "My-fn": "My-fn",
    }
    assert_expression_results(
        spark, naming.normalize_function_name("x", naming.OPENFAAS), cases
    )


def test_function_from_labels_uses_first_present_gateway_label(spark):
    label_sets = (
        {"function_name": "", "container": "c"},
        {"faas_function": "f", "container": "c"},
        {"job": "j"},
    )
    assert apply_to_labels(
        spark, naming.function_from_labels(naming.OPENFAAS), *label_sets
    ) == ["", "f", "System"]


def test_series_keys_are_sorted_by_name_and_escaped(spark):
    label_sets = {"b": 'x"\\', "a1": "", "a": "é"}, {}, None
    assert apply_to_labels(spark, labels.series_key(), *label_sets) == [
        'a="é",a1="",b="x\\"\\\\"',
        "",
        "",
    ]


def test_label_matchers_require_full_match_and_treat_missing_labels_as_empty(spark):
    label_sets = {"job": "web"}, {"job": "webs"}, {"job": "WEB"}, {"job": "web\n"}, {}
    assert apply_to_labels(
        spark, labels.label_matches("job", "db|web"), *label_sets
    ) == [True, False, False, False, False]
    assert apply_to_labels(spark, labels.label_equals("job", ""), *label_sets) == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert apply_to_labels(
        spark, labels.label_not_equals("job", "web"), *label_sets
    ) == [False, True, True, True, True]


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "+Inf", "1e999", "5d", "0x1p3", "n/a", "", None]
    )
    assert_expression_results(
        spark,
        parse_number("x"),
        {"2.56E8": 256e6, "-.5": -0.5, " 7 ": 7, **invalid_cases},
    )


def test_parse_instant_defaults_to_utc(spark):
    valid_cases = {
        "2024-01-01T00:01:00Z": 60,
        "2024-01-01T02:00:00+02:00": 0,
        "2024-01-01 00:00:05.250": 5.25,
    }
    valid_cases |= {
        "2024-01-01T00:01Z": 60,
        "20240101T000100Z": 60,
        "2024-01-01T00:00:05,25": 5.25,
    }
    valid_cases |= {"20240101T02+0100": 3600, "2024-01-01T00:02": 120}
    assert_expression_results(
        spark,
        parse_instant("x"),
        {**valid_cases, **dict.fromkeys(["2024-13-01T00:00:00Z", "2024", "now", None])},
    )


def test_parse_epoch_seconds_rounds_to_nearest_millisecond(spark):
    cases = {
        "1704067200.2074": 0.207,
        "1.7040672002076E9": 0.208,
        "NaN": None,
        "1e300": None,
        "soon": None,
    }
    assert_expression_results(spark, parse_epoch_seconds("x"), cases)


def test_buckets_and_dates_use_utc_and_floor_pre_epoch_timestamps(spark):
    epoch = -BASE_TIMESTAMP.timestamp()
    assert_expression_results(
        spark,
        bucket_start("x", 3600),
        {3599.999: 0, 3600: 3600, epoch - 1: epoch - 3600},
        "x timestamp",
    )
    dates = {
        0: date(2024, 1, 1),
        -0.001: date(2023, 12, 31),
        epoch - 1: date(1969, 12, 31),
    }
    assert_expression_results(spark, utc_date("x"), dates, "x timestamp")


def test_time_range_bounds_are_inclusive(spark):
    time_range = TimeRange(datetime(2024, 1, 1), at(60))
    assert_expression_results(
        spark,
        time_range.holds("x"),
        {-0.001: False, 0: True, 60: True, 60.001: False},
        "x timestamp",
    )
    with pytest.raises(ValueError, match="after its end"):
        TimeRange(at(1), at(0))


def test_magnitude_buckets_are_monotonic(spark):
    buckets = apply(
        spark,
        magnitude_bucket("x"),
        "x double",
        [-1e308, -2, -1e-9, 0, 1e-9, 0.1, 0.11, 5e7, 1e308],
    )
    assert buckets == sorted(buckets)
    assert buckets[5] < buckets[6]


@pytest.mark.parametrize(
    ("share", "buckets", "expected"),
    [
        (0.9, [(1, 9.5), (0.1, 2), (INF, 10), (0.5, 6)], 0.928571429),
        (0.1, [(0.1, 2), (0.5, 6), (1, 9.5), (INF, 10)], 0.05),
        (0.99, [(0.1, 2), (0.5, 6), (1, 9.5), (INF, 10)], 1),
        (0.5, [(1, 2), (1, 2), (2, 6), (INF, 10)], 1.5),
        (0.9, [(1, 8), (2, 3), (3, 10), (INF, 9)], 2.5),
        (0.5, [(1, 5 - 1e-12), (2, 5 - 1e-12), (3, 10), (INF, 10)], 1),
        (0.5, [(-1, 8), (INF, 10)], -1),
        (0.5, [(1, 2), (2, 4)], None),
        (0.5, [(INF, 4)], None),
        (0.5, [(1, 0), (INF, 0)], None),
    ],
)
def test_bucket_quantiles(spark, share, buckets, expected):
    column_ddl = "x array<struct<bound: double, rate: double>>"
    assert apply(
        spark,
        bucket_quantile(sort_and_merge_buckets("x"), share),
        column_ddl,
        [buckets],
    ) == [expected]
