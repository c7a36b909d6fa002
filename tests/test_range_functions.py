"""Tests for range functions against hand-computed results and, on custom grids, Python reference implementations."""

import math
import random
from dataclasses import replace
from itertools import pairwise

import pytest

from fleetmeter.functions.times import TimeRange
from fleetmeter.operators import range_functions as ranges
from fleetmeter.operators.grid import Grid, assign_blocks, collect_blocks
from fleetmeter.operators.vectors import aggregate_by_labels, vector_divide
from tests.builders import INF, BASE_TIMESTAMP, NAN, at, create_df, series, values

COUNTER_CASES = {
    "steady": ({10: 100, 25: 130, 40: 160, 55: 190}, 120, 2),
    "reset in the middle": ({10: 100, 25: 130, 40: 10, 55: 40}, 93.333333333, 2),
    "reset at the end": ({10: 100, 25: 130, 40: 160, 55: 15}, 100, 1),
    "starts near zero": ({10: 2, 25: 32, 40: 62, 55: 92}, 102, 2),
    "starts late": ({40: 100, 50: 110}, 25, 1),
    "on both edges": ({0: 500, 30: 100, 60: 130}, 60, 1),
    "flat": ({10: 7, 55: 7}, 0, 0),
}


def samples(spark, *row_groups):
    return create_df(
        spark, "metric_samples", [row for group in row_groups for row in group]
    )


def test_counter_increase_and_instant_rate(spark):
    cases = [series(name, points) for name, (points, _, _) in COUNTER_CASES.items()]
    counters_df = samples(spark, *cases, series("one sample", {30: 5}))
    expected_increases = sorted(
        (name, 60, increase) for name, (_, increase, _) in COUNTER_CASES.items()
    )
    expected_rates = sorted(
        (name, 60, rate) for name, (_, _, rate) in COUNTER_CASES.items()
    )
    assert (
        values(ranges.counter_increase(counters_df), "metric", "ts", "value")
        == expected_increases
    )
    assert (
        values(ranges.instant_rate(counters_df), "metric", "ts", "value")
        == expected_rates
    )


def test_sample_on_minute_boundary_stays_in_lookback_for_five_steps(spark):
    vector_df = ranges.sample_at_steps(samples(spark, series("m", {480: 7})))
    assert values(vector_df, "ts", "sample_ts", "value") == [
        (t, 480, 7) for t in (480, 540, 600, 660, 720)
    ]


def test_deduplication_keeps_max_finite_value_regardless_of_label_order(spark):
    duplicates = [
        series("m", {1: value}, a="1", b="2") for value in (3, 3, NAN, INF, None)
    ]
    df = samples(
        spark,
        *duplicates,
        series("m", {1: 5, 2: NAN}, b="2", a="1"),
        series("m", {1: 9}, a="1", b=""),
    )
    expected = [('a="1",b=""', 9), ('a="1",b="2"', 5)]
    assert (
        values(ranges.sample_at_steps(df, Grid(lookback=60)), "series_key", "value")
        == expected
    )
    assert values(ranges.latest_samples(df), "series_key", "value") == expected


def test_resampled_delta_is_zero_when_both_readings_use_same_sample(spark):
    df = samples(
        spark,
        series("fresh", {35: 100, 48: 130, 57: 150}),
        series("stale", {35: 100, 48: 130}),
    )
    vector_df = ranges.resampled_delta(df, Grid(span=TimeRange(end=at(60))))
    assert values(vector_df, "metric", "value") == [("fresh", 20), ("stale", 0)]


def test_vector_divide_matches_only_series_with_identical_labels(spark):
    matched = [series("a", {60: 6}, id="x"), series("b", {60: 3}, id="x")]
    matched += [series("a", {60: 1}, id="zero"), series("b", {60: 0}, id="zero")]
    unmatched = series("a", {60: 1}, id="lonely"), series(
        "b", {60: 1}, id="lonely", extra=""
    )
    vector_df = ranges.sample_at_steps(
        samples(spark, *matched, *unmatched), Grid(lookback=60)
    )
    assert values(vector_divide(vector_df, "a", "b"), "series_key", "value") == [
        ('id="x"', 2),
        ('id="zero"', None),
    ]


def test_missing_and_empty_labels_aggregate_together(spark):
    df = samples(
        spark,
        series("m", {60: 1}),
        series("m", {60: 2}, pod=""),
        series("m", {60: 4}, pod="p"),
    )
    aggregated_df = aggregate_by_labels(
        ranges.sample_at_steps(df, Grid(lookback=60)), ["pod"]
    )
    assert values(aggregated_df, "pod", "total", "series_count") == [
        ("", 3, 2),
        ("p", 4, 1),
    ]


def test_grid_requires_positive_durations():
    with pytest.raises(ValueError, match="lookback"):
        Grid(lookback=0)


def get_points_in_window(points, end, width):
    return [(t, v) for t, v in points if end - width < t <= end]


def plain_reading(points, step, grid):
    window = get_points_in_window(points, step, grid.lookback)
    return window[-1][1] if window else None


def plain_slope(points, step, grid):
    window = get_points_in_window(points, step, grid.range)
    if len(window) < 2:
        return None
    (t1, v1), (t2, v2) = window[-2:]
    return (v2 if v2 < v1 else v2 - v1) / (t2 - t1)


def plain_rate(points, step, grid):
    window = get_points_in_window(points, step, grid.range)
    if len(window) < 2:
        return None
    increase = sum(
        curr if curr < prev else curr - prev
        for (_, prev), (_, curr) in pairwise(window)
    )
    span = window[-1][0] - window[0][0]
    intervals = len(window) - 1
    boundary_gaps = window[0][0] - step + grid.range, step - window[-1][0]
    start_gap, end_gap = (
        span / intervals / 2 if 10 * gap * intervals >= 11 * span else gap
        for gap in boundary_gaps
    )
    if increase > 0 and window[0][1] >= 0:
        start_gap = min(start_gap, span * window[0][1] / increase)
    return increase * (span + start_gap + end_gap) / span / grid.range


def plain_delta(points, step, grid):
    times = [
        t for t in range(step - grid.range + 1, step + 1) if t % grid.resolution == 0
    ]
    readings = [v for t in times if (v := plain_reading(points, t, grid)) is not None]
    return readings[-1] - readings[-2] if len(readings) >= 2 else None


def random_counter(seed: int) -> dict:
    rng = random.Random(seed)
    points = {}
    ts = rng.randrange(-400, 0)
    value = rng.randrange(-5, 50)
    while ts < 1500:
        points[ts] = value if rng.random() < 0.9 else rng.choice([NAN, INF])
        ts += rng.choice([1, 5, 10, 10, 15, 15, 30, 31, 70, 340])
        value = value + rng.randrange(20) if rng.random() < 0.85 else rng.randrange(3)
    return points


@pytest.mark.parametrize(
    "grid",
    [
        Grid(
            step=30, range=100, lookback=45, resolution=20, origin=7, steps_per_block=3
        ),
        Grid(step=120, range=50, lookback=400, resolution=5, steps_per_block=1),
    ],
    ids=["overlapping windows", "windows with gaps"],
)
@pytest.mark.parametrize(
    ("operator", "plain"),
    [
        (ranges.sample_at_steps, plain_reading),
        (ranges.instant_rate, plain_slope),
        (ranges.counter_rate, plain_rate),
        (ranges.resampled_delta, plain_delta),
    ],
)
def test_operators_match_python_reference_within_time_bounds(
    spark, operator, plain, grid
):
    counters = {str(seed): random_counter(seed) for seed in range(12)}
    steps = [
        t
        for t in range(101, 1300)
        if (BASE_TIMESTAMP.timestamp() + t - grid.origin) % grid.step == 0
    ]
    expected = {}
    for name, counter in counters.items():
        points = [(t, v) for t, v in counter.items() if math.isfinite(v)]
        expected |= {
            (name, step): v
            for step in steps
            if (v := plain(points, step, grid)) is not None
        }
    df = samples(spark, *(series(name, points) for name, points in counters.items()))
    vector_df = operator(df, replace(grid, span=TimeRange(at(101), at(1299))))
    assert len(expected) > 20
    assert {
        (name, t): v for name, t, v in values(vector_df, "metric", "ts", "value")
    } == pytest.approx(expected, abs=1e-8)


def test_labels_are_serialized_for_shuffle_and_round_trip_unchanged(spark):
    regular_cases = [
        {"b": "2", "a": "1"},
        {"a": ""},
        {"a": "", "b": ""},
        {"a": 'ü,"\\='},
    ]
    # Synthetic edge cases: labels containing the separator, null values and an empty label set.
    edge_cases = [
        {"a": "b\x1f1\x1f2"},
        {"a\x1fb": "1\x1f2"},
        {"a": None, "b": "1\x1f2"},
        {"a": None},
        {},
    ]
    rows = [
        row
        for i, labels in enumerate(regular_cases + edge_cases)
        for row in series("m", {50: i}, **labels)
    ]
    assigned_df = assign_blocks(
        create_df(spark, "metric_samples", rows), Grid(), "60000000L"
    )
    serialized_df = assigned_df.filter("label_text IS NOT NULL AND label_set IS NULL")
    assert values(serialized_df, "sample.v") == [
        (i,) for i in range(len(regular_cases))
    ]
    blocks = {
        row.samples[0].v: list(map(tuple, row.label_set))
        for row in collect_blocks(assigned_df).collect()
    }
    assert blocks == {
        i: sorted(labels.items()) for i, labels in enumerate(regular_cases + edge_cases)
    }


def test_window_is_sliced_from_block_without_filtering_every_sample(spark):
    counter = {
        0: 1,
        60: 100,
        60.000001: 200,
        120: 230,
        120.000001: 500,
        400: 600,
        420: 640,
    }
    rates_df = ranges.instant_rate(samples(spark, series("m", counter)))
    assert dict(values(rates_df, "ts", "value")) == pytest.approx({120: 0.5, 420: 2})
    plan = rates_df._jdf.queryExecution().optimizedPlan().toString()
    (generate_node,) = (
        line
        for line in plan.splitlines()
        if "Generate inline(transform(sequence" in line
    )
    assert "filter(" not in generate_node
