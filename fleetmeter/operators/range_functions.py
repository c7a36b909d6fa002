"""Evaluate scraped series on a time grid: instant values, counter increases, rates and deltas.

*Samples* have the columns ``cluster_name``, ``metric``, ``labels``, ``ts`` and ``value``. Non-finite values are
ignored, and duplicates for the same series and timestamp resolve to the maximum value. A *vector* has the same
columns plus ``series_key``, with ``ts`` aligned to the grid.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import LABEL_SET, series_key
from fleetmeter.functions.numbers import MICROS_PER_SECOND, is_finite
from fleetmeter.functions.sql import (
    assign,
    with_columns_evaluated_once,
    named,
    case_when,
)
from fleetmeter.functions.times import floor_micros, micros_literal
from fleetmeter.operators.grid import (
    MINUTE_GRID,
    DEDUPLICATE_SAMPLES,
    Grid,
    assign_blocks,
    collect_blocks,
    with_labels,
)

SAMPLE_COLUMNS = ("cluster_name", "metric", "labels", "ts", "value")


@dataclass(frozen=True)
class RangeFunction:
    """SQL expressions that compute one value from the ``points`` preceding an evaluation time ``step``.

    A point is a struct of timestamp ``t`` (epoch microseconds) and value ``v``.

    Attributes:
        history: Maximum lookback in seconds.
        reach: Lookback for the current series, in microseconds.
        value: Result expression. May reference ``step``, the ``oldest``, ``previous`` and ``newest`` points,
            the point count ``n`` and ``lost``.
        needed: Minimum number of points required to produce a result.
        points: Input points, derived from the samples in the lookback window.
        lost: Counter reset correction: the total lost to resets between the points. Zero if not applicable.
    """

    history: float
    reach: str
    value: str
    needed: str = "2"
    points: str = "points"
    lost: str = "0D"


def reading(grid: Grid) -> RangeFunction:
    """Build a range function that returns the latest sample value in the lookback window."""
    return RangeFunction(
        grid.lookback, micros_literal(grid.lookback), "newest.v", needed="1"
    )


def increase(grid: Grid) -> RangeFunction:
    """Build a range function for a counter's increase, corrected for resets and extrapolated to the range boundaries.

    If the gap to a boundary is at least 1.1 times the average sample interval, the series is assumed to start or end
    within the range and is extrapolated by only half an interval. The counter is never extrapolated below zero.
    """
    duration = "(newest.t - oldest.t)"
    delta = "(newest.v - oldest.v + lost)"

    def extrapolation_expr(gap: str) -> str:
        return f"IF(10 * ({gap}) * (n - 1) >= 11 * {duration}, {duration} / (n - 1) / 2, {gap})"

    time_to_zero = (
        f"IF({delta} > 0 AND oldest.v >= 0, {duration} * oldest.v / {delta}, NULL)"
    )
    time_to_start = f"least({extrapolation_expr(f'oldest.t - step + {micros_literal(grid.range)}')}, {time_to_zero})"
    value = f"{delta} * (({duration} + {time_to_start} + {extrapolation_expr('step - newest.t')}) / {duration})"
    pre_reset_values = "filter(points.v, (v, i) -> v > get(points, i + 1).v)"
    reset_correction = f"IF(points.v = sort_array(points.v), 0D, aggregate({pre_reset_values}, 0D, (total, v) -> total + v))"
    return RangeFunction(
        grid.range, micros_literal(grid.range), value, lost=reset_correction
    )


def rate(grid: Grid) -> RangeFunction:
    """Build a range function for a counter's per-second increase."""
    function = increase(grid)
    return replace(function, value=f"{function.value} / {grid.range}D")


def last_slope(grid: Grid) -> RangeFunction:
    """Build a range function for the per-second rate between the last two samples in the range.

    A decrease is treated as a counter reset to zero.
    """
    delta = "IF(newest.v < previous.v, newest.v, newest.v - previous.v)"
    return RangeFunction(
        grid.range,
        micros_literal(grid.range),
        f"{delta} / ((newest.t - previous.t) / {MICROS_PER_SECOND}D)",
    )


def last_resampled_change(grid: Grid) -> RangeFunction:
    """Build a range function for the delta of the last two values in the range, resampled at the grid resolution."""
    bounds = (
        floor_micros(time, grid.resolution)
        for time in (f"step - {micros_literal(grid.range)}", "step")
    )
    times = f"filter(sequence({', '.join(bounds)}, {micros_literal(grid.resolution)}), t -> t > step - {micros_literal(grid.range)})"
    latest_point = f"try_element_at(filter(points, point -> point.t <= t AND point.t > t - {micros_literal(grid.lookback)}), -1)"
    max_lookback = grid.range + grid.lookback
    resampled_points = f"array_compact(transform({times}, t -> {latest_point}))"
    return RangeFunction(
        max_lookback,
        micros_literal(max_lookback),
        "newest.v - previous.v",
        points=resampled_points,
    )


def dispatch_by(column: str, functions: Mapping[str, RangeFunction]) -> RangeFunction:
    """Build a range function that dispatches each series to one of ``functions`` by the value of ``column``."""
    case_exprs = {
        attr: case_when(
            column,
            {name: getattr(function, attr) for name, function in functions.items()},
        )
        for attr in ("reach", "value", "needed", "points", "lost")
    }
    return RangeFunction(
        max(function.history for function in functions.values()), **case_exprs
    )


def evaluate_blocks(
    blocks_df: DataFrame, grid: Grid, function: RangeFunction
) -> DataFrame:
    """Evaluate a range function on collected blocks, returning one row per step that has a result.

    The ``block`` and ``samples`` columns are replaced with ``ts`` and ``value``.
    """
    first_step = grid.first_step_from("greatest(block, samples[0].t)")
    last_step = grid.last_step_before(f"block + {micros_literal(grid.block_seconds)}")
    bounds = f"transform(sequence({first_step}, {last_step}, {micros_literal(grid.step)}), step -> struct(step, step - reach))"
    series_df = assign(
        assign(blocks_df, samples=DEDUPLICATE_SAMPLES, reach=function.reach),
        times="array_compact(samples.t)",
    )
    windows_df = series_df.selectExpr(
        "* EXCEPT (block, reach)", f"inline({bounds}) AS (step, since)"
    )
    indexed_df = with_columns_evaluated_once(
        windows_df,
        passed=_count_at_or_before("since"),
        seen=_count_at_or_before("step"),
    )
    points_df = with_columns_evaluated_once(
        indexed_df, points="slice(samples, passed + 1, seen - passed)"
    )
    steps_df = points_df.drop("samples", "times", "since", "passed", "seen")
    summary_exprs = {
        "n": "size(points)",
        "oldest": "get(points, 0)",
        "previous": "try_element_at(points, -2)",
        "newest": "try_element_at(points, -1)",
        "lost": function.lost,
    }
    valid_df = assign(steps_df, points=function.points).filter(
        f"size(points) >= {function.needed}"
    )
    return assign(valid_df, **summary_exprs).selectExpr(
        f"* EXCEPT (step, points, {', '.join(summary_exprs)})",
        "timestamp_micros(step) AS ts",
        f"{function.value} AS value",
    )


def evaluate(samples: DataFrame, grid: Grid, function: RangeFunction) -> DataFrame:
    """Apply a range function to every series at every step, in a single shuffle."""
    in_range_df = samples.filter(
        grid.span.widened(before=function.history).holds("ts")
    ).select(*SAMPLE_COLUMNS)
    blocks_df = collect_blocks(assign_blocks(in_range_df, grid, function.reach))
    return evaluate_blocks(
        with_labels(assign(blocks_df, series_key=series_key("label_set"))),
        grid,
        function,
    )


def sample_at_steps(samples: DataFrame, grid: Grid = MINUTE_GRID) -> DataFrame:
    """Return each series' latest value at every step, with the source sample's timestamp as ``sample_ts``."""
    vector_df = evaluate(samples, grid, replace(reading(grid), value="newest"))
    return assign(vector_df, sample_ts="timestamp_micros(value.t)", value="value.v")


def counter_increase(samples: DataFrame, grid: Grid = MINUTE_GRID) -> DataFrame:
    """Compute each counter's extrapolated increase over the range ending at each step."""
    return evaluate(samples, grid, increase(grid))


def counter_rate(samples: DataFrame, grid: Grid = MINUTE_GRID) -> DataFrame:
    """Compute each counter's extrapolated per-second rate over the range ending at each step."""
    return evaluate(samples, grid, rate(grid))


def instant_rate(samples: DataFrame, grid: Grid = MINUTE_GRID) -> DataFrame:
    """Compute each counter's per-second rate from its last two samples as of each step."""
    return evaluate(samples, grid, last_slope(grid))


def resampled_delta(samples: DataFrame, grid: Grid = MINUTE_GRID) -> DataFrame:
    """Compute each series' delta over the last resolution interval as of each step, without correcting for resets."""
    return evaluate(samples, grid, last_resampled_change(grid))


def latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample of each series, with no lookback limit."""
    series_df = assign(samples.filter(is_finite("value")), label_set=LABEL_SET)
    latest_df = series_df.groupBy("cluster_name", "metric", "label_set").agg(
        *named(sample="max(struct(ts, value))")
    )
    return with_labels(latest_df).selectExpr(
        "* EXCEPT (sample)", f"{series_key()} AS series_key", "sample.*"
    )


def _count_at_or_before(cutoff: str) -> str:
    """Build an expression that counts the ``times`` at or before ``cutoff``.

    Sorting a non-nullable numeric array is faster than evaluating a lambda for each element.
    """
    sentinel = f"coalesce({cutoff} + 1, 0L)"
    return f"int(array_position(sort_array(concat(times, array({sentinel}))), {sentinel})) - 1"
