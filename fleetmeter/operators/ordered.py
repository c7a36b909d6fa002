"""Skew-resistant ordered operators that avoid sending all rows of a key to a single task.

Each operator splits a key's rows into slices, applies window functions within each slice, and combines the slices
using one or two summary rows per slice. Results are exact. Keys and timestamps must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import assign, named
from fleetmeter.functions.times import (
    HOUR,
    floor_micros,
    micros_literal,
    seconds_between,
)
from fleetmeter.operators.joins import union_all

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_by and 'ORDER BY ' + order_by} {frame})"


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    slice_seconds: float = HOUR,
) -> DataFrame:
    """Add the previous non-null value of each source column, per key.

    ``columns`` maps output names to source columns. Each key must have at most one row per ``ts``.
    """
    sliced_df = assign(df, slice=_time_slice_expr("ts", slice_seconds))
    slice_keys = [*keys, "slice"]
    last_aggs = {
        name: f"max_by({column}, ts) FILTER (WHERE {column} IS NOT NULL)"
        for name, column in columns.items()
    }
    carryover_exprs = {
        name: f"last({name}, true) {over(keys, 'slice', PRECEDING_ROWS_FRAME)}"
        for name in columns
    }
    summary_df = assign(
        sliced_df.groupBy(*slice_keys).agg(*named(**last_aggs)), **carryover_exprs
    )
    slice_window = over(slice_keys, "ts", PRECEDING_ROWS_FRAME)
    lag_exprs = {
        name: f"coalesce(last({column}, true) {slice_window}, {name})"
        for name, column in columns.items()
    }
    return assign(sliced_df.join(summary_df, slice_keys), **lag_exprs).drop("slice")


def forward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the previous non-null value for the same key and column, with no lookback limit."""
    previous_columns = {f"previous_{column}": column for column in columns}
    fill_exprs = {
        column: f"coalesce({column}, {previous})"
        for previous, column in previous_columns.items()
    }
    return assign(with_previous(df, keys, previous_columns), **fill_exprs).drop(
        *previous_columns
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    band_expr: str,
    weight: str = "1L",
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` in ``order_by`` order, and each key's ``grand_total``.

    ``band_expr`` assigns rows to slices and must be non-decreasing in that order. Null bands are treated as zero.
    """
    banded_df = assign(df, band=f"coalesce({band_expr}, 0L)")
    band_keys = [*keys, "band"]
    band_totals_df = banded_df.groupBy(*band_keys).agg(
        *named(band_total=f"sum({weight})")
    )
    offsets_df = band_totals_df.selectExpr(
        *band_keys,
        f"coalesce(sum(band_total) {over(keys, 'band', PRECEDING_ROWS_FRAME)}, 0) AS running_total",
        f"sum(band_total) {over(keys)} AS grand_total",
    )
    band_cumsum = f"sum({weight}) {over(band_keys, order_by, CUMULATIVE_FRAME)}"
    return assign(
        banded_df.join(offsets_df, band_keys),
        running_total=f"running_total + {band_cumsum}",
    ).drop("band")


def with_lookback_rows(
    df: DataFrame, lookback_seconds: float, slice_seconds: float
) -> DataFrame:
    """Assign each row to its time ``slice`` and replicate it into the slices covering the next ``lookback_seconds``.

    A window partitioned by slice then has that much history for each original row (where ``is_copy`` is false).
    """
    first_slice = _time_slice_expr("ts", slice_seconds)
    last_slice = floor_micros(
        f"unix_micros(ts) + {micros_literal(lookback_seconds)}", slice_seconds
    )
    exploded_df = df.selectExpr(
        "*",
        f"explode(sequence({first_slice}, {last_slice}, {micros_literal(slice_seconds)})) AS slice",
    )
    return assign(exploded_df, is_copy=f"slice != {first_slice}")


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Join each left row to the latest right row with the same keys in ``(ts - tolerance, ts]``.

    Right-side columns are null for unmatched rows. The right side must have at most one row per key and ``ts``.
    """
    value_columns = [column for column in right.columns if column not in (*keys, "ts")]
    packed_right_df = right.selectExpr(
        *keys, "ts", f"struct(ts, {', '.join(value_columns)}) AS offer"
    )
    sliced_left_df = assign(left, slice=_time_slice_expr("ts", tolerance))
    union_df = union_all(
        [sliced_left_df, with_lookback_rows(packed_right_df, tolerance, tolerance)]
    )
    matched_df = assign(
        union_df,
        match=f"last(offer, true) {over([*keys, 'slice'], 'ts, offer IS NULL', CUMULATIVE_FRAME)}",
    )
    within_tolerance = f"{seconds_between('match.ts', 'ts')} < {tolerance}"
    value_exprs = (
        f"IF({within_tolerance}, match.{column}, NULL) AS {column}"
        for column in value_columns
    )
    return matched_df.filter("offer IS NULL").selectExpr(*left.columns, *value_exprs)


def find_episodes(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    threshold: float,
    max_gap: float,
    slice_seconds: float = HOUR,
) -> DataFrame:
    """Find maximal runs of consecutive values at or above ``threshold``, with gaps of at most ``max_gap`` seconds.

    Returns ``started_at``, ``ended_at``, ``point_count`` and ``peak`` per run. Null values are skipped.
    """
    intervals_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys,
        f"{_time_slice_expr('ts', slice_seconds)} AS slice",
        f"{value_col} >= {threshold}D AS high",
        "true AS adjacent",
        "ts AS started_at",
        "ts AS ended_at",
        "1L AS point_count",
        f"{value_col} AS peak",
    )
    slice_keys = [*keys, "slice"]
    runs_df = _merge_adjacent_runs(intervals_df, slice_keys, max_gap)
    # Only a slice's first and last runs can cross a slice boundary, so move them to a shared null slice for merging.
    is_boundary_run = f"run = 1 OR run = max(run) {over(slice_keys)}"
    regrouped_df = assign(
        runs_df, slice=f"IF({is_boundary_run}, NULL, slice)", adjacent="run = 1"
    )
    merged_df = _merge_adjacent_runs(regrouped_df, slice_keys, max_gap)
    return merged_df.filter("high").select(
        *keys, "started_at", "ended_at", "point_count", "peak"
    )


def _merge_adjacent_runs(
    intervals_df: DataFrame, keys: Sequence[str], max_gap: float
) -> DataFrame:
    window = over(keys, "started_at")
    gap = seconds_between(f"lag(ended_at) {window}", "started_at")
    flagged_df = assign(
        intervals_df,
        opens=f"IF(adjacent AND high = lag(high) {window} AND {gap} <= {max_gap}, 0, 1)",
    )
    numbered_df = assign(
        flagged_df, run=f"sum(opens) {over(keys, 'started_at', CUMULATIVE_FRAME)}"
    )
    return numbered_df.groupBy(*keys, "run", "high").agg(
        *named(
            started_at="min(started_at)",
            ended_at="max(ended_at)",
            point_count="sum(point_count)",
            peak="max(peak)",
        )
    )


def _time_slice_expr(timestamp_col: str, slice_seconds: float) -> str:
    # Keep the slice non-nullable. Otherwise, joining on it adds a null filter to one side, which prevents Spark from
    # reusing the input shared by both sides.
    return (
        f"coalesce({floor_micros(f'unix_micros({timestamp_col})', slice_seconds)}, 0L)"
    )
