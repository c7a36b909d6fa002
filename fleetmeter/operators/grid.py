"""Define the evaluation grid and group samples into blocks for the shuffle.

Every range function needs a series' samples in time order. Rather than being sorted whole, a series is split
into *blocks* of a few steps, each holding the samples within its steps' lookback windows. Blocks are partially
aggregated before the shuffle, so labels are shuffled once per block and duplicate samples are removed. A long or
dense series can be distributed over as many tasks as it has blocks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import LABEL_SET
from fleetmeter.functions.numbers import is_finite
from fleetmeter.functions.sql import assign, with_columns_evaluated_once, named
from fleetmeter.functions.times import (
    ALL_TIME,
    TimeRange,
    ceil_micros,
    floor_micros,
    micros_literal,
    to_micros,
)

SAMPLE = "named_struct('t', unix_micros(ts), 'v', value)"
COLLECT_SAMPLES = "sort_array(collect_set(sample))"

# Samples are sorted, so keeping the last one per timestamp keeps the greatest value.
DEDUPLICATE_SAMPLES = (
    "filter(samples, (sample, i) -> NOT sample.t <=> get(samples, i + 1).t)"
)

PACKED_LABEL_TYPES = {
    "label_text": "string",
    "label_set": "array<struct<key: string, value: string>>",
}
_SEPARATOR = r"'\u001F'"


@dataclass(frozen=True)
class Grid:
    """The evaluation times and lookback windows for a series. Durations are in seconds.

    Attributes:
        step: Interval between evaluation times, which are ``origin + k * step``.
        range: A rate at time ``t`` uses the samples in ``(t - range, t]``.
        lookback: A reading at time ``t`` is the latest sample in ``(t - lookback, t]``.
        resolution: Interval between the readings of a resampled series.
        origin: Any one evaluation time, in epoch seconds.
        span: Only evaluation times in this range are computed; earlier samples are read as needed.
        steps_per_block: Number of steps evaluated per block. Lower it for very dense series.
    """

    step: float = 60
    range: float = 60
    lookback: float = 300
    resolution: float = 10
    origin: float = 0
    span: TimeRange = ALL_TIME
    steps_per_block: int = 10

    def __post_init__(self) -> None:
        for name in ("step", "range", "lookback", "resolution", "steps_per_block"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")

    def first_step_from(self, time: str) -> str:
        """Return SQL for the first evaluation time at or after ``time``, both in epoch microseconds."""
        if self.span.start:
            time = f"greatest({time}, {to_micros(self.span.start)}L)"
        return ceil_micros(time, self.step, self.origin)

    def last_step_before(self, time: str) -> str:
        """Return SQL for the last evaluation time strictly before ``time``, both in epoch microseconds."""
        upper_bound = (
            f"least({time} - 1, {to_micros(self.span.end)}L)"
            if self.span.end
            else f"{time} - 1"
        )
        return floor_micros(upper_bound, self.step, self.origin)

    @property
    def block_seconds(self) -> float:
        """The duration of a block in seconds."""
        return self.step * self.steps_per_block


MINUTE_GRID = Grid()


def pack_labels(df: DataFrame) -> DataFrame:
    """Serialize ``labels`` into a ``label_text`` string, which is much smaller and faster to sort than key-value pairs.

    The string lists the sorted label names followed by their values. Labels that would not round-trip are stored
    in ``label_set`` instead, which is otherwise null. Input that is already packed is returned unchanged.
    """
    if "label_text" in df.columns:
        return df
    content_expr = f"concat_ws(' ', map_keys(labels), array_join(map_values(labels), ' ', {_SEPARATOR}))"
    text_expr = f"concat_ws({_SEPARATOR}, label_set.key, label_set.value)"
    is_packable = f"size(label_set) > 0 AND is_valid_utf8(content) AND NOT contains(content, {_SEPARATOR})"
    label_set_df = df.selectExpr(
        "* EXCEPT (labels)", f"{LABEL_SET} AS label_set", f"{content_expr} AS content"
    )
    return assign(label_set_df, is_plain=is_packable).selectExpr(
        "* EXCEPT (label_set, content, is_plain)",
        f"IF(is_plain, {text_expr}, NULL) AS label_text",
        "IF(is_plain, NULL, label_set) AS label_set",
    )


def unpack_labels(df: DataFrame) -> DataFrame:
    """Deserialize packed labels into a ``label_set`` column."""
    label_count = "int(size(parts) div 2)"
    pairs_expr = f"arrays_zip(slice(parts, 1, {label_count}), slice(parts, {label_count} + 1, {label_count}))"
    label_set_expr = f"IF(parts IS NULL, label_set, CAST({pairs_expr} AS {PACKED_LABEL_TYPES['label_set']}))"
    split_df = assign(df, parts=f"split(label_text, {_SEPARATOR})")
    unpacked_df = with_columns_evaluated_once(split_df, unpacked=label_set_expr)
    return unpacked_df.selectExpr(
        "* EXCEPT (label_text, label_set, parts, unpacked)", "unpacked AS label_set"
    )


def assign_blocks(samples: DataFrame, grid: Grid, lookback_micros: str) -> DataFrame:
    """Assign each finite sample to every block with a step whose ``lookback_micros`` window contains it.

    ``labels`` are packed, and ``ts`` and ``value`` are replaced by ``block`` and ``sample``. All other columns are
    kept and treated as part of the series key.
    """
    step_ranges_df = pack_labels(samples.filter(is_finite("value"))).selectExpr(
        "* EXCEPT (ts, value)",
        f"{SAMPLE} AS sample",
        f"{grid.first_step_from('unix_micros(ts)')} AS first_step",
        f"{grid.last_step_before(f'unix_micros(ts) + {lookback_micros}')} AS last_step",
    )
    first_block, last_block = (
        floor_micros(step, grid.block_seconds, grid.origin)
        for step in ("first_step", "last_step")
    )
    blocks_expr = f"IF(first_step <= last_step, sequence({first_block}, {last_block}, {micros_literal(grid.block_seconds)}), NULL)"
    return step_ranges_df.selectExpr(
        "* EXCEPT (first_step, last_step)", f"explode({blocks_expr}) AS block"
    )


def block_keys(assigned_df: DataFrame) -> list[str]:
    """Return the columns of the ``assign_blocks`` output that identify one block of one series."""
    return [column for column in assigned_df.columns if column != "sample"]


def collect_blocks(assigned_df: DataFrame, **extra: str) -> DataFrame:
    """Aggregate to one row per series and block, with its distinct ``samples`` sorted by time and value.

    Packed labels are unpacked into ``label_set``. Keyword arguments define additional aggregates.
    """
    keys = block_keys(assigned_df)
    # Spark sorts by the grouping keys; a leading hash key avoids most comparisons of whole label sets.
    hashed_df = assign(assigned_df, key_hash=f"xxhash64({', '.join(keys)})")
    blocks_df = (
        hashed_df.groupBy("key_hash", *keys)
        .agg(*named(samples=COLLECT_SAMPLES, **extra))
        .drop("key_hash")
    )
    return unpack_labels(blocks_df) if "label_text" in keys else blocks_df


def with_labels(df: DataFrame) -> DataFrame:
    """Convert ``label_set`` back into the ``labels`` map column."""
    return df.selectExpr(
        "* EXCEPT (label_set)", "map_from_entries(label_set) AS labels"
    )
