"""Deduplicate and upsert rows by key. All operators partially aggregate before the shuffle to tolerate hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.numbers import is_finite
from fleetmeter.functions.sql import named
from fleetmeter.schemas import UsageLayout

# Columns that order the writes to a point. Agent writes have only the first, and nulls sort lowest.
WRITE_ORDER = ("write_seq", "run", "poll_id")


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the last row for each key, ordered by ``order_cols``."""
    non_key_cols = ", ".join(column for column in df.columns if column not in keys)
    latest_df = df.groupBy(*keys).agg(
        *named(
            winner=f"max_by(struct({non_key_cols}), struct({', '.join(order_cols)}))"
        )
    )
    return latest_df.select(*keys, "winner.*")


def latest_values(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return one row per key with each column's latest non-null value, ordered by ``version_col``.

    A key must have at most one row per version.
    """
    value_cols = [column for column in df.columns if column not in (*keys, version_col)]
    latest_aggs = {
        column: f"max_by({column}, {version_col}) FILTER (WHERE {column} IS NOT NULL)"
        for column in value_cols
    }
    return df.groupBy(*keys).agg(*named(**latest_aggs))


def upsert_points(writes: DataFrame, layout: UsageLayout) -> DataFrame:
    """Merge a write log into one row per point, applying last-write-wins to each field.

    A numeric field takes the finite value with the greatest ``write_seq``, breaking ties by the greatest
    ``layout.place`` (nulls lowest) and then the greatest value. A text column takes the non-null value with the
    greatest ``write_seq``, breaking ties by the greatest text. Any other ``WRITE_ORDER`` columns present are
    compared directly after ``write_seq``. Each value is a maximum, so the merge is order-independent and idempotent.
    """
    value_exprs = (
        f"{column}.value AS {column}" for column in (*layout.texts, *layout.fields)
    )
    return _aggregate_latest_fields(writes, layout).selectExpr(
        *layout.key, *value_exprs
    )


def cumulative_point_snapshots(
    writes: DataFrame, layout: UsageLayout, *period_cols: str
) -> DataFrame:
    """Return each point's merged state as of every period in which it was written.

    Periods are identified by ``period_cols``. A window partition holds only one row per such period.
    """
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(layout.key)} ORDER BY {', '.join(period_cols)})"
    )
    value_exprs = (
        f"(max({column}) {cumulative_window}).value AS {column}"
        for column in (*layout.texts, *layout.fields)
    )
    return _aggregate_latest_fields(writes, layout, *period_cols).selectExpr(
        *period_cols, *layout.key, *value_exprs
    )


def compact_writes(writes: DataFrame, layout: UsageLayout) -> DataFrame:
    """Compact a write log by dropping superseded values. The rest keep their write order and ``layout.place``.

    Merging the result with any other writes, earlier or later, is equivalent to merging the full log.
    """
    order_cols = _write_order_columns(writes)

    def origin_struct(column: str) -> str:
        return f"struct({', '.join(f'{column}.{part}' for part in (*order_cols, 'place'))})"

    origins = ", ".join(map(origin_struct, (*layout.texts, *layout.fields)))
    distinct_origins = f"array_distinct(filter(array({origins}), origin -> origin.write_seq IS NOT NULL))"
    value_exprs = (
        f"IF({origin_struct(column)} = origin, {column}.value, NULL) AS {column}"
        for column in ("measurement_category", *layout.fields)
    )
    order_exprs = ", ".join(
        [
            "coalesce(origin.write_seq, 0L) AS write_seq",
            *(f"origin.{name} AS {name}" for name in order_cols[1:]),
        ]
    )
    row_struct = f"struct({order_exprs}, origin.place AS {layout.place}, {', '.join(value_exprs)})"
    # A point with no values has no originating write, but must still produce a row.
    row_array = f"transform(coalesce(nullif({distinct_origins}, array()), array(NULL)), origin -> {row_struct})"
    return _aggregate_latest_fields(writes, layout).selectExpr(
        *layout.key, f"inline({row_array})"
    )


def _write_order_columns(writes: DataFrame) -> list[str]:
    return [column for column in WRITE_ORDER if column in writes.columns]


def _aggregate_latest_fields(
    writes: DataFrame, layout: UsageLayout, *extra_keys: str
) -> DataFrame:
    order_exprs = ", ".join(_write_order_columns(writes))
    place_expr = f"{layout.place} AS place"
    latest_aggs = {
        text_col: f"max(struct({order_exprs}, {text_col} AS value, {place_expr})) FILTER (WHERE {text_col} IS NOT NULL)"
        for text_col in layout.texts
    }
    for field in layout.fields:
        latest_aggs[field] = (
            f"max(struct({order_exprs}, {place_expr}, {field} AS value)) FILTER (WHERE {is_finite(field)})"
        )
    return writes.groupBy(*layout.key, *extra_keys).agg(*named(**latest_aggs))
