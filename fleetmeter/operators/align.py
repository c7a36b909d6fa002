"""Pivot many metrics into one wide row per key.

*Measures* are in long format: one row per point, with a ``field`` column that names the metric. A single
conditional aggregation replaces a chain of joins, regardless of the number of fields.

Whether a field was collected at all is determined within a *scope*, such as a poll or a cluster. A scope that
grows over time is aggregated and joined back, so that a very large one is never processed by a single task. A
single step or poll has only a few rows per function or node, so a window function is sufficient.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetmeter.functions.numbers import NAN
from fleetmeter.functions.sql import (
    assign,
    literal,
    named,
    is_in,
    case_when,
    deduplicate_names,
)
from fleetmeter.operators.joins import with_group_aggregates
from fleetmeter.operators.ordered import over


@dataclass(frozen=True)
class Rollup:
    """A pivoted column, defined as an ``aggregate`` over the points of the field ``source``."""

    source: str
    aggregate: str

    def times(self, factor: float) -> "Rollup":
        """Return this rollup multiplied by ``factor``, to convert to a smaller unit."""
        return Rollup(self.source, f"({self.aggregate}) * {factor}D")

    def per(self, divisor: float) -> "Rollup":
        """Return this rollup divided by ``divisor``, to convert to a larger unit."""
        return Rollup(self.source, f"({self.aggregate}) / {divisor}D")


def rollup(source: str, agg_expr: str) -> Rollup:
    """Restrict a single aggregate call, such as ``max(value)``, to the points of a field."""
    return Rollup(source, f"{agg_expr} FILTER (WHERE field = {literal(source)})")


def rollup_mean(source: str) -> Rollup:
    """Return a rollup that averages a field's values, ignoring nulls."""
    return rollup(source, "avg(value)")


def rollup_sum(source: str, value: str = "value") -> Rollup:
    """Return a rollup that sums a field's values, treating nulls as zero."""
    return rollup(source, f"sum(coalesce(double({value}), 0D))")


def align_outer(
    measures: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Rollup],
    valueless: str | None = None,
    **extra: str,
) -> DataFrame:
    """Pivot to one row per key that has a point in any column, like a full outer join.

    A column without points is null. ``valueless`` is the fill value for a column that has points but only null
    values. Keyword arguments define additional aggregates.
    """
    sources = deduplicate_names(*(column.source for column in columns.values()))
    grouped = measures.filter(is_in("field", sources)).groupBy(*keys)
    aggregates = {
        **{name: column.aggregate for name, column in columns.items()},
        **extra,
    }
    if valueless is None:
        return grouped.agg(*named(**aggregates))
    source_bits = {source: f"{1 << i}L" for i, source in enumerate(sources)}
    wide_df = grouped.agg(
        *named(**aggregates, with_points=f"bit_or({case_when('field', source_bits)})")
    )
    fill_exprs = (
        f"IF(with_points & {source_bits[column.source]} = 0, NULL, coalesce({name}, {valueless})) AS {name}"
        for name, column in columns.items()
    )
    return wide_df.selectExpr(*keys, *fill_exprs, *extra)


def align_zero_filled(
    measures: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Rollup],
    scope: Sequence[str],
) -> DataFrame:
    """Pivot like ``align_outer``, but fill gaps with zero. A column with no points in the whole scope stays null."""
    return fill_gaps_with_zero(
        align_outer(measures, keys, columns, valueless="0D"), keys, list(columns), scope
    )


def fill_gaps_with_zero(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Select the keys and fields, replacing nulls with zero in each field that is present anywhere in the scope."""
    fill_exprs = (
        f"coalesce({name}, IF(collected & {1 << i}L = 0, NULL, 0D)) AS {name}"
        for i, name in enumerate(fields)
    )
    return _with_collected_bitmask(df, fields, scope).selectExpr(*keys, *fill_exprs)


def align_inner(
    measures: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Rollup],
    scope: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key that has a point in every column, like an inner join.

    Columns with no points in the whole scope are not required and stay null.
    """
    return filter_complete_rows(
        align_outer(measures, keys, columns, valueless=NAN), list(columns), scope
    )


def filter_complete_rows(
    df: DataFrame, fields: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Keep the wide rows that have every field present anywhere in their scope.

    NaN is a sentinel for a field that is present but has no value; it is converted to null in the output.
    """
    complete_df = _with_collected_bitmask(df, fields, scope).filter(
        f"collected & ~{_presence_bitmask(fields)} = 0"
    )
    return assign(
        complete_df, **{field: f"nanvl({field}, NULL)" for field in fields}
    ).drop("collected")


def _presence_bitmask(fields: Iterable[str]) -> str:
    return (
        "("
        + " + ".join(
            f"IF({field} IS NULL, 0L, {1 << i}L)" for i, field in enumerate(fields)
        )
        + ")"
    )


def _with_collected_bitmask(
    df: DataFrame, fields: Collection[str], scope: Sequence[str]
) -> DataFrame:
    bitmask_agg = f"bit_or({_presence_bitmask(fields)})"
    if "ts" in scope or "poll_id" in scope:
        return assign(df, collected=f"{bitmask_agg} {over(scope)}")
    # Both sides of the join need every column of ``df``, so Spark can reuse the shuffle exchange.
    return with_group_aggregates(
        df,
        scope,
        [key for key in df.columns if key not in fields],
        collected=bitmask_agg,
    )
