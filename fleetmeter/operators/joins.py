"""Joins and unions that stay correct and balanced regardless of input skew or partitioning."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import assign, named

_SALT_MASK = 7


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a summary DataFrame with one row per join key, using a salted join.

    Spark broadcasts the summary if it is small enough. Otherwise the salt, a hash of the ``spread_by`` columns,
    distributes each key across partitions. Salting also gives the summary its own shuffle, which adaptive query
    execution needs in order to split a partition that is still skewed.
    """
    salted_df = assign(rows, salt=f"hash({', '.join(spread_by)}) & {_SALT_MASK}")
    replicated_df = summary.selectExpr(
        "*", f"explode(sequence(0, {_SALT_MASK})) AS salt"
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    return join_summary(
        rows, rows.groupBy(*keys).agg(*named(**aggregates)), keys, spread_by
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    *other_dfs, last_df = dfs
    if not other_dfs:
        return last_df
    # When all inputs have the same partitioning, Spark 4.1 can skip the next shuffle without having aligned their
    # partitions, which splits groups. Passing one input through a generator hides its partitioning from the planner.
    unknown_partitioning_df = last_df.selectExpr("inline(array(struct(*)))")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [*other_dfs, unknown_partitioning_df],
    )


def union_common_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames, keeping only the columns common to all of them."""
    common_cols = [
        column for column in dfs[0].columns if all(column in df.columns for df in dfs)
    ]
    return union_all(df.select(*common_cols) for df in dfs)
