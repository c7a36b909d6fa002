"""Attribute a node's electric charge consumption to its functions, in proportion to their share of its busy CPU.

The input contains measures for three fields, from either raw samples or polls. ``scope`` lists the key columns
within which measures are matched: those of the cluster or of the poll.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.numbers import NAN
from fleetmeter.functions.sql import all_of, assign, named, is_in, deduplicate_names
from fleetmeter.operators.align import Rollup, align_outer, rollup_mean, rollup_sum
from fleetmeter.operators.ordered import over

FUNCTION_CPU = "function_cpu_per_node"
_INPUT_ROLLUPS = {
    "function_cpu": rollup_sum(FUNCTION_CPU),
    "node_busy_cpu": rollup_sum("node_busy_cpu"),
    "node_energy": rollup_mean("node_energy"),
}
ENERGY_FIELDS = tuple(rollup.source for rollup in _INPUT_ROLLUPS.values())
IS_ENERGY_INPUT = is_in("field", ENERGY_FIELDS)
_NODE_FIELDS = ("node_busy_cpu", "node_energy")


def join_node_context(measures_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Enrich each function's per-node CPU with the node's busy CPU and charge, keeping rows that have all three.

    ``attributed_energy`` is the function's share of the charge, or null if the node's busy CPU is zero.
    """
    return (
        _with_node_metrics(_align_per_node(measures_df, scope, {}), scope)
        .filter("measured")
        .drop("measured")
    )


def function_energy(measures_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Sum the charge attributed to each function across its ``nodes``, in ampere-seconds per ten seconds."""
    grouped = join_node_context(measures_df, scope).groupBy(*scope, "raw_name", "ts")
    return grouped.agg(
        *named(
            pods_power_usage_sum="coalesce(sum(attributed_energy), 0D)",
            nodes="count(*)",
        )
    )


def align_with_energy(
    measures_df: DataFrame, scope: Sequence[str], rollups: Mapping[str, Rollup]
) -> DataFrame:
    """Compute ``rollups`` and ``pods_power_usage_sum`` per scope, function and timestamp in one pass over the input.

    A column is null if it has no points, and zero if none of its points has a value.
    """
    df = _align_per_node(
        assign(measures_df, node=f"IF({IS_ENERGY_INPUT}, node, NULL)"), scope, rollups
    )
    # All remaining operations are keyed by scope and step, so one shuffle is enough. Each poll is already in a single
    # partition and needs none.
    df = _with_node_metrics(
        df if "poll_id" in scope else df.repartition(*deduplicate_names(*scope, "ts")),
        scope,
    )
    aggs = {name: f"max(nanvl({name}, 0D))" for name in rollups}
    aggs["pods_power_usage_sum"] = (
        "sum(coalesce(attributed_energy, 0D)) FILTER (WHERE measured)"
    )
    return (
        df.filter("measured OR node IS NULL")
        .groupBy(*deduplicate_names(*scope, "raw_name", "ts"))
        .agg(*named(**aggs))
    )


def _align_per_node(
    measures_df: DataFrame, scope: Sequence[str], rollups: Mapping[str, Rollup]
) -> DataFrame:
    keyed_df = assign(
        measures_df, raw_name=f"IF({is_in('field', _NODE_FIELDS)}, NULL, raw_name)"
    )
    return align_outer(
        keyed_df,
        deduplicate_names(*scope, "node", "ts", "raw_name"),
        {**_INPUT_ROLLUPS, **rollups},
        valueless=NAN,
    )


def _with_node_metrics(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    partition_keys = deduplicate_names(*scope, "node", "ts")
    # A window reads the input only once. Each partition holds just the node's row and one row per function on it.
    enriched_df = assign(
        df, **{name: f"max({name}) {over(partition_keys)}" for name in _NODE_FIELDS}
    )
    charge_expr = "nanvl(node_energy, NULL)"
    return assign(
        enriched_df,
        node_energy=charge_expr,
        attributed_energy=f"try_divide(function_cpu, node_busy_cpu) * {charge_expr}",
        measured=all_of(f"{name} IS NOT NULL" for name in _INPUT_ROLLUPS),
    )
