"""The cluster registry: which platform a cluster runs and whether it collects power readings."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType

from fleetmeter.folders import Folder
from fleetmeter.functions.naming import PLATFORMS
from fleetmeter.functions.sql import named, is_in
from fleetmeter.operators.joins import join_summary

# Broadcast the registry if it is within these limits, which allow for a few hundred thousand clusters.
_MAX_BROADCAST_BYTES = 4 * 1024 * 1024
_MAX_BROADCAST_FILES = 32


def filter_by_platform(
    df: DataFrame, configs: DataFrame, *platforms: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Filter to clusters on the given platforms, adding the ``platform`` and ``metered`` columns if missing.

    Unless the registry can be broadcast, the join is salted on the ``spread_by`` columns (by default, all columns of
    an atomic type). An unsalted join would leave the rows partitioned by cluster, and the resulting skew would put
    all work for the largest cluster in a single task.
    """
    if {"platform", "metered"} <= set(df.columns):
        return df.filter(is_in("platform", platforms))
    return _join_cluster_configs(df, configs, platforms, spread_by, "inner")


def prefilter_by_platform(
    df: DataFrame, configs: DataFrame, *platforms: str
) -> DataFrame:
    """Apply ``filter_by_platform`` early if it needs no shuffle. Callers must still apply it downstream."""
    return (
        filter_by_platform(df, configs, *platforms)
        if _is_broadcastable(configs)
        else df
    )


def with_platform(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Left join the registry to add ``platform`` and ``metered``, which are null for clusters on no known platform."""
    return _join_cluster_configs(df, configs, PLATFORMS, (), "left")


def find_unassigned_clusters(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Find clusters that no job processes: those with an unknown type, and unregistered ones that send data."""
    response_stats = responses.groupBy("cluster_name").agg(
        *named(landed_rows="count(*)", last_polled_at="max(polled_at)")
    )
    return (
        response_stats.join(configs, "cluster_name", "full")
        .filter(f"cluster_type IS NULL OR NOT {is_in('cluster_type', PLATFORMS)}")
        .selectExpr(
            "cluster_name",
            "cluster_type",
            "IF(cluster_type IS NULL, 'unregistered', 'unknown_type') AS reason",
            "coalesce(landed_rows, 0L) AS landed_rows",
            "last_polled_at",
        )
    )


def _join_cluster_configs(
    df: DataFrame,
    configs: DataFrame,
    platforms: Sequence[str],
    salt_columns: Sequence[str],
    how: str,
) -> DataFrame:
    clusters = configs.filter(is_in("cluster_type", platforms)).selectExpr(
        "cluster_name",
        "cluster_type AS platform",
        "power_collection <=> 'True' AS metered",
    )
    if _is_broadcastable(configs):
        return df.join(broadcast(clusters), "cluster_name", how)
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return join_summary(
        df, clusters, ["cluster_name"], salt_columns or atomic_columns, how
    )


def _is_broadcastable(configs: DataFrame) -> bool:
    files = configs.inputFiles()
    if not 0 < len(files) <= _MAX_BROADCAST_FILES:
        return False
    return (
        sum(Folder(configs.sparkSession, unquote(file)).size() for file in files)
        <= _MAX_BROADCAST_BYTES
    )
