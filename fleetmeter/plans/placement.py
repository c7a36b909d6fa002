"""Which functions share nodes, and so affect each other's load and attributed energy."""

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import label, label_not_equals
from fleetmeter.functions.naming import SELF_HOSTED_PLATFORMS
from fleetmeter.functions.sql import assign, named
from fleetmeter.operators.components import connected_components
from fleetmeter.operators.joins import with_group_aggregates
from fleetmeter.operators.selection import select_series
from fleetmeter.plans.recipes import FUNCTION_POD, POD_INFO, POD_OWNER
from fleetmeter.session import truncate_lineage
from fleetmeter.sources.clusters import filter_by_platform


def function_placements(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """Every ``node`` on which each function of a self-hosted cluster ever had a pod."""
    matchers = [FUNCTION_POD, label_not_equals("pod", ""), label_not_equals("node", "")]
    pods = select_series(
        filter_by_platform(samples, configs, *SELF_HOSTED_PLATFORMS), POD_INFO, matchers
    )
    return pods.selectExpr(
        "cluster_name", f"{POD_OWNER} AS raw_name", f"{label('node')} AS node"
    ).distinct()


def colocation_groups(placed: DataFrame) -> DataFrame:
    """Group the functions of ``placements`` that share nodes, directly or through others. Runs jobs.

    A group is named after its least function. Each node ties its functions to the least of them, its *anchor*,
    which connects them without listing pairs.
    """
    placed = truncate_lineage(placed)
    ties = truncate_lineage(
        with_group_aggregates(
            placed, ["cluster_name", "node"], ["raw_name"], anchor="min(raw_name)"
        )
    )
    roots = connected_components(
        ties.selectExpr("cluster_name", "raw_name AS a", "anchor AS b"),
        ["cluster_name"],
    )
    functions = ties.groupBy("cluster_name", "raw_name").agg(
        *named(anchored_nodes="count_if(raw_name = anchor)")
    )
    members = assign(
        functions.join(
            roots.withColumnRenamed("vertex", "raw_name"),
            ["cluster_name", "raw_name"],
            "left",
        ),
        group_name="coalesce(root, raw_name)",
    )
    sizes = {"group_functions": "count(*)", "group_nodes": "sum(anchored_nodes)"}
    sized = with_group_aggregates(
        members, ["cluster_name", "group_name"], ["raw_name"], **sizes
    )
    return sized.select("cluster_name", "raw_name", "group_name", *sizes)
