"""Find the links that an LSH forest leaves unresolved in its dense regions.

A *family* is a connected component of groups that co-occur in these regions, so new links are only possible between
groups in the same family. A duplicate group that co-occurs with no other needs no further work. Most families are
compared directly in a few tiles. Large families are prefix-filtered first: short posting lists are joined, and long
ones split the family into smaller families.
"""

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import assign
from fleetmeter.llm.clusters import link_groups
from fleetmeter.llm.prefix_filter import find_cross_group_pairs, build_prefix_lists
from fleetmeter.llm.set_tiles import TilingConfig
from fleetmeter.llm.staging import Save, broadcast_if_small
from fleetmeter.operators.joins import union_all, with_group_aggregates


def assign_families(bucket_members: DataFrame, save: Save) -> DataFrame:
    """Compute connected components from (bucket, member) pairs.

    Returns each ``member`` that shares a bucket with another, and its ``family``: the minimum member of its component.
    """
    edges = with_group_aggregates(
        bucket_members.toDF("place", "a").distinct(), ["place"], ["a"], b="min(a)"
    )
    components = link_groups(save(edges.filter("a != b").select("a", "b").distinct()))
    return save(
        components.selectExpr(
            "explode(array(vertex, root)) AS member", "root AS family"
        ).distinct()
    )


def find_family_candidates(
    token_sets: DataFrame, threshold_percent: int, tiling: TilingConfig, save: Save
) -> DataFrame:
    """Return candidate pairs ``a`` < ``b`` within each family.

    ``token_sets`` must be materialized, with columns ``family``, ``doc_id``, ``root``, distinct ``tokens`` and
    ``bitmap``. The candidates whose Jaccard similarity is at least ``threshold_percent`` connect the same groups as an
    all-pairs comparison within each family would.
    """
    layout = save(tiling.layout(token_sets))
    is_large_family = f"outer > {tiling.direct_blocks}"
    direct_pairs = tiling.links(
        token_sets, layout.filter(f"NOT {is_large_family}"), threshold_percent
    )
    if layout.filter(is_large_family).isEmpty():
        return direct_pairs

    large_family_sets = token_sets.join(
        broadcast_if_small(layout.filter(is_large_family).select("family")),
        "family",
        "semi",
    )
    prefix_lists = build_prefix_lists(
        assign(
            large_family_sets,
            tokens="transform(tokens, token -> token ^ xxhash64(family))",
        ),
        threshold_percent,
        save,
    )
    is_long_list = f"rivals > {tiling.short_list}"
    short_list_pairs = find_cross_group_pairs(
        prefix_lists.filter(f"NOT {is_long_list}"), threshold_percent
    )
    subfamilies = assign_families(
        prefix_lists.filter(is_long_list).select("token", "doc_id"), save
    ).withColumnRenamed("member", "doc_id")
    subfamily_sets = token_sets.drop("family").join(
        broadcast_if_small(subfamilies), "doc_id"
    )
    return union_all(
        [
            direct_pairs,
            short_list_pairs,
            tiling.links(
                subfamily_sets, save(tiling.layout(subfamily_sets)), threshold_percent
            ),
        ]
    )
