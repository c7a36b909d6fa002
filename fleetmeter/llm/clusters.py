"""Cluster duplicate pairs into groups using connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmeter.llm.batches import map_blocks
from fleetmeter.operators.components import connected_components


def link_groups(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``vertex`` in a materialized table of ``a``-``b`` edges to ``root``, the minimum vertex of its component.

    Roots are omitted from the output. Each block of edges is first contracted to star graphs as a map-side combine,
    which avoids most of the subsequent distributed iterations.
    """
    edges_df = links.select("a", "b").coalesce(links.count() // links_per_task + 1)
    return connected_components(
        map_blocks(edges_df, _contract_edges, "a bigint, b bigint", links_per_task), []
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vertices of the edges ``src[i]``-``dst[i]``, and the minimum vertex of each one's component."""
    vertices, endpoint_indices = np.unique(
        np.concatenate([src, dst]), return_inverse=True
    )
    left = endpoint_indices[: len(src)]
    right = endpoint_indices[len(src) :]
    root = np.arange(len(vertices))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return vertices, vertices[root]


def _contract_edges(links: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return find_component_roots(links["a"].to_numpy(), links["b"].to_numpy())
