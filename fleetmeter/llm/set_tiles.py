"""Exact similarity links within families of mutually similar sets, such as pages generated from one template.

Candidate filters cannot prune such sets, so they are compared in *tiles*: a task loads two size-bounded blocks of a
family once and computes all pairwise overlaps by matrix multiplication. It emits only the links needed to connect
similar sets, so candidate pairs are never materialised as rows. A family's largest group is never self-joined, so the
cost is linear in that group's size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fleetmeter.functions.sql import named
from fleetmeter.llm.batches import map_groups
from fleetmeter.operators.joins import join_summary

# A token in more than 1 / _COMMON_SHARE of the sets is cheaper to process as a matrix column than as a posting list.
_COMMON_SHARE = 32
_COLUMN_BATCH_SIZE = 2048
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class TilingConfig:
    """Settings for partitioning families into blocks. None of them affects which sets end up connected.

    Attributes:
        block_sets: Approximate maximum number of sets per block.
        block_tokens: Approximate maximum number of tokens per block. A set is never split, regardless of its size.
        direct_blocks: A family with more blocks than this outside its largest group is prefix-filtered first.
        short_list: The prefix filter joins a token's sets if at most this many are outside their largest group.
    """

    block_sets: int = 1024
    block_tokens: int = 1 << 20
    direct_blocks: int = 8
    short_list: int = 32

    def layout(self, sets: DataFrame) -> DataFrame:
        """Return the largest group (``leader``) and the block counts of each ``family`` with more than one group.

        The ``inner`` blocks contain the leader's sets and the ``outer`` blocks contain the rest. ``load`` is the
        family's total size in blocks.
        """
        load_expr = (
            f"sum(greatest(1 / {self.block_sets}, size(tokens) / {self.block_tokens}))"
        )
        groups = sets.groupBy("family", "root").agg(*named(load=load_expr))
        families = groups.groupBy("family").agg(
            *named(n="count(*)", load="sum(load)", largest="max((load, root))")
        )
        block_count_exprs = (
            "ceil(largest.load) AS inner",
            "greatest(1, ceil(load - largest.load)) AS outer",
        )
        return families.filter("n > 1").selectExpr(
            "family", "largest.root AS leader", *block_count_exprs, "load"
        )

    def tiles(self, sets: DataFrame, layout: DataFrame) -> DataFrame:
        """Replicate each set once for every block pair (``low``, ``high``) that includes its block."""
        blocked_sets = join_summary(sets, layout, ["family"], ["doc_id"]).selectExpr(
            "*",
            "IF(root = leader, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer)) AS block",
            "explode(sequence(0, outer + IF(root = leader, 0, inner) - 1)) AS partner",
        )
        tile_key_exprs = (
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        return blocked_sets.selectExpr(
            "family", *tile_key_exprs, "doc_id", "root", "tokens"
        )

    def links(
        self, sets: DataFrame, layout: DataFrame, threshold_percent: int
    ) -> DataFrame:
        """Return id pairs ``a`` < ``b`` of sets with a Jaccard similarity of at least ``threshold_percent``.

        ``sets`` has ``family``, ``doc_id``, ``root`` and distinct ``tokens``. Within the families of the materialised
        ``layout``, the returned pairs connect the same groups as the full set of similar pairs would.
        """
        (total_load,) = layout.selectExpr("coalesce(sum(load * outer), 0)").first()

        def find_tile_links(_tile_key: tuple, rows: list[tuple]) -> Iterator[tuple]:
            return find_spanning_links(*zip(*rows), threshold_percent)

        num_partitions = int(total_load) // _BLOCKS_PER_TASK
        return map_groups(
            self.tiles(sets, layout),
            ["family", "low", "high"],
            find_tile_links,
            "a bigint, b bigint",
            num_partitions,
        )


def find_spanning_links(
    ids: Sequence[int],
    roots: Sequence[int],
    sets: Sequence[np.ndarray],
    threshold_percent: int,
) -> Iterator[tuple[int, int]]:
    """Merge groups that have sets meeting the Jaccard threshold, yielding one id pair per merge, smaller id first."""
    groups = np.array(roots)
    sizes = np.array([len(tokens) for tokens in sets])
    is_similar = (100 + threshold_percent) * overlaps(sets) >= threshold_percent * (
        sizes[:, None] + sizes
    )
    for row in np.flatnonzero((is_similar & (groups[:, None] != groups)).any(axis=1)):
        neighbours = np.flatnonzero(is_similar[row] & (groups != groups[row]))
        if len(neighbours):
            neighbour_groups, first_indices = np.unique(
                groups[neighbours], return_index=True
            )
            groups[np.isin(groups, neighbour_groups)] = groups[row]
            yield from (
                (min(ids[row], ids[other]), max(ids[row], ids[other]))
                for other in neighbours[first_indices]
            )


def overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix with the intersection size of sets ``i`` < ``j`` at ``[i, j]`` and zeros elsewhere."""
    num_sets, tokens = len(sets), np.concatenate(sets)
    order = tokens.argsort()
    tokens = tokens[order]
    set_indices = np.repeat(
        np.arange(num_sets), [len(token_set) for token_set in sets]
    )[order]
    token_counts = np.diff(
        np.flatnonzero(tokens[1:] != tokens[:-1]) + 1, prepend=0, append=len(tokens)
    )
    is_common = token_counts > max(1, num_sets // _COMMON_SHARE)
    common_mask = np.repeat(is_common, token_counts)

    rare_overlaps = np.zeros(num_sets * num_sets, np.int64)
    positions = np.flatnonzero(~common_mask)
    offset = 1
    while len(positions := positions[positions + offset < len(tokens)]):
        positions = positions[tokens[positions] == tokens[positions + offset]]
        np.add.at(
            rare_overlaps,
            set_indices[positions] * num_sets + set_indices[positions + offset],
            1,
        )
        offset += 1
    overlap_counts = (
        rare_overlaps.reshape(num_sets, num_sets)
        + rare_overlaps.reshape(num_sets, num_sets).T
    )

    rows = set_indices[common_mask]
    columns = np.repeat(np.arange(is_common.sum()), token_counts[is_common])
    for first_column in range(0, is_common.sum(), _COLUMN_BATCH_SIZE):
        start, end = columns.searchsorted(
            [first_column, first_column + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (num_sets, columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        overlap_counts += (incidence @ incidence.T).astype(np.int32)
    return np.triu(overlap_counts, 1)
