"""MinHash signatures and an LSH forest built on them (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree uses a different band of the signature as the document's label. A tree is represented as the documents
sorted by label, so those with the longest common prefix are adjacent. Entries are range-partitioned with the id as
the last key, which avoids skew even when most documents share a prefix.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmeter.functions.sql import named
from fleetmeter.llm.batches import cells, map_blocks
from fleetmeter.llm.words import ODD_MULTIPLIER
from fleetmeter.operators.joins import with_group_aggregates

_SYMBOL_BYTES = 2


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest parameters.

    Attributes:
        percent: Jaccard similarity threshold, in percent.
        min_depth: Minimum common prefix length for a candidate pair.
        depth: Label length, in MinHash values.
        leaf_size: Maximum size of a region (a bucket of documents sharing a prefix). Larger regions are considered
            oversized and are split at a greater depth.
        miss_rate: Probability that a pair exactly at the threshold shares no prefix. Determines the number of trees.
        block_rows: Number of sorted entries that a task processes per block.
    """

    percent: int = 80
    min_depth: int = 5
    depth: int = 8
    leaf_size: int = 8
    miss_rate: float = 1e-5
    block_rows: int = 250_000

    @property
    def trees(self) -> int:
        """Number of trees required to achieve ``miss_rate``."""
        collision_prob = (self.percent / 100) ** self.min_depth
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute a set's MinHash signature: 16 bits of the minimum under each of ``trees * depth`` permutations."""
        return self.signatures([shingles])[0]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> list[bytes]:
        """Compute the ``signature`` of each set in a batch, with one pass over all hashes per permutation."""
        shingles = np.concatenate(shingle_sets)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        values = (shingles >> np.uint64(32) ^ shingles).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        permuted = np.empty_like(values)
        starts = (sizes.cumsum() - sizes)[non_empty]
        min_hashes = np.full(
            (len(self._multipliers), len(shingle_sets)), 0xFFFFFFFF, np.uint32
        )
        for row, multiplier in zip(min_hashes, self._multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return [
            signature.tobytes()
            for signature in min_hashes.T.astype(np.uint16, order="C")
        ]

    def plausibility(self, left: bytes, right: bytes) -> float:
        """Return the number of matching signature values minus a cutoff.

        The cutoff is six standard deviations below the number expected at the similarity threshold.
        """
        num_matches = np.count_nonzero(
            np.frombuffer(left, np.uint16) == np.frombuffer(right, np.uint16)
        )
        threshold = self.percent / 100
        num_hashes = len(left) // _SYMBOL_BYTES
        return (
            num_matches
            - num_hashes * threshold
            + 6 * math.sqrt(num_hashes * threshold * (1 - threshold))
        )

    def neighbours(self, shingle_sets: DataFrame) -> DataFrame:
        """Find distinct candidate pairs ``a`` < ``b`` in ``shingle_sets`` (``doc_id``, ``n_shingles``, ``signature``).

        A document also gets a row with a null ``b`` for each oversized ``region`` it belongs to, with the hash of its
        full label as ``leaf``. Two documents of compatible sizes that share a prefix of length ``min_depth`` in any
        tree either form a candidate pair or share such a region.
        """
        width = _SYMBOL_BYTES * self.depth
        label = f"unhex(lpad(hex(tree), {2 * _SYMBOL_BYTES}, '0')) || substring(signature, tree * {width} + 1, {width})"
        trees = shingle_sets.selectExpr(
            "*", f"explode(sequence(0, {self.trees - 1})) AS tree"
        )
        entries = trees.selectExpr(f"{label} AS label", "doc_id", "n_shingles")
        sorted_entries = entries.repartitionByRange(
            "label", "doc_id"
        ).sortWithinPartitions("label", "doc_id")
        schema = "a bigint, b bigint, region bigint, leaf bigint"
        return map_blocks(
            sorted_entries, self._walk, schema, self.block_rows
        ).distinct()

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                1 << 32, size=self.trees * self.depth, dtype=np.uint32
            )
            | 1
        )

    def _walk(self, entries: pa.RecordBatch) -> list:
        ids = entries["doc_id"].to_numpy()
        sizes = entries["n_shingles"].to_numpy()
        labels = np.frombuffer(b"".join(cells(entries["label"])), np.uint16).reshape(
            len(ids), -1
        )
        prefix_lengths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )

        def assign_regions(depth: int) -> np.ndarray:
            return np.concatenate([[0], (prefix_lengths < depth).cumsum()])

        oversized_by_depth = [
            np.bincount(regions)[regions] > self.leaf_size
            for regions in map(assign_regions, range(self.min_depth, self.depth + 1))
        ]
        region_depth = np.minimum(
            self.depth, self.min_depth + np.sum(oversized_by_depth, axis=0)
        )
        # Treat the first and last regions as oversized, since they may continue in another block.
        top_regions = assign_regions(self.min_depth)
        oversized = (
            oversized_by_depth[0]
            | (top_regions == 0)
            | (top_regions == top_regions[-1])
        )

        # Pair each entry with the next one in its region and, unless the region is oversized, with all later ones.
        (left,) = (prefix_lengths >= region_depth[:-1]).nonzero()
        right, pairs = left + 1, []
        while len(left):
            smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
            pairs.append(
                np.sort([ids[left], ids[right]], axis=0)[
                    :, 100 * smaller >= self.percent * larger
                ]
            )
            left, right = left[~oversized[left]], right[~oversized[left]] + 1
            left, right = (
                left[top_regions[left] == top_regions[right]],
                right[top_regions[left] == top_regions[right]],
            )
        a, b = np.concatenate([*pairs, [ids[oversized], ids[oversized]]], axis=1)
        prefix_hashes = (
            (labels[oversized] * np.full(self.depth + 1, ODD_MULTIPLIER).cumprod())
            .cumsum(axis=1)
            .view(np.int64)
        )
        region, leaf = np.pad(
            prefix_hashes[:, [self.min_depth, self.depth]].T,
            ((0, 0), (len(a) - len(prefix_hashes), 0)),
        )
        return [
            a,
            pa.array(b, mask=a == b),
            pa.array(region, mask=a != b),
            pa.array(leaf, mask=a != b),
        ]


def find_hubs(neighbours: DataFrame) -> DataFrame:
    """For each ``doc_id`` in an oversized region, return the most central document of its regions as ``partner``.

    Near-duplicates are more similar to their original than to each other, so the original has the most leaf
    collisions across all trees.
    """
    members = neighbours.filter("region IS NOT NULL").selectExpr(
        "region", "leaf", "a AS doc_id"
    )
    collision_counts = with_group_aggregates(
        members, ["leaf"], ["doc_id"], alike="count(*)"
    ).selectExpr("region", "doc_id", "sum(alike) OVER (PARTITION BY doc_id) AS company")
    with_hub = with_group_aggregates(
        collision_counts, ["region"], ["doc_id"], hub="max((company, doc_id))"
    )
    return with_hub.groupBy("doc_id").agg(*named(partner="max(hub).doc_id"))
