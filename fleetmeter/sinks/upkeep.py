"""Compaction and cleanup that limit the number of parts in append-only tables.

A *part* is the directory that one write adds to one partition. Once its rows are rewritten elsewhere, it is *retired*
(tombstoned): new readers skip it, while readers that have already listed it can continue to read it.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import SparkSession

from fleetmeter.folders import Folder, is_own
from fleetmeter.functions.times import HOUR, MINUTE


@dataclass(frozen=True)
class CompactionPolicy:
    """Thresholds that control when a stream compacts its output.

    Attributes:
        most_parts: Maximum number of parts in a partition before its small parts are compacted into one.
        settle_seconds: A date is considered complete once an entire batch is this far past it. It is then merged, and
            merged again after late writes, at most once per this interval.
        grace_seconds: How long retired files are retained for in-flight readers.
        full_bytes: In tables without date partitions, a part that reaches this size is excluded from further
            compaction, along with all earlier parts.
    """

    most_parts: int = 8
    settle_seconds: float = HOUR
    grace_seconds: float = 30 * MINUTE
    full_bytes: int = 1 << 30

    def parts_to_pack(self, sizes: Mapping[str, int]) -> list[str]:
        """Select the parts to compact in a partition that exceeds the part limit.

        A part larger than all smaller parts combined is skipped to limit write amplification.
        """
        selected = sorted(sizes, key=sizes.get)
        while len(sizes) - len(selected) < self.most_parts // 2 and 2 * sizes[
            selected[-1]
        ] > sum(map(sizes.get, selected)):
            selected.pop()
        return selected

    def latest_to_pack(self, sizes: Iterable[int]) -> int:
        """Return how many recent parts to compact when only adjacent parts can be merged. ``sizes`` is newest first."""
        candidate_sizes = list(takewhile(lambda size: size < self.full_bytes, sizes))
        if len(candidate_sizes) <= self.most_parts:
            return 0
        count = len(candidate_sizes)
        while len(
            candidate_sizes
        ) - count < self.most_parts // 2 and 2 * candidate_sizes[count - 1] > sum(
            candidate_sizes[:count]
        ):
            count -= 1
        return count


class RetiredParts:
    """Tracks retired parts of the table at ``path`` by relative path, using empty directories as tombstones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def names(self) -> set[str]:
        """Return the retired part paths. Call this before listing parts to ensure their replacements are listed."""
        return {
            tombstone.replace("~", "/")
            for tombstone in Folder(self.spark, f"{self.path}/_retired").below("date=*")
        }

    def add(self, parts: Iterable[str]) -> None:
        """Mark parts as retired so that new readers skip them."""
        for part in parts:
            Folder(self.spark, self._note(part)).create()

    def free(self, grace_seconds: float) -> None:
        """Delete the parts written by this run that were retired at least ``grace_seconds`` ago."""
        for part in filter(is_own, self.names()):
            tombstone = Folder(self.spark, self._note(part))
            if tombstone.exists() and tombstone.age_seconds() >= grace_seconds:
                Folder(self.spark, f"{self.path}/{part}").remove_if_own()
                tombstone.remove_if_own()

    def leftovers(self) -> list[str]:
        """List the retired parts written by other runs in safe deletion order, each followed by its tombstone."""
        other_run_parts = sorted(part for part in self.names() if not is_own(part))
        return [
            folder
            for part in other_run_parts
            for folder in (f"{self.path}/{part}", self._note(part))
        ]

    def _note(self, part: str) -> str:
        return f"{self.path}/_retired/{part.replace('/', '~')}"
