"""Checkpoint state that a poll stream persists between micro-batches."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.folders import Folder, HighWaterMark, NumberedFolders, is_own
from fleetmeter.functions.numbers import MIN_BIGINT, MICROS_PER_SECOND
from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import to_micros
from fleetmeter.session import truncate_lineage
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sources.responses import filter_by_polls


class PollExtent(NamedTuple):
    """The max and min ``poll_id`` of a batch, and its min and max ``polled_at`` in epoch microseconds."""

    last_poll: int
    first_poll: int
    polled_from: int
    polled_until: int

    @classmethod
    def of(cls, responses: DataFrame) -> "PollExtent | None":
        """Compute the extent of ``responses``, or return ``None`` if there are none.

        Timestamps are capped at the current time so that clock skew cannot expire data early.
        """
        polled_at_expr = (
            f"least(unix_micros(polled_at), {to_micros(datetime.now(UTC))}L)"
        )
        bounds = responses.selectExpr(
            "max(poll_id)",
            "min(poll_id)",
            f"min({polled_at_expr})",
            f"max({polled_at_expr})",
        ).first()
        return None if bounds[0] is None else cls(*bounds)


class ResponseArchive:
    """Stores the parsed responses of recent batches, one segment directory per batch, named by its ``PollExtent``.

    Lookups read only the segments whose poll id range includes a requested poll.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._shelves = NumberedFolders(spark, f"{path}/shelves")
        self._last_forgotten = HighWaterMark(
            spark, f"{path}/last_forgotten_poll", MIN_BIGINT
        )
        self._forgotten_before = HighWaterMark(
            spark, f"{path}/forgotten_before", MIN_BIGINT
        )

    def add(self, parsed_df: DataFrame, batch_id: int, extent: PollExtent) -> None:
        """Archive one batch. Safe to retry, because duplicate responses are counted only once."""
        self._shelves.write(
            assign(parsed_df, rejected_body="string(NULL)", batch=f"{batch_id}L"),
            *extent,
        )

    def earlier_parts(
        self, parsed_df: DataFrame, batch_id: int, min_poll_id: int
    ) -> DataFrame | None:
        """Return earlier batches' responses for the polls in ``parsed_df``, or ``None`` if all the polls are new."""
        segments = [
            (extent, path)
            for extent, path in self._listed()
            if extent.last_poll >= min_poll_id
        ]
        if not segments:
            return None
        ranges = ", ".join(
            f"array({extent.first_poll}L, {extent.last_poll}L, {i}L)"
            for i, (extent, _) in enumerate(segments)
        )
        segment_expr = f"explode(filter(array({ranges}), shelf -> poll_id BETWEEN shelf[0] AND shelf[1])) AS shelf"
        matched_segments = (
            parsed_df.select("poll_id")
            .distinct()
            .selectExpr(segment_expr)
            .distinct()
            .collect()
        )
        if not matched_segments:
            return None
        reader = self.spark.read.schema(assign(parsed_df, batch="0L").schema)
        archived_df = reader.parquet(
            *(segments[row.shelf[2]][1] for row in matched_segments)
        )
        candidates_df = archived_df.filter(
            f"batch < {batch_id} AND poll_id >= {min_poll_id}L"
        ).drop("batch")
        previous_df = truncate_lineage(filter_by_polls(candidates_df, parsed_df))
        return None if previous_df.isEmpty() else previous_df

    def last_poll(self) -> int:
        """Return the highest poll id archived so far."""
        return max(
            [
                self.last_forgotten_poll(),
                *(extent.last_poll for extent, _ in self._listed()),
            ]
        )

    def last_forgotten_poll(self) -> int:
        """Return the highest expired poll id. All later polls are still fully archived."""
        return self._last_forgotten.value()

    def forget(self, current_extent: PollExtent, retention_seconds: float) -> None:
        """Give up the shelves that were polled more than the retention period before a batch."""
        cutoff = current_extent.polled_until - round(
            retention_seconds * MICROS_PER_SECOND
        )
        if expired := [
            (extent, path)
            for extent, path in self._listed()
            if extent.polled_until < cutoff
        ]:
            self._last_forgotten.raise_to(
                max(extent.last_poll for extent, _ in expired)
            )
            self._forgotten_before.raise_to(cutoff)
            for path in filter(is_own, (path for _, path in expired)):
                Folder(self.spark, path).remove_if_own()

    def too_old(self, retention_seconds: float) -> str | None:
        """Return a SQL predicate for responses whose poll may have expired, or ``None`` if no poll has expired yet.

        A response polled in the second half of the retention period is treated as a new poll regardless of its id, so
        that an outlier id or a counter reset cannot stop collection.
        """
        if (last_expired_id := self.last_forgotten_poll()) == MIN_BIGINT:
            return None
        cutoff = self._forgotten_before.value() + round(
            retention_seconds * MICROS_PER_SECOND / 2
        )
        return f"(poll_id <= {last_expired_id}L AND unix_micros(polled_at) < {cutoff}L)"

    def leftovers(self) -> list[str]:
        """The shelves that other runs made and that are past the retention period."""
        cutoff = self._forgotten_before.value()
        return [
            path
            for extent, path in self._listed()
            if extent.polled_until < cutoff and not is_own(path)
        ]

    def _listed(self) -> list[tuple[PollExtent, str]]:
        return [(PollExtent(*bounds), path) for bounds, path in self._shelves.entries()]


class PollPrecedence:
    """Tracks the rank (write precedence) with which the collection loop writes each poll to a table.

    Polls that follow an external write to the table must override it, while earlier polls must not, even when they are
    reassembled. Ranks therefore increase with the poll id, and each is stored with the last poll id that precedes it.
    """

    def __init__(self, path: str, table: UsageTable) -> None:
        self.table = table
        self._steps = NumberedFolders(table.spark, path)

    def ranked(
        self, df: DataFrame, min_poll_id: int, last_known_poll: int
    ) -> DataFrame:
        """Add ``write_seq`` and ``run`` columns to ``df``, whose poll ids start at ``min_poll_id``."""
        ranks = [rank for rank, _ in self._steps.entries()]
        current_rank = self.table.rank_for_polls()
        if not ranks or ranks[-1][1:] < current_rank:
            ranks.append((last_known_poll, *current_rank))
            self._steps.add(*ranks[-1])
        applicable = ranks[
            max(0, sum(after < min_poll_id for after, *_ in ranks) - 1) :
        ]
        structs = [
            f"struct({after}L AS after_poll, {seq}L AS write_seq, {run}L AS run)"
            for after, seq, run in applicable
        ]
        rank_expr = f"try_element_at(filter(array({', '.join(structs)}), step -> step.after_poll < poll_id), -1)"
        return df.selectExpr(
            "*", f"inline(array(coalesce({rank_expr}, {structs[0]})))"
        ).drop("after_poll")

    def forget_through(self, poll_id: int) -> None:
        """Prune the ranks that apply only to polls up to and including ``poll_id``."""
        self._steps.keep_last(
            1 + sum(after > poll_id for (after, *_), _ in self._steps.entries())
        )
