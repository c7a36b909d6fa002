"""Forward usage points to a time-series store as line protocol as they arrive.

Progress is tracked by the set of files a stream has consumed, not by a timestamp or clock, so each file is sent exactly
once however late it lands. Run either job continuously, or on demand without a trigger interval.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.folders import Folder
from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import bucket_start
from fleetmeter.operators.joins import union_all
from fleetmeter.operators.merge import cumulative_point_snapshots
from fleetmeter.operators.ordered import CUMULATIVE_FRAME, over
from fleetmeter.plans.polled import function_rows, system_rows
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE, UsageLayout
from fleetmeter.session import run_concurrently
from fleetmeter.sinks.line_protocol import encode_lines
from fleetmeter.sinks.outbox import Outbox
from fleetmeter.sinks.tables import DatedTable
from fleetmeter.sinks.warehouse import Quarantine
from fleetmeter.sources.responses import POLL_PERIOD_SECONDS
from fleetmeter.sources.tables import Landing
from fleetmeter.streaming.collection import PollBatch, RowsOfPolls, for_each_poll_batch
from fleetmeter.streaming.runtime import StreamOptions, start_stream

CYCLE_ORDER_COLUMNS = {"cycle_start": "timestamp"}
POLL_ORDER_COLUMNS = {"poll_id": "bigint"}


class Export:
    """The outboxes of the functions and infrastructure tables, stored in one directory.

    ``order`` is ``CYCLE_ORDER_COLUMNS`` or ``POLL_ORDER_COLUMNS``. ``layouts`` provides the two measurement names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        order: Mapping[str, str],
        layouts: Sequence[UsageLayout] = (FUNCTIONS, INFRASTRUCTURE),
    ) -> None:
        self.functions, self.infrastructure = (
            Outbox(spark, root, layout, order) for layout in layouts
        )
        self.quarantine = Quarantine(spark, f"{root}/_rejected/responses")

    def check_resumable(self, options: StreamOptions) -> None:
        """Reject a new checkpoint for a non-empty export, as batch ids would restart at 0 and be treated as sent."""
        has_output = not (self.functions.is_empty() and self.infrastructure.is_empty())
        if (
            has_output
            and not Folder(self.functions.spark, options.query_folder).exists()
        ):
            raise FileExistsError(
                f"the export was not made with the checkpoint {options.checkpoint}"
            )

    def sent(self) -> DataFrame:
        """Return the exported lines of both measurements with their parts."""
        return union_all([self.functions.sent(), self.infrastructure.sent()])

    def leftovers(self) -> list[str]:
        """Return the directories created by other runs that new readers no longer use, never an exported batch."""
        return [
            *self.functions.leftovers(),
            *self.infrastructure.leftovers(),
            *self.quarantine.leftovers(),
        ]


def get_write_journals(spark: SparkSession, checkpoint: str) -> dict[str, DatedTable]:
    """Return the journal of rows consumed by ``start_cycle_export`` for each agent write log."""

    def open_journal(source: str, layout: UsageLayout) -> DatedTable:
        types = {
            "batch": "bigint",
            **CYCLE_ORDER_COLUMNS,
            "write_seq": "bigint",
            **layout.types,
        }
        return DatedTable(
            spark,
            f"{checkpoint}/journal/{source}",
            types,
            order=layout.key,
            hourly=True,
        )

    layouts = {"function_writes": FUNCTIONS, "system_writes": INFRASTRUCTURE}
    return {source: open_journal(source, layout) for source, layout in layouts.items()}


def start_cycle_export(
    landing: Landing,
    export: Export,
    options: StreamOptions,
    cycle_seconds: float = POLL_PERIOD_SECONDS,
) -> StreamingQuery:
    """Export the result of ``get_unsent_point_states`` for both agent write logs, in cycles of ``written_at``.

    A receiver that applies the batches in order always holds the merged state of everything consumed so far. Consumed
    rows are journalled permanently, partitioned by the hour of their points, and a batch reads only the hours it touches.
    """
    export.check_resumable(options)
    outboxes = {
        "function_writes": export.functions,
        "system_writes": export.infrastructure,
    }
    journals = get_write_journals(landing.spark, options.checkpoint)

    def export_measurement(
        batch_df: DataFrame, batch_id: int, source: str, outbox: Outbox
    ) -> None:
        layout = outbox.layout
        writes_df = batch_df.filter(f"{source} IS NOT NULL").select(f"{source}.*")
        new_df = assign(
            writes_df,
            cycle_start=bucket_start("written_at", cycle_seconds),
            batch=f"{batch_id}L",
        )
        journal = journals[source]
        if not (time_ranges := journal.spans_of(new_df)):
            return
        consumed_df = journal.read_all(time_ranges).filter(f"batch < {batch_id}")
        lines_df = encode_lines(
            get_unsent_point_states(new_df, consumed_df, layout),
            layout,
            carry=list(CYCLE_ORDER_COLUMNS),
        )
        outbox.send(lines_df, batch_id, options.upkeep)
        journal.append(new_df)
        for time_range in time_ranges:
            journal.pack(time_range, options.upkeep)
        journal.retired.free(grace_seconds=0)

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            *(
                partial(export_measurement, batch_df, batch_id, *target)
                for target in outboxes.items()
            ),
        )

    combined_df = union_all(
        landing.stream(source).selectExpr(f"struct(*) AS {source}")
        for source in outboxes
    )
    return start_stream(combined_df, options, export_batch)


def get_unsent_point_states(
    new_df: DataFrame, consumed_df: DataFrame, layout: UsageLayout
) -> DataFrame:
    """Return the point states to send for the writes in ``new_df``, given the earlier writes in ``consumed_df``.

    Both inputs must have a ``cycle_start`` column. A point gets one row per cycle in which it was written, with its full
    merged state at the end of that cycle. A write that arrives after a later cycle of its point has been sent is merged
    into that cycle, since an older state would overwrite newer values at the receiver. A cycle is resent only if its
    state changes.
    """
    previous_df = consumed_df.join(
        new_df.select(*layout.key).distinct(), list(layout.key), "left_semi"
    )
    combined_df = union_all(
        [assign(previous_df, is_new="false"), assign(new_df, is_new="true")]
    )
    snapshots_df = cumulative_point_snapshots(
        combined_df, layout, "is_new", "cycle_start"
    )
    ordered_window, cumulative_window = (
        over(layout.key, "is_new, cycle_start", frame)
        for frame in ("", CUMULATIVE_FRAME)
    )
    state_expr = f"struct(due, {', '.join((*layout.texts, *layout.fields))})"
    flagged_df = assign(
        assign(snapshots_df, due=f"max(cycle_start) {cumulative_window}"),
        closes=f"NOT due <=> lead(due) {ordered_window}",
        was_sent=f"{state_expr} <=> last(IF(is_new, NULL, {state_expr}), true) {cumulative_window}",
    )
    return flagged_df.filter("closes AND NOT was_sent").selectExpr(
        "due AS cycle_start", *layout.types
    )


def start_poll_forwarding(
    landing: Landing, export: Export, options: StreamOptions
) -> StreamingQuery:
    """Assemble the polls of all platforms as they land, and export the rows of each poll.

    Merging the lines in the order of the poll ids in their comments reproduces the collection loop's tables. If a
    response arrives for a poll that was already exported, the lines it changes are resent; lines cannot be retracted.
    """
    export.check_resumable(options)

    def export_measurement(
        batch: PollBatch, outbox: Outbox, build_rows: RowsOfPolls
    ) -> None:
        def build_lines(responses: DataFrame) -> DataFrame:
            return encode_lines(
                batch.assemble(build_rows, responses),
                outbox.layout,
                carry=list(POLL_ORDER_COLUMNS),
            )

        lines_df = build_lines(batch.polls)
        if batch.earlier is not None:
            lines_df = lines_df.join(
                build_lines(batch.earlier), ["poll_id", "line"], "left_anti"
            )
        outbox.send(lines_df, batch.number, options.upkeep)

    def export_batch(batch: PollBatch) -> None:
        run_concurrently(
            landing.spark,
            partial(export_measurement, batch, export.functions, function_rows),
            partial(export_measurement, batch, export.infrastructure, system_rows),
        )

    return for_each_poll_batch(landing, export.quarantine, options, export_batch)
