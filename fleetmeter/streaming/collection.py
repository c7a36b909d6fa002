"""Continuous collection loop that keeps both usage tables up to date as poll responses land.

A poll's rows depend on all of its responses, which may land in different batches, days apart. Each batch is therefore
archived for a retention period. When a later batch adds a response to a poll, the poll is reassembled from the archive
and its earlier rows are restated. No state is held in memory between batches.

Responses that land after their poll has expired from the archive are counted in the log and quarantined as
``expired``. Backfill them by collecting their time range as a batch job.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import TimeRange
from fleetmeter.jobs.collect import parse_for_usage
from fleetmeter.operators.joins import union_all
from fleetmeter.plans.polled import function_rows, system_rows
from fleetmeter.session import truncate_lineage, run_concurrently
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sinks.warehouse import Quarantine, Warehouse
from fleetmeter.sources.responses import (
    POLL_WINDOW_SECONDS,
    estimate_poll_partitions,
    filter_by_polls,
    union_responses,
)
from fleetmeter.sources.tables import Landing
from fleetmeter.streaming.archive import PollExtent, PollPrecedence, ResponseArchive
from fleetmeter.streaming.runtime import StreamOptions, start_stream

log = logging.getLogger(__name__)

type RowsOfPolls = Callable[..., DataFrame]


@dataclass(frozen=True)
class PollBatch:
    """The polls that received a new response in a micro-batch.

    Attributes:
        number: The micro-batch id.
        extent: The poll id and time bounds of this batch's own responses.
        last_known_poll: The highest poll id seen before this batch.
        configs: The current snapshot of the cluster registry.
        polls: All parsed responses received so far for these polls.
        earlier: The subset of ``polls`` received in earlier batches, if any.
        tasks: The number of tasks used to assemble the polls.
    """

    number: int
    extent: PollExtent
    last_known_poll: int
    configs: DataFrame
    polls: DataFrame
    earlier: DataFrame | None
    tasks: int

    def assemble(self, build_rows: RowsOfPolls, responses: DataFrame) -> DataFrame:
        """Apply ``function_rows`` or ``system_rows`` to ``polls`` or ``earlier``."""
        return build_rows(responses, self.configs, tasks=self.tasks)


def start_collection(
    landing: Landing, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Start or resume collecting the responses of all platforms, by default every 30 seconds.

    Each poll is stored as one write, so later polls take precedence regardless of arrival order. The cluster registry
    is reloaded for each batch. Stop the loop with the query's ``stop``, or from another process with
    ``streaming.runtime.request_stop``.
    """

    def write_table(
        batch: PollBatch, table: UsageTable, build_rows: RowsOfPolls
    ) -> None:
        precedence = PollPrecedence(
            f"{options.checkpoint}/ranks/{table.layout.measurement}", table
        )
        ranked_df = precedence.ranked(
            batch.assemble(build_rows, batch.polls),
            batch.extent.first_poll,
            batch.last_known_poll,
        )
        table.append_polls(ranked_df, batch.number)
        if batch.earlier is not None:
            table.restate(batch.assemble(build_rows, batch.earlier), batch.number)
        table.tidy(
            _poll_time_range(batch.extent).widened(before=POLL_WINDOW_SECONDS),
            options.upkeep,
        )
        precedence.forget_through(
            open_response_archive(
                landing.spark, options.checkpoint
            ).last_forgotten_poll()
        )

    def write_batch(batch: PollBatch) -> None:
        run_concurrently(
            landing.spark,
            partial(write_table, batch, warehouse.functions, function_rows),
            partial(write_table, batch, warehouse.infrastructure, system_rows),
        )

    return for_each_poll_batch(landing, warehouse.quarantine, options, write_batch)


def for_each_poll_batch(
    landing: Landing,
    quarantine: Quarantine,
    options: StreamOptions,
    handler: Callable[[PollBatch], None],
) -> StreamingQuery:
    """Pass the polls updated by each micro-batch to ``handler``, and quarantine invalid or expired responses."""
    archive = open_response_archive(landing.spark, options.checkpoint)
    retention = options.retention_seconds

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        if retention is not None and (expired_predicate := archive.too_old(retention)):
            _quarantine_expired(responses.filter(expired_predicate), quarantine)
            responses = responses.filter(f"NOT {expired_predicate}")
        parsed_df = parse_for_usage(responses)
        if (extent := PollExtent.of(parsed_df)) is None:
            return
        polls_df, previous_df = _get_updated_polls(
            parsed_df, archive.earlier_parts(parsed_df, batch_id, extent.first_poll)
        )
        configs = landing.registry.current()
        batch = PollBatch(
            batch_id,
            extent,
            archive.last_poll(),
            configs,
            polls_df,
            previous_df,
            estimate_poll_partitions(polls_df),
        )
        run_concurrently(
            landing.spark,
            lambda: handler(batch),
            lambda: quarantine.screen(parsed_df),
            lambda: archive.add(parsed_df, batch_id, extent),
        )
        quarantine.tidy(_poll_time_range(extent), options.upkeep)
        if retention is not None:
            archive.forget(extent, retention)

    return start_stream(union_responses(landing.stream), options, process_batch)


def open_response_archive(spark: SparkSession, checkpoint: str) -> ResponseArchive:
    """Open the response archive of the poll stream that uses ``checkpoint``."""
    return ResponseArchive(spark, f"{checkpoint}/responses")


def _get_updated_polls(
    parsed_df: DataFrame, archived_df: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return (all responses, previously archived responses) for polls with a new response, ignoring redeliveries."""
    if archived_df is None:
        return parsed_df, None
    new_df = parsed_df.join(archived_df, ["source", "response_id"], "left_anti")
    combined_df = truncate_lineage(
        union_all(
            [
                assign(new_df, known="false"),
                assign(filter_by_polls(archived_df, new_df), known="true"),
            ]
        )
    )
    return combined_df.drop("known"), combined_df.filter("known").drop("known")


def _quarantine_expired(expired_df: DataFrame, quarantine: Quarantine) -> None:
    if count := expired_df.count():
        log.warning(
            "%d response(s) landed after the retention period and were set aside", count
        )
        quarantine.add(assign(expired_df, reason="'expired'"))


def _poll_time_range(extent: PollExtent) -> TimeRange:
    return TimeRange.covering(extent.polled_from, extent.polled_until)
