"""Watermark handling that determines when a stream can finalize a minute.

A row is on time if it arrives within the lateness horizon after its event time, which depends only on the row itself.
A group is therefore final once *arrival time* has passed its last event time plus the horizon. The watermark tracks
arrival time rather than event time, so that a cluster whose clock runs ahead cannot finalize the minutes of all the
others. Every arrival advances the watermark, including rows that the stream filters out.

A *late row* is one whose file lands after the watermark has passed its arrival time. Its minute may already be
finalized, so it is saved in the checkpoint directory, where it identifies the time range to backfill.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, session_window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetmeter.folders import Folder, NumberedFolders
from fleetmeter.functions.numbers import MICROS_PER_SECOND
from fleetmeter.functions.sql import assign, named
from fleetmeter.functions.times import (
    MINUTE,
    ceil_micros,
    floor_micros,
    micros_literal,
    to_micros,
)
from fleetmeter.operators.joins import union_all
from fleetmeter.schemas import ARRIVAL_COLUMNS, INPUT_SCHEMAS
from fleetmeter.sinks.tables import BatchTable
from fleetmeter.streaming.runtime import BatchHandler, StreamOptions, start_stream

END_OF_TIME = datetime.max.replace(tzinfo=UTC)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Arrivals:
    """The unfiltered stream of an input table, paired with the heartbeat stream that also advances its watermark."""

    table: str
    rows: DataFrame
    ticks: DataFrame

    @classmethod
    def of(cls, table: str, df: DataFrame, options: StreamOptions) -> "Arrivals":
        """Pair a table's stream with the heartbeats written by ``advance_clock``."""
        Folder(df.sparkSession, _heartbeat_dir(options)).create()
        heartbeats_df = df.sparkSession.readStream.text(_heartbeat_dir(options))
        return cls(
            table,
            df,
            heartbeats_df.selectExpr("timestamp_micros(bigint(value)) AS arrived_at"),
        )

    @property
    def time(self) -> str:
        """The name of the arrival time column."""
        return ARRIVAL_COLUMNS[self.table]


def is_on_time(options: StreamOptions, arrival_column: str = "received_at") -> str:
    """Return a SQL predicate for rows that arrived within the lateness horizon after their ``ts``."""
    return f"unix_micros({arrival_column}) - unix_micros(ts) <= {micros_literal(options.horizon_seconds)}"


def advance_clock(
    spark: SparkSession, options: StreamOptions, timestamp: datetime
) -> None:
    """Write a heartbeat signalling that the stream has read everything that arrived up to ``timestamp``.

    Use this to advance the watermark of an idle source. ``END_OF_TIME`` drains the stream permanently: every
    open minute is emitted, and later arrivals are excluded from the results.
    """
    heartbeat_df = spark.range(1, numPartitions=1).selectExpr(
        f"'{to_micros(timestamp)}'"
    )
    heartbeat_df.write.mode("append").text(_heartbeat_dir(options))


def aggregate_until_finalized(
    df: DataFrame,
    keys: Sequence[str],
    max_event_time: str,
    source: Arrivals,
    options: StreamOptions,
    **aggregates: str,
) -> DataFrame:
    """Aggregate on-time rows by ``keys``, emit each group once when it is final, and evict it from the state.

    ``max_event_time`` is a SQL expression for the latest event time, in epoch microseconds, that a group waits for.
    It must be determined by the keys. Each row opens a session window from its arrival to the group's deadline, so
    all sessions of a group merge into one that ends at the deadline.
    """
    arrival_column = source.time
    heartbeats_df = source.rows.select(arrival_column).union(source.ticks)
    deadline = ceil_micros(
        f"{max_event_time} + {micros_literal(options.horizon_seconds)}", MINUTE
    )
    events_df = assign(df, deadline=deadline).unionByName(
        heartbeats_df, allowMissingColumns=True
    )
    # A batch may contain only rows or only heartbeats. The generator keeps the state key schema the same in both cases.
    events_df = events_df.selectExpr("inline_outer(array(struct(*)))")
    # Flooring to whole minutes leaves few distinct sessions per group, so rows are pre-aggregated before the shuffle.
    arrival_minute = f"timestamp_micros({floor_micros(f'unix_micros({arrival_column}) - 1', MINUTE)})"
    watermarked_df = assign(events_df, clock=arrival_minute).withWatermark(
        "clock", f"{options.disorder_seconds} seconds"
    )
    # Heartbeats have a null deadline, so they do not open a session.
    session_gap = expr(
        f"make_interval(0, 0, 0, 0, 0, 0, (deadline - unix_micros(clock)) div {MICROS_PER_SECOND})"
    )
    return (
        watermarked_df.groupBy(session_window("clock", session_gap), *keys)
        .agg(*named(**aggregates))
        .drop("session_window")
    )


def deduplicate_until_finalized(
    df: DataFrame,
    columns: Sequence[str],
    period: float,
    source: Arrivals,
    options: StreamOptions,
) -> DataFrame:
    """Return the distinct ``columns`` of the on-time rows, emitting each period of ``ts`` in a single batch."""
    period_end = f"{floor_micros('unix_micros(ts)', period)} + {micros_literal(period)}"
    on_time_df = df.filter(is_on_time(options, source.time))
    return aggregate_until_finalized(
        on_time_df, columns, period_end, source, options, copies="count(*)"
    ).drop("copies")


def for_each_finalized_batch(
    finalized_df: DataFrame,
    sources: Sequence[Arrivals],
    options: StreamOptions,
    handler: BatchHandler,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Pass each non-empty batch of finalized groups to ``handler``, and save the sources' late rows separately.

    ``materialize`` is for single-source streams that store their input rows. It receives each batch with the source's
    columns plus extra columns, must evaluate it exactly once, and returns the extra columns as stored.
    """
    tables = [source.table for source in sources]
    watermark = _WatermarkTracker(finalized_df.sparkSession, options, len(sources))
    max_arrival_exprs = {
        f"latest_{table}": f"max(IF(origin = '{table}', unix_micros(arrived_at), 0L))"
        for table in tables
    }
    aggregates = named(
        **max_arrival_exprs,
        **{column: f"count({column})" for column in ("closed", *tables)},
    )

    def to_arrival_events(source: Arrivals) -> DataFrame:
        df = source.rows.selectExpr(
            f"{source.time} AS arrived_at", f"struct(*) AS {source.table}"
        )
        return assign(
            df.unionByName(source.ticks, allowMissingColumns=True),
            origin=f"'{source.table}'",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = f"unix_micros(arrived_at) <= {watermark.before(batch_id)}L"
        late_row_exprs = (
            f"IF({is_late}, {table}, NULL) AS {table}" for table in tables
        )
        columns = ["closed", "origin", "arrived_at", *late_row_exprs]
        # The batch must be evaluated fully, and only once, to commit the stream's state.
        if materialize:
            observed_df = batch_df.selectExpr(f"{tables[0]}.*", *columns).observe(
                observation := Observation(), *aggregates
            )
            persisted_df = materialize(observed_df.drop("origin", "arrived_at"))
        else:
            persisted_df = batch_df.selectExpr(*columns).persist()
        try:
            metrics = (
                observation.get
                if materialize
                else persisted_df.select(*aggregates).first()
            )
            watermark.note(batch_id, [metrics[name] for name in max_arrival_exprs])
            for table in tables:
                if late_count := metrics[table]:
                    log.warning(
                        "%d row(s) of %s landed out of order and were kept aside",
                        late_count,
                        table,
                    )
                    late_df = persisted_df.filter(f"{table} IS NOT NULL").select(
                        f"{table}.*"
                    )
                    late_rows_table(batch_df.sparkSession, options, table).write(
                        late_df, batch_id, options.upkeep
                    )
            if metrics["closed"]:
                handler(
                    persisted_df.filter("closed IS NOT NULL").select("closed.*"),
                    batch_id,
                )
        finally:
            persisted_df.unpersist()

    events_df = union_all(
        [
            *map(to_arrival_events, sources),
            finalized_df.selectExpr("struct(*) AS closed"),
        ]
    )
    watermark.query = start_stream(events_df, options, process_batch)
    return watermark.query


def late_rows_table(
    spark: SparkSession, options: StreamOptions, table: str
) -> BatchTable:
    """Return the table of input rows that a stream may have missed because their files landed too far out of order."""
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(INPUT_SCHEMAS[table])
    }
    return BatchTable(spark, f"{options.checkpoint}/stragglers/{table}", types)


def list_late_rows_tables(spark: SparkSession, checkpoint: str) -> list[BatchTable]:
    """Return the ``late_rows_table`` of each input table that has late rows saved under ``checkpoint``."""
    tables = Folder(spark, f"{checkpoint}/stragglers").below("*")
    return [
        late_rows_table(spark, StreamOptions(checkpoint), table)
        for table in tables
        if table in INPUT_SCHEMAS
    ]


class _WatermarkTracker:
    """Tracks the arrival time up to which Spark may drop a batch's rows, which is the previous batch's watermark.

    The value comes from the query's progress report. No report is available right after a restart, so each batch also
    records the latest arrival time per source, from which the same value can be derived.
    """

    def __init__(
        self, spark: SparkSession, options: StreamOptions, num_sources: int
    ) -> None:
        self.query: StreamingQuery | None = None
        self._notes = NumberedFolders(spark, f"{options.checkpoint}/arrived")
        self._disorder = options.disorder_seconds * MICROS_PER_SECOND
        self._sources = num_sources

    def before(self, batch_id: int) -> int:
        """Return the watermark of the batch before ``batch_id``, in epoch microseconds."""
        progress = self.query and self.query.lastProgress
        if progress is not None and "watermark" in progress.eventTime:
            return to_micros(datetime.fromisoformat(progress.eventTime["watermark"]))
        min_arrival = min(self._arrived_by(batch_id - 2)) - 1
        return max(
            0, min_arrival - min_arrival % (MINUTE * MICROS_PER_SECOND) - self._disorder
        )

    def note(self, batch_id: int, latest_arrivals: Sequence[int | None]) -> None:
        """Record the latest arrival time of each source as of ``batch_id``."""
        previous_arrivals = self._arrived_by(batch_id - 1)
        self._notes.add(
            batch_id,
            *(
                max(prev, latest or 0)
                for prev, latest in zip(previous_arrivals, latest_arrivals)
            ),
        )
        self._notes.keep_last(
            sum(entry_id >= batch_id - 2 for (entry_id, *_), _ in self._notes.entries())
        )

    def _arrived_by(self, batch_id: int) -> list[int]:
        history = [
            arrivals
            for (entry_id, *arrivals), _ in self._notes.entries()
            if entry_id <= batch_id
        ]
        return history[-1] if history else [0] * self._sources


def _heartbeat_dir(options: StreamOptions) -> str:
    return f"{options.checkpoint}/clock"
