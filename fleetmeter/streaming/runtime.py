"""Start and stop streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.folders import Folder
from fleetmeter.functions.times import DAY
from fleetmeter.sinks.upkeep import CompactionPolicy
from fleetmeter.sources.responses import POLL_PERIOD_SECONDS, POLL_WINDOW_SECONDS

MAX_OUT_OF_ORDER_SECONDS = 60
RETENTION_SECONDS = 7 * DAY

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage, unique to this stream.
        period_seconds: Trigger interval. If ``None``, the stream processes the available input and stops.
        horizon_seconds: Allowed lateness. A row that arrives more than this long after its event time is too late.
        disorder_seconds: Tolerance for files that land out of arrival order. Results are delayed by this much, and
            rows that exceed it are stored separately as stragglers.
        retention_seconds: How long a poll stream can still add a response to its poll. Later responses are stored
            separately. If ``None``, polls are retained indefinitely.
        upkeep: Compaction policy for the stream's output tables.
        after_batch: Callback invoked after each batch is processed, before the stream checks for new input.
    """

    checkpoint: str
    period_seconds: float | None = POLL_PERIOD_SECONDS
    horizon_seconds: float = POLL_WINDOW_SECONDS
    disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS
    retention_seconds: float | None = RETENTION_SECONDS
    upkeep: CompactionPolicy = CompactionPolicy()
    after_batch: Callable[[], None] | None = None

    @property
    def query_folder(self) -> str:
        """The checkpoint subdirectory used as Spark's ``checkpointLocation``."""
        return f"{self.checkpoint}/query"


def start_stream(
    stream_df: DataFrame, options: StreamOptions, batch_handler: BatchHandler
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch. A batch may be redelivered after a failure."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, batch_id)
        if options.after_batch:
            options.after_batch()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", options.query_folder
    )
    if options.period_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{options.period_seconds} seconds").start()


def start_stateless_stream(
    stream_df: DataFrame, options: StreamOptions, batch_handler: BatchHandler
) -> StreamingQuery:
    """Like ``start_stream``, but skip empty batches, which a stateless stream does not need to process."""

    def process_non_empty_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            batch_handler(batch_df, batch_id)

    return start_stream(stream_df, options, process_non_empty_batch)


def request_stop(spark: SparkSession, checkpoint: str) -> None:
    """Write a stop marker for the process running this checkpoint's stream via ``run_until_stopped``."""
    Folder(
        spark, f"{checkpoint}/stop/request={_count_stop_requests(spark, checkpoint)}"
    ).create()


def run_until_stopped(
    spark: SparkSession, checkpoint: str, start: Callable[[], StreamingQuery]
) -> None:
    """Run a stream until it ends, fails or receives a stop request. An interrupted batch is reprocessed on restart."""
    initial_request_count = _count_stop_requests(spark, checkpoint)
    query = start()
    try:
        while (
            not query.awaitTermination(1)
            and _count_stop_requests(spark, checkpoint) == initial_request_count
        ):
            pass
    finally:
        query.stop()


def _count_stop_requests(spark: SparkSession, checkpoint: str) -> int:
    return len(Folder(spark, f"{checkpoint}/stop").partitions("request"))
