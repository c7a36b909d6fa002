"""Streaming jobs over agent writes. Conflicts are resolved by ``write_seq``, not arrival, so no row is too late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.functions.numbers import is_finite
from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import MINUTE, TimeRange, bucket_start
from fleetmeter.operators.joins import with_group_aggregates
from fleetmeter.operators.merge import deduplicate_by_order
from fleetmeter.operators.selection import TagSelection
from fleetmeter.plans.dashboard import (
    CPU_ALERT_THRESHOLD,
    DEFAULT_RANGE_SECONDS,
    GAUGE_FIELD,
    View,
    cpu_gauge,
    refresh,
)
from fleetmeter.schemas import INFRASTRUCTURE
from fleetmeter.sinks.tables import SnapshotTable
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.streaming.runtime import (
    StreamOptions,
    start_stateless_stream,
    start_stream,
)

DASHBOARD_PERIOD_SECONDS = 10

_POINT_TYPES = {
    "cluster_name": "string",
    "ts": "timestamp",
    "write_seq": "bigint",
    "node": "string",
    GAUGE_FIELD: "double",
}
_GAUGE_TYPES = {
    "cluster_name": "string",
    "bucket": "timestamp",
    "value": "double",
    "band": "string",
}
_PANEL_TYPES = {
    **dict.fromkeys(("panel", "cluster_name", "field"), "string"),
    "bucket": "timestamp",
    "value": "double",
}


def start_upsert(
    writes: DataFrame, table: UsageTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert each batch of writes into a usage table, compacting the table as it grows.

    Applying a batch is idempotent. Regardless of the number of batches, reading an hour scans at most
    ``options.upkeep.most_parts`` directories, and reading a completed date scans one.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if written_range := table.append(batch_df):
            table.tidy(written_range, options.upkeep)

    return start_stream(writes.drop("written_at"), options, upsert_batch)


class CpuGaugeTables:
    """Snapshot tables for CPU gauges and the points in each cluster's latest bucket, which later writes may update."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self.points = SnapshotTable(spark, f"{root_dir}/latest_points", _POINT_TYPES)
        self.gauges = SnapshotTable(spark, f"{root_dir}/gauges", _GAUGE_TYPES)

    def current(self) -> DataFrame:
        """Return one gauge per cluster, as of the last completed batch."""
        return self.gauges.latest()


def start_cpu_gauge(
    writes: DataFrame,
    board: CpuGaugeTables,
    options: StreamOptions,
    bucket_seconds: float = MINUTE,
    threshold: float = CPU_ALERT_THRESHOLD,
) -> StreamingQuery:
    """Refresh every cluster's CPU gauge with each batch of infrastructure writes.

    A cluster's latest bucket never moves backward, so each batch only needs its own rows and the small snapshot
    of points written by the previous batch.
    """

    def update_gauges(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.select(*_POINT_TYPES).union(
            board.points.latest(before=batch_id)
        )
        bucketed_df = assign(candidates_df, bucket=bucket_start("ts", bucket_seconds))
        latest_df = with_group_aggregates(
            bucketed_df, ["cluster_name"], ["ts"], newest="max(bucket)"
        ).filter("bucket = newest")
        board.points.write(
            deduplicate_by_order(
                latest_df, INFRASTRUCTURE.key, ["write_seq", "node", GAUGE_FIELD]
            ),
            batch_id,
        )
        gauges_df = cpu_gauge(
            board.points.latest(before=batch_id + 1),
            View(bucket_seconds=bucket_seconds),
            threshold,
        )
        board.gauges.write(gauges_df, batch_id)

    return start_stateless_stream(
        writes.filter(is_finite(GAUGE_FIELD)), options, update_gauges
    )


class DashboardTables:
    """Tables for ingested infrastructure points and the dashboard panels computed from them."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self.points = UsageTable(spark, f"{root_dir}/points", INFRASTRUCTURE)
        self.panels = SnapshotTable(spark, f"{root_dir}/panels", _PANEL_TYPES)

    def current(self) -> DataFrame:
        """Return all panels as of the last completed batch."""
        return self.panels.latest()


def start_dashboard(
    writes: DataFrame,
    board: DashboardTables,
    options: StreamOptions,
    range_seconds: float = DEFAULT_RANGE_SECONDS,
    bucket_seconds: float = MINUTE,
    tags: TagSelection | None = None,
) -> StreamingQuery:
    """Refresh all infrastructure dashboard panels on each batch, over a trailing window ending at the latest point.

    No state is kept in memory. Each batch only reads the hours of stored points that overlap the window, so its cost
    does not grow with the table's history.
    """

    def update_panels(batch_df: DataFrame, batch_id: int) -> None:
        board.points.tidy(board.points.append(batch_df), options.upkeep)
        span = TimeRange.trailing(board.points.newest_time(), range_seconds)
        board.panels.write(
            refresh(board.points.read(span), View(span, bucket_seconds, tags or {})),
            batch_id,
        )

    return start_stateless_stream(writes.drop("written_at"), options, update_panels)
