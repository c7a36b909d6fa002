"""Storage for the usage tables.

Polls overlap, so most points are written several times. Rewriting a day's files every 30 seconds would not
scale, and a partial failure would lose stored data. Writes are therefore append-only and partitioned by event hour,
and the rows of each point are merged field by field on read. The merge is idempotent and order-independent, so an
interrupted job can safely be rerun.

Agents and jobs share one write order: ``write_seq``, then ``run``, then ``poll_id``. Each agent write has its own
``write_seq``. A job reuses the table's highest ``write_seq`` with a new ``run``. It therefore overrides all earlier
writes and is overridden by the next agent write, no matter how often any of them is replayed.
"""

import hashlib
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetmeter.folders import Folder, HighWaterMark, generate_run_scoped_name
from fleetmeter.functions.numbers import MIN_BIGINT, is_finite
from fleetmeter.functions.sql import assign, literal
from fleetmeter.functions.times import (
    ALL_TIME,
    DAY,
    HOUR,
    TimeRange,
    bucket_start,
    floor_time,
)
from fleetmeter.operators.joins import union_all
from fleetmeter.operators.merge import WRITE_ORDER, compact_writes, upsert_points
from fleetmeter.operators.selection import time_extent
from fleetmeter.schemas import UsageLayout
from fleetmeter.sinks.tables import (
    DatedTable,
    group_by_partition,
    date_of,
    partition_overwrite_writer,
)
from fleetmeter.sinks.upkeep import RetiredParts, CompactionPolicy

_COMPACTED_META_PATH = "_meta/compacted"
# Name prefix for parts that have one row per point.
_MERGED_NAME = "merged"
_RESTATEMENT_TYPES = {
    "restated_cluster": "string",
    "restated_poll": "bigint",
    "restated_hour": "timestamp",
    "valid_revision": "bigint",
}


class SchemaMismatchError(ValueError):
    """Raised when rows do not match the target table's schema."""


class WritePrecedence(NamedTuple):
    """The position of a job's rows in a table's write order."""

    write_seq: int
    run: int


class UsageTable:
    """A merge-on-read usage table at ``path``. Supports concurrent readers and writers."""

    def __init__(self, spark: SparkSession, path: str, layout: UsageLayout) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._write_types = {**dict.fromkeys(WRITE_ORDER, "bigint"), **layout.types}
        self._log = DatedTable(
            spark,
            path,
            {**self._write_types, "revision": "bigint"},
            order=layout.key,
            hourly=True,
        )
        self._restatements = DatedTable(
            spark,
            f"{path}/_meta/restatements",
            _RESTATEMENT_TYPES,
            time="restated_hour",
            hourly=True,
        )
        self._compacted = f"{path}/{_COMPACTED_META_PATH}"
        self._retired_copies = RetiredParts(spark, self._compacted)
        self._last_write = HighWaterMark(spark, f"{path}/_meta/last_write", MIN_BIGINT)
        self._last_run = HighWaterMark(spark, f"{path}/_meta/last_run", 0)

    def read(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return one row per point. Tag filters and column pruning are pushed down below the merge.

        Compacted dates, and hours that contain only one job's pre-merged points, need no merge or shuffle.
        """
        restatements = self._restatements_in(span)
        snapshots = self._current_copies(span)
        parts_by_hour = group_by_partition(
            [part for part in self._log.parts(span) if date_of(part) not in snapshots]
        )
        merged_parts = {
            first
            for first, *others in parts_by_hour
            if not others and _MERGED_NAME in first
        }
        unmerged_parts = [
            part
            for parts in parts_by_hour
            for part in parts
            if part not in merged_parts
        ]
        folders = [
            *sorted(merged_parts),
            *(f"{_COMPACTED_META_PATH}/{snapshot}" for snapshot in snapshots.values()),
        ]
        point_dfs = (
            [
                upsert_points(
                    self._writes(unmerged_parts, restatements, span), self.layout
                )
            ]
            if unmerged_parts
            else []
        )
        if folders or not point_dfs:
            point_dfs.append(
                self._log.read_folders(folders)
                .filter(span.holds("ts"))
                .drop(*WRITE_ORDER, "revision")
            )
        return union_all(point_dfs)

    def writes(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return the unmerged rows, excluding those superseded by a restatement. May contain duplicates."""
        restatements = self._restatements_in(span)
        return self._writes(self._log.parts(span), restatements, span)

    def append(self, writes: DataFrame) -> TimeRange | None:
        """Append rows that have their own ``write_seq`` and return their time range, or ``None`` if there are none.

        Only ``write_seq`` and the key columns are required.
        """
        conformed_df = self._conformed(writes)
        max_seq, *ts_bounds = conformed_df.selectExpr(
            "max(write_seq)", "unix_micros(min(ts))", "unix_micros(max(ts))"
        ).first()
        if max_seq is None:
            return None
        # Advance the high-water mark first, so a job that sees these rows cannot get a lower precedence.
        self._last_write.raise_to(max_seq)
        self._log.append(conformed_df)
        return TimeRange.covering(*ts_bounds)

    def upsert(self, df: DataFrame, merged: bool = False) -> None:
        """Upsert a job's rows. Their finite values override all previously stored values.

        Set ``merged`` if the input has at most one row per point.
        """
        run = self._last_run.value() + 2
        self._last_run.raise_to(run)
        conformed_df = self._conformed(
            df, write_seq=f"{self._last_write.value()}L", run=f"{run}L"
        )
        self._log.append(
            conformed_df, _MERGED_NAME + generate_run_scoped_name() if merged else None
        )

    def rank_for_polls(self) -> WritePrecedence:
        """Return a precedence above all stored rows and below the next job's. Stable until another writer writes."""
        return WritePrecedence(self._last_write.value(), self._last_run.value() + 1)

    def append_polls(self, df: DataFrame, revision: int) -> None:
        """Append rows that already have a precedence and a ``poll_id``. A higher ``revision`` can restate them."""
        self._log.append(self._conformed(df, revision=f"{revision}L"))

    def restate(self, df: DataFrame, revision: int) -> None:
        """Invalidate the rows stored before ``revision`` by the polls (``cluster_name``, ``poll_id``) in ``df``.

        The restatement applies only to the hours of the input's ``ts`` values, so readers of other hours can skip it.
        """
        restatements = df.selectExpr(
            "cluster_name", "poll_id", bucket_start("ts", HOUR), f"{revision}L"
        )
        self._restatements.append(restatements.toDF(*_RESTATEMENT_TYPES).distinct())

    def newest_time(self) -> datetime:
        """Return the maximum ``ts``, or the epoch if the table is empty. Scans only the latest hourly partition."""
        return time_extent(self._log.read(self._log.newest_partition())).end

    def compact(self, span: TimeRange = ALL_TIME) -> None:
        """Write a merged snapshot of each date in the range. Readers use it until the next write to that date."""
        current_snapshots = self._current_copies(span)
        for day in sorted(
            set(map(date_of, self._log.parts(span.whole(DAY))))
            - {None, *current_snapshots}
        ):
            state = literal(self._state_of(day) + generate_run_scoped_name())
            points = upsert_points(
                self.writes(TimeRange.of_days(day, day)), self.layout
            )
            partition_overwrite_writer(assign(points, state=state), "state").parquet(
                f"{self._compacted}/date={day}"
            )
        self._retire_stale_copies(span)

    def compact_into(self, target: "UsageTable", span: TimeRange = ALL_TIME) -> None:
        """Copy the values that are not superseded into ``target``, which yields the same points from fewer rows.

        The statistics of expired points are not copied.
        """
        compacted_df = compact_writes(self.writes(span), self.layout)
        target._last_run.raise_to(self._last_run.value() + 2)
        target._last_write.raise_to(self._last_write.value())
        target._log.append(target._conformed(compacted_df))

    def tidy(self, written_span: TimeRange, policy: CompactionPolicy) -> None:
        """Run post-batch maintenance: compact small files in the written hours and snapshot the preceding date."""
        self._log.pack(written_span, policy)
        self._restatements.pack(written_span, policy)
        if written_span.start:
            day = floor_time(
                written_span.start - timedelta(days=1, seconds=policy.settle_seconds),
                DAY,
            ).date()
            day_span = TimeRange.of_days(day, day)
            snapshots = (
                Folder(self.spark, f"{self._compacted}/{snapshot}")
                for _, snapshot in self._copies(day_span)
            )
            if all(
                snapshot.age_seconds() >= policy.settle_seconds
                for snapshot in snapshots
            ):
                self.compact(day_span)
        self.free(policy.grace_seconds)

    def stored_parts(self, span: TimeRange) -> list[str]:
        """List the parts in the hourly partitions that overlap the range, for use with ``retire``."""
        return list(filter(date_of, self._log.parts(span)))

    def retire(self, parts: list[str], span: TimeRange) -> None:
        """Soft-delete the parts that ``stored_parts`` listed for the range. Later writes are unaffected."""
        restatement_parts = list(filter(date_of, self._restatements.parts(span)))
        self._log.retired.add(parts)
        if not self.stored_parts(span):
            self._restatements.retired.add(restatement_parts)
        self._retire_stale_copies(span)

    def free(self, grace_seconds: float) -> None:
        """Delete the files created by this run that have been retired for at least ``grace_seconds``."""
        for retired in self._all_retired():
            retired.free(grace_seconds)

    def leftovers(self) -> list[str]:
        """List the folders from other runs that new readers no longer use, in a safe deletion order."""
        return [
            folder for retired in self._all_retired() for folder in retired.leftovers()
        ]

    def _all_retired(self) -> list[RetiredParts]:
        return [self._log.retired, self._restatements.retired, self._retired_copies]

    def _restatements_in(self, span: TimeRange) -> DataFrame | None:
        """Return the restatements for the range, if any.

        Call this before listing parts, or a concurrently restated poll could be invalidated without its new rows.
        """
        return (
            self._restatements.read(span.whole(HOUR))
            if self._restatements.dates(span)
            else None
        )

    def _writes(
        self, parts: list[str], restatements: DataFrame | None, span: TimeRange
    ) -> DataFrame:
        df = self._log.read_folders(parts).filter(span.holds("ts"))
        if restatements is None:
            return df.drop("revision")
        is_superseded = expr(
            "cluster_name = restated_cluster AND poll_id = restated_poll AND revision < valid_revision "
            f"AND {bucket_start('ts', HOUR)} = restated_hour"
        )
        return df.join(restatements, is_superseded, "left_anti").drop("revision")

    def _state_of(self, day: date) -> str:
        """Hash a date's part listing. Snapshot names include the digest, so a stale snapshot is never read."""
        parts = [
            table.parts(TimeRange.of_days(day, day))
            for table in (self._log, self._restatements)
        ]
        return "s" + hashlib.sha256(repr(parts).encode()).hexdigest()

    def _copies(self, span: TimeRange) -> list[tuple[date, str]]:
        root = Folder(self.spark, self._compacted)
        days = root.partitions("date", date.fromisoformat)
        days_in_span = [
            day for day in days if TimeRange.of_days(day, None).start in span.whole(DAY)
        ]
        retired = self._retired_copies.names() if days_in_span else ()
        return [
            (day, path)
            for day in days_in_span
            for path in root.below(f"date={day}/state=*")
            if path not in retired
        ]

    def _current_copies(self, span: TimeRange) -> dict[date, str]:
        return {
            day: path for day, path in self._copies(span) if self._state_of(day) in path
        }

    def _retire_stale_copies(self, span: TimeRange) -> None:
        self._retired_copies.add(
            path for day, path in self._copies(span) if self._state_of(day) not in path
        )

    def _conformed(self, writes: DataFrame, **constants: str) -> DataFrame:
        input_types = dict(writes.dtypes)
        required = [
            name for name in ("write_seq", *self.layout.key) if name not in constants
        ]
        errors = [f"{name} is missing" for name in required if name not in input_types]
        for name, dtype in input_types.items():
            if name not in self._write_types:
                errors.append(f"{name} is not a column")
            elif dtype != self._write_types[name]:
                errors.append(f"{name} is {dtype}, not {self._write_types[name]}")
        if errors:
            raise SchemaMismatchError(
                f"rows do not fit {self.layout.measurement}: {'; '.join(errors)}"
            )
        missing_exprs = {
            name: f"CAST(NULL AS {dtype})"
            for name, dtype in self._log.types.items()
            if name not in input_types
        }
        not_null_exprs = {
            name: f"coalesce({name}, raise_error({literal(f'{name} must not be null')}))"
            for name in required
        }
        finite_exprs = {
            name: f"IF({is_finite(name)}, {name}, NULL)" for name in self.layout.fields
        }
        column_exprs = {**finite_exprs, **missing_exprs, **not_null_exprs, **constants}
        return writes.selectExpr(
            *(f"{column_exprs.get(name, name)} AS {name}" for name in self._log.types)
        )
