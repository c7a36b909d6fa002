"""Parquet tables with an explicit schema, partitioned by time or by streaming micro-batch."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fleetmeter.folders import Folder, NumberedFolders, is_own, generate_run_scoped_name
from fleetmeter.functions.sql import assign, literal, named, deduplicate_names
from fleetmeter.functions.times import (
    ALL_TIME,
    DAY,
    HOUR,
    TimeRange,
    micros_literal,
    utc_date,
)
from fleetmeter.schemas import to_ddl
from fleetmeter.sinks.upkeep import RetiredParts, CompactionPolicy


def partition_overwrite_writer(
    rows: DataFrame, *partition_cols: str
) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions present in ``rows``."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


def partition_append_writer(
    rows: DataFrame, *partition_cols: str, part: str | None = None
) -> DataFrameWriter:
    """Return a writer that adds a subdirectory, uniquely named by default, to each partition present in ``rows``.

    These writes can run concurrently. Plain appends share a staging directory and can delete each other's files.
    """
    return partition_overwrite_writer(
        assign(rows, part=literal(part or generate_run_scoped_name())),
        *partition_cols,
        "part",
    )


def read_parquet(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if Folder(spark, path).exists():
        return spark.read.schema(to_ddl(types)).parquet(path)
    return empty_dataframe(spark, types)


def empty_dataframe(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column types."""
    return (
        spark.range(0)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in types.items()
            )
        )
        .limit(0)
    )


class DatedTable:
    """A table partitioned by the UTC ``date`` of its ``time`` column, and also by ``hour`` if ``hourly`` is set.

    Files are sorted by ``order``. Do not mix ``append`` and ``replace`` on the same table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        time: str = "ts",
        order: Sequence[str] = (),
        hourly: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.types = dict(types)
        self.time = time
        self.order = order
        self._hourly = hourly
        self._levels = ("date", "hour") if hourly else ("date",)
        self.retired = RetiredParts(spark, path)

    def read(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Read the rows in a time range. Other partitions are pruned without listing their files."""
        if span == ALL_TIME and not self.retired.names():
            return read_parquet(self.spark, self.path, self.types).selectExpr(
                *self.types
            )
        return self.read_all([span]).filter(span.holds(self.time))

    def read_all(self, spans: Sequence[TimeRange]) -> DataFrame:
        """Read all rows from the partitions that overlap any of the given disjoint time ranges."""
        retired = self.retired.names()
        folders = (folder for span in spans for folder in self._folders(span))
        return self.read_folders(
            [
                path
                for folder in deduplicate_names(*folders)
                for path in self._avoiding(retired, folder)
            ]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read all rows from the given part or partition paths, relative to the table root."""
        if not folders:
            return empty_dataframe(self.spark, self.types)
        reader = self.spark.read.schema(to_ddl(self.types)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def spans_of(self, rows: DataFrame) -> list[TimeRange]:
        """Return the time range covered by ``rows`` within each date partition. Triggers a Spark job."""
        bounds_exprs = named(
            least=f"unix_micros(min({self.time}))",
            greatest=f"unix_micros(max({self.time}))",
        )
        daily_bounds_df = rows.groupBy(*named(day=utc_date(self.time))).agg(
            *bounds_exprs
        )
        return [
            TimeRange.covering(min_micros, max_micros)
            for _, min_micros, max_micros in daily_bounds_df.collect()
        ]

    def dates(self, span: TimeRange = ALL_TIME) -> list[date]:
        """List the existing partition dates that overlap a time range, in ascending order."""
        days = filter(None, map(date_of, Folder(self.spark, self.path).below("date=*")))
        return [day for day in days if _start_of_day(day) in span.whole(DAY)]

    def newest_partition(self) -> TimeRange:
        """Return an open-ended time range from the start of the latest partition."""
        return TimeRange(
            max(
                (start for day in self.dates()[-1:] for start in self._partitions(day)),
                default=None,
            )
        )

    def parts(self, span: TimeRange) -> list[str]:
        """List the relative paths of non-retired parts in the partitions that may overlap a time range."""
        retired = self.retired.names()
        return [
            part
            for folder in self._folders(span)
            for part in self._parts_below(folder, retired)
        ]

    def append(self, rows: DataFrame, part: str | None = None) -> None:
        """Append rows, rebalanced into a few evenly sized files. Empty input writes no data files.

        Appending the same rows under the same ``part`` name is idempotent.
        """
        rebalanced_df = self._dated(rows).hint("rebalance", *self._levels)
        partition_append_writer(
            self._sorted(rebalanced_df), *self._levels, part=part
        ).parquet(self.path)

    def replace(self, rows: DataFrame, *spans: TimeRange) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any other partitions that overlap ``spans``."""
        partition_paths = {
            f"{self.path}/{name}"
            for span in spans
            for day in self.dates(span)
            for start, name in self._partitions(day).items()
            if start in span.whole(HOUR if self._hourly else DAY)
        }
        files_by_partition = {
            folder: Folder(self.spark, folder).below("part-*")
            for folder in partition_paths
        }
        output_df = (
            self._dated(rows).hint("rebalance", *self._levels)
            if self._hourly
            else self._dated(rows)
        )
        partition_overwrite_writer(self._sorted(output_df), *self._levels).parquet(
            self.path
        )
        for folder, previous_files in files_by_partition.items():
            if Folder(self.spark, folder).below("part-*") == previous_files:
                empty_dataframe(self.spark, self.types).write.mode("overwrite").parquet(
                    folder
                )

    def pack(self, span: TimeRange, upkeep: CompactionPolicy) -> None:
        """Compact and retire the small parts of each partition in ``span`` that exceeds the part limit.

        Readers may briefly see a row in both the old and new parts, so use this only on tables that tolerate duplicates.
        """
        parts_to_compact = []
        for parts in group_by_partition(self.parts(span)):
            if len(parts) > upkeep.most_parts:
                sizes = {
                    part: Folder(self.spark, f"{self.path}/{part}").size()
                    for part in parts
                }
                parts_to_compact += upkeep.parts_to_pack(sizes)
        if parts_to_compact:
            self.append(self.read_folders(parts_to_compact).distinct())
            self.retired.add(parts_to_compact)

    def _avoiding(self, retired: set[str], folder: str) -> list[str]:
        has_retired_parts = any(part.startswith(f"{folder}/") for part in retired)
        return self._parts_below(folder, retired) if has_retired_parts else [folder]

    def _parts_below(self, folder: str, retired: set[str]) -> list[str]:
        pattern = "/".join(
            f"{level}=*" for level in (*self._levels, "part")[folder.count("=") :]
        )
        parts = (
            f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{folder}").below(pattern)
        )
        return [part for part in parts if part not in retired]

    def _folders(self, span: TimeRange) -> Iterator[str]:
        for name in Folder(self.spark, self.path).below("date=*"):
            day = date_of(name)
            if day is None:
                yield name
            elif _start_of_day(day) in span.whole(DAY):
                if not self._hourly or (
                    _start_of_day(day) in span
                    and TimeRange.of_days(day, day).end in span
                ):
                    yield name
                else:
                    yield from (
                        path
                        for start, path in self._partitions(day).items()
                        if start in span.whole(HOUR)
                    )

    def _partitions(self, day: date) -> dict[datetime, str]:
        if not self._hourly:
            return {_start_of_day(day): f"date={day}"}
        hours = Folder(self.spark, f"{self.path}/date={day}").partitions("hour")
        return {
            _start_of_day(day).replace(hour=hour): f"date={day}/hour={hour}"
            for hour in hours
        }

    def _dated(self, rows: DataFrame) -> DataFrame:
        hour_expr = f"int(pmod(unix_micros({self.time}), {micros_literal(DAY)}) div {micros_literal(HOUR)})"
        partition_exprs = {"date": utc_date(self.time), "hour": hour_expr}
        return rows.selectExpr(
            *self.types,
            *(f"{partition_exprs[level]} AS {level}" for level in self._levels),
        )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self._levels, *self.order)


def group_by_partition(parts: Sequence[str]) -> list[list[str]]:
    """Group the paths returned by ``DatedTable.parts`` by partition."""
    return [
        list(group) for _, group in groupby(parts, lambda part: part.rpartition("/")[0])
    ]


def date_of(folder: str) -> date | None:
    """Parse the date of a part or partition. Return ``None`` if it is out of Python's range (e.g. a faulty clock)."""
    try:
        return date.fromisoformat(folder.partition("/")[0].removeprefix("date="))
    except ValueError:
        return None


def _start_of_day(day: date) -> datetime:
    return TimeRange.of_days(day, None).start


@dataclass(frozen=True)
class _BatchRange:
    """The directory holding batches ``first`` through ``last``, and the directory that supersedes it, if any."""

    first: int
    last: int
    path: str
    successor: str | None


class BatchTable:
    """A table that stores each row of a stream exactly once, even during compaction or after a batch is replayed.

    Each directory is named after its batch range and committed atomically. Once committed, it supersedes earlier
    directories for those batches, so always read the table through ``read``. Compacted files are sorted by ``order``.
    Batch IDs are scoped to a checkpoint, so a stream with a new checkpoint needs a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.types = dict(types)
        self.order = order
        self._numbered = NumberedFolders(spark, path)

    def write(
        self,
        rows: DataFrame,
        batch_id: int,
        upkeep: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        """Write one batch and compact earlier batches, which the stream will not replay."""
        self._add(rows.select(*self.types), batch_id, batch_id)
        self._pack(
            [
                entry
                for entry in self._folders()
                if not entry.successor and entry.last < batch_id
            ],
            upkeep,
        )
        self._free(upkeep.grace_seconds)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches, or only ``batch_id``, which should be the latest since earlier ones may be compacted."""
        active = (entry for entry in self._folders() if not entry.successor)
        return self._rows(
            [
                entry
                for entry in active
                if batch_id is None or entry.first == entry.last == batch_id
            ]
        )

    def leftovers(self) -> list[str]:
        """List the superseded directories from other runs, which new readers skip."""
        return [
            entry.path
            for entry in self._folders()
            if entry.successor and not is_own(entry.path)
        ]

    def _add(self, rows: DataFrame, first_id: int, last_id: int) -> None:
        next_version = (
            max((version for (_, _, version), _ in self._numbered.entries()), default=0)
            + 1
        )
        self._numbered.write(rows, first_id, last_id, next_version)

    def _pack(self, committed: Sequence[_BatchRange], upkeep: CompactionPolicy) -> None:
        count = upkeep.latest_to_pack(
            Folder(self.spark, entry.path).size() for entry in reversed(committed)
        )
        if count:
            rebalanced_df = self._rows(committed[-count:]).hint("rebalance")
            sorted_df = (
                rebalanced_df.sortWithinPartitions(*self.order)
                if self.order
                else rebalanced_df
            )
            self._add(sorted_df, committed[-count].first, committed[-1].last)

    def _free(self, grace_seconds: float) -> None:
        superseded = [
            entry for entry in self._folders() if entry.successor and is_own(entry.path)
        ]
        expired = [
            entry
            for entry in superseded
            if Folder(self.spark, entry.successor).age_seconds() >= grace_seconds
        ]
        for entry in expired:
            Folder(self.spark, entry.path).remove_if_own()

    def _folders(self) -> Iterator[_BatchRange]:
        """Yield all batch ranges ordered by first batch ID, each before the ranges it supersedes."""

        def sort_key(entry: tuple[tuple[int, ...], str]) -> tuple[int, int, int]:
            (first_id, last_id, version), _ = entry
            return first_id, -last_id, -version

        enclosing: list[_BatchRange] = []
        for (first_id, last_id, _), path in sorted(
            self._numbered.entries(), key=sort_key
        ):
            enclosing = [entry for entry in enclosing if entry.last >= last_id]
            enclosing.append(
                _BatchRange(
                    first_id, last_id, path, enclosing[-1].path if enclosing else None
                )
            )
            yield enclosing[-1]

    def _rows(self, batch_ranges: Sequence[_BatchRange]) -> DataFrame:
        if not batch_ranges:
            return empty_dataframe(self.spark, self.types)
        reader = self.spark.read.schema(to_ddl(self.types)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(entry.path for entry in batch_ranges))


class SnapshotTable:
    """A small table that is fully rewritten by every micro-batch. A run retains only its last ``kept`` snapshots."""

    def __init__(
        self, spark: SparkSession, path: str, types: Mapping[str, str], kept: int = 16
    ) -> None:
        self.spark = spark
        self.types = dict(types)
        self._snapshots = NumberedFolders(spark, path)
        self._kept = kept

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the latest snapshot, even if the DataFrame is empty."""
        self._snapshots.write(rows.select(*self.types), batch_id)
        self._snapshots.keep_last(self._kept)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally considering only batch IDs less than ``before``."""
        paths = [
            path
            for (batch_id,), path in self._snapshots.entries()
            if before is None or batch_id < before
        ]
        return (
            read_parquet(self.spark, paths[-1], self.types)
            if paths
            else empty_dataframe(self.spark, self.types)
        )
