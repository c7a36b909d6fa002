"""Replay stored tables through a streaming job in arrival order, to rebuild its output or test new settings."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.folders import Folder
from fleetmeter.functions.numbers import MICROS_PER_SECOND
from fleetmeter.functions.sql import assign, literal, named
from fleetmeter.functions.times import MINUTE, TimeRange, to_micros
from fleetmeter.operators.joins import union_all
from fleetmeter.schemas import ARRIVAL_COLUMNS
from fleetmeter.session import with_settings
from fleetmeter.sinks.upkeep import CompactionPolicy
from fleetmeter.sources.tables import Landing, read_table, table_path
from fleetmeter.streaming.clock import END_OF_TIME, advance_clock
from fleetmeter.streaming.feeds import StreamingJob
from fleetmeter.streaming.runtime import StreamOptions

# Compressed input size per slice file. With one file per core, this bounds the state a single batch can accumulate.
_TARGET_FILE_BYTES = 8 * 1024 * 1024
_MIN_SLICES = 2
# Maximum concurrent output files per task. Above this, shuffle first so unsorted input doesn't create many small files.
_MAX_OPEN_FILES = 32
# Percentile accuracy per slice: row counts deviate from an even split by a small multiple of 1 / this factor.
_SLICE_BALANCE_FACTOR = 200
# Slices with more files than this are better rewritten into fewer files than read in place.
_MAX_EXPLICIT_FILES = 2048
_STAGING_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES + 1),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

type Event = tuple[datetime, Callable[[], None]]


class _FileSlices(NamedTuple):
    names: list[list[str]]
    overlap_seconds: int


def replay[Output](
    spark: SparkSession,
    data_dir: str,
    job: StreamingJob[Output],
    warehouse_dir: str,
    slices: int | None = None,
    config_dir: str | None = None,
    events: Sequence[Event] = (),
) -> Output:
    """Run a streaming job over stored tables, writing to a new warehouse directory, and return its output.

    The tables are split by arrival time into slices with similar row counts, and the last slice drains the stream.
    Files that arrived sequentially already form such slices. If the job supports it, those files are read in place:
    the query restarts once per slice, with its out-of-order tolerance set to the overlap between slices. Otherwise the
    slices are rewritten to a staging directory and a single query reads them all, each batch releasing the next slice.

    ``config_dir`` points to an alternative cluster registry. ``events`` are (time, action) pairs. Each action, such as
    a registry update, runs just before the first row that arrived at or after its time is delivered.
    """
    if Folder(spark, warehouse_dir).exists():
        raise FileExistsError(
            f"{warehouse_dir} exists, and a replay's batches must not mix with another stream's"
        )
    output = job.output(spark, warehouse_dir)
    events = sorted(events, key=lambda event: to_micros(event[0]))
    files_per_core = _estimate_files_per_core(spark, data_dir, job.sources)
    slices = slices or max(
        _MIN_SLICES - len(events), math.ceil(files_per_core / job.files_per_core)
    )
    files_per_slice = spark.sparkContext.defaultParallelism * math.ceil(
        files_per_core / slices
    )
    file_slices = (
        _assign_files_to_slices(spark, data_dir, *job.sources, slices)
        if job.in_place and not events
        else None
    )
    with Folder.temporary(spark, "replay") as temp_dir:
        options = StreamOptions(
            f"{temp_dir}/checkpoint",
            period_seconds=0,
            disorder_seconds=file_slices.overlap_seconds if file_slices else 0,
            retention_seconds=None,
            # A batch that writes a full-size file on every core does not benefit from compaction.
            upkeep=CompactionPolicy(
                full_bytes=_TARGET_FILE_BYTES * spark.sparkContext.defaultParallelism
            ),
        )
        if file_slices:
            for file_names in file_slices.names:
                if file_names is file_slices.names[-1]:
                    advance_clock(spark, options, END_OF_TIME)
                _drain_and_stop(
                    job.start(
                        Landing(spark, data_dir, config_dir, file_names=file_names),
                        output,
                        options,
                    )
                )
        else:
            staging_dir = f"{temp_dir}/staging"
            landing_zone = Landing(spark, f"{temp_dir}/landing", config_dir or data_dir)
            _stage_slices(
                spark,
                data_dir,
                job.sources,
                staging_dir,
                slices,
                files_per_slice,
                events,
            )
            slice_iter = _land_slices(
                staging_dir, landing_zone, job.sources, options, events
            )
            next(slice_iter, None)
            _drain_and_stop(
                job.start(
                    landing_zone,
                    output,
                    replace(options, after_batch=lambda: next(slice_iter, None)),
                )
            )
    return output


def _drain_and_stop(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _assign_files_to_slices(
    spark: SparkSession, data_dir: str, table: str, num_slices: int
) -> _FileSlices | None:
    """Group a table's files into balanced slices by earliest arrival time.

    Return ``None`` if the files can't be replayed in place, for example when the overlap exceeds a slice's duration.
    """
    arrival_expr = f"unix_micros({ARRIVAL_COLUMNS[table]})"
    by_file = read_table(spark, data_dir, table).groupBy("_metadata.file_path")
    file_stats = by_file.agg(
        *named(
            first=f"min({arrival_expr})", last=f"max({arrival_expr})", rows="count(*)"
        )
    ).collect()
    # Reject subdirectories, whose paths may encode partition columns, and characters that could be glob syntax.
    safe_path_pattern = re.compile(
        rf".*{re.escape(table_path('', table))}/[\w.-]+", re.ASCII
    )
    rows_per_slice = sum(file.rows for file in file_stats) / num_slices
    if not file_stats or any(
        f.first is None
        or f.rows > rows_per_slice
        or not safe_path_pattern.fullmatch(f.file_path)
        for f in file_stats
    ):
        return None
    files_by_slice, row_offset = defaultdict(list), 0
    for file in sorted(file_stats, key=lambda file: (file.first, file.last)):
        files_by_slice[(row_offset + file.rows / 2) // rows_per_slice].append(file)
        row_offset += file.rows
    starts = [files[0].first for files in files_by_slice.values()]
    ends = accumulate(
        (max(file.last for file in files) for files in files_by_slice.values()), max
    )
    overlap_micros = max([0, *(end - start for end, start in zip(ends, starts[1:]))])
    file_names = [
        [file.file_path.rpartition("/")[2] for file in files]
        for files in files_by_slice.values()
    ]
    if (
        any(
            overlap_micros > next_start - start
            for start, next_start in pairwise(starts)
        )
        or max(map(len, file_names)) > _MAX_EXPLICIT_FILES
    ):
        return None
    return _FileSlices(
        file_names, MINUTE * math.ceil(overlap_micros / (MINUTE * MICROS_PER_SECOND))
    )


def _land_slices(
    staging_dir: str,
    landing_zone: Landing,
    tables: Sequence[str],
    options: StreamOptions,
    events: Sequence[Event],
) -> Iterator[None]:
    """Move one slice into the landing zone per iteration, moving the previous one out to keep file listings small."""
    spark, events_fired = landing_zone.spark, 0
    for name in tables:
        Folder(spark, table_path(landing_zone.folder, name)).create()
    slice_ids = Folder(spark, staging_dir).partitions("slice")
    for slice_id in slice_ids:
        events_due = slice_id % (len(events) + 1)
        for _, action in events[events_fired:events_due]:
            action()
        events_fired = events_due
        moves = {
            f"{staging_dir}/slice={slice_id}/input={name}": f"{table_path(landing_zone.folder, name)}/{slice_id}"
            for name in Folder(spark, f"{staging_dir}/slice={slice_id}").partitions(
                "input", str
            )
        }
        for staging_path, landing_path in moves.items():
            Folder(spark, staging_path).move_to(landing_path)
        if slice_id == slice_ids[-1]:
            advance_clock(spark, options, END_OF_TIME)
        yield
        for staging_path, landing_path in moves.items():
            Folder(spark, landing_path).move_to(staging_path)


def _estimate_files_per_core(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> int:
    total_bytes = sum(
        Folder(spark, table_path(data_dir, name)).size() for name in tables
    )
    return max(
        1,
        math.ceil(
            total_bytes / (_TARGET_FILE_BYTES * spark.sparkContext.defaultParallelism)
        ),
    )


def _stage_slices(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    staging_dir: str,
    num_slices: int,
    files_per_slice: int,
    events: Sequence[Event],
) -> None:
    """Write the input to staging, partitioned by slice. Rows are not sorted, as order within a batch is irrelevant.

    Events split slices further: ``slice_id % (len(events) + 1)`` is the number of events that precede a slice.
    """
    session = with_settings(spark, _STAGING_SETTINGS)
    input_df = union_all(
        assign(
            read_table(session, data_dir, name),
            input=literal(name),
            arrival=ARRIVAL_COLUMNS[name],
        )
        for name in tables
    )
    percentiles = ", ".join(f"{(i + 1) / num_slices}D" for i in range(num_slices))
    quantiles_expr = f"approx_percentile(unix_micros(arrival), array({percentiles}), {_SLICE_BALANCE_FACTOR * num_slices})"
    row_count, upper_bounds = input_df.selectExpr("count(*)", quantiles_expr).first()
    if not row_count:
        return
    event_offset_expr = "".join(
        f" + IF({TimeRange(event_time).holds('arrival')}, 1, 0)"
        for event_time, _ in events
    )
    sliced_df = assign(
        input_df,
        slice=f"{_build_slice_index_expr(upper_bounds or [])} * {len(events) + 1}{event_offset_expr}",
    ).drop("arrival")
    if (num_slices + len(events)) * len(tables) > _MAX_OPEN_FILES:
        sliced_df = sliced_df.hint("rebalance", "slice")
    writer = sliced_df.write.options(
        maxRecordsPerFile=math.ceil(row_count / (num_slices * files_per_slice))
    )
    writer.partitionBy("slice", "input").parquet(staging_dir)


def _build_slice_index_expr(upper_bounds: Sequence[int], offset: int = 0) -> str:
    """Build a SQL binary search that maps ``arrival`` to a slice, given inclusive upper bounds in epoch microseconds."""
    if len(upper_bounds) < 2:
        return str(offset)
    mid = len(upper_bounds) // 2
    left_expr = _build_slice_index_expr(upper_bounds[:mid], offset)
    right_expr = _build_slice_index_expr(upper_bounds[mid:], offset + mid)
    return f"IF(unix_micros(arrival) > {upper_bounds[mid - 1]}L, {right_expr}, {left_expr})"
