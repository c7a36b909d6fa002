"""Data-skipping index of the report timestamps in ingested log responses.

Log lines are processed by event time, no matter how late they were polled, so only a response's body shows whether it
is relevant to a time range. The index stores the min and max report timestamp and the source file of each response.
Each file is parsed once for indexing; after that, a job reads only the files and parses only the responses that
overlap its time range.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fleetmeter.functions.sql import bind
from fleetmeter.functions.times import ALL_TIME, TimeRange
from fleetmeter.session import truncate_lineage
from fleetmeter.sinks.tables import DatedTable, partition_append_writer, read_parquet
from fleetmeter.sources.cloudwatch import IS_REPORT, LOGS_BODY_FORMAT
from fleetmeter.sources.responses import parse_deliveries

# An overwritten file gets a new ID. Spark applies filters on this ID during file listing, before opening any file.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_ENTRY_TYPES = {
    "response_id": "bigint",
    "file_id": "bigint",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
}
_MOST_BROADCAST_IDS = 2_000_000


class LogIndex:
    """Index of one log response table, stored at ``path``. Supports concurrent readers and writers.

    DataFrames passed to its methods must be read directly from the table's files. Only file-level IDs and counts are
    collected to the driver.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self._files = spark, f"{path}/files"
        self._responses = DatedTable(
            spark, f"{path}/responses", _ENTRY_TYPES, time="last_ts", order=["first_ts"]
        )

    def refresh(self, responses_df: DataFrame) -> None:
        """Index new files. A file is marked as indexed only after its entries are written, so retries are safe."""
        files_df = responses_df.selectExpr(f"{_FILE_ID} AS file_id").distinct()
        indexed_df = read_parquet(self.spark, self._files, {"file_id": "bigint"})
        if not (
            new_ids := [
                row.file_id
                for row in files_df.join(indexed_df, "file_id", "left_anti").collect()
            ]
        ):
            return
        bodies_df = responses_df.filter(_file_id_filter(new_ids)).selectExpr(
            f"{_FILE_ID} AS file_id", "response_id", "status", "body"
        )
        timestamps_expr = f"filter({LOGS_BODY_FORMAT.column}, line -> {IS_REPORT}).ts"
        bounds_expr = bind(
            "times",
            timestamps_expr,
            "struct(array_min(times) AS first_ts, array_max(times) AS last_ts)",
        )
        parsed_df = parse_deliveries(bodies_df, LOGS_BODY_FORMAT)
        entries_df = truncate_lineage(
            parsed_df.selectExpr(
                "file_id", "response_id", f"inline(array({bounds_expr}))"
            )
        )
        self._responses.append(entries_df.filter("last_ts IS NOT NULL").distinct())
        partition_append_writer(entries_df.select("file_id").distinct()).parquet(
            self._files
        )

    def entries(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return ``response_id``, ``first_ts`` and ``last_ts`` for the indexed responses that overlap ``span``."""
        return self._reaching(span).drop("file_id").distinct()

    def covering(self, responses_df: DataFrame, span: TimeRange) -> DataFrame:
        """Return the responses that may contain a report in ``span``, refreshing the index first if needed.

        If there are too many response IDs to broadcast, return all responses in the matching files, since filtering
        further would shuffle the response bodies.
        """
        if span == ALL_TIME:
            return responses_df
        self.refresh(responses_df)
        counts_by_file = self._reaching(span).groupBy("file_id").count().collect()
        candidates_df = responses_df.filter(
            _file_id_filter(file_id for file_id, _ in counts_by_file)
        )
        if sum(count for _, count in counts_by_file) > _MOST_BROADCAST_IDS:
            return candidates_df
        return candidates_df.join(
            broadcast(self._reaching(span).select("response_id")),
            "response_id",
            "left_semi",
        )

    def _reaching(self, span: TimeRange) -> DataFrame:
        return self._responses.read(TimeRange(span.start)).filter(
            TimeRange(end=span.end).holds("first_ts")
        )


def _file_id_filter(file_ids: Iterable[int]) -> str:
    ids_sql = ", ".join(f"{file_id}L" for file_id in file_ids)
    return f"{_FILE_ID} IN ({ids_sql})" if ids_sql else "false"
