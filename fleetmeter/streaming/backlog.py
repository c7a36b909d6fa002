"""Buffer the samples that a stream still needs for its open steps as Parquet in its checkpoint directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from fleetmeter.folders import Folder, HighWaterMark, NumberedFolders, is_own
from fleetmeter.functions.numbers import MIN_BIGINT
from fleetmeter.functions.sql import any_of, assign, named
from fleetmeter.operators.grid import PACKED_LABEL_TYPES, pack_labels
from fleetmeter.operators.range_functions import SAMPLE_COLUMNS
from fleetmeter.schemas import RAW_SAMPLE_TYPES, to_ddl
from fleetmeter.sinks.tables import empty_dataframe

# Store timestamps as epoch microseconds so that Parquet page skipping works regardless of the session's timestamp type.
_BACKLOG_TYPES = {
    "cluster_name": "string",
    "metric": "string",
    **PACKED_LABEL_TYPES,
    "ts": "bigint",
    "value": "double",
}


class Backlog:
    """Stores each batch in a segment directory named by its latest arrival time. Samples may repeat across segments."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.spark = spark
        self._shelves = NumberedFolders(spark, f"{checkpoint}/backlog/shelves")
        self._forgotten = HighWaterMark(
            spark, f"{checkpoint}/backlog/forgotten_until", MIN_BIGINT
        )

    def add(self, batch_df: DataFrame) -> DataFrame:
        """Store the samples flagged as ``wanted`` in a single pass, and return the batch's extra columns.

        Rows that are not flagged and are null in every extra column are dropped.
        """
        extra_columns = [
            column
            for column in batch_df.columns
            if column not in (*RAW_SAMPLE_TYPES, "wanted")
        ]
        observed_df = batch_df.observe(
            observation := Observation(), *named(latest="unix_micros(max(received_at))")
        )
        filtered_df = observed_df.filter(
            any_of(["wanted", *(f"{column} IS NOT NULL" for column in extra_columns)])
        )
        masked_df = filtered_df.selectExpr(
            *extra_columns,
            *(f"IF(wanted, {name}, NULL) AS {name}" for name in SAMPLE_COLUMNS),
        )
        packed_df = assign(pack_labels(masked_df), ts="unix_micros(ts)")
        staged = self._shelves.draft(packed_df)
        path = self._shelves.publish(
            staged,
            max(observation.get["latest"] or MIN_BIGINT, self._forgotten.value() + 1),
        )
        return (
            self.spark.read.schema(packed_df.schema)
            .parquet(path)
            .select(*extra_columns)
        )

    def read(self, start: int, end: int) -> DataFrame:
        """Read the samples with ``ts`` in ``(start, end]``, given in epoch microseconds. Labels stay packed."""
        df = self._rows([path for _, path in self._in_use()]).filter(
            f"ts > {start}L AND ts <= {end}L"
        )
        return assign(df, ts="timestamp_micros(ts)")

    def forget(self, cutoff: int) -> None:
        """Expire the segments whose latest arrival time is at or before ``cutoff``.

        Samples timestamped after the cutoff because of clock skew are copied to a new segment.
        """
        if expired_paths := [
            path for latest_arrival, path in self._in_use() if latest_arrival <= cutoff
        ]:
            future_df = self._rows(expired_paths).filter(f"ts > {cutoff}L")
            if not future_df.isEmpty():
                self._shelves.write(future_df.hint("rebalance"), cutoff + 1)
            self._forgotten.raise_to(cutoff)
            for path in expired_paths:
                Folder(self.spark, path).remove_if_own()

    def leftovers(self) -> list[str]:
        """Return the paths of expired segments created by other runs."""
        cutoff = self._forgotten.value()
        return [
            path
            for (latest_arrival,), path in self._shelves.entries()
            if latest_arrival <= cutoff and not is_own(path)
        ]

    def _in_use(self) -> list[tuple[int, str]]:
        cutoff = self._forgotten.value()
        return [
            (latest_arrival, path)
            for (latest_arrival,), path in self._shelves.entries()
            if latest_arrival > cutoff
        ]

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(_BACKLOG_TYPES)).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, _BACKLOG_TYPES)
        )
