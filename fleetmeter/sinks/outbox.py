"""Append-only line protocol export that a downstream consumer reads batch by batch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.folders import Folder
from fleetmeter.functions.sql import assign, literal
from fleetmeter.schemas import UsageLayout
from fleetmeter.session import estimate_num_partitions
from fleetmeter.sinks.line_protocol import LINE_TYPES
from fleetmeter.sinks.tables import BatchTable, partition_overwrite_writer
from fleetmeter.sinks.upkeep import CompactionPolicy

_LINES_PER_TASK = 200_000


class Outbox:
    """One measurement of an export, as UTF-8 text files in ``<folder>/measurement=<name>/batch=<number>``.

    A batch's folder appears only when it is complete, and never changes afterwards. Read in the order of their names,
    its files are one sequence of lines, sorted by the column in ``order``. Before the lines of each value of that
    column stands a comment that names it, such as ``# poll_id=7``. Times are given in epoch milliseconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        layout: UsageLayout,
        order: Mapping[str, str],
    ) -> None:
        self.spark, self.layout = spark, layout
        ((self._order, data_type),) = order.items()
        self._label = (
            f"unix_millis({self._order})" if data_type == "timestamp" else self._order
        )
        self._texts = f"{base_dir}/measurement={layout.measurement}"
        self._ledger = BatchTable(
            spark, f"{base_dir}/_sent/{layout.measurement}", {**order, **LINE_TYPES}
        )

    def send(
        self,
        lines_df: DataFrame,
        batch_id: int,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        """Export a batch of ``encode_lines`` output unless it was already sent. Empty batches create no directory."""
        batch_name = f"{batch_id:012d}"
        if Folder(self.spark, f"{self._texts}/batch={batch_name}").exists():
            return
        self._ledger.write(lines_df, batch_id, compaction_policy)
        batch_df = self._ledger.read(batch_id).select(self._order, "line")
        header_expr = f"concat('# {self._order}=', {self._label})"
        headers_df = (
            batch_df.select(self._order)
            .distinct()
            .selectExpr("*", f"{header_expr} AS line", "false AS is_point")
        )
        # Include the line in the range partitioning key so that even a single cycle or poll is spread across all tasks.
        sort_keys = self._order, "is_point", "line"
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            estimate_num_partitions(batch_df, _LINES_PER_TASK),
        )
        partitioned_df = (
            assign(batch_df, is_point="true")
            .union(headers_df)
            .repartitionByRange(num_partitions, *sort_keys)
        )
        labeled_df = assign(partitioned_df, batch=literal(batch_name))
        output_df = labeled_df.sortWithinPartitions("batch", *sort_keys).select(
            "batch", "line"
        )
        partition_overwrite_writer(output_df, "batch").text(self._texts)

    def is_empty(self) -> bool:
        """Return True if no batch has been sent."""
        return not Folder(self.spark, self._texts).partitions("batch")

    def sent(self) -> DataFrame:
        """Return all sent and in-flight lines with their component columns."""
        return self._ledger.read()

    def leftovers(self) -> list[str]:
        """List the superseded directories from other runs that ``sent`` no longer reads."""
        return self._ledger.leftovers()
