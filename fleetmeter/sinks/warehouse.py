"""The tables maintained by the collection jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.times import ALL_TIME, TimeRange
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE
from fleetmeter.sinks.log_index import LogIndex
from fleetmeter.sinks.tables import DatedTable
from fleetmeter.sinks.upkeep import CompactionPolicy
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sources.responses import RESPONSE_TYPES, select_rejected_responses


class Quarantine:
    """Stores failed, malformed and expired responses in full, with their ``reason``, for inspection."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DatedTable(
            spark, path, {**RESPONSE_TYPES, "reason": "string"}, time="polled_at"
        )

    def screen(self, parsed_df: DataFrame) -> None:
        """Quarantine the failed and malformed rows of the parsed, unioned responses."""
        self.add(select_rejected_responses(parsed_df))

    def add(self, rejected_df: DataFrame) -> None:
        """Append responses that already have a rejection ``reason``."""
        self._table.append(rejected_df)

    def add_batch(self, rejected_df: DataFrame, policy: CompactionPolicy) -> None:
        """Append a cached micro-batch like ``add``, then compact small files in the affected date partitions."""
        if spans := self._table.spans_of(rejected_df):
            self.add(rejected_df)
        for span in spans:
            self.tidy(span, policy)

    def read(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return the quarantined responses, deduplicated across deliveries and runs."""
        return self._table.read(span).distinct()

    def tidy(self, polled_span: TimeRange, policy: CompactionPolicy) -> None:
        """Compact small files in the date partitions that a micro-batch may have written to."""
        self._table.pack(polled_span, policy)
        self._table.retired.free(policy.grace_seconds)

    def leftovers(self) -> list[str]:
        """List the folders from other runs that new readers no longer use."""
        return self._table.retired.leftovers()


@dataclass(frozen=True)
class Warehouse:
    """The two usage tables, the quarantine and the log response index, each at its own location."""

    functions: UsageTable
    infrastructure: UsageTable
    quarantine: Quarantine
    log_index: LogIndex

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Create a warehouse with each table in a subfolder of ``root``."""
        return cls(
            UsageTable(spark, f"{root}/functions", FUNCTIONS),
            UsageTable(spark, f"{root}/infrastructure", INFRASTRUCTURE),
            Quarantine(spark, f"{root}/quarantine"),
            LogIndex(spark, f"{root}/log_index"),
        )
