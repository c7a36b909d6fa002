"""Read the input tables, which are stored in a single folder as ``<name>.parquet``."""

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmeter.folders import Folder, NumberedFolders
from fleetmeter.functions.times import MICROSECOND, TimeRange, from_micros, to_micros
from fleetmeter.schemas import INPUT_SCHEMAS
from fleetmeter.session import with_settings

_BYTES_PER_TASK = 128 * 1024 * 1024
_LEAST_BYTES_PER_SHARE = 32 * 1024
_ANY_AGE = "1000000d"
_SAMPLES_PER_TASK = 1_500_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: a single Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw samples with enough partitions to bound the number of rows per task. Triggers a Spark job.

    A sample takes about 30 times more space in a sort than in Parquet, so partitions based on file size spill. Queries
    on the returned DataFrame use at least as many partitions as the row count requires, in the scan and each shuffle.
    """
    num_partitions = math.ceil(
        read_table(spark, data_dir, "metric_samples").count() / _SAMPLES_PER_TASK
    )
    cores = spark.sparkContext.defaultParallelism
    conf_keys = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
    overrides = {
        key: str(num_partitions)
        for key in conf_keys
        if num_partitions > int(spark.conf.get(key) or cores)
    }
    return read_table(
        with_settings(spark, overrides) if overrides else spark,
        data_dir,
        "metric_samples",
    )


def repartition_for_parsing(
    responses: DataFrame, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    """Repartition the responses if scanning the given tables would leave most cores idle.

    Bodies compress so well that even a small file can be expensive to parse. Larger tables are parsed without a shuffle.
    """
    spark = responses.sparkSession
    num_files, total_bytes = map(
        sum,
        zip(
            *(
                Folder(spark, table_path(data_dir, name)).files_and_size()
                for name in tables
            )
        ),
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _LEAST_BYTES_PER_SHARE
    )
    scan_tasks = max(1, num_files, total_bytes // _BYTES_PER_TASK)
    return (
        responses.repartition(num_partitions, "response_id")
        if num_partitions >= 2 * scan_tasks
        else responses
    )


class Registry:
    """The versioned cluster registry of an input folder.

    The ``cluster_configs`` table is the initial version. Each published version fully replaces it from its start time.
    Versions are listed again on every call, so a running stream picks up changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._first = table_path(folder, "cluster_configs")
        self._versions = NumberedFolders(spark, f"{folder}/cluster_config_versions")

    def publish(self, configs: DataFrame, start: datetime) -> None:
        """Publish a version, which may be empty. For equal start times, the last one published takes precedence."""
        conformed_df = configs.to(StructType.fromDDL(INPUT_SCHEMAS["cluster_configs"]))
        self._versions.write(
            conformed_df.hint("rebalance"), to_micros(start), time.time_ns()
        )

    def during(self, span: TimeRange) -> list[tuple[TimeRange, DataFrame]]:
        """Return a (full validity period, configs) pair for each version whose validity period overlaps ``span``."""
        paths = {
            None: self._first,
            **{
                from_micros(start): path
                for (start, _), path in self._versions.entries()
            },
        }
        periods = (
            TimeRange(start, next_start and next_start - MICROSECOND)
            for start, next_start in pairwise([*paths, None])
        )
        reader = self.spark.read.schema(INPUT_SCHEMAS["cluster_configs"])
        return [
            (period, reader.parquet(paths[period.start]))
            for period in periods
            if period.overlaps(span)
        ]

    def current(self) -> DataFrame:
        """Return the version currently in effect."""
        now = datetime.now(UTC)
        return self.during(TimeRange(now, now))[0][1]


@dataclass(frozen=True)
class Landing:
    """An input folder that continuously receives new files.

    Attributes:
        config_dir: Folder containing the cluster registry, if different from ``folder``.
        files_per_batch: Maximum number of files per table in a micro-batch. The rest are deferred to later batches.
        file_names: If set, read only the files with these names that are directly in a table's folder.
    """

    spark: SparkSession
    folder: str
    config_dir: str | None = None
    files_per_batch: int | None = None
    file_names: Sequence[str] = ()

    def stream(self, name: str) -> DataFrame:
        """Stream the files that land under a table's folder, using its declared schema."""
        # Without an explicit basePath, Spark rejects a table that is a single file.
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        reader = reader.options(
            recursiveFileLookup=not self.file_names, basePath=self.folder
        )
        if self.file_names:
            # By default, Spark ignores files that are more than a week older than the latest file it has read.
            reader = reader.options(
                pathGlobFilter="{" + ",".join(self.file_names) + "}",
                maxFileAge=_ANY_AGE,
            )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(table_path(self.folder, name))

    @property
    def registry(self) -> Registry:
        """The cluster registry."""
        return Registry(self.spark, self.config_dir or self.folder)
