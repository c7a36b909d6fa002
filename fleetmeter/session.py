"""Spark session helpers and the shared directory where jobs store intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Responses and sample blocks compress so well that even a small shuffle partition can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # One batch of the collection loop generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders cause generated code to be recompiled for tasks.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing each column's call site costs several JVM calls, which adds up on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Minimum task size, as a fraction of the target rows per task, when splitting work to keep all cores busy.
_MIN_TASK_FRACTION = 1 / 64


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("fleetmeter").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same config plus overrides, without affecting jobs on the original session."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave static configs on a running session, where they have no effect and cannot be set again.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetmeter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/fleetmeter/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def estimate_num_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Estimate the shuffle partition count that keeps rows per task bounded. Triggers a Spark job.

    Adaptive query execution only coalesces the session's fixed number of partitions, based on their compressed size.
    """
    min_tasks = df.count() / rows_per_task
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(1, min_tasks, min(num_cores, min_tasks / _MIN_TASK_FRACTION)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
