"""Registry of streaming jobs, with their input tables and output locations in the warehouse directory."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.functions.naming import OPENFAAS, OPENWHISK
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sinks.warehouse import Warehouse
from fleetmeter.sources.responses import POLL_PERIOD_SECONDS, USAGE_SOURCES
from fleetmeter.sources.tables import Landing
from fleetmeter.streaming import cloud, samples, writes
from fleetmeter.streaming.collection import start_collection
from fleetmeter.streaming.runtime import StreamOptions

# Sample streams keep no rows in state, so they can use larger batches to amortize query planning.
_SAMPLE_FILES_PER_CORE = 4


@dataclass(frozen=True)
class StreamingJob[Output]:
    """A streaming job with its default settings.

    Attributes:
        sources: The input tables that the job reads as streams.
        output: Opens the job's output, given a session and the warehouse directory.
        start: Starts or resumes the job.
        period_seconds: The default trigger interval.
        files_per_core: The maximum number of files per core in a replay batch.
        in_place: Whether a replay may read the files of the job's only source in place, in overlapping batches.
    """

    sources: tuple[str, ...]
    output: Callable[[SparkSession, str], Output]
    start: Callable[[Landing, Output, StreamOptions], StreamingQuery]
    period_seconds: float = POLL_PERIOD_SECONDS
    files_per_core: int = 1
    in_place: bool = False


def _make_job[Output](
    start_query: Callable,
    open_output: Callable[[SparkSession, str], Output],
    *sources: str,
) -> StreamingJob[Output]:
    def start(
        landing: Landing, target: Output, options: StreamOptions
    ) -> StreamingQuery:
        return start_query(*map(landing.stream, sources), target, options)

    return StreamingJob(sources, open_output, start)


def _make_usage_job[Output](
    start_query: Callable, open_output: Callable[[SparkSession, str], Output]
) -> StreamingJob[Output]:
    def start(
        landing: Landing, target: Output, options: StreamOptions
    ) -> StreamingQuery:
        return start_query(
            landing.stream("metric_samples"), landing.registry, target, options
        )

    return StreamingJob(
        ("metric_samples",),
        open_output,
        start,
        files_per_core=_SAMPLE_FILES_PER_CORE,
        in_place=True,
    )


def _subdir_opener[Output](
    subdir: str, opener: Callable[[SparkSession, str], Output]
) -> Callable[[SparkSession, str], Output]:
    return lambda spark, root: opener(spark, f"{root}/{subdir}")


def _open_functions_table(spark: SparkSession, root: str) -> UsageTable:
    return Warehouse.under(spark, root).functions


def _open_infrastructure_table(spark: SparkSession, root: str) -> UsageTable:
    return Warehouse.under(spark, root).infrastructure


POLLS = StreamingJob(USAGE_SOURCES, Warehouse.under, start_collection)
FLEET_USAGE = _make_usage_job(samples.start_fleet_usage, Warehouse.under)
OPENFAAS_USAGE = _make_usage_job(
    partial(samples.start_function_usage, platform=OPENFAAS), _open_functions_table
)
OPENWHISK_USAGE = _make_usage_job(
    partial(samples.start_function_usage, platform=OPENWHISK), _open_functions_table
)
SYSTEM_USAGE = _make_usage_job(samples.start_system_usage, _open_infrastructure_table)
UNIQUE_SAMPLES = replace(
    _make_job(
        samples.start_deduplication,
        _subdir_opener("samples", samples.unique_sample_table),
        "metric_samples",
    ),
    files_per_core=_SAMPLE_FILES_PER_CORE,
    in_place=True,
)
LATENESS = _make_job(
    samples.start_lateness_ledger,
    _subdir_opener("lateness", samples.LatenessTables),
    "metric_samples",
)
LAMBDA_MINUTES = _make_job(
    cloud.start_lambda_minutes,
    _subdir_opener("lambda_minutes", cloud.lambda_minutes_table),
    "lambda_observations",
)
LAMBDA_LOGS = _make_job(
    cloud.start_lambda_log_join,
    _subdir_opener("lambda_logs", cloud.LogJoinTables),
    "lambda_observations",
    "lambda_log_payloads",
)
GCF_MINUTES = _make_job(
    cloud.start_gcf_minutes,
    _subdir_opener("gcf_minutes", cloud.gcf_minutes_table),
    "gcf_points",
)
FUNCTION_WRITES = _make_job(
    writes.start_upsert, _open_functions_table, "function_writes"
)
CPU_GAUGE_FEED = _make_job(
    writes.start_cpu_gauge,
    _subdir_opener("cpu_gauge", writes.CpuGaugeTables),
    "system_writes",
)
DASHBOARD_FEED = replace(
    _make_job(
        writes.start_dashboard,
        _subdir_opener("dashboard", writes.DashboardTables),
        "system_writes",
    ),
    period_seconds=writes.DASHBOARD_PERIOD_SECONDS,
)

# Feeds with dedicated output tables, which can report obsolete directories through ``leftovers``.
SELF_COMPACTING_FEEDS = (
    UNIQUE_SAMPLES,
    LATENESS,
    LAMBDA_MINUTES,
    LAMBDA_LOGS,
    GCF_MINUTES,
)

FEEDS = {
    "polls": POLLS,
    "fleet-usage": FLEET_USAGE,
    "openfaas-usage": OPENFAAS_USAGE,
    "openwhisk-usage": OPENWHISK_USAGE,
    "system-usage": SYSTEM_USAGE,
    "unique-samples": UNIQUE_SAMPLES,
    "lateness": LATENESS,
    "lambda-minutes": LAMBDA_MINUTES,
    "lambda-logs": LAMBDA_LOGS,
    "gcf-minutes": GCF_MINUTES,
    "function-writes": FUNCTION_WRITES,
    "cpu-gauge": CPU_GAUGE_FEED,
    "dashboard": DASHBOARD_FEED,
}
