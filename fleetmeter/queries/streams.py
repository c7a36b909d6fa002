"""Queries that replay stored tables through each streaming job in arrival order and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.naming import OPENFAAS, OPENWHISK
from fleetmeter.plans.scraped import SYSTEM_ROW_COLUMNS
from fleetmeter.plans.usage import platform_columns
from fleetmeter.session import new_scratch_dir
from fleetmeter.streaming import feeds
from fleetmeter.streaming.replay import replay


def continuous_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the functions table after the collection loop has processed the responses from all platforms."""
    return _replay_job(spark, data_dir, feeds.POLLS).functions.read()


def stream_openfaas_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OpenFaaS functions table built from the raw sample stream."""
    return (
        _replay_job(spark, data_dir, feeds.OPENFAAS_USAGE)
        .read()
        .select(*platform_columns(OPENFAAS))
    )


def stream_openwhisk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OpenWhisk functions table built from the raw sample stream."""
    return (
        _replay_job(spark, data_dir, feeds.OPENWHISK_USAGE)
        .read()
        .select(*platform_columns(OPENWHISK))
    )


def stream_system_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated per-node rows written to the infrastructure table from the raw sample stream."""
    writes = (
        _replay_job(spark, data_dir, feeds.SYSTEM_USAGE)
        .writes()
        .select(*SYSTEM_ROW_COLUMNS)
    )
    return writes.dropDuplicates(["cluster_name", "node", "ts"])


def stream_dedup_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated on-time samples."""
    samples = _replay_job(spark, data_dir, feeds.UNIQUE_SAMPLES).read()
    return samples.select("cluster_name", "metric", "series_key", "ts", "value")


def stream_late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late samples per cluster and minute."""
    return _replay_job(spark, data_dir, feeds.LATENESS).totals()


def stream_lambda_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics for each Lambda function from its on-time observations."""
    return _replay_job(spark, data_dir, feeds.LAMBDA_MINUTES).read()


def stream_gcf_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the on-time points of each GCF series to one-minute windows."""
    return _replay_job(spark, data_dir, feeds.GCF_MINUTES).read()


def stream_lambda_log_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join on-time Lambda metrics with on-time logs by function and minute."""
    return _replay_job(spark, data_dir, feeds.LAMBDA_LOGS).minutes.read()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of agent writes and return the functions table."""
    return _replay_job(spark, data_dir, feeds.FUNCTION_WRITES).read()


def stream_cpu_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's live CPU gauge after the last infrastructure write."""
    return _replay_job(spark, data_dir, feeds.CPU_GAUGE_FEED).current()


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all live panels of the infrastructure dashboard after the last infrastructure write."""
    return _replay_job(spark, data_dir, feeds.DASHBOARD_FEED).current()


def _replay_job[Output](
    spark: SparkSession, data_dir: str, feed: feeds.StreamingJob[Output]
) -> Output:
    return replay(spark, data_dir, feed, new_scratch_dir(spark, "warehouse"))
