"""Queries on landed poll responses: decoding, health checks and collection jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.folders import Folder
from fleetmeter.functions.naming import AWS, GCF, OPENFAAS, OPENWHISK, POD_NODE
from fleetmeter.jobs import collect
from fleetmeter.jobs.collect import read_landed_responses, read_response_headers
from fleetmeter.jobs.maintain import apply_write_log
from fleetmeter.plans import polled, quality
from fleetmeter.plans.usage import platform_columns
from fleetmeter.session import truncate_lineage, run_concurrently, new_scratch_dir
from fleetmeter.sinks.warehouse import Warehouse
from fleetmeter.sources import clusters
from fleetmeter.sources.cloud_monitoring import scan_gcf_series
from fleetmeter.sources.cloudwatch import (
    REPORT_VALUE_FIELDS,
    scan_lambda_logs,
    scan_lambda_metrics,
)
from fleetmeter.sources.formats import BODY_FORMATS
from fleetmeter.sources.prometheus import scan_instant_payloads, scan_range_payloads
from fleetmeter.sources.responses import USAGE_SOURCES, parse_responses
from fleetmeter.sources.tables import Landing, read_table
from fleetmeter.streaming.forwarding import (
    POLL_ORDER_COLUMNS,
    Export,
    start_poll_forwarding,
)
from fleetmeter.streaming.runtime import StreamOptions

_POINT_ORIGIN = ("response_id", "series_pos", "point_pos", "poll_id", "cluster_name")


def openfaas_function_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all OpenFaaS polls and return the resulting functions table."""
    return _run_collection(spark, data_dir, OPENFAAS)


def openwhisk_function_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all OpenWhisk polls and return the resulting functions table."""
    return _run_collection(spark, data_dir, OPENWHISK)


def lambda_function_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all AWS polls and return the resulting functions table."""
    return _run_collection(spark, data_dir, AWS)


def gcf_function_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all GCF polls and return the resulting functions table."""
    return _run_collection(spark, data_dir, GCF)


def cluster_system_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polls from both self-hosted platforms and return the resulting infrastructure table."""
    warehouse = _create_scratch_warehouse(spark)
    collect.collect_system_usage(spark, data_dir, warehouse)
    return warehouse.infrastructure.read()


def collect_all_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write logs, merge in polls from all platforms and return the functions table."""
    warehouse = _create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: apply_write_log(
            read_table(spark, data_dir, "function_writes"), warehouse.functions
        ),
        lambda: apply_write_log(
            read_table(spark, data_dir, "system_writes"), warehouse.infrastructure
        ),
    )
    collect.collect_all_clusters(spark, data_dir, warehouse)
    return warehouse.functions.read()


def forward_collected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the rows of each individual poll from all platforms and return the exported lines."""
    outboxes = Export(spark, new_scratch_dir(spark, "export"), POLL_ORDER_COLUMNS)
    with Folder.temporary(spark, "checkpoint") as checkpoint:
        start_poll_forwarding(
            Landing(spark, data_dir), outboxes, StreamOptions(checkpoint, None)
        ).awaitTermination()
    return outboxes.sent()


def decode_range_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid range responses into one typed row per point."""
    points = scan_range_payloads(
        _parse_and_quarantine(spark, data_dir, "range_payloads")
    )
    return points.select(
        *_POINT_ORIGIN, "category", "field", "series_key", "ts", "value"
    )


def decode_instant_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid instant responses into one typed row per series."""
    origin_columns = (
        "response_id",
        "series_pos",
        "poll_id",
        "cluster_name",
        "category",
        "field",
    )
    series = scan_instant_payloads(
        _parse_and_quarantine(spark, data_dir, "instant_payloads")
    )
    return series.selectExpr(
        *origin_columns, "series_key", f"{POD_NODE} AS node", "ts", "value"
    )


def decode_lambda_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid AWS metric response into one typed row per function and timestamp."""
    points = scan_lambda_metrics(
        _parse_and_quarantine(spark, data_dir, "lambda_metric_payloads")
    )
    return points.select(*_POINT_ORIGIN, "field", "function_name", "ts", "value")


def decode_lambda_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid AWS log responses into one typed row per invocation report."""
    reports = scan_lambda_logs(
        _parse_and_quarantine(spark, data_dir, "lambda_log_payloads")
    )
    return reports.select(
        "response_id",
        "record_pos",
        "poll_id",
        "cluster_name",
        "function_name",
        "ts",
        *REPORT_VALUE_FIELDS,
    )


def decode_gcf_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid GCF responses into one typed row per integer or distribution point."""
    points = scan_gcf_series(_parse_and_quarantine(spark, data_dir, "gcf_payloads"))
    value_columns = ("memory", "ts", "int_value", "dist_count", "dist_mean")
    return points.select(
        *_POINT_ORIGIN, "field", "function_name", "region", *value_columns
    )


def stack_system_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled infrastructure point with the labels common to all series in its response."""
    responses = read_landed_responses(spark, data_dir, ["range_payloads"])
    return polled.stack_system_series(
        responses, read_table(spark, data_dir, "cluster_configs")
    )


def polled_function_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electric charge attributed to each function per poll."""
    responses = read_landed_responses(spark, data_dir, ["range_payloads"])
    return polled.polled_function_energy(
        responses, read_table(spark, data_dir, "cluster_configs")
    ).drop("nodes")


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by source, cluster and outcome. Failed and malformed responses are quarantined."""
    outcomes = truncate_lineage(
        quality.with_outcome(read_landed_responses(spark, data_dir, list(BODY_FORMATS)))
    )
    _create_scratch_warehouse(spark).quarantine.screen(outcomes)
    return quality.poll_health(outcomes)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each cluster's metric polling and how much of each gap the next poll could not backfill."""
    sources = ["range_payloads", "lambda_metric_payloads", "gcf_payloads"]
    return quality.collection_gaps(read_response_headers(spark, data_dir, sources))


def unassigned_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters that collection skips because they are unregistered or have an unknown type."""
    responses = read_response_headers(spark, data_dir, USAGE_SOURCES)
    return clusters.find_unassigned_clusters(
        responses, read_table(spark, data_dir, "cluster_configs")
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.under(spark, new_scratch_dir(spark, "warehouse"))


def _run_collection(spark: SparkSession, data_dir: str, platform: str) -> DataFrame:
    warehouse = _create_scratch_warehouse(spark)
    collect.collect_function_usage(spark, data_dir, warehouse, platform)
    return warehouse.functions.read().select(*platform_columns(platform))


def _parse_and_quarantine(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Parse a source's responses, copy invalid ones to quarantine and return all parsed responses."""
    parsed = truncate_lineage(
        parse_responses(
            read_landed_responses(spark, data_dir, [source]), BODY_FORMATS[source]
        )
    )
    _create_scratch_warehouse(spark).quarantine.screen(parsed)
    return parsed
