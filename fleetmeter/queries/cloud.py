"""Queries on the raw telemetry of AWS Lambda and Google Cloud Functions."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.naming import AWS, GCF
from fleetmeter.jobs import backfill, collect
from fleetmeter.plans import aws, gcf
from fleetmeter.plans.usage import PLATFORM_FIELDS, platform_columns
from fleetmeter.schemas import FUNCTIONS
from fleetmeter.session import truncate_lineage, new_scratch_dir
from fleetmeter.sinks.log_index import LogIndex
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sinks.warehouse import Warehouse
from fleetmeter.sources.cloudwatch import scan_lambda_logs
from fleetmeter.sources.tables import read_table


def lambda_period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invocations, concurrency and durations per AWS function and minute."""
    return aws.period_statistics(
        aws.deduplicate_observations(read_table(spark, data_dir, "lambda_observations"))
    )


def lambda_log_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean billed duration, memory used and memory size per AWS function and minute."""
    return aws.resample_mean(
        aws.deduplicate_reports(_read_log_reports(spark, data_dir))
    )


def lambda_log_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the index of min/max report timestamps per log response, used for time-range data skipping."""
    index = LogIndex(spark, new_scratch_dir(spark, "log-index"))
    index.refresh(read_table(spark, data_dir, "lambda_log_payloads"))
    return index.entries()


def lambda_ranked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank AWS functions per cluster and metric, and rank their per-minute points newest first."""
    return aws.rank_series(read_table(spark, data_dir, "lambda_observations"))


def lambda_billed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed duration, GB-seconds and peak memory utilization per AWS function and day."""
    return aws.billed_usage(_read_log_reports(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail durations per AWS function and hour."""
    return aws.duration_percentiles(read_table(spark, data_dir, "lambda_observations"))


def backfill_lambda_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the functions table for the full history of the AWS clusters."""
    table = UsageTable(spark, new_scratch_dir(spark, "functions"), FUNCTIONS)
    input_tables = ("lambda_observations", "lambda_log_payloads", "cluster_configs")
    backfill.backfill_lambda_usage(
        *(read_table(spark, data_dir, name) for name in input_tables), table
    )
    return table.read().select(*platform_columns(AWS))


def gcf_aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each GCF series to one-minute intervals."""
    return gcf.align_sum(
        gcf.deduplicate_points(read_table(spark, data_dir, "gcf_points"))
    )


def backfill_gcf_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the functions table for the full history of the GCF clusters and return the per-region source rows."""
    table = UsageTable(spark, new_scratch_dir(spark, "functions"), FUNCTIONS)
    points, configs = (
        read_table(spark, data_dir, name) for name in ("gcf_points", "cluster_configs")
    )
    rows = backfill.backfill_gcf_usage(points, configs, table)
    return rows.select(
        "cluster_name",
        "function_name",
        "region",
        "ts",
        "measurement_category",
        *PLATFORM_FIELDS[GCF]
    )


def backfill_all_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return a single functions table for the full history of all cloud and self-hosted platforms."""
    warehouse = Warehouse.under(spark, new_scratch_dir(spark, "warehouse"))
    backfill.backfill_all_clusters(spark, data_dir, warehouse)
    return warehouse.functions.read()


def repair_collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing minutes in the collected functions table from raw telemetry and tag each row with its ``origin``."""
    warehouse = Warehouse.under(spark, new_scratch_dir(spark, "warehouse"))
    collect.collect_all_clusters(spark, data_dir, warehouse)
    collected_keys = truncate_lineage(
        warehouse.functions.read().selectExpr(*FUNCTIONS.key, "'collected' AS origin")
    )
    backfill.backfill_gaps(spark, data_dir, warehouse)
    return (
        warehouse.functions.read()
        .join(collected_keys, list(FUNCTIONS.key), "left")
        .fillna({"origin": "rebuilt"})
    )


def _read_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_lambda_logs(read_table(spark, data_dir, "lambda_log_payloads"))
