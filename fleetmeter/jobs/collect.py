"""Load landed poll responses into the two usage tables.

Each job scans its input tables once and parses each response body once. Only parsed, typed values are shuffled by
poll, and the same shuffle deduplicates responses.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmeter.folders import Folder
from fleetmeter.functions.naming import PLATFORMS, SELF_HOSTED_PLATFORMS
from fleetmeter.functions.sql import assign, named
from fleetmeter.functions.times import ALL_TIME, TimeRange
from fleetmeter.operators.merge import latest_values
from fleetmeter.plans.polled import (
    IS_INFRASTRUCTURE,
    PLATFORM_SOURCES,
    function_rows,
    system_rows,
)
from fleetmeter.plans.usage import SYSTEM_CATEGORY
from fleetmeter.session import truncate_lineage, run_concurrently
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sinks.warehouse import Quarantine, Warehouse
from fleetmeter.sources.clusters import (
    prefilter_by_platform,
    filter_by_platform,
    find_unassigned_clusters,
    with_platform,
)
from fleetmeter.sources.formats import USAGE_FORMATS
from fleetmeter.sources.responses import (
    IS_REJECTED,
    USAGE_SOURCES,
    estimate_poll_partitions,
    filter_by_polls,
    parse_deliveries,
    union_responses,
)
from fleetmeter.sources.tables import Registry, read_table, repartition_for_parsing

log = logging.getLogger(__name__)

type Selection = Callable[[DataFrame], DataFrame]

# Routes a parsed response to its consumer: the quarantine, the infrastructure job, or its platform's function job.
_ROW_CONSUMER = f"CASE WHEN {IS_REJECTED} THEN 'quarantine' WHEN {IS_INFRASTRUCTURE} THEN 'infrastructure' ELSE platform END"


def collect_all_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, span: TimeRange = ALL_TIME
) -> DataFrame:
    """Run the job for each cluster's configured platform and upsert the results into the warehouse.

    ``span`` limits the run to polls made in that range. New values overwrite existing ones, so process multiple
    ranges in chronological order. Returns the clusters not assigned to any job and logs their counts.

    Parsed responses are staged in a temporary table partitioned by consumer, so each job reads only its own rows.
    """
    configs = Registry(spark, data_dir).current()

    def report_unassigned() -> DataFrame:
        headers = read_response_headers(spark, data_dir, USAGE_SOURCES).filter(
            span.holds("polled_at")
        )
        unassigned_df = find_unassigned_clusters(headers, configs)
        _warn_unassigned_clusters(unassigned_df)
        return unassigned_df

    def collect_functions(platform: str, parsed_df: DataFrame) -> None:
        _upsert_polls(
            function_rows(
                parsed_df, configs, [platform], estimate_poll_partitions(parsed_df)
            ),
            warehouse.functions,
        )

    def collect_infrastructure(parsed_df: DataFrame) -> None:
        _upsert_polls(
            system_rows(parsed_df, configs, estimate_poll_partitions(parsed_df)),
            warehouse.infrastructure,
        )

    consumers = {
        **{platform: partial(collect_functions, platform) for platform in PLATFORMS},
        "infrastructure": collect_infrastructure,
        "quarantine": warehouse.quarantine.screen,
    }

    def stage_and_dispatch() -> None:
        parsed_df = with_platform(
            read_parsed_polls(spark, data_dir, USAGE_SOURCES, span), configs
        )
        with Folder.temporary(spark, "parsed") as staging_dir:
            assign(parsed_df, reader=_ROW_CONSUMER).filter(
                "reader IS NOT NULL"
            ).write.partitionBy("reader").parquet(f"{staging_dir}/t")

            def run_consumer(name: str) -> None:
                if Folder(
                    spark, partition_path := f"{staging_dir}/t/reader={name}"
                ).exists():
                    consumers[name](
                        spark.read.schema(parsed_df.schema).parquet(partition_path)
                    )

            run_concurrently(
                spark, *(partial(run_consumer, name) for name in consumers)
            )

    return run_concurrently(spark, report_unassigned, stage_and_dispatch)[0]


def collect_function_usage(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    platform: str,
    span: TimeRange = ALL_TIME,
) -> None:
    """Upsert the function usage from one platform's polls into the functions table."""
    configs = Registry(spark, data_dir).current()

    def prefilter(responses: DataFrame) -> DataFrame:
        return prefilter_by_platform(
            responses.filter(f"NOT {IS_INFRASTRUCTURE}"), configs, platform
        )

    parsed_df = filter_by_platform(
        read_parsed_polls(spark, data_dir, PLATFORM_SOURCES[platform], span, prefilter),
        configs,
        platform,
    )
    _write_usage_and_quarantine(
        parsed_df,
        partial(function_rows, parsed_df, configs, [platform]),
        warehouse.functions,
        warehouse.quarantine,
    )


def collect_system_usage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, span: TimeRange = ALL_TIME
) -> None:
    """Upsert the system usage from the self-hosted platforms' polls into the infrastructure table."""
    configs = Registry(spark, data_dir).current()

    def prefilter(responses: DataFrame) -> DataFrame:
        return prefilter_by_platform(
            responses.filter(f"category = '{SYSTEM_CATEGORY}'"),
            configs,
            *SELF_HOSTED_PLATFORMS,
        )

    parsed_df = filter_by_platform(
        read_parsed_polls(spark, data_dir, ["range_payloads"], span, prefilter),
        configs,
        *SELF_HOSTED_PLATFORMS,
    )
    _write_usage_and_quarantine(
        parsed_df,
        partial(system_rows, parsed_df, configs),
        warehouse.infrastructure,
        warehouse.quarantine,
    )


def read_landed_responses(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    wanted: Selection = lambda responses: responses,
) -> DataFrame:
    """Union the responses from ``sources``, apply the ``wanted`` filter and repartition to parse on all cores."""
    return repartition_for_parsing(
        wanted(union_responses(partial(read_table, spark, data_dir), sources)),
        data_dir,
        sources,
    )


def read_parsed_polls(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    span: TimeRange,
    wanted: Selection = lambda responses: responses,
) -> DataFrame:
    """Parse the ``wanted`` deliveries of every poll with a delivery in ``span``, including those outside the range.

    Files are pruned by the min and max id of those polls. The exact filter is a join, applied after parsing to avoid
    shuffling the bodies of valid responses.
    """
    responses = read_landed_responses(spark, data_dir, sources, wanted)
    formats = [USAGE_FORMATS[name] for name in sources]
    if span == ALL_TIME:
        return parse_deliveries(responses, *formats)
    headers_in_range = read_response_headers(spark, data_dir, sources).filter(
        span.holds("polled_at")
    )
    min_id, max_id = headers_in_range.selectExpr("min(poll_id)", "max(poll_id)").first()
    return filter_by_polls(
        parse_deliveries(
            responses.filter(col("poll_id").between(min_id, max_id)), *formats
        ),
        headers_in_range,
    )


def read_response_headers(
    spark: SparkSession, data_dir: str, sources: Sequence[str]
) -> DataFrame:
    """Return the union of all responses from ``sources`` without the ``body`` column."""
    return union_responses(partial(read_table, spark, data_dir), sources).drop("body")


def parse_for_usage(responses: DataFrame) -> DataFrame:
    """Parse a batch of unioned responses for both usage tables, all platforms and the quarantine. Triggers a Spark job."""
    return truncate_lineage(
        parse_deliveries(responses, *(USAGE_FORMATS[name] for name in USAGE_SOURCES))
    )


def _write_usage_and_quarantine(
    parsed_df: DataFrame,
    build_usage: Callable[[int], DataFrame],
    table: UsageTable,
    quarantine: Quarantine,
) -> None:
    """Write both outputs from a shared cache, which is columnar and retains lineage to recover from executor loss."""
    parsed_df.persist()
    try:
        usage_df = build_usage(estimate_poll_partitions(parsed_df))
        run_concurrently(
            parsed_df.sparkSession,
            lambda: quarantine.screen(parsed_df),
            lambda: _upsert_polls(usage_df, table),
        )
    finally:
        parsed_df.unpersist()


def _upsert_polls(usage_df: DataFrame, table: UsageTable) -> None:
    """Upsert one row per point, taking each field's value from the latest poll."""
    # A cluster has only one category. Grouping by it leaves only numeric columns, which Spark aggregates without a sort.
    table.upsert(
        latest_values(usage_df, [*table.layout.key, "measurement_category"], "poll_id"),
        merged=True,
    )


def _warn_unassigned_clusters(unassigned_df: DataFrame) -> None:
    counts_by_reason = unassigned_df.groupBy("reason").agg(
        *named(clusters="count(*)", example="min(cluster_name)")
    )
    for reason, cluster_count, example in counts_by_reason.collect():
        log.warning(
            "no job for %d cluster(s), such as %r: %s", cluster_count, example, reason
        )
