"""Tests for the physical plan properties that affect scalability."""

import re

import pytest

from fleetmeter.functions.naming import AWS, GCF, OPENFAAS, OPENWHISK
from fleetmeter.functions.times import EPOCH, TimeRange
from fleetmeter.jobs.collect import (
    read_landed_responses,
    parse_for_usage,
    read_parsed_polls,
)
from fleetmeter.operators.joins import with_group_aggregates
from fleetmeter.plans import dashboard, polled
from fleetmeter.plans.measures import compute_measures
from fleetmeter.plans.recipes import FUNCTION_RECIPES
from fleetmeter.plans.usage import CLUSTER_SCOPE, platform_columns, self_hosted_usage
from fleetmeter.queries import (
    cloud,
    insights,
    metrics,
    metrics_sql,
    panels,
    polls,
    series,
)
from fleetmeter.schemas import INFRASTRUCTURE
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sources.clusters import filter_by_platform
from fleetmeter.sources.responses import USAGE_SOURCES, select_rejected_responses
from fleetmeter.sources.tables import read_table
from tests.builders import (
    CLUSTERS,
    at,
    create_df,
    write_input_tables,
    range_response,
    values,
    write,
)
from tests.compare import assert_same_rows, run_sql


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan. A reused exchange lists its inputs only once."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas|SinglePartition", plan
    )
    return plan


def count_column_scans(plan: str, column: str) -> int:
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan))


@pytest.mark.parametrize(
    "query", [series.counter_increase, series.sample_at_steps, series.resampled_delta]
)
def test_range_functions_partially_aggregate_before_single_shuffle(
    spark, tiny_data_dir, query
):
    plan = get_executed_plan(query(spark, tiny_data_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_collect_set" in plan


def test_recipe_metric_filters_are_pushed_down(spark, tiny_data_dir):
    plan = get_executed_plan(metrics.node_cpu_modes(spark, tiny_data_dir))
    assert "EqualTo(metric,node_cpu_seconds_total)" in plan
    assert count_column_scans(plan, "received_at") == 0


def test_full_usage_table_scans_samples_once(spark, tiny_data_dir):
    samples_df, configs_df = (
        read_table(spark, tiny_data_dir, name)
        for name in ("metric_samples", "cluster_configs")
    )
    measures_df = compute_measures(
        filter_by_platform(samples_df, configs_df, OPENFAAS), FUNCTION_RECIPES[OPENFAAS]
    )
    plan = get_executed_plan(self_hosted_usage(measures_df, OPENFAAS, CLUSTER_SCOPE))
    assert count_column_scans(plan, "labels") == 1
    assert plan.count("Generate inline(transform(sequence") == 1


def test_only_histogram_buckets_use_object_hash_aggregate(spark, tiny_data_dir):
    samples_df, configs_df = (
        read_table(spark, tiny_data_dir, name)
        for name in ("metric_samples", "cluster_configs")
    )
    plan = get_executed_plan(
        compute_measures(
            filter_by_platform(samples_df, configs_df, OPENFAAS),
            FUNCTION_RECIPES[OPENFAAS],
        )
    )
    series_aggs = re.findall(
        r"(\w+Aggregate)\(keys?=\[.*series_key#.*functions=\[(.*)", plan
    )
    agg_types = {
        (agg_type, "collect_list" in functions) for agg_type, functions in series_aggs
    }
    assert agg_types == {("HashAggregate", False), ("ObjectHashAggregate", True)}
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("partitioned_by_cluster", [False, True])
def test_results_match_with_broadcast_disabled_and_on_partitioned_input(
    spark, tiny_data_dir, partitioned_by_cluster
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    samples_df, configs_df = (
        read_table(session, tiny_data_dir, name)
        for name in ("metric_samples", "cluster_configs")
    )
    if partitioned_by_cluster:
        samples_df = samples_df.repartition(8, "cluster_name")
    else:
        configs_df = session.createDataFrame(configs_df.toArrow())
    measures_df = compute_measures(
        filter_by_platform(samples_df, configs_df, OPENFAAS), FUNCTION_RECIPES[OPENFAAS]
    )
    usage_df = self_hosted_usage(measures_df, OPENFAAS, CLUSTER_SCOPE).select(
        *platform_columns(OPENFAAS)
    )
    assert_same_rows(
        usage_df.toArrow(), run_sql(tiny_data_dir, metrics_sql.BACKFILL_OPENFAAS_USAGE)
    )


@pytest.mark.parametrize(
    ("platform", "tables"), [(OPENFAAS, 1), (OPENWHISK, 1), (AWS, 2), (GCF, 1)]
)
def test_each_response_table_is_scanned_once_and_parsed_before_shuffle(
    spark, tmp_path, platform, tables
):
    for poll_id in range(spark.sparkContext.defaultParallelism):
        rows = [
            range_response(cluster["cluster_name"], poll_id, "replicas")
            for cluster in CLUSTERS
        ]
        write_input_tables(tmp_path, **dict.fromkeys(USAGE_SOURCES, rows))
    data_dir = write_input_tables(tmp_path, cluster_configs=CLUSTERS)
    responses_df = read_landed_responses(spark, data_dir, USAGE_SOURCES)
    plan = get_executed_plan(
        polled.function_rows(
            responses_df, read_table(spark, data_dir, "cluster_configs"), [platform]
        )
    )
    assert count_column_scans(plan, "body") == plan.count("from_json(") == tables
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search(r"(Exchange|Aggregate).*body#", plan)


def test_single_small_file_is_scanned_once_and_parsed_in_parallel(spark, data_dir):
    responses_df = read_landed_responses(spark, data_dir, ["range_payloads"])
    tasks_df = responses_df.selectExpr("spark_partition_id() AS task", "length(body)")
    assert count_column_scans(get_executed_plan(tasks_df), "body") == 1
    assert len(set(values(tasks_df, "task"))) > 1


def test_parsed_responses_retain_only_rejected_bodies_and_are_not_reparsed(
    spark, data_dir
):
    parsed_df = parse_for_usage(read_landed_responses(spark, data_dir, USAGE_SOURCES))
    rejected_outcomes_df = (
        parsed_df.where("rejected_body IS NOT NULL").select("outcome").distinct()
    )
    assert values(rejected_outcomes_df) == [("failed",), ("malformed",)]
    system_df = polled.system_rows(
        parsed_df, read_table(spark, data_dir, "cluster_configs")
    )
    assert "from_json(" not in get_executed_plan(system_df) + get_executed_plan(
        select_rejected_responses(parsed_df)
    )


def test_polled_usage_including_energy_requires_one_shuffle(spark, tiny_data_dir):
    parsed_df = parse_for_usage(
        read_landed_responses(spark, tiny_data_dir, USAGE_SOURCES)
    )
    configs_df = read_table(spark, tiny_data_dir, "cluster_configs")
    results = {
        name: polled.function_rows(parsed_df, configs_df, [name])
        for name in (OPENFAAS, OPENWHISK, AWS, GCF)
    }
    results["system"] = polled.system_rows(parsed_df, configs_df)
    shuffle_counts = {
        name: get_executed_plan(df).count("Exchange hashpartitioning")
        for name, df in results.items()
    }
    assert shuffle_counts == {OPENFAAS: 1, OPENWHISK: 1, AWS: 1, GCF: 1, "system": 1}


def test_filtering_polls_by_time_range_does_not_shuffle_valid_bodies(
    spark, tiny_data_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(
        read_parsed_polls(session, tiny_data_dir, ["range_payloads"], TimeRange(EPOCH))
    )
    assert plan.index("LeftSemi") < plan.index("from_json(")
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    ("query", "column", "tables"),
    [
        (insights.per_invocation_fill, "write_seq", 1),
        (insights.cpu_rightsizing, "write_seq", 1),
        (insights.latency_under_cluster_load, "write_seq", 2),
        (panels.memory_threshold_episodes, "write_seq", 1),
        (panels.dashboard_refresh, "write_seq", 1),
        (cloud.lambda_ranked_series, "invocation_id", 1),
        (polls.collection_gaps, "polled_at", 3),
        (series.series_health, "labels", 1),
    ],
)
def test_order_dependent_queries_scan_each_table_once(
    spark, data_dir, query, column, tables
):
    assert (
        count_column_scans(get_executed_plan(query(spark, data_dir)), column) == tables
    )


def test_panel_query_prunes_partitions_and_columns(spark, tmp_path):
    table = UsageTable(spark, str(tmp_path), INFRASTRUCTURE)
    writes = [write(1, seconds, avg_cpu_user=1) for seconds in (-1, 0, 86_400)]
    table.append(create_df(spark, "system_writes", writes).drop("written_at"))
    gauge_df = dashboard.cpu_gauge(
        table.read(TimeRange(at(0), at(86_399))), dashboard.View()
    )
    assert [file.split("/")[-4] for file in gauge_df.inputFiles()] == [
        "date=2024-01-01"
    ]
    plan = get_executed_plan(gauge_df)
    assert (
        count_column_scans(plan, "avg_cpu_user"),
        count_column_scans(plan, "avg_cpu_idle"),
    ) == (1, 0)


def test_group_aggregates_spread_skewed_key_across_tasks_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = session.range(9_000).selectExpr("id", "IF(id < 3000, 0, id) AS key")
    result_df = with_group_aggregates(df, ["key"], ["id"], size="count(*)").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    task_counts = values(
        result_df.where("key = 0").groupBy("size", "task").count(), "size", "count"
    )
    assert sum(count for _, count in task_counts) == 3_000
    assert all(size == 3_000 and count < 1_000 for size, count in task_counts)
