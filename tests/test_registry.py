"""Test that a registry too large to broadcast gives the same results as a small one."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetmeter.functions.naming import AWS, OPENFAAS
from fleetmeter.queries.catalog import QUERIES
from fleetmeter.schemas import INPUT_SCHEMAS
from fleetmeter.sources.clusters import filter_by_platform
from fleetmeter.sources.tables import read_table, table_path
from tests.builders import CLUSTERS, create_df, values
from tests.compare import assert_same_rows, run_sql
from tests.test_query_definitions import get_query_definition

# One query per registry join pattern.
REGISTRY_QUERIES = (
    "resolve_function_names",
    "pod_disk_io",
    "colocation_groups",
    "lambda_function_usage",
    "stack_system_series",
    "repair_collection_gaps",
    "stream_system_usage",
)


def test_queries_support_multi_file_registry(spark, tiny_data_dir, tmp_path):
    for name in INPUT_SCHEMAS.keys() - {"cluster_configs"}:
        Path(table_path(str(tmp_path), name)).symlink_to(
            table_path(tiny_data_dir, name)
        )
    registry = pq.read_table(table_path(tiny_data_dir, "cluster_configs"))
    registry_dir = tmp_path / "cluster_configs.parquet"
    registry_dir.mkdir()
    for file_index in range(33):
        pq.write_table(registry[file_index::33], registry_dir / f"{file_index}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: QUERIES[name](spark, str(tmp_path)).toArrow(), REGISTRY_QUERIES
        )
    for name, result in zip(REGISTRY_QUERIES, results):
        assert_same_rows(result, run_sql(tiny_data_dir, get_query_definition(name)))


@pytest.mark.parametrize(
    "table", ["metric_samples", "range_payloads", "lambda_observations"]
)
def test_in_memory_registry_matches_file_backed_registry(spark, tiny_data_dir, table):
    input_df, registry_df = (
        read_table(spark, tiny_data_dir, name) for name in (table, "cluster_configs")
    )
    filtered_dfs = (
        filter_by_platform(input_df, configs_df, OPENFAAS, AWS)
        for configs_df in (registry_df, spark.createDataFrame(registry_df.toArrow()))
    )
    from_file, from_memory = (
        values(df.groupBy("cluster_name", "platform", "metered").count())
        for df in filtered_dfs
    )
    assert from_file == from_memory != []


def test_filter_by_platform_requires_only_cluster_name(spark):
    input_df = create_df(spark, "cluster_name string", [("faas",), ("whisk",)])
    assert values(
        filter_by_platform(
            input_df, create_df(spark, "cluster_configs", CLUSTERS), OPENFAAS
        )
    ) == [("faas", OPENFAAS, True)]
