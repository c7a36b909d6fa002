"""Tests that each deterministic query matches its DuckDB reference SQL on the shared tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmeter.queries import panels_sql, polls_sql, stored_sql, streams_sql
from fleetmeter.queries.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql

# Tested separately because they use approximations, models or implementation-specific number formatting.
NON_DETERMINISTIC_QUERIES = {
    "approx_duration_percentiles",
    "approx_series_cardinality",
    "estimate_unmetered_power",
    "export_line_protocol",
    "forward_collected_polls",
    "incremental_export",
    "invocation_forecast",
    "usage_anomalies",
    "workload_classes",
}

# Queries not listed here use the SQL constant that matches their uppercased name.
SHARED_DEFINITIONS = {
    "store_function_writes": stored_sql.FUNCTION_POINTS,
    "store_system_writes": stored_sql.SYSTEM_POINTS,
    "compact_function_writes": stored_sql.FUNCTION_POINTS,
    "continuous_collection": polls_sql.POLLED_FUNCTION_USAGE,
    "stream_upsert": stored_sql.FUNCTION_POINTS,
    "stream_openfaas_usage": streams_sql.ON_TIME_OPENFAAS_USAGE,
    "stream_openwhisk_usage": streams_sql.ON_TIME_OPENWHISK_USAGE,
    "stream_system_usage": streams_sql.ON_TIME_SYSTEM_USAGE,
    "stream_dedup_overlap": streams_sql.ON_TIME_SAMPLES,
    "stream_late_samples": streams_sql.LATENESS_TOTALS,
    "stream_lambda_minutes": streams_sql.ON_TIME_LAMBDA_MINUTES,
    "stream_gcf_minutes": streams_sql.ON_TIME_GCF_MINUTES,
    "stream_lambda_log_join": streams_sql.ON_TIME_LAMBDA_MINUTES_WITH_LOGS,
    "stream_cpu_gauge": streams_sql.LIVE_CPU_GAUGE,
    "stream_dashboard": panels_sql.DASHBOARD_REFRESH,
}


def get_query_definition(name: str) -> str:
    module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return SHARED_DEFINITIONS.get(name) or getattr(module, name.upper())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because each alone leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NON_DETERMINISTIC_QUERIES]
)
def test_query_matches_reference_sql(name, results, data_dir):
    result = results[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(data_dir, get_query_definition(name)))
