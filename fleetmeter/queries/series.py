"""Platform-agnostic queries on raw samples: selection, range functions and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.labels import (
    label_not_equals,
    label_equals,
    label_matches,
    series_key,
)
from fleetmeter.functions.naming import IS_COUNTER, IS_POD_METRIC
from fleetmeter.functions.numbers import finite_or_null
from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import TimeRange
from fleetmeter.jobs import ingest
from fleetmeter.operators import range_functions, selection, vectors
from fleetmeter.operators.grid import MINUTE_GRID
from fleetmeter.plans import quality
from fleetmeter.plans.recipes import GATEWAY_SECONDS, GATEWAY_TIMED_CALLS, NODE_CHARGE
from fleetmeter.session import new_scratch_dir
from fleetmeter.sources.responses import POLL_WINDOW_SECONDS
from fleetmeter.sources.tables import read_table

_SERIES_STEP = ("cluster_name", "metric", "series_key", "ts")


def ingest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw scrapes and return the cleaned sample table."""
    store = ingest.SampleStore(spark, new_scratch_dir(spark, "samples"))
    ingest.ingest_samples(_read_metric_samples(spark, data_dir), store)
    return store.samples.read().select(
        *_SERIES_STEP, "value", "received_at", "deliveries"
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five minutes of raw bytes-written samples for OpenFaaS containers."""
    samples = _read_metric_samples(spark, data_dir)
    matchers = [
        label_equals("job", "kubelet"),
        label_matches("metrics_path", "/metrics/cadvisor"),
        label_not_equals("container", ""),
        label_matches("namespace", ".*openfaas-fn.*"),
    ]
    time_range = TimeRange.trailing(
        selection.time_extent(samples).end, POLL_WINDOW_SECONDS
    )
    selected = selection.select_series(
        samples, "container_fs_writes_bytes_total", matchers, time_range
    )
    return assign(
        selected, series_key=series_key(), value=finite_or_null("value")
    ).select(*_SERIES_STEP, "value")


def sample_at_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample of each series at every one-minute step."""
    return range_functions.sample_at_steps(
        _read_metric_samples(spark, data_dir)
    ).select(*_SERIES_STEP, "sample_ts", "value")


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extrapolated increase and rate per counter and minute."""
    vector = range_functions.counter_increase(
        _read_metric_samples(spark, data_dir).filter(IS_COUNTER)
    )
    return vector.selectExpr(
        *_SERIES_STEP, "value AS increase", f"value / {MINUTE_GRID.range} AS rate"
    )


def instant_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's instant rate from its last two samples in each minute."""
    vector = range_functions.instant_rate(
        _read_metric_samples(spark, data_dir).filter(IS_COUNTER)
    )
    return vector.selectExpr(*_SERIES_STEP, "value AS rate")


def resampled_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the electric charge drawn by each metered node in the last ten seconds of each minute."""
    vector = range_functions.resampled_delta(
        selection.select_series(_read_metric_samples(spark, data_dir), NODE_CHARGE)
    )
    return vector.selectExpr("cluster_name", "series_key", "ts", "value AS delta")


def aggregate_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count the values of each pod-level metric by pod, node and minute."""
    vector = range_functions.sample_at_steps(
        _read_metric_samples(spark, data_dir).filter(IS_POD_METRIC)
    )
    return vectors.aggregate_by_labels(vector, ["pod", "node"])


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 per histogram and minute."""
    rates = range_functions.counter_rate(
        _read_metric_samples(spark, data_dir).filter("endswith(metric, '_bucket')")
    )
    return vectors.histogram_quantiles(rates, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def gateway_series_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per gateway series and minute to expose slow gateways masked by per-function averages."""
    rates = range_functions.counter_rate(_read_metric_samples(spark, data_dir))
    return vectors.vector_divide(
        rates, GATEWAY_SECONDS, GATEWAY_TIMED_CALLS
    ).withColumnRenamed("value", "latency")


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values, conflicts, counter resets and gaps per cluster and metric."""
    return quality.series_health(_read_metric_samples(spark, data_dir))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and label values per cluster and label."""
    return quality.label_cardinality(_read_metric_samples(spark, data_dir))


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
