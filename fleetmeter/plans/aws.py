"""AWS Lambda: per-minute statistics, log report averages, billing and usage rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.naming import AWS
from fleetmeter.functions.numbers import (
    BYTES_PER_GIGABYTE,
    MILLIS_PER_SECOND,
    NAN,
    is_finite,
    magnitude_bucket,
)
from fleetmeter.functions.sql import all_of, any_of, assign, named, is_in
from fleetmeter.functions.times import (
    ALL_TIME,
    HOUR,
    MINUTE,
    TimeRange,
    bucket_start,
    utc_date,
)
from fleetmeter.operators.align import (
    align_outer,
    filter_complete_rows,
    rollup_mean,
    rollup_sum,
)
from fleetmeter.operators.joins import join_summary
from fleetmeter.operators.ordered import over, running_total
from fleetmeter.operators.selection import select_periods
from fleetmeter.plans.usage import CLUSTER_SCOPE, finalize_usage
from fleetmeter.sources.cloudwatch import REPORT_VALUE_FIELDS
from fleetmeter.sources.responses import POLL_KEYS

OBSERVATION_COLUMNS = (
    "invocation_id",
    "cluster_name",
    "function_name",
    "metric",
    "ts",
    "value",
)
REPORT_COLUMNS = ("cluster_name", "function_name", "ts", *REPORT_VALUE_FIELDS)
FUNCTION_PERIOD_KEYS = ("cluster_name", "function_name", "ts")

# Polled values are already aggregated per period, so multiple values for the same period are averaged.
_POLLED_ROLLUPS = {
    "success_invocations": rollup_mean("Invocations"),
    "replicas": rollup_mean("ConcurrentExecutions"),
    "post_runtime_duration": rollup_mean("PostRuntimeExtensionsDuration"),
    "average_execution_time": rollup_mean("Duration").per(MILLIS_PER_SECOND),
}
_OBSERVED_ROLLUPS = {
    **_POLLED_ROLLUPS,
    "success_invocations": rollup_sum("Invocations"),
}
METRIC_FIELDS = tuple(_POLLED_ROLLUPS)
_METRICS = tuple(rollup.source for rollup in _POLLED_ROLLUPS.values())


def filter_valid_observations(observations_df: DataFrame) -> DataFrame:
    """Keep observations of the collected metrics that have a function name and a finite value."""
    return observations_df.filter(
        f"function_name IS NOT NULL AND {is_finite('value')} AND {is_in('metric', _METRICS)}"
    )


def deduplicate_observations(observations_df: DataFrame) -> DataFrame:
    """Return the valid observations with duplicate deliveries removed."""
    return (
        filter_valid_observations(observations_df)
        .select(*OBSERVATION_COLUMNS)
        .distinct()
    )


def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Deduplicate invocation reports, which may be returned by multiple polls."""
    return reports_df.select(*REPORT_COLUMNS).distinct()


def period_statistics(observations_df: DataFrame, period: float = MINUTE) -> DataFrame:
    """Compute invocations, mean concurrency and mean durations per function and period.

    The observations must already be deduplicated.
    """
    measures_df = assign(observations_df, ts=bucket_start("ts", period), field="metric")
    return align_outer(measures_df, FUNCTION_PERIOD_KEYS, _OBSERVED_ROLLUPS)


def resample_mean(reports_df: DataFrame, period: float = MINUTE) -> DataFrame:
    """Average billed duration, memory used and memory size per function and period, dropping incomplete results."""
    bucketed_df = assign(reports_df, ts=bucket_start("ts", period)).filter(
        "ts IS NOT NULL"
    )
    mean_aggs = named(**{field: f"avg({field})" for field in REPORT_VALUE_FIELDS})
    return (
        bucketed_df.groupBy(*FUNCTION_PERIOD_KEYS)
        .agg(*mean_aggs)
        .dropna(subset=REPORT_VALUE_FIELDS)
    )


def logs_for_active_functions(
    log_means_df: DataFrame, metrics_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Keep the log means of functions that have a metrics row in the same scope."""
    return log_means_df.join(metrics_df, [*scope, "function_name"], "left_semi")


def enrich_with_logs(
    metrics_df: DataFrame, log_means_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Join log means to metrics rows, dropping unmatched rows unless their scope has no usable logs at all."""
    join_keys = [*scope, "function_name", "ts"]
    log_scopes_df = (
        logs_for_active_functions(log_means_df, metrics_df, scope)
        .selectExpr(*scope, "true AS logged")
        .distinct()
    )
    joined_df = join_summary(
        metrics_df.join(log_means_df, join_keys, "left"),
        log_scopes_df,
        scope,
        ["function_name", "ts"],
        "left",
    )
    return joined_df.filter("billed_duration IS NOT NULL OR logged IS NULL").drop(
        "logged"
    )


def polled_usage(points_df: DataFrame) -> DataFrame:
    """Build function usage rows for each poll from the points of ``extract_lambda_series``.

    Applies the same matching rule as ``enrich_with_logs``. Polls are small, so metrics and logs are combined
    without a join.
    """
    keys = [*POLL_KEYS, "function_name", "ts"]
    bucketed_df = assign(
        points_df,
        ts=f"IF({is_in('field', REPORT_VALUE_FIELDS)}, {bucket_start('ts', MINUTE)}, ts)",
    )
    rollups = {
        **_POLLED_ROLLUPS,
        **{name: rollup_mean(name) for name in REPORT_VALUE_FIELDS},
    }
    aligned_df = align_outer(bucketed_df, keys, rollups, valueless=NAN)

    not_null_checks = [f"{field} IS NOT NULL" for field in METRIC_FIELDS]
    is_complete = all_of(
        f"{check} OR NOT any({check}) {over(POLL_KEYS)}" for check in not_null_checks
    )
    aligned_df = assign(
        aligned_df,
        has_metrics=f"{any_of(not_null_checks)} AND {is_complete}",
        has_logs=all_of(
            f"nanvl({name}, NULL) IS NOT NULL" for name in REPORT_VALUE_FIELDS
        ),
    )
    aligned_df = assign(
        aligned_df, active=f"any(has_metrics) {over([*POLL_KEYS, 'function_name'])}"
    )
    aligned_df = assign(
        aligned_df, needs_logs=f"any(active AND has_logs) {over(POLL_KEYS)}"
    )
    valid_df = aligned_df.filter(
        "has_metrics AND (has_logs OR NOT needs_logs)"
    ).selectExpr(
        *keys,
        *(f"nanvl({field}, NULL) AS {field}" for field in METRIC_FIELDS),
        *(f"IF(has_logs, {name}, NULL) AS {name}" for name in REPORT_VALUE_FIELDS),
    )
    return _finalize_aws_usage(valid_df, POLL_KEYS)


def observed_usage(
    observations_df: DataFrame,
    reports_df: DataFrame,
    time_range: TimeRange = ALL_TIME,
    period: float = MINUTE,
) -> DataFrame:
    """Build function usage rows for periods starting in ``time_range`` from raw observations and parsed log reports."""
    observations_df, reports_df = (
        select_periods(df, time_range, period) for df in (observations_df, reports_df)
    )
    stats_df = period_statistics(deduplicate_observations(observations_df), period)
    metrics_df = filter_complete_rows(stats_df, METRIC_FIELDS, CLUSTER_SCOPE)
    log_means_df = resample_mean(deduplicate_reports(reports_df), period=period)
    return _finalize_aws_usage(
        enrich_with_logs(metrics_df, log_means_df, CLUSTER_SCOPE), CLUSTER_SCOPE
    )


def rank_series(observations_df: DataFrame, period: float = MINUTE) -> DataFrame:
    """Rank functions per cluster and metric by their overall statistic, and number their periods from latest to oldest.

    The statistic is the sum for invocations and the mean otherwise. Ties are broken by function name, ascending.
    """
    rank_keys = ["cluster_name", "metric"]
    series_keys = [*rank_keys, "function_name"]
    periods_df = (
        assign(deduplicate_observations(observations_df), ts=bucket_start("ts", period))
        .groupBy(*series_keys, "ts")
        .agg(*named(total="sum(value)", observed="count(*)"))
    )
    overall_stat = "IF(metric = 'Invocations', sum(total), sum(total) / sum(observed))"
    function_stats_df = periods_df.groupBy(*series_keys).agg(
        *named(range_value=overall_stat)
    )
    sort_key = "-round(range_value, 6)"
    ranked_df = running_total(
        function_stats_df,
        rank_keys,
        f"{sort_key}, function_name",
        magnitude_bucket(sort_key),
    )
    return periods_df.join(ranked_df, series_keys).selectExpr(
        *series_keys,
        "ts",
        "IF(metric = 'Invocations', total, total / observed) AS value",
        "range_value",
        "running_total AS function_rank",
        f"bigint(row_number() {over(series_keys, 'ts DESC')}) AS point_rank",
    )


def billed_usage(reports_df: DataFrame) -> DataFrame:
    """Compute billed seconds, GB-seconds and peak memory utilization per function and UTC date."""
    billed_seconds = f"billed_duration / {MILLIS_PER_SECOND}"
    grouped = deduplicate_reports(reports_df).groupBy(
        "cluster_name", "function_name", *named(usage_date=utc_date("ts"))
    )
    return grouped.agg(
        *named(
            reports="count(*)",
            billed_seconds=f"sum({billed_seconds})",
            gb_seconds=f"sum({billed_seconds} * (pods_mem_limits / {BYTES_PER_GIGABYTE}))",
            peak_memory_share="max(IF(pods_mem_limits > 0, pods_mem_sum_bytes / pods_mem_limits, NULL))",
        )
    )


def duration_percentiles(
    observations_df: DataFrame, bucket_seconds: float = HOUR, accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations in milliseconds per function and time bucket.

    The relative rank error is at most ``1 / accuracy``.
    """
    durations_df = deduplicate_observations(
        observations_df.filter("metric = 'Duration'")
    )
    grouped = durations_df.groupBy(
        "cluster_name",
        "function_name",
        *named(bucket=bucket_start("ts", bucket_seconds)),
    )
    percentiles_df = grouped.agg(
        *named(
            observation_count="count(*)",
            found=f"percentile_approx(value, array(0.5, 0.9, 0.99), {accuracy})",
        )
    )
    return percentiles_df.selectExpr(
        "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )


def _finalize_aws_usage(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    return finalize_usage(df.withColumnRenamed("function_name", "raw_name"), AWS, scope)
