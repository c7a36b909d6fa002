"""Reliability, latency, rightsizing and energy reports, computed from the merged points of the usage tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.naming import GATEWAY_SYSTEM_NAME
from fleetmeter.functions.numbers import magnitude_bucket, weighted_mean
from fleetmeter.functions.sql import assign, named
from fleetmeter.functions.times import HOUR, bucket_start, utc_date
from fleetmeter.operators.grid import MINUTE_GRID, Grid
from fleetmeter.operators.ordered import as_of_join, forward_fill, over, running_total

_FUNCTION_KEYS = ("cluster_name", "function_name")

# Fewer than three points always fit a line exactly, so the fit would be meaningless.
_MIN_FIT_POINTS = 3


def per_invocation(functions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Divide each field by the point's invocation count and return it as ``<field>_per_call``.

    Undefined ratios, such as those in idle minutes, are forward-filled per function.
    """
    ratio_exprs = {
        f"{field}_per_call": f"try_divide({field}, success_invocations)"
        for field in fields
    }
    return forward_fill(
        functions.select(*_FUNCTION_KEYS, "ts", *named(**ratio_exprs)),
        _FUNCTION_KEYS,
        list(ratio_exprs),
    )


def error_rates(functions: DataFrame, bucket_seconds: float = HOUR) -> DataFrame:
    """Compute the invocation error rate per function and bucket for platforms that report errors."""
    valid_points = functions.filter(
        "success_invocations IS NOT NULL AND coalesce(error_500_invocations, error_502_invocations) IS NOT NULL"
    )
    totals = valid_points.groupBy(
        *_FUNCTION_KEYS, *named(bucket=bucket_start("ts", bucket_seconds))
    ).agg(
        *named(
            successes="sum(success_invocations)",
            errors_500="coalesce(sum(error_500_invocations), 0D)",
            errors_502="coalesce(sum(error_502_invocations), 0D)",
        )
    )
    return assign(
        totals,
        error_rate="try_divide(errors_500 + errors_502, successes + errors_500 + errors_502)",
    )


def rank_clusters_by_latency(functions: DataFrame, configs: DataFrame) -> DataFrame:
    """Rank each function's clusters by invocation-weighted mean latency."""
    active_points = functions.filter(
        f"success_invocations > 0 AND average_execution_time > 0 AND function_name NOT IN ('{GATEWAY_SYSTEM_NAME}', '')"
    )
    latency = weighted_mean("average_execution_time", "success_invocations")
    deployments = active_points.groupBy(*_FUNCTION_KEYS).agg(
        *named(invocations="sum(success_invocations)", mean_latency=latency)
    )
    # Each window partition has at most one row per cluster.
    latency_window = over(["function_name"], "round(mean_latency, 9), cluster_name")
    return deployments.join(configs, "cluster_name", "left").selectExpr(
        "function_name",
        "cluster_name",
        "cluster_type",
        "invocations",
        "mean_latency",
        f"bigint(row_number() {latency_window}) AS latency_rank",
        f"try_divide(mean_latency, min(mean_latency) {over(['function_name'])}) AS slowdown",
    )


def cpu_rightsizing(functions: DataFrame) -> DataFrame:
    """Compare each function's mean and exact p95 CPU usage per pod with its latest request and limit."""
    settings = {"cpu_request": "pods_cpu_requests", "cpu_limit": "pods_cpu_limits"}
    latest_exprs = {
        name: f"max(IF({field} IS NULL, NULL, struct(ts, {field} AS value)))"
        for name, field in settings.items()
    }
    cpu_points = functions.filter(
        "coalesce(pods_cpu_sum, pods_cpu_requests, pods_cpu_limits) IS NOT NULL"
    )
    value_counts = cpu_points.groupBy(*_FUNCTION_KEYS, *named(cpu="pods_cpu_sum")).agg(
        *named(points="count(pods_cpu_sum)", **latest_exprs)
    )
    cumulative_counts = running_total(
        value_counts, _FUNCTION_KEYS, "cpu", magnitude_bucket("cpu"), weight="points"
    )
    summary = cumulative_counts.groupBy(*_FUNCTION_KEYS).agg(
        *named(
            point_count="sum(points)",
            mean_cpu=weighted_mean("cpu", "points"),
            p95_cpu="min(cpu) FILTER (WHERE 100 * running_total >= 95 * grand_total)",
            **{name: f"max({name}).value" for name in settings},
        )
    )
    return assign(
        summary.filter("point_count > 0"),
        request_use="IF(cpu_request > 0, p95_cpu / cpu_request, NULL)",
    )


def energy_per_invocation(functions: DataFrame, grid: Grid = MINUTE_GRID) -> DataFrame:
    """Compute each function's charge by UTC date: total, per invocation and as a share of its cluster's functions.

    Each point's charge is measured over the grid's resolution and scaled to a full step.
    """
    metered_points = functions.filter(
        "pods_power_usage_sum >= 0 AND success_invocations >= 0"
    )
    daily_totals = metered_points.groupBy(
        *_FUNCTION_KEYS, *named(usage_date=utc_date("ts"))
    ).agg(
        *named(
            ampere_seconds=f"sum({grid.step / grid.resolution}D * pods_power_usage_sum)",
            invocations="sum(success_invocations)",
        )
    )
    # Each window partition has at most one row per function in the cluster.
    return assign(
        daily_totals,
        per_invocation="try_divide(ampere_seconds, invocations)",
        cluster_share=f"try_divide(ampere_seconds, sum(ampere_seconds) {over(['cluster_name', 'usage_date'])})",
    )


def cold_start_impact(functions: DataFrame) -> DataFrame:
    """Compute each function's cold start rate and its response time in minutes with and without cold starts."""
    response_time = "wait_time + average_execution_time"
    active_points = functions.filter(
        f"success_invocations > 0 AND cold_starts IS NOT NULL AND {response_time} IS NOT NULL"
    )
    return active_points.groupBy(*_FUNCTION_KEYS).agg(
        *named(
            cold_share="sum(cold_starts) / sum(success_invocations)",
            cold_points="count_if(cold_starts > 0)",
            warm_points="count_if(cold_starts <= 0)",
            cold_response=weighted_mean(
                response_time, "success_invocations", where="cold_starts > 0"
            ),
            warm_response=weighted_mean(
                response_time, "success_invocations", where="cold_starts <= 0"
            ),
        )
    )


def with_cluster_load(
    points: DataFrame, system: DataFrame, tolerance: float = 300
) -> DataFrame:
    """Add ``busy``, the cluster's latest CPU utilization ratio, using an as-of join within ``tolerance``."""
    load = system.filter("avg_cpu_idle IS NOT NULL").selectExpr(
        "cluster_name", "ts", "1 - avg_cpu_idle AS busy"
    )
    return as_of_join(points, load, ["cluster_name"], tolerance)


def latency_under_load(
    functions: DataFrame, system: DataFrame, tolerance: float = 300
) -> DataFrame:
    """Correlate each function's latency with its cluster's CPU utilization at the time."""
    active_points = functions.filter(
        "success_invocations > 0 AND average_execution_time IS NOT NULL"
    )
    latencies = active_points.selectExpr(
        *_FUNCTION_KEYS, "ts", "average_execution_time AS latency"
    )
    matched = with_cluster_load(latencies, system, tolerance).filter("busy IS NOT NULL")
    pearson = (
        "try_divide(covar_pop(latency, busy), stddev_pop(latency) * stddev_pop(busy))"
    )
    can_correlate = f"count(*) >= {_MIN_FIT_POINTS} AND {_has_variance('latency')} AND {_has_variance('busy')}"
    return matched.groupBy(*_FUNCTION_KEYS).agg(
        *named(
            point_count="count(*)",
            mean_latency="avg(latency)",
            mean_busy="avg(busy)",
            correlation=f"IF({can_correlate}, {pearson}, NULL)",
        )
    )


def power_lines(system: DataFrame) -> DataFrame:
    """Fit a least-squares regression of power draw on CPU utilization per metered cluster and report R-squared."""
    points = system.selectExpr(
        "cluster_name", "avg_power_consumption AS amperes", "1 - avg_cpu_idle AS busy"
    ).dropna()
    can_fit = f"count(*) >= {_MIN_FIT_POINTS} AND {_has_variance('busy')}"
    slope = "try_divide(covar_pop(amperes, busy), var_pop(busy))"
    r_squared = f"try_divide({slope} * covar_pop(amperes, busy), var_pop(amperes))"
    return points.groupBy("cluster_name").agg(
        *named(
            point_count="count(*)",
            idle_amperes=f"IF({can_fit}, avg(amperes) - {slope} * avg(busy), NULL)",
            amperes_per_busy=f"IF({can_fit}, {slope}, NULL)",
            r_squared=f"IF({can_fit} AND {_has_variance('amperes')}, {r_squared}, NULL)",
        )
    )


def _has_variance(column: str) -> str:
    return f"min({column}) < max({column})"
