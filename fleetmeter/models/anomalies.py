"""Detect anomalies in each function's metrics with a multivariate Gaussian model.

Each deployed function gets a *profile*: a Gaussian over its signals. Signals are scored in order, each conditioned
on the earlier ones, so high CPU is expected under high traffic but anomalous under low traffic. The squared
standardized residuals (the ``surprise_*`` columns) sum to the squared Mahalanobis distance. Fitting is an
aggregation and scoring is a join, so no function's history is ever held in a single task.
"""

import math
from collections.abc import Iterable
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.sql import assign, named
from fleetmeter.models.store import latest_version_path, next_version_path
from fleetmeter.operators.joins import join_summary
from fleetmeter.plans.reports import with_cluster_load
from fleetmeter.session import truncate_lineage

# Listed in causal order. Idle functions report zeros, whose logarithm is null, so those signals count as missing.
SIGNALS = {
    "cluster_load": "busy",
    "traffic": "log1p(success_invocations)",
    "cpu": "ln(pods_cpu_sum)",
    "memory": "ln(pods_mem_sum_bytes)",
    "latency": "ln(average_execution_time)",
    "errors": "log1p(coalesce(error_500_invocations + zeroifnull(error_502_invocations), error_502_invocations))",
}

# Cluster load is only a covariate: it helps predict a function's signals but is not scored itself.
_SCORED_SIGNALS = tuple(signal for signal in SIGNALS if signal != "cluster_load")
_FUNCTION_KEYS = ["cluster_name", "function_name"]
# Sample size at which a function's own standard deviation and the fleet's have equal weight.
# The fleet's weight decays quickly beyond it.
POOLED_POINTS = 10
# Interquartile range of the standard normal distribution.
_IQR_PER_STDDEV = 1.349
# Standard deviation floor in log units, so that small changes in a previously constant signal are not flagged.
# Errors have a higher floor because a single failure is not an incident.
_MIN_SPREADS = {**dict.fromkeys(SIGNALS, 0.05), "errors": 0.3}
# Minimum fraction of a signal's variance left unexplained, however well the other signals predict it.
_MIN_RESIDUAL_VARIANCE = 0.02


def extract_signals(functions: DataFrame, system: DataFrame) -> DataFrame:
    """Compute the signal columns for every function point."""
    signals_df = functions.select(
        *_FUNCTION_KEYS,
        "ts",
        *named(**{signal: SIGNALS[signal] for signal in _SCORED_SIGNALS}),
    )
    return with_cluster_load(signals_df, system).withColumnRenamed(
        SIGNALS["cluster_load"], "cluster_load"
    )


def fit_profiles(points: DataFrame, pooled_points: float = POOLED_POINTS) -> DataFrame:
    """Fit one profile per function. Triggers a Spark job.

    Signals that are missing at different times can have inconsistent pairwise correlations, which would inflate
    every residual. To calibrate for this, a profile also records the typical magnitude of its residuals.
    """
    factors_df = truncate_lineage(_fit_cholesky_profiles(points, pooled_points))
    scale_aggs = {
        f"usual_{signal}": f"pow(greatest(sqrt(avg(pow(surprise_{signal}, 2))), 1D), max(trust_{signal}))"
        for signal in _SCORED_SIGNALS
    }
    return factors_df.join(
        _with_standardized_residuals(points, factors_df)
        .groupBy(*_FUNCTION_KEYS)
        .agg(*named(**scale_aggs)),
        _FUNCTION_KEYS,
    )


def score(
    points: DataFrame, profiles: DataFrame, false_alarm_rate: float = 1e-4
) -> DataFrame:
    """Add ``score``, ``is_anomaly``, the signal with the largest residual as ``cause`` and its signed ``deviation``.

    The score is on a standard normal scale regardless of the number of signals. If no signal can be scored, the
    score is null and ``is_anomaly`` is false.
    """
    calibrated_exprs = {
        f"surprise_{signal}": f"surprise_{signal} / usual_{signal}"
        for signal in _SCORED_SIGNALS
    }
    residuals_df = assign(
        _with_standardized_residuals(points, profiles), **calibrated_exprs
    )
    residual_structs = (
        f"struct(abs(surprise_{s}) AS size, '{s}' AS signal, surprise_{s} AS deviation)"
        for s in _SCORED_SIGNALS
    )
    totals_df = assign(
        residuals_df,
        judged=f"nullif({_sum(f'int(surprise_{signal} IS NOT NULL)' for signal in _SCORED_SIGNALS)}, 0)",
        squared=_sum(
            f"coalesce(pow(surprise_{signal}, 2), 0D)" for signal in _SCORED_SIGNALS
        ),
        top=f"greatest({', '.join(residual_structs)})",
    )
    # The Wilson-Hilferty transformation maps a chi-squared variable to an approximately standard normal one.
    z_score = "(cbrt(squared / judged) - 1 + 2 / (9 * judged)) / sqrt(2 / (9 * judged))"
    return totals_df.selectExpr(
        *points.columns,
        f"{z_score} AS score",
        f"coalesce({z_score} > {NormalDist().inv_cdf(1 - false_alarm_rate)}D, false) AS is_anomaly",
        "IF(judged IS NULL, NULL, top.signal) AS cause",
        "top.deviation",
    )


def train_anomaly_profiles(
    functions: DataFrame,
    system: DataFrame,
    folder: str,
    pooled_points: float = POOLED_POINTS,
) -> DataFrame:
    """Fit and save the profiles, then score every point.

    Profiles are fitted twice. The second fit excludes the outliers found by the first, so that incidents do not
    contaminate the baseline.
    """
    spark = functions.sparkSession
    points = truncate_lineage(extract_signals(functions, system))
    first_pass_df = score(
        points, fit_profiles(points, pooled_points), false_alarm_rate=1e-3
    )
    inliers_df = truncate_lineage(
        first_pass_df.select(*points.columns, "is_anomaly")
    ).filter("NOT is_anomaly")
    fit_profiles(inliers_df, pooled_points).write.parquet(
        next_version_path(spark, folder)
    )
    return score(points, load_profiles(spark, folder)).drop(*SIGNALS)


def load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest profiles saved by ``train_anomaly_profiles``."""
    return spark.read.parquet(latest_version_path(spark, folder))


def _fit_cholesky_profiles(points: DataFrame, pooled_points: float) -> DataFrame:
    """Compute each function's signal means, standard deviations and correlation matrix Cholesky factor.

    There is no minimum history length. The fewer points a function has, the more its standard deviations are
    shrunk towards the fleet median and its correlations towards zero. The fleet median is estimated from
    interquartile ranges so that incidents do not inflate it.
    """
    moment_aggs = {}
    for signal in SIGNALS:
        moment_aggs[f"mean_{signal}"] = f"avg({signal})"
        moment_aggs[f"trust_{signal}"] = (
            f"1 / (1 + pow(try_divide({pooled_points}D, count({signal})), 2))"
        )
        moment_aggs[f"quartiles_{signal}"] = (
            f"percentile_approx({signal}, array(0.25D, 0.75D))"
        )
        moment_aggs[f"spread_{signal}"] = (
            f"hypot(stddev_pop({signal}), {_MIN_SPREADS[signal]})"
        )
    for a, b in combinations(SIGNALS, 2):
        moment_aggs[f"{b}_on_{a}"] = (
            f"covar_pop({a}, {b}) * count({a} + {b}) / (count({a} + {b}) + {len(SIGNALS)})"
        )
    profiles = truncate_lineage(
        points.groupBy(*_FUNCTION_KEYS).agg(*named(**moment_aggs))
    )
    median_iqr_aggs = (
        f"percentile_approx(quartiles_{signal}[1] - quartiles_{signal}[0], 0.5D)"
        for signal in SIGNALS
    )
    fleet_iqrs = dict(zip(SIGNALS, profiles.selectExpr(*median_iqr_aggs).first()))
    signal_names = list(SIGNALS)
    for i, a in enumerate(signal_names):
        earlier_signals = signal_names[:i]
        residual_stddev = f"sqrt(greatest(1 - {_sum(f'pow({a}_on_{c}, 2)' for c in earlier_signals)}, {_MIN_RESIDUAL_VARIANCE}))"
        loadings = {
            f"{b}_on_{a}": f"coalesce(({b}_on_{a} / spread_{a} / spread_{b}"
            f" - {_sum(f'{a}_on_{c} * {b}_on_{c}' for c in earlier_signals)}) / {residual_stddev}, 0D)"
            for b in signal_names[i + 1 :]
        }
        profiles = assign(profiles, **{f"own_{a}": residual_stddev}, **loadings)
    shrunk_stddevs = {
        f"spread_{signal}": f"pow(spread_{signal}, trust_{signal})"
        f" * pow({math.hypot((iqr or 0) / _IQR_PER_STDDEV, _MIN_SPREADS[signal])}D, 1 - trust_{signal})"
        for signal, iqr in fleet_iqrs.items()
    }
    return assign(profiles, **shrunk_stddevs).drop(
        *(f"quartiles_{signal}" for signal in SIGNALS)
    )


def _with_standardized_residuals(points: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each signal's residual given the earlier signals, in standard deviations."""
    df = join_summary(points, profiles, _FUNCTION_KEYS, ["ts"], "left")
    signal_names = list(SIGNALS)
    for i, signal in enumerate(signal_names):
        expected = _sum(
            f"coalesce({signal}_on_{c} * surprise_{c}, 0D)" for c in signal_names[:i]
        )
        residual = f"(({signal} - mean_{signal}) / spread_{signal} - {expected}) / own_{signal}"
        df = assign(df, **{f"surprise_{signal}": residual})
    return df


def _sum(terms: Iterable[str]) -> str:
    return "(" + (" + ".join(terms) or "0") + ")"
