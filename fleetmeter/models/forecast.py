"""Forecast each function's next invocation count, for scaling ahead of demand.

A single autoregressive model is shared by all functions. It predicts the change from the previous count, using
the differences between several trailing means and that count as features. This makes it independent of a
function's traffic volume, and a new function gets a forecast from its second point onwards.
"""

import logging
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import (
    HOUR,
    MINUTE,
    micros_literal,
    seconds_between,
    to_micros,
)
from fleetmeter.models.linear import LinearModel, fit_linear
from fleetmeter.models.store import load_parameters, save_parameters
from fleetmeter.operators.ordered import over, with_lookback_rows
from fleetmeter.operators.selection import time_extent
from fleetmeter.session import truncate_lineage

log = logging.getLogger(__name__)

# The extra half minute keeps a point in its window when poll times drift.
_TRAILING_SECONDS = {
    f"pull_{minutes}m": (minutes + 0.5) * MINUTE for minutes in (2, 3, 5, 10, 20)
}
_MAX_GAP_SECONDS = 300
_RIDGE = 0.01
_PERSISTENCE_BASELINE = LinearModel(0.0, {})


def build_forecast_examples(functions: DataFrame) -> DataFrame:
    """Build examples with the ``actual`` and ``previous`` counts and features computed from past data only.

    Points with no predecessor within ``_MAX_GAP_SECONDS`` are dropped.
    """
    counts_df = functions.selectExpr(
        "cluster_name", "function_name", "ts", "success_invocations AS actual"
    ).dropna()
    partition_cols = ["cluster_name", "function_name", "slice"]
    time_expr = "unix_micros(ts)"
    previous_count = f"lag(actual) {over(partition_cols, time_expr)}"
    gap_seconds = seconds_between(f"lag(ts) {over(partition_cols, time_expr)}", "ts")

    def trailing_mean_delta(seconds: float) -> str:
        window = over(
            partition_cols,
            time_expr,
            f"RANGE BETWEEN {micros_literal(seconds)} PRECEDING AND 1L PRECEDING",
        )
        return f"coalesce(avg(actual) {window} - {previous_count}, 0D)"

    sliced_df = with_lookback_rows(
        counts_df, max(_TRAILING_SECONDS.values()), slice_seconds=2 * HOUR
    )
    feature_exprs = {
        name: trailing_mean_delta(seconds)
        for name, seconds in _TRAILING_SECONDS.items()
    }
    features_df = assign(
        sliced_df, previous=previous_count, pause=gap_seconds, **feature_exprs
    )
    return features_df.filter(f"NOT is_copy AND pause <= {_MAX_GAP_SECONDS}").drop(
        "slice", "is_copy", "pause"
    )


def forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add a non-negative ``forecast`` column and drop the feature columns."""
    return assign(
        examples, forecast=f"greatest(previous + {model.prediction}, 0D)"
    ).drop(*_TRAILING_SECONDS)


def train_forecast(
    functions: DataFrame, folder: str, test_after: datetime | None = None
) -> DataFrame:
    """Fit on points up to ``test_after``, save the model with its error on later points, and forecast all examples.

    By default the last hour is held out.
    """
    test_after = test_after or time_extent(functions).end - timedelta(hours=1)
    split_expr = f"IF(unix_micros(ts) > {to_micros(test_after)}L, 'test', 'train')"
    examples = truncate_lineage(
        assign(build_forecast_examples(functions), data_role=split_expr)
    )
    train_df = assign(
        examples.filter("data_role = 'train'"), change="actual - previous"
    )
    model = (
        fit_linear(
            train_df, list(_TRAILING_SECONDS), "change", intercept=False, ridge=_RIDGE
        )
        or _PERSISTENCE_BASELINE
    )
    forecasts_df = forecast(examples, model)
    test_metrics = (
        forecasts_df.filter("data_role = 'test'")
        .selectExpr(
            "count(*) AS test_rows",
            "sqrt(avg(pow(forecast - actual, 2))) AS rmse",
            "sqrt(avg(pow(previous - actual, 2))) AS rmse_of_previous",
        )
        .first()
    )
    log.info(
        "forecast on %d test rows: RMSE %s, against %s for repeating the previous count",
        *test_metrics,
    )
    save_parameters(
        functions.sparkSession,
        folder,
        {"model": asdict(model), "error": test_metrics.asDict()},
    )
    return forecasts_df.select(
        "cluster_name",
        "function_name",
        "ts",
        "data_role",
        "actual",
        "previous",
        "forecast",
    )


def load_forecast_model(spark: SparkSession, folder: str) -> LinearModel:
    """Load the latest model saved by ``train_forecast``."""
    return LinearModel(**load_parameters(spark, folder)["model"])
