"""Estimate the power draw of unmetered clusters with a model trained on metered clusters."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.sql import assign
from fleetmeter.functions.times import MINUTE, micros_literal
from fleetmeter.models.linear import LinearModel, fit_linear
from fleetmeter.models.store import load_parameters, save_parameters
from fleetmeter.session import truncate_lineage

log = logging.getLogger(__name__)

CPU_FEATURES = ("avg_cpu_user", "avg_cpu_system")

# Every fifth minute is held out, which spreads the test rows over all clusters and hours.
_IS_HELD_OUT = (
    f"pmod(unix_micros(ts), {micros_literal(5 * MINUTE)}) < {micros_literal(MINUTE)}"
)


def build_power_examples(
    system: DataFrame, features: Sequence[str] = CPU_FEATURES
) -> DataFrame:
    """Return the infrastructure points that have all features, with ``measured`` amperes and a ``data_role``."""
    df = system.selectExpr(
        "cluster_name", "ts", *features, "avg_power_consumption AS measured"
    )
    split_expr = f"CASE WHEN measured IS NULL THEN 'unmetered' WHEN {_IS_HELD_OUT} THEN 'test' ELSE 'train' END"
    return assign(df.dropna(subset=features), data_role=split_expr)


def estimate_power(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Return non-negative ``estimated`` amperes for each example, or null estimates if ``model`` is ``None``."""
    estimate_expr = f"greatest({model.prediction}, 0D)" if model else "double(NULL)"
    return examples.selectExpr(
        "cluster_name", "ts", "data_role", "measured", f"{estimate_expr} AS estimated"
    )


def train_power_model(
    system: DataFrame, folder: str, features: Sequence[str] = CPU_FEATURES
) -> DataFrame:
    """Fit on the training set, save the model with its test error, and return estimates for all examples."""
    examples = truncate_lineage(build_power_examples(system, features))
    model = fit_linear(examples.filter("data_role = 'train'"), features, "measured")
    estimates_df = estimate_power(examples, model)
    if model is None:
        log.warning("no metered point to learn power draw from")
        return estimates_df
    test_df = estimates_df.filter("data_role = 'test'")
    test_metrics = test_df.selectExpr(
        "count(*) AS test_rows", "sqrt(avg(pow(estimated - measured, 2))) AS rmse"
    ).first()
    log.info(
        "power model: RMSE %s A on %d test rows",
        test_metrics.rmse,
        test_metrics.test_rows,
    )
    save_parameters(
        system.sparkSession,
        folder,
        {"model": asdict(model), "error": test_metrics.asDict()},
    )
    return estimates_df


def load_power_model(spark: SparkSession, folder: str) -> LinearModel:
    """Load the latest model saved by ``train_power_model``."""
    return LinearModel(**load_parameters(spark, folder)["model"])
