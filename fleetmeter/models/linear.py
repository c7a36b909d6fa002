"""Linear regression fitted from moments aggregated in a single pass and scored as a plain SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @property
    def prediction(self) -> str:
        """The SQL expression that computes the prediction from the feature columns."""
        terms = (f"{weight!r}D * {feature}" for feature, weight in self.weights.items())
        return "(" + " + ".join([f"{self.intercept!r}D", *terms]) + ")"


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    intercept: bool = True,
    ridge: float = 0,
) -> LinearModel | None:
    """Fit a least-squares model on the rows with no missing values, or return ``None`` if there are no such rows.

    Only the aggregated moments are collected to the driver. ``ridge`` is relative to each feature's second moment.
    Constant and collinear features are handled safely.
    """
    columns = [*features, target]
    moment_template = "covar_pop({}, {})" if intercept else "avg({} * {})"
    row_count, means, flat_moments = (
        df.dropna(subset=columns)
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({column})' for column in columns)})",
            f"array({', '.join(moment_template.format(*sorted([a, b])) for a in features for b in columns)})",
        )
        .first()
    )
    if not row_count:
        return None
    moments = np.reshape(flat_moments, (len(features), len(columns)))
    scale = np.sqrt(np.diag(moments))
    scale[scale == 0] = 1
    normal_matrix = moments[:, :-1] / np.outer(scale, scale) + ridge * np.eye(
        len(features)
    )
    weights = (
        np.linalg.lstsq(normal_matrix, moments[:, -1] / scale, rcond=1e-12)[0] / scale
    )
    bias = means[-1] - float(weights @ means[:-1]) if intercept else 0.0
    return LinearModel(
        _round_coefficient(bias), dict(zip(features, map(_round_coefficient, weights)))
    )


def _round_coefficient(coefficient: float) -> float:
    """Round to 10 significant digits so refits are reproducible; later digits depend on task completion order."""
    return float(f"{coefficient:.10g}")
