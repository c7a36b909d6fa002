"""Training utilities shared by the classifiers: size-bounded sampling of labelled documents, and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from fleetmeter.llm.staging import Save
from fleetmeter.llm.tables import DOC_ID, select_id_and_text


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, save: Save
) -> DataFrame:
    """Sample up to ``max_documents`` untruncated texts with their ``label``, totalling at most ``max_bytes`` of text.

    Documents are sampled by a hash of their id, so the result does not depend on row order or partitioning. Rows with
    a null id or label are dropped. Duplicate ids are deduplicated by taking the maximum label and the maximum text.
    """
    valid_labels = labels.filter("label IS NOT NULL").selectExpr(DOC_ID, "label")
    matched_labels = valid_labels.join(docs.selectExpr(DOC_ID), "doc_id", "semi")
    deduped_labels = (
        matched_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled_labels = broadcast(deduped_labels.orderBy("draw").limit(max_documents))
    sample = save(
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )

    remaining_bytes, excluded_keys = max_bytes, []
    for sample_key, size in sorted(
        sample.select("draw", octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_keys.append(f"{sample_key}L")
    return (
        sample.filter(f"draw NOT IN ({', '.join(excluded_keys)})")
        if excluded_keys
        else sample
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step to every parameter."""
        self._steps += 1
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            parameter -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
