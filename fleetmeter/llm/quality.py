"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. The model encodes every passage, pools the
encodings with gated attention, and scores the weighted mean. See Ilse, Tomczak and Welling, "Attention-based Deep
Multiple Instance Learning" (2018).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fleetmeter.llm.batches import map_rows
from fleetmeter.llm.passages import FEATURE_COUNT, passage_features
from fleetmeter.llm.staging import workspace
from fleetmeter.llm.tables import select_id_and_text
from fleetmeter.llm.training import Adam, sample_labelled_documents, sigmoid

_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


class QualityModel(NamedTuple):
    """Weights of the passage encoder, the gated attention layer and the scorer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Create a model with random weights and a zero-initialized scorer, so every document scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=init_weights(FEATURE_COUNT, _ENCODING_WIDTH),
            encoder_bias=np.zeros(_ENCODING_WIDTH),
            content=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
            gate=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
            attention=init_weights(_ATTENTION_WIDTH),
            scorer=np.zeros(_ENCODING_WIDTH),
            scorer_bias=np.zeros(1),
        )

    def judge(self, text: str) -> tuple[float, np.ndarray]:
        """Return the predicted probability of label 1 and the attention weight of each passage."""
        encoded = np.concatenate(
            [self._encode(features) for features in passage_features(text)]
        )
        content, gate = self._gated(encoded)
        attention_weights = _softmax_by_bag(
            (content * gate) @ self.attention, np.array([len(encoded)])
        )
        return (
            sigmoid(
                attention_weights @ encoded @ self.scorer + self.scorer_bias
            ).item(),
            attention_weights,
        )

    def gradients(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> "QualityModel":
        """Compute the gradient of the mean cross-entropy loss over ``bags`` with respect to every weight."""
        features = np.concatenate(bags, dtype=float)
        bag_sizes = np.array([len(bag) for bag in bags])
        encoded = self._encode(features)
        content, gate = self._gated(encoded)
        attention_weights = _softmax_by_bag(
            (content * gate) @ self.attention, bag_sizes
        )
        pooled = np.add.reduceat(
            attention_weights[:, None] * encoded, bag_sizes.cumsum() - bag_sizes
        )
        errors = (sigmoid(pooled @ self.scorer + self.scorer_bias) - labels) / len(bags)

        weighted_errors = np.repeat(errors, bag_sizes) * attention_weights
        grad_logits = weighted_errors * (
            (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ self.scorer
        )
        grad_gated = np.outer(grad_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_errors, self.scorer)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return QualityModel(
            encoder=features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            scorer=errors @ pooled,
            scorer_bias=errors.sum(keepdims=True),
        )

    def _encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encoder + self.encoder_bias)

    def _gated(self, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tanh(encoded @ self.content), sigmoid(encoded @ self.gate)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the ``text`` of those documents.

    Sampling (``sample_labelled_documents``, capped by ``max_documents`` and ``max_bytes``) and feature extraction run
    in Spark. Only the passage features, about 0.6 bytes per byte of text, are collected to the driver. Other label
    values are ignored. If there are no labels, the model scores every text 0.5.
    """

    def extract_features(draw: int, label: int, text: str) -> list[tuple]:
        return [
            (
                draw,
                label,
                np.concatenate(
                    list(passage_features(text)), dtype=np.float16
                ).tobytes(),
            )
        ]

    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    with workspace(docs.sparkSession, "quality") as save:
        sample = sample_labelled_documents(
            docs, valid_labels, max_documents, max_bytes, save
        )
        rows = sorted(
            map_rows(
                sample, extract_features, "draw bigint, label int, bag binary"
            ).collect()
        )
    bags = [
        np.frombuffer(row.bag, np.float16).reshape(-1, FEATURE_COUNT) for row in rows
    ]
    targets = np.array([row.label for row in rows])

    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    optimiser = Adam(model)
    for step in range(steps if bags else 0):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        gradients = model.gradients(
            [bags[i] for i in batch_indices], targets[batch_indices]
        )
        regularized_gradients = [
            gradient + _WEIGHT_DECAY * weights
            for gradient, weights in zip(gradients, model)
        ]
        optimiser.step(regularized_gradients, _LEARNING_RATE * (1 - step / steps))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every row of ``docs``, regardless of its ID, returning ``doc_id``, a 0-1 ``score`` and attention details.

    ``n_passages`` is the passage count, ``key_passage`` is the index of the passage with the highest attention weight
    (the first on ties), and ``key_attention`` is that weight. Long texts are not truncated. A null or empty text is
    scored as one empty passage. Only ``doc_id`` and ``text`` are read, and empty input returns no rows.
    """

    def score_document(doc_id: int, text: str) -> list[tuple]:
        probability, weights = model.judge(text)
        return [
            (
                doc_id,
                probability,
                len(weights),
                int(weights.argmax()),
                float(weights.max()),
            )
        ]

    schema = "doc_id bigint, score double, n_passages int, key_passage int, key_attention double"
    return map_rows(select_id_and_text(docs), score_document, schema)


def _softmax_by_bag(logits: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    starts = bag_sizes.cumsum() - bag_sizes
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts).repeat(bag_sizes))
    return exp_logits / np.add.reduceat(exp_logits, starts).repeat(bag_sizes)
