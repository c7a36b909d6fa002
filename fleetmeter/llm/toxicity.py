"""Toxicity scoring by cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980).

A text's features are its distinct words. Each word has one weight shared by all grades, and ordered thresholds
separate the grades: ``P(grade > k) = sigmoid(sum of weights - threshold[k])``. Weights are not normalised by length,
so an insult contributes as much in a long document as in a short one.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode

from fleetmeter.functions.sql import named
from fleetmeter.llm.batches import cells, map_rows
from fleetmeter.llm.staging import workspace
from fleetmeter.llm.tables import select_id_and_text
from fleetmeter.llm.training import Adam, sample_labelled_documents, sigmoid
from fleetmeter.llm.words import HashSet, hash_words, tokenize_words

MAX_GRADE = 15

_STEPS, _LEARNING_RATE = 500, 0.3
# The prefix of a long word is also used as a feature, so the model generalises to other forms of the word.
_STEM_BYTES = 7
# Minimum log-likelihood ratio for a word to be selected as a feature.
_MIN_EVIDENCE = 4
# Minimum document frequency of a cue word, and minimum fraction of those documents that must be toxic.
_CUE_DOCUMENTS, _CUE_PURITY = 5, 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model with one weight per vocabulary word and one threshold per grade above 0, in ascending order."""

    vocabulary: HashSet
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, text: str) -> np.ndarray:
        """Return the text's exceedance probabilities ``P(grade > k)`` for k = 0, 1 and so on."""
        _, feature_indices = self.vocabulary.find(_hash_distinct_terms(text))
        return sigmoid(self.weights[np.sort(feature_indices)].sum() - self.thresholds)


def fit_toxicity_model(
    docs: DataFrame,
    grades: DataFrame,
    cue_steps: tuple[int, ...] = (),
    max_documents: int = 20_000,
    max_bytes: int = 96 << 20,
    max_features: int = 4096,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a model on ``grades`` (``doc_id``, ``grade`` from 0 for non-toxic up to 15) and those documents' ``text``.

    Spark samples up to ``max_documents`` and ``max_bytes`` with ``sample_labelled_documents``, counts the words and
    selects the ``max_features`` that deviate most from the mean grade. Only those features are collected to the driver
    and fitted with an L1 ``penalty``. Out-of-range grades are ignored. If no grade is above 0, the model classifies
    every text as non-toxic.

    Binary labels can be refined with ``cue_steps``: a toxic document's grade increases by one for each step that its
    number of distinct cue words reaches. Cue words are those that occur almost exclusively in toxic documents.
    """

    def extract_word_hashes(sample_key: int, grade: int, text: str) -> list[tuple]:
        return [(sample_key, grade, _hash_distinct_terms(text).view(np.int64))]

    def encode_features(sample_key: int, grade: int, hashes: np.ndarray) -> list[tuple]:
        return [
            (
                sample_key,
                grade,
                np.sort(vocabulary.find(hashes.view(np.uint64))[1]).astype(np.int32),
            )
        ]

    valid_labels = grades.filter(f"grade BETWEEN 0 AND {MAX_GRADE}").selectExpr(
        "doc_id", "int(grade) AS label"
    )
    with workspace(docs.sparkSession, "toxicity") as save:
        sample = sample_labelled_documents(
            docs, valid_labels, max_documents, max_bytes, save
        )
        doc_words = save(
            map_rows(
                sample,
                extract_word_hashes,
                "draw bigint, grade int, words array<bigint>",
            )
        )
        vocabulary = _select_features(doc_words, max_features)
        feature_table = (
            map_rows(
                doc_words,
                encode_features,
                "draw bigint, grade int, features array<int>",
            )
            .toArrow()
            .sort_by("draw")
        )

    doc_features = cells(feature_table["features"].combine_chunks())
    targets = feature_table["grade"].to_numpy()
    rows = np.repeat(np.arange(len(doc_features)), [len(row) for row in doc_features])
    columns = np.concatenate([np.empty(0, int), *doc_features])
    if cue_steps:
        targets = _adjust_grades_by_cues(rows, columns, targets, cue_steps)
    return ToxicityModel(
        vocabulary,
        *fit_cumulative_link(rows, columns, targets, len(vocabulary), penalty),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``score``, ``severity`` and ``grade`` for every input row, regardless of its id.

    ``score`` is the probability of a grade above 0, and a text is ``toxic`` if its score exceeds 0.5. ``severity`` is
    the expected grade and ``grade`` is the median grade. Texts are never truncated; a null text is treated as empty
    and gets the base rate. Other columns are not read, and empty input produces no rows.
    """

    def score_document(doc_id: int, text: str) -> list[tuple]:
        probs = model.exceedance(text).tolist() or [0.0]
        return [
            (
                doc_id,
                probs[0] > 0.5,
                probs[0],
                sum(probs),
                sum(prob > 0.5 for prob in probs),
            )
        ]

    return map_rows(
        select_id_and_text(docs),
        score_document,
        "doc_id bigint, toxic boolean, score double, severity double, grade int",
    )


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    grades: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to a sparse binary matrix with ones at ``(rows, columns)`` and one row per label.

    Thresholds are parameterised as the first threshold plus exponentiated gaps, which keeps them ordered. Each weight
    is the difference of two non-negative parts, which makes the L1 penalty linear and leaves uninformative words at
    exactly zero.
    """
    max_grade = int(grades.max(initial=0))
    if not max_grade:
        return np.zeros(num_features), np.empty(0)
    weight_parts = np.zeros((2, num_features))
    signs = np.array([[1], [-1]])
    first_threshold = np.zeros(1)
    log_gaps = np.zeros(max_grade - 1)

    def compute_thresholds() -> np.ndarray:
        return np.concatenate([first_threshold, np.exp(log_gaps)]).cumsum()

    optimiser = Adam([weight_parts, first_threshold, log_gaps])
    for step in range(_STEPS):
        scores = np.bincount(
            rows, (weight_parts[0] - weight_parts[1])[columns], len(grades)
        )
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        interval_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        grad_lower = sigmoid(lower - scores) + interval_term
        grad_upper = -sigmoid(scores - upper) - interval_term
        grad_weights = -np.bincount(
            columns, (grad_lower + grad_upper)[rows], num_features
        )
        grad_thresholds = (
            np.bincount(grades, grad_lower, max_grade + 1)[1:]
            + np.bincount(grades, grad_upper, max_grade + 1)[:-1]
        )
        grad_gaps = grad_thresholds[::-1].cumsum()[::-1]
        gradients = [
            signs * grad_weights + penalty,
            grad_gaps[:1],
            grad_gaps[1:] * np.exp(log_gaps),
        ]
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _STEPS))
        np.maximum(weight_parts, 0, out=weight_parts)
        np.clip(log_gaps, -10, 5, out=log_gaps)
    return weight_parts[0] - weight_parts[1], compute_thresholds()


def _hash_distinct_terms(text: str) -> np.ndarray:
    words = set(tokenize_words(text))
    return hash_words(
        [
            *words,
            *{word[:_STEM_BYTES] + b"-" for word in words if len(word) > _STEM_BYTES},
        ]
    )


def _select_features(doc_words: DataFrame, max_features: int) -> HashSet:
    """Select the words whose documents' mean grade differs most significantly from the overall mean."""
    mean_grade, max_grade = doc_words.selectExpr("avg(grade)", "max(grade)").first()
    if not max_grade or mean_grade == max_grade:
        return HashSet(np.empty(0, np.uint64))
    by_word = doc_words.select(explode("words").alias("word"), "grade").groupBy("word")
    word_stats = by_word.agg(
        *named(documents="count(*)", p=f"avg(grade) / {max_grade}")
    ).filter("documents > 1")
    kl_divergence = f"IF(p > 0, p * ln(p / {mean_grade / max_grade}D), 0) + IF(p < 1, (1 - p) * ln((1 - p) / {1 - mean_grade / max_grade}D), 0)"
    candidates = word_stats.selectExpr(
        "word", f"documents * ({kl_divergence}) AS evidence"
    ).filter(f"evidence >= {_MIN_EVIDENCE}")
    top_words = (
        candidates.orderBy(desc("evidence"), "word").limit(max_features).collect()
    )
    return HashSet(np.array([row.word for row in top_words], np.int64).view(np.uint64))


def _adjust_grades_by_cues(
    rows: np.ndarray,
    columns: np.ndarray,
    grades: np.ndarray,
    cue_steps: tuple[int, ...],
) -> np.ndarray:
    doc_counts = np.bincount(columns)
    toxic_counts = np.bincount(columns, grades[rows] > 0)
    is_cue = (doc_counts >= _CUE_DOCUMENTS) & (toxic_counts >= _CUE_PURITY * doc_counts)
    cue_counts = np.bincount(rows, is_cue[columns], len(grades))
    return grades + (grades > 0) * np.searchsorted(
        sorted(cue_steps), cue_counts, "right"
    )
