"""Tests for the language, quality and toxicity classifiers: held-out accuracy, numerical correctness and edge cases.

The languages, spam and insults in these tests are synthetic.
"""

import math
import zlib

import numpy as np
import pytest
import zstandard

from fleetmeter.llm import queries
from fleetmeter.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from fleetmeter.llm.passages import FEATURE_COUNT, passage_features
from fleetmeter.llm.quality import QualityModel, fit_quality_model, score_quality
from fleetmeter.llm.staging import workspace
from fleetmeter.llm.toxicity import (
    ToxicityModel,
    fit_cumulative_link,
    fit_toxicity_model,
    score_toxicity,
)
from fleetmeter.llm.training import sample_labelled_documents, sigmoid
from fleetmeter.llm.words import HashSet, hash_words
from tests.builders import create_df, values
from tests.llm.corpus import (
    documents,
    random_text,
    read_shared_rows,
    with_clashing_columns,
)

ALPHABETS = {"aa": "aeklm", "bb": "ioprs", "cc": "абвгд"}
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, "x" * 600_000),
]


def create_language_df(spark, rows):
    return create_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (random_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20 + (lang == "bb"))
    ]
    return fit_language_model(
        create_language_df(
            spark, [*rows, (None, "dd"), ("12 34", "dd"), ("no language", None)]
        )
    )


def test_language_prediction_uses_full_text(spark, languages):
    texts = [random_text(99, 30, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts.append(
        f"{random_text(98, 3_000, ALPHABETS['aa'])} {random_text(97, 40_000, ALPHABETS['cc'])}"
    )
    result = identify_languages(documents(spark, enumerate(texts)), languages)
    assert values(result, "doc_id", "lang_pred", "score > 0.99 AND NOT rejected") == [
        (n, lang, True) for n, lang in enumerate(["aa", "bb", "cc", "cc"])
    ]


def test_language_predictions_match_local_compression_reference(spark, languages):
    no_entropy_coding_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=18,
        hash_log=17,
        min_match=5,
    )

    def compressed_size(text: str, lang: str) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            languages.dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=no_entropy_coding_params)
        padded = f" {' '.join(dict.fromkeys(text.split()))} ".encode() + bytes(64)
        return len(
            zstandard.ZstdCompressor(3, dictionary, no_entropy_coding_params).compress(
                padded
            )
        )

    def reference_prediction(text: str) -> tuple:
        (best_size, lang), (second_best_size, _), _ = sorted(
            (compressed_size(text, lang), lang) for lang in ALPHABETS
        )
        return lang, pytest.approx(1 - best_size / second_best_size)

    texts = [
        random_text(seed, 120, alphabet)
        for alphabet in ALPHABETS.values()
        for seed in range(50, 60)
    ]
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)).repartition(5), languages
    )
    assert values(predictions_df, "doc_id", "lang_pred", "margin") == [
        (n, *reference_prediction(text)) for n, text in enumerate(texts)
    ]


def test_rejects_texts_with_no_letters_or_low_margin(spark, languages):
    valid_text = random_text(99, 30, ALPHABETS["aa"])
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 34"),
            (4, "ωψ χφ"),
            (None, valid_text),
            (None, valid_text),
        ],
    )
    assert values(
        identify_languages(docs, languages).filter("rejected"),
        "doc_id",
        "lang_pred",
        "round(score, 2)",
    ) == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "bb", 0.33),
    ]
    identified_df = drop_unidentified(docs, languages)
    assert identified_df.dtypes == docs.dtypes
    assert values(identified_df, "text", "score") == [(valid_text, "mine")] * 2


def test_language_model_handles_invalid_utf8_and_empty_input(spark, languages):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text"
    )
    assert values(
        identify_languages(
            invalid_utf8_df, fit_language_model(create_language_df(spark, []))
        ),
        "lang_pred",
    ) == [("und",)]
    assert identify_languages(documents(spark, []), languages).isEmpty()
    with pytest.raises(ValueError, match="knows no language"):
        drop_unidentified(invalid_utf8_df, LanguageModel({}))
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            create_language_df(spark, [("a", "aa"), ("b", "bb")]), max_languages=1
        )


def test_dictionary_is_built_from_full_texts_within_byte_budget(spark):
    texts = [f"start{letter} {'middle ' * 1000}end{letter}" for letter in "abcdefgh"]
    dictionary = fit_language_model(
        create_language_df(spark, [(text, "aa") for text in texts * 2]),
        max_bytes=20_000,
    ).dictionaries["aa"]
    assert dictionary.count(b"start") == dictionary.count(
        b"end"
    ) == 3 and dictionary.endswith(b" middle ")


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    ground_truth = {
        doc["doc_id"]: doc["lang"] for doc in read_shared_rows(data_dir, "documents")
    }
    rows = values(
        queries.document_languages(spark, data_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(ground_truth)
    ]
    assert (
        np.mean(
            [
                ground_truth[doc_id] == lang
                for doc_id, held_out, lang, _ in rows
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, "x" * 10) for n in range(100)] * 2)
    labels = create_df(
        spark,
        "doc_id bigint, label int",
        [(n, n % 2) for n in range(300)] + [(None, 1), (5, None)],
    )
    with workspace(spark, "test") as save:
        assert sample_labelled_documents(docs, labels, 30, 10_000, save).count() == 30
        samples = [
            values(sample_labelled_documents(df, labels, 30, 125, save))
            for df in (docs, docs.repartition(3))
        ]
    assert len(samples[0]) == 12 and samples[0] == samples[1]


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = QualityModel(
        *(rng.normal(0, 0.3, weights.shape) for weights in QualityModel.untrained(rng))
    )
    bags = [rng.random((size, FEATURE_COUNT)) / 4 for size in (1, 4, 7)]
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        probabilities = []
        for bag in bags:
            encoded = np.tanh(bag @ model.encoder + model.encoder_bias)
            attention = np.exp(
                (np.tanh(encoded @ model.content) * sigmoid(encoded @ model.gate))
                @ model.attention
            )
            probabilities.append(
                sigmoid(
                    attention @ encoded / attention.sum() @ model.scorer
                    + model.scorer_bias[0]
                )
            )
        return -np.mean(
            np.log(np.where(labels, probabilities, 1 - np.array(probabilities)))
        )

    for weights, gradient in zip(model, model.gradients(bags, labels)):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_quality_matches_local_reference_and_ties_select_first_passage(spark):
    rng = np.random.default_rng(3)
    model = QualityModel(
        *(rng.normal(0, 0.3, weights.shape) for weights in QualityModel.untrained(rng))
    )

    def reference_prediction(text: str) -> tuple:
        encoded = [
            np.tanh(row @ model.encoder + model.encoder_bias)
            for batch in passage_features(text)
            for row in batch
        ]
        exp_scores = [
            math.exp(
                (np.tanh(h @ model.content) * sigmoid(h @ model.gate)) @ model.attention
            )
            for h in encoded
        ]
        logit = (
            sum(weight * h for weight, h in zip(exp_scores, encoded))
            / sum(exp_scores)
            @ model.scorer
            + model.scorer_bias[0]
        )
        return pytest.approx(1 / (1 + math.exp(-logit))), exp_scores.index(
            max(exp_scores)
        )

    texts = ["", *(random_text(n, 40 * n) for n in range(1, 20))]
    docs = documents(spark, enumerate(texts)).repartition(5)
    expected = [(n, *reference_prediction(text)) for n, text in enumerate(texts)]
    assert (
        values(score_quality(docs, model), "doc_id", "score", "key_passage") == expected
    )
    assert set(
        values(
            score_quality(docs, model._replace(attention=0 * model.attention)),
            "key_passage",
        )
    ) == {(0,)}


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_text(n: int, word_count: int = 300) -> str:
        spam = "BUY!!! $$$ 1234 " * 40 if n % 2 else ""
        return f"{random_text(n, word_count)} {spam}{random_text(1000 + n, n % 7 * 50)}"

    labels = create_df(
        spark,
        "doc_id bigint, quality int",
        [(n, 1 - n % 2) for n in range(200)] + [(1, None), (3, 7)],
    )
    model = fit_quality_model(
        documents(spark, [(n, make_text(n)) for n in range(200)]),
        with_clashing_columns(labels),
    )
    clean_row, spam_row = (
        score_quality(
            documents(spark, [(n, make_text(n, 900)) for n in (700, 707)]), model
        )
        .sort("doc_id")
        .collect()
    )
    assert clean_row.score > 0.9 and spam_row.score < 0.3
    assert (
        spam_row.key_passage >= spam_row.n_passages - 2
        and spam_row.key_attention > 2 / spam_row.n_passages
    )

    edge_case_results = values(
        score_quality(documents(spark, EDGE_CASE_ROWS), model),
        "doc_id",
        "n_passages",
        "score BETWEEN 0 AND 1",
    )
    assert edge_case_results == [
        (None, 1, True),
        (1, 1, True),
        (2, 1, True),
        (3, 1, True),
        (3, 1, True),
        (4, 1172, True),
    ]


def test_quality_recall_per_class_on_held_out_documents(spark, data_dir):
    ground_truth = {
        label["doc_id"]: label["quality"]
        for label in read_shared_rows(data_dir, "labels")
    }
    rows = values(
        queries.document_quality(spark, data_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and ground_truth.get(row[0]) == label
                ]
            )
            > 0.85
        )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(2)
    features = rng.random((8000, 4)) < 0.3
    weights = np.array([2, -1, 0, 3])
    thresholds = np.array([0, 1.5, 4])
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted = fit_cumulative_link(*features.nonzero(), grades, 4, penalty=0.1)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.15)


def test_severity_matches_reference_expected_grade_and_decision_boundary_is_not_toxic(
    spark,
):
    weights = {"grumble": 1.0, "snarl": 2.5, "please": -0.75}
    thresholds = [1.0, 2.0, 3.0]
    hashes = hash_words([word.encode() for word in weights])
    model = ToxicityModel(
        HashSet(hashes),
        np.array([*weights.values()])[hashes.argsort()],
        np.array(thresholds),
    )

    def reference_prediction(text: str) -> tuple:
        score = sum(weights.get(word, 0) for word in set(text.split()))
        cdf = [
            0,
            *(1 / (1 + math.exp(score - threshold)) for threshold in thresholds),
            1,
        ]
        severity = sum(grade * (cdf[grade + 1] - cdf[grade]) for grade in range(4))
        return score > thresholds[0], pytest.approx(severity)

    texts = [
        "",
        "grumble",
        "grumble grumble",
        "snarl please",
        "grumble and snarl",
        "please",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert values(scored_df, "doc_id", "toxic", "severity") == [
        (n, *reference_prediction(text)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("cue_steps", [(), (2, 3)])
def test_expected_severity_increases_with_grade(spark, cue_steps):
    insults = ["", "grumble", "grumble snarl", "grumble snarl roar"]
    docs = documents(
        spark, [(n, f"{random_text(n, 30)} {insults[n % 4]}") for n in range(400)]
    )
    grades = [(n, min(n % 4, 1) if cue_steps else n % 4) for n in range(400)] + [
        (0, None),
        (4, -1),
        (None, 2),
    ]
    model = fit_toxicity_model(
        docs,
        with_clashing_columns(create_df(spark, "doc_id bigint, grade int", grades)),
        cue_steps,
    )
    held_out_df = documents(
        spark,
        [
            (n, f"{random_text(900, 20_000, 'qwxyz')} {text.upper()}!")
            for n, text in enumerate(insults)
        ],
    )
    scored_rows = values(
        score_toxicity(held_out_df, model),
        "doc_id",
        "toxic",
        "grade",
        "round(severity)",
    )
    assert scored_rows == [(n, n > 0, n, n) for n in range(4)]
    edge_case_scores_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    assert values(edge_case_scores_df, "doc_id", "toxic") == [
        (doc_id, False) for doc_id, _ in EDGE_CASE_ROWS
    ]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_data_dir
):
    ground_truth = {
        label["doc_id"]: label["toxic"]
        for label in read_shared_rows(large_data_dir, "labels")
    }
    rows = values(
        queries.document_toxicity(spark, large_data_dir).filter("held_out"),
        "doc_id",
        "toxic",
    )
    assert (
        np.mean([toxic for doc_id, toxic in rows if ground_truth.get(doc_id) == 1])
        > 0.85
    )
    assert (
        np.mean([toxic for doc_id, toxic in rows if ground_truth.get(doc_id) == 0])
        < 0.01
    )


def test_empty_labels_yield_neutral_quality_and_zero_toxicity(spark):
    docs = documents(spark, [(1, "text")])
    empty_df = documents(spark, [])
    labels = create_df(spark, "doc_id bigint, quality int, grade int", [])
    quality_model = fit_quality_model(empty_df, labels)
    toxicity_model = fit_toxicity_model(empty_df, labels, (2,))
    assert values(score_quality(docs, quality_model), "score") == [(0.5,)]
    assert values(score_toxicity(docs, toxicity_model)) == [(1, False, 0, 0, 0)]
    assert (
        score_quality(empty_df, quality_model).isEmpty()
        and score_toxicity(empty_df, toxicity_model).isEmpty()
    )
