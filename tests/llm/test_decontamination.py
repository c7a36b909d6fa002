"""Tests for alignment against a reference Smith-Waterman implementation and for detection of injected benchmark leaks."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm import decontamination, queries
from fleetmeter.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    MOVE,
    align_in_any_order,
    smith_waterman,
)
from fleetmeter.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from fleetmeter.llm.words import tokenize_words
from tests.builders import create_df, values
from tests.llm.corpus import (
    documents,
    replace_random_words,
    nothing_broadcast,
    random_text,
    read_shared_rows,
    with_clashing_columns,
)

BENCHMARK_ITEM = random_text(1, 40)
WORD_LISTS = st.lists(st.integers(0, 3), max_size=20)


def benchmark(spark, rows):
    return with_clashing_columns(
        create_df(spark, "item_id bigint, text string", list(rows))
    )


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal_score = scores[i - 1][j - 1] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i][j] = max(
                0, diagonal_score, scores[i - 1][j] + GAP, scores[i][j - 1] + GAP
            )
    return max(map(max, scores))


@settings(max_examples=300, deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS)
def test_alignment_matches_reference_score_within_returned_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(max_examples=200, deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS)
def test_reordered_clauses_add_to_best_score_without_double_counting_words(
    item, passage
):
    best_score = reference_alignment_score(item, passage)
    total_score = align_in_any_order(np.array(item), np.array(passage), 4).score
    shared_word_count = sum(
        min(item.count(word), passage.count(word)) for word in set(item)
    )
    assert (
        best_score <= total_score <= MATCH * shared_word_count
        if best_score >= 4
        else total_score == 0
    )


def test_tokenizer_ignores_case_width_and_punctuation_across_scripts():
    words = [
        word.decode() for word in tokenize_words("“Straße”—ＡＢＣ, x_1 漢字 Привет!")
    ]
    assert words == ["strasse", "abc", "x", "1", "漢", "字", "привет"]


def test_flags_verbatim_and_edited_copies_but_not_incidental_overlap(spark):
    words = BENCHMARK_ITEM.split()
    contaminated_texts = [
        f"{random_text(2, 10)} {BENCHMARK_ITEM.upper().replace(' ', ', ')} {random_text(3, 10)}",
        replace_random_words(BENCHMARK_ITEM, 0.25, 1),
        " ".join([*words[:10], "put", "in", *words[10:20], *words[24:]]),
        " ".join(words[20:] + words[:20]),
        f"{random_text(4, 60_000)} {BENCHMARK_ITEM}",
    ]
    clean_texts = [
        random_text(5, 300),
        " ".join(words[:7]),
        " ".join(reversed(words)),
        "yes",
        "",
        None,
    ]
    benchmark_df = benchmark(
        spark,
        [
            (9, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (1, "yes"),
            (2, None),
            (3, ""),
        ],
    )
    result = flag_contaminated(
        documents(spark, enumerate(contaminated_texts + clean_texts)), benchmark_df
    )
    rows = values(result)
    assert [row[1] for row in rows] == [True] * len(contaminated_texts) + [False] * len(
        clean_texts
    )
    assert rows[0] == (0, True, 2, 7, 1.0, 10, 50)
    assert rows[2] == (2, True, 2, 7, (2 * 36 - 6) / 80, 0, 38)
    assert rows[4][-2:] == (60_000, 60_040)
    assert rows[-1] == (10, False, 0, None, 0, None, None)


def test_finds_paraphrases_with_no_intact_trigram_or_with_reordered_clauses(spark):
    words = BENCHMARK_ITEM.split()
    clauses = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        " ".join(
            "other" if position % 3 == 2 else word
            for position, word in enumerate(words)
        ),
        " ".join([random_text(2, 100), *reversed(clauses), random_text(3, 100)]),
        " ".join([clauses[4], clauses[0]] * 30),
        f" {random_text(4, 100)} ".join(clauses),
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert values(leaks_df, "doc_id", "alignment_score", "first_word", "end_word") == [
        (0, 27 * MATCH + 13 * MISMATCH, 0, 40),
        (1, 40 * MATCH + 7 * MOVE, 100, 140),
    ]


def test_finds_item_leaked_into_every_document_with_sharded_benchmark(spark):
    items = [(n, random_text(n, 40)) for n in range(1, 6)]
    rows = [
        (
            n,
            f"{random_text(100 + n, 20)} {replace_random_words(BENCHMARK_ITEM, 0.2, 3)}",
        )
        for n in range(60)
    ] + [(60, f"{items[3][1]} {BENCHMARK_ITEM}")]
    leaks_df = find_leaks(
        documents(spark, rows),
        benchmark(spark, items),
        LeakSearchConfig(shard_bytes=400),
    )
    assert values(leaks_df, "doc_id", "item_id") == [
        *((n, 1) for n in range(61)),
        (60, 4),
    ]


@pytest.mark.parametrize("copies", [1, 11, 100])
def test_flags_edited_and_partial_leaks_regardless_of_document_frequency(spark, copies):
    # The edits are synthetic. The last one leaves only two seeds, the minimum for a candidate passage.
    first_item = BENCHMARK_ITEM.split()
    second_item = random_text(2, 100).split()
    third_item = random_text(3, 40).split()
    leaks = [
        [
            "other" if position % 3 == 2 else word
            for position, word in enumerate(first_item)
        ],
        second_item[30:43],
        [
            "other" if position > 3 and position % 2 == 0 else word
            for position, word in enumerate(third_item)
        ],
    ]
    rows = [
        (
            n,
            f"{random_text(100 + n, 20)} {' '.join(leaks[n % 3]) if n < 3 * copies else ''}",
        )
        for n in range(300)
    ]
    benchmark_df = benchmark(
        spark, enumerate(map(" ".join, (first_item, second_item, third_item)))
    )
    flagged_df = flag_contaminated(documents(spark, rows), benchmark_df).filter(
        "contaminated"
    )
    best_matches = [(0, 41 / 80, 20, 60), (1, 26 / 200, 20, 33), (2, 26 / 80, 20, 60)]
    assert values(flagged_df) == [
        (n, True, 1, *best_matches[n % 3]) for n in range(3 * copies)
    ]


def test_shared_phrase_triggers_alignment_only_for_viable_candidates(monkeypatch):
    phrase, aligned_items = random_text(2, 6), []

    def smith_waterman_spy(item, passage):
        aligned_items.append(item)
        return smith_waterman(item, passage)

    monkeypatch.setattr(decontamination, "smith_waterman", smith_waterman_spy)
    index = decontamination._ItemIndex(
        [(n, f"{phrase} {random_text(100 + n, 34)}") for n in range(50)],
        LeakSearchConfig(),
    )
    assert [
        leak[:2]
        for leak in index.leaks_in(
            f"{random_text(3, 50)} {phrase} {random_text(107, 34)}"
        )
    ] == [(7, 40 * MATCH)]
    assert len(aligned_items) == 1


@pytest.mark.parametrize("shard_bytes", [1 << 20, 4000])
def test_ignores_boilerplate_but_finds_items_that_contain_it(
    spark, shard_bytes, caplog
):
    question = "which of the following is the most likely"
    instruction = random_text(2, 16)
    items = [f"{question} {random_text(100 + n, 12)}" for n in range(12)]
    items += [f"{instruction} {random_text(200 + n, 100)}" for n in range(12)]
    clean_texts = [
        question,
        instruction,
        " ".join(items[0].split()[:10]),
        " ".join(items[12].split()[:20]),
    ]
    texts = [
        f"{random_text(3, 30)} {text} {random_text(4, 30)}"
        for text in (*clean_texts, items[5], replace_random_words(items[20], 0.2, 1))
    ]
    benchmark_df = benchmark(spark, enumerate([*items, "too short"]))
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark_df,
        LeakSearchConfig(shard_bytes=shard_bytes),
    )
    assert values(leaks_df, "doc_id", "item_id") == [(4, 5), (5, 20)]
    assert "1 benchmark item(s) have fewer than 3 words" in caplog.text


def test_seeded_search_matches_all_pairs_alignment_on_edited_leaks(spark):
    items = [random_text(n, 15 + 2 * n) for n in range(20)]
    texts = [
        f"{random_text(100 + n, 25)} {replace_random_words(items[n % 20], 0.1 * (n // 20), n)} {random_text(n + 500, 9)}"
        for n in range(80)
    ]
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if reference_alignment_score(item.split(), text.split())
        >= LeakSearchConfig().passing_score(len(item.split()))
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert (
        sorted(set(values(leaks_df, "doc_id", "item_id"))) == expected
        and len(expected) > 70
    )


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(spark):
    docs = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "fine"),
            (None, BENCHMARK_ITEM),
            (None, None),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    with nothing_broadcast(spark):
        clean_df = drop_contaminated(docs, benchmark(spark, [(None, BENCHMARK_ITEM)]))
        assert values(clean_df, "doc_id", "text") == [
            (None, None),
            (1, "fine"),
            (2, "twice"),
            (2, "twice"),
        ]
    assert clean_df.dtypes == docs.dtypes


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        b" ".join(tokenize_words(item["text"]))
        for item in read_shared_rows(data_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: b" ".join(tokenize_words(doc["text"]))
        for doc in read_shared_rows(data_dir, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        values(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(contaminated for _, contaminated in expected)
