"""Test suffix arrays and repeated byte string removal against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm import queries, repeats
from fleetmeter.llm.repeats import remove_repeats
from fleetmeter.llm.suffix_array import lyndon_groups, suffix_array
from tests.builders import values
from tests.llm.corpus import (
    documents,
    replace_random_words,
    nothing_broadcast,
    random_text,
    read_shared_rows,
)

SHORT_TEXTS = st.one_of(
    st.text("ab", max_size=60), st.text("abcd", max_size=120), st.text(max_size=30)
)


def brute_force_repeats(
    texts: list[str | None], min_bytes: int
) -> list[tuple[int, list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + min_bytes])
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if counts[hash(data[i : i + min_bytes])] > 1:
                repeat_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [list(match.span()) for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
                ),
            )
        )
    return results


def assert_equals_brute_force(spark, rows, min_bytes, **options):
    result = remove_repeats(documents(spark, rows), min_bytes, **options)
    actual = values(
        result,
        "coalesce(doc_id, -1)",
        "n_bytes",
        "transform(spans, s -> array(s.start, s.end))",
        "kept",
    )
    expected = brute_force_repeats([text for _, text in rows], min_bytes)
    assert actual == sorted(
        (-1 if doc_id is None else doc_id, *fields)
        for (doc_id, _), fields in zip(rows, expected)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(SHORT_TEXTS, st.integers(1, 4))
def test_suffix_array_matches_sorted_suffixes(text, repetitions):
    text *= repetitions
    assert suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None)
@given(SHORT_TEXTS)
def test_lyndon_groups_rank_longest_lyndon_prefixes(text):
    groups, previous_smaller = lyndon_groups(text)
    starts = range(len(text))
    prefixes = [
        text[i : next(j for j in range(i + 1, len(text) + 1) if text[j:] < text[i:])]
        for i in starts
    ]
    assert groups == [sum(other < prefix for other in prefixes) for prefix in prefixes]
    assert previous_smaller == [
        max((j for j in range(i) if text[j:] < text[i:]), default=-1) for i in starts
    ]


def test_injected_repeats_and_edge_cases_match_brute_force(spark):
    passage = random_text(1, 120)
    original = random_text(2, 600)
    rows = [
        (n, f"{random_text(10 + n, 90)} {passage} {random_text(50 + n, 90)}")
        for n in range(12)
    ]
    rows += [
        (20, original),
        (21, replace_random_words(original, 0.01, 1)),
        (22, replace_random_words(original, 0.01, 2)),
    ]
    rows += [
        (30, f"<{random_text(3, 99)[:400]}>"),
        (31, f"({random_text(3, 99)[:400]})"),
    ]
    rows += [
        (32, f"<{random_text(4, 99)[:399]}>"),
        (33, f"({random_text(4, 99)[:399]})"),
    ]
    rows += [
        (34, "a" * 400),
        (35, "b" * 401),
        (36, f"é{random_text(5, 99)}ä"),
        (37, f"ǩ{random_text(5, 99)}ö"),
    ]
    rows += [
        (38, random_text(6, 200)[:250]),
        (39, random_text(6, 200)[250:500]),
        (40, random_text(6, 200)),
    ]
    rows += [
        (41, None),
        (42, ""),
        (None, random_text(7, 99)),
        (None, random_text(8, 99)),
        (0, random_text(9, 99)),
    ]
    rows += [(43, random_text(100, 99))] * 3
    rows += [
        (
            44,
            f"{random_text(101, 11_900)} {random_text(102, 200)} {random_text(103, 30_000)} {random_text(102, 200)}",
        )
    ]
    assert_equals_brute_force(spark, rows, 400)


def test_splitting_large_buckets_and_sorted_blocks_preserves_results(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_SORTED_BLOCK_ROWS", 7)
    rng = random.Random(5)
    fragments = [random_text(seed, 9, "ab") for seed in range(6)]
    rows = [
        (
            n,
            "".join(
                rng.choice([*fragments, "a", "b"]) for _ in range(rng.randint(0, 12))
            ),
        )
        for n in range(150)
    ]
    with nothing_broadcast(spark):
        assert_equals_brute_force(spark, rows, 120, bucket_pieces=2)


def test_split_multibyte_character_yields_valid_text(spark):
    result = remove_repeats(
        documents(spark, [(1, "1 the same ä"), (2, "2 the same ö")]), 8
    )
    assert values(result, "kept", "text") == [
        (b"1\xa4", "1\N{REPLACEMENT CHARACTER}"),
        (b"2\xb6", "2\ufffd"),
    ]


def test_empty_input_returns_no_rows_and_invalid_min_bytes_raises(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(documents(spark, []), 0)


def test_query_matches_brute_force(spark, tiny_data_dir):
    docs = read_shared_rows(tiny_data_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (size, spans, kept_bytes) in zip(
            docs, brute_force_repeats([doc["text"] for doc in docs], 400)
        )
    ]
    result = queries.repeated_passages(spark, tiny_data_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"] * 2
    assert values(result.drop("text")) == sorted(expected)
    assert result.filter(
        "sha2(text, 256) != kept_sha256 AND NOT contains(text, '\ufffd')"
    ).isEmpty()
    assert any(num_removed for _, _, num_removed, *_ in expected)
