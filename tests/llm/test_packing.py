"""Test best-fit packing against a brute-force bin scan, and round-trip documents through packed sequences."""

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm import queries
from fleetmeter.llm.packing import pack_best_fit, pack_documents, build_packed_sequences
from fleetmeter.llm.tokenizer import Tokenizer
from tests.builders import create_df, values
from tests.llm.corpus import random_text, with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string"
GROUPS = st.one_of(st.none(), st.integers(0, 5))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), GROUPS, GROUPS, GROUPS), min_size=1, max_size=40
    )
)
def test_best_fit_assigns_each_piece_to_fullest_non_conflicting_bin(pieces):
    sizes, *groupings = zip(*pieces)
    sources, clusters, duplicate_groups = groupings
    placements = pack_best_fit(sizes, sources, clusters, 12, duplicate_groups)
    top_sources = [
        source
        for source, count in Counter(sources).most_common()
        if source is not None and count > 1
    ][:1]
    bins = defaultdict(list)
    for piece in sorted(
        range(len(pieces)), key=lambda n: (sources[n] not in top_sources, -sizes[n])
    ):
        fills = {
            bin_id: sum(sizes[other] for other in members)
            for bin_id, members in bins.items()
            if not any(
                keys[piece] is not None and keys[piece] == keys[other]
                for other in members
                for keys in groupings
            )
        }
        bin_id, offset = placements[piece]
        assert offset == max(
            (fill for fill in fills.values() if fill + sizes[piece] <= 12), default=0
        )
        assert fills.get(bin_id) == offset if offset else bin_id not in bins
        bins[bin_id].append(piece)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.one_of(st.text("as'.1 \n\N{NO-BREAK SPACE}é", max_size=30), st.text(max_size=30))
)
def test_token_count_matches_encoded_length(tokenizer, text):
    assert tokenizer.count(text) == len(tokenizer.encode(text))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            st.text("abs'.1 \n\N{NO-BREAK SPACE}é", max_size=30), st.text(max_size=30)
        ),
        max_size=6,
    )
)
def test_batch_token_counts_match_encoded_lengths(tokenizer, texts):
    sliced = pa.array(["before ", *texts, " after"])[1:-1]
    assert tokenizer.count_all(sliced).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_batch_token_counts_handle_unicode_whitespace_and_long_runs(tokenizer):
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    texts = [
        f"x{first}{first} {second}a b{second} "
        for first in whitespace
        for second in whitespace
    ]
    texts += [
        "a few words " + "ab" * 20_000 + " more",
        "",
        "x" + " " * 30_000 + "y",
        random_text(1, 500),
    ]
    assert tokenizer.count_all(pa.array(texts)).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_long_words_and_whitespace_runs_round_trip(tokenizer):
    for text in ("ab" * 100_000, "x" + " " * 1_100_000 + "y"):
        assert tokenizer.decode(tokenizer.encode(text)) == text
        assert tokenizer.count(text) == len(tokenizer.encode(text))


def test_packed_sequences_round_trip_and_separate_related_documents(spark, tokenizer):
    rows = [
        (n, random_text(n % 40, 3 + n % 40), "hot" if n % 3 == 0 else f"s{n % 17}")
        for n in range(200)
    ]
    rows += [
        (300, random_text(1, 20_000), "long"),
        (301, None, None),
        (302, "", None),
        (None, "<|endoftext|> é", None),
    ]
    docs = with_clashing_columns(create_df(spark, SCHEMA, rows + rows[:5]))
    placements = pack_documents(docs, tokenizer, 128, shard_pieces=200)
    sequences = build_packed_sequences(docs, placements, tokenizer, 128)
    tokens = dict(values(sequences, "bin_id", "tokens"))
    assert max(map(len, tokens.values())) == 128

    restored = defaultdict(list)
    for doc_id, _, bin_id, offset, size in values(
        placements, "doc_id", "piece", "bin_id", "bin_offset", "n_tokens"
    ):
        restored[doc_id] += tokens[bin_id][offset : offset + size]
    assert {doc_id: tokenizer.decode(ids) for doc_id, ids in restored.items()} == {
        n: text or "" for n, text, _ in rows
    }
    assert sum(map(len, restored.values())) == sum(map(len, tokens.values()))
    for group_col in ("source", "text_hash"):
        assert (
            placements.dropna(subset=group_col)
            .groupBy("bin_id", group_col)
            .count()
            .filter("count > 1")
            .isEmpty()
        )
    assert values(
        pack_documents(docs.repartition(3), tokenizer, 128, shard_pieces=200)
    ) == values(placements)


def test_documents_in_same_cluster_go_to_separate_bins(spark, tokenizer):
    rows = [
        (1, "a b", None, 7),
        (2, "c d e", None, 7),
        (3, "f", None, None),
        (4, "f", None, None),
    ]
    placements = pack_documents(
        create_df(spark, f"{SCHEMA}, family int", rows),
        tokenizer,
        cluster_column="family",
    )
    assert values(placements, "doc_id", "bin_id") == [(1, 1), (2, 0), (3, 0), (4, 0)]


def test_empty_input_returns_no_rows(spark, tokenizer):
    docs = create_df(spark, SCHEMA, [])
    placements = pack_documents(docs, tokenizer)
    assert (
        placements.isEmpty()
        and build_packed_sequences(docs, placements, tokenizer).isEmpty()
    )


def test_query_separates_near_and_exact_duplicates_regardless_of_id(
    spark, tokenizer, tmp_path
):
    # Synthetic duplicates: five differ in their last word, and two in case and whitespace.
    near_dups = [
        (doc_id, f"{random_text(1, 60)} end{n}", f"near{n}")
        for n, doc_id in enumerate([1, 2, 2, None, None])
    ]
    exact_dups = [
        (3, random_text(2, 20), "copy0"),
        (4, random_text(2, 20).upper().replace(" ", ""), "copy1"),
    ]
    rows = [
        *near_dups,
        *exact_dups,
        (1, random_text(3, 20), "else0"),
        (5, None, "null0"),
    ]
    pq.write_table(
        create_df(spark, SCHEMA, rows).toArrow(), tmp_path / "documents.parquet"
    )
    placements = values(
        queries.sequence_packing(spark, str(tmp_path)), "source", "n_tokens", "bin_id"
    )
    assert [row[:2] for row in placements] == sorted(
        (source, tokenizer.count(text or "")) for _, text, source in rows
    )
    assert len({(source[:-1], bin_id) for source, _, bin_id in placements}) == len(rows)
    assert len({bin_id for *_, bin_id in placements}) == len(near_dups)


def test_query_packs_sequences_near_capacity(spark, data_dir):
    fills = (
        queries.sequence_packing(spark, data_dir)
        .groupBy("bin_id")
        .sum("n_tokens")
        .toDF("bin_id", "fill")
    )
    ((avg_fill, max_fill),) = values(fills, "avg(fill)", "max(fill)")
    assert max_fill == 2048 and avg_fill > 0.98 * 2048
