"""Tests for near-duplicate document detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from fleetmeter.llm import queries, queries_sql
from fleetmeter.llm.clusters import link_groups
from fleetmeter.llm.families import assign_families, find_family_candidates
from fleetmeter.llm.lsh_forest import LshForestConfig, find_hubs
from fleetmeter.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fleetmeter.llm.prefix_filter import (
    find_cross_group_pairs,
    parity_bitmap,
    build_prefix_lists,
)
from fleetmeter.llm.set_tiles import TilingConfig, overlaps, find_spanning_links
from fleetmeter.llm.staging import workspace
from tests.builders import create_df, values
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    replace_random_words,
    find_connected_components,
    nothing_broadcast,
    random_text,
)

TOKEN_SETS_SCHEMA = "family bigint, doc_id bigint, root bigint, tokens array<bigint>, bitmap array<bigint>"


def find_similar_pairs(sets: dict[int, set]) -> list[tuple[int, int]]:
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = {
        n: {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
            if w
        }
        for n, w in enumerate(words)
    }
    roots = find_connected_components(shingle_sets, find_similar_pairs(shingle_sets))
    return [(n, len(shingle_sets[n]), roots[n], n == roots[n]) for n in shingle_sets]


def test_matches_brute_force_on_copies_chains_templates_and_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É",
        "é",
        "one\N{NO-BREAK SPACE}two",
        "one\vTWO",
        "one two",
    ]
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    texts += [random_text(1, 80)] * 40 + [
        replace_random_words(random_text(2, 150), 0.035, seed) for seed in range(150)
    ]
    texts += [
        " ".join(random_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [
        f"{random_text(4, 100)} {random_text(100 + n, 2 + n % 30)}" for n in range(90)
    ]
    texts += [
        random_text(5, 30_000),
        replace_random_words(random_text(5, 30_000), 0.02, 1),
        f"{random_text(5, 20_000)} {random_text(6, 10_000)}",
    ]
    texts += [random_text(200 + n, 60) for n in range(30)]
    random.Random(1).shuffle(texts)
    with nothing_broadcast(spark):
        groups_df = near_duplicate_groups(
            documents(spark, enumerate(texts)),
            2,
            LshForestConfig(leaf_size=3, block_rows=100),
        )
        assert values(groups_df.drop("n_rows")) == brute_force_near_duplicates(texts, 2)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    original_text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (7, original_text),
        (3, original_text + " more"),
        (5, other_text),
        (5, other_text),
        (6, other_text),
    ]
    docs = documents(spark, [*rows, (None, other_text), (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 3, 5, 8, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_signature_match_rate_approximates_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(
        1 << 63, size=(200, 1000), dtype=np.uint64
    )
    pairs = [
        (LshForestConfig().signature(row[:900]), LshForestConfig().signature(row[100:]))
        for row in hashes
    ]
    matches = np.array(
        [
            np.frombuffer(left, np.uint16) == np.frombuffer(right, np.uint16)
            for left, right in pairs
        ]
    )
    assert abs(matches.mean() - 0.8) < 0.01
    assert (
        matches.reshape(200, LshForestConfig().trees, -1)[
            :, :, : LshForestConfig().min_depth
        ]
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert all(LshForestConfig().plausibility(*pair) >= 0 for pair in pairs)


def test_large_group_has_bounded_candidates_and_original_as_hub(spark):
    forest = LshForestConfig()
    hashes = np.random.default_rng(2).integers(
        1 << 63, size=(1000, 500), dtype=np.uint64
    )
    copies = np.where(hashes % 14 == 0, hashes, hashes[77])
    rows = [(n, 500, forest.signature(copy)) for n, copy in enumerate(copies)]
    neighbours_df = forest.neighbours(
        create_df(spark, "doc_id bigint, n_shingles bigint, signature binary", rows)
    )
    assert neighbours_df.filter("b IS NOT NULL").count() < 1000 * forest.trees
    assert values(find_hubs(neighbours_df)) == [(n, 77) for n in range(1000)]


def test_prefix_filter_finds_all_similar_cross_group_pairs_and_no_intra_group_pairs(
    spark,
):
    rng = random.Random(3)
    token_sets = {
        n: set(rng.sample(range(-700, 700, 100), rng.randint(4, 13)))
        for n in range(120)
    }
    rows = [
        (n, 0 if n < 60 else n, [*tokens], parity_bitmap(np.array([*tokens])))
        for n, tokens in token_sets.items()
    ]
    with workspace(spark, "test") as save:
        token_sets_df = create_df(
            spark,
            "doc_id bigint, root bigint, tokens array<bigint>, bitmap array<bigint>",
            rows,
        )
        candidate_pairs = set(
            values(
                find_cross_group_pairs(build_prefix_lists(token_sets_df, 80, save), 80)
            )
        )
    assert (
        candidate_pairs
        >= {(a, b) for a, b in find_similar_pairs(token_sets) if b >= 60}
        != set()
    )
    assert all(b >= 60 for _, b in candidate_pairs)


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(),
        TilingConfig(block_sets=40, block_tokens=9000, direct_blocks=0, short_list=9),
    ],
)
def test_families_near_threshold_match_brute_force_regardless_of_tiling(spark, tiling):
    texts = [
        replace_random_words(random_text(1, 300), 0.05, seed) for seed in range(200)
    ]
    texts += [
        replace_random_words(random_text(2, 200), 0.01 if seed < 400 else 0.06, seed)
        for seed in range(300, 420)
    ]
    texts += [
        f"{random_text(3, 150)} {replace_random_words(random_text(10 + n // 6, 60), 0.2, 500 + n)}"
        for n in range(90)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), 2, LshForestConfig(leaf_size=2), tiling
    )
    expected = brute_force_near_duplicates(texts, 2)
    assert values(groups_df.drop("n_rows")) == expected
    assert 50 < sum(is_kept for *_, is_kept in expected[:200]) < 190


def test_overlaps_counts_both_rare_and_common_tokens():
    rng = random.Random(5)
    token_sets = [
        {
            *rng.sample(range(3000), rng.randint(0, 900)),
            *rng.sample(range(-9000, 0), 99),
        }
        for _ in range(130)
    ]
    expected = [
        [len(left & right) * (i < j) for j, right in enumerate(token_sets)]
        for i, left in enumerate(token_sets)
    ]
    assert overlaps([np.array([*tokens]) for tokens in token_sets]).tolist() == expected
    assert overlaps([np.array([7])]).tolist() == [[0]]


def test_tile_returns_one_link_per_merge_and_threshold_is_inclusive():
    token_sets = [np.arange(100)] * 50 + [np.arange(80), np.arange(21, 100)]
    roots = [n // 10 * 10 for n in range(50)] + [50, 51]
    assert list(find_spanning_links(range(52), roots, token_sets, 80)) == [
        (0, n) for n in range(10, 51, 10)
    ]


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(direct_blocks=0)])
def test_family_just_below_threshold_yields_no_candidate_pairs(spark, tiling):
    unique_tokens = np.random.default_rng(6).integers(1 << 62, size=(400, 1500))
    token_sets = np.where(unique_tokens % 100 < 9, unique_tokens, np.arange(1500))
    token_sets_df = create_df(
        spark,
        TOKEN_SETS_SCHEMA,
        [
            (0, n, n, tokens.tolist(), parity_bitmap(tokens))
            for n, tokens in enumerate(token_sets)
        ],
    )
    with workspace(spark, "test") as save:
        assert find_family_candidates(save(token_sets_df), 80, tiling, save).isEmpty()


def test_dominant_group_is_not_replicated_or_compared_with_itself(spark):
    token_sets_df = spark.range(5003).selectExpr(
        "0L AS family", "id AS doc_id", "least(id, 3) AS root", "array(id) AS tokens"
    )
    tiling = TilingConfig(block_sets=128)
    tiles_df = tiling.tiles(token_sets_df, tiling.layout(token_sets_df))
    assert (
        tiles_df.filter("root = 3").count() == 5000
        and tiles_df.filter("root = 3 AND low = high").isEmpty()
    )
    assert (
        max(count for *_, count in values(tiles_df.groupBy("low", "high").count()))
        < 2 * 128
    )


def test_transitively_connected_groups_form_family_and_isolated_groups_are_excluded(
    spark,
):
    region_roots_df = create_df(
        spark,
        "region bigint, root bigint",
        [(1, 5), (1, 6), (2, 6), (2, 4), (3, 9), (3, 9), (4, 9)],
    )
    with workspace(spark, "test") as save:
        assert values(assign_families(region_roots_df, save)) == [
            (4, 4),
            (5, 4),
            (6, 4),
        ]


def test_connected_components_merge_across_link_blocks(spark):
    ids = random.Random(4).sample(range(-50, 50), 40)
    links = [
        *zip(ids[:19], ids[1:20]),
        *((ids[20], neighbour) for neighbour in ids[21:]),
    ]
    groups_df = link_groups(
        create_df(spark, "a bigint, b bigint", links), links_per_task=8
    )
    assert dict(values(groups_df)) == {
        node: root
        for node, root in find_connected_components(ids, links).items()
        if node != root
    }


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.near_duplicate_documents(spark, data_dir).toArrow()
    assert not all(result["kept"].to_pylist())
    assert_same_rows(
        result, run_corpus_sql(data_dir, queries_sql.NEAR_DUPLICATE_DOCUMENTS)
    )
