"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetmeter.llm import queries, queries_sql
from fleetmeter.llm.embedding_duplicates import embedding_duplicate_groups
from fleetmeter.llm.pivot_index import WHOLE_LIST, PivotIndex, normalize_vectors
from tests.builders import INF, NAN, create_df, values
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    run_corpus_sql,
    find_connected_components,
    nothing_broadcast,
    with_clashing_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_anisotropic_vectors(
    count: int, mean_cosine: float, rng: np.random.Generator, dim: int = 64
) -> np.ndarray:
    """Return unit vectors biased towards a common direction, mimicking the output of an embedding model."""
    return random_vectors_at_cosine(
        np.repeat(np.eye(1, dim), count, axis=0), np.sqrt(mean_cosine), rng
    )


def fit_pivot_index(
    vectors: np.ndarray, index: PivotIndex = PivotIndex()
) -> tuple[PivotIndex, np.ndarray]:
    pivot_count = index.pivot_count(len(vectors))
    sample = vectors[: index.sample_size(pivot_count, vectors.shape[1])]
    pivots = index.choose_pivots(sample, pivot_count, 0.93)
    return index.tuned(sample, pivots, 0.93)[0], pivots


@pytest.mark.parametrize("vectors", [1_000, 100_000, 10_000_000])
def test_index_recall_at_similarity_threshold(vectors):
    rng = np.random.default_rng(1)
    index = PivotIndex()
    originals = normalize_vectors(rng.normal(size=(1000, 64)))
    near_duplicates = random_vectors_at_cosine(originals, 0.93, rng)
    permutations = (
        index.permutations(batch, index.pivot_count(vectors))
        for batch in (originals, near_duplicates)
    )
    assert (
        np.mean(
            [
                len(set(left) & set(right)) >= index.min_shared
                for left, right in zip(*permutations)
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("mean_cosine", [0, 0.5, 0.75, 0.85])
def test_fitted_index_maintains_recall_on_anisotropic_vectors(mean_cosine):
    rng = np.random.default_rng(5)
    vectors = random_anisotropic_vectors(20_000, mean_cosine, rng)
    index, pivots = fit_pivot_index(vectors)
    permutations = (
        index.permutations(batch, 0, pivots)
        for batch in (
            vectors[-1000:],
            random_vectors_at_cosine(vectors[-1000:], 0.93, rng),
        )
    )
    assert (
        np.mean(
            [
                len(set(left) & set(right)) >= index.min_shared
                for left, right in zip(*permutations)
            ]
        )
        > 0.95
    )
    assert (
        np.bincount(index.permutations(vectors[-5000:], 0, pivots).ravel()).max() < 250
    )


def test_posting_list_pair_fraction_decreases_with_more_anisotropic_vectors():
    pair_fractions = []
    for count in (10_000, 40_000):
        vectors = random_anisotropic_vectors(count, 0.5, np.random.default_rng(6))
        index, pivots = fit_pivot_index(vectors)
        pair_fractions.append(
            (np.bincount(index.permutations(vectors, 0, pivots).ravel()) ** 2).sum()
            / count**2
        )
    assert pair_fractions[1] < 0.7 * pair_fractions[0] and pair_fractions[1] < 0.2


def test_duplicate_cluster_gets_one_pivot_and_sample_respects_size_limit():
    rng = np.random.default_rng(7)
    vectors = rng.permutation(
        np.concatenate(
            [
                random_anisotropic_vectors(1000, 0.95, rng),
                random_anisotropic_vectors(2000, 0, rng),
            ]
        )
    )
    _, pivots = fit_pivot_index(vectors, PivotIndex(sample_values=64 * 500))
    assert len(pivots) == 500 and (pivots[:, 0] > 0.9).sum() == 1


def test_candidates_are_retrieved_once_regardless_of_posting_list_splits():
    index = PivotIndex(nearest=5)
    permutations = np.array(
        [np.random.default_rng(seed).permutation(14)[:5] for seed in range(60)]
    )
    membership = (permutations[:, :, None] == np.arange(14)).any(axis=1)
    retrieval_counts = np.zeros((60, 60), int)
    for pivot in range(14):
        for second_pivot in range(pivot + 1, 14) if pivot % 2 else [WHOLE_LIST]:
            rows = np.flatnonzero(
                membership[:, pivot] & membership[:, max(pivot, second_pivot)]
            )
            retrieval_counts[np.ix_(rows, rows)] += index.candidates(
                pivot, second_pivot, permutations[rows], permutations[rows]
            )
    assert np.array_equal(
        retrieval_counts, membership.astype(int) @ membership.T >= index.min_shared
    )


def test_link_recall_on_anisotropic_vectors_is_independent_of_block_size(spark):
    rng = np.random.default_rng(8)
    originals = random_anisotropic_vectors(1200, 0.5, rng)
    vectors = np.concatenate(
        [originals, random_vectors_at_cosine(originals[:600], 0.931, rng)]
    )
    embeddings_df = create_df(
        spark, SCHEMA, [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    )
    unsplit_rows, split_rows = (
        values(
            embedding_duplicate_groups(embeddings_df, index=PivotIndex(block_size=n))
        )
        for n in (1024, 6)
    )
    actual_counts = np.array([n_links for _, n_links, *_ in unsplit_rows])
    exact_counts = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        unsplit_rows == split_rows
        and (actual_counts <= exact_counts).all()
        and actual_counts.sum() > 0.95 * exact_counts.sum()
    )


def test_links_in_dominant_cluster_and_its_boundary_are_counted_once(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    dense_cluster = random_vectors_at_cosine(
        np.repeat(base_vectors[:1], 150, axis=0), 0.995, rng
    )
    vectors = np.concatenate(
        [
            base_vectors,
            dense_cluster,
            dense_cluster[:20],
            random_vectors_at_cosine(base_vectors[1:50], 0.99, rng),
        ]
    )
    boundary_vectors = random_vectors_at_cosine(
        np.repeat(base_vectors[:1], 90, axis=0), 0.965, rng
    )
    vectors = np.concatenate(
        [
            vectors,
            boundary_vectors,
            random_vectors_at_cosine(base_vectors[50:100], 0.9299, rng),
        ]
    )
    adjacency = (vectors @ vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)
    roots = find_connected_components(range(len(vectors)), zip(*adjacency.nonzero()))
    embeddings_df = create_df(
        spark, SCHEMA, [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    )
    with nothing_broadcast(spark):
        result = values(
            embedding_duplicate_groups(
                embeddings_df, index=PivotIndex(block_size=40, crowd_size=40)
            )
        )
    assert result == [(n, adjacency[n].sum(), roots[n], n == roots[n]) for n in roots]


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    dense_cluster = random_vectors_at_cosine(
        np.repeat(normalize_vectors(rng.normal(size=(1, 32))), 3000, axis=0), 0.999, rng
    )
    embeddings_df = create_df(
        spark,
        SCHEMA,
        [(n, vector.tolist(), 1) for n, vector in enumerate(dense_cluster)],
    )
    no_candidates_index = PivotIndex(min_shared=99)
    result = embedding_duplicate_groups(embeddings_df, index=no_candidates_index)
    assert values(result.groupBy("n_links", "component_id").count()) == [
        (2999, 0, 3000)
    ]


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0, 0, 0], [1, None, 2], [1, NAN, 2], [1, INF, 2]] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1, 2, 3], None), (21, [1, 2, 3], None), (22, [1, 2, 3], 2)]
    rows += [(23, [1, 2, 3, 0], 1), (24, [-1, -2, -3], 1)]
    singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [(30, [1, 2, 3], 1), (30, [1, 2, 3], 1), (None, [1, 2, 3], 1)]
    rows += [(31, [1e200, 2e200, 3e200], 1), (32, [1e-200, 2e-200, 3e-200], 1)]
    result = embedding_duplicate_groups(
        with_clashing_columns(create_df(spark, SCHEMA, rows))
    )
    assert values(result) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicate_groups(create_df(spark, SCHEMA, [])).isEmpty()


def test_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(3)
    chains = [normalize_vectors(rng.normal(size=(60, 64)))]
    for _ in range(3):
        chains.append(random_vectors_at_cosine(chains[-1], 0.955, rng))
    rows = [
        (n, vector.tolist(), n % 3) for n, vector in enumerate(np.concatenate(chains))
    ] + [(999, [NAN] * 64, 1)]
    pq.write_table(
        create_df(spark, SCHEMA.replace("double", "float"), rows).toArrow(),
        tmp_path / "embeddings.parquet",
    )
    result = queries.near_duplicate_embeddings(spark, str(tmp_path)).toArrow()
    assert sum(result["kept"].to_pylist()) == 61
    assert_same_rows(
        result, run_corpus_sql(str(tmp_path), queries_sql.NEAR_DUPLICATE_EMBEDDINGS)
    )


def test_duplicate_id_resolves_to_max_vector(spark):
    rows = [(1, [1, 0], 1), (1, [0, 1], 1), (2, [0, 1], 1), (3, [1, 0], 1)]
    groups_df = embedding_duplicate_groups(create_df(spark, SCHEMA, rows))
    assert values(groups_df, "vec_id", "component_id") == [(1, 1), (2, 2), (3, 1)]
