"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated, and each distinct set gets a MinHash signature.
2. An LSH forest generates candidate pairs. Each document is first compared, using the full sets, with its
   highest-scoring candidate and with the hub of its oversized regions. This connects nearly all of a duplicate
   cluster in linear time, regardless of its size.
3. The remaining candidates are verified only if their documents are still in different components. The forest does
   not emit every pair in oversized regions, so components that share such a region are searched exactly for edges
   between them (see the ``families`` module).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, max_by
from xxhash import xxh3_128_digest

from fleetmeter.functions.sql import named
from fleetmeter.llm.batches import cells, map_rows, map_slices
from fleetmeter.llm.clusters import link_groups
from fleetmeter.llm.families import assign_families, find_family_candidates
from fleetmeter.llm.lsh_forest import LshForestConfig, find_hubs
from fleetmeter.llm.prefix_filter import parity_bitmap
from fleetmeter.llm.set_tiles import TilingConfig
from fleetmeter.llm.staging import Save, broadcast_if_small, materialize, workspace
from fleetmeter.llm.tables import DOC_ID, TEXT_BYTES
from fleetmeter.llm.words import hash_ngrams, hash_whitespace_tokens, sorted_distinct
from fleetmeter.operators.joins import join_summary, union_all

SHINGLE_WORDS = 5

# Small enough that a batch's hashes stay in the CPU cache across all MinHash permutations.
_HASH_BATCH_BYTES = 1 << 19


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    forest: LshForestConfig = LshForestConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct n-grams of
    ``shingle_words`` words. A shorter text is a single shingle, and a null or blank text has none and matches nothing.
    Two documents are linked if their Jaccard similarity, in percent, is at least ``forest.percent`` (inclusive).
    ``component_id`` is the minimum id in the connected component, and the document with that id is marked ``kept``.

    Rows that share an id count as one document, with ``n_rows`` rows and the text that has the largest hash. Rows with
    a null id cannot be linked and are omitted. Texts are never truncated, only ``doc_id`` and ``text`` are read, and
    empty input returns no rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        DOC_ID, "xxhash64(text) AS version", f"{TEXT_BYTES} AS text"
    )

    def compute_sketches(
        ids: pa.Array, versions: pa.Array, contents: pa.Array
    ) -> tuple:
        hashes = _shingle_hashes(contents, shingle_words)
        return ids, [
            *zip(
                cells(versions),
                map(len, hashes),
                map(xxh3_128_digest, hashes),
                forest.signatures(hashes),
            )
        ]

    schema = "doc_id bigint, sketch struct<version bigint, n_shingles bigint, digest binary, signature binary>"
    with workspace(docs.sparkSession, "near-duplicates") as save:
        row_sketches = map_slices(texts, compute_sketches, schema, _HASH_BATCH_BYTES)
        by_id = row_sketches.groupBy("doc_id").agg(
            *named(sketch="max(sketch)", n_rows="count(*)")
        )
        sketches = save(by_id.select("doc_id", "n_rows", "sketch.*"))
        by_set = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        shingle_sets = save(
            by_set.agg(
                *named(
                    doc_id="min(doc_id)",
                    signature="first(signature)",
                    holders="count(*)",
                )
            )
        )

        components = _group_similar_sets(
            shingle_sets, texts, shingle_words, forest, tiling, save
        )
        duplicate_sets = shingle_sets.filter("holders > 1").selectExpr(
            "digest", "doc_id AS original"
        )
        members = join_summary(
            sketches.drop("signature"), duplicate_sets, ["digest"], ["doc_id"], "left"
        )
        with_root = members.withColumn("vertex", coalesce("original", "doc_id")).join(
            components, "vertex", "left"
        )
        component_expr = "coalesce(root, vertex)"
        columns = (
            "doc_id",
            "n_shingles",
            f"{component_expr} AS component_id",
            f"doc_id = {component_expr} AS kept",
            "n_rows",
        )
        return materialize(with_root.selectExpr(*columns), "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Keep one row per document that ``near_duplicate_groups`` marks ``kept``, plus all rows with a null id.

    All columns are preserved.
    """
    groups = near_duplicate_groups(docs, shingle_words, forest)

    def filter_docs(condition: str, how: str) -> DataFrame:
        ids = broadcast_if_small(groups.filter(condition).select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_rows = filter_docs("NOT kept OR n_rows > 1", "anti")
    if groups.filter("kept AND n_rows > 1").isEmpty():
        return unique_rows
    duplicates_by_id = (
        filter_docs("kept AND n_rows > 1", "semi")
        .selectExpr("struct(*) AS row")
        .groupBy("row.doc_id")
    )
    deduplicated = duplicates_by_id.agg(
        expr("max_by(row, (xxhash64(row.text), to_json(row))) AS row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    word_hashes = hash_whitespace_tokens(cells(texts))
    return [
        sorted_distinct(hash_ngrams(words, max(1, min(shingle_words, len(words)))))
        for words in word_hashes
    ]


def _shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def _group_similar_sets(
    shingle_sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    forest: LshForestConfig,
    tiling: TilingConfig,
    save: Save,
) -> DataFrame:
    """Map each distinct set's document (``vertex``) to the ``root`` of its connected component, omitting the roots."""

    def compute_jaccard_margin(left_text: bytes, right_text: bytes) -> float:
        left = _shingles(left_text, shingle_words)
        right = _shingles(right_text, shingle_words)
        overlap = len(left & right)
        return 100 * overlap - forest.percent * (len(left) + len(right) - overlap)

    def build_token_sets(
        family: pa.Array, ids: pa.Array, roots: pa.Array, contents: pa.Array
    ) -> tuple:
        hashes = [
            shingles.view(np.int64)
            for shingles in _shingle_hashes(contents, shingle_words)
        ]
        return family, ids, roots, hashes, list(map(parity_bitmap, hashes))

    signatures = shingle_sets.select("doc_id", "signature")
    neighbours = save(forest.neighbours(shingle_sets))
    candidates = save(
        _filter_pairs_by_score(
            neighbours.filter("b IS NOT NULL"), signatures, forest.plausibility
        )
    )

    directed_pairs = candidates.selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, partner)", "score"
    )
    best_matches = directed_pairs.groupBy("doc_id").agg(
        max_by("partner", "score").alias("partner")
    )
    partners = save(union_all([best_matches, find_hubs(neighbours)]))
    texts_by_id = texts.join(
        broadcast_if_small(partners.select("doc_id")), "doc_id", "semi"
    ).groupBy("doc_id")
    candidate_texts = save(texts_by_id.agg(max_by("text", "version").alias("text")))

    initial_pairs = partners.selectExpr(
        "least(doc_id, partner) AS a", "greatest(doc_id, partner) AS b"
    ).filter("a != b")
    components = link_groups(
        save(
            _filter_pairs_by_score(
                initial_pairs.distinct(), candidate_texts, compute_jaccard_margin
            )
        )
    )

    members = candidate_texts.join(
        broadcast_if_small(_find_family_members(neighbours, components, save)), "doc_id"
    )
    schema = "family bigint, doc_id bigint, root bigint, tokens array<bigint>, bitmap array<bigint>"
    member_texts = members.select("family", "doc_id", "root", "text")
    member_sets = save(
        map_slices(member_texts, build_token_sets, schema, _HASH_BATCH_BYTES)
    )
    cross_component_pairs = (
        _join_pair_values(candidates, components, "left")
        .filter("coalesce(of_a, a) != coalesce(of_b, b)")
        .select("a", "b")
    )
    remaining_pairs = union_all(
        [
            cross_component_pairs,
            find_family_candidates(member_sets, forest.percent, tiling, save),
        ]
    ).distinct()
    unverified_pairs = save(
        _filter_pairs_by_score(
            remaining_pairs.join(initial_pairs, ["a", "b"], "anti"),
            signatures,
            forest.plausibility,
        )
    )
    if unverified_pairs.isEmpty():
        return components
    return link_groups(
        union_all(
            [
                components.toDF("a", "b"),
                save(
                    _filter_pairs_by_score(
                        unverified_pairs, candidate_texts, compute_jaccard_margin
                    )
                ),
            ]
        )
    )


def _find_family_members(
    neighbours: DataFrame, components: DataFrame, save: Save
) -> DataFrame:
    """Return the ``root`` and ``family`` of each ``doc_id`` in an oversized region.

    Only includes documents whose component shares an oversized region with another component.
    """
    region_members = neighbours.filter("region IS NOT NULL").join(
        components, expr("a = vertex"), "left"
    )
    with_root = region_members.selectExpr(
        "region", "a AS doc_id", "coalesce(root, a) AS root"
    )
    root_families = assign_families(
        with_root.select("region", "root"), save
    ).withColumnRenamed("member", "root")
    return save(
        join_summary(
            with_root.drop("region").distinct(), root_families, ["root"], ["doc_id"]
        )
    )


def _join_pair_values(
    pairs: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join an (id, value) table to both sides of each pair, adding the columns ``of_a`` and ``of_b``."""
    return pairs.join(values.toDF("a", "of_a"), "a", how).join(
        values.toDF("b", "of_b"), "b", how
    )


def _filter_pairs_by_score(
    pairs: DataFrame, values: DataFrame, score_fn: Callable[[bytes, bytes], float]
) -> DataFrame:
    """Apply ``score_fn`` to each pair's values and return the pairs with a non-negative ``score``."""
    pair_values = _join_pair_values(pairs, values).select("a", "b", "of_a", "of_b")
    scored = map_rows(
        pair_values,
        lambda a, b, left, right: [(a, b, score_fn(left, right))],
        "a bigint, b bigint, score double",
    )
    return scored.filter("score >= 0")
