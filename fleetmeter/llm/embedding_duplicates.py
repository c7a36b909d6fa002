"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated first. Candidate pairs are then retrieved through a pivot-permutation index, shuffled
by posting list, and verified by exact cosine similarity. Each task returns only a link count and one spanning link per
vector, never the pairs themselves.

A large cluster of near-duplicates produces long posting lists. Vectors within half the threshold angle of their
centroid are all linked to each other, so they form a *clique* whose links are counted without pairwise comparison. The
rest of a long list is compared in tiles of bounded size, after splitting it by the second shared pivot where that
reduces work.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, posexplode

from fleetmeter.functions.sql import named
from fleetmeter.llm.batches import cells, map_blocks, map_groups, map_rows
from fleetmeter.llm.clusters import find_component_roots, link_groups
from fleetmeter.llm.pivot_index import WHOLE_LIST, PivotIndex, normalize_vectors
from fleetmeter.llm.staging import Save, broadcast_if_small, materialize, workspace
from fleetmeter.operators.joins import join_summary, union_all, with_group_aggregates

log = logging.getLogger(__name__)

MIN_COSINE = 0.93

_IS_VALID_EMBEDDING = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)
_POSTING_LIST_KEYS = ["space", "pivot"]
_SUBLIST_KEYS = [*_POSTING_LIST_KEYS, "second"]
_ROUNDING_TOLERANCE = 1e-9
_VECTOR_BATCH_SIZE = 4096
_POSTINGS_PER_TASK = 100_000


def embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Assign each vector (``vec_id``, ``embedding``, ``label``) to a group of near-duplicates.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if the index retrieves them and their cosine similarity, in
    double precision, is at least ``min_cosine``. Identical vectors are always linked. ``n_links`` counts direct links,
    ``component_id`` is the minimum id in the connected component, and the vector with that id is ``kept``. The index is
    fitted on a sample within its configured limits and tuned to ``min_cosine``; a warning is logged if it misses its
    target ``recall``. Every vector is indexed.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null or non-finite
    element. Rows with the same id are deduplicated to the maximum valid vector. Rows with a null id are dropped. Other
    columns are ignored, and empty input returns no rows.
    """
    rows_by_id = embeddings.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    with workspace(embeddings.sparkSession, "embedding-duplicates") as save:
        vectors = save(
            rows_by_id.agg(
                expr(
                    f"max(IF({_IS_VALID_EMBEDDING}, struct(label, embedding), NULL)) AS point"
                )
            )
        )
        by_point = vectors.filter("point IS NOT NULL").groupBy("point")
        points = save(by_point.agg(*named(vertex="min(vec_id)", copies="count(*)")))

        links_df = save(_find_similarity_links(points, min_cosine, index, save))
        components = link_groups(links_df.selectExpr("vertex AS a", "reached AS b"))
        degrees = save(links_df.groupBy("vertex").agg(F.sum("links").alias("links")))

        members = join_summary(
            vectors, points.filter("copies > 1"), ["point"], ["vec_id"], "left"
        )
        vertex_mapping = members.selectExpr(
            "vec_id",
            "coalesce(vertex, vec_id) AS vertex",
            "coalesce(copies, 1) AS copies",
        )
        result = vertex_mapping.join(degrees, "vertex", "left").join(
            components, "vertex", "left"
        )
        component_expr = "coalesce(root, vertex)"
        link_count_expr = "copies - 1 + coalesce(links, 0) AS n_links"
        columns = (
            "vec_id",
            link_count_expr,
            f"{component_expr} AS component_id",
            f"vec_id = {component_expr} AS kept",
        )
        return materialize(result.selectExpr(*columns), "embedding-groups")


def _find_similarity_links(
    points: DataFrame, min_cosine: float, index: PivotIndex, save: Save
) -> DataFrame:
    """Return each linked ``vertex`` per clique or tile, with its ``links`` count and the minimum vertex ``reached``."""
    num_points = points.count()
    pivot_count = index.pivot_count(num_points)
    index, pivots = _fit_pivot_index(points, pivot_count, min_cosine, index)
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)

    def add_permutations(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns,
            list(
                index.permutations(
                    cells(batch["embedding"]), pivot_count, broadcast_pivots.value
                )
            ),
        ]

    space_expr = "xxhash64(point.label, size(point.embedding)) AS space"
    flattened_df = points.selectExpr(space_expr, "vertex", "copies", "point.embedding")
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*flattened_df.dtypes, ("permutation", "array<int>")]
    )
    indexed_df = save(
        map_blocks(flattened_df, add_permutations, schema, _VECTOR_BATCH_SIZE)
    )

    list_sizes = (
        indexed_df.selectExpr("space", "explode(permutation) AS pivot")
        .groupBy(*_POSTING_LIST_KEYS)
        .count()
    )
    long_lists = save(
        list_sizes.filter(f"count > {min(index.crowd_size, index.block_size)}")
    )
    cliques = _find_cliques(
        indexed_df, long_lists.filter(f"count > {index.crowd_size}"), min_cosine, save
    )
    members = indexed_df.join(cliques.select("vertex", "clique"), "vertex", "left")
    postings, num_added = _split_long_lists(
        members.withColumn("pivot", explode("permutation")), long_lists, index, save
    )
    tiles, num_replicated = _assign_tiles(postings, index.block_size, save)
    num_tasks = (
        num_points * index.nearest + num_added + num_replicated
    ) // _POSTINGS_PER_TASK
    schema = "vertex bigint, links bigint, reached bigint"
    tile_links = map_groups(
        tiles,
        [*_SUBLIST_KEYS, "low", "high"],
        partial(_compare_tile, index, min_cosine),
        schema,
        num_tasks,
    )
    return union_all([tile_links, cliques.withColumnRenamed("clique", "reached")])


def _fit_pivot_index(
    points: DataFrame, pivot_count: int, min_cosine: float, index: PivotIndex
) -> tuple[PivotIndex, np.ndarray | None]:
    """Return the tuned index and its pivots, fitted on a hash-based sample of points of the most common dimension."""
    dimension_counts = (
        points.groupBy(*named(length="size(point.embedding)"))
        .count()
        .filter("length > 1")
    )
    (most_common,) = dimension_counts.selectExpr("max((count, length))").first()
    if most_common is None:
        return index, None
    count, dimension = most_common
    sample_size = index.sample_size(pivot_count, dimension)
    hashed_df = points.selectExpr(
        "point.embedding", f"xxhash64(vertex, {index.seed}) AS draw"
    )
    oversampled_df = hashed_df.filter(
        f"size(embedding) = {dimension} AND pmod(draw, {count}L) < {2 * sample_size}"
    )
    rows = oversampled_df.orderBy("draw").limit(sample_size).toArrow()
    sample = normalize_vectors(cells(rows["embedding"].combine_chunks()))
    pivots = index.choose_pivots(sample, pivot_count, min_cosine)
    tuned_index, recall = index.tuned(sample, pivots, min_cosine)
    if recall < index.recall:
        log.warning(
            "%d nearest pivots find only %.0f%% of the pairs at the threshold",
            tuned_index.nearest,
            100 * recall,
        )
    return tuned_index, pivots


def _find_cliques(
    indexed_df: DataFrame, long_lists: DataFrame, min_cosine: float, save: Save
) -> DataFrame:
    """Group vectors by their longest posting list and form a clique from those close to each group's centroid.

    Returns each member ``vertex`` with its ``links`` count and ``clique`` id.
    """

    def normalize_row(
        vertex: int, copies: int, space: int, pivot: int, vector: np.ndarray
    ) -> list[tuple]:
        return [(vertex, copies, space, pivot, normalize_vectors([vector])[0])]

    def dot_product_sql(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, term) -> total + term)"

    postings = indexed_df.selectExpr("space", "vertex", "explode(permutation) AS pivot")
    if long_lists.isEmpty():
        return indexed_df.selectExpr(
            "vertex", "copies AS links", "vertex AS clique"
        ).limit(0)
    long_list_postings = postings.join(
        broadcast_if_small(long_lists), _POSTING_LIST_KEYS
    )
    longest_lists = long_list_postings.groupBy("vertex").agg(
        *named(pivot="max((count, pivot)).pivot")
    )
    schema = "vertex bigint, copies bigint, space bigint, pivot int, unit array<double>"
    candidates = indexed_df.join(longest_lists, "vertex").select(
        "vertex", "copies", *_POSTING_LIST_KEYS, "embedding"
    )
    unit_vectors = save(map_rows(candidates, normalize_row, schema))

    axis_sums = (
        unit_vectors.select(*_POSTING_LIST_KEYS, posexplode("unit"))
        .groupBy(*_POSTING_LIST_KEYS, "pos")
        .agg(*named(total="sum(col)"))
    )
    centroids = save(
        axis_sums.groupBy(*_POSTING_LIST_KEYS).agg(
            *named(centre="array_sort(collect_list((pos, total))).total")
        )
    )
    cosine_expr = f"try_divide({dot_product_sql('unit', 'centre')}, sqrt({dot_product_sql('centre', 'centre')}))"
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    near_centroid = join_summary(
        unit_vectors, centroids, _POSTING_LIST_KEYS, ["vertex"]
    ).filter(f"{cosine_expr} >= {half_angle_cosine}D")
    clique_members = save(near_centroid.drop("unit", "centre"))
    totals = with_group_aggregates(
        clique_members,
        _POSTING_LIST_KEYS,
        ["vertex"],
        total="sum(copies)",
        clique="min(vertex)",
    )
    return save(totals.selectExpr("vertex", "total - copies AS links", "clique"))


def _split_long_lists(
    postings: DataFrame, long_lists: DataFrame, index: PivotIndex, save: Save
) -> tuple[DataFrame, int]:
    """Split long posting lists by a ``second`` pivot, returning the postings and an estimate of how many were added.

    Candidate pairs share at least two pivots, so none are lost if each vector is replicated to one sublist for each of
    its greater pivots.
    """
    oversized_lists = long_lists.filter(
        f"count > {index.block_size * index.nearest // 2}"
    ).withColumnRenamed("count", "size")
    if index.min_shared < 2 or oversized_lists.isEmpty():
        return postings.withColumn("second", lit(WHOLE_LIST)), 0

    def tiling_cost_sql(size_col: str) -> str:
        return f"{size_col} * ceil({size_col} / {index.block_size})"

    greater_pivots = "filter(permutation, other -> other > pivot)"
    exploded_df = postings.join(
        broadcast_if_small(oversized_lists), _POSTING_LIST_KEYS
    ).selectExpr("*", f"explode({greater_pivots}) AS second")
    split_costs = (
        exploded_df.groupBy(*_SUBLIST_KEYS, "size")
        .count()
        .groupBy(*_POSTING_LIST_KEYS, "size")
        .agg(*named(work=f"sum({tiling_cost_sql('count')})"))
    )
    lists_to_split = save(
        split_costs.filter(f"work < {tiling_cost_sql('size')}").drop("size")
    )
    (num_added,) = lists_to_split.selectExpr("coalesce(sum(work), 0)").first()
    second_pivot_expr = (
        f"explode(IF(work IS NULL, array({WHOLE_LIST}), {greater_pivots})) AS second"
    )
    return (
        postings.join(
            broadcast_if_small(lists_to_split), _POSTING_LIST_KEYS, "left"
        ).selectExpr("* EXCEPT (work)", second_pivot_expr),
        num_added,
    )


def _assign_tiles(
    postings: DataFrame, block_size: int, save: Save
) -> tuple[DataFrame, int]:
    """Replicate each posting to its tiles (block pairs), returning the postings and an estimate of how many were added.

    The ``inner`` blocks hold a list's largest clique and are paired only with the ``outer`` ones, which hold the rest.
    """
    largest_clique = "max(IF(clique IS NULL, NULL, (count, clique)))"
    clique_sizes = (
        postings.groupBy(*_SUBLIST_KEYS, "clique").count().groupBy(*_SUBLIST_KEYS)
    )
    list_stats = clique_sizes.agg(
        *named(
            size="sum(count)",
            inside=f"coalesce({largest_clique}.count, 0)",
            leader=f"{largest_clique}.clique",
        )
    )
    block_count_exprs = (
        f"ceil(inside / {block_size}) AS inner",
        f"ceil((size - inside) / {block_size}) AS outer",
    )
    long_lists = save(
        list_stats.filter(f"size > {block_size}").selectExpr(
            *_SUBLIST_KEYS, "leader", *block_count_exprs
        )
    )
    (num_replicated,) = long_lists.selectExpr(
        f"coalesce(sum(outer * (outer + 2 * inner)), 0) * {block_size}"
    ).first()
    joined_df = postings.join(
        broadcast_if_small(long_lists), _SUBLIST_KEYS, "left"
    ).fillna({"inner": 0, "outer": 1})
    block_pairs = joined_df.selectExpr(
        "*",
        "IF(clique = leader, outer + pmod(xxhash64(vertex), inner), pmod(xxhash64(vertex), outer)) AS block",
        "explode(sequence(0, nullif(outer + IF(clique = leader, 0, inner), 0) - 1)) AS partner",
    )
    tile_key_exprs = "least(block, partner) AS low", "greatest(block, partner) AS high"
    posting_columns = (
        "vertex",
        "copies",
        "embedding",
        "permutation",
        "coalesce(clique, vertex) AS clique",
        "block",
    )
    return (
        block_pairs.selectExpr(*_SUBLIST_KEYS, *tile_key_exprs, *posting_columns),
        num_replicated,
    )


def _compare_tile(
    index: PivotIndex, min_cosine: float, key: tuple, rows: list[tuple]
) -> Iterator[tuple]:
    """Verify candidate pairs within one block or between two blocks. The lower vertex id of a pair is the query."""
    if len(rows) < 2:
        return
    _, pivot, second_pivot, low_block, high_block = key
    vertices, copies, vectors, permutations, cliques, blocks = map(np.array, zip(*rows))
    unit_vectors = normalize_vectors(vectors)
    pairs = []
    for query_block, member_block in {(low_block, high_block), (high_block, low_block)}:
        (queries,), (members,) = (blocks == query_block).nonzero(), (
            blocks == member_block
        ).nonzero()
        is_candidate = index.candidates(
            pivot, second_pivot, permutations[queries], permutations[members]
        )
        is_candidate &= (vertices[queries, None] < vertices[members]) & (
            cliques[queries, None] != cliques[members]
        )
        query_mask = is_candidate.any(axis=1)
        member_mask = is_candidate.any(axis=0)
        queries = queries[query_mask]
        members = members[member_mask]
        is_candidate = is_candidate[query_mask][:, member_mask]
        left, right = (
            is_candidate
            & (unit_vectors[queries] @ unit_vectors[members].T >= min_cosine)
        ).nonzero()
        pairs.append([queries[left], members[right]])
    src, dst = np.concatenate(pairs, axis=1)
    if len(src):
        link_counts = np.bincount(src, copies[dst], len(rows)) + np.bincount(
            dst, copies[src], len(rows)
        )
        linked, roots = find_component_roots(src, dst)
        yield from zip(
            vertices[linked].tolist(),
            link_counts[linked].astype(int).tolist(),
            vertices[roots].tolist(),
        )
