"""Exact top-k BM25 retrieval for batches of queries.

The index is sharded by document within the input partitions, so no text is shuffled, and a term that occurs in every
document is spread across all shards. A search selects the posting lists of the query terms and shuffles them, still
compressed, by shard. Each task runs Block-Max MaxScore on its shards sequentially and reuses its top-k heaps, so later
shards start with a pruning threshold. The heaps of all tasks are then merged. Neither queries nor posting lists are
collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.sql import assign, named
from fleetmeter.llm.batches import make_arrow_udf, map_rows
from fleetmeter.llm.max_score import TopKHits, search_shard
from fleetmeter.llm.postings import (
    POSTING_LIST_SCHEMA,
    Impacts,
    PostingLists,
    build_posting_lists,
    split_terms,
    extract_terms,
)
from fleetmeter.llm.staging import Save, broadcast_if_small, materialize, workspace
from fleetmeter.llm.tables import TEXT, select_id_and_text
from fleetmeter.operators.joins import union_all
from fleetmeter.session import new_scratch_dir

# Each shard has one row per term, plus one row with a null term that stores its document ids and lengths.
_SHARD_SCHEMA = f"shard bigint, {POSTING_LIST_SCHEMA}, doc_ids array<bigint>, doc_lengths array<bigint>"
_HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"
_DOCUMENT_BYTES = 16
_SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so that scores and ties do not depend on summation order.

    Attributes:
        documents: Number of documents with at least one term.
        terms: Total number of term occurrences in those documents.
        k1_tenths: Term frequency saturation parameter k1, in tenths.
        b_percent: Document length normalisation parameter b, as a percentage.
    """

    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq_expr: str) -> str:
        """Return a SQL expression for a term's inverse document frequency, in thousandths."""
        return (
            f"floor(1000 * ln({2 * self.documents + 2}D / (2 * {doc_freq_expr} + 1)))"
        )

    def impacts(self, doc_lengths: np.ndarray) -> Impacts:
        """Return a function that maps these documents' postings to saturated term frequencies, in millionths."""
        unique_lengths, inverse_indices = np.unique(doc_lengths, return_inverse=True)
        relative_lengths = [
            self.b_percent * length * self.documents // self.terms
            for length in unique_lengths.tolist()
        ]
        norms = (
            self.k1_tenths
            * (100 - self.b_percent + np.array(relative_lengths, np.int64))[
                inverse_indices
            ]
        )

        def compute_impacts(
            doc_indices: np.ndarray, frequencies: np.ndarray
        ) -> np.ndarray:
            scaled_freqs = np.multiply(frequencies, 1000, dtype=np.int64)
            return 1_000_000 * scaled_freqs // (scaled_freqs + norms[doc_indices])

        return compute_impacts


@dataclass(frozen=True)
class SearchIndex:
    """A persisted inverted index over all terms of all documents."""

    shards: DataFrame
    scoring: Bm25

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load an index written by ``build_search_index``."""
        scoring = Bm25(**spark.read.parquet(f"{path}/scoring").first().asDict())
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), scoring)


def build_search_index(
    docs: DataFrame,
    path: str | None = None,
    k1_tenths: int = 8,
    b_percent: int = 75,
    shard_bytes: int = 16 << 20,
    block_size: int = 64,
) -> SearchIndex:
    """Index the whole ``text`` of all ``docs`` in a new folder, by default under ``spark.checkpoint.dir``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A null or empty text has
    none and does not count, nor does a row without a ``doc_id``. Rows that share an id are separate documents. A shard
    holds about ``shard_bytes`` of text, or one longer text; neither that nor ``block_size`` changes any result. Other
    columns are not read, and an empty table gives an index that finds nothing.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100 or min(shard_bytes, block_size) < 1:
        raise ValueError(
            "k1_tenths must not be negative, b_percent must be from 0 to 100, and sizes must be positive"
        )
    spark = docs.sparkSession
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    path = path or new_scratch_dir(spark, "search-index")
    doc_length_udf = make_arrow_udf(
        spark, lambda column: split_terms(column)[1], "bigint"
    )
    stats_cols = named(documents="count_if(n > 0)", terms="coalesce(sum(n), 0)")
    param_cols = named(k1_tenths=str(k1_tenths), b_percent=str(b_percent))
    texts.select(doc_length_udf("text").alias("n")).agg(
        *stats_cols, *param_cols
    ).write.parquet(f"{path}/scoring")
    scoring = Bm25(**spark.read.parquet(f"{path}/scoring").first().asDict())

    # Row ids are unique across the table, so the id of a shard's first row serves as the shard id.
    texts_with_ids = assign(texts, row="monotonically_increasing_id()")
    index_fn = partial(
        _index_partition,
        scoring=scoring,
        shard_bytes=shard_bytes,
        block_size=block_size,
    )
    texts_with_ids.mapInArrow(index_fn, _SHARD_SCHEMA).write.parquet(
        f"{path}/shards", compression="zstd"
    )
    return SearchIndex(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), scoring
    )


def search(
    index: SearchIndex, queries: DataFrame, k: int = 10, block_terms: int = 100_000
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each of the ``queries`` (``item_id``, ``text``).

    The output has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``; ties are broken by ascending ``doc_id``.
    Each term is weighted by its frequency in the query. A query with a null or empty text, or with no indexed term,
    produces no rows. Input rows are deduplicated, and distinct texts with the same id, which may be null, are combined
    into one query. Texts are never truncated. Other columns are not read, and empty input produces no rows.

    Queries are hash-partitioned into blocks of about ``block_terms`` terms. A task keeps one block and one shard in
    memory at a time.
    """
    if k < 1 or block_terms < 1:
        raise ValueError(
            f"k and block_terms must be positive, got {k} and {block_terms}"
        )
    spark = queries.sparkSession
    with workspace(spark, "search") as save:
        query_ids, query_terms, num_blocks = _query_terms(queries, block_terms, save)
        vocabulary = broadcast_if_small(
            query_terms.select("term"), "octet_length(term) DIV 8"
        )
        postings = save(index.shards.join(vocabulary, "term", "semi"))
        weights = (
            postings.groupBy("term")
            .agg(*named(weight=index.scoring.weight("sum(df)")))
            .filter("weight > 0")
        )
        weighted_terms = broadcast_if_small(
            save(query_terms.join(weights, "term")),
            "2 * size(askers) + octet_length(term) DIV 8",
        )
        doc_metadata = index.shards.filter("term IS NULL").selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )

        search_input = union_all(
            [postings.join(weighted_terms, "term"), doc_metadata]
        ).drop("term", "df")
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            doc_metadata.count() // _SHARDS_PER_TASK,
        )
        partitioned = search_input.repartition(
            num_partitions, "block", "shard"
        ).sortWithinPartitions("block", "shard", "weight")
        hits = partitioned.mapInArrow(
            partial(_search_partition, scoring=index.scoring, k=k), _HIT_SCHEMA
        )
        ranked_hits = assign(
            hits,
            rank="row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)",
        )
        top_hits = ranked_hits.filter(f"rank <= {k}").join(query_ids, "query")
        return materialize(
            top_hits.select("item_id", "rank", "doc_id", "score"), "hits"
        )


def _query_terms(
    queries: DataFrame, block_terms: int, save: Save
) -> tuple[DataFrame, DataFrame, int]:
    """Return each item's ``query`` id, the queries (``askers``) per ``block`` and ``term``, and the block count."""

    def tokenize_query(query_id: int, text: str) -> Iterator[tuple]:
        return ((query_id, term.decode()) for term in extract_terms(text.encode()))

    items = queries.selectExpr(
        "CAST(item_id AS bigint) AS given_id", f"{TEXT} AS text"
    ).distinct()
    query_ids = save(
        assign(
            items.selectExpr("given_id AS item_id").distinct(),
            query="monotonically_increasing_id()",
        )
    )
    texts = items.join(
        query_ids, items["given_id"].eqNullSafe(query_ids["item_id"])
    ).select("query", "text")
    term_counts = save(
        map_rows(texts, tokenize_query, "query bigint, term string")
        .groupBy("query", "term")
        .count()
    )
    num_blocks = max(1, math.ceil(term_counts.count() / block_terms))
    grouped_terms = term_counts.groupBy(
        *named(block=f"pmod(xxhash64(query), {num_blocks})"), "term"
    )
    return (
        query_ids,
        save(
            grouped_terms.agg(
                *named(askers="collect_list(struct(query, count AS repeats))")
            )
        ),
        num_blocks,
    )


def _index_partition(
    batches: Iterator[pa.RecordBatch], scoring: Bm25, shard_bytes: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches, shard_bytes):
        terms, doc_lengths = split_terms(shard["text"])
        if len(terms):
            posting_cols = build_posting_lists(
                terms, doc_lengths, scoring.impacts(doc_lengths), block_size
            )
            doc_cols = [
                pa.array([values], pa.list_(pa.int64()))
                for values in (shard["doc_id"].to_numpy(), doc_lengths)
            ]
            yield _build_shard_batch(
                shard["row"][0],
                posting_cols,
                [pa.nulls(len(posting_cols[0]), column.type) for column in doc_cols],
            )
            yield _build_shard_batch(
                shard["row"][0],
                [pa.nulls(1, column.type) for column in posting_cols],
                doc_cols,
            )


def _shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_shard_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        byte_offset = 0
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                + _DOCUMENT_BYTES
            )
            yield from _split_key_runs(
                batch, (byte_offset + sizes.cumsum() - sizes) // shard_bytes
            )
            byte_offset += sizes.sum()

    return (shard for _, shard in _merge_adjacent_runs(iter_shard_slices()))


def _build_shard_batch(
    shard_id: pa.Scalar, posting_cols: list[pa.Array], doc_cols: list[pa.Array]
) -> pa.RecordBatch:
    column_names = [field.split()[0] for field in _SHARD_SCHEMA.split(", ")]
    return pa.record_batch(
        [pa.repeat(shard_id, len(posting_cols[0])), *posting_cols, *doc_cols],
        column_names,
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], scoring: Bm25, k: int
) -> Iterator[pa.RecordBatch]:
    runs = (
        run
        for batch in batches
        for run in _split_key_runs(
            batch, batch["block"].to_numpy(), batch["shard"].to_numpy()
        )
    )
    for _, shards in groupby(_merge_adjacent_runs(runs), lambda shard: shard[0][0]):
        heaps = defaultdict(partial(TopKHits, k))
        for _, rows in shards:
            if rows.num_rows > 1:
                _search_rows(rows, scoring, heaps)
        if hits := [
            (query_id, *hit) for query_id, heap in heaps.items() for hit in heap.hits()
        ]:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*hits)],
                ["query", "doc_id", "score"],
            )


def _search_rows(
    rows: pa.RecordBatch, scoring: Bm25, heaps: dict[int, TopKHits]
) -> None:
    """Search one shard for one block of queries. The document metadata row has a null weight, so it sorts first."""
    doc_ids, doc_lengths = (
        rows[name][0].values.to_numpy() for name in ("doc_ids", "doc_lengths")
    )
    postings = PostingLists(rows[1:], scoring.impacts(doc_lengths))
    term_queries = rows["askers"][1:]
    term_indices = np.repeat(
        np.arange(len(term_queries)), term_queries.value_lengths().to_numpy()
    )
    query_ids, query_term_freqs = (
        column.to_numpy() for column in term_queries.flatten().flatten()
    )
    weights = rows["weight"][1:].to_numpy()[term_indices] * query_term_freqs
    order = np.argsort(query_ids)
    for indices in np.split(order, np.flatnonzero(np.diff(query_ids[order])) + 1):
        search_shard(
            postings,
            doc_ids,
            term_indices[indices],
            weights[indices],
            heaps[int(query_ids[indices[0]])],
        )


def _split_key_runs(
    batch: pa.RecordBatch, *keys: np.ndarray
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(keys, rows)`` for each run of consecutive rows with equal keys."""
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    for start, end in pairwise(
        [0, *boundaries, batch.num_rows] if batch.num_rows else []
    ):
        yield tuple(key[start] for key in keys), batch[start:end]


def _merge_adjacent_runs(
    runs: Iterator[tuple[tuple, pa.RecordBatch]],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Concatenate adjacent runs with the same key that were split across batch boundaries."""
    return (
        (key, pa.concat_batches([rows for _, rows in group]))
        for key, group in groupby(runs, lambda run: run[0])
    )
