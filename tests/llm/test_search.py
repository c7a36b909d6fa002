"""Test BM25 top-k search against exhaustive scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm import queries, queries_sql
from fleetmeter.llm.max_score import TopKHits, search_shard
from fleetmeter.llm.postings import (
    POSTING_LIST_SCHEMA,
    PostingLists,
    build_posting_lists,
    split_terms,
    extract_terms,
)
from fleetmeter.llm.search import Bm25, SearchIndex, build_search_index, search
from tests.builders import create_df, values
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    nothing_broadcast,
    with_clashing_columns,
)


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_search(docs: list[tuple], query: str, k: int) -> list[tuple]:
    """Return (rank, doc_id, score) for the top-k matching documents."""
    doc_tfs = [
        (doc_id, tf)
        for doc_id, text in docs
        if doc_id is not None and (tf := Counter(reference_tokenize(text)))
    ]
    n_docs = len(doc_tfs)
    n_terms = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(t for _, tf in doc_tfs for t in tf)
    weights = [
        (term, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))))
        for term in reference_tokenize(query)
    ]

    def score(tf: Counter) -> int:
        length_norm = 25 + 75 * tf.total() * n_docs // n_terms
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term, weight in weights
        )

    top_k = sorted((-score(tf), doc_id) for doc_id, tf in doc_tfs)[:k]
    return [
        (rank, doc_id, -neg_score)
        for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        if neg_score
    ]


def skewed_text(rng: random.Random, max_words: int) -> str:
    return " ".join(
        f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, max_words))
    )


def build_single_shard(
    texts: list[str], block_size: int
) -> tuple[PostingLists, dict[str, int], Bm25]:
    terms, lengths = split_terms(pa.array(texts))
    bm25 = Bm25(int(np.count_nonzero(lengths)), int(lengths.sum()), 8, 75)
    columns = [field.split()[0] for field in POSTING_LIST_SCHEMA.split(", ")]
    batch = pa.record_batch(
        build_posting_lists(terms, lengths, bm25.impacts(lengths), block_size), columns
    )
    return (
        PostingLists(batch, bm25.impacts(lengths)),
        {t: n for n, t in enumerate(batch["term"].to_pylist())},
        bm25,
    )


def items(spark, rows):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", rows))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.text("aZ9 _-\n\x00É\xa0\x85", max_size=20), st.text(max_size=20)),
        max_size=5,
    )
)
def test_documents_and_queries_are_tokenized_identically(texts):
    terms, lengths = split_terms(pa.array(texts, pa.string()))
    expected = [reference_tokenize(text) for text in texts]
    assert (terms.to_pylist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert [
        [term.decode() for term in extract_terms(text.encode())] for text in texts
    ] == expected


@pytest.mark.parametrize(("block_size", "k"), [(1, 1), (4, 3), (64, 10), (64, 5000)])
def test_shard_top_k_matches_exhaustive_scoring(block_size, k):
    rng = random.Random(k)
    texts = (
        [skewed_text(rng, 30) for _ in range(2000)]
        + ["w1 w2 w7"] * 700
        + ["w3 " * 20_000, ""]
    )
    ids = np.array(rng.sample(range(-5000, 5000), len(texts)))
    doc_freq = Counter(term for text in texts for term in set(text.split()))
    for query in ["w1 w2 w7", "w3", *(skewed_text(rng, 12) for _ in range(8))]:
        postings, term_ids, bm25 = build_single_shard(texts, block_size)
        query_tf, top_k = Counter(
            term for term in query.split() if term in term_ids
        ), TopKHits(k)
        weights = [
            n * int(1000 * math.log((2 * bm25.documents + 2) / (2 * doc_freq[t] + 1)))
            for t, n in query_tf.items()
        ]
        search_shard(
            postings,
            ids,
            np.array([term_ids[term] for term in query_tf], int),
            np.array(weights, int),
            top_k,
        )
        assert sorted(top_k.hits()) == sorted(
            hit[1:] for hit in reference_search(list(zip(ids, texts)), query, k)
        )


def test_block_max_prunes_candidates_that_pass_global_bound():
    texts = [
        "rare common common common",
        *["common pad pad pad"] * 9998,
        "rare common pad pad",
    ]
    (postings, term_ids, _), top_k = build_single_shard(texts, 16), TopKHits(1)
    search_shard(
        postings,
        np.arange(len(texts)),
        np.array([term_ids["rare"], term_ids["common"]]),
        np.array([9, 1]),
        top_k,
    )
    assert [doc_id for doc_id, _ in top_k.hits()] == [0]
    # Only the "rare" posting list and the first window of the "common" list are decompressed.
    # The "common" block covering the last candidate stays compressed.
    assert postings.decompressed.sum() == 1 + 256 // 16


def test_ranking_is_unaffected_by_sharding_query_blocks_and_edge_cases(spark, tmp_path):
    rng = random.Random(3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    docs = [(doc_id, skewed_text(rng, 40)) for doc_id in range(400)] + [
        (900 - n, "W1, w2-É") for n in range(200)
    ]
    docs += [
        docs[0],
        (None, "w1 only"),
        (1000, None),
        (1001, ""),
        (1002, "?!"),
        (2**62 + 1, "w5 " * 300_000 + "last"),
    ]
    query_texts = {item_id: skewed_text(rng, 10) for item_id in range(15)} | {
        None: "É w1 w1",
        20: "last",
        21: docs[0][1],
    }
    rows = [
        *query_texts.items(),
        (20, "last"),
        (22, "w2"),
        (22, "w9"),
        (23, None),
        (24, ""),
        (25, "only é"),
    ]
    build_search_index(
        documents(session, docs), str(tmp_path), shard_bytes=2000, block_size=4
    )
    with nothing_broadcast(session):
        hits = values(
            search(
                SearchIndex.load(session, str(tmp_path)),
                items(session, rows),
                k=4,
                block_terms=30,
            )
        )
    expected = [
        (item_id, *hit)
        for item_id, text in (query_texts | {22: "w2 w9"}).items()
        for hit in reference_search(docs, text, 4)
    ]
    assert Counter(hits) == Counter(expected)


def test_empty_inputs_return_no_hits(spark):
    for docs, query_rows in (([], [(1, "word")]), ([(1, "word")], [])):
        hits = search(
            build_search_index(documents(spark, docs)), items(spark, query_rows)
        )
        assert hits.columns == ["item_id", "rank", "doc_id", "score"] and hits.isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, queries_sql.BENCHMARK_SEARCH)
    assert_same_rows(queries.benchmark_search(spark, data_dir).toArrow(), expected)
