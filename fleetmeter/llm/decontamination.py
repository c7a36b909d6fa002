"""Detect benchmark items in training documents, including edited or paraphrased copies.

1. The benchmark's rare n-grams are used as seeds. Frequency is measured across items rather than documents, because a
   widely copied leak makes its own n-grams common in the corpus. Skip-grams are included because they still match
   after edits that leave no long run of words intact.
2. A scan joins every document to the seeds. Seeds from the same item on nearby diagonals identify a candidate passage.
   The candidate is pruned if too few of the item's words occur nearby for any alignment to reach the threshold.
3. Smith-Waterman alignment scores the passage against the item. If only one clause matches, the item's other clauses
   are aligned around it in any order. A *stock phrase* (boilerplate shared by many items) adds to the score but is
   never sufficient alone: enough item-specific words must also match.

The scan is a map-side hash join, so no text is shuffled. A benchmark too large for one broadcast is split into
shards, which are searched sequentially. Word comparison ignores case and punctuation.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, size
from xxhash import xxh3_64_digest

from fleetmeter.llm.alignment import MATCH, align_in_any_order, smith_waterman
from fleetmeter.llm.batches import map_rows
from fleetmeter.llm.staging import Save, broadcast_if_small, materialize, workspace
from fleetmeter.llm.tables import DOC_ID, TEXT, row_key, row_key_join_condition
from fleetmeter.llm.words import (
    HashSet,
    hash_skipgrams,
    hash_ngrams,
    hash_words,
    tokenize_words,
)

log = logging.getLogger(__name__)

_LEAK_SCHEMA = (
    "doc_id bigint, row_id bigint, row_hash bigint, item_id bigint, "
    "alignment_score int, similarity double, first_word int, end_word int, passage string"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Seeding parameters and scoring thresholds for leak detection.

    Attributes:
        seed_words: Seed length in words. A skip-gram seed has one word fewer on each side of its gap.
        max_items: Maximum number of distinct items an n-gram may occur in before it is too common to be a seed.
        min_seeds: Minimum number of seed hits for a candidate passage.
        drift: Maximum number of inserted or deleted words between two seeds of a passage.
        min_similarity: Fraction of an item's maximum score required for a leak.
        min_words: Minimum score for a leak, in matching words. Shorter items must match in full.
        sure_words: Score, in matching words, that counts as a leak regardless of item length.
        clause_words: Minimum score, in matching words, for a clause that may have been reordered.
        reordered_similarity: Fraction of an item's maximum score that reordered clauses must reach in total.
        shard_bytes: Bytes of benchmark text to index and broadcast at a time.
    """

    seed_words: int = 3
    max_items: int = 8
    min_seeds: int = 2
    drift: int = 12
    min_similarity: float = 0.4
    min_words: int = 8
    sure_words: int = 13
    clause_words: int = 5
    reordered_similarity: float = 0.5
    shard_bytes: int = 4 << 20

    def seeds(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a text's contiguous n-gram hashes followed by its skip-gram hashes."""
        skipgrams = hash_skipgrams(word_hashes, max(1, self.seed_words - 1))
        return np.concatenate([hash_ngrams(word_hashes, self.seed_words), skipgrams])

    def seed_starts(self, places: np.ndarray, num_words: int) -> np.ndarray:
        """Convert indices into the ``seeds`` of a text with ``num_words`` words to starting word offsets."""
        return places % max(1, num_words - self.seed_words + 1)

    def passing_score(self, item_length: int) -> float:
        """Return the minimum alignment score for an item of ``item_length`` words to count as leaked."""
        return MATCH * min(
            item_length,
            self.sure_words,
            max(self.min_words, self.min_similarity * item_length),
        )

    def reordered_passing_score(self, item_length: int) -> float:
        """Return the minimum score for the reordered clauses of an item of ``item_length`` words to count as a leak."""
        return max(
            self.passing_score(item_length),
            MATCH * self.reordered_similarity * item_length,
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per passage in ``docs`` (``doc_id``, ``text``) that matches an item (``item_id``, ``text``).

    Each row has both ids, the document's ``row_key``, the ``alignment_score``, the ``similarity`` (the score as a
    fraction of the maximum), and the ``passage`` with its word range ``[first_word, end_word)``. Null and empty texts
    never match. Items shorter than a seed never match either, and their count is logged. Ids may be null or duplicated:
    each document row is searched independently and in full, and identical benchmark rows are deduplicated. Other
    columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(expr(DOC_ID), *row_key(docs), expr(f"{TEXT} AS text"))
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"{TEXT} AS text"
    ).distinct()
    with workspace(docs.sparkSession, "seeds") as save:
        items, common_ngrams = _with_ngrams(items, search, save)
        total_bytes, num_too_short = items.selectExpr(
            "coalesce(sum(octet_length(text) + 8), 0)", "count_if(too_short)"
        ).first()
        if num_too_short:
            log.warning(
                "%d benchmark item(s) have fewer than %d words and cannot be found",
                num_too_short,
                search.seed_words,
            )
        num_shards = max(1, math.ceil(total_bytes / search.shard_bytes))
        shard_leaks = (
            _search_shard(
                texts,
                items.filter(f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}"),
                common_ngrams,
                search,
            )
            for shard in range(num_shards)
        )
        return reduce(DataFrame.unionByName, shard_leaks)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match for each row of ``docs``.

    The best match has the highest similarity, with ties broken by lowest ``item_id`` and then earliest position. Clean
    documents have similarity 0 and a null item id and word range.
    """
    best_match = expr(
        "min_by(struct(item_id, similarity, first_word, end_word), (-similarity, item_id, first_word))"
    )
    leaks_by_row = find_leaks(docs, benchmark, search).groupBy("row_id", "row_hash")
    leak_summary = leaks_by_row.agg(
        size(collect_set("item_id")).alias("n_items"), best_match.alias("best")
    )
    joined_df = docs.select(expr(DOC_ID), *row_key(docs)).join(
        leak_summary, ["row_id", "row_hash"], "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.similarity, 0) AS similarity",
        "best.first_word",
        "best.end_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_leaks`` match, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        find_leaks(docs, benchmark, search).select("row_id", "row_hash")
    )
    return docs.join(
        contaminated_keys, row_key_join_condition(docs, contaminated_keys), "anti"
    )


class _ItemIndex:
    """Inverted index for one benchmark shard, mapping each seed to its items and its first position in each."""

    def __init__(
        self,
        items: list[tuple[int, str]],
        search: LeakSearchConfig,
        common_ngrams: Sequence[int] = (),
    ) -> None:
        self.search = search
        self.item_ids = [item_id for item_id, _ in items]
        self.item_words = [hash_words(tokenize_words(text)) for _, text in items]
        common_set = HashSet(np.array(common_ngrams, np.int64).view(np.uint64))
        self.in_stock_phrase = [
            _stock_phrase_mask(words, common_set, search) for words in self.item_words
        ]
        item_seeds = [
            _select_initial_seeds(words, common_set, search)
            for words in self.item_words
        ]
        hashes = np.concatenate(
            [np.empty(0, np.uint64), *(ngrams for ngrams, _ in item_seeds)]
        )
        self.ngrams = HashSet(hashes)
        self.ngram_counts = np.array([len(ngrams) for ngrams, _ in item_seeds], int)
        self.fewest_seeds = self.ngram_counts[self.ngram_counts > 0].min(
            initial=search.min_seeds
        )
        order = np.argsort(hashes, kind="stable")
        self.posted_ngram = self.ngrams.hashes.searchsorted(hashes[order])
        self.posted_item = np.repeat(np.arange(len(items)), self.ngram_counts)[order]
        self.posted_position = np.concatenate(
            [np.empty(0, int), *(positions for _, positions in item_seeds)]
        )[order]

    def leaks_in(self, text: str) -> Iterator[tuple]:
        """Yield the item id, score, similarity, first word, end word and text of each leaked passage."""
        words = tokenize_words(text)
        hashes = hash_words(words)
        matches, clause_matches = set(), set()
        for item, start, end in self._passages(hashes):
            if not self._could_pass(item, hashes, start, end):
                continue
            score, match_start, match_end = smith_waterman(
                self.item_words[item], hashes[start:end]
            )
            if score >= self.search.passing_score(len(self.item_words[item])):
                matches.add((item, score, start + match_start, start + match_end))
            elif score >= MATCH * self.search.clause_words:
                clause_matches.add((item, start + match_start, start + match_end))
        for item, score, match_start, match_end in sorted(
            matches.union(self._reordered(hashes, clause_matches))
        ):
            if self._has_own_words(item, hashes[match_start:match_end]):
                similarity = score / (MATCH * len(self.item_words[item]))
                yield self.item_ids[
                    item
                ], score, similarity, match_start, match_end, b" ".join(
                    words[match_start:match_end]
                ).decode()

    def _has_own_words(self, item: int, passage: np.ndarray) -> bool:
        """Check whether a passage contains enough of an item's words outside its stock phrases.

        If the item consists entirely of stock phrases, all of its words must be present.
        """
        words = self.item_words[item]
        stock_mask = self.in_stock_phrase[item]
        if not stock_mask.any():
            return True
        passage_counts, stock_counts, specific_counts = (
            Counter(hashes.tolist())
            for hashes in (passage, words[stock_mask], words[~stock_mask])
        )
        if not specific_counts:
            return stock_counts <= passage_counts
        return MATCH * (
            (passage_counts - stock_counts) & specific_counts
        ).total() >= self.search.passing_score(specific_counts.total())

    def _could_pass(
        self, item: int, word_hashes: np.ndarray, start: int, end: int
    ) -> bool:
        """Check whether a span could reach the score threshold if every shared word matched.

        Also checks the wider window around the span in which reordered clauses may occur.
        """
        search = self.search
        words = self.item_words[item].tolist()

        def score_upper_bound(margin: int) -> int:
            window_words = set(
                word_hashes[max(0, start - margin) : end + margin].tolist()
            )
            return MATCH * sum(word in window_words for word in words)

        if score_upper_bound(0) >= search.passing_score(len(words)):
            return True
        return score_upper_bound(
            len(words) + search.drift
        ) >= search.reordered_passing_score(len(words))

    def _reordered(
        self, word_hashes: np.ndarray, clause_matches: set[tuple[int, int, int]]
    ) -> Iterator[tuple]:
        """Align in any order around each matching clause, yielding the item, score and span of each passing match."""
        search, searched_until = self.search, {}
        for item, clause_start, clause_end in sorted(clause_matches):
            if clause_end <= searched_until.get(item, 0):
                continue
            words = self.item_words[item]
            start = max(0, clause_start - len(words) - search.drift)
            end = clause_end + len(words) + search.drift
            alignment = align_in_any_order(
                words, word_hashes[start:end], MATCH * search.clause_words
            )
            searched_until[item] = start + alignment.end
            if alignment.score >= search.reordered_passing_score(len(words)):
                yield item, alignment.score, start + alignment.start, start + alignment.end

    def _passages(self, word_hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the item and word span of each candidate passage with enough seed hits on nearby diagonals."""
        hits, ngrams = self.ngrams.find(self.search.seeds(word_hashes))
        if len(hits) < self.fewest_seeds:
            return
        positions = self.search.seed_starts(hits, len(word_hashes))
        first_posting = self.posted_ngram.searchsorted(ngrams)
        counts = self.posted_ngram.searchsorted(ngrams, "right") - first_posting
        postings = np.repeat(first_posting, counts) + _concat_aranges(counts)
        diagonals = np.repeat(positions, counts) - self.posted_position[postings]
        drift, chains = self.search.drift, []
        for item, diagonal in sorted(
            zip(self.posted_item[postings].tolist(), diagonals.tolist())
        ):
            if (
                chains
                and chains[-1][0] == item
                and diagonal - chains[-1][1][-1] <= drift
            ):
                chains[-1][1].append(diagonal)
            else:
                chains.append((item, [diagonal]))
        for item, chain in chains:
            if len(chain) >= min(self.search.min_seeds, self.ngram_counts[item]):
                yield item, max(0, chain[0] - drift), chain[-1] + len(
                    self.item_words[item]
                ) + drift


def _with_ngrams(
    items: DataFrame, search: LeakSearchConfig, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Return the items with their distinct ``ngrams``, and a table of each ``ngram`` common across the benchmark."""

    def extract_ngrams(item_id: int, text: str) -> list[tuple]:
        words = hash_words(tokenize_words(text))
        ngrams = np.unique(search.seeds(words)).view(np.int64)
        return [
            (
                item_id,
                text,
                xxh3_64_digest(words),
                ngrams,
                0 < len(words) < search.seed_words,
            )
        ]

    schema = "item_id bigint, text string, wording binary, ngrams array<bigint>, too_short boolean"
    items_with_ngrams = save(map_rows(items, extract_ngrams, schema))
    ngram_frequencies = (
        items_with_ngrams.selectExpr("wording", "explode(ngrams) AS ngram")
        .distinct()
        .groupBy("ngram")
        .count()
    )
    return items_with_ngrams, save(
        ngram_frequencies.filter(f"count > {search.max_items}").select("ngram")
    )


def _search_shard(
    texts: DataFrame,
    items: DataFrame,
    common_ngrams: DataFrame,
    search: LeakSearchConfig,
) -> DataFrame:
    shard_common_ngrams = common_ngrams.join(
        items.selectExpr("explode(ngrams) AS ngram").distinct(), "ngram", "semi"
    )
    index = _ItemIndex(
        items.select("item_id", "text").collect(),
        search,
        [ngram for (ngram,) in shard_common_ngrams.collect()],
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_document(
        doc_id: int, row_id: int, row_hash: int, text: str
    ) -> Iterator[tuple]:
        return (
            (doc_id, row_id, row_hash, *leak)
            for leak in broadcast_index.value.leaks_in(text)
        )

    leaks_df = materialize(map_rows(texts, search_document, _LEAK_SCHEMA), "leaks")
    broadcast_index.destroy()
    return leaks_df


def _select_initial_seeds(
    words: np.ndarray, common_ngrams: HashSet, search: LeakSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return an item's rare n-grams and their starting word offsets.

    An item with no rare n-grams falls back to a few common ones so that a full copy can still be detected.
    """
    unique_seeds, first_indices = np.unique(search.seeds(words), return_index=True)
    rare_indices = np.delete(
        np.arange(len(unique_seeds)), common_ngrams.find(unique_seeds)[0]
    )
    selected = rare_indices if len(rare_indices) else slice(search.min_seeds)
    return unique_seeds[selected], search.seed_starts(
        first_indices[selected], len(words)
    )


def _stock_phrase_mask(
    words: np.ndarray, common_ngrams: HashSet, search: LeakSearchConfig
) -> np.ndarray:
    """Return a boolean mask of the item's words that fall in a clause consisting only of common n-grams."""
    starts, _ = common_ngrams.find(hash_ngrams(words, search.seed_words))
    mask = np.zeros(len(words), bool)
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
        if len(run) > max(0, search.clause_words - search.seed_words):
            mask[run[0] : run[-1] + search.seed_words] = True
    return mask


def _concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
