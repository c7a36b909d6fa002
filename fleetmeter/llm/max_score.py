"""Block-Max MaxScore: exact top-k retrieval within a shard that skips scoring most documents.

See Turtle and Flood, "Query evaluation: strategies and optimizations" (1995), and Chakrabarti, Chaudhuri and Ganti,
"Interval-based pruning for top-k processing over compressed lists" (2011). Documents are processed in windows so that
each step is vectorized.
"""

import heapq

import numpy as np

from fleetmeter.llm.postings import PostingLists

# Until the top-k heap is full, start with small windows to establish a pruning threshold early.
_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH = 8


class TopKHits:
    """The top ``k`` documents seen so far, ranked by score and then by lowest id. Scores must be positive."""

    def __init__(self, k: int) -> None:
        self.k, self._heap = k, []

    @property
    def is_full(self) -> bool:
        """Whether the heap holds ``k`` hits."""
        return len(self._heap) == self.k

    @property
    def threshold(self) -> int:
        """Minimum score that can enter the top k. Inclusive, since a tie can win with a lower id."""
        return self._heap[0][0] if self.is_full else 1

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a batch of scored documents into the top k."""
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        for score, doc_id in zip(
            scores[top_indices].tolist(), doc_ids[top_indices].tolist()
        ):
            (heapq.heappushpop if self.is_full else heapq.heappush)(
                self._heap, (score, -doc_id)
            )

    def hits(self) -> list[tuple[int, int]]:
        """Return the ``(doc_id, score)`` pairs in arbitrary order."""
        return [(-negated_id, score) for score, negated_id in self._heap]


def search_shard(
    postings: PostingLists,
    doc_ids: np.ndarray,
    list_ids: np.ndarray,
    weights: np.ndarray,
    top_k: TopKHits,
) -> None:
    """Update ``top_k`` with the shard's documents, scored on the posting lists ``list_ids`` with their ``weights``.

    Lists are sorted by their maximum score contribution. The leading lists whose combined upper bound is below the
    threshold are *non-essential*: only documents in the remaining lists are candidates.
    """
    order = np.argsort(weights * postings.maxima[list_ids])
    list_ids = list_ids[order]
    weights = weights[order]
    cumulative_bounds = np.cumsum(weights * postings.maxima[list_ids])
    start = 0
    window_size = _INITIAL_WINDOW_SIZE * (_WINDOW_GROWTH**2 if top_k.is_full else 1)
    while start < len(doc_ids) and (
        split := cumulative_bounds.searchsorted(top_k.threshold)
    ) < len(list_ids):
        end = min(start + window_size, len(doc_ids))
        docs, impacts, counts = postings.scan(list_ids[split:], start, end)
        partial_scores = np.zeros(end - start, np.int64)
        np.add.at(
            partial_scores, docs - start, impacts * np.repeat(weights[split:], counts)
        )
        (candidates,) = np.nonzero(
            partial_scores
            >= top_k.threshold - (cumulative_bounds[split - 1] if split else 0)
        )
        non_essential = list(zip(list_ids[:split].tolist(), weights[:split].tolist()))
        docs, scores = _score_non_essential_lists(
            postings,
            non_essential,
            start + candidates,
            partial_scores[candidates],
            top_k.threshold,
        )
        top_k.offer(scores, doc_ids[docs])
        start = end
        window_size = window_size * _WINDOW_GROWTH


def _score_non_essential_lists(
    postings: PostingLists,
    non_essential: list[tuple[int, int]],
    docs: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Add the non-essential lists' scores and return the candidates that reach the threshold, with their totals.

    Each list initially contributes its block maxima as an upper bound. The bounds are then replaced by exact scores
    one list at a time, largest maximum contribution first, pruning candidates that fall below the threshold.
    """
    bounds = scores + sum(
        weight * postings.ceilings(list_id, docs)
        for list_id, weight in non_essential
        if len(docs)
    )
    for list_id, weight in reversed(non_essential):
        docs, bounds = docs[bounds >= threshold], bounds[bounds >= threshold]
        if not len(docs):
            break
        bounds -= weight * (
            postings.ceilings(list_id, docs) - postings.probe(list_id, docs)
        )
    return docs[bounds >= threshold], bounds[bounds >= threshold]
