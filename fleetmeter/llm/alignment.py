"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP, MOVE = 2, -1, -1, -2


class Alignment(NamedTuple):
    """The best alignment score and the matching word range ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by the earliest end position.

    Only one row of the scoring matrix is kept in memory. Each cell is encoded as ``score * width + start``, so taking
    a maximum propagates the start position and no traceback is needed. Gaps within a row use a cumulative maximum.
    """
    width = len(passage) + 1
    zero_score_row = np.arange(width, dtype=np.int64)
    gap_penalties = zero_score_row * (GAP * width)
    row, best = zero_score_row, zero_score_row.copy()
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH * width, MISMATCH * width)
        row = np.maximum(zero_score_row, row + GAP * width)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // width))
    score, start = divmod(int(best[end]), width)
    return Alignment(score, start, end)


def align_in_any_order(
    query: np.ndarray, passage: np.ndarray, min_score: int
) -> Alignment:
    """Greedily sum the local alignments scoring at least ``min_score``, with a ``MOVE`` penalty for each after the first.

    Aligned words are masked in both sequences, so a repeated phrase counts only once. The returned span covers all
    aligned segments.
    """
    _, word_ids = np.unique(np.concatenate([query, passage]), return_inverse=True)
    query, passage = word_ids[: len(query)], word_ids[len(query) :]
    segments = []
    while (segment := smith_waterman(query, passage)).score >= max(1, min_score):
        query_segment = smith_waterman(passage[segment.start : segment.end], query)
        (
            query[query_segment.start : query_segment.end],
            passage[segment.start : segment.end],
        ) = (-1, -2)
        segments.append(segment)
    if not segments:
        return Alignment(0, 0, 0)
    scores, starts, ends = zip(*segments)
    return Alignment(sum(scores) + MOVE * (len(segments) - 1), min(starts), max(ends))
