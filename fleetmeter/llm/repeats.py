"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in the corpus.

A suffix array over the whole corpus would not fit in one task, so the sliding windows are partitioned into buckets,
with equal windows always in the same bucket, and a suffix array is built per bucket.

1. Split each text into pieces, which are runs of windows that share a core substring (see ``minimizers``), and sort
   their fingerprints. Drop pieces whose core occurs only once, as they contain no repeat, and deduplicate the rest.
2. Extract the bytes of the remaining pieces and bucket them by core. Repeatedly split oversized buckets into narrower
   pieces with longer cores until every bucket fits.
3. Build each bucket's suffix array, in which equal windows are adjacent, and mark windows with no match as unique.
4. The candidate windows not marked as unique are the repeats. Remove their bytes.

Cores are compared by 128-bit digest, and pieces with the same core by 64-bit digest.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fleetmeter.functions.sql import named
from fleetmeter.llm import minimizers
from fleetmeter.llm.batches import map_blocks, map_groups, map_rows
from fleetmeter.llm.staging import Save, broadcast_if_small, materialize, workspace
from fleetmeter.llm.suffix_array import suffix_array
from fleetmeter.llm.tables import DOC_ID, TEXT_BYTES, row_key
from fleetmeter.operators.joins import union_all

_ROW = ["row_id", "row_hash"]
_ROW_SCHEMA = "row_id bigint, row_hash bigint"
# A piece is ``before`` + core + ``after``. Each of its windows contains the core plus ``reach`` bytes of context.
_PIECE_SCHEMA = f"core binary, reach int, before binary, after binary, copied boolean, {_ROW_SCHEMA}, start int"
# Placeholder for the core in a bucket's text. It is outside the byte range, so it cannot collide with the data.
_CORE_SYMBOL = chr(256)
_GAPS = "zip_with(array(0) || spans.end, spans.start || array(length(data)), (a, b) -> substring(data, a + 1, b - a))"
_BANDS = 16
_SORTED_BLOCK_ROWS = 250_000
_PIECES_PER_TASK = 10_000


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, bucket_pieces: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within one document, but never cross document
    boundaries. Repeats are detected on the original input, and all occurrences are removed. Returns one row per row of
    ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``[start, end)``, the remaining bytes as
    ``kept``, and those bytes decoded as ``text``, with U+FFFD replacing any partially removed character.

    Null text is treated as empty. IDs may be null or duplicated; each row is a separate document, so duplicate rows
    count as repeats of each other. Texts may be any length, other columns are not read, and empty input returns no
    rows. ``bucket_pieces`` limits the number of pieces per suffix array and does not affect the result.
    """
    if not 1 <= min_bytes <= minimizers.MAX_WINDOW or bucket_pieces < 1:
        raise ValueError(
            f"min_bytes must be from 1 to {minimizers.MAX_WINDOW}, and bucket_pieces positive"
        )
    core_bytes = min_bytes - min_bytes // 3
    texts = docs.select(expr(DOC_ID), *row_key(docs), expr(f"{TEXT_BYTES} AS data"))
    long_texts = texts.filter(f"length(data) >= {min_bytes}").drop("doc_id")

    with workspace(docs.sparkSession, "repeats") as save:
        candidates = _find_candidate_pieces(long_texts, min_bytes, core_bytes, save)
        pieces = _split_large_buckets(
            _extract_piece_bytes(long_texts, candidates, min_bytes, core_bytes, save),
            bucket_pieces,
            save,
        )
        schema = f"{_ROW_SCHEMA}, start int, end int"
        num_tasks = pieces.count() // _PIECES_PER_TASK
        unique_windows = save(
            map_groups(
                pieces, ["core", "reach"], _find_unique_windows, schema, num_tasks
            )
        )
        repeated_spans = materialize(
            _compute_repeated_spans(candidates, unique_windows, min_bytes),
            "repeated-spans",
        )

    joined = texts.join(
        broadcast_if_small(repeated_spans, "2 * size(spans)"), _ROW, "left"
    )
    deduplicated = joined.withColumn(
        "spans", expr("coalesce(spans, array())")
    ).selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "spans",
        f"CAST(array_join(CAST({_GAPS} AS array<string>), '') AS binary) AS kept",
    )
    return deduplicated.withColumn(
        "text", expr("make_valid_utf8(CAST(kept AS string))")
    )


def _find_candidate_pieces(
    texts: DataFrame, window_bytes: int, core_bytes: int, save: Save
) -> DataFrame:
    """Find pieces whose core may repeat. Range partitioning avoids skew even if most documents share a core."""

    def compute_fingerprints(row_id: int, row_hash: int, data: bytes) -> list[tuple]:
        starts, ends, core_starts, core_hashes = minimizers.pieces(
            data, window_bytes, core_bytes
        )
        spans = zip(starts.tolist(), (ends + window_bytes - 1).tolist())
        digests = np.array(
            [xxh3_64_intdigest(data[start:end]) for start, end in spans], np.uint64
        )
        packed_positions = starts << 32 | (ends - starts) << 16 | (core_starts - starts)
        return [
            (row_id, row_hash, core_hashes, digests.view(np.int64), packed_positions)
        ]

    schema = (
        f"{_ROW_SCHEMA}, core array<bigint>, digest array<bigint>, place array<bigint>"
    )
    with workspace(texts.sparkSession, "fingerprints") as save_temp:
        fingerprint_arrays = save_temp(map_rows(texts, compute_fingerprints, schema))
        fingerprints = fingerprint_arrays.selectExpr(
            *_ROW, "inline(arrays_zip(core, digest, place))"
        )
        sorted_fingerprints = fingerprints.repartitionByRange(
            "core", "digest", "row_id", "place"
        ).sortWithinPartitions("core", "digest")
        schema = f"{_ROW_SCHEMA}, place bigint, copied boolean, needed boolean"
        candidates = map_blocks(
            sorted_fingerprints, _filter_shared_cores, schema, _SORTED_BLOCK_ROWS
        )
        agg_exprs = named(
            places="collect_list(place)",
            single="collect_list(IF(needed AND NOT copied, place, NULL))",
            copied="collect_list(IF(needed AND copied, place, NULL))",
        )
        return save(candidates.groupBy(*_ROW).agg(*agg_exprs))


def _unpack_position(place: int | np.ndarray) -> tuple:
    """Unpack a piece's position into the start and exclusive end of its window offsets, and its core offset."""
    start = place >> 32
    return start, start + (place >> 16 & 0xFFFF), start + (place & 0xFFFF)


def _filter_shared_cores(prints: pa.RecordBatch) -> list:
    """Filter a block of sorted fingerprints to those that share a core.

    The block's first and last cores are always kept, as they may continue in an adjacent block. A piece is ``copied``
    if it has an exact duplicate. The first of each set of identical pieces is ``needed`` in a suffix array, unless
    every piece with that core is copied and therefore already known to repeat.
    """
    row_id, row_hash, core, digest, place = (
        column.to_numpy() for column in prints.columns
    )
    is_new_core = np.concatenate([[True], core[1:] != core[:-1]])
    is_new_piece = is_new_core | np.concatenate([[True], digest[1:] != digest[:-1]])
    core_ids = is_new_core.cumsum() - 1
    piece_ids = is_new_piece.cumsum() - 1
    at_boundary = (core_ids == 0) | (core_ids == core_ids[-1])
    copied = np.bincount(piece_ids)[piece_ids] > 1
    needed = is_new_piece & (
        at_boundary | (np.bincount(core_ids, ~copied)[core_ids] > 0)
    )
    is_candidate = at_boundary | (np.bincount(core_ids)[core_ids] > 1)
    table = pa.table(
        [row_id, row_hash, place, copied, needed], [*_ROW, "place", "copied", "needed"]
    ).filter(is_candidate)
    distinct_rows = table.group_by(table.column_names, use_threads=False).aggregate([])
    return [column.combine_chunks() for column in distinct_rows.columns]


def _extract_piece_bytes(
    texts: DataFrame,
    candidates: DataFrame,
    window_bytes: int,
    core_bytes: int,
    save: Save,
) -> DataFrame:
    """Extract the bytes of the candidate pieces that are needed in a suffix array."""

    def slice_pieces(
        row_id: int, row_hash: int, data: bytes, single: np.ndarray, copied: np.ndarray
    ) -> Iterator[tuple]:
        for is_copied, packed_positions in enumerate([single, copied]):
            for start, end, core_start in map(
                _unpack_position, packed_positions.tolist()
            ):
                before = data[start:core_start]
                after = data[core_start + core_bytes : end + window_bytes - 1]
                digest = xxh3_128_digest(data[core_start : core_start + core_bytes])
                yield digest, window_bytes - core_bytes, before, after, bool(
                    is_copied
                ), row_id, row_hash, start

    piece_count_expr = "size(single) + size(copied)"
    needed_pieces = broadcast_if_small(
        candidates.drop("places").filter(f"{piece_count_expr} > 0"), piece_count_expr
    )
    return save(
        _deduplicate_pieces(
            map_rows(texts.join(needed_pieces, _ROW), slice_pieces, _PIECE_SCHEMA)
        )
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Merge identical pieces into one row. The position columns are only meaningful for pieces without duplicates."""
    position_aggs = {column: f"min({column})" for column in [*_ROW, "start"]}
    return pieces.groupBy("core", "reach", "before", "after").agg(
        *named(copied="count(*) > 1 OR any(copied)", **position_aggs)
    )


def _split_large_buckets(pieces: DataFrame, max_pieces: int, save: Save) -> DataFrame:
    """Split buckets until none exceeds ``max_pieces``. This terminates because a zero-reach bucket has one piece."""
    completed = []
    while not (
        oversized := save(
            pieces.groupBy("core").count().filter(f"count > {max_pieces}").drop("count")
        )
    ).isEmpty():
        oversized = broadcast_if_small(oversized, "2")
        completed.append(pieces.join(oversized, "core", "anti"))
        pieces = save(
            _deduplicate_pieces(
                map_rows(
                    pieces.join(oversized, "core", "semi"), _split_piece, _PIECE_SCHEMA
                )
            )
        )
    return union_all([*completed, pieces])


def _split_piece(
    core: bytes,
    reach: int,
    before: bytes,
    after: bytes,
    copied: bool,
    row_id: int,
    row_hash: int,
    start: int,
) -> Iterator[tuple]:
    """Split a piece into bands by the number of bytes that precede the core in each window.

    Each band's core is extended with the bytes common to all windows in that band.
    """
    band_width = reach // _BANDS + 1
    for low in range(0, reach + 1, band_width):
        high = min(low + band_width - 1, reach)
        min_before = max(low, reach - len(after))
        max_before = min(high, len(before))
        if min_before <= max_before:
            extended_core = xxh3_128_digest(
                core + before[len(before) - low :] + after[: reach - high], seed=low
            )
            context = (
                before[len(before) - max_before : len(before) - low],
                after[reach - high : reach - min_before],
            )
            yield extended_core, high - low, *context, copied, row_id, row_hash, start + len(
                before
            ) - max_before


def _find_unique_windows(
    key: tuple[bytes, int], pieces: list[tuple]
) -> Iterator[tuple]:
    """Yield the runs of windows in a bucket that have no duplicate."""
    window_length = key[1] + 1
    piece_texts = [
        before.decode("latin-1") + _CORE_SYMBOL + after.decode("latin-1")
        for before, after, *_ in pieces
    ]
    text = "".join(piece_texts)
    is_window_start = b"".join(
        b"\1" * (len(piece_text) - window_length + 1) + bytes(window_length - 1)
        for piece_text in piece_texts
    )
    is_unique = bytearray(is_window_start)
    for left, right in pairwise(
        filter(is_window_start.__getitem__, suffix_array(text))
    ):
        if text.startswith(text[left : left + window_length], right):
            is_unique[left] = is_unique[right] = 0

    offset = 0
    for piece_text, (_, _, copied, row_id, row_hash, start) in zip(piece_texts, pieces):
        flags = is_unique[offset : offset + len(piece_text)] + b"\0"
        run_end = 0
        while not copied and (run_start := flags.find(1, run_end)) >= 0:
            run_end = flags.find(0, run_start)
            yield row_id, row_hash, start + run_start, start + run_end
        offset += len(piece_text)


def _compute_repeated_spans(
    candidates: DataFrame, unique_windows: DataFrame, window_bytes: int
) -> DataFrame:
    """Return, for each text, the maximal byte spans covered by candidate windows that are not unique."""

    def merge_spans(
        row_id: int,
        row_hash: int,
        packed_positions: np.ndarray,
        unique_starts: np.ndarray,
        unique_ends: np.ndarray,
    ) -> list[tuple]:
        candidate_starts, candidate_ends, _ = _unpack_position(packed_positions)
        open_offsets = np.concatenate([candidate_starts, unique_ends])
        close_offsets = np.concatenate([candidate_ends, unique_starts])
        boundaries, boundary_indices = np.unique(
            np.concatenate([open_offsets, close_offsets]), return_inverse=True
        )
        is_repeated = (
            np.bincount(
                boundary_indices, np.repeat([1, -1], len(open_offsets))
            ).cumsum()[:-1]
            > 0
        )
        span_starts = boundaries[:-1][is_repeated]
        span_ends = boundaries[1:][is_repeated] + window_bytes - 1
        if not len(span_starts):
            return []
        has_gap = span_starts[1:] > span_ends[:-1]
        spans = zip(
            span_starts[np.append(True, has_gap)].tolist(),
            span_ends[np.append(has_gap, True)].tolist(),
        )
        return [(row_id, row_hash, list(spans))]

    unique_runs = unique_windows.groupBy(*_ROW).agg(
        expr("collect_list(struct(start, end)) AS runs")
    )
    windows_by_text = candidates.join(unique_runs, _ROW, "left").select(
        *_ROW, "places", "runs.start", "runs.end"
    )
    return map_rows(
        windows_by_text,
        merge_spans,
        f"{_ROW_SCHEMA}, spans array<struct<start int, end int>>",
    )
