"""Compressed posting lists for one shard of documents.

Each list is split into blocks. A block is varint-encoded, with each posting stored as the delta from the previous
document ID followed by its term frequency. The block's last document ID and maximum impact are stored uncompressed, so
a search can bound its score contribution without decompressing it.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

POSTING_LIST_SCHEMA = (
    "term string, df int, data binary, "
    "block_postings array<int>, block_bytes array<int>, block_last array<int>, block_max array<int>"
)

# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and treat all other bytes as term delimiters.
_TERM_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_TEXT_BATCH_SIZE = 256
_DOC_BITS = 32
_DOC_MASK = (1 << _DOC_BITS) - 1

type Impacts = Callable[[np.ndarray, np.ndarray], np.ndarray]


def extract_terms(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_TERM_NORMALIZATION_TABLE).split()


def split_terms(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Tokenize ``texts`` like ``extract_terms``, returning the flattened terms and the term count of each text."""
    terms = []
    doc_lengths = np.zeros(len(texts), np.int64)
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        normalized = [
            text.translate(_TERM_NORMALIZATION_TABLE)
            for text in texts[start : start + _TEXT_BATCH_SIZE]
            .cast(pa.binary())
            .to_pylist()
        ]
        tokens = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        terms.append(tokens.flatten().filter(non_empty))
        text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        doc_lengths[start : start + len(normalized)] = np.bincount(
            text_indices, minlength=len(normalized)
        )
    return pa.chunked_array(terms, pa.string()), doc_lengths


def build_posting_lists(
    terms: pa.ChunkedArray, doc_lengths: np.ndarray, impact_fn: Impacts, block_size: int
) -> list[pa.Array]:
    """Build the ``POSTING_LIST_SCHEMA`` columns for a shard.

    Documents are numbered from 0, and ``doc_lengths`` holds the term count of each.
    """
    vocabulary, doc_freqs, doc_ids, term_freqs = _build_inverted_index(
        terms, doc_lengths
    )
    (block_starts,) = np.nonzero(_concat_aranges(doc_freqs) % block_size == 0)
    block_ends = np.append(block_starts[1:], len(doc_ids))
    deltas = np.diff(doc_ids, prepend=doc_ids[0])
    deltas[block_starts] = 0
    data, widths = _encode(np.stack([deltas, term_freqs], axis=1).ravel())
    block_bytes = np.add.reduceat(widths, 2 * block_starts, dtype=np.int64)
    block_max = np.maximum.reduceat(impact_fn(doc_ids, term_freqs), block_starts)

    block_offsets = _lengths_to_offsets(-(-doc_freqs // block_size)).astype(np.int32)
    byte_offsets = _lengths_to_offsets(block_bytes)[block_offsets].astype(np.int32)
    block_columns = (
        block_ends - block_starts,
        block_bytes,
        doc_ids[block_ends - 1],
        block_max,
    )
    return [
        vocabulary,
        pa.array(doc_freqs, pa.int32()),
        pa.Array.from_buffers(
            pa.binary(),
            len(doc_freqs),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
        ),
        *(
            pa.ListArray.from_arrays(block_offsets, pa.array(values, pa.int32()))
            for values in block_columns
        ),
    ]


class PostingLists:
    """A subset of a shard's posting lists, indexed by row. Blocks are decompressed lazily and cached.

    A posting's key packs its list index and document ID into one integer, so all postings form a single sorted array.
    Until a block is decompressed, its positions in that array hold the block's last key as a placeholder.
    """

    def __init__(self, batch: pa.RecordBatch, impact_fn: Impacts) -> None:
        def flatten_column(name: str) -> np.ndarray:
            return batch[name].flatten().to_numpy().astype(np.int64)

        block_counts = batch["block_last"].value_lengths().to_numpy()
        self._score = impact_fn
        self._data = np.frombuffer(b"".join(batch["data"].to_pylist()), np.uint8)
        self._first_byte = _lengths_to_offsets(flatten_column("block_bytes"))
        self._first_posting = _lengths_to_offsets(flatten_column("block_postings"))
        self._first_block = _lengths_to_offsets(block_counts)
        self._block_max = flatten_column("block_max")
        self._block_keys = np.repeat(
            np.arange(len(block_counts)), block_counts
        ) << _DOC_BITS | flatten_column("block_last")
        self._keys = np.repeat(self._block_keys, np.diff(self._first_posting))
        self._impacts = np.zeros(len(self._keys), np.int64)
        self.decompressed = np.zeros(len(self._block_keys), bool)
        self.maxima = np.maximum.reduceat(self._block_max, self._first_block[:-1])

    def scan(
        self, list_indices: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document IDs, impacts and per-list counts of the given lists' postings in ``[start, end)``."""
        min_keys = list_indices << _DOC_BITS | start
        max_keys = list_indices << _DOC_BITS | end - 1
        end_blocks = np.minimum(
            self._block_keys.searchsorted(max_keys) + 1,
            self._first_block[list_indices + 1],
        )
        self._decompress(
            _concat_ranges(self._block_keys.searchsorted(min_keys), end_blocks)
        )
        starts = self._keys.searchsorted(min_keys)
        ends = self._keys.searchsorted(max_keys, "right")
        positions = _concat_ranges(starts, ends)
        return (
            self._keys[positions] & _DOC_MASK,
            self._impacts[positions],
            ends - starts,
        )

    def ceilings(self, list_index: int, doc_ids: np.ndarray) -> np.ndarray:
        """Return the block-max upper bound on each document's impact in a list, without decompressing any block."""
        block_slice = slice(
            self._first_block[list_index], self._first_block[list_index + 1]
        )
        return np.append(self._block_max[block_slice], 0)[
            self._block_keys[block_slice].searchsorted(
                list_index << _DOC_BITS | doc_ids
            )
        ]

    def probe(self, list_index: int, doc_ids: np.ndarray) -> np.ndarray:
        """Look up each document's impact in a list (0 if absent), decompressing only blocks that could contain one."""
        start_block, end_block = self._first_block[list_index : list_index + 2]
        lookup_keys = list_index << _DOC_BITS | doc_ids
        if not self.decompressed[start_block:end_block].all():
            blocks = np.unique(self._block_keys.searchsorted(lookup_keys))
            self._decompress(blocks[blocks < end_block])
        list_slice = slice(
            self._first_posting[start_block], self._first_posting[end_block]
        )
        positions = self._keys[list_slice].searchsorted(lookup_keys)
        return self._impacts[list_slice].take(positions, mode="clip") * (
            self._keys[list_slice].take(positions, mode="clip") == lookup_keys
        )

    def _decompress(self, blocks: np.ndarray) -> None:
        blocks = blocks[~self.decompressed[blocks]]
        if not len(blocks):
            return
        data = self._data[
            _concat_ranges(self._first_byte[blocks], self._first_byte[blocks + 1])
        ]
        deltas, term_freqs = _decode_varints(data).reshape(-1, 2).T
        starts = self._first_posting[blocks]
        ends = self._first_posting[blocks + 1]
        counts = ends - starts
        prefix_sums = deltas.cumsum()
        keys = prefix_sums + np.repeat(
            self._block_keys[blocks] - prefix_sums[counts.cumsum() - 1], counts
        )
        positions = _concat_ranges(starts, ends)
        self._keys[positions], self._impacts[positions] = keys, self._score(
            keys & _DOC_MASK, term_freqs
        )
        self.decompressed[blocks] = True


def _build_inverted_index(
    terms: pa.ChunkedArray, doc_lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, its document frequencies, and the document IDs and term frequencies of sorted postings."""
    encoded = terms.dictionary_encode().chunks
    keys = np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded], dtype=np.int64
    )
    keys <<= _DOC_BITS
    keys |= np.repeat(np.arange(len(doc_lengths), dtype=np.int32), doc_lengths)
    keys.sort()
    (run_starts,) = np.nonzero(np.append(True, keys[1:] != keys[:-1]))
    term_freqs = np.diff(run_starts, append=len(keys)).astype(np.int32)
    keys = keys[run_starts]
    return (
        encoded[-1].dictionary,
        np.bincount(keys >> _DOC_BITS),
        (keys & _DOC_MASK).astype(np.int32),
        term_freqs,
    )


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as unsigned LEB128 varints, returning the bytes and the byte width of each value.

    Each byte holds seven bits, least significant first, with the continuation bit set on all but a value's last byte.
    """
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max()).bit_length(), 7):
        widths += values >> shift > 0
    offsets = _lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    offsets = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[offsets] = (values & 127).astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        offsets = offsets[has_more] + 1
    return data, widths


def _decode_varints(data: np.ndarray) -> np.ndarray:
    (last_byte_offsets,) = np.nonzero(data < 128)
    widths = np.diff(last_byte_offsets, prepend=-1)
    return np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * _concat_aranges(widths),
        last_byte_offsets - widths + 1,
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], lengths.cumsum(dtype=np.int64)])


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` for each pair of ``starts`` and ``ends``."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - lengths.cumsum(), lengths)


def _concat_aranges(lengths: np.ndarray) -> np.ndarray:
    return _concat_ranges(np.zeros_like(lengths), lengths)
