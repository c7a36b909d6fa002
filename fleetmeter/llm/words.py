"""Word tokenization and 64-bit hashing of words and n-grams."""

import re
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import regex
from xxhash import xxh3_64_intdigest

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MIN_FLAG_BITS = 20
_MAX_VECTORIZED_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_ASCII_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_BEYOND_LATIN_LETTERS = re.compile(r"[\x80-\xbf\xd7\xf7\U00000180-\U0010ffff]")
_UNSPACED_LETTER_OR_MARK = regex.compile(
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\w\x00-\x7f]"
)


def tokenize_words(text: str) -> list[bytes]:
    """Split text into case-folded alphanumeric UTF-8 tokens. Scripts without spaces yield one token per character."""
    if not text.isascii():
        if _BEYOND_LATIN_LETTERS.search(text):
            text = _UNSPACED_LETTER_OR_MARK.sub(
                r" \1 ", unicodedata.normalize("NFKC", text)
            )
        text = text.casefold()
    return text.encode().translate(_ASCII_FOLD_TABLE).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_whitespace_tokens(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return a 64-bit hash per token, with A-Z lowercased.

    Hashing is vectorized across all texts, eight bytes at a time. The hashes are not compatible with ``hash_words``.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = ends - starts
    hashes, pending = lengths.view(np.uint64) * ODD_MULTIPLIER, slice(None)
    for offset in range(0, _MAX_VECTORIZED_WORD_BYTES, 8):
        chunks = uint64_windows[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = _mix_bits(hashes[pending] ^ chunks)
        pending = np.flatnonzero(lengths > offset + 8)
    hashes[pending] = hash_words(
        [joined[start:end] for start, end in zip(starts[pending], ends[pending])]
    )
    bounds = starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return [hashes[start:end] for start, end in pairwise(bounds.tolist())]


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each word n-gram, or an empty array if there are fewer than ``n`` words."""
    count = max(0, len(word_hashes) - n + 1)
    hashes = word_hashes[:count]
    for offset in range(1, n):
        hashes = hashes * ODD_MULTIPLIER + word_hashes[offset : offset + count]
    return hashes


def hash_skipgrams(word_hashes: np.ndarray, context_size: int) -> np.ndarray:
    """Return a hash for each skip-gram: ``context_size`` words on each side of a single skipped word."""
    ngram_hashes = hash_ngrams(word_hashes, context_size)
    distance = context_size + 1
    return (
        ngram_hashes[:-distance]
        * np.uint64(pow(int(ODD_MULTIPLIER), distance, 1 << 64))
        + ngram_hashes[distance:]
    )


def sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate hashes. Equivalent to ``np.unique``, with less overhead on document-sized arrays."""
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]


class HashSet:
    """Sorted array of hashes with a Bloom-style prefilter that rejects most misses without a binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = sorted_distinct(hashes)
        prefix_bits = max(_MIN_FLAG_BITS, len(self.hashes).bit_length() + 4)
        self._shift = np.uint64(64 - prefix_bits)
        self._possible = np.zeros(1 << prefix_bits, bool)
        self._possible[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the probes that are in the set, and their corresponding indices in ``hashes``."""
        (probe_indices,) = self._possible.take(
            (probes >> self._shift).view(np.int64)
        ).nonzero()
        candidates = probes[probe_indices]
        hash_indices = self.hashes.searchsorted(candidates)
        found = self.hashes.take(hash_indices, mode="clip") == candidates
        return probe_indices[found], hash_indices[found]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ values >> np.uint64(shift)) * np.uint64(multiplier)
    return values
