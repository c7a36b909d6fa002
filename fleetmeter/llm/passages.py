"""Split a text into passages and compute a fixed-length feature vector for each."""

import string
from collections.abc import Iterator

import numpy as np

from fleetmeter.llm.words import hash_ngrams, hash_words

PASSAGE_BYTES = 512
_SECTION_BYTES = 512 * PASSAGE_BYTES

# The first two byte classes are whitespace. The remaining ASCII bytes and the non-ASCII bytes form two extra classes.
_BYTE_CLASSES = (
    " \t",
    "\n\v\f\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 2
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        len(_BYTE_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_LENGTHS, _REPEATS, _WORD_BUCKETS = 16, 4, 64

FEATURE_COUNT = _CLASS_COUNT**2 + _LENGTHS + _REPEATS + _WORD_BUCKETS + 1


def passage_features(text: str) -> Iterator[np.ndarray]:
    """Yield a feature matrix for each section of the text, with one row per passage.

    Each section is split evenly into passages of at most 512 bytes. A row holds the square roots of the normalized
    histograms of byte-class bigrams, word lengths, repetition flags and hashed words, and of the passage size as a
    fraction of the maximum. An empty text yields a single row of zeros.
    """
    data = text.encode()
    if not data:
        yield np.zeros((1, FEATURE_COUNT), np.float32)
    for start in range(0, len(data), _SECTION_BYTES):
        yield _section_features(data[start : start + _SECTION_BYTES])


def _section_features(data: bytes) -> np.ndarray:
    num_passages = -(-len(data) // PASSAGE_BYTES)
    passage_size = -(-len(data) // num_passages)
    classes = np.frombuffer((b" " + data + b" ").translate(_BYTE_CLASS_TABLE), np.uint8)
    class_bigrams = classes[:-2] * _CLASS_COUNT + classes[1:-1]

    in_word = classes > 1
    (boundaries,) = (in_word[1:] != in_word[:-1]).nonzero()
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    word_hashes = hash_words(data.lower().split())
    passage_ids = starts // passage_size

    features = [
        _normalized_histograms(
            np.repeat(np.arange(num_passages), passage_size)[: len(data)],
            class_bigrams,
            num_passages,
            _CLASS_COUNT**2,
        ),
        _normalized_histograms(
            passage_ids, np.minimum(lengths, _LENGTHS) - 1, num_passages, _LENGTHS
        ),
        _normalized_histograms(
            passage_ids, _repetition_flags(word_hashes), num_passages, _REPEATS
        ),
        _normalized_histograms(
            passage_ids,
            word_hashes.view(np.int64) & (_WORD_BUCKETS - 1),
            num_passages,
            _WORD_BUCKETS,
        ),
        np.full((num_passages, 1), passage_size / PASSAGE_BYTES),
    ]
    return np.sqrt(np.concatenate(features, axis=1, dtype=np.float32))


def _repetition_flags(word_hashes: np.ndarray) -> np.ndarray:
    """Return bit flags per word: 1 if it repeats the previous word, plus 2 if it ends a previously seen trigram."""
    flags = np.zeros(len(word_hashes), int)
    flags[1:] = word_hashes[1:] == word_hashes[:-1]
    trigrams = hash_ngrams(word_hashes, 3)
    order = trigrams.argsort(kind="stable")
    sorted_trigrams = trigrams[order]
    flags[2 + order[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]] += 2
    return flags


def _normalized_histograms(
    passage_ids: np.ndarray, values: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * num_bins + values, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
