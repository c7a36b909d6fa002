"""A pretrained byte-level BPE tokenizer whose vocabulary is serialised to the executors with each task."""

import base64
import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Very long words or whitespace runs make the encoder overflow its stack or take quadratic time, so they are split.
_MAX_RUN_LENGTH = 10_000
_LONG_RUN = re.compile(rf"\S{{{_MAX_RUN_LENGTH}}}|\s{{{_MAX_RUN_LENGTH}}}")
# Separator between words encoded in one call. It cannot occur in a word, as a space after a letter starts a new word.
_WORD_BOUNDARY_SAMPLE = "a b"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Tokenizer:
    """Encodes texts using a rank file, in which each line contains a Base64-encoded token and its id.

    A run of over 10,000 whitespace or non-whitespace characters is encoded in chunks of that length. No text is lost,
    but each split can add a token or so compared with encoding the run in one piece.
    """

    def __init__(self, rank_file: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._rank_file = rank_file
        self._end_of_text = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_BOUNDARY_SAMPLE: self._end_of_text},
        )

    def __reduce__(self) -> tuple:
        return _get_cached_tokenizer, (self._rank_file,)

    @staticmethod
    def load(path: str | None = None) -> "Tokenizer":
        """Load a tokenizer from a rank file, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    f"give a rank file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return _get_cached_tokenizer(Path(path).read_bytes())

    def encode(self, text: str) -> list[int]:
        """Return the text's token ids followed by the end-of-text id, which is the highest vocabulary id plus one."""
        return [*self._ids(text), self._end_of_text]

    def decode(self, tokens: list[int]) -> str:
        """Convert token ids produced by ``encode`` back to text."""
        return self._encoding.decode(tokens[:-1])

    def count(self, text: str) -> int:
        """Return the length of ``encode(text)``."""
        return len(self._ids(text)) + 1

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the ``count`` of each text, encoding each distinct word only once. Texts must not be null."""
        words, text_offsets = _pre_tokenize(texts)
        is_too_long = pc.binary_length(words).to_numpy() >= _MAX_RUN_LENGTH
        dict_encoded = (
            pc.if_else(is_too_long, "", words) if is_too_long.any() else words
        ).dictionary_encode()
        cumulative_counts = np.zeros(len(words) + 1, np.int64)
        self._word_counts(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        ).cumsum(out=cumulative_counts[1:])
        counts = np.diff(cumulative_counts[text_offsets]) + 1
        # The split points of a long run depend on its offset in the text, so count these texts individually.
        for row in np.unique(
            text_offsets.searchsorted(np.flatnonzero(is_too_long), "right") - 1
        ):
            counts[row] = self.count(texts[row].as_py())
        return counts

    def _word_counts(self, words: pa.Array) -> np.ndarray:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words),
            pa.scalar(_WORD_BOUNDARY_SAMPLE, words.type),
        )
        tokens = self._encoding.encode_to_numpy(
            joined[0].as_py() + _WORD_BOUNDARY_SAMPLE, allowed_special="all"
        )
        return np.diff(np.flatnonzero(tokens == self._end_of_text), prepend=-1) - 1

    def _ids(self, text: str) -> list[int]:
        split_points = [
            offset
            for offset in range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
            if _LONG_RUN.match(text, offset)
        ]
        tokens = []
        for start, end in pairwise([0, *split_points, len(text)]):
            tokens += self._encoding.encode_ordinary(text[start:end])
        return tokens


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words and each text's offsets into the word array.

    Texts are split only before spaces that are guaranteed not to follow whitespace. The split pattern always ends a
    match there, so a word encodes to the same tokens in isolation as in its text.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    byte_offsets = byte_offsets - byte_offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    for byte in _UNICODE_SPACE_BYTES:
        is_boundary[2:-1] &= (data[:-2] != byte) | (data[1:-1] < 0x80)
    is_boundary[byte_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, word_offsets.searchsorted(byte_offsets)


@lru_cache(maxsize=1)
def _get_cached_tokenizer(rank_file: bytes) -> Tokenizer:
    """Return a tokenizer that is cached per process and shared by all tasks using the same vocabulary."""
    return Tokenizer(rank_file)
