"""Test batched token hashes and MinHash signatures against their single-input definitions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm.lsh_forest import LshForestConfig
from fleetmeter.llm.words import hash_whitespace_tokens

BYTE_FRAGMENTS = st.sampled_from(
    [
        b"a",
        b"A",
        b"\0",
        b"\xc3\xa9",
        b"abcdefg",
        b"x" * 15,
        b" ",
        b"\t",
        b"\r",
        b"\x0e",
        b"\x08",
    ]
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(BYTE_FRAGMENTS, max_size=20).map(b"".join), max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    expected_words = [text.lower().split() for text in texts]
    text_hashes = hash_whitespace_tokens(texts)
    assert list(map(len, text_hashes)) == list(map(len, expected_words))
    pairs = {
        pair
        for words, hashes in zip(expected_words, text_hashes)
        for pair in zip(words, hashes.tolist())
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
    assert all(
        hash_whitespace_tokens([word])[0].tolist() == [word_hash]
        for word, word_hash in pairs
    )


def test_word_hash_depends_on_every_byte():
    words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(50)
        for suffix_len in range(50)
    ]
    assert len(set(hash_whitespace_tokens([b" ".join(words)])[0].tolist())) == len(
        words
    )


def test_signatures_match_reference_minhash():
    config = LshForestConfig()
    rng = np.random.default_rng(1)
    hash_sets = [
        rng.integers(1 << 64, size=size, dtype=np.uint64)
        for size in (0, 1, 700, 0, 0, 3, 0)
    ]
    for hashes, signature in zip(hash_sets, config.signatures(hash_sets), strict=True):
        xor_folded = [value >> 32 ^ value for value in hashes.tolist()]
        minhashes = [
            min((value * m % 2**32 for value in xor_folded), default=-1)
            for m in config._multipliers.tolist()
        ]
        assert np.frombuffer(signature, np.uint16).tolist() == [
            value % 2**16 for value in minhashes
        ]
        assert signature == config.signature(hashes)
