"""Test the array helpers against naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from vitrine.llm.arrays import Words, ngram_hashes, suffix_array, text_batches

TEXTS = st.lists(st.none() | st.text("ab \n\x00é", max_size=40), max_size=8)


@given(st.lists(st.integers(1, 3), max_size=200), st.sampled_from([1, 2**30, 2**60]))
def test_suffix_array_sorts_all_suffixes(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@given(TEXTS, st.integers(1, 60))
def test_batches_preserve_text_boundaries(texts, batch_size):
    actual = []
    for batch in text_batches(
        pa.array(["skipped", *texts], pa.string())[1:], batch_size
    ):
        assert batch.first_row == len(actual)
        words = Words(batch)
        tokens = words.spelled().to_pylist()
        actual += [
            tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        hashes = words.hashes().tolist()
        assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))
    assert actual == [(text or "").encode().split() for text in texts]


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 13))
def test_hashes_are_equal_iff_ngrams_are_equal(symbols, length):
    ngrams = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    hashes = ngram_hashes(np.array(symbols, np.uint8), length).tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))
