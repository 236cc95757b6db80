"""Test byte-level substring deduplication against a brute-force count of every sliding window."""

import os
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_preserves_clashing_columns,
    generate_text,
    sha256,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.llm.byte_dedup import burrows_wheeler, lcp_array, remove_repeated_bytes
from vitrine.llm.queries import repeated_bytes


def brute_force_dedup(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes), st.integers(1, 12)
)
def test_lcp_array_matches_brute_force_up_to_limit(data, limit):
    suffix_order, bwt = burrows_wheeler(data)
    exact_lcp = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(suffix_order, suffix_order[1:])
    ]
    assert lcp_array(bwt, limit).tolist() == [
        0,
        *(min(length, limit) for length in exact_lcp),
    ]


def test_report_matches_brute_force(spark, corpus):
    documents = read_stored_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            documents, brute_force_dedup([text for _, text in documents], 400)
        )
    ]
    assert_same_rows(collect_rows(repeated_bytes(spark, corpus)), expected)


@pytest.mark.parametrize("length", [1, 60])
def test_deduplicates_passage_whose_contexts_exceed_block_size(spark, length):
    texts = [
        generate_text(4, seed % 70)
        + generate_text(12, 1)[: 50 + seed % 20]
        + generate_text(4, 1000 + seed % 110)
        for seed in range(150)
    ]
    deduplicated = remove_repeated_bytes(
        table(spark, "documents", enumerate(texts)), length, block_bytes=30
    )
    actual = [
        ([tuple(span) for span in row.removed_spans], row.kept_bytes)
        for row in deduplicated.sort("doc_id").collect()
    ]
    assert actual == list(brute_force_dedup(texts, length))


def test_preserves_other_columns_and_replaces_partial_utf8_characters(spark):
    documents = table(
        spark, "documents", [(1, "-abcé"), (2, "abcè"), (3, None), (4, "")]
    )
    deduplicated = remove_repeated_bytes(
        with_clashing_columns(documents, "kept_text", "anchor"), min_bytes=4
    )
    assert collect_rows(deduplicated, "doc_id", "kept_text") == [
        (1, "-\ufffd"),
        (2, "\ufffd"),
        (3, None),
        (4, ""),
    ]
    assert_preserves_clashing_columns(deduplicated)
