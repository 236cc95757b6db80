"""Test token pieces against the reference tokenizer, and packing against a lower bound on the sequence count."""

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_preserves_clashing_columns,
    generate_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.llm.arrays import text_batches
from vitrine.llm.packing import assemble_sequences, pack_documents, pack_pieces
from vitrine.llm.packing_plan import fit_pattern_counts, plan_sequences
from vitrine.llm.queries import packed_pieces, word_vocabulary
from vitrine.llm.tokens import CachingEncoder, TokenizerConfig

FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u0301'sΣİa1.é\U0001f600",
    "<|endoftext|>",
    "<|",
    "'ll",
]


def assert_contiguous(rows, capacity):
    """Assert that each sequence's pieces are contiguous and fit within ``capacity``, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(rows):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(word_vocabulary().path)


@pytest.fixture(scope="module")
def forgetful_encoder():
    return CachingEncoder(
        Path(word_vocabulary().path).read_text("utf-8"), memo_bytes=500
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    ids, bounds = forgetful_encoder.encode(next(text_batches(pa.array(texts), 10**6)))
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert forgetful_encoder.by_word
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_tokenizer_for_all_latin_character_pairs(
    tokenizer, forgetful_encoder
):
    text = " ".join(
        f"a{chr(first)}{chr(second)}" for first in range(300) for second in range(300)
    )
    ids, _ = forgetful_encoder.encode(next(text_batches(pa.array([text]), 1)))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_report_packs_all_pieces_with_near_optimal_sequence_count(
    spark, corpus, tokenizer
):
    expected = []
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, n, 4096 * n, len(piece), zlib.crc32(piece.tobytes()))
            for n, piece in enumerate(pieces)
        ]
    report = packed_pieces(spark, corpus)
    assert_same_rows(
        collect_rows(report, "doc_id", "piece", "start", "length", "ids_crc32"),
        expected,
    )
    num_sequences = assert_contiguous(
        collect_rows(report, "sequence_id", "offset", "length"), 4096
    )
    lower_bound = max(
        sum(row[3] for row in expected) / 4096, sum(row[3] > 2048 for row in expected)
    )
    assert num_sequences <= math.ceil(lower_bound) + 1


@settings(max_examples=150)
@given(st.integers(1, 40), st.data())
def test_plan_assigns_each_piece_exactly_once(capacity, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**12))
    )
    assigned_counts = Counter()
    for pattern, num_sequences in plan_sequences(histogram, capacity).items():
        assert 0 < sum(pattern) <= capacity and num_sequences > 0
        assigned_counts += Counter(
            {
                length: count * num_sequences
                for length, count in Counter(pattern).items()
            }
        )
    assert assigned_counts == histogram


def test_patterns_find_optimal_packing_that_best_fit_misses():
    assert (
        plan_sequences({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100).total() == 9000
    )


def test_padding_is_negligible_for_billions_of_pieces():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 10**6).astype(int) % 4096 + 1
    histogram = {
        length: count * 10**4 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        plan_sequences(histogram, 4096).total() < 1.001 * lengths.sum() * 10**4 / 4096
    )


def test_pattern_counts_satisfy_kkt_conditions():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 13, (25, 3))
    demand = np.append(0, rng.integers(0, 10, 12) ** 3).astype(float)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=13) for pattern in patterns]
    ).T[1:]
    fitted = fit_pattern_counts(patterns, demand)
    counts = np.array([fitted.get(pattern, 0) for pattern in range(len(patterns))])
    neg_gradient = packing_matrix.T @ (demand[1:] - packing_matrix @ counts)
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.allclose(neg_gradient * counts, 0, atol=1e-5)
    )


def test_sequences_decode_to_original_documents(spark):
    path = os.path.join(os.path.dirname(word_vocabulary().path), "byte_bpe_50k.json")
    texts = [generate_text(seed % 9, seed) + "  \n" for seed in range(60)]
    packed = pack_documents(
        table(spark, "documents", enumerate(texts)),
        TokenizerConfig(path, 50256),
        capacity=100,
    )
    decoder, actual = Tokenizer.from_file(path), {}
    for sequence in assemble_sequences(packed).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual |= {
            doc_id: decoder.decode(piece[:-1].tolist())
            for doc_id, piece in zip(sequence.doc_ids, pieces)
        }
    assert actual == dict(enumerate(texts))


def test_packing_is_independent_of_row_order(spark):
    pieces = spark.range(900).selectExpr(
        "id as doc_id", "0 as piece", "if(id % 3 = 0, 7, id % 50 + 1) as length"
    )
    packed = pack_pieces(with_clashing_columns(pieces, "offset", "lane"), 50)
    assert_contiguous(collect_rows(packed, "sequence_id", "offset", "length"), 50)
    assert_preserves_clashing_columns(packed)
    repacked = pack_pieces(pieces.repartition(5), 50)
    assert collect_rows(repacked) == collect_rows(packed, *repacked.columns)
