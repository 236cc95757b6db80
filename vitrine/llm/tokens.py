"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vitrine.llm.arrays import (
    Texts,
    Words,
    lengths_to_offsets,
    expand_ranges,
    text_batches,
)
from vitrine.llm.workspace import distribute_task_code

BATCH_BYTES = 2**22
CACHE_BYTES = 2**26
TOKEN_IDS_TYPE = pa.list_(pa.uint32())
WORD_BOUNDARY_OPTIONS = ("end_of_word_suffix", "continuing_subword_prefix")
WHITESPACE_TEST_TEXT = "It's  12 o'clock,\n\n\tsaid Zoë. "

# For printable Latin-1, these tokenizer steps reduce to lowercasing, one regex and a byte lookup table.
SIMPLE_WORD_PATTERN = regex.compile(r"[!-~\xA1-\xFF]+")
STANDARD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
STANDARD_PRE_TOKENIZERS = [
    {"type": "Split", "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Byte-level vocabularies map whitespace and unprintable Latin-1 bytes to code points starting at U+0100.
BYTE_TO_UNICODE = {
    byte: 256 + rank
    for rank, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` file on the submitting machine, and the end-of-document token id."""

    path: str
    end_id: int


def tokenize_and_chunk(
    documents: DataFrame, config: TokenizerConfig, max_length: int
) -> DataFrame:
    """Tokenize each ``text``, append the end token, and split the result into chunks of up to ``max_length`` tokens.

    Returns one row per chunk: ``doc_id``, the zero-based ``piece``, its ``start`` token offset, ``length``, and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields only the end token. Every row is encoded
    regardless of its id, and other columns are ignored. Empty input produces empty output.
    """
    if max_length < 1:
        raise ValueError("a piece must have room for a token")
    distribute_task_code(documents.sparkSession)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(config.path).read_text("utf-8")
    )
    job_id = uuid.uuid4()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(job_id, tokenizer_broadcast.value)
        for batch in batches:
            for texts in text_batches(batch["text"], BATCH_BYTES):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], config.end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][texts.first_row :],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_indices, chunk_indices = expand_ranges(
        np.zeros_like(token_counts), -(-token_counts // max_length)
    )
    lengths = np.minimum(
        token_counts[doc_indices] - chunk_indices * max_length, max_length
    )
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_indices * max_length,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        ),
    }
    return pa.RecordBatch.from_pydict(columns)


class CachingEncoder:
    """Tokenizer wrapper that returns identical ids, caching them per word if words are encoded independently.

    Such tokenizers drop whitespace and use end-of-word or continuation markers instead. The cache is bounded
    in size. When it is full, the most recently added half, which holds the rarer words, is evicted.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._memo_bytes = memo_bytes
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        boundary_markers = (
            getattr(self._tokenizer.model, name, None) for name in WORD_BOUNDARY_OPTIONS
        )
        full_text_ids = self._encode_each([WHITESPACE_TEST_TEXT])
        per_word_ids = self._encode_each(WHITESPACE_TEST_TEXT.split())
        self.by_word = (
            any(boundary_markers) and full_text_ids.flatten() == per_word_ids.flatten()
        )
        self._encode_word = _build_word_encoder(
            self._tokenizer, json.loads(tokenizer_json)
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            contents = (
                texts.data[start:end]
                for start, end in zip(texts.bounds, texts.bounds[1:])
            )
            ids = self._encode_each(
                [content.decode(errors="replace") for content in contents]
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = Words(texts)
        dict_encoded = words.spelled().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        decoded_words = (
            word.decode(errors="replace") for word in new_words.to_pylist()
        )
        new_ids = pa.array(
            map(self._encode_word, decoded_words), TOKEN_IDS_TYPE, size=len(misses)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(ids, TOKEN_IDS_TYPE, size=len(texts))


def _build_word_encoder(
    tokenizer: Tokenizer, tokenizer_spec: dict
) -> Callable[[str], list[int]]:
    """Build a function that encodes a single word into token ids.

    The library spends most of its time tracking offsets through normalization and pre-tokenization. When those
    steps use the standard configuration, simple words take a fast path that calls the model directly.
    """

    def encode_full(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    normalizers = (tokenizer_spec["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (tokenizer_spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    settings = [
        {name: step[name] for name in step.keys() - {"pattern", "trim_offsets"}}
        for step in pre_tokenizers
    ]
    if (
        normalizers != STANDARD_NORMALIZERS
        or settings != STANDARD_PRE_TOKENIZERS
        or "Regex" not in pre_tokenizers[0]["pattern"]
    ):
        return encode_full
    pre_tokenize = regex.compile(pre_tokenizers[0]["pattern"]["Regex"]).findall
    tokenize = tokenizer.model.tokenize
    added_token_first_chars = {
        token["content"][0].lower() for token in tokenizer_spec["added_tokens"]
    }

    def encode_fast(word: str) -> list[int]:
        lowercased = word.lower()
        if not (
            SIMPLE_WORD_PATTERN.fullmatch(word)
            and added_token_first_chars.isdisjoint(lowercased)
        ):
            return encode_full(word)
        return [
            token.id
            for part in pre_tokenize(lowercased)
            for token in tokenize(_to_byte_level_chars(part))
        ]

    return encode_fast


def _to_byte_level_chars(part: str) -> str:
    return (
        part
        if part.isascii()
        else part.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(job_id: uuid.UUID, tokenizer_json: str) -> CachingEncoder:
    """Return one encoder per job and process, so that tasks in the same process share its word cache."""
    return CachingEncoder(tokenizer_json)
