"""Exact substring deduplication of long byte strings, using interval expansion on Burrows-Wheeler transforms (BWT).

Segments with the same anchor are grouped into one block of bounded size. A breadth-first backward search on the
block's BWT finds the longest common prefix (LCP) of adjacent suffixes in order of increasing length (Beller, Gog,
Ohlebusch and Schnattinger, 2013). It stops at the minimum length; adjacent suffixes that still match are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, make_valid_utf8

from vitrine.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
    suffix_array,
)
from vitrine.llm.corpus import TEXT_KEY, unpack_with_results
from vitrine.llm.expressions import span
from vitrine.llm.segments import (
    SEGMENT_KEY,
    SharedSegments,
    Windows,
    remove_spans,
    searchable_texts,
)
from vitrine.llm.workspace import Materializer, scratch_tables

MATCH_SCHEMA = "anchor long, digest long, copies long, start int, end int"
NARROWING_FACTOR = 16


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, block_bytes: int = 2**18
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within or across texts.

    All occurrences are removed, including the first, and they may overlap. Adds ``removed_spans``, the maximal
    removed ranges as UTF-8 byte offsets; ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes decoded
    with U+FFFD for split characters. ``block_bytes`` limits memory per task and does not affect the result.

    Null and empty texts are preserved. ``doc_id`` does not affect matching and may be null or duplicated; a
    duplicate row counts as another occurrence. Texts are never truncated. Empty input produces empty output.
    """
    windows = Windows(min_bytes, choices=max(min_bytes * 2 // 3, 1), of_words=False)
    with scratch_tables(documents.sparkSession) as materialize:
        spans = _repeated_spans(
            searchable_texts(documents, min_bytes), windows, block_bytes, materialize
        )
        cleaned = remove_spans(documents, spans)
    kept_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return unpack_with_results(
        cleaned, "removed_spans", "kept_bytes", kept_text=kept_text
    )


def _repeated_spans(
    texts: DataFrame, windows: Windows, block_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return spans whose union covers exactly the duplicate windows in ``texts``.

    A passage that appears in many different contexts skews its anchor with more segments than fit in a block.
    Those segments are searched recursively as separate texts, using longer anchors that include the context.
    """
    shared_segments = SharedSegments(texts, windows, materialize)
    segments = materialize(shared_segments.distinct())
    is_skewed = (col("crowd_bytes") > 4 * block_bytes) & lit(windows.choices > 1)
    non_skewed = segments.filter(~is_skewed).select(
        *SEGMENT_KEY, "copies", "weight", "content"
    )
    by_anchor = non_skewed.repartition("anchor").sortWithinPartitions("anchor")
    matches = by_anchor.mapInArrow(
        partial(_search_blocks, windows.length, block_bytes), MATCH_SCHEMA
    )

    skewed = segments.filter(is_skewed).withColumnsRenamed(
        dict(zip(SEGMENT_KEY, TEXT_KEY))
    )
    if not skewed.select("copies").isEmpty():
        narrowed = Windows(
            windows.length, max(windows.choices // NARROWING_FACTOR, 1), of_words=False
        )
        inner_spans = _repeated_spans(
            skewed.select(*TEXT_KEY, "weight", "content"),
            narrowed,
            block_bytes,
            materialize,
        )
        bounding_spans = inner_spans.groupBy(*TEXT_KEY).agg(
            F.min("start"), F.max("end")
        )
        matches = matches.union(
            skewed.select(*TEXT_KEY, "copies").join(bounding_spans, TEXT_KEY)
        )
    spans = array(span(col("start"), col("end")))
    return shared_segments.locate(
        matches.select(*SEGMENT_KEY, "copies", spans.alias("spans"))
    )


def _search_blocks(
    length: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted segments into blocks at anchor boundaries and search each block."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchor_starts = np.flatnonzero(run_start_mask(buffer["anchor"].to_numpy()))
        offsets = lengths_to_offsets(pc.binary_length(buffer["content"]).to_numpy())
        block_starts = anchor_starts[
            run_start_mask(offsets[anchor_starts] // block_bytes)
        ]
        for start, stop in zip(block_starts, block_starts[1:]):
            yield _search_block(buffer[start:stop], length)
        buffer = buffer[block_starts[-1] :]
    if buffer is not None:
        yield _search_block(buffer, length)


def _search_block(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the span from the first to the last duplicate window for each segment that has any."""
    bounds = lengths_to_offsets(pc.binary_length(segments["content"]).to_numpy())
    order, bwt = burrows_wheeler(b"".join(segments["content"].to_pylist()))
    interval_by_position = np.empty_like(order)
    interval_by_position[order] = np.cumsum(lcp_array(bwt, length) < length)

    segment_idx, starts = expand_ranges(bounds[:-1], bounds[1:] - length + 1)
    intervals = interval_by_position[starts]
    is_duplicate = (
        np.bincount(intervals, segments["weight"].to_numpy()[segment_idx]) > 1
    )[intervals]
    segment_idx, starts = segment_idx[is_duplicate], starts[is_duplicate]
    run_starts = np.flatnonzero(run_start_mask(segment_idx))
    offsets = (starts - bounds[segment_idx]).astype(np.int32)
    columns = {
        name: segments[name].take(segment_idx[run_starts])
        for name in (*SEGMENT_KEY, "copies")
    }
    return pa.RecordBatch.from_pydict(
        columns
        | {
            "start": offsets[run_starts],
            "end": np.maximum.reduceat(offsets, run_starts) + length,
        }
    )


def burrows_wheeler(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array (empty suffix first) and the BWT, encoded as byte + 1 with 0 as the sentinel."""
    symbols = np.frombuffer(data, np.uint8).astype(np.uint16) + 1
    order = np.concatenate([[len(data)], suffix_array(symbols)])
    return order, np.insert(symbols, 0, 0)[order]


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP of each sorted suffix and its predecessor, capped at ``limit``, from the BWT alone.

    Suffixes with a common prefix form an interval. Prepending each possible symbol to the prefixes of
    length n gives the intervals for length n + 1. If one of these ends at an unvisited boundary, the
    suffixes on either side have an LCP of exactly n. Only those intervals need to be extended further.
    """
    size, search = len(bwt), BackwardSearch(bwt)
    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        starts, ends = search.extend(starts, ends)
        is_unvisited = lcp.take(ends) == limit
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        if not len(ends):
            break
        lcp.put(ends, length)
    return lcp[:-1]


class BackwardSearch:
    """Extends suffix array intervals by one symbol to the left."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        symbol_order = np.argsort(bwt, kind="stable")
        symbols = bwt.take(symbol_order)
        is_run_start = run_start_mask(symbols)
        rows = symbol_order.astype(np.int32)
        self._occurrences = symbols.astype(np.int64) * size + symbol_order
        self._symbol_bases = symbols[is_run_start].astype(np.int64)[:, None] * size
        # For each row, store its LF mapping and the previous and next rows with the same symbol.
        self._extended = np.empty(size, np.int32)
        self._extended[symbol_order] = np.arange(size, dtype=np.int32)
        self._earlier = np.where(is_run_start, -1, np.roll(rows, 1)).take(
            self._extended
        )
        self._later = np.where(np.roll(is_run_start, -1), size, np.roll(rows, -1)).take(
            self._extended
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-empty intervals obtained by prepending a symbol to the prefixes of disjoint intervals."""
        lengths = ends - starts
        cumulative_lengths = lengths.cumsum(dtype=np.int32)
        if cumulative_lengths[-1] > 4 * len(starts) * len(self._symbol_bases):
            # For a few wide intervals, run a rank query for each symbol at the interval boundaries.
            starts, ends = (
                self._occurrences.searchsorted(self._symbol_bases + bounds)
                for bounds in (starts, ends)
            )
            return starts[starts < ends].astype(np.int32), ends[starts < ends].astype(
                np.int32
            )
        # Scan narrow intervals in full. A symbol's first and last rows map to the new bounds, which sorting pairs up.
        rows = np.arange(cumulative_lengths[-1]) + (ends - cumulative_lengths).repeat(
            lengths
        )
        mapped_rows = self._extended.take(rows)
        first_rows = mapped_rows.compress(
            self._earlier.take(rows) < starts.repeat(lengths)
        )
        last_rows = mapped_rows.compress(self._later.take(rows) >= ends.repeat(lengths))
        first_rows.sort()
        last_rows.sort()
        return first_rows, last_rows + 1
