"""Candidate generation for deduplication: find segments that may contain a repeated window, with no false negatives.

A window is a fixed number of consecutive bytes or words in a text. Its *anchor* (minimizer) is the smallest
hash of the shorter n-grams it contains, so equal windows have equal anchors regardless of position. Adjacent
windows usually share an anchor and together form a *segment*. A segment whose anchor occurs nowhere else
cannot contain a repeat. The remaining segments are retained and deduplicated.

Segments are keyed by their anchor and a 64-bit digest of their bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from vitrine.llm.arrays import (
    Texts,
    Words,
    expand_ranges,
    ngram_hashes,
    find_segment_indices,
    run_start_mask,
    text_batches,
)
from vitrine.llm.corpus import TEXT_KEY, pack_original_columns, text_key
from vitrine.llm.expressions import slice_bytes, concat_spans, let, span
from vitrine.llm.joins import salted_join
from vitrine.llm.workspace import Materializer, distribute_task_code, store

SEGMENT_KEY = ["anchor", "digest"]
SEGMENT_SCHEMA = "text_id long, text_check long, weight long, start int, end int, anchor long, digest long, loops boolean"
BATCH_BYTES = 2**20
WINDOWS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` words or bytes, each with an anchor selected from ``choices`` n-grams.

    Word windows are compared only across texts; byte windows are also compared within a text.
    """

    length: int
    choices: int
    of_words: bool

    def __post_init__(self):
        if not 1 <= self.choices <= self.length:
            raise ValueError(
                f"windows of length {self.length} cannot have {self.choices} choices of anchor"
            )

    def may_repeat_within(self, segment: bytes) -> bool:
        """Check whether the overlap of all the segment's byte windows occurs twice, as it must if two are equal."""
        if self.of_words:
            return False
        overlap = segment[len(segment) - self.length : self.length]
        return segment.find(overlap) != segment.rfind(overlap)


def searchable_texts(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Select documents long enough to contain a window, in the input schema of :class:`SharedSegments`."""
    eligible = documents.filter(octet_length("text") >= min_bytes)
    return eligible.select(
        *text_key(),
        lit(1).cast("long").alias("weight"),
        col("text").cast("binary").alias("content"),
    )


class SharedSegments:
    """Index of the segments in ``texts`` whose anchor occurs more than once.

    ``texts`` must have a text key, binary ``content`` and a ``weight`` (the number of occurrences the row represents).
    """

    def __init__(self, texts: DataFrame, windows: Windows, materialize: Materializer):
        distribute_task_code(texts.sparkSession)
        self._texts, self._keep = texts, materialize
        segments = materialize(
            texts.mapInArrow(partial(_split_into_segments, windows), SEGMENT_SCHEMA)
        )
        has_multiple_digests = F.min("digest") != F.max("digest")
        anchor_stats = segments.groupBy("anchor").agg(
            count("*").alias("copies"),
            ((F.sum("weight") > 1) | bool_or("loops")).alias("repeated"),
            when(has_multiple_digests, F.sum(col("end") - col("start")))
            .otherwise(0)
            .alias("crowd_bytes"),
        )
        shared_anchors = materialize(anchor_stats.filter("repeated").drop("repeated"))
        self._places = materialize(
            salted_join(segments, shared_anchors, ["anchor"], [*TEXT_KEY, "start"])
        )

    def distinct(self) -> DataFrame:
        """Return distinct segments with ``content``, ``copies``, ``weight`` and text IDs ``first_id`` and ``last_id``.

        ``crowd_bytes`` is an upper bound on the total size of all segments with the same anchor, or 0 if no other
        distinct segment shares it.
        """
        deduplicated = self._places.groupBy(*SEGMENT_KEY).agg(
            F.min(struct(*TEXT_KEY, "start", "end")).alias("place"),
            F.max("text_id").alias("last_id"),
            count("*").alias("copies"),
            F.sum("weight").alias("weight"),
            F.max("crowd_bytes").alias("crowd_bytes"),
        )
        by_text = deduplicated.groupBy("place.text_id", "place.text_check").agg(
            collect_list(struct("*")).alias("wanted")
        )
        source_texts = self._texts.join(
            by_text.hint("shuffle_hash"), TEXT_KEY
        ).dropDuplicates(TEXT_KEY)

        def add_content(content: Column) -> Column:
            return transform(
                "wanted",
                lambda seg: seg.withField(
                    "content", slice_bytes(content, seg["place"])
                ),
            )

        segments = source_texts.select(
            col("text_id").alias("first_id"), inline(let(col("content"), add_content))
        )
        return segments.drop("place")

    def locate(self, segment_spans: DataFrame) -> DataFrame:
        """Return one row per span and segment occurrence, with the text key and offsets relative to that text.

        ``segment_spans`` must have the segment key, ``copies`` and an array of ``spans``, which may have extra fields.
        """
        occurrences = salted_join(
            self._places, self._keep(segment_spans), SEGMENT_KEY, [*TEXT_KEY, "start"]
        )
        spans = occurrences.select(
            *TEXT_KEY, col("start").alias("shift"), inline("spans")
        )
        return spans.withColumns(
            {name: col(name) + col("shift") for name in ("start", "end")}
        ).drop("shift")


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from documents, returning the original ``row``, merged ``removed_spans`` and ``kept_bytes``."""
    window = Window.partitionBy(*TEXT_KEY).orderBy("start")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_id = spans.withColumn("gap", col("start") > prev_end).withColumn(
        "run", count_if("gap").over(window)
    )
    merged = with_run_id.groupBy(*TEXT_KEY, "run").agg(
        span(F.min("start"), F.max("end")).alias("span")
    )
    removals = store(
        merged.groupBy(*TEXT_KEY).agg(
            sort_array(collect_list("span")).alias("removed_spans")
        )
    )

    joined = pack_original_columns(documents, *text_key()).join(
        removals.hint("shuffle_hash"), TEXT_KEY, "left"
    )
    text = col("row.text")
    removed = col("removed_spans")
    gaps = zip_with(
        array_prepend(removed["end"], 0),
        array_append(removed["start"], octet_length(text)),
        span,
    )
    kept_bytes = when(removed.isNull(), text.cast("binary")).otherwise(
        concat_spans(text, gaps)
    )
    return joined.select(
        "row",
        coalesce(removed, array()).alias("removed_spans"),
        kept_bytes.alias("kept_bytes"),
    )


def _split_into_segments(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_batches(
            batch["content"], BATCH_BYTES * min(windows.choices, 16) // 16
        ):
            starts, ends, anchors = _find_segments(texts, windows)
            row_idx = find_segment_indices(starts, texts.bounds)
            contents = [
                texts.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            columns = {
                name: batch[name].take(row_idx + texts.first_row)
                for name in (*TEXT_KEY, "weight")
            } | {
                "start": (starts - texts.bounds[row_idx]).astype(np.int32),
                "end": (ends - texts.bounds[row_idx]).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, contents), np.uint64
                ).view(np.int64),
                "loops": np.fromiter(map(windows.may_repeat_within, contents), bool),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _find_segments(
    texts: Texts, windows: Windows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start and end byte offsets into ``texts.data``, and its anchor."""
    if not windows.of_words:
        return _anchored_runs(
            np.frombuffer(texts.data, np.uint8), texts.bounds, windows
        )
    words = Words(texts)
    starts, ends, anchors = _anchored_runs(words.hashes(), words.bounds, windows)
    return words.starts[starts], words.ends[ends - 1], anchors


def _anchored_runs(
    symbols: np.ndarray, bounds: np.ndarray, windows: Windows
) -> tuple[np.ndarray, ...]:
    """Return segments as symbol ranges. Each has at most ``windows.choices`` windows, so they all overlap."""
    changes, anchors = _anchor_changes(symbols, windows)
    limits = np.maximum(bounds[1:] - windows.length + 1, bounds[:-1])
    split_points = np.unique(np.concatenate([changes, bounds, limits]))
    in_bounds = (
        split_points[:-1] < limits[find_segment_indices(split_points[:-1], bounds)]
    )
    run_starts = split_points[:-1][in_bounds]
    run_ends = split_points[1:][in_bounds]
    run_idx, chunk_idx = expand_ranges(
        np.zeros_like(run_starts), -((run_starts - run_ends) // windows.choices)
    )
    starts = run_starts[run_idx] + chunk_idx * windows.choices
    ends = np.minimum(run_ends[run_idx], starts + windows.choices) + windows.length - 1
    return starts, ends, anchors[find_segment_indices(starts, changes)]


def _anchor_changes(
    symbols: np.ndarray, windows: Windows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows whose anchor differs from the previous window's."""
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(symbols) - windows.length + 1, WINDOWS_PER_BATCH):
        batch = symbols[offset : offset + WINDOWS_PER_BATCH + windows.length - 1]
        min_hashes = ngram_hashes(batch, windows.length - windows.choices + 1)
        width = 1
        while width < windows.choices:
            step = min(width, windows.choices - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        positions.append(run_starts + offset)
        anchors.append(min_hashes[run_starts])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changed = run_start_mask(anchors)
    return positions[changed], anchors[changed]
