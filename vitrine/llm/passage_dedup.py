"""Cross-document passage deduplication using prefix-partitioned suffix trees.

Suffixes are partitioned by variable-length prefixes: frequent prefixes are extended, and rare ones are
combined into groups that fit in a single task (Mansour, Allam, Skiadopoulos and Kalnis, 2011).
Each task builds its group's subtrees down to the minimum passage length. Internal nodes at that depth
are repeats, and consecutive repeats in a text are merged into maximal repeated passages.

Suffixes store hashes instead of words. Tree edges span 1, 2, 6, 18, ... words and are labelled with their
64-bit hashes, so a false match requires a hash collision between edges of the same parent node.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from vitrine.llm.arrays import (
    Words,
    expand_ranges,
    ngram_hashes,
    run_start_mask,
    text_batches,
)
from vitrine.llm.corpus import unpack_with_results
from vitrine.llm.segments import (
    BATCH_BYTES,
    SEGMENT_KEY,
    SharedSegments,
    Windows,
    remove_spans,
    searchable_texts,
)
from vitrine.llm.workspace import Materializer, scratch_tables
from vitrine.session import get_shuffle_partitions

Edges = dict[str, tuple[int, int]]

SUFFIX_SCHEMA = "segment long, first_id long, last_id long, start int, end int"
EDGE_GROWTH = 3
PREFIX_BASE = 1_000_003
MIN_GROUP_SIZE = 2**12
SAMPLES_PER_GROUP = 2**9
# Each level has at most two frequent prefixes per group, so this bounds the size of the broadcast prefix table.
MAX_GROUPS = 2**21


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, group_size: int = 2**18
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are compared exactly, ignoring the ASCII whitespace between them. Adds ``removed_spans`` (offsets into
    the UTF-8 text) and ``kept_text`` (the remaining text, with its layout preserved). ``group_size`` is the
    approximate number of suffixes a task holds in memory; it does not affect the result.

    Null and empty texts are unchanged. Rows with the same ``doc_id`` are not deduplicated against each other,
    and rows with a null ``doc_id`` are excluded from matching. Texts are searched in full, regardless of length.
    Empty input returns an empty DataFrame.
    """
    windows = Windows(min_words, choices=max(min_words * 2 // 3, 1), of_words=True)
    texts = searchable_texts(
        documents.filter(col("doc_id").isNotNull()), min_bytes=2 * min_words - 1
    )
    with scratch_tables(documents.sparkSession) as materialize:
        shared = SharedSegments(texts, windows, materialize)
        repeats = shared.locate(
            _repeats_by_segment(shared.distinct(), windows, group_size, materialize)
        )
        cleaned = remove_spans(
            documents, repeats.filter(col("first_id") < col("text_id"))
        )
    return unpack_with_results(
        cleaned, "removed_spans", kept_text=col("kept_bytes").cast("string")
    )


def _repeats_by_segment(
    segments: DataFrame, windows: Windows, group_size: int, materialize: Materializer
) -> DataFrame:
    """Find each segment's ``spans`` that occur in multiple documents, with the smallest document ID as ``first_id``."""
    edges = _edge_ranges(windows.length)
    segments_with_id = materialize(
        segments.withColumn("segment", monotonically_increasing_id())
    )
    groups = partition_by_prefix(
        segments_with_id, windows, group_size, materialize
    ).groupBy("group")
    leaves = groups.applyInArrow(
        lambda group: find_max_depth_suffixes(group, list(edges)),
        "segment long, start int, end int, first_id long",
    )
    # All windows in a segment overlap, so any subset of them merges into a single span.
    passages = leaves.repartition("segment").groupBy("segment", "first_id")
    spans = passages.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    repeats = spans.groupBy("segment").agg(
        collect_list(struct("start", "end", "first_id")).alias("spans")
    )
    return repeats.join(segments_with_id, "segment").select(
        *SEGMENT_KEY, "copies", "spans"
    )


def _edge_ranges(min_words: int) -> Edges:
    """Map each level's edge label column to the range of word offsets it covers within a suffix."""
    depths = [0, 1]
    while depths[-1] < min_words:
        depths.append(min(depths[-1] * EDGE_GROWTH, min_words))
    return {
        f"edge_{level}": word_range for level, word_range in enumerate(pairwise(depths))
    }


def partition_by_prefix(
    segments: DataFrame, windows: Windows, group_size: int, materialize: Materializer
) -> DataFrame:
    """Assign each suffix a ``group`` by its shortest prefix whose frequency is below half the group size.

    ``segments`` must be materialized. Prefix frequencies are estimated from a sample, like range partition
    boundaries. The estimate only affects load balancing, since equal windows are always routed the same way.

    A full window that is still too frequent is a hot key and is itself a maximum-depth node. Its suffixes inherit
    its document ID range, so they no longer need to be co-located and are distributed evenly to avoid skew.
    """
    edges = _edge_ranges(windows.length)
    contents = segments.select("segment", "first_id", "last_id", "content")
    max_suffixes = segments.count() * windows.choices
    balanced_size = max_suffixes // (8 * get_shuffle_partitions(segments.sparkSession))
    group_size = max(
        min(group_size, max(balanced_size, MIN_GROUP_SIZE)), max_suffixes // MAX_GROUPS
    )
    fraction = min(SAMPLES_PER_GROUP / group_size, 1.0)
    sample = contents.sample(fraction, seed=0).mapInArrow(
        partial(_list_prefixes, edges), "prefix long, whole boolean"
    )
    counts = materialize(sample.groupBy("prefix", "whole").count())
    n_groups = math.ceil(
        (counts.filter("whole").agg(F.sum("count")).first()[0] or 1)
        / fraction
        / group_size
    )
    frequent = counts.filter(col("count") > fraction * group_size / 2).toArrow()

    frequent_bc = segments.sparkSession.sparkContext.broadcast(
        np.sort(frequent["prefix"].to_numpy())
    )
    schema = ", ".join(
        [SUFFIX_SCHEMA, *(f"{edge} long" for edge in edges), "prefix long"]
    )
    suffixes = contents.mapInArrow(partial(_route_suffixes, edges, frequent_bc), schema)
    key = col("prefix")
    if frequent["whole"].to_numpy().any():
        hot_keys = segments.sparkSession.createDataFrame(
            frequent.filter(frequent["whole"]).select(["prefix"])
        )
        id_range = [
            F.min("first_id").alias("lowest"),
            F.max("last_id").alias("highest"),
        ]
        nodes = materialize(
            suffixes.join(broadcast(hot_keys), "prefix", "left_semi")
            .groupBy("prefix")
            .agg(*id_range)
        )
        inherited_ids = {
            "first_id": coalesce("lowest", "first_id"),
            "last_id": coalesce("highest", "last_id"),
        }
        suffixes = suffixes.join(broadcast(nodes), "prefix", "left").withColumns(
            inherited_ids
        )
        key = when(isnull("lowest"), key).otherwise(xxhash64("segment", "start"))
    return suffixes.withColumn("group", pmod(xxhash64(key), lit(n_groups))).drop(
        "prefix", "lowest", "highest"
    )


def _expand_suffixes(
    edges: Edges, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, list[np.ndarray]]]:
    """Expand batches of segments into suffixes, yielding their columns and their prefix hashes at each tree level."""
    depth = max(end for _, end in edges.values())
    for batch in batches:
        for texts in text_batches(batch["content"], BATCH_BYTES):
            words = Words(texts)
            hashes = words.hashes()
            row_idx, word_idx = expand_ranges(
                words.bounds[:-1], words.bounds[1:] - depth + 1
            )
            columns = {
                name: batch[name].take(row_idx + texts.first_row)
                for name in ("segment", "first_id", "last_id")
            }
            columns["start"] = (words.starts[word_idx] - texts.bounds[row_idx]).astype(
                np.int32
            )
            columns["end"] = (
                words.ends[word_idx + depth - 1] - texts.bounds[row_idx]
            ).astype(np.int32)
            for name, (start, end) in edges.items():
                columns[name] = ngram_hashes(hashes, end - start)[
                    word_idx + start
                ].view(np.int64)
            yield columns, list(
                accumulate(
                    map(columns.get, edges),
                    lambda acc, label: acc * PREFIX_BASE + label,
                )
            )


def _list_prefixes(
    edges: Edges, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, prefixes in _expand_suffixes(edges, batches):
        for level in prefixes:
            yield pa.RecordBatch.from_pydict(
                {"prefix": level, "whole": np.full(len(level), level is prefixes[-1])}
            )


def _route_suffixes(
    edges: Edges, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns, (prefix, *longer_prefixes) in _expand_suffixes(edges, batches):
        for longer_prefix in longer_prefixes:
            is_frequent = np.searchsorted(
                frequent.value, prefix, "right"
            ) > np.searchsorted(frequent.value, prefix)
            prefix = np.where(is_frequent, longer_prefix, prefix)
        yield pa.RecordBatch.from_pydict(columns | {"prefix": prefix})


def find_max_depth_suffixes(suffixes: pa.Table, edges: Sequence[str]) -> pa.Table:
    """Build a group's subtrees level by level and return the suffixes under the maximum-depth nodes.

    Branches that contain only one document are pruned. Each suffix is assigned the ``first_id`` of its node.
    """
    first_ids = suffixes["first_id"].to_numpy()
    last_ids = suffixes["last_id"].to_numpy()
    leaves = np.arange(len(suffixes))
    nodes = np.zeros_like(leaves)
    for edge in edges:
        labels = suffixes[edge].to_numpy()[leaves]
        order = np.lexsort((labels, nodes))
        leaves = leaves[order]
        is_child_start = run_start_mask(nodes[order]) | run_start_mask(labels[order])
        child_starts = np.flatnonzero(is_child_start)
        nodes = np.cumsum(is_child_start) - 1
        first_id = np.minimum.reduceat(first_ids[leaves], child_starts)
        has_multiple_docs = (
            first_id < np.maximum.reduceat(last_ids[leaves], child_starts)
        )[nodes]
        leaves = leaves[has_multiple_docs]
        nodes = nodes[has_multiple_docs]
    return (
        suffixes.select(["segment", "start", "end"])
        .take(leaves)
        .append_column("first_id", [first_id[nodes]])
    )
