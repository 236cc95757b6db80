"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of
every benchmark item is looked up by binary search, which yields the position and full length of each
exact match. The benchmark is broadcast to the executors in blocks of bounded size.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from vitrine.llm.arrays import (
    Texts,
    Words,
    lengths_to_offsets,
    expand_ranges,
    find_segment_indices,
    suffix_array,
    text_batches,
)
from vitrine.llm.corpus import pack_original_columns, hashable_row, unpack_with_results
from vitrine.llm.expressions import null_to_empty
from vitrine.llm.workspace import scratch_tables, distribute_task_code, store
from vitrine.operators.lookup import Dimension

# Words consist of ASCII digits, ASCII letters and any non-ASCII characters.
SEPARATORS = bytes(
    byte
    for byte in range(128)
    if chr(byte) not in string.digits + string.ascii_lowercase
)
ITEM_OVERHEAD_BYTES = 32


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Search each document's ``text`` for passages from ``benchmark``, which has ``item_id`` and ``text`` columns.

    A match must span at least ``min_words`` words, or the whole of a shorter item. ASCII case and punctuation
    are ignored. Adds ``n_words``; ``matches``, the maximal matches, each with its ``item_id`` and its ``start``,
    ``length`` and ``item_start`` in words; ``longest_match``; ``n_hit``, the number of words covered by any
    match; the sorted ``item_ids``; and ``contaminated``.

    A benchmark larger than ``block_bytes`` is searched in multiple passes, which materialize only their matches.
    Neither ``block_bytes`` nor ``shard_bytes`` affects the result; a text over ``shard_bytes`` gets its own shard.

    Null and empty texts have no words and match nothing. Each document row is checked independently of its id.
    Duplicate items count once. An item with a null id still sets ``contaminated`` but is omitted from ``item_ids``.
    Empty ``documents`` produces no rows, and an empty benchmark produces no matches.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    spark = documents.sparkSession
    distribute_task_code(spark)
    items = benchmark.select(
        "item_id", null_to_empty("text").cast("binary").alias("content")
    )
    total_bytes = items.agg(F.sum(length("content") + ITEM_OVERHEAD_BYTES)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "content"), lit(num_blocks)) == block_id
        ).distinct()
        search_result = _make_search_function(block_items, min_words, shard_bytes)(
            col("row.text")
        )
        return (
            pack_original_columns(documents)
            .withColumn("found", search_result)
            .select("row", "found.*")
        )

    results = search_block(0)
    matches = col("matches")
    if num_blocks > 1:
        results = _merge_matches(results, map(search_block, range(1, num_blocks)))
    return unpack_with_results(
        results.withColumn("matches", sort_array(matches)),
        "n_words",
        "matches",
        longest_match=coalesce(array_max(matches["length"]), lit(0)),
        n_hit=_count_covered_words(matches),
        item_ids=sort_array(array_distinct(array_compact(matches["item_id"]))),
        contaminated=size(matches) > 0,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 10
) -> DataFrame:
    """Return the rows of ``documents``, unchanged, for which :func:`find_benchmark_matches` finds no match."""
    flagged = find_benchmark_matches(
        pack_original_columns(documents, "text"), benchmark, min_words
    )
    return unpack_with_results(flagged.filter(~col("contaminated")))


def _merge_matches(
    first_pass: DataFrame, other_passes: Iterator[DataFrame]
) -> DataFrame:
    """Append the other passes' ``matches`` to the first pass, materializing them once per distinct matching text."""
    digest = unhex(sha2("row.text", 256)).alias("digest")
    with scratch_tables(first_pass.sparkSession) as materialize:
        hits = [
            materialize(
                df.filter(size("matches") > 0).select(digest, "matches").distinct()
            )
            for df in other_passes
        ]
        merged_matches = flatten(collect_list("matches")).alias("further")
        extra_matches = store(
            reduce(DataFrame.union, hits).groupBy("digest").agg(merged_matches)
        )
    joined = Dimension(extra_matches, ["digest"]).attach_to(
        first_pass.select("*", digest), [hashable_row()]
    )
    return joined.withColumn("matches", concat("matches", coalesce("further", array())))


def _count_covered_words(matches: Column) -> Column:
    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        covered_words = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(covered_words.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), add_match
    )["words"]


def _make_search_function(items: DataFrame, min_words: int, shard_bytes: int):
    """Build a UDF that returns each text's ``n_words`` and its ``matches`` against one block of benchmark items."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())
    match_schema = f"start: long, length: long, item_id: {items.schema['item_id'].dataType.simpleString()}, item_start: long"

    @arrow_udf(f"n_words long, matches array<struct<{match_schema}>>")
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        suffixes = ItemSuffixes(broadcast_items.value, min_words)
        for batch in batches:
            yield pa.concat_arrays(
                [
                    suffixes.find_in(Shard(texts))
                    for texts in text_batches(batch, shard_bytes)
                ]
            )

    # Mark as nondeterministic so that Spark does not evaluate the UDF again for a filter on its result.
    return search_shards.asNondeterministic()


class WordSequence:
    """Texts encoded as one sequence of 1-based word ids, each terminated by 0. Text i starts at ``bounds[i]``."""

    def __init__(self, texts: Texts):
        words = Words(texts.lower(), SEPARATORS)
        encoded = words.spelled().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
        self.lengths = np.diff(words.bounds)
        self.bounds = lengths_to_offsets(self.lengths + 1)


class Shard(WordSequence):
    """Training texts and their suffix array, ``order``. Suffixes starting with word w begin at row ``word_rows[w]``."""

    def __init__(self, texts: Texts):
        super().__init__(texts)
        self.order = suffix_array(self.symbols + 1)
        self.word_rows = lengths_to_offsets(np.bincount(self.symbols))

    def first_row(
        self, lows: np.ndarray, highs: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose next word id is at least the range's target.

        All suffixes in a range must share a prefix of ``depth`` words.
        """
        lows, highs = lows.copy(), highs.copy()
        pending = np.flatnonzero(lows < highs)
        while len(pending):
            mids = (lows[pending] + highs[pending]) // 2
            below_target = self.symbols[self.order[mids] + depth] < targets[pending]
            lows[pending[below_target]] = mids[below_target] + 1
            highs[pending[~below_target]] = mids[~below_target]
            pending = pending[lows[pending] < highs[pending]]
        return lows


class ItemSuffixes(WordSequence):
    """All suffixes of a block of benchmark items."""

    def __init__(self, items: pa.Table, min_words: int):
        contents = items["content"].to_pylist()
        super().__init__(
            Texts(
                b"".join(contents),
                lengths_to_offsets([len(content) for content in contents]),
            )
        )
        self._ids = items["item_id"].combine_chunks()
        self._min_words = min_words
        self._needed = np.repeat(np.minimum(self.lengths, min_words), self.lengths + 1)

    def find_in(self, shard: Shard) -> pa.StructArray:
        """Return the word count and maximal matches for each text in the shard."""
        raw_matches = np.concatenate(
            [np.empty((3, 0), np.int64), *self._maximal_matches(shard)], axis=1
        )
        starts, lengths, suffixes = raw_matches[:, np.argsort(raw_matches[0])]
        item_indices = find_segment_indices(suffixes, self.bounds)
        fields = {
            "start": starts - shard.bounds[find_segment_indices(starts, shard.bounds)],
            "length": lengths,
            "item_id": self._ids.take(item_indices),
            "item_start": suffixes - self.bounds[item_indices],
        }
        offsets = np.searchsorted(starts, shard.bounds).astype(np.int32)
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
        )
        return pa.StructArray.from_arrays(
            [shard.lengths, matches], ["n_words", "matches"]
        )

    def _maximal_matches(self, shard: Shard) -> Iterator[np.ndarray]:
        """Yield matches as arrays with three rows: offsets in the shard, lengths and offsets in the item block.

        The search is vectorized: all item suffixes narrow their suffix array ranges together, one word per
        iteration. A training suffix that drops out of a range has matched exactly the words compared so far.
        """
        shard_word_ids = (
            pc.index_in(self.vocabulary, value_set=shard.vocabulary)
            .fill_null(-2)
            .to_numpy()
            + 1
        )
        word_ids = np.concatenate([[-1], shard_word_ids])[self.symbols]
        # Skip suffixes that hit the end of the item, or a word missing from the shard, before the minimum length.
        stop_positions = np.flatnonzero(word_ids < 0)
        max_lengths = np.repeat(
            stop_positions, np.diff(stop_positions, prepend=-1)
        ) - np.arange(len(word_ids))
        suffixes = np.flatnonzero((word_ids > 0) & (max_lengths >= self._needed))
        lows = shard.word_rows[word_ids[suffixes]]
        highs = shard.word_rows[word_ids[suffixes] + 1]
        depth = 1
        while len(suffixes):
            next_word_ids = word_ids[suffixes + depth]
            new_lows = shard.first_row(lows, highs, depth, next_word_ids)
            new_highs = shard.first_row(new_lows, highs, depth, next_word_ids + 1)
            narrowed = np.flatnonzero(
                (self._needed[suffixes] <= depth)
                & (new_highs - new_lows < highs - lows)
            )
            for dropped_lows, dropped_highs in (
                ((lows, new_lows), (new_highs, highs)) if len(narrowed) else ()
            ):
                range_indices, rows = expand_ranges(
                    dropped_lows[narrowed], dropped_highs[narrowed]
                )
                starts = shard.order[rows]
                matched_suffixes = suffixes[narrowed[range_indices]]
                is_maximal = shard.symbols[starts - 1] != word_ids[matched_suffixes - 1]
                yield np.stack([starts, np.full_like(starts, depth), matched_suffixes])[
                    :, is_maximal
                ]

            active = new_lows < new_highs
            if depth == self._min_words:
                # Prune suffixes whose occurrences all extend one word to the left, as none of them can be maximal.
                active[1:] &= (np.diff(suffixes) > 1) | (
                    (highs - lows)[1:] > (new_highs - new_lows)[:-1]
                )
            suffixes = suffixes[active]
            lows = new_lows[active]
            highs = new_highs[active]
            depth = depth + 1
