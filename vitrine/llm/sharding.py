"""Range-partition a corpus into contiguous shards, minimizing the largest shard without splitting a group.

Groups are sorted and assigned cumulative offsets. A greedy pass checks whether a shard capacity is feasible,
binary search finds the smallest feasible capacity, and split points are chosen within that capacity.

The search loads group boundaries lazily. It assumes that unloaded ranges can be split at any offset, loads the
pages of groups that contain the resulting split points, and repeats. Once all split points fall on known
boundaries they are feasible and meet a lower bound, so they are optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exists,
    expr,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from vitrine.llm.corpus import pack_original_columns, unpack_with_results
from vitrine.llm.expressions import null_to_empty
from vitrine.llm.workspace import scratch_tables, store
from vitrine.operators.running import before, with_running_aggregates

GROUPS_PER_PAGE = 256


def text_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus one separator."""
    return octet_length(null_to_empty("text")).cast("long") + 1


def text_group() -> Column:
    """Return a hash key that groups identical texts and gives distinct texts a deterministic pseudorandom order."""
    return unhex(sha2(null_to_empty("text"), 256))


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based ``slot`` within the shard, ordered by ``group`` and ``doc_id``.

    Rows with the same ``group`` (by default, identical texts) go to the same shard. The maximum total ``size``
    (by default, :func:`text_size`) per shard is minimized, and the other shards are balanced within that limit.
    All columns of ``rows`` are shuffled, so drop unneeded columns first.

    Null texts are treated as empty, null groups form one group, and a null size or a size below 1 counts as 1.
    Rows with the same group and id get consecutive slots in arbitrary order. Shards may be empty if a few groups
    hold most of the bytes. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest((text_size() if size is None else size).cast("long"), lit(1))
    sized_df = pack_original_columns(
        rows,
        size.alias("size"),
        (text_group() if group is None else group).alias("group"),
        "doc_id",
    )
    running_totals = {
        "start": before(F.sum, col("size")),
        "position": before(F.sum, lit(1)),
    }
    offsets_df = store(
        with_running_aggregates(
            sized_df, [], ["group", "doc_id"], **running_totals
        ).fillna(0, list(running_totals))
    )
    with scratch_tables(rows.sparkSession) as materialize:
        start = col("start")
        group_ranges_df = offsets_df.groupBy("group").agg(
            F.min(start), F.max(start + col("size")), F.min("position")
        )
        boundaries = GroupBoundaries(
            materialize(group_ranges_df.drop("group").toDF("start", "end", "position"))
        )
        shard_starts = minimax_cuts(boundaries, num_shards)
        while boundaries.read_missing_pages():
            shard_starts = minimax_cuts(boundaries, num_shards)

    sharded_df = offsets_df.withColumn(
        "shard", _floor_index(shard_starts, col("start"))
    )
    first_positions = _long_array_literal(
        [boundaries.rows_before(offset) for offset in shard_starts]
    )
    return unpack_with_results(
        sharded_df, "shard", slot=col("position") - first_positions[col("shard")]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in part-number order preserves slot order.
    """
    sharded_df.sort("shard", "slot").write.partitionBy("shard").parquet(path)


class GroupBoundaries:
    """Boundary offsets between consecutive groups, loaded on demand in pages.

    ``groups_df`` is a materialized table of each group's ``start``, ``end`` and the ``position`` of its first row.
    """

    def __init__(self, groups_df: DataFrame):
        stats = groups_df.agg(
            count("*"), F.max("end"), F.max(col("end") - col("start"))
        ).first()
        num_groups, self.total, self.largest = (value or 0 for value in stats)
        self._groups, self._page_size = groups_df, GROUPS_PER_PAGE * self.total // max(
            num_groups, 1
        )
        self._known: list[tuple[int, int, int]] = []
        self._missing: set[int] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the floor and ceiling boundaries of an offset. An offset on an unloaded page counts as a boundary."""
        if not 0 < offset < self.total:
            return (min(max(offset, 0), self.total),) * 2
        start, end, _ = self._last_starting_by(offset)
        if end <= offset:
            self._missing.add(offset // self._page_size)
        return (start, end) if start < offset < end else (offset, offset)

    def rows_before(self, boundary: int) -> int:
        """Return the number of rows before ``boundary``, which must be the start of a loaded group."""
        return self._last_starting_by(boundary)[2]

    def forget_missing_pages(self) -> None:
        """Discard pending page requests whose results are no longer needed."""
        self._missing.clear()

    def read_missing_pages(self) -> bool:
        """Load the groups on all pending pages and return whether any pages were pending."""
        if not self._missing:
            return False
        pages = sorted(self._missing)
        first_page = expr(f"start div {self._page_size}")
        last_page = expr(f"(`end` - 1) div {self._page_size}")
        spans_page = (last_page - first_page > 1) & exists(
            _long_array_literal(pages), lambda page: page.between(first_page, last_page)
        )
        group_rows = self._groups.filter(
            first_page.isin(pages) | last_page.isin(pages) | spans_page
        ).collect()
        self._known = sorted({*self._known, *map(tuple, group_rows)})
        return True

    def _last_starting_by(self, offset: int) -> tuple[int, int, int]:
        index = bisect_right(self._known, offset, key=lambda group: group[0])
        return self._known[index - 1] if index else (0, 0, 0)


def minimax_cuts(boundaries: GroupBoundaries, num_shards: int) -> list[int]:
    """Return the shard start offsets that minimize the size of the largest shard."""

    def is_feasible(capacity: int) -> bool:
        end_offset = 0
        for _ in range(num_shards):
            end_offset = boundaries.around(end_offset + capacity)[0]
        return end_offset == boundaries.total

    ideal_size = -(-boundaries.total // num_shards)
    candidates = range(
        max(ideal_size, boundaries.largest), ideal_size + boundaries.largest + 1
    )
    capacity = candidates[bisect_left(candidates, True, key=is_feasible)]
    boundaries.forget_missing_pages()

    # Filling each shard to capacity would leave the last ones underfilled. Instead, split at the boundary nearest
    # to an even share of the remainder, but no earlier than a greedy fill from the end would split.
    min_starts = [boundaries.total]
    for _ in range(num_shards - 1):
        min_starts.append(boundaries.around(min_starts[-1] - capacity)[1])
    shard_starts = [0]
    for remaining in range(num_shards, 1, -1):
        target = shard_starts[-1] + max(
            (boundaries.total - shard_starts[-1]) // remaining, 1
        )
        lower, upper = boundaries.around(target)
        nearest = (
            lower
            if lower > shard_starts[-1] and target - lower <= upper - target
            else upper
        )
        shard_starts.append(
            min(
                max(nearest, min_starts[remaining - 1]),
                boundaries.around(shard_starts[-1] + capacity)[0],
            )
        )
    return shard_starts


def _long_array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(str(list(values))), "array<long>")


def _floor_index(ascending: Sequence[int], value: Column) -> Column:
    """Return the index of the last element less than or equal to ``value``, using binary search."""
    sorted_array = _long_array_literal(ascending)
    steps = [2**bit for bit in reversed(range(len(ascending).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(
            get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
