"""Detection and range partitioning of skewed groups that are too large for one task.

Block boundaries are sampled, as in a distributed sort. They affect only load balancing: every row
is assigned to a block, and results do not depend on where the boundaries fall.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from vitrine.session import get_shuffle_partitions

BLOCKS_PER_PARTITION = 16
MAX_BLOCKS = 2**14
SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class SkewedGroups:
    """Expressions for whether a row is a ``member`` of a skewed group, and for its ``block`` number if so."""

    member: Column
    block: Column


def find_skewed_groups(
    df: DataFrame, group_col: str, order: Sequence[Column | str]
) -> SkewedGroups | None:
    """Split groups that would fill half a shuffle partition into blocks; return None if there are none.

    ``group_col`` must be an integer column. Blocks are numbered by ``order`` and are roughly equal in size
    regardless of the data distribution. ``df`` is read twice, so it should be materialized.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_blocks = min(num_partitions * BLOCKS_PER_PARTITION, MAX_BLOCKS)
    sample_size = num_blocks * SAMPLES_PER_BLOCK
    sort_key = struct(group_col, *order)
    sort_keys = df.select(sort_key.alias("place"))
    sample = sort_keys.sample(
        sample_size / max(df.count(), sample_size), seed=0
    ).orderBy("place")
    sampled_rows = (
        sample.limit(2 * sample_size)
        .select(col("place")[group_col], to_json("place"))
        .collect()
    )
    split_points = sampled_rows[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]

    skew_threshold = max(num_blocks / num_partitions / 2, 1)
    skewed_keys = {
        key
        for key, count in Counter(key for key, _ in split_points).items()
        if count > skew_threshold
    }
    if not skewed_keys:
        return None
    json_bounds = [json_bound for key, json_bound in split_points if key in skewed_keys]
    bounds = from_json(
        lit(f"[{','.join(json_bounds)}]"), ArrayType(sort_keys.schema["place"].dataType)
    )
    is_skewed = col(group_col).isin(sorted(skewed_keys))
    return SkewedGroups(
        is_skewed, when(is_skewed, _bisect(bounds, len(json_bounds), sort_key))
    )


def _bisect(bounds: Column, num_bounds: int, value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds, index + step) <= value, index + step
        ).otherwise(index)

    steps = [2**bit for bit in reversed(range(num_bounds.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
