"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by user, order or session sorts each group in one task, so a hot key such as a
shared guest account or a crawler bottlenecks the job. This module range-partitions skewed groups into
blocks. Each block is pre-aggregated, a window over those few partial aggregates computes the values
before and after each block, and the result is added to the block as one carry row. Other groups are
not split, and in both cases the rows are shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from vitrine.operators.skew import find_skewed_groups
from vitrine.storage import materialize

Aggregate = Callable[[Column | str], Column]
SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row; null if there are none.

    ``aggregate`` must be able to merge its own partial results, as ``sum``, ``min`` and ``max`` can.
    """

    aggregate: Aggregate
    value: Column
    direction: Callable[[Column | str], Column]


def before(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Define an aggregate of ``value`` over the preceding rows of the group."""
    return RunningAggregate(aggregate, value, asc)


def after(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Define an aggregate of ``value`` over the following rows of the group."""
    return RunningAggregate(aggregate, value, desc)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order`` ascending.

    Null keys are grouped like any other value, and ties in ``order`` are broken arbitrarily.
    ``rows`` is materialized eagerly to detect skew, so select only the required columns first.
    """
    # The row id allows a block boundary to fall between tied rows.
    helper_cols = {
        "_group": xxhash64(lit(0), *keys),
        "_row": monotonically_increasing_id(),
    }
    materialized = materialize(rows.withColumns(helper_cols))
    group_keys = keys or ["_group"]
    with_values = materialized.withColumns(
        {name: spec.value for name, spec in columns.items()}
    )
    skewed_groups = find_skewed_groups(materialized, "_group", [*order, "_row"])
    if skewed_groups is None:
        return _apply_prefix_scan(with_values, group_keys, order, columns).drop(
            *helper_cols
        )

    with_blocks = with_values.withColumn("_block", skewed_groups.block)
    agg_exprs = (spec.aggregate(name).alias(name) for name, spec in columns.items())
    block_aggs = (
        with_blocks.filter(skewed_groups.member)
        .groupBy(*group_keys, "_block")
        .agg(*agg_exprs)
    )
    carry_rows = _apply_prefix_scan(
        block_aggs, group_keys, ["_block"], columns
    ).withColumn("_carried", lit(True))
    combined = with_blocks.unionByName(carry_rows, allowMissingColumns=True)
    scanned = _apply_prefix_scan(
        combined, [*group_keys, "_block"], order, columns, leading=[desc("_carried")]
    )
    return scanned.filter(isnull("_carried")).drop(*helper_cols, "_block", "_carried")


def _apply_prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Mapping[str, RunningAggregate],
    leading: SortOrder = (),
) -> DataFrame:
    """Replace each of ``columns`` with its running aggregate. ``leading`` sorts first in both directions."""
    preceding = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            name: spec.aggregate(name).over(
                preceding.orderBy(*leading, *map(spec.direction, order))
            )
            for name, spec in columns.items()
        }
    )


def with_event_time_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    tie_break: Column | str = "event_id",
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by event time, then ``tie_break``."""
    return with_running_aggregates(events, keys, ["event_time", tie_break], **columns)


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based row number within each group, as a skew-tolerant alternative to ``row_number``."""
    with_counts = with_running_aggregates(
        rows, keys, order, **{name: before(F.sum, lit(1))}
    )
    return with_counts.withColumn(name, coalesce(name, lit(0)) + 1)
