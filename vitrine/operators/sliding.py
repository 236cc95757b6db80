"""Sliding event-time window aggregation, with one definition shared by streaming and batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
)

from vitrine.functions.clock import SECOND, format_duration, floor_to, bucket_index
from vitrine.operators.reuse import with_pushdown_barrier
from vitrine.operators.running import Aggregate

# How long a window accepts late events after its end.
ALLOWED_LATENESS = 10 * SECOND

# Time bucket size, in window lengths. Only rows near a boundary are replicated into both buckets.
SPANS_PER_BUCKET = 32

# Output column -> (aggregate, value). The aggregate must be able to merge its own partial results, like sum and max.
Measures = Mapping[str, tuple[Aggregate, Column]]


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``length`` milliseconds that start every ``slide`` from the epoch and exclude their end."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def ends(self) -> tuple[int, int]:
        """The interval and offset of the window ends. Windows that share both close at the same times."""
        return self.slide, self.length % self.slide

    def first_end_after(self, millis: Column) -> Column:
        """Return the end of the earliest window that is still open at ``millis``."""
        return floor_to(millis - self.length, self.slide) + self.slide + self.length

    def last_end_around(self, millis: Column) -> Column:
        """Return the end of the latest window that contains ``millis``."""
        return floor_to(millis, self.slide) + self.length


def build_aggregate_columns(measures: Measures) -> list[Column]:
    """Build an aliased aggregate expression for each measure."""
    return [
        aggregate(value).alias(name) for name, (aggregate, value) in measures.items()
    ]


def aggregate_stream_windows(
    events: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Measures,
    length: Column,
) -> DataFrame:
    """Totals per ``window_end``, in epoch milliseconds, and key of a stream that has a watermark on ``ts``.

    Each row counts in the last ``length`` of the ``windows`` only, so shorter ones can share their ends and state.
    """
    window = F.window(
        "ts", format_duration(windows.length), format_duration(windows.slide)
    )
    window_end = unix_millis("window.end")
    return (
        events.select(*events.drop("ts").columns, window)
        .filter(col("event_time") >= window_end - length)
        .groupBy(*keys, "window")
        .agg(*build_aggregate_columns(measures))
        .select(window_end.alias("window_end"), *keys, *measures)
    )


def aggregate_windows(
    events: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Measures,
    lateness: int | None = None,
    watermark: Column | None = None,
) -> DataFrame:
    """Totals per window and key of stored events. Bounds are epoch milliseconds.

    Events that share all their windows are summed up into panes first, so overlapping windows multiply
    those partial totals and not the events. Two options reproduce what a stream would do. With ``lateness``,
    only windows that end at least that long before the newest event are returned. With ``watermark``,
    an event misses the windows that end at or before its value.
    """
    event_time = col("event_time")
    effective_time = (
        event_time if watermark is None else greatest(event_time, watermark)
    )
    panes = events.groupBy(
        windows.first_end_after(effective_time).alias("first_end"),
        windows.last_end_around(event_time).alias("last_end"),
        *keys,
    ).agg(F.max(event_time).alias("newest"), *build_aggregate_columns(measures))
    if lateness is not None:
        panes = with_pushdown_barrier(panes)
        final_watermark = panes.agg(F.max("newest") - lateness).scalar()
        panes = panes.withColumn("last_end", least("last_end", final_watermark))
    return (
        _explode_panes_to_windows(
            panes.filter(col("first_end") <= col("last_end")), windows, keys
        )
        .groupBy(*keys, "stretch", "window_end")
        .agg(
            *(aggregate(name).alias(name) for name, (aggregate, _) in measures.items())
        )
        .select(
            (col("window_end") - windows.length).alias("window_start"),
            "window_end",
            *keys,
            *measures,
        )
    )


def _explode_panes_to_windows(
    panes: DataFrame, windows: SlidingWindows, keys: Sequence[str]
) -> DataFrame:
    """Explode each pane into one row per ``window_end``.

    Panes are repartitioned by key and time bucket (``stretch``) first, so the exploded rows need no shuffle.
    """
    bucket_size = SPANS_PER_BUCKET * windows.length
    buckets = sequence(
        bucket_index("first_end", bucket_size), bucket_index("last_end", bucket_size)
    )
    return (
        panes.withColumn("stretch", explode(buckets))
        .repartition(*keys, "stretch")
        .withColumn(
            "window_end", explode(sequence("first_end", "last_end", lit(windows.slide)))
        )
        .filter(bucket_index("window_end", bucket_size) == col("stretch"))
    )


def with_timestamp_bounds(df: DataFrame) -> DataFrame:
    """Convert ``window_start`` and ``window_end``, where present, to timestamps."""
    bound_cols = [name for name in ("window_start", "window_end") if name in df.columns]
    return df.withColumns({name: timestamp_millis(name) for name in bound_cols})


def with_trailing_sum(
    df: DataFrame, keys: Sequence[str], value_col: str, span: int
) -> DataFrame:
    """Add ``trailing``: the sum of ``value_col`` over the ``span`` slot numbers before each row's ``slot``.

    Slots are split into time buckets that are summed in parallel. The last slots of each bucket are
    replicated into the next one to cover the lookback of its first slots.
    """
    slot = col("slot")
    bucket_size = SPANS_PER_BUCKET * span
    row_bucket = bucket_index(slot, bucket_size)
    lookback = (
        Window.partitionBy(*keys, "stretch").orderBy("slot").rangeBetween(-span, -1)
    )
    return (
        df.withColumn(
            "stretch",
            explode(sequence(row_bucket, bucket_index(slot + span, bucket_size))),
        )
        .withColumn("trailing", coalesce(F.sum(value_col).over(lookback), lit(0)))
        .filter(col("stretch") == row_bucket)
        .drop("stretch")
    )
