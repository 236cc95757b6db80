"""Event-time helpers for streams: watermarks, watermark-preserving filters and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, timestamp_millis

from vitrine.functions.clock import DAY, format_duration
from vitrine.sources.topic import decode_timestamped_events

EVENT_TIME_SHIFT = 40_000 * 365 * DAY


def decode_with_watermark(
    messages: DataFrame, lateness: int, *columns: str
) -> DataFrame:
    """Decode timestamped events and add a watermark that tracks the latest event of any partition or type.

    An idle partition therefore does not keep windows open.
    """
    return decode_timestamped_events(messages, *columns).withWatermark(
        "ts", format_duration(lateness)
    )


def with_shifted_watermark(events: DataFrame, lateness: int) -> DataFrame:
    """Add a watermark that initially treats no event as late, even one at or before the Unix epoch.

    Spark's watermark starts at the epoch, so ``ts`` is shifted far into the future. Use ``event_time`` for actual times.
    """
    shifted = events.withColumn(
        "ts", timestamp_millis(col("event_time") + EVENT_TIME_SHIFT)
    )
    return shifted.withWatermark("ts", format_duration(lateness))


def after_watermark(condition: Column) -> Column:
    """Wrap a filter condition so that rejected events still advance the watermark.

    Spark pushes a predicate below the watermark unless it references the event-time column, which is never null here.
    """
    return col("ts").isNull() | condition


def deduplicate_stream(
    events: DataFrame, key_columns: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Deduplicate a watermarked stream by ``key_columns``. A key is evicted from state once the watermark passes it.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. A first pass, salted by input
    partition, reduces this skew so that a producer repeatedly sending one event cannot stall the job.
    """
    salted = events.withColumn("_salt", spark_partition_id())
    partially_deduplicated = salted.dropDuplicatesWithinWatermark(
        [*key_columns, "_salt"]
    ).drop("_salt")
    return partially_deduplicated.dropDuplicatesWithinWatermark(list(key_columns))
