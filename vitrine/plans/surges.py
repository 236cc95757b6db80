"""Traffic patterns and surge detection: hourly volume, site-wide flash sales and viral products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, min_by, timestamp_millis, when

from vitrine.functions.clock import MINUTE, SECOND, bucket_index
from vitrine.functions.events import all_not_null, is_type
from vitrine.operators.reuse import with_pushdown_barrier
from vitrine.operators.running import with_row_number
from vitrine.operators.sliding import with_trailing_sum
from vitrine.schema import EVENT_TYPES, VIEW
from vitrine.sources.dataset import read_daily_events, read_history

BASELINE_SLOTS = 30
SURGE_FACTOR = 5


def count_by_hour(daily_events: DataFrame) -> DataFrame:
    """Count cleaned events per arrival day and hour, pivoted by event type. Unknown types count as ``other``."""
    normalised = daily_events.withColumn(
        "event_type", when(is_type(*EVENT_TYPES), col("event_type")).otherwise("other")
    )
    return (
        normalised.groupBy("dt", "hora")
        .pivot("event_type", [*EVENT_TYPES, "other"])
        .count()
        .fillna(0)
    )


def find_surge_slots(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the time slots whose ``count`` is at least five times their ``baseline``.

    The baseline is the moving average of the previous 30 slots, including empty ones, with a minimum of 1.
    """
    trailing_sum = greatest("trailing", lit(BASELINE_SLOTS))
    return (
        with_trailing_sum(counts, keys, "count", BASELINE_SLOTS)
        .filter(col("count") * BASELINE_SLOTS >= trailing_sum * SURGE_FACTOR)
        .select(
            *keys, "slot", "count", (trailing_sum / BASELINE_SLOTS).alias("baseline")
        )
    )


def find_bursts(events: DataFrame, slot_length: int = 20 * SECOND) -> DataFrame:
    """Detect site-wide traffic bursts, returning one row per run of consecutive surge slots (gaps and islands)."""
    counts = events.groupBy(
        bucket_index("event_time", slot_length).alias("slot")
    ).count()
    surges = with_row_number(find_surge_slots(counts, []), "position", [], ["slot"])
    return (
        surges.groupBy((col("slot") - col("position")).alias("run"))
        .agg(
            timestamp_millis(F.min("slot") * slot_length).alias("burst_start"),
            timestamp_millis((F.max("slot") + 1) * slot_length).alias("burst_end"),
            F.sum("count").alias("events"),
            F.max("count").alias("peak_events"),
            min_by("baseline", "slot").alias("baseline"),
        )
        .drop("run")
    )


def find_viral_products(events: DataFrame, slot_length: int = 2 * MINUTE) -> DataFrame:
    """Return the slots where a product's views surge above its own baseline, with its share of the slot's views."""
    views = events.filter(is_type(VIEW) & all_not_null("product_id"))
    counts = with_pushdown_barrier(
        views.groupBy(
            "product_id", bucket_index("event_time", slot_length).alias("slot")
        ).count()
    )
    slot_totals = counts.groupBy("slot").agg(F.sum("count").alias("all_views"))
    return (
        find_surge_slots(counts, ["product_id"])
        .join(slot_totals, "slot")
        .select(
            "product_id",
            timestamp_millis(col("slot") * slot_length).alias("slot_start"),
            col("count").alias("views"),
            "baseline",
            (col("count") / col("all_views")).alias("view_share"),
        )
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical hourly traffic, for capacity planning and spotting event types that stopped arriving."""
    return count_by_hour(read_daily_events(spark, data_dir))


def flash_sale_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in the event history when traffic reached at least five times its trailing average."""
    return find_bursts(read_history(spark, data_dir))


def viral_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product view surges in the event history, which steady best-sellers would mask in a top-five ranking."""
    return find_viral_products(read_history(spark, data_dir, [VIEW]))
