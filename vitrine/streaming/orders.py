"""Streaming order jobs: revenue per minute, current delivery status, and stalled order alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    session_window,
    timestamp_millis,
    window,
    window_time,
)
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.clock import DAY, MINUTE, format_duration
from vitrine.functions.events import (
    ever_delayed,
    first_delivery_time,
    all_not_null,
    is_sale,
    is_type,
    latest_update,
    display_status,
)
from vitrine.functions.money import line_value, sum_or_zero
from vitrine.functions.text import folded
from vitrine.operators.ranking import first_per_group
from vitrine.operators.sliding import ALLOWED_LATENESS
from vitrine.schema import DELIVERY_UPDATE, ORDER_TYPES, event_schema
from vitrine.sinks.files import MicroBatch
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sources.dataset import open_dataset_topic
from vitrine.sources.topic import decode_timestamped_events
from vitrine.storage import create_work_dir
from vitrine.streaming.event_time import (
    after_watermark,
    decode_with_watermark,
    with_shifted_watermark,
    deduplicate_stream,
)
from vitrine.streaming.runner import (
    StreamRun,
    await_queries,
    drain_to_table,
    upsert_changes,
)

UPDATE_FIELDS = ("event_id", "event_type", "event_time", "order_id", "delivery_status")
UPDATE_SCHEMA = event_schema(UPDATE_FIELDS)
DELIVERY_SCHEMA = "order_id string, delivered_time bigint"
TRACKER_SCHEMA = (
    "order_id string, update struct<event_time bigint, event_id string, delivery_status string>, "
    "ever_delayed boolean, delivered_time bigint"
)
STALL_SCHEMA = "order_id string, quiet_since timestamp, due_at timestamp"


def revenue_per_minute(
    messages: DataFrame, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Aggregate deduplicated sales by category in one-minute tumbling windows.

    The end of the window is used as the event time, so late events are accepted while their window
    is open, and event IDs are evicted from the deduplication state once it closes.
    """
    window_duration = format_duration(MINUTE)
    events = decode_with_watermark(
        messages, lateness, "event_id", "category", "price", "quantity"
    )
    sales = events.filter(after_watermark(is_sale() & all_not_null("event_id"))).select(
        "event_id",
        folded("category").alias("category"),
        "price",
        "quantity",
        window("ts", window_duration),
    )
    return (
        deduplicate_stream(
            sales.withColumn("minute_end", window_time("window")).drop("window")
        )
        .groupBy(window("minute_end", window_duration), "category")
        .agg(
            count("*").alias("purchase_lines"),
            F.sum("quantity").alias("units"),
            sum_or_zero(line_value()).alias("revenue"),
        )
        .select(
            col("window.start").alias("minute_start"),
            "category",
            "purchase_lines",
            "units",
            "revenue",
        )
    )


def tracker_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the order tracker table at ``path``. Upserts keep the latest update by event time, not write order."""
    merge_functions = {"update": F.max, "ever_delayed": F.max, "delivered_time": F.min}
    return KeyedTable(spark, path, TRACKER_SCHEMA, ["order_id"], merge_functions)


def start_order_tracker(
    messages: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts the orders updated in each micro-batch.

    The table handles merging, so the query needs no state or watermark and accepts arbitrarily late updates.
    The first record seen for each event ID is saved to a separate table before the tracker is written.
    It replaces any later duplicate, so conflicting duplicates cannot both be applied.
    """
    first_seen_table = KeyedTable(
        table.spark, f"{table.path}/updates", UPDATE_SCHEMA, ["event_id"]
    )

    def aggregate_order_updates(updates: DataFrame, batch: MicroBatch) -> DataFrame:
        unique_updates = batch.cached(
            first_per_group(updates, ["event_id"], UPDATE_FIELDS)
        )
        existing_updates = batch.cached(first_seen_table.matching(unique_updates))
        new_updates = unique_updates.join(existing_updates, "event_id", "left_anti")
        upsert_changes(new_updates, first_seen_table, batch)
        return (
            new_updates.unionByName(existing_updates)
            .groupBy("order_id")
            .agg(
                latest_update().alias("update"),
                ever_delayed().alias("ever_delayed"),
                first_delivery_time().alias("delivered_time"),
            )
        )

    events = decode_timestamped_events(
        messages, "event_id", "order_id", "delivery_status"
    ).select(*UPDATE_FIELDS)
    return run.upsert(
        events.filter(is_type(DELIVERY_UPDATE) & all_not_null("event_id", "order_id")),
        table,
        aggregate_order_updates,
    )


def read_tracked_orders(table: KeyedTable) -> DataFrame:
    """Return each tracked order's current status, whether it was ever delayed, and its delivery time."""
    return table.read().select(
        "order_id",
        display_status("update").alias("status"),
        timestamp_millis("update.event_time").alias("status_at"),
        "ever_delayed",
        timestamp_millis("delivered_time").alias("delivered_at"),
    )


def stall_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stall alert table at ``path``, keyed by order ID and last event time."""
    return KeyedTable(spark, path, STALL_SCHEMA, ["order_id", "quiet_since"])


def start_stall_alerts(
    messages: DataFrame,
    table: KeyedTable,
    run: StreamRun,
    inactivity_gap: int = DAY,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that alerts when an undelivered order has had no events for ``inactivity_gap``.

    Each order's events are grouped into session windows. A closed session is a stall unless the order was already
    delivered. State holds only open sessions, so deliveries are stored in a table in case more events follow.
    """
    deliveries = KeyedTable(
        table.spark,
        f"{table.path}/deliveries",
        DELIVERY_SCHEMA,
        ["order_id"],
        {"delivered_time": F.min},
    )

    def detect_stalls(closed_sessions: DataFrame, batch: MicroBatch) -> DataFrame:
        closed_sessions = batch.cached(closed_sessions)
        upsert_changes(
            closed_sessions.filter(all_not_null("delivered_time")).select(
                "order_id", "delivered_time"
            ),
            deliveries,
            batch,
        )
        candidates = closed_sessions.filter(~all_not_null("delivered_time")).drop(
            "delivered_time"
        )
        last_event_time = col("last_news")
        joined = candidates.join(deliveries.matching(candidates), "order_id", "left")
        return joined.filter(
            ~all_not_null("delivered_time") | (col("delivered_time") > last_event_time)
        ).select(
            "order_id",
            timestamp_millis(last_event_time).alias("quiet_since"),
            timestamp_millis(last_event_time + inactivity_gap).alias("due_at"),
        )

    sessions = (
        with_shifted_watermark(
            decode_timestamped_events(messages, "order_id", "delivery_status"), lateness
        )
        .filter(after_watermark(is_type(*ORDER_TYPES) & all_not_null("order_id")))
        .groupBy("order_id", session_window("ts", format_duration(inactivity_gap)))
        .agg(
            F.max("event_time").alias("last_news"),
            first_delivery_time().alias("delivered_time"),
        )
    )
    return run.upsert(sessions.drop("session_window"), table, detect_stalls)


def stream_revenue_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's topic into a table of revenue per minute and return its contents."""
    return drain_to_table(
        revenue_per_minute(open_dataset_topic(spark, data_dir).stream())
    )


def stream_order_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's topic into a table of tracked orders and return its contents."""
    table = tracker_table(spark, create_work_dir(spark))
    await_queries(
        start_order_tracker(
            open_dataset_topic(spark, data_dir).stream(), table, StreamRun.once(spark)
        )
    )
    return read_tracked_orders(table)


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's topic into a table of stalled orders and return its contents."""
    table = stall_table(spark, create_work_dir(spark))
    await_queries(
        start_stall_alerts(
            open_dataset_topic(spark, data_dir).stream(), table, StreamRun.once(spark)
        )
    )
    return table.read()
