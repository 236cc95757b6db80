"""Current-state table with one row per order, updated incrementally by day.

The daily delivery mart covers an order only on its purchase day. This table also tracks later updates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    timestamp_millis,
    when,
)

from vitrine.functions.events import (
    ever_delayed,
    all_not_null,
    is_type,
    latest_update,
    when_event_type,
    display_status,
)
from vitrine.jobs.restatement import plan_backfill_runs
from vitrine.operators.cleaning import deduplicate_events
from vitrine.schema import ORDER_TYPES, PURCHASE
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sinks.seen_ids import SeenIds
from vitrine.sources.dataset import list_arrival_days, read_table
from vitrine.storage import materialize, create_work_dir

ORDER_SCHEMA = (
    "order_id string, lines_by_day map<string, bigint>, placed_time bigint, order_value double, "
    "update struct<event_time bigint, event_id string, delivery_status string>, ever_delayed boolean"
)
MAX_MERGE_COLUMNS = ("order_value", "update", "ever_delayed")


def order_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the order state table at ``path``."""
    return KeyedTable(spark, path, ORDER_SCHEMA, ["order_id"])


def merge_days(events: DataFrame, days: Sequence[str], table: KeyedTable) -> None:
    """Upsert the purchases and updates that first arrived on ``days`` into the order table.

    ``events`` is the raw history. Duplicates are detected using event ids from earlier days, stored next to the table.
    Lines are counted per day and all other fields are a min or max, so merges are idempotent and order-independent.
    """
    seen_ids = SeenIds(table.spark, f"{table.path.rstrip('/')}_ids")
    changes = materialize(
        _order_changes(get_first_seen_events(events, days, seen_ids))
    ).alias("new")
    existing = table.matching(changes).alias("old")
    merged_line_counts = map_zip_with(
        "new.lines_by_day", "old.lines_by_day", lambda _, new, old: coalesce(new, old)
    )
    table.upsert(
        changes.join(existing, "order_id", "left").select(
            "order_id",
            coalesce(merged_line_counts, "new.lines_by_day").alias("lines_by_day"),
            least("new.placed_time", "old.placed_time").alias("placed_time"),
            *(
                greatest(f"new.{name}", f"old.{name}").alias(name)
                for name in MAX_MERGE_COLUMNS
            ),
        )
    )


def get_first_seen_events(
    events: DataFrame, days: Sequence[str], seen_ids: SeenIds
) -> DataFrame:
    """Return the purchases and updates that first arrived on ``days``, and update ``seen_ids`` through those days."""
    last_day = max(days, default="")
    recorded_days = seen_ids.days()
    missing_days = list_arrival_days(
        events.filter((col("dt") < last_day) & ~col("dt").isin([*recorded_days, *days]))
    )
    seen_ids.note(events, [*missing_days, *days])
    duplicates = seen_ids.copies(
        events, days, among=(col("dt") < last_day) & ~col("dt").isin(list(days))
    )
    order_events = deduplicate_events(
        events.filter(col("dt").isin(list(days))), ORDER_TYPES
    ).filter(all_not_null("order_id"))
    return order_events.join(duplicates, "event_id", "left").filter(
        ~all_not_null("seen") | (col("seen") > col("dt"))
    )


def _order_changes(events: DataFrame) -> DataFrame:
    daily_changes = events.groupBy("order_id", "dt").agg(
        count_if(is_type(PURCHASE)).alias("lines"),
        F.min(when_event_type(PURCHASE, "event_time")).alias("placed_time"),
        F.max(when_event_type(PURCHASE, "order_total")).alias("order_value"),
        latest_update().alias("update"),
        ever_delayed().alias("ever_delayed"),
    )
    return daily_changes.groupBy("order_id").agg(
        map_from_entries(
            collect_list(when(col("lines") > 0, struct("dt", "lines")))
        ).alias("lines_by_day"),
        F.min("placed_time").alias("placed_time"),
        *(F.max(name).alias(name) for name in MAX_MERGE_COLUMNS),
    )


def current_orders(table: KeyedTable) -> DataFrame:
    """Return the current state of each order, flattened for downstream consumers."""
    zero = lit(0).cast("bigint")
    return table.read().select(
        "order_id",
        aggregate(map_values("lines_by_day"), zero, lambda acc, x: acc + x).alias(
            "order_lines"
        ),
        timestamp_millis("placed_time").alias("placed_at"),
        "order_value",
        display_status("update").alias("status"),
        timestamp_millis("update.event_time").alias("status_at"),
        "ever_delayed",
    )


def order_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all days of the event history and return the resulting state of every order."""
    events = read_table(spark, data_dir, "shop_events")
    table = order_table(spark, f"{create_work_dir(spark)}/orders")
    for days in plan_backfill_runs(list_arrival_days(events)):
        merge_days(events, days, table)
    return current_orders(table)
