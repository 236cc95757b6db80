"""Cart alerts from a per-user timer that is started by a cart addition and cancelled by a purchase.

Streaming state is only used to delay output. It emits one *timer event* per user and millisecond with activity once
the watermark passes it, plus an *alarm* one timer duration later if that event has additions. Each micro-batch
then computes its carts in parallel and carries those whose timer has not fired over to the next micro-batch.

Time is bucketed into slots of one timer duration. Per user and slot, at most one timer can start that outlasts the
slot, and it depends only on the previous slot's timer. So even for a hot key like the shared guest account, the only
sequential work is one binary search per slot. Sorting events and aggregating carts are distributed by user and slot.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    session_window,
    sort_array,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from vitrine import storage
from vitrine.functions.clock import MINUTE, format_duration, bucket_index
from vitrine.functions.events import all_not_null, is_type, when_event_type
from vitrine.functions.money import (
    as_double,
    line_value,
    is_at_least,
    round_to_cents,
    total,
)
from vitrine.operators.sliding import ALLOWED_LATENESS
from vitrine.plans.cart_alerts import MIN_ALERT_VALUE
from vitrine.schema import ADD_TO_CART, PURCHASE
from vitrine.session import register_pickle_by_value
from vitrine.sinks.files import MicroBatch, append_batch_atomically, get_batch_path
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sources.dataset import open_dataset_topic
from vitrine.sources.topic import decode_timestamped_events
from vitrine.streaming.event_time import after_watermark, with_shifted_watermark
from vitrine.streaming.runner import StreamRun, await_queries

TIMER_DURATION = 3 * MINUTE
TIMER_ALERT_SCHEMA = (
    "user_id string, due_at timestamp, itens_adicionados bigint, valor_carrinho double"
)

register_pickle_by_value(__name__)


def _build_timer_events(events: DataFrame, length: int) -> DataFrame:
    """Build a stream of timer events: ``user_id``, ``event_time``, ``alarm``, ``adds``, ``value`` and ``bought``."""
    is_alarm = col("alarm")
    is_addition = is_type(ADD_TO_CART)
    emit_delay = when(is_alarm, format_duration(length)).otherwise("1 microsecond")
    return (
        events.filter(
            after_watermark(is_type(ADD_TO_CART, PURCHASE) & all_not_null("user_id"))
        )
        .withColumn(
            "alarm",
            explode(when(is_addition, lit([False, True])).otherwise(lit([False]))),
        )
        .groupBy("user_id", "event_time", "alarm", session_window("ts", emit_delay))
        .agg(
            count_if(is_addition & ~is_alarm).alias("adds"),
            total(when(~is_alarm, when_event_type(ADD_TO_CART, line_value()))).alias(
                "value"
            ),
            bool_or(is_type(PURCHASE)).alias("bought"),
        )
        .drop("session_window")
    )


def find_uncancelled_carts(timer_events: DataFrame, length: int) -> DataFrame:
    """Return the carts not cancelled by a purchase, each aggregated into one timer event at its timer's start.

    ``alarm`` indicates whether the timer has fired. If not, the row can replace the cart's additions in a later batch.
    """
    event_time = col("event_time")
    slot = col("slot")
    start = col("start")
    bucketed_events = timer_events.withColumn("slot", bucket_index(event_time, length))
    offset = pmod(event_time, lit(length))
    slots = (
        bucketed_events.filter(~col("alarm"))
        .groupBy("user_id", slot)
        .agg(
            collect_list(offset).alias("offsets"),
            F.max(when(col("bought"), offset)).alias("last_purchase"),
        )
    )
    # The first addition after a purchase starts a new timer, regardless of earlier events.
    has_purchase = all_not_null("last_purchase")
    first_after_purchase = array_min(
        F.filter("offsets", lambda x: x > col("last_purchase"))
    )
    candidates = when(
        has_purchase, array_compact(array(first_after_purchase))
    ).otherwise(sort_array("offsets"))
    slot_candidates = slots.select(
        "user_id", slot, has_purchase.alias("anew"), candidates.alias("offsets")
    ).repartition("user_id")
    timer_starts = slot_candidates.sortWithinPartitions("user_id", slot).mapInArrow(
        partial(_compute_timer_starts, length), "user_id string, start bigint"
    )

    start_slot = bucket_index(start, length)
    timers = timer_starts.withColumn("slot", explode(array(start_slot, start_slot + 1)))
    matched_events = bucketed_events.join(timers, ["user_id", "slot"]).filter(
        (start <= event_time) & (event_time < start + length)
    )
    carts = matched_events.groupBy("user_id", start).agg(
        bool_or("alarm").alias("alarm"),
        F.sum("adds").alias("adds"),
        total("value").alias("value"),
        bool_or("bought").alias("bought"),
    )
    return carts.filter(~col("bought")).withColumnRenamed("start", "event_time")


def _compute_timer_starts(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the start of the timer that outlasts each slot: the first addition once the previous timer has ended.

    Input must be sorted by user and slot.
    """
    timer_user_id, due_at = None, 0
    for batch in batches:
        offsets = batch["offsets"].values.to_numpy()
        list_bounds = batch["offsets"].offsets.to_pylist()
        slots = zip(
            *(batch[name].to_pylist() for name in ("user_id", "slot", "anew")),
            list_bounds,
            list_bounds[1:],
        )
        user_ids, timer_starts = [], []
        for user_id, slot, has_purchase, lo, hi in slots:
            if user_id == timer_user_id and not has_purchase:
                lo = bisect_left(offsets, due_at - slot * length, lo, hi)
            if lo < hi:
                user_ids.append(user_id)
                timer_starts.append(slot * length + int(offsets[lo]))
                timer_user_id = user_id
                due_at = timer_starts[-1] + length
        yield pa.record_batch(
            {
                "user_id": pa.array(user_ids, pa.string()),
                "start": pa.array(timer_starts, pa.int64()),
            }
        )


def timer_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert table at ``path``, keyed by user and due time."""
    return KeyedTable(spark, path, TIMER_ALERT_SCHEMA, ["user_id", "due_at"])


def start_timer_alerts(
    messages: DataFrame,
    table: KeyedTable,
    run: StreamRun,
    length: int = TIMER_DURATION,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that alerts on high-value carts not purchased within ``length`` of their first addition.

    Pending carts are saved in the checkpoint directory with each micro-batch.
    """
    state_dir = f"{run.checkpoint}/running_carts"
    written_state_paths = []

    def process_timer_batch(timer_events: DataFrame, batch: MicroBatch) -> DataFrame:
        spark = timer_events.sparkSession
        timer_events = batch.cached(timer_events)
        if batch.number:
            previous_state_path = storage.escape_glob(
                get_batch_path(state_dir, batch.previous())
            )
            timer_events = timer_events.union(
                spark.read.schema(timer_events.schema).parquet(previous_state_path)
            )
        carts = batch.cached(find_uncancelled_carts(timer_events, length))
        while written_state_paths:
            batch.once_committed.callback(
                storage.remove_own, spark, written_state_paths.pop()
            )
        if append_batch_atomically(carts.filter(~col("alarm")), state_dir, batch):
            written_state_paths.append(get_batch_path(state_dir, batch))
        return carts.filter(
            col("alarm") & is_at_least("value", MIN_ALERT_VALUE)
        ).select(
            "user_id",
            timestamp_millis(col("event_time") + length).alias("due_at"),
            col("adds").alias("itens_adicionados"),
            as_double(round_to_cents("value")).alias("valor_carrinho"),
        )

    events = with_shifted_watermark(
        decode_timestamped_events(messages, "user_id", "price", "quantity"), lateness
    )
    return run.upsert(_build_timer_events(events, length), table, process_timer_batch)


def cart_alerts_by_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's topic into a table of timer alerts and return its contents."""
    table = timer_alert_table(spark, storage.create_work_dir(spark))
    await_queries(
        start_timer_alerts(
            open_dataset_topic(spark, data_dir).stream(), table, StreamRun.once(spark)
        )
    )
    return table.read()
