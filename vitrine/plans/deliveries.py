"""Delivery tracking across days: status history, lead times, invalid transitions and backlog."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    explode,
    isnull,
    lead,
    lit,
    timestamp_millis,
    when,
)

from vitrine.functions.clock import HOUR, SECOND
from vitrine.functions.events import (
    ever_delayed,
    first_delivery_time,
    all_not_null,
    is_sale,
    is_type,
    latest_update,
    when_event_type,
    has_delivery_status,
    event_order_struct,
    display_status,
)
from vitrine.functions.money import to_amount, total, sum_or_zero
from vitrine.operators.ranking import compute_exact_quantiles
from vitrine.operators.running import after, with_event_time_aggregates, before
from vitrine.schema import (
    DELAYED,
    DELIVERED,
    DELIVERY_STAGES,
    DELIVERY_UPDATE,
    ORDER_TYPES,
    PURCHASE,
    SHIPPED,
)
from vitrine.sources.dataset import list_history_days, read_daily_events, read_history
from vitrine.storage import materialize, create_work_dir


def _get_status_updates(events: DataFrame) -> DataFrame:
    updates = events.filter(
        is_type(DELIVERY_UPDATE) & all_not_null("order_id", "delivery_status")
    )
    return updates.select("order_id", "event_time", "event_id", "delivery_status")


def _with_previous_status(updates: DataFrame) -> DataFrame:
    return with_event_time_aggregates(
        updates,
        ["order_id"],
        previous=before(F.max, event_order_struct("delivery_status")),
    )


def build_status_periods(events: DataFrame) -> DataFrame:
    """Build numbered, contiguous status periods per order (SCD Type 2); a repeated status extends its period."""
    is_change = ~equal_null("previous.delivery_status", "delivery_status")
    periods = with_event_time_aggregates(
        _with_previous_status(_get_status_updates(events))
        .filter(is_change)
        .drop("previous"),
        ["order_id"],
        earlier_periods=before(F.sum, lit(1)),
        next_start=after(F.min, col("event_time")),
    )
    return periods.select(
        "order_id",
        (coalesce("earlier_periods", lit(0)) + 1).cast("int").alias("period_no"),
        col("delivery_status").alias("status"),
        timestamp_millis("event_time").alias("valid_from"),
        timestamp_millis("next_start").alias("valid_to"),
        isnull("next_start").alias("is_current"),
    )


def compute_transition_durations(events: DataFrame) -> DataFrame:
    """Compute the count and the mean, median and p90 duration in seconds of each status transition."""
    transitions = _with_previous_status(_get_status_updates(events)).select(
        col("previous.delivery_status").alias("from_status"),
        col("delivery_status").alias("to_status"),
        (col("event_time") - col("previous.event_time")).alias("duration"),
    )
    keys = ["from_status", "to_status"]
    stats = compute_exact_quantiles(
        transitions,
        keys,
        "duration",
        {"median": Fraction(1, 2), "p90": Fraction(9, 10)},
    )
    stats_in_seconds = (
        (col(name) / SECOND).alias(f"{name}_s") for name in ("mean", "median", "p90")
    )
    return stats.select(*keys, col("count").alias("moves"), *stats_in_seconds)


def order_outcomes(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per purchased order with ``city``, ``delayed``, ``lead_time`` and any ``extra_aggs``.

    Lead time is measured in milliseconds from the first purchase line to the first delivered update.
    It is null if there is no such update, or if the update predates the purchase.
    """
    placed_time = F.min(when_event_type(PURCHASE, "event_time"))
    lead_time = first_delivery_time() - placed_time
    return (
        events.filter(is_type(*ORDER_TYPES) & all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            placed_time.alias("placed_time"),
            F.min(when_event_type(PURCHASE, "city")).alias("city"),
            ever_delayed().alias("delayed"),
            when(lead_time >= 0, lead_time).alias("lead_time"),
            *extra_aggs,
        )
        .filter(all_not_null("placed_time"))
    )


def compute_lead_times_by_city(events: DataFrame) -> DataFrame:
    """Compute placed, delivered and delayed order counts per city, with mean and p90 lead time in hours."""
    orders = materialize(order_outcomes(events).select("city", "delayed", "lead_time"))
    counts = orders.groupBy("city").agg(
        count("*").alias("orders"),
        count("lead_time").alias("delivered"),
        count_if("delayed").alias("delayed"),
    )
    lead_time_stats = compute_exact_quantiles(
        orders, ["city"], "lead_time", {"p90": Fraction(9, 10)}
    ).select(
        col("city").alias("timed_city"),
        (col("mean") / HOUR).alias("mean_hours"),
        (col("p90") / HOUR).alias("p90_hours"),
    )
    return counts.join(lead_time_stats, equal_null("city", "timed_city"), "left").drop(
        "timed_city"
    )


def find_invalid_transitions(events: DataFrame) -> DataFrame:
    """Return the status updates that are invalid given the highest stage their order had previously reached."""
    stage = array_position(lit(list(DELIVERY_STAGES)), col("delivery_status")).cast(
        "int"
    )
    is_delay = col("delivery_status") == DELAYED
    updates = with_event_time_aggregates(
        _get_status_updates(events),
        ["order_id"],
        stage_reached=before(F.max, stage),
        was_delayed=before(F.max, is_delay),
    ).fillna(0, ["stage_reached"])
    stage_reached = col("stage_reached")
    delta = stage - stage_reached
    stage_violation = (
        when(delta < 0, "backward")
        .when(delta == 0, "repeated")
        .when(delta > 1, "skipped")
    )
    delay_violation = (
        when(col("was_delayed"), "repeated")
        .when(stage_reached <= DELIVERY_STAGES.index(SHIPPED), "early_delay")
        .when(stage_reached == len(DELIVERY_STAGES), "delay_after_delivery")
    )
    violation = (
        when(stage > 0, stage_violation)
        .when(is_delay, delay_violation)
        .otherwise("unknown_status")
    )
    checked = updates.select(
        "event_id",
        "order_id",
        "delivery_status",
        "stage_reached",
        violation.alias("violation"),
    )
    return checked.filter(all_not_null("violation"))


def classify_updates(daily_events: DataFrame) -> DataFrame:
    """Classify each day's delivery updates by order purchase day. The daily mart includes only ``same_day`` ones."""
    order_days = (
        daily_events.filter(is_sale() | is_type(DELIVERY_UPDATE))
        .groupBy("order_id", "dt")
        .agg(
            bool_or(is_type(PURCHASE)).alias("bought"),
            count_if(is_type(DELIVERY_UPDATE)).alias("updates"),
            count_if(has_delivery_status(DELAYED)).alias("delay_reports"),
        )
    )
    first_purchase_day = F.min(when(col("bought"), col("dt"))).over(
        Window.partitionBy("order_id")
    )
    category = (
        when(~all_not_null("order_id"), "no_order_id")
        .when(col("bought"), "same_day")
        .when(first_purchase_day < col("dt"), "earlier_order")
        .when(first_purchase_day > col("dt"), "later_order")
        .otherwise("unknown_order")
    )
    return (
        order_days.withColumn("kind", category)
        .filter(col("updates") > 0)
        .groupBy("dt", "kind")
        .agg(
            F.sum("updates").alias("updates"),
            count("order_id").alias("orders"),
            F.sum("delay_reports").alias("delay_reports"),
        )
    )


def compute_daily_backlog(events: DataFrame, days: Sequence[str]) -> DataFrame:
    """Aggregate the orders known to be undelivered at the end of each of ``days``, by status.

    An order's state is computed only for the days on which it changed. Identical date ranges are
    aggregated before being exploded into days, so long-open orders add no per-order daily cost.
    """
    state_aggs = {
        "first_day": (F.min, F.min(when_event_type(PURCHASE, "dt"))),
        "value": (F.max, F.max(when_event_type(PURCHASE, "order_total"))),
        "update": (F.max, latest_update()),
        "delivered": (F.max, bool_or(has_delivery_status(DELIVERED))),
    }
    changes = (
        events.filter(is_type(*ORDER_TYPES) & all_not_null("order_id"))
        .groupBy("order_id", "dt")
        .agg(*(daily_agg.alias(name) for name, (_, daily_agg) in state_aggs.items()))
    )
    order_window = Window.partitionBy("order_id").orderBy("dt")
    states = changes.select(
        col("dt").alias("since"),
        lead("dt").over(order_window).alias("until"),
        *(
            running_agg(name).over(order_window).alias(name)
            for name, (running_agg, _) in state_aggs.items()
        ),
    )
    open_intervals = (
        states.filter(all_not_null("first_day") & ~col("delivered"))
        .groupBy("since", "until", display_status("update").alias("status"))
        .agg(
            count("*").alias("orders"),
            total(to_amount("value")).alias("value"),
            F.min("first_day").alias("first_day"),
        )
    )
    date_spine = lit(list(days)).cast("array<string>")
    open_days = F.filter(
        date_spine,
        lambda day: (day >= col("since")) & (isnull("until") | (day < col("until"))),
    )
    return (
        open_intervals.withColumn("dt", explode(open_days))
        .groupBy("dt", "status")
        .agg(
            F.sum("orders").alias("open_orders"),
            sum_or_zero("value").alias("open_value"),
            F.max(datediff("dt", "first_day")).alias("oldest_days"),
        )
    )


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, data_dir, [DELIVERY_UPDATE])


def delivery_status_history(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the status history to a new Parquet table, sorted for lookups by order, and return it."""
    output_path = output_path or f"{create_work_dir(spark)}/status_history"
    periods = build_status_periods(_read_updates(spark, data_dir))
    periods.sortWithinPartitions("order_id", "period_no").write.parquet(output_path)
    return spark.read.schema(periods.schema).parquet(output_path)


def delivery_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and durations of the delivery status transitions in the event history."""
    return compute_transition_durations(_read_updates(spark, data_dir))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery performance by city over the full event history."""
    return compute_lead_times_by_city(read_history(spark, data_dir, ORDER_TYPES))


def delivery_flow_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the updates in the event history that violate the six-stage delivery flow."""
    return find_invalid_transitions(_read_updates(spark, data_dir))


def updates_missed_by_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many updates in the event history the daily delivery mart misses, and why."""
    return classify_updates(read_daily_events(spark, data_dir, ORDER_TYPES))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of undelivered orders at the end of each ingestion day in the event history."""
    return compute_daily_backlog(
        read_history(spark, data_dir, ORDER_TYPES), list_history_days(spark, data_dir)
    )
