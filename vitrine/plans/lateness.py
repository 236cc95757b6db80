"""Impact of late events on streaming results, simulated from the topic's arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from vitrine.functions.clock import SECOND, bucket_index
from vitrine.functions.events import all_not_null
from vitrine.functions.money import as_double
from vitrine.operators.running import before, with_running_aggregates
from vitrine.operators.sliding import (
    ALLOWED_LATENESS,
    SlidingWindows,
    with_timestamp_bounds,
)
from vitrine.plans.cart_alerts import CART_FIELDS, compute_cart_alerts
from vitrine.plans.trending import TREND_KEYS, TREND_WINDOWS, compute_trending_products
from vitrine.sources.dataset import read_topic_events

COMPARED_DELAYS_S = (0, 2, 5, 10, 20, 30, 60)


def with_max_event_time(events: DataFrame) -> DataFrame:
    """Add ``clock``: the maximum event time over the current event and all messages appended strictly earlier.

    The maximum spans all partitions. Append-time ties are ordered by event time, so they cannot make each other late.
    """
    arrival_order = [unix_micros("appended_at"), "event_time"]
    with_prior_max = with_running_aggregates(
        events, [], arrival_order, clock=before(F.max, col("event_time"))
    )
    return with_prior_max.withColumn("clock", greatest("clock", "event_time")).drop(
        "appended_at"
    )


def compare_live_alerts(
    events: DataFrame, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Compare the cart alerts of a streaming run with those computed from all events.

    ``events`` must come from :func:`with_max_event_time`. A dropped purchase causes a ``false_alert``;
    dropped cart additions cause a ``missed`` or ``other_value`` finding.
    """

    def compute_alert_values(column_name: str, watermark: Column | None) -> DataFrame:
        alerts = compute_cart_alerts(events, lateness=lateness, watermark=watermark)
        return alerts.select(
            "user_id", "window_end", as_double("valor_carrinho").alias(column_name)
        )

    live = compute_alert_values("live_value", col("clock") - lateness)
    complete = compute_alert_values("complete_value", None)
    finding = (
        when(~all_not_null("complete_value"), "false_alert")
        .when(~all_not_null("live_value"), "missed")
        .when(col("live_value") != col("complete_value"), "other_value")
        .otherwise("same")
    )
    return live.join(complete, ["user_id", "window_end"], "full").withColumn(
        "finding", finding
    )


def count_late_drops_by_delay(
    events: DataFrame,
    delays_s: Sequence[int] = COMPARED_DELAYS_S,
    windows: SlidingWindows = TREND_WINDOWS,
) -> DataFrame:
    """Count the events dropped from some or all of their windows for each watermark delay.

    ``events`` must come from :func:`with_max_event_time`.
    """
    event_time = col("event_time")
    first_end = windows.first_end_after(event_time)
    num_windows = (
        bucket_index(windows.last_end_around(event_time) - first_end, windows.slide) + 1
    )

    def build_drop_metrics(delay_s: int) -> Column:
        watermark = greatest(col("clock") - delay_s * SECOND, event_time)
        num_missed = least(
            bucket_index(windows.first_end_after(watermark) - first_end, windows.slide),
            num_windows,
        )
        return struct(
            lit(delay_s).alias("delay_s"),
            count("*").alias("events"),
            count_if(event_time < watermark).alias("behind"),
            count_if((num_missed > 0) & (num_missed < num_windows)).alias(
                "partly_lost"
            ),
            count_if(num_missed == num_windows).alias("fully_lost"),
            coalesce(F.sum(num_missed), lit(0)).alias("lost_windows"),
        )

    return events.agg(array(*map(build_drop_metrics, delays_s)).alias("losses")).select(
        inline("losses")
    )


def _read_with_max_event_time(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return with_max_event_time(
        read_topic_events(spark, data_dir, "appended_at", *fields).drop("ts")
    )


def trending_with_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trending products as a streaming run would, dropping late events from closed windows."""
    events = _read_with_max_event_time(spark, data_dir, *TREND_KEYS)
    watermark = col("clock") - ALLOWED_LATENESS
    return with_timestamp_bounds(
        compute_trending_products(
            events, lateness=ALLOWED_LATENESS, watermark=watermark
        )
    )


def cart_alerts_with_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's cart alerts, each labelled with how late events affect it in a streaming run."""
    return with_timestamp_bounds(
        compare_live_alerts(_read_with_max_event_time(spark, data_dir, *CART_FIELDS))
    )


def watermark_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's dropped events per watermark delay to show the trade-off between latency and completeness."""
    return count_late_drops_by_delay(_read_with_max_event_time(spark, data_dir))
