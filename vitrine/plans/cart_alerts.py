"""Alerts and recovery metrics for high-value abandoned carts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    struct,
    timestamp_millis,
    when,
)

from vitrine.functions.clock import DAY, MINUTE, SECOND, utc_date
from vitrine.functions.events import all_not_null, is_type, when_event_type
from vitrine.functions.money import (
    as_double,
    line_value,
    is_at_least,
    round_to_cents,
    total,
    sum_or_zero,
)
from vitrine.operators.sliding import (
    ALLOWED_LATENESS,
    Measures,
    SlidingWindows,
    aggregate_windows,
    with_timestamp_bounds,
)
from vitrine.plans.trending import HOURLY_WINDOWS
from vitrine.schema import ADD_TO_CART, PURCHASE
from vitrine.sources.dataset import read_history, read_topic_events
from vitrine.storage import materialize

# Windows for the streaming alerts, and the minimum add-to-cart value that triggers an alert.
CART_WINDOWS = SlidingWindows(3 * MINUTE, 30 * SECOND)
MIN_ALERT_VALUE = 200

CART_FIELDS = ("user_id", "city", "price", "quantity")


def cart_measures() -> Measures:
    """Return the measures aggregated per user and window. Cart removals are not subtracted."""
    return {
        "cidade": (F.max, col("city")),
        "itens_adicionados": (F.sum, when_event_type(ADD_TO_CART, lit(1))),
        "valor_carrinho": (total, when_event_type(ADD_TO_CART, line_value())),
        "bought": (F.max, col("event_type").eqNullSafe(PURCHASE)),
    }


def filter_abandoned_carts(totals: DataFrame) -> DataFrame:
    """Keep cart totals with a known user, no purchase, and additions worth at least ``MIN_ALERT_VALUE``."""
    alerts = totals.filter(
        all_not_null("user_id")
        & ~col("bought")
        & is_at_least("valor_carrinho", MIN_ALERT_VALUE)
    )
    return alerts.drop("bought").withColumn(
        "valor_carrinho", round_to_cents("valor_carrinho")
    )


def compute_cart_alerts(
    events: DataFrame,
    windows: SlidingWindows = CART_WINDOWS,
    lateness: int | None = None,
    watermark: Column | None = None,
) -> DataFrame:
    """Compute cart alerts in batch; see :func:`aggregate_windows` for ``lateness`` and ``watermark``."""
    return filter_abandoned_carts(
        aggregate_windows(
            events, windows, ["user_id"], cart_measures(), lateness, watermark
        )
    )


def merge_consecutive_alerts(
    alerts: DataFrame, slide: int = CART_WINDOWS.slide
) -> DataFrame:
    """Merge a user's alerts in consecutive windows into one row per episode (gaps and islands).

    Each user has at most one alert per slide, so a plain window function can number them without skew handling.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy("user_id").orderBy("window_end"))
        .cast("bigint")
    )
    return (
        alerts.withColumn("episode", col("window_end") - row_number * slide)
        .groupBy("user_id", "episode")
        .agg(
            timestamp_millis(F.min("window_end")).alias("first_window_end"),
            timestamp_millis(F.max("window_end")).alias("last_window_end"),
            count("*").alias("alerts"),
            F.max(as_double("valor_carrinho")).alias("peak_value"),
        )
        .drop("episode")
    )


def measure_recovery(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the daily count and cart value of users who purchased within 24 hours of their first alert that day.

    Only two purchases determine recovery: the user's last on the alert day and their first on the next
    day. Alerts and purchases are therefore unioned and aggregated per user and day, avoiding a range join.
    """
    dated_alerts = alerts.select(
        "user_id",
        utc_date("window_end").alias("alert_day"),
        struct("window_end", "valor_carrinho").alias("alert"),
    )
    purchase_day = utc_date("event_time")
    purchases = events.filter(is_type(PURCHASE) & all_not_null("user_id")).select(
        "user_id",
        "event_time",
        explode(array(purchase_day, date_sub(purchase_day, 1))).alias("alert_day"),
    )
    user_days = (
        dated_alerts.unionByName(purchases, allowMissingColumns=True)
        .groupBy("user_id", "alert_day")
        .agg(
            F.min("alert").alias("alert"),
            F.max(when(purchase_day == col("alert_day"), col("event_time"))).alias(
                "last_that_day"
            ),
            F.min(when(purchase_day > col("alert_day"), col("event_time"))).alias(
                "first_next_day"
            ),
        )
        .filter(all_not_null("alert"))
    )
    alert_time = col("alert.window_end")
    cart_value = col("alert.valor_carrinho")
    is_recovered = (col("last_that_day") >= alert_time) | (
        col("first_next_day") < alert_time + DAY
    )
    return user_days.groupBy("alert_day").agg(
        count("*").alias("alerted_users"),
        count_if(is_recovered).alias("recovered_users"),
        (count_if(is_recovered) / count("*")).alias("recovery_rate"),
        sum_or_zero(cart_value).alias("alerted_value"),
        sum_or_zero(when(is_recovered, cart_value)).alias("recovered_value"),
    )


def cart_alerts_history(
    spark: SparkSession, data_dir: str, windows: SlidingWindows = HOURLY_WINDOWS
) -> DataFrame:
    """Compute cart alerts for every window in the cleaned event history."""
    alerts = compute_cart_alerts(read_history(spark, data_dir), windows)
    cart_value = as_double("valor_carrinho").alias("valor_carrinho")
    return with_timestamp_bounds(alerts).select(
        "user_id",
        "window_start",
        "window_end",
        "cidade",
        "itens_adicionados",
        cart_value,
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart alerts from the topic's events, merging duplicates from overlapping windows."""
    events = read_topic_events(spark, data_dir, *CART_FIELDS)
    return merge_consecutive_alerts(
        compute_cart_alerts(events, lateness=ALLOWED_LATENESS)
    )


def alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24-hour cart recovery metrics from the topic's events."""
    events = materialize(read_topic_events(spark, data_dir, *CART_FIELDS).drop("ts"))
    return measure_recovery(
        compute_cart_alerts(events, lateness=ALLOWED_LATENESS), events
    )
