"""Customer journey analytics: sessions, carts, conversion funnels and purchase attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    timestamp_millis,
    try_divide,
    when,
)

from vitrine.functions.clock import DAY, bucket_index
from vitrine.functions.events import (
    action_counts,
    all_not_null,
    is_type,
    when_event_type,
    event_order_struct,
)
from vitrine.functions.money import line_value, sum_or_zero
from vitrine.operators.running import after, with_event_time_aggregates, before
from vitrine.schema import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, SHOPPING_TYPES, VIEW
from vitrine.sources.dataset import read_history


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its user, duration, action counts, entry product, revenue and outcome.

    A session's events are spread across all tasks, so partial aggregates would be larger than the input. The events
    are therefore rebalanced first. Including the day in the key lets Spark split a skewed session across tasks and
    merge the results. Only the set of products grows with session size, and it is bounded by the catalogue.
    """
    has_purchase = bool_or(is_type(PURCHASE))
    has_cart_add = bool_or(is_type(ADD_TO_CART))
    outcome = (
        when(has_purchase, "bought")
        .when(has_cart_add, "abandoned")
        .otherwise("browsed")
    )
    purchase_columns = [
        when_event_type(PURCHASE, name).alias(name) for name in ("price", "quantity")
    ]
    return (
        events.filter(is_type(*SHOPPING_TYPES) & all_not_null("session_id"))
        .select(
            "session_id",
            "user_id",
            "product_id",
            "event_type",
            "event_time",
            "event_id",
            *purchase_columns,
        )
        .withColumn("day", bucket_index("event_time", DAY))
        .hint("rebalance", "session_id", "day")
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            timestamp_millis(F.min("event_time")).alias("started_at"),
            (F.max("event_time") - F.min("event_time")).alias("duration_ms"),
            *action_counts(),
            size(collect_set("product_id")).cast("bigint").alias("distinct_products"),
            F.min(when(all_not_null("product_id"), event_order_struct("product_id")))[
                "product_id"
            ].alias("entry_product_id"),
            sum_or_zero(when_event_type(PURCHASE, line_value())).alias("revenue"),
            outcome.alias("outcome"),
        )
    )


def rebuild_carts(events: DataFrame) -> DataFrame:
    """Rebuild each user's current cart. A purchase clears it, and removals never take a quantity below zero.

    No sequential replay is needed: the final value of a running sum clamped at zero is the maximum
    suffix sum of its deltas.
    """
    is_cart_update = (
        is_type(ADD_TO_CART, REMOVE_FROM_CART)
        & all_not_null("product_id")
        & (col("quantity") > 0)
    )
    cart_events = events.filter(
        all_not_null("user_id") & (is_cart_update | is_type(PURCHASE))
    ).select(
        "user_id",
        "product_id",
        "event_type",
        "event_time",
        "event_id",
        "quantity",
        "price",
    )
    since_last_purchase = (
        with_event_time_aggregates(
            cart_events,
            ["user_id"],
            emptied=after(F.max, when_event_type(PURCHASE, lit(True))),
        )
        .filter(~is_type(PURCHASE) & ~all_not_null("emptied"))
        .drop("emptied")
    )
    delta = when_event_type(ADD_TO_CART, "quantity").otherwise(-col("quantity"))
    carts = (
        with_event_time_aggregates(
            since_last_purchase,
            ["user_id", "product_id"],
            later_changes=after(F.sum, delta),
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.max(delta + coalesce("later_changes", lit(0))).alias("quantity"),
            F.max(when_event_type(ADD_TO_CART, event_order_struct("price"))).alias(
                "last_add"
            ),
        )
    )
    return carts.filter(col("quantity") > 0).select(
        "user_id",
        "product_id",
        "quantity",
        timestamp_millis("last_add.event_time").alias("last_added_at"),
        (col("quantity") * col("last_add.price")).alias("cart_value"),
    )


def count_funnel_steps(events: DataFrame) -> DataFrame:
    """Count users per product who viewed, added to cart, then purchased. Timestamp ties count as in order."""
    keys = ["user_id", "product_id"]
    funnel_events = events.filter(
        is_type(VIEW, ADD_TO_CART, PURCHASE) & all_not_null(*keys)
    ).select(*keys, "event_type", "event_time")
    viewers = (
        with_event_time_aggregates(
            funnel_events,
            keys,
            tie_break=~is_type(VIEW),
            viewed=before(F.max, is_type(VIEW)),
        )
        .filter(is_type(VIEW) | col("viewed"))
        .groupBy(*keys)
        .agg(
            F.min(when_event_type(ADD_TO_CART, "event_time")).alias("first_added"),
            F.max(when_event_type(PURCHASE, "event_time")).alias("last_bought"),
        )
    )
    funnel = viewers.groupBy("product_id").agg(
        count("*").alias("viewers"),
        count("first_added").alias("adders"),
        count_if(col("last_bought") >= col("first_added")).alias("buyers"),
    )
    rates = {
        "add_rate": try_divide("adders", "viewers"),
        "buy_rate": try_divide("buyers", "adders"),
    }
    return funnel.withColumns(rates)


def attribute_to_last_view(events: DataFrame) -> DataFrame:
    """Attribute each purchase line to the buyer's latest view of that product at or before the purchase.

    The as-of join is implemented as a running maximum over views and purchases, which avoids a many-to-many join.
    """
    keys = ["user_id", "product_id"]
    views_and_purchases = events.filter(
        is_type(PURCHASE) | (is_type(VIEW) & all_not_null(*keys))
    ).select(*keys, "event_type", "event_time", "event_id", "session_id")
    last_view = before(F.max, when_event_type(VIEW, event_order_struct("session_id")))
    matched = with_event_time_aggregates(
        views_and_purchases, keys, tie_break=is_type(PURCHASE), view=last_view
    )
    is_same_session = coalesce(col("session_id") == col("view.session_id"), lit(False))
    return matched.filter(is_type(PURCHASE)).select(
        "event_id",
        *keys,
        col("view.event_id").alias("view_event_id"),
        (col("event_time") - col("view.event_time")).alias("lag_ms"),
        when(all_not_null("view"), is_same_session).alias("same_session"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per shopping session in the event history."""
    return summarise_sessions(read_history(spark, data_dir, SHOPPING_TYPES))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open carts as of the end of the event history."""
    return rebuild_carts(
        read_history(spark, data_dir, [ADD_TO_CART, REMOVE_FROM_CART, PURCHASE])
    )


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's funnel over the full event history, counting only steps completed in order."""
    return count_funnel_steps(
        read_history(spark, data_dir, [VIEW, ADD_TO_CART, PURCHASE])
    )


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-view attribution for every purchase line in the event history."""
    return attribute_to_last_view(read_history(spark, data_dir, [VIEW, PURCHASE]))
