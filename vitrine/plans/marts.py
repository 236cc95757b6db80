"""The four daily marts. Each takes cleaned events for any number of arrival days and aggregates them per ``dt``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from vitrine.functions.events import (
    ever_delayed,
    all_not_null,
    is_sale,
    is_type,
    latest_update,
    when_event_type,
    display_status,
)
from vitrine.functions.money import (
    to_amount,
    as_double,
    line_value,
    average_per_item,
    rounded_ratio,
    round_to_cents,
    total,
)
from vitrine.schema import ADD_TO_CART, DELIVERY_UPDATE, PURCHASE, VIEW


def revenue_by_category(events: DataFrame) -> DataFrame:
    """Compute revenue, items sold, orders and average item price. The order count is null for a null category."""
    totals = (
        events.filter(is_sale())
        .groupBy("dt", "category")
        .agg(
            round_to_cents(total(line_value())).alias("revenue"),
            F.sum("quantity").alias("items"),
            count_distinct("order_id").alias("orders"),
        )
    )
    return totals.select(
        col("category").alias("categoria"),
        as_double("revenue").alias("faturamento"),
        col("items").alias("itens_vendidos"),
        when(all_not_null("category"), col("orders")).alias("pedidos"),
        average_per_item("revenue", col("items")).alias("ticket_medio_item"),
        "dt",
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count views, cart additions and purchase lines per category, with the conversion rates between steps."""
    views, cart_adds, purchases = (
        count_if(is_type(step)) for step in (VIEW, ADD_TO_CART, PURCHASE)
    )
    funnel = (
        events.filter(all_not_null("category"))
        .groupBy("dt", col("category").alias("categoria"))
        .agg(
            views.alias("visualizacoes"),
            cart_adds.alias("adicoes_carrinho"),
            purchases.alias("itens_comprados"),
            rounded_ratio(cart_adds, views, 4).alias("taxa_view_carrinho"),
            rounded_ratio(purchases, cart_adds, 4).alias("taxa_carrinho_compra"),
        )
    )
    return funnel.select(*funnel.columns[1:], "dt")


def abandonment_by_city(events: DataFrame) -> DataFrame:
    """Count the users who added to a cart in each city, and how many of them made no purchase in any city that day.

    Anonymous cart additions count as one non-purchasing user per city. Carts with a null city are counted,
    but never as abandoned.
    """
    user_activity = (
        events.filter(is_type(ADD_TO_CART) | (is_sale() & all_not_null("user_id")))
        .groupBy("dt", "user_id", "city")
        .agg(
            bool_or(is_type(ADD_TO_CART)).alias("added"),
            bool_or(is_type(PURCHASE)).alias("bought"),
        )
    )
    purchased_in_any_city = bool_or("bought").over(Window.partitionBy("dt", "user_id"))
    cart_count = count("*")
    abandoned_count = count_if(~col("bought") & all_not_null("city"))
    city_totals = (
        user_activity.withColumn("bought", purchased_in_any_city)
        .filter("added")
        .groupBy("dt", col("city").alias("cidade"))
        .agg(
            cart_count.alias("usuarios_com_carrinho"),
            abandoned_count.alias("usuarios_abandonaram"),
            rounded_ratio(abandoned_count, cart_count, 4).alias("taxa_abandono"),
        )
    )
    return city_totals.select(*city_totals.columns[1:], "dt")


def deliveries_by_status(events: DataFrame) -> DataFrame:
    """Aggregate each day's order count, order value and delayed orders by city and end-of-day delivery status.

    An order's purchase lines and delivery updates are combined in one aggregation. Lines with a null
    ``order_id`` are grouped as a single order that never matches an update.
    """
    orders = (
        events.filter(is_sale() | (is_type(DELIVERY_UPDATE) & all_not_null("order_id")))
        .groupBy("order_id", "dt")
        .agg(
            bool_or(is_type(PURCHASE)).alias("bought"),
            F.min(when_event_type(PURCHASE, "city")).alias("cidade"),
            F.max(when_event_type(PURCHASE, "order_total")).alias("value"),
            latest_update().alias("update"),
            ever_delayed().alias("delayed"),
        )
    )
    status_totals = (
        orders.filter("bought")
        .groupBy("dt", "cidade", display_status("update").alias("status_atual"))
        .agg(
            count("*").alias("pedidos"),
            as_double(round_to_cents(total(to_amount("value")))).alias("valor_total"),
            count_if("delayed").alias("pedidos_com_atraso"),
        )
    )
    return status_totals.select(*status_totals.columns[1:], "dt")
