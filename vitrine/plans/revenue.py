"""Revenue reports beyond the daily mart: combined historical and live revenue, a cube, and ABC classification."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
)

from vitrine.functions.clock import utc_date
from vitrine.functions.events import all_not_null, is_sale
from vitrine.functions.money import (
    to_amount,
    as_double,
    is_under_percent,
    line_value,
    round_to_cents,
    total,
    sum_or_zero,
)
from vitrine.operators.cleaning import deduplicate_events, standardise_text
from vitrine.schema import MESSAGE_POSITION_COLUMNS, PURCHASE, REQUIRED_FIELDS
from vitrine.sources.dataset import read_history, read_table
from vitrine.sources.topic import decode_messages

# A product qualifies for a class if higher-ranked products account for less than this percentage of category revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

CUBE_IDS = ("order_id", "user_id")


def combine_revenue(raw_history: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute revenue per event day and category from the event history plus any topic events missing from it.

    Both sources are deduplicated together, with historical records taking precedence.
    """
    arrival_columns = ("appended_at", *MESSAGE_POSITION_COLUMNS)
    live_events = decode_messages(
        messages, *REQUIRED_FIELDS, "category", "price", "quantity", *arrival_columns
    )
    all_events = raw_history.withColumn("live", lit(False)).unionByName(
        live_events.withColumn("live", lit(True)), allowMissingColumns=True
    )
    sales = deduplicate_events(
        all_events, [PURCHASE], arrival=["live", "dt", *arrival_columns]
    ).filter(is_sale())
    return (
        standardise_text(sales)
        .groupBy(utc_date("event_time").alias("event_day"), "category")
        .agg(
            sum_or_zero(when(~col("live"), line_value())).alias("history_revenue"),
            sum_or_zero(when(col("live"), line_value())).alias("live_revenue"),
            sum_or_zero(line_value()).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )


def revenue_cube(events: DataFrame) -> DataFrame:
    """Compute revenue, units, and exact order and buyer counts for every grouping set of day, city and category.

    ``summed_over`` is the grouping ID bitmask (4 for ``dt``, 2 for ``city``, 1 for ``category``), which
    distinguishes a subtotal from a group with a null city or category.

    Sales are pre-aggregated per order and per buyer within each day, city and category. Only these aggregates are
    expanded to the eight grouping sets, where plain counts then replace distinct counts.
    """
    sales = events.filter(is_sale())
    dims = ["dt", "city", "category"]
    entity = explode(
        create_map(*(expr for name in CUBE_IDS for expr in (lit(name), col(name))))
    )
    # Each sale explodes into an order row and a buyer row. Only the order row has measures, to avoid double counting.
    is_order_row = col("kind") == CUBE_IDS[0]
    grouped_sales = sales.select(
        *dims, "price", "quantity", entity.alias("kind", "id")
    ).groupBy(*dims, "kind", "id")
    base_totals = grouped_sales.agg(
        total(when(is_order_row, line_value())).alias("value"),
        F.sum(when(is_order_row, col("quantity"))).alias("units"),
    )
    grouping_sets = [
        ["kind", "id", *subset]
        for size in range(len(dims) + 1)
        for subset in combinations(dims, size)
    ]
    entity_totals = base_totals.groupingSets(grouping_sets, "kind", "id", *dims).agg(
        grouping_id().cast("int").alias("summed_over"),
        total("value").alias("value"),
        F.sum("units").alias("units"),
    )
    return entity_totals.groupBy("summed_over", *dims).agg(
        sum_or_zero("value").alias("revenue"),
        F.sum("units").alias("units"),
        count_if(is_order_row & all_not_null("id")).alias("orders"),
        count_if(~is_order_row & all_not_null("id")).alias("buyers"),
    )


def classify_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each catalogue product's rank, cumulative share and class (A, B, C or unsold) within its category.

    Sales are pre-aggregated per product, so the ranking scales with catalogue size rather than traffic.
    """
    product_revenue = (
        events.filter(is_sale() & (col("price") > 0) & (col("quantity") > 0))
        .groupBy("product_id")
        .agg(round_to_cents(total(line_value())).alias("revenue"))
    )
    revenue = coalesce("revenue", round_to_cents(to_amount(lit(0.0))))
    category_window = Window.partitionBy("category")
    rank_window = category_window.orderBy(as_double(revenue).desc(), "product_id")
    preceding_total = total(
        revenue, rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    category_total = total(revenue, category_window)
    revenue_class = (
        when(as_double(revenue) == 0, "unsold")
        .when(~is_under_percent(preceding_total, category_total, CLASS_B_PERCENT), "C")
        .when(~is_under_percent(preceding_total, category_total, CLASS_A_PERCENT), "B")
        .otherwise("A")
    )
    return products.join(product_revenue, "product_id", "left").select(
        "product_id",
        "category",
        as_double(revenue).alias("revenue"),
        row_number().over(rank_window).alias("position"),
        try_divide(
            as_double(total(revenue, rank_window)), as_double(category_total)
        ).alias("running_share"),
        revenue_class.alias("revenue_class"),
    )


def combined_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up-to-date revenue from the deduplicated union of the event history and the topic."""
    return combine_revenue(
        read_table(spark, data_dir, "shop_events"),
        read_table(spark, data_dir, "topic_messages"),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue cube from the event history."""
    return revenue_cube(read_history(spark, data_dir, [PURCHASE]))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes by historical revenue to separate the catalogue's best-sellers from the long tail."""
    purchases = read_history(spark, data_dir, [PURCHASE])
    return classify_products(purchases, read_table(spark, data_dir, "products"))
