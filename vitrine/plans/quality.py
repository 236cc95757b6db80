"""Data quality checks: discarded rows, hot/cold path reconciliation, master data and order totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    lit,
    struct,
    when,
)

from vitrine.functions.events import (
    first_missing_field,
    all_not_null,
    is_type,
    is_valid,
)
from vitrine.functions.money import (
    to_amount,
    amounts_differ,
    as_double,
    line_value,
    total,
)
from vitrine.functions.text import folded, is_finished_file
from vitrine.operators.cleaning import deduplicate_events, standardise_text
from vitrine.operators.json_lines import parse_events
from vitrine.operators.lookup import Dimension
from vitrine.operators.sliding import ALLOWED_LATENESS, with_timestamp_bounds
from vitrine.plans.trending import TREND_KEYS, compute_trending_products
from vitrine.schema import PURCHASE, REQUIRED_FIELDS
from vitrine.sources.dataset import read_history, read_table, read_topic_events
from vitrine.sources.raw_files import parse_raw_events
from vitrine.storage import materialize


def count_discarded_rows(raw_events: DataFrame) -> DataFrame:
    """Count raw rows, clean events and discarded rows by reason for each arrival day."""
    raw_count = count("*")
    clean_count = count_distinct(when(is_valid(), col("event_id")))
    return raw_events.groupBy("dt").agg(
        raw_count.alias("brutos"),
        *(
            count_if(first_missing_field() == name).alias(f"sem_{name}")
            for name in REQUIRED_FIELDS
        ),
        (count_if(is_valid()) - clean_count).alias("repetidos"),
        clean_count.alias("limpos"),
        (raw_count - clean_count).alias("descartados"),
    )


def reconcile_topic_and_raw(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the events that are missing or duplicated in either the topic or the raw files."""
    topic_lines = messages.select(
        col("payload").alias("line"), lit(True).alias("in_topic")
    )
    all_lines = topic_lines.union(lines.select("line", lit(False)))
    event_counts = (
        parse_events(all_lines, "line", ["event_id"])
        .filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(
            count_if("in_topic").alias("topic_copies"),
            count_if(~col("in_topic")).alias("raw_copies"),
        )
    )
    finding = (
        when(col("topic_copies") == 0, "missing_in_topic")
        .when(col("raw_copies") == 0, "missing_in_raw")
        .when(greatest("topic_copies", "raw_copies") > 1, "repeated")
    )
    return event_counts.withColumn("finding", finding).filter(all_not_null("finding"))


def compare_rankings(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Join the hot and cold path rankings on window and rank, and flag whether product and view count match."""

    def add_prefix(ranking: DataFrame, prefix: str) -> DataFrame:
        prefixed_columns = [
            col(column).alias(f"{prefix}_{column}")
            for column in ("product_id", "views")
        ]
        return ranking.select("window_end", "ranking", *prefixed_columns)

    is_match = equal_null("hot_product_id", "cold_product_id") & equal_null(
        "hot_views", "cold_views"
    )
    return (
        add_prefix(hot, "hot")
        .join(add_prefix(cold, "cold"), ["window_end", "ranking"], "full")
        .withColumn("agrees", is_match)
    )


def audit_master_data(
    events: DataFrame, products: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Count events per day that reference an unknown product or user, or conflict with the master data.

    Events are pre-aggregated per user and city before joining the shopper table, which grows with the user base.
    This reduces even the most active user to a few rows and avoids join skew.
    """
    product_dim = Dimension(
        products.select("product_id", struct("category", "price").alias("listing")),
        ["product_id"],
    )
    shopper_dim = shoppers.select("user_id", struct("city").alias("home"))
    price_mismatch = (col("price") != col("listing.price")) & amounts_differ(
        to_amount("price"), to_amount("listing.price")
    )
    counts_by_user = (
        product_dim.attach_to(events, spread_by=["event_id"])
        .groupBy("user_id", "dt", "city")
        .agg(
            count("*").alias("events"),
            count_if(all_not_null("product_id") & ~all_not_null("listing")).alias(
                "unknown_product"
            ),
            count_if(folded("category") != folded("listing.category")).alias(
                "other_category"
            ),
            count_if(price_mismatch).alias("other_price"),
        )
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("events")).otherwise(0))

    return (
        counts_by_user.join(shopper_dim, "user_id", "left")
        .groupBy("dt")
        .agg(
            F.sum("events").alias("events"),
            F.sum("unknown_product").alias("unknown_product"),
            count_events_if(all_not_null("user_id") & ~all_not_null("home")).alias(
                "unknown_user"
            ),
            F.sum("other_category").alias("other_category"),
            F.sum("other_price").alias("other_price"),
            count_events_if(folded("city") != folded("home.city")).alias("other_city"),
        )
    )


def check_order_totals(events: DataFrame) -> DataFrame:
    """Return the orders whose lines cannot be reconciled with the stated total, each with its first failed check."""
    lines_total = total(line_value())
    stated_total = F.max("order_total")
    finding = (
        when(bool_or(~all_not_null("price", "quantity")), "incomplete_line")
        .when(stated_total.isNull(), "no_total")
        .when(F.min("order_total") != stated_total, "conflicting_totals")
        .when(amounts_differ(lines_total, to_amount(stated_total)), "mismatch")
    )
    return (
        events.filter(is_type(PURCHASE) & all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            count("*").alias("order_lines"),
            as_double(lines_total).alias("lines_total"),
            stated_total.alias("stated_total"),
            finding.alias("finding"),
        )
        .filter(all_not_null("finding"))
    )


def qualidade_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of raw, clean and discarded events in the event history."""
    return count_discarded_rows(read_table(spark, data_dir, "shop_events"))


def hot_cold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events missing or duplicated in the topic or the raw files, including unfinished files."""
    return reconcile_topic_and_raw(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "raw_lines"),
    )


def trending_hot_vs_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the streaming ranking with one from the cleaned raw files, for windows closed by the watermark."""
    hot_events = materialize(read_topic_events(spark, data_dir, *TREND_KEYS).drop("ts"))
    lines = read_table(spark, data_dir, "raw_lines").filter(is_finished_file())
    cold_events = standardise_text(
        deduplicate_events(parse_raw_events(lines, [*REQUIRED_FIELDS, *TREND_KEYS]))
    )
    watermark = hot_events.agg(F.max("event_time") - ALLOWED_LATENESS).scalar()
    comparison = compare_rankings(
        compute_trending_products(hot_events), compute_trending_products(cold_events)
    )
    return with_timestamp_bounds(comparison.filter(col("window_end") <= watermark))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event history against the product and shopper master data."""
    events, products, shoppers = (
        read_table(spark, data_dir, name)
        for name in ("shop_events", "products", "shoppers")
    )
    return audit_master_data(deduplicate_events(events), products, shoppers)


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in the event history that cause discrepancies between the revenue and delivery marts."""
    return check_order_totals(read_history(spark, data_dir, [PURCHASE]))
