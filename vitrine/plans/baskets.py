"""Market basket analysis of products purchased in the same order."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    count,
    lit,
    size,
    try_divide,
)

from vitrine.functions.events import is_type
from vitrine.operators.cooccurrence import Baskets, jaccard, shared_baskets
from vitrine.operators.graph import nearest_neighbour_components
from vitrine.operators.itemsets import find_frequent_itemsets
from vitrine.schema import PURCHASE
from vitrine.sources.dataset import read_history
from vitrine.storage import materialize

MIN_SUPPORT = Fraction(1, 1000)
MIN_ORDERS = 2


def build_order_baskets(events: DataFrame) -> Baskets:
    """Build a basket of distinct products for each order."""
    purchases = events.filter(is_type(PURCHASE))
    return Baskets(
        purchases.select(
            col("order_id").alias("basket"), col("product_id").alias("item")
        )
    )


def rank_copurchased_products(baskets: Baskets, limit: int = 5) -> DataFrame:
    """Rank the products most often purchased with each product, with association rule confidence and lift."""
    confidence = col("shared") / col("item_baskets")
    return baskets.closest_partners(limit, shared_baskets).select(
        col("item").alias("product_id"),
        "ranking",
        col("partner").alias("partner_id"),
        col("shared").alias("shared_orders"),
        confidence.alias("confidence"),
        (confidence * baskets.count / col("partner_baskets")).alias("lift"),
    )


def group_into_families(baskets: Baskets) -> DataFrame:
    """Link each product to its nearest Jaccard neighbour and label each connected component by its smallest id."""
    nearest = baskets.closest_partners(1, jaccard).select(
        "item", col("partner").alias("nearest")
    )
    edges = materialize(
        baskets.items.join(nearest, "item", "left").select(
            col("item").alias("node"), "nearest"
        )
    )
    components = nearest_neighbour_components(edges)
    families = components.groupBy("root").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    members = edges.join(components, "node").join(families, "root")
    return members.select(
        col("node").alias("product_id"),
        col("nearest").alias("closest_id"),
        "family_id",
        "family_size",
    )


def find_frequent_product_sets(
    baskets: Baskets, min_support: Fraction = MIN_SUPPORT, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Find all itemsets that appear in at least ``min_orders`` orders and have at least ``min_support``."""
    return find_frequent_itemsets(
        baskets, max(min_orders, ceil(min_support * baskets.count))
    ).select(
        array_join(array_sort("itemset"), ",").alias("product_ids"),
        size("itemset").alias("set_size"),
        col("baskets").alias("orders"),
        try_divide("baskets", lit(baskets.count)).alias("support"),
    )


def _read_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return build_order_baskets(read_history(spark, data_dir, [PURCHASE]))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product in the order history."""
    return rank_copurchased_products(_read_baskets(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into families based on co-purchases in the order history."""
    return group_into_families(_read_baskets(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in the order history."""
    return find_frequent_product_sets(_read_baskets(spark, data_dir))
