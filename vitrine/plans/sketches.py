"""Approximate aggregations using fixed-size sketches, for metrics that need a large shuffle to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from vitrine.functions.events import all_not_null, is_type
from vitrine.schema import PURCHASE, VIEW
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.dataset import list_history_days, read_daily_events, read_history

VISITOR_SKETCHES = "visitor_sketches"

# 2^15 HyperLogLog registers give a standard error of 0.6% using at most 32 kB.
SKETCH_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def write_visitor_sketches(
    daily_events: DataFrame, warehouse: Warehouse, days: Sequence[str]
) -> None:
    """Write the view count and a mergeable HLL sketch of visitors per day and category, overwriting ``days``."""
    sketches = (
        daily_events.filter(is_type(VIEW) & all_not_null("user_id", "category"))
        .groupBy("dt", "category")
        .agg(
            count("*").alias("views"),
            hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    warehouse.replace_days(VISITOR_SKETCHES, sketches, days)


def estimate_visitors(
    warehouse: Warehouse, days: Sequence[str] | None = None
) -> DataFrame:
    """Sum views and estimate distinct visitors per day and category from stored sketches. Null keys mark totals."""
    return (
        warehouse.read(VISITOR_SKETCHES, days)
        .cube("dt", "category")
        .agg(
            F.sum("views").alias("views"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
        )
    )


def estimate_order_values(events: DataFrame) -> DataFrame:
    """Count orders with a stated total per city, and estimate the median and upper quantiles of order value."""
    orders = (
        events.filter(is_type(PURCHASE) & all_not_null("order_id"))
        .groupBy("order_id")
        .agg(F.min("city").alias("city"), F.max("order_total").alias("value"))
        .filter(all_not_null("value"))
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return orders.groupBy("city").agg(
        count("*").alias("orders"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_heavy_hitters(
    daily_events: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return all products with at least ``min_share`` of a day's views, and none with less than half that share.

    Each task keeps a frequent-items sketch with an error below ``min_share / 8``, which avoids shuffling a
    count for every product. The threshold is midway between the two bounds, so that error cannot violate either.
    """
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("product_id"),
        lit(round(2 / min_share)),
        lit(round(32 / min_share)),
    )
    daily_top_k = (
        daily_events.filter(is_type(VIEW) & all_not_null("product_id"))
        .groupBy("dt")
        .agg(top_k.alias("leaders"), count("*").alias("day_views"))
    )
    candidates = daily_top_k.select(
        "dt", inline("leaders").alias("product_id", "estimated_views"), "day_views"
    )
    return candidates.filter(col("estimated_views") >= col("day_views") * threshold)


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visitor sketches for the full event history, then estimate visitors per day and category, with totals."""
    warehouse = Warehouse.scratch(spark)
    days = list_history_days(spark, data_dir)
    write_visitor_sketches(read_daily_events(spark, data_dir, [VIEW]), warehouse, days)
    return estimate_visitors(warehouse)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per city from the event history."""
    return estimate_order_values(read_history(spark, data_dir, [PURCHASE]))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products received at least 1% of the views on each day of the event history."""
    return estimate_heavy_hitters(read_daily_events(spark, data_dir, [VIEW]))
