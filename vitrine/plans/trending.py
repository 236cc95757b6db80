"""Rank the most viewed products per sliding window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from vitrine.functions.clock import HOUR, MINUTE, SECOND
from vitrine.functions.events import all_not_null, when_event_type
from vitrine.operators.ranking import top_per_group
from vitrine.operators.sliding import (
    Measures,
    SlidingWindows,
    aggregate_windows,
    with_timestamp_bounds,
)
from vitrine.schema import ADD_TO_CART, VIEW
from vitrine.sources.dataset import read_history

# Windows for the streaming and historical rankings, and the number of products ranked per window.
TREND_WINDOWS = SlidingWindows(2 * MINUTE, 30 * SECOND)
HOURLY_WINDOWS = SlidingWindows(HOUR, 5 * MINUTE)
TOP_PRODUCTS = 5

TREND_KEYS = ("product_id", "category")


def trend_measures() -> Measures:
    """Return the view and add-to-cart measures aggregated per window and product."""
    return {
        "views": (F.sum, when_event_type(VIEW, lit(1)).otherwise(0)),
        "add_carrinho": (F.sum, when_event_type(ADD_TO_CART, lit(1)).otherwise(0)),
    }


def rank_products(totals: DataFrame) -> DataFrame:
    """Return the top five products by views per window, breaking ties by ascending ID for determinism."""
    sort_order = [desc("views"), *TREND_KEYS]
    ranked_df = top_per_group(
        totals.filter(all_not_null("product_id")),
        ["window_end"],
        sort_order,
        TOP_PRODUCTS,
    )
    return ranked_df.select(
        "window_start", "window_end", "ranking", *TREND_KEYS, "views", "add_carrinho"
    )


def compute_trending_products(
    events: DataFrame,
    windows: SlidingWindows = TREND_WINDOWS,
    lateness: int | None = None,
    watermark: Column | None = None,
) -> DataFrame:
    """Rank products over stored events; see :func:`aggregate_windows` for ``lateness`` and ``watermark``."""
    return rank_products(
        aggregate_windows(
            events, windows, TREND_KEYS, trend_measures(), lateness, watermark
        )
    )


def trending_history(
    spark: SparkSession, data_dir: str, windows: SlidingWindows = HOURLY_WINDOWS
) -> DataFrame:
    """Return the top five products per window over the cleaned event history."""
    return with_timestamp_bounds(
        compute_trending_products(read_history(spark, data_dir), windows)
    )
