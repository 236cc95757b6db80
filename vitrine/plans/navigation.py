"""Graph analytics on transitions between product pages.

Transitions are pre-aggregated per product pair, so iteration cost scales with catalogue size rather than traffic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, least, lit, nullif, when

from vitrine.functions.events import (
    all_not_null,
    is_type,
    when_event_type,
    event_order_struct,
)
from vitrine.operators.graph import compute_hitting_probability, page_rank
from vitrine.operators.running import after, with_event_time_aggregates, before
from vitrine.schema import PURCHASE, VIEW
from vitrine.sources.dataset import read_history
from vitrine.storage import materialize

ITERATIONS = 20


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions from ``product_id`` to ``next_id``, which is null for a session's last view."""
    views = events.filter(is_type(VIEW) & all_not_null("session_id", "product_id"))
    paths = with_event_time_aggregates(
        views.select("session_id", "event_time", "event_id", "product_id"),
        ["session_id"],
        next=after(F.min, event_order_struct("product_id")),
    )
    return paths.groupBy("product_id", col("next.product_id").alias("next_id")).count()


def rank_pages(events: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute the weighted PageRank and in-degree of every viewed product, ignoring self-loops (page reloads)."""
    target = nullif("next_id", "product_id").alias("target")
    edges = materialize(
        count_page_transitions(events).select(
            col("product_id").alias("source"), target, "count"
        )
    )
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("in_links")
    )
    ranked = page_rank(edges, iterations).join(in_degrees, "node", "left")
    return ranked.withColumnRenamed("node", "product_id").fillna(0, ["in_links"])


def compute_conversion_probabilities(
    events: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute the probability of reaching a purchase from each product page within ``iterations`` transitions.

    Each session is truncated at its first purchase.
    """
    session_events = events.filter(
        all_not_null("session_id")
        & (is_type(PURCHASE) | (is_type(VIEW) & all_not_null("product_id")))
    ).select(
        "session_id",
        "event_time",
        "event_id",
        when_event_type(VIEW, "product_id").alias("page"),
    )
    is_purchase = isnull("page")
    paths = with_event_time_aggregates(
        session_events,
        ["session_id"],
        bought=before(F.max, when(is_purchase, True)),
        next=after(
            F.min,
            event_order_struct(col("page").alias("target"), is_purchase.alias("goal")),
        ),
    )
    pre_purchase_views = paths.filter(~is_purchase & ~all_not_null("bought"))
    edges = materialize(
        pre_purchase_views.groupBy(
            col("page").alias("source"), "next.target", "next.goal"
        ).count()
    )
    nodes = edges.groupBy(col("source").alias("node")).agg(
        F.sum("count").alias("moves")
    )
    probability = least(coalesce("chance", lit(0.0)), lit(1.0))
    scored_nodes = nodes.join(
        compute_hitting_probability(edges, iterations), "node", "left"
    )
    return scored_nodes.select(
        col("node").alias("product_id"), "moves", probability.alias("chance")
    )


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the navigation graph built from the event history."""
    return rank_pages(read_history(spark, data_dir, [VIEW]))


def conversion_chance_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product page's conversion probability from the event history."""
    return compute_conversion_probabilities(
        read_history(spark, data_dir, [VIEW, PURCHASE])
    )
