"""Recommends products that a user has not interacted with yet.

The score is the probability that a product is the user's next new one: the user's affinity for its
category times the product's share of that category's popularity. Affinities use the global average
as a prior and move towards the user's own behaviour as interactions accumulate.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from vitrine.functions.events import all_not_null, is_type
from vitrine.models.workbench import ModelFolder, is_holdout
from vitrine.operators.lookup import Dimension
from vitrine.operators.ranking import top_per_group
from vitrine.operators.running import with_row_number
from vitrine.schema import ADD_TO_CART, PURCHASE, VIEW
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sources.dataset import read_history
from vitrine.storage import materialize

HOLDOUT_DAYS = 3
INTERACTION_TYPES = (VIEW, ADD_TO_CART, PURCHASE)
RECOMMENDATION_SCHEMA = "user_id string, ranking int, product_id string, score double"

# Pseudo-count: the global prior has the same weight as this many of the user's distinct products.
PRIOR_INTERACTIONS = 5

# Products are ranked by popularity within a scope (the ``shelf`` column): one per category, plus a global one.
GLOBAL_SCOPE = "shop"


def get_interactions(events: DataFrame) -> DataFrame:
    """Return the view, add-to-cart and purchase events that have both a user and a product."""
    interactions = events.filter(
        is_type(*INTERACTION_TYPES) & all_not_null("user_id", "product_id")
    )
    return interactions.select("dt", "user_id", "product_id", "category")


def _rank_by_popularity(user_products: DataFrame) -> DataFrame:
    """Rank each product (``place``) in two scopes (``shelf``): globally and in its most frequently logged category."""
    category_counts = user_products.groupBy("product_id", "category").count()
    products = category_counts.groupBy("product_id").agg(
        concat_ws(
            " ", lit("category"), F.max(struct("count", "category"))["category"]
        ).alias("home_shelf"),
        F.sum("count").alias("audience"),
    )
    scoped_products = products.withColumn(
        "shelf", explode(array("home_shelf", lit(GLOBAL_SCOPE)))
    )
    return with_row_number(
        scoped_products, "place", ["shelf"], [-col("audience"), "product_id"]
    )


def _build_user_profiles(user_products: DataFrame, rankings: DataFrame) -> DataFrame:
    """Count the products each user has interacted with, per scope (``known``) and in total (``known_in_all``)."""
    category_lookup = Dimension(
        rankings.filter(col("shelf") == GLOBAL_SCOPE).select(
            "product_id", "home_shelf"
        ),
        ["product_id"],
    )
    return (
        category_lookup.attach_to(user_products, spread_by=["user_id"])
        .select(
            "user_id", explode(array("home_shelf", lit(GLOBAL_SCOPE))).alias("shelf")
        )
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("known"))
        .withColumn("known_in_all", F.max("known").over(Window.partitionBy("user_id")))
    )


def recommend(interactions: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each user's ``top_k`` unseen products, with ``ranking`` and ``score``.

    This avoids a cross join of users with the catalogue. If a user has seen n products in a scope, only
    its top n + top_k can qualify, and categories new to the user follow the global ranking. These
    candidates contain the exact top results, and their number grows only with the interactions.
    """
    user_products = materialize(
        interactions.groupBy("user_id", "product_id").agg(
            F.max("category").alias("category")
        )
    )
    rankings = materialize(_rank_by_popularity(user_products))
    scope_totals = rankings.groupBy("shelf").agg(
        F.sum("audience").alias("shelf_audience")
    )
    products_by_rank = Dimension(
        rankings.join(scope_totals, "shelf").drop("home_shelf"), ["shelf", "place"]
    )

    candidate_ranks = _build_user_profiles(user_products, rankings).withColumn(
        "place", explode(sequence(lit(1), col("known") + top_k))
    )
    user_affinity = when(
        col("shelf") != GLOBAL_SCOPE, col("known") / col("shelf_audience")
    ).otherwise(0)
    prior_affinity = PRIOR_INTERACTIONS / max(user_products.count(), 1)
    score = (
        col("audience")
        * (user_affinity + prior_affinity)
        / (col("known_in_all") + PRIOR_INTERACTIONS)
    )
    candidates = (
        products_by_rank.attach_to(candidate_ranks, spread_by=["user_id"])
        .filter(all_not_null("product_id"))
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(user_products, ["user_id", "product_id"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["user_id"], [desc("score"), "product_id"], top_k
    )
    return recommendations.select("user_id", "ranking", "product_id", "score")


def count_hits(recommendations: DataFrame, holdout_interactions: DataFrame) -> int:
    """Count the recommendations that the user later viewed, added to the cart or purchased."""
    join_keys = ["user_id", "product_id"]
    return recommendations.join(
        holdout_interactions.select(*join_keys).distinct(), join_keys
    ).count()


def open_recommendation_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the recommendation table at ``path``, keyed by user and ranking."""
    return KeyedTable(spark, path, RECOMMENDATION_SCHEMA, ["user_id", "ranking"])


def product_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Store ten recommendations per user, holding out the last three days to count hits."""
    folder = ModelFolder.at(spark, model_dir)
    in_holdout = is_holdout(spark, data_dir, HOLDOUT_DAYS)
    interactions = materialize(
        get_interactions(read_history(spark, data_dir, INTERACTION_TYPES))
    )
    table = open_recommendation_table(spark, f"{folder.path}/recommendations")
    table.upsert(recommend(interactions.filter(~in_holdout)))
    recommendations = table.read()
    folder.report(
        {
            "recommendations": recommendations.count(),
            "hits": count_hits(recommendations, interactions.filter(in_holdout)),
        }
    )
    return recommendations
