"""Learns product embeddings from view sequences and suggests the nearest neighbours as substitutes."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sqrt

from vitrine.models.workbench import ModelFolder
from vitrine.operators.neighbours import IvfIndex
from vitrine.operators.running import with_row_number
from vitrine.plans.navigation import count_page_transitions
from vitrine.schema import VIEW
from vitrine.sources.dataset import read_history
from vitrine.storage import materialize

ALS_PARAMS = {"implicitPrefs": True, "alpha": 400, "regParam": 0.1, "seed": 0}


def _count_context_pairs(events: DataFrame) -> DataFrame:
    """Count the page transitions (``moves``), in either direction, between each ``product`` and ``context``.

    Each product is also its own context, so that adjacent products get similar embeddings, not just
    products that share neighbours.
    """
    endpoints = array("product_id", "next_id")
    return (
        count_page_transitions(events)
        .filter(col("product_id") != col("next_id"))
        .withColumn("product", explode(endpoints))
        .withColumn("context", explode(endpoints))
        .groupBy("product", "context")
        .agg(F.sum("count").alias("moves"))
    )


def train_product_embeddings(
    events: DataFrame, dimensions: int = 48, iterations: int = 6, num_blocks: int = 16
) -> DataFrame:
    """Learn an embedding ``vector`` for each product viewed directly before or after another product.

    The transition counts are factorised with implicit-feedback ALS. Unlike Word2Vec, it keeps the vectors
    on the executors and never needs a whole session in one row. The work scales with the catalogue and is split
    into blocks, each with its own random initialisation, so ``num_blocks`` must not depend on the cluster.
    """
    context_pairs = materialize(_count_context_pairs(events))
    if context_pairs.isEmpty():
        return events.sparkSession.createDataFrame(
            [], "product_id string, vector array<float>"
        )
    products = context_pairs.filter(col("product") == col("context")).select(
        "product", col("moves").alias("degree")
    )
    product_index = materialize(with_row_number(products, "number", [], ["product"]))
    # Normalise by both degrees so that a popular product does not become every product's neighbour.
    rating = col("moves") / sqrt("degree") / sqrt("context_degree")
    ratings = (
        context_pairs.join(product_index, "product")
        .join(
            product_index.toDF("context", "context_degree", "context_number"), "context"
        )
        .select("number", "context_number", rating.alias("rating"))
    )
    als = ALS(
        userCol="context_number",
        itemCol="number",
        rank=dimensions,
        maxIter=iterations,
        **ALS_PARAMS,
    )
    factors = als.setNumBlocks(num_blocks).fit(ratings).itemFactors
    return factors.join(product_index, col("id") == col("number")).select(
        col("product").alias("product_id"), col("features").alias("vector")
    )


def find_substitutes(
    embeddings: DataFrame, top_k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Find each product's ``top_k`` nearest neighbours by cosine ``similarity``, at the target ``recall``."""
    neighbours = IvfIndex(
        embeddings.withColumnRenamed("product_id", "id"), top_k, recall
    ).neighbours()
    return neighbours.select(
        col("id").alias("product_id"),
        "ranking",
        col("neighbour").alias("similar_id"),
        "similarity",
    )


def similar_products(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and store product embeddings from the history, and return five substitutes per product."""
    path = f"{ModelFolder.at(spark, model_dir).path}/vectors"
    train_product_embeddings(read_history(spark, data_dir, [VIEW])).write.parquet(path)
    return find_substitutes(spark.read.parquet(path))
