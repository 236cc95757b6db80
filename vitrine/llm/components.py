"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from vitrine.llm.joins import salted_join
from vitrine.llm.workspace import Materializer


def component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` must have two node columns and no self-loops. Each iteration connects a node's larger neighbours to
    its minimum neighbour, then does the same for its smaller ones, until every component is a star around its root.
    """
    high, low = col("high"), col("low")
    edges = materialize(
        edges.select(
            greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
        )
    )
    while True:
        endpoints = edges.select(
            explode(array(high, low)).alias("node"), low.alias("neighbour")
        )
        by_node = endpoints.groupBy(col("node").alias("low"))
        min_neighbours = materialize(
            by_node.agg(F.min("neighbour").alias("target"), count("*").alias("copies"))
        )
        large_star = salted_join(
            edges.select(high, low), min_neighbours, ["low"], ["high"]
        ).repartition(high)
        targets = large_star.groupBy(high, "target").agg(
            bool_or(col("target") != low).alias("moved")
        )

        small_star = targets.withColumn(
            "low", F.min("target").over(Window.partitionBy(high))
        )
        needs_relink = col("target") != low
        source = when(needs_relink, col("target")).otherwise(high)
        edges = materialize(
            small_star.select(
                source.alias("high"), low, (col("moved") | needs_relink).alias("moved")
            )
        )
        if not edges.filter("moved").count():
            return edges.select(high.alias("node"), low.alias("root"))
