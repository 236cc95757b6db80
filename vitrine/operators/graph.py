"""Iterative graph algorithms on DataFrames.

A ``transitions`` graph is an edge list with the columns ``source``, ``target`` and ``count``, and string node ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    substr,
    when,
)

from vitrine.storage import materialize

STEPS_PER_CHECKPOINT = 5
DAMPING = 0.85

# Auxiliary nodes. Input node ids are prefixed during iteration so that they cannot collide with these.
CONSTANT, DEAD_ENDS = "constant", "dead ends"
INPUT_NODE_PREFIX = "."


def propagate(edges: DataFrame, values: DataFrame, steps: int) -> DataFrame:
    """Replace each node's value with the weighted sum over its incoming edges, ``steps`` times.

    ``edges`` has ``source``, ``target`` and ``weight``; ``values`` has ``node`` and ``value``. Missing
    nodes have the value 0. Between checkpoints, all steps reuse one shuffle of the edges.
    """
    contribution = col("weight") * col("value")
    for step in range(1, steps + 1):
        messages = edges.join(
            values.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
        )
        values = messages.groupBy(col("target").alias("node")).agg(
            F.sum(contribution).alias("value")
        )
        if step % STEPS_PER_CHECKPOINT == 0 and step < steps:
            values = materialize(values)
    return values


def page_rank(
    transitions: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node``.

    Every node must appear as a source; a dangling node (dead end) has only a null target.

    Two auxiliary nodes reduce each iteration to a single join. ``CONSTANT`` supplies the random restarts.
    ``DEAD_ENDS`` receives a copy of the rank sent to dangling nodes and redistributes it across all nodes.
    """
    nodes = transitions.groupBy(col("source").alias("node")).agg(
        (count("target") == 0).alias("dead_end")
    )
    node_count, dangling_count = nodes.agg(
        greatest(count("*"), lit(1)), count_if("dead_end")
    ).first()
    edges_to_nodes = (
        _build_edges(
            transitions.dropna(subset=["target"]),
            _prefix_node("source"),
            _prefix_node("target"),
            _transition_probability() * damping,
        )
        .union(
            _build_edges(
                nodes,
                lit(CONSTANT),
                _prefix_node("node"),
                lit((1 - damping) / node_count),
            )
        )
        .union(
            _build_edges(
                nodes, lit(DEAD_ENDS), _prefix_node("node"), lit(damping / node_count)
            )
        )
    )
    edges_to_dangling = edges_to_nodes.join(
        nodes.filter("dead_end"), col("target") == _prefix_node("node"), "left_semi"
    )
    constant_edge, constant_value = _build_constant_node(transitions.sparkSession)
    edges = edges_to_nodes.union(
        edges_to_dangling.withColumn("target", lit(DEAD_ENDS))
    ).union(constant_edge)
    auxiliary_values = constant_value.union(
        constant_value.select(lit(DEAD_ENDS), lit(dangling_count / node_count))
    )
    initial_values = auxiliary_values.union(
        nodes.select(_prefix_node("node"), lit(1 / node_count))
    )
    return _select_input_nodes(
        propagate(materialize(edges), initial_values, iterations), "score"
    )


def compute_hitting_probability(transitions: DataFrame, steps: int) -> DataFrame:
    """Compute the probability that a random walk from each ``node`` takes a ``goal`` transition within ``steps`` steps.

    Goal transitions have a null target. Any other transition with a null target ends the walk.
    The probability is returned as ``chance``; nodes for which it is zero are omitted.
    """
    constant_edge, constant_value = _build_constant_node(transitions.sparkSession)
    destination = when(col("goal"), CONSTANT).otherwise(_prefix_node("target"))
    reversed_edges = _build_edges(
        transitions, destination, _prefix_node("source"), _transition_probability()
    ).dropna(subset=["source"])
    return _select_input_nodes(
        propagate(
            materialize(reversed_edges.union(constant_edge)), constant_value, steps
        ),
        "chance",
    )


def _prefix_node(node_col: str) -> Column:
    return concat(lit(INPUT_NODE_PREFIX), node_col)


def _select_input_nodes(values: DataFrame, output_col: str) -> DataFrame:
    input_nodes = values.filter(~col("node").isin(CONSTANT, DEAD_ENDS))
    return input_nodes.select(
        substr("node", lit(len(INPUT_NODE_PREFIX) + 1)).alias("node"),
        col("value").alias(output_col),
    )


def _transition_probability() -> Column:
    return col("count") / F.sum("count").over(Window.partitionBy("source"))


def _build_edges(
    df: DataFrame, source: Column, target: Column, weight: Column
) -> DataFrame:
    return df.select(source, target, weight).toDF("source", "target", "weight")


def _build_constant_node(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return the self-loop edge and initial value of a node whose value is always 1."""
    value = spark.range(1, numPartitions=1).select(
        lit(CONSTANT).alias("node"), lit(1.0).alias("value")
    )
    return _build_edges(value, col("node"), col("node"), col("value")), value


def nearest_neighbour_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``root`` of its connected component, given at most one ``nearest`` per node.

    The distance must be symmetric with a deterministic tie-break. Every path then ends in a pair of mutual
    nearest neighbours, and the smaller is the root. Pointer jumping doubles the distance covered in each pass.
    """

    def join_next_hop(pointers: DataFrame) -> DataFrame:
        return pointers.join(
            pointers.select(col("node").alias("root"), col("root").alias("next")),
            "root",
        )

    initial_pointers = edges.select("node", coalesce("nearest", "node").alias("root"))
    root = when(col("next") == col("node"), least("node", "root")).otherwise(
        col("next")
    )
    pointers = join_next_hop(initial_pointers).select("node", root.alias("root"))
    while True:
        next_hops = materialize(join_next_hop(pointers))
        pointers = next_hops.select("node", col("next").alias("root"))
        if next_hops.filter(col("next") != col("root")).isEmpty():
            return pointers
