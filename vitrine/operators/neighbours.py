"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Vectors are clustered into cells with k-means, and each query probes only the cells with the nearest centroids.
The number of probes needed for the target recall is calibrated with an exact search on a small sample of queries.
Large cells are split into tiles of bounded size. Every tile is searched, and task size does not grow with the data.
"""

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pandas_udf,
    percentile,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from vitrine.operators.ranking import top_per_group
from vitrine.session import register_pickle_by_value
from vitrine.storage import materialize

MAX_CELLS = 4096
TILE_SIZE = 2048
# Sample sizes for fitting the centroids (per cell) and for estimating recall (sampled separately).
SAMPLES_PER_CELL = 16
RECALL_SAMPLE_SIZE = 256
KMEANS_ITERATIONS = 8

register_pickle_by_value(__name__)


class IvfIndex:
    """IVF index over ``id`` and ``vector`` rows, tuned to find ``count`` neighbours at the target ``recall``.

    Zero vectors are excluded. With a recall of 1, all cells are probed and the result is exact.
    """

    def __init__(
        self,
        vectors: DataFrame,
        count: int,
        recall: float = 0.95,
        tile_size: int = TILE_SIZE,
    ):
        self._count, self._tile_size = count, tile_size
        normalized = materialize(_normalize_vectors(vectors))
        centroids = _fit_centroids(normalized)
        self._members = materialize(
            normalized.withColumn("cell", _nearest_cells(centroids, 1)[0])
        )
        num_probes = (
            len(centroids) if recall >= 1 else self._probes_for(recall, centroids)
        )
        self._seekers = normalized.withColumn(
            "cell", explode(_nearest_cells(centroids, num_probes))
        )

    def neighbours(self) -> DataFrame:
        """Return the nearest neighbours of each ``id`` as rows of ``ranking``, ``neighbour`` and ``similarity``."""
        matches = materialize(self._best(self._seekers, self._members))
        # Fall back to exact search for queries whose probed cells contain too few neighbours.
        fallback = materialize(
            self._members.join(
                matches.where(col("ranking") == self._count), "id", "left_anti"
            )
        )
        return (
            matches
            if fallback.isEmpty()
            else matches.join(fallback, "id", "left_anti").union(self._exact(fallback))
        )

    def comparisons(self) -> int:
        """Return the number of vector pairs compared in the probed cells."""
        cell_sizes = self._members.groupBy("cell").count()
        return (
            self._seekers.join(cell_sizes, "cell").agg(F.sum("count")).first()[0] or 0
        )

    def _probes_for(self, recall: float, centroids: np.ndarray) -> int:
        """Estimate the number of probes needed to reach ``recall``, using exact neighbours of sampled queries."""
        queries = materialize(
            self._members.orderBy(xxhash64("id").desc()).limit(RECALL_SAMPLE_SIZE)
        )
        neighbour_cells = self._members.select(col("id").alias("neighbour"), "cell")
        probe_orders = queries.select(
            "id", _nearest_cells(centroids, len(centroids)).alias("order")
        )
        ground_truth = (
            self._exact(queries)
            .join(neighbour_cells, "neighbour")
            .join(probe_orders, "id")
        )
        return ceil(
            ground_truth.agg(
                percentile(array_position("order", col("cell")), recall)
            ).first()[0]
            or 1
        )

    def _exact(self, queries: DataFrame) -> DataFrame:
        return self._best(
            queries.withColumn("cell", lit(0)), self._members.withColumn("cell", lit(0))
        )

    def _best(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        matches = _search_cells(queries, candidates, self._count, self._tile_size)
        return top_per_group(
            matches, ["id"], [desc("similarity"), "neighbour"], self._count
        )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    double_vector = col("vector").cast("array<double>")
    norm = F.sqrt(aggregate(double_vector, lit(0.0), lambda acc, x: acc + x * x))
    nonzero = vectors.withColumn("length", norm).where(col("length") > 0)
    return nonzero.select(
        "id", transform(double_vector, lambda x: x / col("length")).alias("vector")
    )


def _fit_centroids(normalized: DataFrame) -> np.ndarray:
    """Fit one unit-length centroid per cell with spherical k-means on a bounded, hash-based sample."""
    num_cells = min(ceil(2 * sqrt(normalized.count())), MAX_CELLS)
    sample = np.array(
        [
            row.vector
            for row in normalized.orderBy(xxhash64("id")).head(
                num_cells * SAMPLES_PER_CELL
            )
        ]
    )
    centroids = sample[:num_cells]
    for _ in range(KMEANS_ITERATIONS if num_cells else 0):
        sums = centroids * 1e-9
        for batch in np.array_split(sample, SAMPLES_PER_CELL):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _nearest_cells(centroids: np.ndarray, count: int) -> Column:
    @pandas_udf("array<int>")
    def rank_cells(vectors: pd.Series) -> pd.Series:
        batches = np.array_split(np.stack(vectors), ceil(len(vectors) / TILE_SIZE))
        return pd.Series(
            [
                cells
                for batch in batches
                for cells in np.argsort(-batch @ centroids.T)[:, :count].copy()
            ]
        )

    return rank_cells("vector")


def _search_cells(
    queries: DataFrame, candidates: DataFrame, count: int, tile_size: int
) -> DataFrame:
    """Return each query's nearest neighbours from every candidate tile in its ``cell``."""

    def count_tiles(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias(name))

    # Safe to broadcast: at most MAX_CELLS rows.
    tile_counts = broadcast(
        count_tiles(candidates, "member_tile").join(
            count_tiles(queries, "seeker_tile"), "cell"
        )
    )

    def assign_tiles(df: DataFrame, salted: str, exploded: str) -> DataFrame:
        tiles = {
            salted: pmod(xxhash64("id"), salted),
            exploded: explode(sequence(lit(0), col(exploded) - 1)),
        }
        return df.join(tile_counts, "cell").withColumns(
            {**tiles, "seeks": lit(salted == "seeker_tile")}
        )

    return (
        assign_tiles(queries, "seeker_tile", "member_tile")
        .unionByName(assign_tiles(candidates, "member_tile", "seeker_tile"))
        .groupBy("cell", "seeker_tile", "member_tile")
        .applyInPandas(
            lambda tile: _search_tile(tile, count),
            "id string, neighbour string, similarity double",
        )
    )


def _search_tile(tile: pd.DataFrame, count: int) -> pd.DataFrame:
    queries = tile[tile["seeks"]]
    candidates = tile[~tile["seeks"]].sort_values("id")
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    similarity = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, : count + 1]
    matches = pd.DataFrame(
        {
            "id": queries["id"].to_numpy().repeat(top_indices.shape[1]),
            "neighbour": candidates["id"].to_numpy()[top_indices].ravel(),
            "similarity": np.take_along_axis(similarity, top_indices, axis=1).ravel(),
        }
    )
    return matches[matches["id"] != matches["neighbour"]]
