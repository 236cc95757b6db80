"""Clusters users by their view, add-to-cart, remove-from-cart and purchase counts."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, log1p

from vitrine.functions.events import action_counts, all_not_null
from vitrine.models.workbench import ModelFolder
from vitrine.session import run_concurrently
from vitrine.sources.dataset import read_history
from vitrine.storage import materialize

ACTIONS = ("views", "adds", "removals", "purchases")


def user_activity(events: DataFrame) -> DataFrame:
    """Count each user's views, cart additions, cart removals and purchases."""
    return (
        events.filter(all_not_null("user_id")).groupBy("user_id").agg(*action_counts())
    )


def _with_log_counts(users: DataFrame) -> DataFrame:
    return users.withColumn("log_counts", array_to_vector(array(*map(log1p, ACTIONS))))


def train_segments(
    users: DataFrame, folder: ModelFolder, num_segments: int = 5, num_runs: int = 4
) -> None:
    """Fit and save a scaler for the users' log counts and the lowest-cost model of several k-means runs.

    Most users have the same counts as many others, so k-means runs on the distinct points, weighted by frequency.
    At least two distinct points are required.
    """
    scaler = StandardScaler(
        inputCol="log_counts", outputCol="features", withMean=True
    ).fit(_with_log_counts(users))
    points = materialize(
        scaler.transform(_with_log_counts(users.groupBy(*ACTIONS).count()))
    )
    point_count, user_count = points.agg(count("*"), F.sum("count")).first()

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            weightCol="count", predictionCol="segment", maxIter=100, tol=1e-3, seed=seed
        )
        # With few points, MLlib's default k-means|| initialisation may find fewer than k centroids and then fail.
        return (
            kmeans.setK(min(num_segments, point_count))
            .setInitMode("random")
            .fit(points)
        )

    models = run_concurrently(
        users.sparkSession, [partial(fit, seed) for seed in range(num_runs)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    folder.save(PipelineModel([scaler, best_model]))
    folder.report(
        {"mean_squared_distance": best_model.summary.trainingCost / user_count}
    )


def assign_segments(users: DataFrame, folder: ModelFolder) -> DataFrame:
    """Assign each existing or new user to the ``segment`` with the nearest saved centroid."""
    return folder.apply(_with_log_counts(users)).select("user_id", *ACTIONS, "segment")


def shopper_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster the users in the history into up to five segments, or one if their counts are all identical."""
    folder = ModelFolder.at(spark, model_dir)
    users = materialize(user_activity(read_history(spark, data_dir)))
    if users.select(*ACTIONS).distinct().count() < 2:
        return users.withColumn("segment", lit(0))
    train_segments(users, folder)
    return assign_segments(users, folder)
