"""Shared model utilities: time-based holdout split, model persistence and evaluation metrics."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt

from vitrine import storage
from vitrine.sources.dataset import list_history_days

log = logging.getLogger(__name__)

Metrics = Mapping[str, float | int | None]


@dataclass(frozen=True)
class ModelFolder:
    """The output of one training run: the fitted ``model`` and ``quality.json``. Every run needs a new folder."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "ModelFolder":
        """Return the folder at ``path``, or a new work directory if no path is given."""
        return cls(spark, path or storage.create_work_dir(spark))

    def save(self, model: PipelineModel) -> None:
        """Save a fitted model."""
        model.save(f"{self.path}/model")

    def apply(self, df: DataFrame) -> DataFrame:
        """Load the saved model and add its output columns to ``df``."""
        return PipelineModel.load(f"{self.path}/model").transform(df)

    def report(self, metrics: Metrics) -> None:
        """Log and save the model's evaluation metrics."""
        log.info("quality of the model in %s: %s", self.path, metrics)
        storage.write_text(self.spark, f"{self.path}/quality.json", json.dumps(metrics))

    def quality(self) -> Metrics:
        """Load the saved evaluation metrics."""
        return json.loads(storage.read_text(self.spark, f"{self.path}/quality.json"))


def is_holdout(spark: SparkSession, data_dir: str, days: int) -> Column:
    """Return a predicate that is true when ``dt`` is one of the last ``days`` arrival dates in the history."""
    return col("dt").isin(list_history_days(spark, data_dir)[-days:])


def with_prior_example(train_df: DataFrame, **example) -> DataFrame:
    """Add one neutral ``case``, so that a shop with no history, or with one outcome only, gets a model too."""
    one_row = train_df.sparkSession.range(1, numPartitions=1)
    return train_df.select(*example).union(one_row.select(*map(lit, example.values())))


def evaluate_auc(scored: DataFrame, label_col: str) -> Metrics:
    """Return the example counts and the ROC AUC of ``probability``. The AUC is None unless both classes occur."""
    total, positives = scored.agg(count("*"), count_if(label_col)).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label"
    )
    labelled = scored.select(
        "probability", col(label_col).cast("double").alias("label")
    )
    auc = evaluator.evaluate(labelled) if 0 < positives < total else None
    return {"cases": total, "positives": positives, "area_under_roc": auc}


def rmse(actual: str, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(F.pow(col(actual) - predicted, 2)))
