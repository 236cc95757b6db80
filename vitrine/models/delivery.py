"""Predicts, at purchase time, whether an order will be delayed and its delivery lead time.

Both are linear models over the order's city and categories. Orders with identical features are
aggregated into weighted examples first, so fitting costs the same for a thousand orders as for a billion.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log1p, sqrt

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expm1,
    greatest,
    lit,
    sort_array,
)

from vitrine.functions.clock import HOUR
from vitrine.functions.events import all_not_null, when_event_type
from vitrine.models.workbench import (
    ModelFolder,
    is_holdout,
    evaluate_auc,
    rmse,
    with_prior_example,
)
from vitrine.plans.deliveries import order_outcomes
from vitrine.schema import ORDER_TYPES, PURCHASE
from vitrine.sources.dataset import read_history
from vitrine.storage import materialize

HOLDOUT_DAYS = 5

# Feature hashing maps the traits to a vector of this size, so their cardinality needs no cap.
NUM_FEATURES = 2**16

# The coefficient of a city or category seen in this many orders is shrunk by about half.
DELAY_REGULARIZATION = 20
LEAD_TIME_REGULARIZATION = 2

# The prior is weighted as this fraction of an order, so the first real order outweighs it.
PRIOR_WEIGHT = 0.001

SOLVER_PARAMS = {"weightCol": "orders", "standardization": False, "tol": 1e-5}


@dataclass(frozen=True)
class DeliveryModel:
    """Predicts the ``outcome`` column of :func:`get_delivered_orders` into the ``prediction`` column.

    ``cases_of`` aggregates orders into weighted, labelled examples and adds examples for the ``prior``, the default
    prediction when there are no delivered orders. ``answer`` converts the estimator's output to the prediction.
    """

    outcome: str
    prediction: str
    prior: float
    cases_of: Callable[[DataFrame, float], DataFrame]
    estimator_for: Callable[[DataFrame], Estimator]
    answer: Callable[[], Column]

    def train(self, orders: DataFrame, folder: ModelFolder) -> None:
        """Fit the model and save it."""
        cases = materialize(self.cases_of(orders, self.prior))
        hashing_tf = HashingTF(
            inputCol="traits",
            outputCol="features",
            binary=True,
            numFeatures=NUM_FEATURES,
        )
        folder.save(Pipeline(stages=[hashing_tf, self.estimator_for(cases)]).fit(cases))

    def score(self, orders: DataFrame, folder: ModelFolder) -> DataFrame:
        """Add the saved model's prediction to ``orders``, which must have a ``traits`` column."""
        return folder.apply(orders).select(
            *orders.columns, self.answer().alias(self.prediction)
        )


def _build_delay_examples(orders: DataFrame, prior: float) -> DataFrame:
    examples = orders.groupBy(
        "traits", col("delayed").cast("double").alias("label")
    ).agg(count("*").alias("orders"))
    with_on_time_prior = with_prior_example(
        examples, traits=["prior"], label=0.0, orders=PRIOR_WEIGHT * (1 - prior)
    )
    return with_prior_example(
        with_on_time_prior, traits=["prior"], label=1.0, orders=PRIOR_WEIGHT * prior
    )


def _build_logistic_regression(cases: DataFrame) -> Estimator:
    order_count, delayed_count = cases.agg(
        F.sum("orders"), F.sum(col("orders") * col("label"))
    ).first()
    # An order's influence on a coefficient is proportional to the label variance.
    variance = delayed_count / order_count * (1 - delayed_count / order_count)
    return LogisticRegression(
        regParam=DELAY_REGULARIZATION * variance / order_count,
        probabilityCol="chances",
        **SOLVER_PARAMS
    )


def _delay_probability() -> Column:
    return vector_to_array(col("chances"))[1]


def _build_lead_time_examples(orders: DataFrame, prior: float) -> DataFrame:
    """Build examples labelled with log lead times, which limits the impact of extreme timestamp errors."""
    examples = orders.groupBy("traits").agg(
        avg(F.log1p("actual_hours")).alias("label"), count("*").alias("orders")
    )
    return with_prior_example(
        examples, traits=["prior"], label=log1p(prior), orders=PRIOR_WEIGHT
    )


def _build_ridge_regression(cases: DataFrame) -> Estimator:
    moments = [
        F.sum(col("orders") * F.pow("label", power)) / F.sum("orders")
        for power in (1, 2)
    ]
    order_count, mean, mean_square = cases.agg(F.sum("orders"), *moments).first()
    # MLlib divides the penalty by the standard deviation of the label.
    penalty = LEAD_TIME_REGULARIZATION * sqrt(abs(mean_square - mean**2)) / order_count
    return LinearRegression(regParam=penalty, solver="l-bfgs", **SOLVER_PARAMS)


def _predicted_hours() -> Column:
    return greatest(expm1("prediction"), lit(0.0))


DELAY_MODEL = DeliveryModel(
    "delayed",
    "probability",
    0.5,
    _build_delay_examples,
    _build_logistic_regression,
    _delay_probability,
)
LEAD_TIME_MODEL = DeliveryModel(
    "actual_hours",
    "predicted_hours",
    48.0,
    _build_lead_time_examples,
    _build_ridge_regression,
    _predicted_hours,
)


def get_delivered_orders(events: DataFrame) -> DataFrame:
    """Return one row per delivered order with its purchase date, ``traits``, ``delayed`` and ``actual_hours``.

    ``traits`` holds the categorical features: the city and line item categories. None come from update events.
    """
    orders = order_outcomes(
        events,
        F.min(when_event_type(PURCHASE, "dt")).alias("dt"),
        collect_set(
            when_event_type(PURCHASE, concat(lit("category "), "category"))
        ).alias("categories"),
    )
    features = array_append(
        sort_array("categories"), concat_ws(" ", lit("city"), "city")
    )
    return orders.filter(all_not_null("lead_time")).select(
        "order_id",
        "dt",
        features.alias("traits"),
        "delayed",
        (col("lead_time") / HOUR).alias("actual_hours"),
    )


def _backtest(
    model: DeliveryModel, data_dir: str, folder: ModelFolder
) -> tuple[DataFrame, DataFrame]:
    """Train the model and return the training orders and the scored holdout orders."""
    orders = materialize(
        get_delivered_orders(read_history(folder.spark, data_dir, ORDER_TYPES))
    )
    in_holdout = is_holdout(folder.spark, data_dir, HOLDOUT_DAYS)
    train_orders = orders.filter(~in_holdout)
    model.train(train_orders, folder)
    return train_orders, model.score(orders.filter(in_holdout), folder).select(
        "order_id", model.outcome, model.prediction
    )


def delivery_delay_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the delay classifier, holding out orders placed in the last five days of the history for evaluation."""
    folder = ModelFolder.at(spark, model_dir)
    _, scored = _backtest(DELAY_MODEL, data_dir, folder)
    folder.report(evaluate_auc(scored, "delayed"))
    return scored


def delivery_time_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the lead time model and evaluate it on the five-day holdout against a baseline that predicts the mean."""
    folder = ModelFolder.at(spark, model_dir)
    train_orders, scored = _backtest(LEAD_TIME_MODEL, data_dir, folder)
    mean_hours = train_orders.agg(avg("actual_hours")).first()[0]
    metrics = scored.agg(
        count("*").alias("cases"),
        rmse("actual_hours", col("predicted_hours")).alias("rmse"),
        rmse("actual_hours", lit(mean_hours)).alias("baseline_rmse"),
    )
    folder.report(metrics.first().asDict())
    return scored
