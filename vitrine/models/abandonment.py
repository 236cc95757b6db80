"""Predict, at a user's first add-to-cart event of the day, whether that day will end without a purchase."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    log1p,
    pmod,
    when,
)

from vitrine.functions.clock import DAY, MINUTE
from vitrine.functions.events import (
    all_not_null,
    is_sale,
    is_type,
    when_event_type,
    event_order_struct,
)
from vitrine.models.workbench import (
    ModelFolder,
    is_holdout,
    evaluate_auc,
    with_prior_example,
)
from vitrine.schema import ADD_TO_CART, SHOPPING_TYPES
from vitrine.sources.dataset import read_history
from vitrine.storage import materialize

HOLDOUT_DAYS = 3


def _feature_columns() -> dict[str, Column]:
    """Build feature expressions for user-day rows from prior days and same-day activity up to the first add-to-cart."""
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_purchase = all_not_null("first_sale")
    added_at = col("first_add.event_time")
    days_bought = count_if(has_purchase).over(prior_days_window)
    days_abandoned = count_if(all_not_null("first_add") & ~has_purchase).over(
        prior_days_window
    )

    def log_transform(value: Column) -> Column:
        return log1p(greatest(value, lit(0)))

    return {
        "past_abandonment": (days_abandoned + 1) / (days_abandoned + days_bought + 2)
        - 0.5,
        "days_bought": log_transform(days_bought),
        "days_abandoned": log_transform(days_abandoned),
        "bought_already": coalesce(col("first_sale") < added_at, lit(False)).cast(
            "double"
        ),
        "minutes_browsed": log_transform((added_at - col("first_seen")) / MINUTE),
        "minutes_left": log_transform((DAY - pmod(added_at, lit(DAY))) / MINUTE),
        "price": log_transform(col("first_add.price")),
        "quantity": log_transform(col("first_add.quantity")),
    }


def build_cart_examples(events: DataFrame) -> DataFrame:
    """Return one example per user and day with an add-to-cart event, with its ``features`` and ``abandoned`` label."""
    user_days_df = (
        events.filter(is_type(*SHOPPING_TYPES) & all_not_null("user_id"))
        .groupBy("user_id", "dt")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.min(
                when_event_type(ADD_TO_CART, event_order_struct("price", "quantity"))
            ).alias("first_add"),
            F.min(when(is_sale(), col("event_time"))).alias("first_sale"),
        )
    )
    examples_df = user_days_df.withColumn(
        "features", array(*_feature_columns().values())
    ).filter(all_not_null("first_add"))
    return examples_df.select(
        "dt", "user_id", isnull("first_sale").alias("abandoned"), "features"
    )


def _vectorize_features(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumn("features", array_to_vector("features"))


def train_abandonment(examples_df: DataFrame, model_folder: ModelFolder) -> None:
    """Fit and save a logistic regression. With so few features, Newton's method converges in a few iterations."""
    labelled_df = examples_df.withColumn("label", col("abandoned").cast("double"))
    train_df = with_prior_example(
        labelled_df, features=[0.0] * len(_feature_columns()), label=0.5
    )
    regression = GeneralizedLinearRegression(
        family="binomial", predictionCol="probability", regParam=1e-3, tol=1e-3
    )
    model_folder.save(Pipeline(stages=[regression]).fit(_vectorize_features(train_df)))


def score_abandonment(examples_df: DataFrame, model_folder: ModelFolder) -> DataFrame:
    """Predict each example's abandonment ``probability`` with the saved model."""
    return model_folder.apply(_vectorize_features(examples_df)).select(
        "dt", "user_id", "abandoned", "probability"
    )


def cart_abandonment_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on all but the last three days of history, then score and evaluate on those holdout days."""
    model_folder = ModelFolder.at(spark, model_dir)
    in_holdout = is_holdout(spark, data_dir, HOLDOUT_DAYS)
    examples_df = materialize(
        build_cart_examples(read_history(spark, data_dir, SHOPPING_TYPES))
    )
    train_abandonment(examples_df.filter(~in_holdout), model_folder)
    scored_df = score_abandonment(examples_df.filter(in_holdout), model_folder)
    model_folder.report(evaluate_auc(scored_df, "abandoned"))
    return scored_df
