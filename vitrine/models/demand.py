"""Forecasts the units sold per category and hour.

A forecast is the category's daily sales level multiplied by the shop-wide hour-of-day seasonality.
Pooling seasonality across categories keeps one category's past flash sales from recurring in the forecast.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_millis

from vitrine.functions.clock import DAY, HOUR, floor_to, utc_date, utc_hour
from vitrine.functions.events import all_not_null, is_type
from vitrine.models.workbench import ModelFolder, rmse
from vitrine.schema import PURCHASE
from vitrine.sources.dataset import list_history_days, read_history, read_table
from vitrine.storage import materialize

HORIZON = 3 * DAY
# A sale's weight decays exponentially with age, halving over this interval.
HALF_LIFE = 28 * DAY
WEEK = 7 * DAY
FORECAST_SCHEMA = (
    "category string, hour_start timestamp, actual_units bigint, forecast_units double"
)


def aggregate_hourly_units(events: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the ``units`` sold per catalogue category and ``hour``. Hours without sales are omitted."""
    return (
        events.filter(is_type(PURCHASE) & all_not_null("quantity"))
        .groupBy("product_id", floor_to("event_time", HOUR).alias("hour"))
        .agg(F.sum("quantity").alias("units"))
        .join(products, "product_id")
        .groupBy("category", "hour")
        .agg(F.sum("units").alias("units"))
    )


def forecast_units(
    sales: DataFrame, products: DataFrame, start: int, horizon: int = HORIZON
) -> DataFrame:
    """Forecast units per category and ``hour`` from ``start``, using earlier :func:`aggregate_hourly_units` rows."""
    history = sales.filter((col("hour") < start) & (col("units") > 0))
    age = lit(history.agg(F.max("hour")).first()[0]) - floor_to("hour", DAY)
    history = history.withColumn("weight", col("units") * F.pow(0.5, age / HALF_LIFE))
    daily_sales = history.groupBy(utc_date("hour")).agg(
        F.sum("units").alias("units"), F.sum("weight").alias("weight")
    )
    # Days are also weighted by volume, so a day with only a few late-arriving events does not lower the level.
    total_weight, avg_daily_units = daily_sales.agg(
        F.sum("weight"), F.sum(col("weight") * col("units")) / F.sum("weight")
    ).first()
    share = F.sum("weight") / lit(total_weight)
    levels = history.groupBy("category").agg(
        (share * avg_daily_units).alias("daily_units")
    )
    seasonality = history.groupBy(utc_hour("hour").alias("hour_of_day")).agg(
        share.alias("share_of_day")
    )
    hours = explode(sequence(lit(start), lit(start + horizon - HOUR), lit(HOUR)))
    return (
        products.select("category")
        .distinct()
        .join(levels, "category", "left")
        .withColumn("hour", hours)
        .join(seasonality, utc_hour("hour") == col("hour_of_day"), "left")
        .select(
            "category",
            "hour",
            (col("daily_units") * col("share_of_day")).alias("forecast_units"),
        )
        .fillna(0.0, ["forecast_units"])
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast the last three days of the history and evaluate against a weekly seasonal naive baseline."""
    days = list_history_days(spark, data_dir)
    if not days:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    products = read_table(spark, data_dir, "products")
    sales = materialize(
        aggregate_hourly_units(read_history(spark, data_dir, [PURCHASE]), products)
    )
    end = ((date.fromisoformat(days[-1]) - date(1970, 1, 1)).days + 1) * DAY
    baseline = sales.select(
        "category",
        (col("hour") + WEEK).alias("hour"),
        col("units").alias("week_before"),
    )
    comparison = materialize(
        forecast_units(sales, products, end - HORIZON)
        .join(
            sales.withColumnRenamed("units", "actual_units"),
            ["category", "hour"],
            "left",
        )
        .join(baseline, ["category", "hour"], "left")
        .fillna(0)
    )
    metrics = comparison.agg(
        rmse("actual_units", col("forecast_units")).alias("rmse"),
        rmse("actual_units", col("week_before")).alias("baseline_rmse"),
    )
    ModelFolder.at(spark, model_dir).report(metrics.first().asDict())
    return comparison.select(
        "category",
        timestamp_millis("hour").alias("hour_start"),
        "actual_units",
        "forecast_units",
    )
