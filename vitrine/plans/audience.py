"""Audience metrics: active users, cohort retention and RFM scores."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    least,
    lit,
    sequence,
    timestamp_millis,
    when,
)

from vitrine.functions.clock import utc_date
from vitrine.functions.events import all_not_null, is_sale, is_type
from vitrine.functions.money import as_double, line_value, round_to_cents, total
from vitrine.operators.ranking import compute_exact_quantiles
from vitrine.schema import PURCHASE, SHOPPING_TYPES
from vitrine.sources.dataset import read_history
from vitrine.storage import materialize

TOP_SCORE = 5


def get_active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and ``event_day`` with shopping activity; ``bought`` flags days with a purchase."""
    return (
        events.filter(is_type(*SHOPPING_TYPES) & all_not_null("user_id"))
        .groupBy("user_id", utc_date("event_time").alias("event_day"))
        .agg(bool_or(is_type(PURCHASE)).alias("bought"))
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute daily active users, buyers and retention for cohorts defined by first active day."""
    user_days = get_active_days(events).withColumn(
        "cohort_day", F.min("event_day").over(Window.partitionBy("user_id"))
    )
    cohorts = user_days.groupBy(
        "cohort_day", datediff("event_day", "cohort_day").alias("days_after")
    ).agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
    # Every member is active on the cohort's first day, so the maximum equals the cohort size.
    size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    retention = col("active_users") / size
    return cohorts.select(
        "cohort_day",
        "days_after",
        size.alias("cohort_size"),
        "active_users",
        "buyers",
        retention.alias("retention"),
    )


def count_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact daily active users, plus users and buyers over the ``window_days`` ending on each day.

    Each active day covers its user until their next active day, for at most ``window_days``. A user is
    therefore counted only once per day, so plain sums replace distinct counts over overlapping windows.
    """
    following = (
        Window.partitionBy("user_id")
        .orderBy(desc("event_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_covered_days(day: Column) -> Column:
        return when(
            day.isNotNull(),
            least(datediff(F.min(day).over(following), day), lit(window_days)),
        )

    coverage = get_active_days(events).select(
        "event_day",
        count_covered_days(col("event_day")).alias("as_user"),
        count_covered_days(when(col("bought"), col("event_day"))).alias("as_buyer"),
    )

    def count_users(covered_days: Column) -> Column:
        return F.sum(when(col("offset") < covered_days, col("count")).otherwise(0))

    return (
        coverage.groupBy("event_day", "as_user", "as_buyer")
        .count()
        .withColumn("offset", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("event_day", "offset").alias("event_day"))
        .agg(
            count_users(lit(1)).alias("daily_users"),
            count_users(col("as_user")).alias("weekly_users"),
            count_users(col("as_buyer")).alias("weekly_buyers"),
        )
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("weekly_users"))
    )


def score_buyers(events: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend (RFM).

    A score is 1 plus the number of quintile thresholds the buyer strictly exceeds. Scoring needs only
    four exact thresholds per measure, which avoids a global sort of the buyers.
    """
    buyers = materialize(
        events.filter(is_sale() & all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("recency"),
            count_distinct("order_id").alias("frequency"),
            as_double(round_to_cents(total(line_value()))).alias("spend"),
        )
    )
    measures = ["recency", "frequency", "spend"]
    quintiles = {f"cut_{i}": Fraction(i, TOP_SCORE) for i in range(1, TOP_SCORE)}
    stats = compute_exact_quantiles(
        buyers.unpivot([], measures, "measure", "value"),
        ["measure"],
        "value",
        quintiles,
    )
    thresholds = {
        row.measure: [row[name] for name in quintiles] for row in stats.collect()
    }

    def score_measure(measure: str) -> Column:
        exceeded = (
            (col(measure) > threshold).cast("int")
            for threshold in thresholds.get(measure, ())
        )
        return sum(exceeded, lit(1)).alias(f"{measure}_score")

    return buyers.select(
        "user_id",
        timestamp_millis("recency").alias("last_purchase_at"),
        col("frequency").alias("orders"),
        "spend",
        *map(score_measure, measures),
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for the daily cohorts in the event history."""
    return compute_cohort_retention(read_history(spark, data_dir, SHOPPING_TYPES))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users and rolling seven-day users and buyers in the event history."""
    return count_active_users(read_history(spark, data_dir, SHOPPING_TYPES))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores for every buyer in the event history."""
    return score_buyers(read_history(spark, data_dir, [PURCHASE]))
