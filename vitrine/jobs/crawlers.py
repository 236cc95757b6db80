"""Quarantine crawler events so that they do not inflate rankings and funnels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    sequence,
    when,
)

from vitrine.functions.clock import MINUTE, bucket_index
from vitrine.functions.events import all_not_null, is_type, when_event_type
from vitrine.operators.cleaning import deduplicate_events
from vitrine.operators.lookup import Dimension
from vitrine.schema import ADD_TO_CART, PURCHASE, VIEW
from vitrine.sources.dataset import read_table
from vitrine.storage import materialize, create_work_dir

VIEW_WINDOW_MS = MINUTE
VIEW_LIMIT = 30
# Longer blocks replicate fewer views into the next block; shorter blocks spread a skewed session over more tasks.
WINDOWS_PER_BLOCK = 10


def classify_sessions(
    events: DataFrame, window_ms: int = VIEW_WINDOW_MS, view_limit: int = VIEW_LIMIT
) -> DataFrame:
    """Return each session's ``events`` count, ``peak_views`` in any sliding ``window_ms``, and ``is_crawler`` flag.

    A crawler reaches ``view_limit`` with no cart additions or purchases. Views are pre-aggregated per millisecond and
    partitioned into time blocks to spread a long session over many tasks. Views in a block's last window are replicated
    into the next block. The timestamps of other events are not needed, so they are aggregated to one row per session.
    """
    counts_by_time = (
        events.filter(all_not_null("session_id", "event_type"))
        .groupBy("session_id", when_event_type(VIEW, "event_time").alias("at"))
        .agg(
            count("*").alias("events"),
            count_if(is_type(VIEW)).alias("views"),
            bool_or(is_type(ADD_TO_CART, PURCHASE)).alias("shops"),
        )
    )
    block_ms = WINDOWS_PER_BLOCK * window_ms
    event_block = bucket_index("at", block_ms)
    last_block = bucket_index(col("at") + (window_ms - 1), block_ms)
    block_window = Window.partitionBy("session_id", "block").orderBy("at")
    cumulative_frame, expired_frame = (
        block_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (Window.currentRow, -window_ms)
    )
    timestamped_views = when(all_not_null("at"), col("views"))
    sessions = (
        counts_by_time.withColumn(
            "block", explode_outer(sequence(event_block, last_block))
        )
        .withColumn(
            "in_span",
            F.sum("views").over(cumulative_frame)
            - coalesce(F.sum(timestamped_views).over(expired_frame), lit(0)),
        )
        .filter(event_block.eqNullSafe(col("block")))
        .groupBy("session_id")
        .agg(
            F.sum("events").alias("events"),
            F.max("in_span").alias("peak_views"),
            bool_or("shops").alias("shops"),
        )
    )
    is_crawler = (col("peak_views") >= view_limit) & ~col("shops")
    return sessions.select(
        "session_id", "events", "peak_views", is_crawler.alias("is_crawler")
    )


def quarantine_crawlers(
    events: DataFrame,
    output_dir: str,
    window_ms: int = VIEW_WINDOW_MS,
    view_limit: int = VIEW_LIMIT,
) -> DataFrame:
    """Write each event, unchanged, to one of two ``dt``-partitioned tables and return :func:`classify_sessions` output.

    A single job writes both tables, ``verdict=kept`` and ``verdict=quarantined``. ``output_dir`` must not exist yet.
    """
    sessions = materialize(classify_sessions(events, window_ms, view_limit))
    crawlers = Dimension(
        sessions.filter("is_crawler").select("session_id", "is_crawler"), ["session_id"]
    )
    verdict = when(col("is_crawler"), "quarantined").otherwise("kept").alias("verdict")
    classified_events = crawlers.attach_to(events, spread_by=["event_id"]).select(
        *events.columns, verdict
    )
    classified_events.write.partitionBy("verdict", "dt").parquet(output_dir)
    return sessions


def crawler_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the deduplicated history into crawler and non-crawler events, and return each session's classification."""
    events = deduplicate_events(read_table(spark, data_dir, "shop_events"))
    return quarantine_crawlers(events, output_dir or f"{create_work_dir(spark)}/events")
