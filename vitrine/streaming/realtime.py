"""Streaming job that updates the live marts, and helpers to backfill them by replaying the topic."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.clock import SECOND
from vitrine.operators.sliding import ALLOWED_LATENESS, SlidingWindows
from vitrine.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from vitrine.session import session_settings
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sources.dataset import open_dataset_topic
from vitrine.sources.topic import (
    Offsets,
    StartingOffsets,
    Topic,
    decode_messages,
    get_offset_ranges,
)
from vitrine.storage import create_work_dir
from vitrine.streaming.live_marts import (
    CART_ALERTS,
    LIVE_MARTS,
    TRENDING,
    LiveMart,
    start_marts,
    read_flattened_mart,
)
from vitrine.streaming.runner import (
    StreamRun,
    await_queries,
    drain_to_table,
    start_queries,
)

# Progress is checkpointed every micro-batch. The default trigger interval matches the window slide.
PROGRESS_INTERVAL = 30 * SECOND
LIVE_TRIGGER_INTERVAL = SECOND

# Makes a backlog run stop once its input is read, skipping the no-data micro-batch that would close its windows.
SKIP_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def start_realtime(
    topic: Topic,
    tables: str,
    checkpoint: str,
    lateness: int = ALLOWED_LATENESS,
    interval: int | None = PROGRESS_INTERVAL,
    start: StartingOffsets = None,
    marts: Sequence[LiveMart] = LIVE_MARTS,
) -> list[StreamingQuery]:
    """Start streaming into the keyed tables under ``tables``. With ``interval=None``, process only the backlog.

    Marts with aligned window ends, such as the two defaults, share one topic read and one checkpointed state.
    Stopping between their writes reruns the micro-batch, which is idempotent. ``start`` applies only to
    the first run of a given set of marts; later runs resume from ``checkpoint``.
    """

    def start_mart_group(group: Sequence[LiveMart]) -> StreamingQuery:
        run = StreamRun(
            f"{checkpoint}/{'-'.join(mart.name for mart in group)}", interval
        )
        targets = {mart: mart.table(topic.spark, tables) for mart in group}
        return start_marts(topic.stream(start), targets, run, lateness)

    groups = defaultdict(list)
    for mart in sorted(marts, key=lambda mart: mart.name):
        groups[mart.windows.ends].append(mart)
    return start_queries(partial(start_mart_group, group) for group in groups.values())


def start_live(
    topic: Topic, tables: str, checkpoint: str, lateness: int = ALLOWED_LATENESS
) -> list[StreamingQuery]:
    """Start from the latest offsets, triggering often enough to write a window about ``lateness`` after it ends."""
    return start_realtime(
        topic,
        tables,
        checkpoint,
        lateness,
        LIVE_TRIGGER_INTERVAL,
        topic.latest(checkpoint),
    )


def replay(
    topic: Topic,
    mart: LiveMart,
    table: KeyedTable,
    start: Offsets | None = None,
    end: Offsets | None = None,
) -> None:
    """Replay an offset range into a table with fresh state. Rows are upserted, never deleted."""
    await_queries(
        mart.start(topic.stream(start, end), table, StreamRun.once(topic.spark))
    )


def classify_replayed_rows(table: KeyedTable, baseline_version: int) -> DataFrame:
    """Label a live mart's rows as ``kept``, ``replaced`` or ``inserted`` relative to ``baseline_version``."""
    outcome = (
        when(col("version") <= baseline_version, "kept")
        .when(col("first_version") <= baseline_version, "replaced")
        .otherwise("inserted")
    )
    return table.read(with_versions=True).select(
        "rowkey", "info.*", outcome.alias("outcome")
    )


def summarize_live_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Union both marts into a common schema: row key, window end, product or user, and views or cart value."""

    def summarize_mart(mart: LiveMart, subject_col: str, measure_col: str) -> DataFrame:
        df = read_flattened_mart(mart.table(spark, tables)).withColumnsRenamed(
            {subject_col: "subject", measure_col: "measure"}
        )
        return df.select(
            lit(mart.name).alias("table_name"),
            "rowkey",
            "window_end",
            "subject",
            "measure",
        )

    return summarize_mart(TRENDING, "product_id", "views").union(
        summarize_mart(CART_ALERTS, "user_id", "valor_carrinho")
    )


def typed_events(messages: DataFrame) -> DataFrame:
    """Decode parseable messages into typed rows with their topic position and event timestamp ``ts``."""
    fields = [name for name in EVENT_FIELDS if name != "event_time_iso"]
    return decode_messages(messages, *MESSAGE_POSITION_COLUMNS, *fields)


def _run_streaming_mart(
    spark: SparkSession, data_dir: str, mart: LiveMart, lateness: int
) -> DataFrame:
    table = mart.table(spark, create_work_dir(spark))
    await_queries(
        mart.start(
            open_dataset_topic(spark, data_dir).stream(),
            table,
            StreamRun.once(spark),
            lateness,
        )
    )
    return read_flattened_mart(table)


def trending_produtos(
    spark: SparkSession,
    data_dir: str,
    windows: SlidingWindows = TRENDING.windows,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Stream the dataset's topic into a table of each window's five most viewed products and return its contents."""
    return _run_streaming_mart(
        spark, data_dir, replace(TRENDING, windows=windows), lateness
    )


def alertas_carrinho(
    spark: SparkSession,
    data_dir: str,
    windows: SlidingWindows = CART_ALERTS.windows,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Stream the dataset's topic into a table of high-value abandoned carts and return its contents."""
    return _run_streaming_mart(
        spark, data_dir, replace(CART_ALERTS, windows=windows), lateness
    )


def realtime_job(
    spark: SparkSession, data_dir: str, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Exercise checkpoint recovery: run the job on the dataset's topic, restart it, and summarize both tables.

    The job stops in the worst case, after all messages are read but before any window is written, so every
    result row is recovered from checkpointed state.
    """
    topic = open_dataset_topic(spark, data_dir)
    tables = create_work_dir(spark)
    checkpoint = create_work_dir(spark)
    with session_settings(spark, SKIP_NO_DATA_BATCHES_CONF):
        first_run = start_realtime(topic, tables, checkpoint, lateness, interval=None)
    await_queries(*first_run)
    await_queries(*start_realtime(topic, tables, checkpoint, lateness, interval=None))
    return summarize_live_marts(spark, tables)


def decode_topic(
    spark: SparkSession,
    data_dir: str,
    start: Offsets | None = None,
    end: Offsets | None = None,
) -> DataFrame:
    """Stream the dataset's topic into a table of typed events and return its contents."""
    return drain_to_table(
        typed_events(open_dataset_topic(spark, data_dir).stream(start, end))
    )


def backfill_alerts_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an alert job that started halfway through the topic by replaying the first three quarters."""
    topic = open_dataset_topic(spark, data_dir)
    table = CART_ALERTS.table(spark, create_work_dir(spark))
    ranges = get_offset_ranges(topic.read())
    mid_offsets = {
        partition: (lowest + highest) // 2
        for partition, (lowest, highest) in ranges.items()
    }
    replay(topic, CART_ALERTS, table, start=mid_offsets)
    version = table.version()
    overlap_end = {
        partition: (mid_offsets[partition] + highest) // 2
        for partition, (_, highest) in ranges.items()
    }
    replay(topic, CART_ALERTS, table, end=overlap_end)
    return classify_replayed_rows(table, version).select(
        "rowkey", "cidade", "itens_adicionados", "valor_carrinho", "outcome"
    )
