"""Readers for a dataset directory, which holds one ``<table>.parquet`` file or directory per pipeline stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.events import is_type
from vitrine.operators.cleaning import (
    clean_events,
    deduplicate_events,
    standardise_text,
)
from vitrine.schema import LOG_LINE_SCHEMA, MESSAGE_SCHEMA, event_schema
from vitrine.sources.logs import ParquetLogSource
from vitrine.sources.topic import FolderTopic, decode_timestamped_events

TABLE_SCHEMAS = {
    "log_lines": LOG_LINE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "raw_lines": "file_name string, line_no bigint, dt string, line string",
    "shop_events": f"{event_schema()}, dt string",
    "products": "product_id string, category string, price double",
    "shoppers": "user_id string, city string",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, without transformations."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_history(
    spark: SparkSession, data_dir: str, types: Sequence[str] = ()
) -> DataFrame:
    """Read valid ``shop_events``, optionally only ``types``, deduplicated by first arrival with text standardised."""
    return standardise_text(
        deduplicate_events(read_table(spark, data_dir, "shop_events"), types)
    )


def read_daily_events(
    spark: SparkSession, data_dir: str, types: Sequence[str] = ()
) -> DataFrame:
    """Read and clean ``shop_events``, deduplicating within each arrival day.

    Same-day duplicates in this table are identical, so the ``types`` filter can be pushed down to the scan.
    """
    events = read_table(spark, data_dir, "shop_events")
    return clean_events(events.filter(is_type(*types)) if types else events)


def open_dataset_logs(spark: SparkSession, data_dir: str) -> ParquetLogSource:
    """Open ``log_lines`` as a log source for the landing job."""
    return ParquetLogSource(spark, get_table_path(data_dir, "log_lines"))


def open_dataset_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open ``topic_messages`` as a topic that jobs can stream from."""
    return FolderTopic(spark, get_table_path(data_dir, "topic_messages"))


def read_topic_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Decode ``topic_messages`` as the streaming jobs do, without deduplication or text standardisation."""
    return decode_timestamped_events(
        read_table(spark, data_dir, "topic_messages"), *fields
    )


def list_arrival_days(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``dt`` values. Collects only one short string per day to the driver."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())


def list_history_days(spark: SparkSession, data_dir: str) -> list[str]:
    """List the arrival days in ``shop_events``, including days with no valid events."""
    return list_arrival_days(read_table(spark, data_dir, "shop_events"))
