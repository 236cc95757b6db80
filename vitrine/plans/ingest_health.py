"""Ingestion health checks for the logs, the topic partitions and the daily raw file partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    octet_length,
    unix_millis,
    when,
)

from vitrine.functions.clock import SECOND, bucket_index
from vitrine.functions.text import file_state
from vitrine.operators.json_lines import parse_events
from vitrine.operators.ranking import top_per_group
from vitrine.sources.dataset import read_table

IDLE_THRESHOLD = 30 * SECOND


def get_last_lines(
    log_lines: DataFrame, messages: DataFrame, num_lines: int = 2
) -> DataFrame:
    """Return the last ``num_lines`` raw lines of each log file and topic partition."""
    logs = log_lines.select(
        lit("log"), "log_file", "byte_offset", "received_at", "line"
    )
    topic = messages.select(
        lit("topic"),
        col("partition_no").cast("string"),
        "offset_no",
        "appended_at",
        "payload",
    )
    lines = logs.union(topic).toDF("layer", "origin", "position", "arrived_at", "line")
    return top_per_group(
        lines, ["layer", "origin"], [desc("position")], num_lines
    ).drop("ranking")


def inspect_partitions(
    messages: DataFrame, idle_threshold: int = IDLE_THRESHOLD
) -> DataFrame:
    """Report the message count, missing offsets, messages skipped by streams and idle periods per topic partition.

    A gap longer than ``idle_threshold`` cannot fall within a time bucket of that length, so only each
    bucket's first and last arrival times are needed. This avoids sorting all of a partition's messages.
    """
    arrival_ms = unix_millis("appended_at")
    bucket_stats = (
        parse_events(messages, "payload", ["event_time"])
        .groupBy("partition_no", bucket_index(arrival_ms, idle_threshold).alias("slot"))
        .agg(
            count("*").alias("messages"),
            count_if(isnull("event_time")).alias("untimed"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.min(arrival_ms).alias("first_arrival"),
            F.max(arrival_ms).alias("last_arrival"),
        )
    )
    gap_ms = col("first_arrival") - lag("last_arrival").over(
        Window.partitionBy("partition_no").orderBy("slot")
    )
    return (
        bucket_stats.withColumn("idle", when(gap_ms > idle_threshold, gap_ms))
        .groupBy("partition_no")
        .agg(
            F.sum("messages").alias("messages"),
            (
                F.max("last_offset") - F.min("first_offset") + 1 - F.sum("messages")
            ).alias("missing_offsets"),
            F.sum("untimed").alias("skipped_messages"),
            count("idle").alias("idle_spells"),
            F.max("idle").alias("longest_idle_ms"),
        )
    )


def count_raw_files(lines: DataFrame) -> DataFrame:
    """Count files, lines and bytes (including newlines) per day and file ``state``."""
    return lines.groupBy("dt", file_state().alias("state")).agg(
        count_distinct("file_name").alias("files"),
        count("*").alias("line_count"),
        F.sum(octet_length("line") + 1).alias("byte_count"),
    )


def log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two lines of each log file and topic partition in the dataset."""
    return get_last_lines(
        read_table(spark, data_dir, "log_lines"),
        read_table(spark, data_dir, "topic_messages"),
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic partition metrics that reveal skew, idle periods and invalid messages."""
    return inspect_partitions(read_table(spark, data_dir, "topic_messages"))


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume of ``raw_lines``, including how much is left in unfinished files."""
    return count_raw_files(read_table(spark, data_dir, "raw_lines"))
