"""Ingestion job that writes every log line, unparsed, to the topic and to raw files partitioned by arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.clock import MINUTE, SECOND, utc_date
from vitrine.sinks.files import MicroBatch, append_once, prepare_text_output
from vitrine.sources.dataset import open_dataset_logs
from vitrine.sources.logs import LogSource
from vitrine.sources.raw_files import RawFiles
from vitrine.sources.topic import FolderTopic, Topic
from vitrine.storage import create_work_dir
from vitrine.streaming.runner import StreamRun, await_queries, start_queries

# The hot path needs low latency. Raw files roll less often to limit the file count: every micro-batch creates new ones.
PUBLISH_INTERVAL = 5 * SECOND
ROLL_INTERVAL = MINUTE


def start_landing(
    logs: LogSource,
    topic: Topic,
    raw: RawFiles,
    checkpoint: str,
    publish_interval: int | None = PUBLISH_INTERVAL,
    roll_interval: int | None = ROLL_INTERVAL,
) -> list[StreamingQuery]:
    """Start streaming the logs to the topic and the raw files.

    Each sink has its own query and checkpoint, so a slow sink does not block the other. After a restart
    the uncommitted batch is replayed; writes to file-based sinks are idempotent.
    """

    def start_topic_query() -> StreamingQuery:
        return StreamRun(f"{checkpoint}/topic", publish_interval).for_each(
            logs.stream().select("line"), topic.publish
        )

    def start_raw_query() -> StreamingQuery:
        dated_lines = logs.stream().select(
            "line", utc_date(unix_millis("received_at")).cast("string").alias("dt")
        )
        return StreamRun(f"{checkpoint}/raw", roll_interval).for_each(
            dated_lines, write_raw_batch
        )

    def write_raw_batch(lines: DataFrame, batch: MicroBatch) -> None:
        append_once(
            prepare_text_output(lines, "dt"),
            raw.path,
            batch,
            "text",
            partition_by=["dt"],
        )

    topic.create()
    return start_queries([start_topic_query, start_raw_query])


def ingest_backlog(
    logs: LogSource, topic: Topic, raw: RawFiles, checkpoint: str
) -> None:
    """Ingest all currently available log lines, then stop."""
    await_queries(
        *start_landing(
            logs, topic, raw, checkpoint, publish_interval=None, roll_interval=None
        )
    )


def count_landed_lines(topic: Topic, raw: RawFiles) -> DataFrame:
    """Count the ``copies`` of each distinct line in the topic and in each raw date partition."""
    raw_lines = raw.lines(raw.days()).select(
        lit("raw").alias("destination"), "dt", "line"
    )
    topic_lines = topic.read().select(lit("topic"), lit(None), "payload")
    return (
        raw_lines.union(topic_lines)
        .groupBy("destination", "dt", "line")
        .agg(count("*").alias("copies"))
    )


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dataset's ``log_lines`` and return the line counts from both sinks."""
    work_dir = create_work_dir(spark)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    raw = RawFiles(spark, f"{work_dir}/raw")
    ingest_backlog(
        open_dataset_logs(spark, data_dir), topic, raw, f"{work_dir}/checkpoint"
    )
    return count_landed_lines(topic, raw)
