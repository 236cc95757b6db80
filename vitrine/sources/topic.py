"""Kafka-backed and directory-backed event topics, and message decoding.

Both implementations return rows with ``partition_no``, ``offset_no``, ``appended_at`` and ``payload``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    spark_partition_id,
    timestamp_millis,
    when,
)

from vitrine import storage
from vitrine.functions.clock import DAY
from vitrine.functions.literals import map_lookup
from vitrine.operators.json_lines import parse_events
from vitrine.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from vitrine.sinks.files import (
    MicroBatch,
    append_batch_atomically,
    get_batch_path,
    row_index_in_partition,
)

# Partition -> offset. Start and end offsets are inclusive; omitted partitions are unbounded.
Offsets = Mapping[int, int]
StartingOffsets = Offsets | Literal["latest"] | None

# Spark timestamps extend about 292,000 years from 1970; leave headroom for window and timer end times.
MAX_EVENT_TIME = 250_000 * 365 * DAY

# Written in each FolderTopic batch directory; holds the starting offsets of all partitions for that batch.
STARTING_OFFSETS_FILE = "_starts.json"


def _filter_by_offsets(
    messages: DataFrame, start: Offsets | None, end: Offsets | None
) -> DataFrame:
    offset = col("offset_no")
    if start:
        messages = messages.filter(
            offset >= coalesce(map_lookup("partition_no", start), offset)
        )
    if end:
        messages = messages.filter(
            offset <= coalesce(map_lookup("partition_no", end), offset)
        )
    return messages


def get_offset_ranges(messages: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the minimum and maximum offset of each topic partition."""
    ranges = messages.groupBy("partition_no").agg(
        F.min("offset_no"), F.max("offset_no")
    )
    return {
        partition: (min_offset, max_offset)
        for partition, min_offset, max_offset in ranges.collect()
    }


def _get_end_offsets(messages: DataFrame) -> dict[int, int]:
    return {
        partition: max_offset + 1
        for partition, (_, max_offset) in get_offset_ranges(messages).items()
    }


def _read_saved_offsets(spark: SparkSession, path: str) -> dict[int, int]:
    return {
        int(partition): offset
        for partition, offset in json.loads(storage.read_text(spark, path)).items()
    }


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for deployments without a broker.

    Supports a single producer. Offsets start at 0 in each partition. Streams list the directory on every
    micro-batch, so old subdirectories should be expired, as with a broker's retention policy.
    """

    spark: SparkSession
    path: str

    def create(self) -> None:
        """Create the topic directory if it does not exist."""
        if not storage.exists(self.spark, self.path):
            storage.make_dirs(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            storage.escape_glob(self.path), recursiveFileLookup=True
        )

    def stream(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Stream the messages from ``start`` to ``end``, inclusive."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        return _filter_by_offsets(
            reader.parquet(storage.to_stream_glob(self.path), recursiveFileLookup=True),
            start,
            end,
        )

    def latest(self, checkpoint: str) -> Offsets:
        """Return starting offsets that skip existing messages, saved in ``checkpoint`` so restarts reuse them."""
        offsets_path = f"{checkpoint}/start_offsets.json"
        if not storage.exists(self.spark, offsets_path):
            storage.write_text(
                self.spark, offsets_path, json.dumps(_get_end_offsets(self.read()))
            )
        return _read_saved_offsets(self.spark, offsets_path)

    def publish(self, lines: DataFrame, batch: MicroBatch) -> None:
        """Append the ``line`` column of a micro-batch, exactly once. Each task writes one partition.

        Partitions are committed atomically; otherwise a stream that saw only some would drop the rest as late data.
        """
        start_offsets = self._next_offsets(batch)
        messages = lines.withColumn(
            "partition_no", spark_partition_id().cast("bigint")
        ).select(
            "partition_no",
            (
                row_index_in_partition()
                + coalesce(map_lookup("partition_no", {0: 0} | start_offsets), lit(0))
            ).alias("offset_no"),
            current_timestamp().alias("appended_at"),
            col("line").alias("payload"),
        )
        if append_batch_atomically(messages, self.path, batch):
            storage.write_text(
                self.spark,
                f"{get_batch_path(self.path, batch)}/{STARTING_OFFSETS_FILE}",
                json.dumps(start_offsets),
            )

    def _next_offsets(self, batch: MicroBatch) -> dict[int, int]:
        """Return each partition's next offset, scanning the whole topic only if the previous batch saved no offsets."""
        previous_path = get_batch_path(self.path, batch.previous())
        if not storage.exists(self.spark, f"{previous_path}/{STARTING_OFFSETS_FILE}"):
            return _get_end_offsets(self.read())
        previous_start_offsets = _read_saved_offsets(
            self.spark, f"{previous_path}/{STARTING_OFFSETS_FILE}"
        )
        return previous_start_offsets | _get_end_offsets(
            FolderTopic(self.spark, previous_path).read()
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. ``minPartitions``, ``kafka.group.id`` or ``kafka.acks``.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str = "eventos"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self) -> None:
        """No-op: a Kafka topic is created by an administrator or on first use."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self, start: StartingOffsets = None, end: Offsets | None = None
    ) -> DataFrame:
        """Stream the messages from ``start`` to ``end``, inclusive. Starting offsets must cover every partition."""
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.read_options(start))
            .load()
        )
        return _filter_by_offsets(from_kafka_records(records), None, end)

    def latest(self, checkpoint: str) -> StartingOffsets:
        """Return starting offsets that skip existing messages. Spark saves the resolved offsets in ``checkpoint``."""
        return "latest"

    def publish(self, lines: DataFrame, batch: MicroBatch) -> None:
        """Publish the ``line`` column of a micro-batch. Delivery is at-least-once: a retry may produce duplicates."""
        records = lines.select(col("line").alias("value"))
        records.write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()

    def read_options(self, start: StartingOffsets = None) -> dict[str, str]:
        """Return the connector options for reading from ``start``."""
        offsets = (
            json.dumps({self.name: dict(start)})
            if start and start != "latest"
            else start or "earliest"
        )
        return self._options({"subscribe": self.name, "startingOffsets": offsets})

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return self._options({"topic": self.name, "kafka.linger.ms": "10"})

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` with ``options``, or any other address as a ``FolderTopic``."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name or KafkaTopic.name, dict(options or {}))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to the topic message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )


def decode_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the requested message columns and event fields, plus event timestamp ``ts``, for each parseable message."""
    event_fields = [
        name for name in EVENT_FIELDS if name in columns or name == "event_time"
    ]
    envelope_columns = [name for name in columns if name not in EVENT_FIELDS]
    events = parse_events(
        messages.select(*envelope_columns, "payload"), "payload", event_fields
    ).filter("readable")
    ts = when(
        col("event_time").between(-MAX_EVENT_TIME, MAX_EVENT_TIME),
        timestamp_millis("event_time"),
    )
    return events.select(*columns, ts.alias("ts"))


def decode_timestamped_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode ``event_type``, ``event_time``, ``columns`` and ``ts``, dropping events without a valid timestamp."""
    return decode_messages(messages, "event_type", "event_time", *columns).filter(
        col("ts").isNotNull()
    )
