"""Test topic offsets, message decoding and the Kafka logic that does not require a broker."""

import json

from tests.support import (
    START,
    add_parquet_file,
    at,
    make_event,
    messages,
    collect_rows,
)
from vitrine.cli import build_parser
from vitrine.jobs.installation import Installation
from vitrine.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    decode_timestamped_events,
)
from vitrine.streaming.runner import drain_to_table


def test_offset_bounds_are_inclusive_and_per_partition(spark, tmp_path):
    records = [
        {"partition_no": partition, "offset_no": 2**40 + offset}
        for partition in range(3)
        for offset in range(3)
    ]
    add_parquet_file(tmp_path, "topic_messages", records)
    stream = FolderTopic(spark, str(tmp_path)).stream(
        {0: 2**40 + 2, 1: 2**40 + 1}, {1: 2**40 + 1}
    )
    consumed_offsets = [
        (partition, offset - 2**40)
        for partition, offset, *_ in collect_rows(drain_to_table(stream))
    ]
    assert consumed_offsets == [(0, 2), (1, 1), (2, 0), (2, 1), (2, 2)]


def test_latest_offsets_are_pinned_on_first_start(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for offset in (7, 8):
        add_parquet_file(
            topic.path, "topic_messages", [{"partition_no": 3, "offset_no": offset}]
        )
        assert topic.latest(str(tmp_path / "checkpoint")) == {3: 8}


def test_decoding_skips_out_of_range_timestamps(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        "topic_messages",
        messages([make_event("view", event_time=2**63 - 1), make_event("view", 1.5)]),
    )
    assert collect_rows(
        decode_timestamped_events(FolderTopic(spark, str(tmp_path)).read()), "ts"
    ) == [(at(1.5),)]


def test_uri_scheme_selects_topic_type(spark):
    # The broker hostnames are placeholders.
    assert open_topic(spark, "kafka://a:9092,b:9092/clicks") == KafkaTopic(
        spark, "a:9092,b:9092", "clicks"
    )
    assert open_topic(spark, "kafka://a:9092").name == "eventos"
    assert open_topic(spark, "hdfs:///topic") == FolderTopic(spark, "hdfs:///topic")


def test_kafka_starting_offsets_use_connector_format(spark):
    topic = KafkaTopic(spark, "a:9092")
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert topic.read_options(topic.latest("unused"))["startingOffsets"] == "latest"
    assert json.loads(topic.read_options({0: 5})["startingOffsets"]) == {
        "eventos": {"0": 5}
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = spark.createDataFrame([(None, "São".encode(), 2, 9, START)], schema)
    assert collect_rows(from_kafka_records(records)) == [(2, 9, at(0), "São")]


def test_cli_topic_options_are_passed_to_kafka_connector(spark):
    options = [
        "--topic-option",
        "minPartitions=64",
        "--topic-option",
        "kafka.linger.ms=50",
    ]
    args = build_parser().parse_args(
        ["realtime", "--root", "shop", "--topic", "kafka://a:9092", *options]
    )
    topic = Installation.under(
        spark, "shop", args.topic, topic_options=dict(args.topic_option)
    ).topic
    assert topic.read_options()["minPartitions"] == "64"
    assert (
        topic.write_options().items()
        >= {"topic": "eventos", "kafka.linger.ms": "50"}.items()
    )
