"""Tests for tailing logs and ingesting them into the topic and raw files. The log lines are synthetic."""

import shutil
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import add_parquet_file, collect_rows, wait_until
from vitrine.functions.clock import DAY
from vitrine.jobs.raw_upkeep import compact_lines
from vitrine.plans.ingest_health import inspect_partitions
from vitrine.sources.logs import ParquetLogSource, TextLogSource
from vitrine.sources.raw_files import RawFiles
from vitrine.sources.topic import FolderTopic
from vitrine.streaming import landing


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def land(spark, tmp_path, topic):
    """Return a helper that ingests the log backlog, reusing the sinks and checkpoint, and returns landed line counts."""

    def run_ingestion(logs):
        raw = RawFiles(spark, str(tmp_path / "raw"))
        landing.ingest_backlog(logs, topic, raw, str(tmp_path / "checkpoint"))
        return collect_rows(landing.count_landed_lines(topic, raw))

    return run_ingestion


def make_log_record(day, hour, line):
    return {
        "log_file": "shop.log",
        "received_at": datetime(2025, 5, day, hour, tzinfo=UTC),
        "line": line,
    }


def test_crash_between_sink_writes_does_not_lose_or_duplicate_lines(
    spark, tmp_path, topic, land, monkeypatch
):
    logs = ParquetLogSource(spark, str(tmp_path / "logs"))
    add_parquet_file(
        logs.path,
        "log_lines",
        [
            make_log_record(5, 23, " same "),
            make_log_record(5, 23, " same "),
            make_log_record(5, 0, ""),
        ],
    )
    land(logs)
    add_parquet_file(logs.path, "log_lines", [make_log_record(6, 0, " same ")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(landing, "append_once", lambda *args, **kwargs: 1 / 0)
        land(logs)
    assert land(logs) == [
        ("raw", "2025-05-05", "", 1),
        ("raw", "2025-05-05", " same ", 2),
        ("raw", "2025-05-06", " same ", 1),
        ("topic", None, "", 1),
        ("topic", None, " same ", 3),
    ]
    assert topic.read().select("partition_no", "offset_no").distinct().count() == 4


@pytest.mark.parametrize("lines", [["\ufefffirst", "second"], ["\ufeffalone"]])
def test_leading_byte_order_mark_is_preserved(spark, tmp_path, land, lines):
    logs = ParquetLogSource(spark, str(tmp_path / "logs"))
    add_parquet_file(
        logs.path, "log_lines", [make_log_record(5, 1, line) for line in lines]
    )
    assert [line for _, _, line, _ in land(logs)] == sorted(lines) * 2
    raw = RawFiles(spark, str(tmp_path / "raw"))
    compacted = RawFiles(spark, str(tmp_path / "compacted"))
    compact_lines(raw.lines(raw.days()), compacted)
    assert [
        line for (line,) in collect_rows(compacted.lines(raw.days()), "line")
    ] == sorted(lines)


def test_unfinished_files_are_listed_and_compacted_partitions_are_read_until_stale(
    spark, tmp_path
):
    raw = RawFiles(spark, str(tmp_path / "raw"), str(tmp_path / "compacted"))
    days = ["2025-05-05"]
    partition_dir = tmp_path / "raw" / "dt=2025-05-05"
    partition_dir.mkdir(parents=True)
    for name in ("a.json", "b.json", "_open.tmp", ".hidden"):
        (partition_dir / name).write_text("{}\n")
    expected_inventory = [("finished", 2, 6), ("hidden", 1, 3), ("unfinished", 1, 3)]
    assert (
        collect_rows(raw.inventory(days), "state", "files", "bytes")
        == expected_inventory
    )
    compact_lines(raw.lines(days), RawFiles(spark, raw.compacted_path))
    assert (
        len(raw.lines_in_bulk(days).inputFiles()),
        raw.lines_in_bulk(days).count(),
    ) == (1, 2)
    (partition_dir / "_open.tmp").rename(partition_dir / "c.json")
    assert raw.lines_in_bulk(days).count() == 3


def test_topic_receives_new_lines_before_raw_files_roll(spark, tmp_path, topic):
    logs = ParquetLogSource(spark, str(tmp_path / "logs"))
    raw = RawFiles(spark, str(tmp_path / "raw"))
    add_parquet_file(logs.path, "log_lines", [make_log_record(5, 1, "first")])
    queries = landing.start_landing(
        logs, topic, raw, str(tmp_path / "checkpoint"), roll_interval=1000 * DAY
    )
    try:
        wait_until(lambda: all(query.lastProgress for query in queries))
        add_parquet_file(logs.path, "log_lines", [make_log_record(5, 2, "second")])
        wait_until(lambda: topic.read().count() == 2)
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(raw.lines(raw.days()), "line") == [("first",)]


def test_running_job_keeps_only_latest_staging_directory(spark, tmp_path, topic):
    logs = ParquetLogSource(spark, str(tmp_path / "logs"))
    raw = RawFiles(spark, str(tmp_path / "raw"))
    add_parquet_file(logs.path, "log_lines", [])
    queries = landing.start_landing(
        logs, topic, raw, str(tmp_path / "checkpoint"), roll_interval=100
    )
    try:
        for line_count in range(1, 4):
            add_parquet_file(logs.path, "log_lines", [make_log_record(5, 1, "line")])
            wait_until(
                lambda expected=line_count: raw.lines(raw.days()).count() == expected
            )
    finally:
        for query in queries:
            query.stop()
    assert len(list(tmp_path.glob("raw/_staging/*/*"))) == 1


def test_log_tailing_resumes_across_restarts(spark, tmp_path, topic, land):
    log_dir = tmp_path / "logs"
    (log_dir / "front1").mkdir(parents=True)
    logs = TextLogSource(spark, str(log_dir))

    def append_and_ingest(name, data):
        with open(log_dir / name, "ab") as log:
            log.write(data)
        landed = land(logs)
        topic_lines = [
            line
            for sink, _, line, count in landed
            if sink == "topic"
            for _ in range(count)
        ]
        assert sum(count for *_, count in landed) == 2 * len(topic_lines)
        return topic_lines

    truncated_utf8 = "one\nSão".encode()[:-2]
    assert append_and_ingest("notes.txt", b"no log\n") == []
    assert append_and_ingest("shop.log", truncated_utf8) == ["one"]
    assert append_and_ingest("front1/shop.log", b"one\n") == ["one", "one"]
    assert append_and_ingest("shop.log", "ão\n".encode()[1:]) == ["São", "one", "one"]
    (log_dir / "shop.log").write_bytes(b"")
    assert append_and_ingest("shop.log", b"x\n") == ["São", "one", "one", "x"]
    assert {
        gaps
        for (gaps,) in collect_rows(inspect_partitions(topic.read()), "missing_offsets")
    } == {0}


def test_log_rotation_does_not_lose_or_duplicate_lines(spark, tmp_path, land):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    new_contents = {
        "longer": "new1\nnew2\nnew3\nnew4\n",
        "shorter": "n\n",
        "alike": "alike\nmore\n",
        "copied": "anew\n",
    }
    for name in new_contents:
        (log_dir / f"{name}.log").write_text(f"{name}\n")
    land(TextLogSource(spark, str(log_dir)))
    for name, content in new_contents.items():
        with open(log_dir / f"{name}.log", "a") as log:
            log.write(f"{name} ends\n")
        (shutil.copy if name == "copied" else shutil.move)(
            log_dir / f"{name}.log", log_dir / f"{name}.log.1"
        )
        (log_dir / f"{name}.log").write_text(content)
    expected_counts = Counter(
        line for log in log_dir.iterdir() for line in log.read_text().splitlines()
    )
    landed = land(TextLogSource(spark, str(log_dir)))
    assert [(line, count) for _, _, line, count in landed] == sorted(
        expected_counts.items()
    ) * 2


def test_log_can_be_split_at_arbitrary_byte_offsets(spark, tmp_path):
    lines = ["a", "", "é" * 40, "bc", "", "d" * 11]
    (tmp_path / "shop.log").write_text(
        "\n".join([*lines, "unfinished"]), encoding="utf-8"
    )
    offsets = [
        sum(len(line.encode()) + 1 for line in lines[:index])
        for index in range(len(lines))
    ]
    df = TextLogSource(spark, str(tmp_path), range_bytes=7).read()
    assert collect_rows(df, "log_file", "byte_offset", "line") == [
        ("shop.log", *row) for row in zip(offsets, lines)
    ]
