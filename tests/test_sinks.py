"""Test how the sinks handle repeated writes, failures and empty input."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_name,
    lit,
    raise_error,
    when,
)

from tests.support import make_event, make_events_df, explain_plan, collect_rows
from vitrine import storage
from vitrine.operators.cleaning import clean_events
from vitrine.sinks.files import MicroBatch, append_once, append_batch_atomically
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sinks.warehouse import Warehouse

MONDAY, TUESDAY = "2025-05-05", "2025-05-06"
TABLE = "rejected_lines"


def quarantined(spark, *rows):
    df = spark.createDataFrame(list(rows), "dt string, line string")
    return df.withColumns(
        {"reason": lit("repeat"), "line_no": lit(1), "file_name": lit("a.json")}
    )


def with_failing_column(df, column):
    return df.withColumn(
        column, when(col(column).isNull(), col(column)).otherwise(raise_error("lost"))
    )


@pytest.fixture
def warehouse(spark, tmp_path, request):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's tables"), request.node.name)
    warehouse.replace_days(
        TABLE, quarantined(spark, (MONDAY, "old"), (TUESDAY, "old")), [MONDAY, TUESDAY]
    )
    return warehouse


def test_reload_overwrites_only_requested_partitions(spark, warehouse):
    def get_tuesday_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(warehouse.location, TABLE, f"dt={TUESDAY}").iterdir()
        }

    original_mtimes = get_tuesday_mtimes()
    warehouse.replace_days(
        TABLE, quarantined(spark, (MONDAY, "new"), (TUESDAY, "not asked for")), [MONDAY]
    )
    assert collect_rows(warehouse.read(TABLE), "dt", "line") == [
        (MONDAY, "new"),
        (TUESDAY, "old"),
    ]
    assert get_tuesday_mtimes() == original_mtimes


def test_partition_without_input_rows_is_cleared(spark, warehouse):
    warehouse.replace_days(
        TABLE, quarantined(spark, (TUESDAY, "new")), [MONDAY, TUESDAY]
    )
    assert collect_rows(warehouse.read(TABLE), "dt", "line") == [(TUESDAY, "new")]
    warehouse.replace_days(TABLE, quarantined(spark), [TUESDAY])
    assert warehouse.read(TABLE).count() == 0


def test_empty_input_clears_multiple_partitions(spark, warehouse):
    warehouse.replace_days(TABLE, quarantined(spark).limit(0), [MONDAY, TUESDAY])
    assert warehouse.read(TABLE).count() == 0


def test_long_backfill_writes_one_file_per_small_partition(spark, warehouse):
    days = [f"2025-06-{i:02d}" for i in range(1, 31)]
    warehouse.replace_days(
        TABLE, quarantined(spark, *[(day, "new") for day in days] * 8), days
    )
    stored_df = warehouse.read(TABLE, days)
    assert (
        stored_df.count(),
        stored_df.select(input_file_name()).distinct().count(),
    ) == (240, 30)


def test_failed_load_preserves_existing_partition(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.replace_days(
            TABLE,
            with_failing_column(quarantined(spark, (MONDAY, "new")), "line"),
            [MONDAY],
        )
    assert collect_rows(warehouse.read(TABLE, [MONDAY]), "line") == [("old",)]


def test_new_catalog_recovers_existing_partitions(spark, warehouse):
    new_warehouse = Warehouse(spark, warehouse.location, "adopted")
    assert new_warehouse.table_names() == []
    assert collect_rows(new_warehouse.read(TABLE), "dt") == [(MONDAY,), (TUESDAY,)]
    assert new_warehouse.table_names() == [TABLE]


def test_reload_preserves_other_partitions_of_externally_created_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE inherited LOCATION '{tmp_path}'")
    existing_df = quarantined(spark, (MONDAY, "old"), (TUESDAY, "old"))
    existing_df.write.partitionBy("dt").saveAsTable(f"inherited.{TABLE}")
    warehouse = Warehouse(spark, str(tmp_path), "inherited")
    warehouse.replace_days(TABLE, quarantined(spark, (MONDAY, "new")), [MONDAY])
    assert collect_rows(warehouse.read(TABLE), "dt", "line") == [
        (MONDAY, "new"),
        (TUESDAY, "old"),
    ]


def test_clean_events_are_written_sorted_by_event_type(spark, tmp_path):
    events = make_events_df(
        spark, [make_event(event_type) for event_type in ["view", "purchase"] * 20]
    )
    warehouse = Warehouse(spark, str(tmp_path), "by_type")
    warehouse.replace_days("eventos_limpos", clean_events(events), [MONDAY])
    (file,) = tmp_path.rglob("*.parquet")
    assert (
        pq.read_table(file)["event_type"].to_pylist()
        == ["purchase"] * 20 + ["view"] * 20
    )


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    working_dir = storage.qualify_path(spark, ".").removeprefix("file:")
    warehouse = Warehouse(spark, os.path.relpath(tmp_path, working_dir), "relative")
    warehouse.replace_days(TABLE, quarantined(spark, (MONDAY, "new")), [MONDAY])
    assert (tmp_path / TABLE / f"dt={MONDAY}").is_dir()


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError):
        Warehouse(spark, "anywhere", "a`; b")


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        "key string, value bigint, peak bigint",
        ["key"],
        {"peak": F.max},
    )


def upsert(table, *rows):
    table.upsert(table.spark.createDataFrame(list(rows), table.schema))


def test_upserts_replace_or_merge_by_key(table):
    assert collect_rows(table.read()) == []
    upsert(table, ("a", 1, 9), ("b", 1, 1))
    for _ in range(2):
        upsert(table, ("a", None, 2), ("c", 2, 2))
    assert collect_rows(table.read()) == [("a", None, 9), ("b", 1, 1), ("c", 2, 2)]


def test_uncommitted_upsert_is_not_visible(table, monkeypatch):
    upsert(table, ("a", 1, 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *paths: 1 / 0)
        upsert(table, ("a", 2, 2))
    assert (
        collect_rows(table.read()) == [("a", 1, 1)] and len(table.unused_folders()) == 1
    )


def test_repeated_upserts_are_compacted_without_listing_table_files(
    spark, table, monkeypatch
):
    monkeypatch.delattr(storage, "list_matches")
    for i in range(21):
        keys_df = spark.range(i, i + 3, numPartitions=1).select(
            format_string("%02d", "id").alias("key")
        )
        table.upsert(keys_df.withColumns({"value": lit(i), "peak": lit(-i)}))
        if i == 2:
            snapshot = table.as_of_now()
    expected = [(f"{key:02d}", min(key, 20), -max(key - 2, 0)) for key in range(23)]
    assert collect_rows(table.read()) == expected and snapshot.read().count() == 5
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    for limit in (2, 5, 99):
        assert collect_rows(table.first_rows(limit)) == expected[:limit]
        assert (
            collect_rows(table.first_rows(limit, descending=True)) == expected[-limit:]
        )
    plan = explain_plan(table.first_rows(3, descending=True), "formatted")
    assert "Exchange" not in plan and "GreaterThanOrEqual(key,20)" in plan
    assert collect_rows(
        table.matching(spark.range(1).select(lit("17").alias("key")))
    ) == [expected[17]]


def test_compaction_preserves_data_and_deduplicates_keys(table):
    upsert(table, ("a", 1, 9), ("b", 1, 1))
    upsert(table, ("a", 2, 2))
    assert len(table.compact()) == 2 and table.compact() == []
    assert (
        collect_rows(table.writes().drop("version"))
        == collect_rows(table.read())
        == [("a", 2, 9), ("b", 1, 1)]
    )
    upsert(table, ("b", 3, 3))
    assert collect_rows(table.read()) == [("a", 2, 9), ("b", 3, 3)]


def test_retry_completes_partial_batch_without_duplicates(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame(
        [("first", MONDAY), ("second", TUESDAY)], ["line", "dt"]
    )
    remaining_moves = [storage.move]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(storage, "move", lambda *paths: remaining_moves.pop()(*paths))
        append_once(lines, str(tmp_path), MicroBatch("query", 0), "text", ["dt"])
    assert collect_rows(spark.read.text(str(tmp_path)), "value") == [("first",)]
    for _ in range(2):
        append_once(lines, str(tmp_path), MicroBatch("query", 0), "text", ["dt"])
    assert collect_rows(spark.read.text(str(tmp_path)), "value") == [
        ("first",),
        ("second",),
    ]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def append_and_count(batch_id):
        append_batch_atomically(
            spark.range(6, numPartitions=3),
            str(tmp_path),
            MicroBatch("query", batch_id),
        )
        return count_stored_rows()

    def count_stored_rows():
        return (
            spark.read.schema("id bigint")
            .parquet(str(tmp_path), recursiveFileLookup=True)
            .count()
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *paths: 1 / 0)
        append_and_count(0)
    assert [
        count_stored_rows(),
        append_and_count(0),
        append_and_count(0),
        append_and_count(1),
    ] == [0, 6, 6, 12]


def make_mock_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        storage.get_shared_dir(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_mock_session("yarn", {}))
