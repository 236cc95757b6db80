"""Test how the streaming marts handle late events, restarts, crashes and replays."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    add_parquet_file,
    assert_matches_definition,
    make_event,
    messages,
    explain_plan,
    collect_rows,
)
from vitrine.functions.clock import HOUR, MINUTE
from vitrine.jobs import serving
from vitrine.operators.sliding import SlidingWindows
from vitrine.session import session_settings
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sources.dataset import open_dataset_topic
from vitrine.sources.topic import FolderTopic
from vitrine.streaming.live_marts import CART_ALERTS, TRENDING, read_flattened_mart
from vitrine.streaming.realtime import (
    SKIP_NO_DATA_BATCHES_CONF,
    summarize_live_marts,
    replay,
    start_live,
    start_realtime,
)
from vitrine.streaming.runner import (
    DEFAULT_SETTINGS,
    STRICT_LATENESS_SETTINGS,
    await_queries,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def publish(topic, *events, partition=0):
    add_parquet_file(topic.path, "topic_messages", messages(events, partition))


def catch_up(topic, base_dir, **options):
    await_queries(
        *start_realtime(
            topic,
            str(base_dir / "tables"),
            str(base_dir / "checkpoint"),
            interval=None,
            **options
        )
    )


def view(seconds, product_id):
    return make_event("view", seconds, product_id=product_id)


def make_add_to_cart_event(seconds, user_id, price=250.0):
    return make_event("add_to_cart", seconds, user_id=user_id, price=price, quantity=1)


def collect_trends(spark, base_dir):
    rows = collect_rows(
        read_flattened_mart(TRENDING.table(spark, str(base_dir / "tables"))),
        "window_start",
        "product_id",
        "views",
    )
    return [(start[11:19], product_id, int(views)) for start, product_id, views in rows]


def test_late_event_counts_only_in_open_windows(spark, tmp_path, topic):
    batches = [
        [view(10, "P1"), view(50, "P1"), view(200, "P2")],
        [view(50, "P1"), view(100, "P1"), view(175, "P2")],
        [make_event("delivery_update", 400)],
    ]
    for partition, batch in enumerate(batches):
        publish(topic, *batch, partition=partition)
        catch_up(topic, tmp_path, marts=[TRENDING])
    assert collect_trends(spark, tmp_path) == [
        ("09:58:30", "P1", 1),
        ("09:59:00", "P1", 2),
        ("09:59:30", "P1", 2),
        ("10:00:00", "P1", 2),
        ("10:00:30", "P1", 1),
        ("10:01:30", "P1", 1),
        ("10:01:30", "P2", 2),
        ("10:02:00", "P2", 2),
        ("10:02:30", "P2", 2),
        ("10:03:00", "P2", 1),
    ]
    assert TRENDING.table(spark, str(tmp_path / "tables")).writes().count() == 10
    assert all(
        spark.conf.get(key, None) is None
        for key in {**DEFAULT_SETTINGS, **STRICT_LATENESS_SETTINGS}
    )


@pytest.mark.parametrize("written_before_the_crash", [False, True])
def test_recovers_from_crash_between_table_upserts(
    spark, tmp_path, awkward_data, monkeypatch, written_before_the_crash
):
    original_upsert = KeyedTable.upsert
    topic = open_dataset_topic(spark, awkward_data)

    def crash_on_alerts(table, df):
        if written_before_the_crash or table.path.endswith(TRENDING.name):
            original_upsert(table, df)
        if table.path.endswith(CART_ALERTS.name):
            raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(KeyedTable, "upsert", crash_on_alerts)
        catch_up(topic, tmp_path)
    assert not spark.streams.active
    catch_up(topic, tmp_path)
    assert_matches_definition(
        summarize_live_marts(spark, str(tmp_path / "tables")),
        "realtime_job",
        awkward_data,
    )


def test_restart_finalizes_pending_backlog_windows(spark, tmp_path, topic):
    publish(topic, view(10, "P1"), view(200, "P2"))
    with session_settings(spark, SKIP_NO_DATA_BATCHES_CONF):
        catch_up(topic, tmp_path, marts=[TRENDING])
    assert collect_trends(spark, tmp_path) == []
    catch_up(topic, tmp_path, marts=[TRENDING])
    assert [start for start, *_ in collect_trends(spark, tmp_path)] == [
        "09:58:30",
        "09:59:00",
        "09:59:30",
        "10:00:00",
    ]


def test_live_job_starts_at_latest_offsets_and_resumes_from_checkpoint(
    spark, tmp_path, topic
):
    def run_live(*new_events):
        queries = start_live(
            topic, str(tmp_path / "tables"), str(tmp_path / "checkpoint")
        )
        publish(topic, *new_events)
        for query in queries:
            query.processAllAvailable()
            query.stop()

    publish(topic, view(1, "before the start"))
    run_live(view(2, "while running"))
    publish(topic, view(3, "while stopped"))
    run_live(view(40, "ten seconds after the window"))
    assert collect_trends(spark, tmp_path) == [
        ("09:58:30", "while running", 1),
        ("09:58:30", "while stopped", 1),
    ]


@pytest.mark.parametrize("mart", [TRENDING, CART_ALERTS], ids=lambda mart: mart.name)
def test_stream_matches_backfill_with_custom_windows_and_lateness(
    spark, tmp_path, awkward_data, mart
):
    mart = replace(mart, windows=SlidingWindows(HOUR, 25 * MINUTE))
    topic = open_dataset_topic(spark, awkward_data)
    catch_up(topic, tmp_path, marts=[mart], lateness=13 * HOUR)
    backfilled = mart.table(spark, str(tmp_path / "backfilled"))
    mart.backfill(topic.read(), backfilled, lateness=13 * HOUR)
    streamed = mart.table(spark, str(tmp_path / "tables"))
    assert (
        collect_rows(read_flattened_mart(streamed))
        == collect_rows(read_flattened_mart(backfilled))
        != []
    )


@pytest.mark.parametrize(
    "cart_windows, reads",
    [(CART_ALERTS.windows, 1), (SlidingWindows(MINUTE, MINUTE), 2)],
)
def test_marts_with_aligned_window_ends_read_each_message_once(
    spark, tmp_path, topic, cart_windows, reads
):
    publish(
        topic,
        view(0, "P1"),
        view(29.999, "P1"),
        make_add_to_cart_event(30, "U1"),
        view(150, "P2"),
        view(400, "P3"),
    )
    marts = [TRENDING, replace(CART_ALERTS, windows=cart_windows)]
    queries = start_realtime(
        topic,
        str(tmp_path / "tables"),
        str(tmp_path / "checkpoint"),
        interval=None,
        marts=marts,
    )
    await_queries(*queries)
    assert (
        sum(batch.numInputRows for query in queries for batch in query.recentProgress)
        == 5 * reads
    )
    for mart in marts:
        streamed, backfilled = (
            mart.table(spark, str(tmp_path / name)) for name in ("tables", "backfilled")
        )
        mart.backfill(topic.read(), backfilled)
        assert (
            collect_rows(read_flattened_mart(streamed))
            == collect_rows(read_flattened_mart(backfilled))
            != []
        )


def test_replay_is_idempotent_and_alert_lookup_matches_exact_user(
    spark, tmp_path, topic
):
    publish(
        topic,
        make_add_to_cart_event(0, "U1"),
        make_add_to_cart_event(0, "U12"),
        make_add_to_cart_event(0, "u1"),
        make_add_to_cart_event(0, "U_"),
        make_event("view", 40),
    )
    table = CART_ALERTS.table(spark, str(tmp_path))
    for _ in range(2):
        replay(topic, CART_ALERTS, table)
    alerts = serving.user_alerts(table, "U1")
    assert collect_rows(alerts) == [
        (
            "U1#20250505100030",
            "U1",
            None,
            "2025-05-05 09:57:30.000",
            "2025-05-05 10:00:30.000",
            "1",
            "250.0",
        )
    ]
    assert "StringStartsWith(rowkey,U1#)" in explain_plan(alerts, "formatted")
    assert collect_rows(serving.user_alerts(table, "U_"), "user_id") == [("U_",)]
    assert collect_rows(serving.first_alerts(table), "user_id", "total_alerts") == [
        ("U1", 4),
        ("U12", 4),
        ("U_", 4),
    ]
