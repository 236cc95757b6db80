"""Tests for streaming jobs other than the live marts, restarted from their checkpoints between input batches."""

import random

import pytest

from tests.support import (
    add_parquet_file,
    assert_matches_definition,
    at,
    make_event,
    messages,
    collect_rows,
    write_dataset,
)
from vitrine.session import session_settings
from vitrine.sources.topic import FolderTopic
from vitrine.streaming import cart_timers, carts, orders, realtime
from vitrine.streaming.runner import TRACK_STATE_ROWS_KEY, StreamRun, await_queries

pytestmark = pytest.mark.usefixtures("few_partitions")

DAY_S = 24 * 3600


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that reruns ``start_stream`` after publishing each batch and returns the final state row count."""
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    run = StreamRun(str(tmp_path / "checkpoint"))

    def run_batches(start_stream, *batches):
        for batch in batches:
            for partition in range(2):
                add_parquet_file(
                    topic.path,
                    "topic_messages",
                    messages(batch[partition::2], partition),
                )
            with session_settings(spark, {TRACK_STATE_ROWS_KEY: "true"}):
                started = start_stream(topic.stream(), run)
            queries = started if isinstance(started, list) else [started]
            await_queries(*queries)
        return sum(
            operator.numRowsTotal
            for query in queries
            for operator in query.lastProgress.stateOperators
        )

    return run_batches


def add(seconds, user, price=250.0, **fields):
    return make_event(
        "add_to_cart",
        seconds,
        user_id=user,
        product_id="P1",
        price=price,
        quantity=1,
        **fields,
    )


def buy(seconds, user, price=10.0, **fields):
    return make_event(
        "purchase",
        seconds,
        user_id=user,
        product_id="P1",
        price=price,
        quantity=1,
        **fields,
    )


def update(seconds, order_id, status):
    return make_event(
        "delivery_update", seconds, order_id=order_id, delivery_status=status
    )


def make_watermark_event(seconds):
    """Create an event whose only purpose is to advance the watermark."""
    return make_event("unknown", seconds)


def test_session_alerts_once_and_spans_gap_of_exactly_three_minutes(spark, feed, path):
    table = carts.session_alert_table(spark, path)
    state_rows = feed(
        lambda stream, run: carts.start_session_alerts(stream, table, run),
        [add(0, "joined", 100.0), add(0, "split", 100.0), add(0, "buyer")],
        [
            add(180, "joined", 100.0, city="Recife"),
            add(180.001, "split", 100.0),
            buy(170, "buyer", None),
        ],
        [make_watermark_event(370.001)],
    )
    assert collect_rows(table.writes().drop("version")) == [
        ("joined", at(0), at(360), "Recife", 2, 200.0)
    ]
    assert state_rows == 0


def test_timers_survive_restarts_and_fire_for_inactive_users(spark, feed, path):
    table = cart_timers.timer_alert_table(spark, path)
    state_rows = feed(
        lambda stream, run: cart_timers.start_timer_alerts(stream, table, run),
        [add(0, user) for user in ("silent", "cancels", "too late", "again")]
        + [buy(55, "overtaken"), make_watermark_event(60)],
        [
            add(52, "overtaken"),
            add(70, "silent", None),
            add(80, "same instant"),
            buy(80, "same instant"),
            make_watermark_event(100),
        ],
        [
            buy(179.999, "cancels"),
            buy(180, "too late"),
            add(180, "again", 200.0),
            make_watermark_event(200),
        ],
        [make_watermark_event(370)],
    )
    assert collect_rows(table.writes().drop("version")) == [
        ("again", at(180), 1, 250.0),
        ("again", at(360), 1, 200.0),
        ("silent", at(180), 2, 250.0),
        ("too late", at(180), 1, 250.0),
    ]
    assert state_rows == 0


def test_timer_alerts_for_hot_key_match_sql_definition(spark, tmp_path):
    rng = random.Random(3)
    events = [
        rng.choice([add] * 9 + [buy])(
            rng.randrange(0, 20_000, 5), user, rng.choice([10.0, 35.5])
        )
        for user in ["guest"] * 2000 + ["other"] * 500
    ]
    data_dir = write_dataset(tmp_path, topic_messages=messages(events))
    alerts = cart_timers.cart_alerts_by_timer(spark, data_dir)
    assert alerts.filter("user_id = 'guest'").count() > 10
    assert_matches_definition(alerts, "cart_alerts_by_timer", data_dir)


def test_revenue_deduplicates_and_accepts_late_events_while_window_is_open(
    spark, feed, path
):
    sale = buy(1, "U1", category=" Moda")
    state_rows = feed(
        lambda stream, run: run.append(orders.revenue_per_minute(stream), path),
        [sale, sale, make_watermark_event(50)],
        [sale, buy(2, "straggler", 5.0, category="moda"), make_watermark_event(70)],
        [sale, buy(3, "too late", category="moda"), make_watermark_event(200)],
    )
    assert collect_rows(spark.read.parquet(path)) == [(at(0), "moda", 2, 2, 15.0)]
    assert state_rows == 0


def test_conversion_join_matches_in_either_arrival_order_and_evicts_state(
    spark, feed, path
):
    add_event = add(100, "U1")
    state_rows = feed(
        lambda stream, run: carts.start_conversions(stream, path, run),
        [add_event, buy(99.999, "U1"), buy(100, "U1"), buy(105, "U2")],
        [add_event, add(101, "U2"), buy(3700, "U1"), buy(3700.001, "U1")],
        [make_watermark_event(8000)],
    )
    assert collect_rows(spark.read.parquet(path), "user_id", "wait_ms") == [
        ("U1", 0),
        ("U1", 3_600_000),
        ("U2", 4000),
    ]
    assert (
        state_rows == 2
    ), "only the last tick is left, in the two steps that remove copies"


def test_conversions_deduplicate_by_event_id_when_payloads_differ(spark, feed, path):
    events = [
        add(0, "U1", event_id="twice"),
        buy(1, "U1", event_id="twice"),
        add(0, "U1"),
        buy(1, "U1"),
    ]
    feed(lambda stream, run: carts.start_conversions(stream, path, run), events)
    pairs = collect_rows(spark.read.parquet(path), "add_event_id", "purchase_event_id")
    assert sorted(pair.count("twice") for pair in pairs) == [0, 1]


def test_backlog_events_at_or_before_epoch_are_not_dropped_as_late(spark, tmp_path):
    events = [
        add(0, "U1", event_time=0),
        add(0, "U2", event_time=-1),
        buy(0, "U2", event_time=0),
        make_watermark_event(0),
    ]
    data_dir = write_dataset(tmp_path, topic_messages=messages(events))
    assert collect_rows(
        cart_timers.cart_alerts_by_timer(spark, data_dir), "user_id"
    ) == [("U1",)]
    assert collect_rows(
        carts.stream_cart_to_purchase(spark, data_dir), "user_id", "wait_ms"
    ) == [("U2", 1)]


def test_conversion_join_reads_each_message_once(spark, tmp_path, path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    add_parquet_file(
        topic.path,
        "topic_messages",
        messages([add(0, "U1"), buy(1, "U1"), make_watermark_event(2)]),
    )
    queries = carts.start_conversions(topic.stream(), path, StreamRun.once(spark))
    await_queries(*queries)
    sources = [
        source
        for query in queries
        for progress in query.recentProgress
        for source in progress.sources
    ]
    assert (
        sum(
            source.numInputRows
            for source in sources
            if str(tmp_path) in source.description
        )
        == 3
    )


def test_order_tracker_accepts_arbitrarily_late_updates(spark, feed, path):
    table = orders.tracker_table(spark, path)
    latest_update = update(9 * DAY_S, "O1", "entregue")
    feed(
        lambda stream, run: orders.start_order_tracker(stream, table, run),
        [latest_update, update(5, "O2", "enviado")],
        [
            update(1, "O1", "atrasado"),
            update(2, "O1", "entregue"),
            update(6, "O2", None),
        ],
        [update(3, "O1", "enviado")],
    )
    assert collect_rows(orders.read_tracked_orders(table)) == [
        ("O1", "entregue", at(9 * DAY_S), True, at(2)),
        ("O2", "sem_atualizacao", at(6), False, None),
    ]


def test_order_tracker_drops_conflicting_duplicates_across_restarts(spark, feed, path):
    table = orders.tracker_table(spark, path)
    original = update(1, "O1", "atrasado")
    duplicates = [
        {**original, "delivery_status": "entregue"},
        {**original, "order_id": "O2"},
    ]
    feed(
        lambda stream, run: orders.start_order_tracker(stream, table, run),
        [original],
        duplicates,
    )
    assert collect_rows(orders.read_tracked_orders(table)) == [
        ("O1", "atrasado", at(1), True, None)
    ]


def test_stall_timers_survive_restarts_and_stop_permanently_on_delivery(
    spark, feed, path
):
    table = orders.stall_table(spark, path)
    state_rows = feed(
        lambda stream, run: orders.start_stall_alerts(stream, table, run),
        [
            buy(0, "U1", order_id="twice"),
            update(0, "just in time", "enviado"),
            update(0, "done", "entregue"),
        ],
        [
            update(DAY_S, "just in time", "entregue"),
            update(2 * DAY_S, "twice", None),
            update(2 * DAY_S, "done", "enviado"),
        ],
        [make_watermark_event(3 * DAY_S + 10)],
    )
    assert collect_rows(table.writes().drop("version")) == [
        ("twice", at(0), at(DAY_S)),
        ("twice", at(2 * DAY_S), at(3 * DAY_S)),
    ]
    assert state_rows == 0


def test_enriched_cart_events_are_appended_once_across_restarts(spark, feed, path):
    products = spark.createDataFrame(
        [("P1", "moda", 40.0)], ["product_id", "category", "price"]
    )
    shoppers = spark.createDataFrame([("U1", "Recife")], ["user_id", "city"])
    feed(
        lambda stream, run: carts.start_enrichment(
            stream, products, shoppers, path, run
        ),
        [add(DAY_S, "U1", 30.0)],
        [add(0, "unlisted", None)],
        [make_watermark_event(0)],
    )
    rows = collect_rows(
        spark.read.parquet(path), "user_id", "home_city", "cart_value", "discount"
    )
    assert rows == [("U1", "Recife", 30.0, 10.0), ("unlisted", None, 40.0, None)]


def test_typed_events_are_appended_once_across_restarts(spark, feed, path):
    # The malformed payloads are synthetic.
    feed(
        lambda stream, run: run.append(realtime.typed_events(stream), path),
        [make_watermark_event(1), None, "{"],
        ["{}"],
    )
    assert collect_rows(spark.read.parquet(path), "ts") == [(None,), (at(1),)]
