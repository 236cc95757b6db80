"""Test analysis edge cases on small inputs against hand-computed results."""

from datetime import date

import pytest

from tests.support import at, make_event, messages, collect_rows, write_dataset
from vitrine.jobs import crawlers, rebuild
from vitrine.plans import (
    audience,
    cart_alerts,
    deliveries,
    drift,
    journeys,
    lateness,
    quality,
    revenue,
    surges,
)

DAY_S = 24 * 3600
MONDAY = "2025-05-05"
TUESDAY = "2025-05-06"
THURSDAY = "2025-05-08"


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a query on the given events or named tables and returns sorted rows."""

    def run_query(query, *events, **tables):
        return collect_rows(
            query(spark, write_dataset(tmp_path, shop_events=events, **tables))
        )

    return run_query


def make_product_event(
    event_type, seconds, user_id="U1", product_id="P1", price=10.0, quantity=1, **fields
):
    return make_event(
        event_type,
        seconds,
        user_id=user_id,
        product_id=product_id,
        price=price,
        quantity=quantity,
        **fields,
    )


def update(seconds, status, order_id="O1", **fields):
    return make_event(
        "delivery_update", seconds, order_id=order_id, delivery_status=status, **fields
    )


def test_cart_quantity_is_clamped_at_zero_and_any_purchase_clears_cart(result):
    assert result(
        journeys.open_carts,
        make_product_event("add_to_cart", 0, quantity=2),
        make_product_event("remove_from_cart", 1, quantity=5),
        make_product_event("add_to_cart", 2, quantity=3, price=4.0),
        make_product_event("add_to_cart", 3, quantity=0, price=99.0),
        make_product_event("remove_from_cart", 4),
        make_product_event("add_to_cart", 0, "U2"),
        make_product_event("purchase", 1, "U2", None),
        make_product_event("add_to_cart", DAY_S, "U2", "P2", None),
    ) == [("U1", "P1", 2, at(2), 8.0), ("U2", "P2", 1, at(DAY_S), None)]


def test_funnel_requires_step_order_and_allows_equal_timestamps(result):
    assert result(
        journeys.ordered_funnel,
        *(
            make_product_event(step, 5, "at once")
            for step in ("purchase", "add_to_cart", "view")
        ),
        *(
            make_product_event(step, second, "adds first")
            for second, step in enumerate(["add_to_cart", "view", "purchase"])
        ),
        *(
            make_product_event(step, second, "buys early")
            for second, step in enumerate(["view", "purchase", "add_to_cart"])
        ),
        make_product_event("view", 0, "looks"),
        make_product_event("view", 0, "looks", "P2"),
        make_product_event("add_to_cart", 0, "never looked", "P3"),
    ) == [("P1", 4, 2, 1, 0.5, 0.5), ("P2", 1, 0, 0, 0.0, None)]


def test_orders_remain_in_backlog_until_delivered_event_arrives(result):
    assert result(
        deliveries.open_order_backlog,
        make_product_event("purchase", 0, order_id="O1", order_total=30.0),
        update(1, "enviado", "O2"),
        make_product_event("purchase", DAY_S, order_id="O2"),
        update(5, "entregue", dt=THURSDAY),
    ) == [
        (MONDAY, "sem_atualizacao", 1, 30.0, 0),
        (TUESDAY, "enviado", 1, 0.0, 0),
        (TUESDAY, "sem_atualizacao", 1, 30.0, 1),
        (THURSDAY, "enviado", 1, 0.0, 2),
    ]


def test_detects_each_delivery_flow_violation_type(result):
    statuses = [
        "aprovado",
        "atrasado",
        "enviado",
        "enviado",
        "em_separacao",
        "atrasado",
        "ENTREGUE",
        "em_transito",
    ]
    events = [update(second, status) for second, status in enumerate(statuses)]
    events += [update(0, "entregue", "O2"), update(0, "atrasado", "O2")]
    violations = result(deliveries.delivery_flow_violations, *events)
    assert [row[2:] for row in violations] == [
        ("atrasado", 1, "early_delay"),
        ("enviado", 1, "skipped"),
        ("enviado", 3, "repeated"),
        ("em_separacao", 3, "backward"),
        ("atrasado", 3, "repeated"),
        ("ENTREGUE", 3, "unknown_status"),
        ("entregue", 0, "skipped"),
        ("atrasado", 6, "delay_after_delivery"),
    ]


def test_alert_recovery_includes_window_end_and_excludes_24_hours_later(result):
    purchase_times = {
        "at once": 30,
        "last moment": 30 + DAY_S - 0.001,
        "too late": 30 + DAY_S,
    }
    events = [
        make_product_event("add_to_cart", 0, user_id, price=200.0)
        for user_id in (*purchase_times, "never")
    ]
    events += [
        make_product_event("purchase", second, user_id)
        for user_id, second in purchase_times.items()
    ]
    expected = [(date(2025, 5, 5), 4, 2, 0.5, 800.0, 400.0)]
    assert (
        result(cart_alerts.alert_recovery, topic_messages=messages(events)) == expected
    )


def test_longer_watermark_delay_keeps_more_windows_open(result):
    # Two events arrive after the one at 130 s: the first has windows ending at 30-120 s, the second at 150 s or later.
    topic_messages = messages(
        [make_event("view", 130), make_event("view", 0), make_event("view", 125)]
    )
    assert result(lateness.watermark_tradeoff, topic_messages=topic_messages) == [
        (0, 3, 2, 0, 1, 4),
        (2, 3, 2, 0, 1, 4),
        (5, 3, 1, 0, 1, 4),
        (10, 3, 1, 0, 1, 4),
        (20, 3, 1, 1, 0, 3),
        (30, 3, 1, 1, 0, 3),
        (60, 3, 1, 1, 0, 2),
    ]


def test_rfm_scores_count_only_strictly_lower_ranked_buyers(result):
    assert result(
        audience.buyer_value_scores,
        make_product_event("purchase", 0, "A", price=0.005, order_id="O1"),
        make_product_event("purchase", 0, "B", price=0.01),
        make_product_event("purchase", 1, "C", order_id="O2"),
        make_product_event("purchase", 2, "C", order_id="O3"),
        make_product_event("purchase", 9, "no price", price=None),
    ) == [
        ("A", at(0), 1, 0.01, 1, 2, 1),
        ("B", at(0), 0, 0.01, 1, 1, 1),
        ("C", at(2), 2, 20.0, 4, 4, 4),
    ]


def test_burst_requires_five_times_baseline_and_merges_adjacent_buckets(result):
    bucket_counts = {0: 4, 20: 5, 40: 51, 60: 9, 100: 12}
    events = [
        make_event("view", second)
        for second, count in bucket_counts.items()
        for _ in range(count)
    ]
    bursts = result(surges.flash_sale_bursts, *events)
    assert bursts == [(at(20), at(60), 56, 51, 1.0), (at(100), at(120), 12, 12, 2.3)]


def test_price_exceeding_decimal_range_is_included_in_revenue_and_audit(result):
    order_lines = [
        make_product_event(
            "purchase", 0, price=price, category="moda", order_id="O1", order_total=5.0
        )
        for price in (1e17, 5.0)
    ]
    assert result(rebuild.faturamento_categoria, *order_lines) == [
        ("moda", 1e17, 2, 1, 5e16, MONDAY)
    ]
    assert result(quality.order_total_check, *order_lines) == [
        ("O1", 2, 1e17, 5.0, "mismatch")
    ]


def test_rollup_counts_distinct_orders_in_each_subtotal(result):
    order_lines = [
        make_product_event(
            "purchase", 0, None, city="Natal", category=category, order_id="O1"
        )
        for category in ("casa", "moda", None)
    ]
    cube = {row[:4]: row[4:] for row in result(revenue.revenue_rollup, *order_lines)}
    assert len(cube) == 16
    assert cube[7, None, None, None] == (30.0, 3, 1, 0) and cube[
        6, None, None, None
    ] == (10.0, 1, 1, 0)


def test_session_summary_spans_days_and_handles_nulls_ties_and_duplicates(result):
    session_events = [
        make_product_event("view", 0, None, None, session_id="long"),
        make_product_event("view", 1, "U2", "P1", session_id="long", event_id="b"),
        make_product_event(
            "add_to_cart", 1, "U2", "P2", session_id="long", event_id="a"
        ),
        make_product_event("purchase", 2, "U2", "P2", 0.1, 3, session_id="long"),
        make_product_event("purchase", DAY_S, "U1", "P1", 0.2, 2, session_id="long"),
        make_product_event("purchase", DAY_S, "U1", "P2", None, session_id="long"),
        make_product_event(
            "purchase", DAY_S, "U1", "", quantity=None, session_id="long"
        ),
    ]
    other_events = [
        make_product_event("add_to_cart", 0, None, None, session_id=""),
        make_product_event("remove_from_cart", 0, session_id="short"),
    ]
    ignored_events = [
        make_product_event("purchase", 0, session_id=None),
        make_product_event("delivery_update", 0, session_id="parcel"),
    ]
    ignored_events += [
        make_product_event("purchase", DAY_S, session_id="later copy", event_id="a")
    ]
    assert result(
        journeys.session_summary,
        *session_events,
        *session_events,
        *other_events,
        *ignored_events,
    ) == [
        ("", None, at(0), 0, 0, 1, 0, 0, 0, None, 0.0, "abandoned"),
        ("long", "U1", at(0), DAY_S * 1000, 2, 1, 0, 4, 3, "P2", 0.7, "bought"),
        ("short", "U1", at(0), 0, 0, 0, 1, 0, 1, "P1", 0.0, "browsed"),
    ]


def test_crawler_filter_quarantines_high_rate_view_only_sessions_unchanged(
    spark, tmp_path
):
    def make_views(session_id, last_view_s):
        return [
            make_event("view", second, session_id=session_id, city=" x")
            for second in [*[45] * 29, last_view_s]
        ]

    crawler_events = make_views("crawler", 104.999)
    valid_events = [
        *make_views("slower", 105),
        *make_views("buyer", 45),
        make_event("view", 0),
    ]
    valid_events += [make_event("purchase", DAY_S, session_id="buyer")]
    output_dir = tmp_path / "events"
    sessions = crawlers.crawler_filter(
        spark,
        write_dataset(tmp_path, shop_events=(crawler_events + valid_events) * 2),
        str(output_dir),
    )
    assert collect_rows(sessions) == [
        ("buyer", 31, 30, False),
        ("crawler", 30, 30, True),
        ("slower", 30, 29, False),
    ]
    for verdict, events in (("quarantined", crawler_events), ("kept", valid_events)):
        stored_rows = collect_rows(
            spark.read.parquet(f"{output_dir}/verdict={verdict}"), "event_id", "city"
        )
        assert stored_rows == sorted(
            (row["event_id"], row.get("city")) for row in events
        )


def test_schema_drift_reports_raw_json_types_and_counts_lost_values(result):
    # Synthetic JSON payloads.
    payloads = [
        '{"pr\\u0069ce": "1", "app": {"a": 1, "a": 2}}',
        '{"price": 1, "price": 2, "app": null, "quantity": 1.5}',
    ]
    payloads += ["{"]
    lines = [
        {"file_name": "a", "line_no": line_no, "dt": MONDAY, "line": payload}
        for line_no, payload in enumerate(payloads)
    ]
    drift_rows = result(drift.raw_schema_drift, raw_lines=lines)
    assert [
        row[1:] for row in drift_rows if row[1] in ("app", "price", "quantity")
    ] == [
        ("app", "null", False, 1, 0.5, 0),
        ("app", "object", False, 1, 0.5, 1),
        ("price", "number", True, 1, 0.5, 0),
        ("price", "string", True, 1, 0.5, 1),
        ("quantity", "missing", True, 1, 0.5, 0),
        ("quantity", "number", True, 1, 0.5, 1),
    ]
