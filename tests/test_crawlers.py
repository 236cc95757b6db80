"""Tests for crawler detection by session view rate: exact peak counts, edge cases and shuffle volume."""

import random

import pytest

from tests.support import make_event, make_events_df, collect_rows, shuffle_row_counts
from vitrine.functions.clock import DAY, MINUTE
from vitrine.jobs.crawlers import classify_sessions


def views(session_id, timestamps):
    return [
        make_event("view", session_id=session_id, event_time=ts) for ts in timestamps
    ]


@pytest.mark.parametrize("span", [1, 7, MINUTE, 30 * DAY])
def test_peak_is_max_view_count_in_any_sliding_window(spark, span):
    boundary_timestamps = [
        i * span + offset for i in range(-25, 25) for offset in (-1, 0, 1)
    ]
    sessions = [
        [ts, ts + gap] for ts in boundary_timestamps for gap in (span - 1, span)
    ]
    sessions += [
        random.Random(seed).choices(boundary_timestamps, k=60) for seed in range(20)
    ]
    events, expected = [], []
    for i, timestamps in enumerate(sessions):
        peak = max(
            sum(start <= ts < start + span for ts in timestamps) for start in timestamps
        )
        events += views(f"S{i}", timestamps)
        expected.append((f"S{i}", len(timestamps), peak, peak >= 2))
    assert collect_rows(
        classify_sessions(make_events_df(spark, events), span, view_limit=2)
    ) == sorted(expected)


def test_sessions_with_null_empty_and_duplicate_values(spark):
    events = [*views(None, [0, 0]), *views("", [0, 1]), *views("repeated", [0]) * 3]
    events += [
        *views("timeless", [None, None, 0]),
        make_event("wishlist", session_id="timeless"),
    ]
    events += [
        *views("buyer", [0, 0]),
        make_event("purchase", session_id="buyer", event_time=None),
    ]
    events += [
        make_event(event_type, session_id="viewless")
        for event_type in ("VIEW", "", "delivery_update", None)
    ]
    events += [make_event(None, session_id="typeless")]
    assert collect_rows(
        classify_sessions(make_events_df(spark, events), view_limit=2)
    ) == [
        ("", 2, 2, True),
        ("buyer", 3, 2, False),
        ("repeated", 3, 3, True),
        ("timeless", 4, 2, True),
        ("viewless", 3, 0, False),
    ]
    assert collect_rows(classify_sessions(make_events_df(spark, []))) == []


def test_shuffle_row_amplification_is_low(spark):
    events = views("steady", range(0, 6_000_000, 1001))
    assert max(
        shuffle_row_counts(classify_sessions(make_events_df(spark, events)))
    ) < 1.2 * len(events)


def test_duplicate_timestamps_and_non_view_events_are_aggregated_before_shuffle(spark):
    events = [
        *views("busy", [0] * 500),
        *(
            make_event("add_to_cart", second, session_id="busy")
            for second in range(500)
        ),
    ]
    assert (
        max(
            shuffle_row_counts(
                classify_sessions(make_events_df(spark, events).coalesce(2))
            )
        )
        <= 4
    )
