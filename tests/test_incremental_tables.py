"""Tests that incremental daily loads give the same result regardless of batching, reruns or partial failures."""

from pathlib import Path

from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from vitrine.definitions import load_sql_definition
from vitrine.jobs.order_state import current_orders, merge_days, order_table
from vitrine.jobs.restatement import EventDayTable
from vitrine.sources.dataset import list_arrival_days, read_table


def test_order_merge_is_idempotent_and_handles_out_of_order_days(
    spark, awkward_data, tmp_path
):
    events = read_table(spark, awkward_data, "shop_events")
    table = order_table(spark, str(tmp_path))
    days = list_arrival_days(events)
    for batch_days in (days[4:], days[:3], days[2:6], [], days[1:2]):
        merge_days(events, batch_days, table)
        table.compact()
    assert_matches_definition(current_orders(table), "order_state_merge", awkward_data)


def test_event_day_load_can_be_retried_after_partial_write(
    spark, awkward_data, tmp_path
):
    events = read_table(spark, awkward_data, "shop_events")
    table = EventDayTable(spark, str(tmp_path))
    days = list_arrival_days(events)
    table.load(events, days[:3])
    existing_files = set(Path(table.path).rglob("*.parquet"))
    table.load(events, days[3:])
    for file in sorted(set(Path(table.path).rglob("*.parquet")) - existing_files)[::2]:
        file.unlink()
    for batch_days in (days[3:], days[:1]):
        table.load(events, batch_days)
    assert all(file.exists() for file in existing_files)
    _, expected = run_sql(
        awkward_data,
        f"SELECT event_id, dt, event_day FROM ({load_sql_definition('history')})",
    )
    assert_same_rows(
        collect_rows(table.read(), "event_id", "dt", "event_day"), expected
    )
