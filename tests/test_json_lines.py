"""Tests for parsing and writing the JSON Lines log format. The malformed lines are synthetic."""

import json

from pyspark.sql.functions import col, struct, to_json

from tests.support import assert_same_rows, explain_plan, collect_rows, run_sql
from vitrine.jobs.raw_upkeep import events_to_json_lines
from vitrine.operators.json_lines import parse_events
from vitrine.schema import EVENT_FIELDS

FIELDS = ["event_id", "price", "quantity", "event_time"]


def parse_lines(spark, lines):
    df = spark.createDataFrame(
        [(line, line) for line in lines], "text string, json string"
    )
    return {
        line: tuple(values)
        for line, *values in collect_rows(parse_events(df, "json", FIELDS))
    }


def test_line_is_unreadable_unless_it_is_one_valid_json_object(spark):
    valid_json = '{"event_id": "a"}'
    lines = [
        None,
        "",
        "null",
        "7",
        '""',
        "[]",
        "plain text",
        valid_json[:-1],
        f"[{valid_json}]",
        "{'event_id': 'a'}",
    ]
    lines += [
        valid_json + suffix
        for suffix in (
            " x",
            "}",
            "]",
            valid_json,
            f",{valid_json}",
            ",null",
            ",{}]",
            ",null] junk",
        )
    ]
    lines += [
        '{"event_id": "a",}',
        '{"event_id": "a", "price": NaN}',
        '{"price": "bad", "event_id": "a',
    ]
    assert parse_lines(spark, lines) == dict.fromkeys(
        lines, (False, None, None, None, None)
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        "{}": (None, None, None, None),
        ' {"quantity": 2, "price": 3, "event_id": "\\u00e9 "} ': ("é ", 3.0, 2, None),
        '{"price": "1.5", "quantity": 1.5, "event_time": "1", "event_id": "a"}': (
            "a",
            None,
            None,
            None,
        ),
        '{"price": "NaN", "quantity": 2147483648, "event_time": 9223372036854775807}': (
            None,
            None,
            None,
            2**63 - 1,
        ),
        '{"price": true, "quantity": {"event_id": "in"}, "event_time": [1], "event_id": 12}': (
            "12",
            None,
            None,
            None,
        ),
        '{"app": {"price": 1}, "EVENT_ID": "a", "price": 1e2, "event_id": false}': (
            "false",
            100.0,
            None,
            None,
        ),
    }
    assert parse_lines(spark, expected) == {
        line: (True, *values) for line, values in expected.items()
    }


def test_line_is_parsed_once_when_filtering_on_multiple_fields(spark):
    lines = spark.range(3).select(
        to_json(struct(col("id").alias("quantity"))).alias("line")
    )
    events = parse_events(lines, "line").filter(
        "readable AND quantity > 0 AND price IS NULL"
    )
    assert explain_plan(events).count("from_json") == 1


def test_export_keeps_raw_first_occurrence_of_each_event(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """
        SELECT * REPLACE (strftime(epoch_ms(event_time), '%Y-%m-%dT%H:%M:%S.%g+00:00') AS event_time_iso)
        FROM shop_events
        WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dt) = 1
        """,
    )
    decoded = []
    for event_id, dt, event_time_iso, line in collect_rows(
        events_to_json_lines(spark, data_dir)
    ):
        fields = json.loads(line)
        assert list(fields) == list(EVENT_FIELDS) and "\\u" not in line
        assert (fields["event_id"], fields["event_time_iso"]) == (
            event_id,
            event_time_iso,
        )
        decoded.append((*fields.values(), dt))
    assert_same_rows(decoded, expected)
