"""Conversion between typed events and the log's JSON Lines format."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    when,
)

from vitrine.operators.reuse import with_pushdown_barrier
from vitrine.schema import EVENT_FIELDS, event_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The field name is random so that no input line can contain it.
END_SENTINEL = f"end_{uuid.uuid4().hex[:12]}"


def parse_events(
    df: DataFrame, json_col: str, fields: Iterable[str] = EVENT_FIELDS
) -> DataFrame:
    """Replace ``json_col`` with the event ``fields`` parsed from it and a ``readable`` flag.

    A line is readable if it is exactly one complete JSON object; otherwise all its fields are null. A numeric
    field with a value of the wrong type becomes null without affecting the other fields.
    """
    fields = list(fields)
    # Spark's parser stops at the end of the first value. Wrapping the line in an array with a sentinel element
    # makes trailing content a parse error too, and distinguishes an empty object from a malformed one.
    wrapped = concat(lit("["), json_col, lit(f',{{"{END_SENTINEL}":true}}]'))
    parsed = from_json(
        wrapped,
        f"array<struct<{event_schema(fields)}, {END_SENTINEL} boolean>>",
        STRICT_JSON_OPTIONS,
    )
    event = when(
        (size(json_col) == 2) & get(json_col, 1)[END_SENTINEL], get(json_col, 0)
    )
    columns = {"readable": event.isNotNull(), **{name: event[name] for name in fields}}
    return (
        with_pushdown_barrier(df.withColumn(json_col, parsed))
        .withColumns(columns)
        .drop(json_col)
    )


def event_to_json() -> Column:
    """Serialise the event columns as one JSON line, writing missing values as ``null``."""
    return to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
