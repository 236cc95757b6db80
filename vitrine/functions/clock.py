"""Time arithmetic on epoch milliseconds. Results are in UTC, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    translate,
)

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def format_duration(millis: int) -> str:
    """Format a duration as an interval string for watermarks, windows and triggers."""
    return f"{millis} milliseconds"


def floor_to(millis: Column | str, bucket_ms: int) -> Column:
    """The start of the slot of ``step`` milliseconds, counted from the epoch, that holds an instant."""
    return _to_column(millis) - pmod(millis, lit(bucket_ms))


def bucket_index(millis: Column | str, bucket_ms: int) -> Column:
    """Return the index of the epoch-aligned bucket that contains a timestamp."""
    return call_function("div", floor_to(millis, bucket_ms), lit(bucket_ms))


def utc_date(millis: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_index(millis, DAY).cast("int"))


def utc_hour(millis: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(bucket_index(millis, HOUR), lit(24)).cast("int")


def _format_to_second(millis: Column | str) -> Column:
    # date_format depends on the session time zone; casting a TIMESTAMP_NTZ to string does not.
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", bucket_index(millis, SECOND), epoch).cast("string")


def utc_text(millis: Column | str) -> Column:
    """Format a timestamp like ``2025-05-05 10:00:00.000``."""
    fraction = lpad(pmod(millis, lit(SECOND)).cast("string"), 3, "0")
    return concat(_format_to_second(millis), lit("."), fraction)


def utc_iso(millis: Column | str) -> Column:
    """Format a timestamp as ISO 8601, like ``2025-05-05T10:00:00.000+00:00``."""
    return concat(replace(utc_text(millis), lit(" "), lit("T")), lit("+00:00"))


def utc_digits(millis: Column | str) -> Column:
    """Format a timestamp like ``20250505100000``, which sorts chronologically within a row key."""
    return translate(_format_to_second(millis), "- :", "")
