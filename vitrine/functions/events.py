"""Predicates and aggregates over event columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from vitrine.schema import (
    ADD_TO_CART,
    DELAYED,
    DELIVERED,
    DELIVERY_UPDATE,
    NO_STATUS,
    PURCHASE,
    REMOVE_FROM_CART,
    REQUIRED_FIELDS,
    VIEW,
)


def all_not_null(*fields: str) -> Column:
    """Check that all the given fields are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in fields))


def is_valid() -> Column:
    """Check that the event has an id, a type and a time. Empty strings and unknown types are valid."""
    return all_not_null(*REQUIRED_FIELDS)


def first_missing_field() -> Column:
    """Return the name of the first required field that is null, or null for a valid event."""
    return coalesce(*(when(col(name).isNull(), name) for name in REQUIRED_FIELDS))


def is_type(*event_types: str) -> Column:
    """Check whether the event type exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def is_sale() -> Column:
    """Check whether the event is a purchase line with a non-null price and quantity."""
    return is_type(PURCHASE) & all_not_null("price", "quantity")


def has_delivery_status(status: str) -> Column:
    """Check whether the event is a delivery update with exactly this status."""
    return is_type(DELIVERY_UPDATE) & col("delivery_status").eqNullSafe(status)


def when_event_type(event_type: str, value: Column | str) -> Column:
    """Return ``value`` for events of the given type and null otherwise, so aggregates ignore other events."""
    return when(is_type(event_type), col(value) if isinstance(value, str) else value)


def event_order_struct(*fields: Column | str) -> Column:
    """Build a struct that sorts by event time and id, so ``min`` and ``max`` pick the first or last event's fields."""
    return struct("event_time", "event_id", *fields)


def action_counts() -> list[Column]:
    """Return the count aggregates ``views``, ``adds``, ``removals`` and ``purchases``."""
    types_by_alias = {
        "views": VIEW,
        "adds": ADD_TO_CART,
        "removals": REMOVE_FROM_CART,
        "purchases": PURCHASE,
    }
    return [
        count_if(is_type(event_type)).alias(name)
        for name, event_type in types_by_alias.items()
    ]


def latest_update() -> Column:
    """Aggregate: the latest delivery update by event time, as an :func:`event_order_struct` of ``delivery_status``."""
    return F.max(
        when_event_type(DELIVERY_UPDATE, event_order_struct("delivery_status"))
    )


def display_status(update_col: str) -> Column:
    """Return the status of a :func:`latest_update`, or ``NO_STATUS`` if the update or its status is null."""
    return coalesce(col(update_col)["delivery_status"], lit(NO_STATUS))


def ever_delayed() -> Column:
    """Aggregate: whether any update reported a delay."""
    return bool_or(has_delivery_status(DELAYED))


def first_delivery_time() -> Column:
    """Aggregate: the event time of the earliest ``DELIVERED`` update, or null if there is none."""
    return F.min(when(has_delivery_status(DELIVERED), col("event_time")))
