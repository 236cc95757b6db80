"""Validation, deduplication and text normalisation of events.

Each task drops its local duplicates before the shuffle, so heavily duplicated events do not cause skew.
Columns that are unused downstream are pruned, so they are neither read nor shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from vitrine.functions.clock import utc_hour
from vitrine.functions.events import is_type, is_valid
from vitrine.functions.text import capitalised, folded
from vitrine.operators.ranking import first_per_group
from vitrine.schema import EVENT_FIELDS


def standardise_text(events: DataFrame) -> DataFrame:
    """Normalise the ``city`` and ``category`` columns, if present."""
    normalisers = {"city": capitalised, "category": folded}
    return events.withColumns(
        {
            name: normalise(name)
            for name, normalise in normalisers.items()
            if name in events.columns
        }
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Deduplicate valid events per arrival date ``dt``, normalise their text and add the UTC hour as ``hora``.

    An event that arrived on two days is kept in both, so that each day can be loaded independently.
    """
    deduplicated = first_per_group(
        events.filter(is_valid()), ["event_id", "dt"], ["event_time"]
    )
    return standardise_text(deduplicated).select(
        *EVENT_FIELDS, utc_hour("event_time").alias("hora"), "dt"
    )


def deduplicate_events(
    events: DataFrame, event_types: Sequence[str] = (), arrival: Sequence[str] = ("dt",)
) -> DataFrame:
    """Return the first valid record for each event id, ordered by the ``arrival`` columns.

    If ``event_types`` is given, only those types are returned. The first record determines the type, so other
    events cannot be filtered out before deduplication; their payload is set to null to keep the shuffle small.
    """
    valid_events = events.filter(is_valid())
    if not event_types:
        return first_per_group(valid_events, ["event_id"], arrival)
    matches_type = is_type(*event_types)
    masked_payload = {
        name: when(matches_type, col(name))
        for name in events.columns
        if name not in ("event_id", *arrival)
    }
    return first_per_group(
        valid_events.withColumns(masked_payload), ["event_id"], arrival
    ).filter(matches_type)
