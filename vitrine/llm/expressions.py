"""Text column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    struct,
    substring,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every array element inside a higher-order function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Returns an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def span(start: Column, end: Column) -> Column:
    """Build a span struct from offset ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.alias("start"), end.alias("end"))


def slice_bytes(content: Column, byte_span: Column) -> Column:
    """Return the bytes of ``content`` within ``byte_span``."""
    return substring(
        content, byte_span["start"] + 1, byte_span["end"] - byte_span["start"]
    )


def concat_spans(text: Column, spans: Column) -> Column:
    """Concatenate the UTF-8 bytes of ``text`` selected by an array of byte spans."""
    parts = let(
        text.cast("binary"),
        lambda content: transform(spans, lambda s: slice_bytes(content, s)),
    )
    return array_join(parts.cast("array<string>"), "").cast("binary")
