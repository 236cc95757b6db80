"""Literal column expressions built from small Python values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at


def map_lookup(key_col: str, mapping: Mapping[str | int, int]) -> Column:
    """Look up ``key_col`` in a literal map; null if absent. For small mappings, such as days or topic partitions."""
    entries = (
        lit(item) for key, value in mapping.items() for item in (str(key), value)
    )
    return try_element_at(create_map(*entries), col(key_col).cast("string"))
