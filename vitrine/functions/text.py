"""Column expressions for normalizing text and classifying raw files by name."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, initcap, lit, lower, trim, when


def folded(name: str) -> Column:
    """Trim and lowercase a text column. This is the normalized form of a category."""
    return lower(trim(name))


def capitalised(name: str) -> Column:
    """Trim and title-case a text column. This is the normalized form of a city."""
    return initcap(trim(name))


def is_blank(name: str) -> Column:
    """Check whether a line is empty or contains only JSON whitespace."""
    return btrim(name, lit(" \t\r\n")) == ""


def is_unfinished_file(name: str = "file_name") -> Column:
    """Check whether a file is still being written by a collector, or was left incomplete by a crash."""
    return col(name).startswith("_")


def is_finished_file(name: str = "file_name") -> Column:
    """Check whether a file is ready to be read: neither unfinished nor hidden."""
    return ~is_unfinished_file(name) & ~col(name).startswith(".")


def file_state(name: str = "file_name") -> Column:
    """Classify a file as ``finished``, ``unfinished`` or ``hidden``."""
    return (
        when(is_finished_file(name), "finished")
        .when(is_unfinished_file(name), "unfinished")
        .otherwise("hidden")
    )
