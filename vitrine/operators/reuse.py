"""Reuse of computation across the branches of a query plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate and projection pushdown.

    Spark optimizes the plan separately for each consumer and inlines expressions into the filters that use them.
    With the barrier, an expensive column is evaluated once per row and all consumers see an identical
    subplan, so they reuse its shuffle files. Nothing is cached. Select the required columns first.
    """
    return df.select(inline(array(struct("*"))))
