"""Top-N rows per group and exact quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when

from vitrine.operators.running import SortOrder, after, before, with_running_aggregates


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``ranking`` column.

    Spark applies the limit in every task before the shuffle, so a large group is never sent to one task in full.
    """
    ranking = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("ranking", ranking).filter(col("ranking") <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1).drop("ranking")


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the ``count``, ``mean`` and named quantiles of the non-null values in each group.

    Quantile q is the value at position ``ceil(q * count)`` in ascending order. Unlike ``percentile_disc``,
    this uses cumulative counts of the distinct values and never buffers a group's values in one task.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    freq = col("copies")
    ranked = with_running_aggregates(
        counts, keys, [value_col], below=before(F.sum, freq), above=after(F.sum, freq)
    )
    cumulative_count = coalesce("below", lit(0)) + freq
    total_count = cumulative_count + coalesce("above", lit(0))
    return ranked.groupBy(*keys).agg(
        F.sum(freq).alias("count"),
        (F.sum(col(value_col).cast("double") * freq) / F.sum(freq)).alias("mean"),
        *(
            F.min(
                when(
                    cumulative_count * q.denominator >= total_count * q.numerator,
                    col(value_col),
                )
            ).alias(name)
            for name, q in quantiles.items()
        ),
    )
