"""Quality filtering with fixed base rules and outlier detection per language and source.

Each text is represented as a feature vector of transformed statistics. Each group is modelled by a robust mean and
covariance, which tolerate outliers as long as they make up less than half of the group. A text is rejected if its
Mahalanobis distance exceeds a threshold. Implemented entirely with native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from vitrine.llm.corpus import pack_original_columns, unpack_with_results
from vitrine.llm.expressions import WORD_PATTERN, let, null_to_empty, split_words
from vitrine.llm.robust_fit import RobustFit, chi_square_quantile
from vitrine.llm.workspace import scratch_tables, store
from vitrine.operators.lookup import Dimension
from vitrine.operators.reuse import with_pushdown_barrier

MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20

# Minimum standard deviation per feature: this much variation is acceptable in any group.
STDDEV_FLOORS = {
    "word_length": 0.05,
    "symbols": 0.03,
    "capitals": 0.05,
    "non_letters": 0.05,
    "duplicate_lines": 0.12,
}
# Word count at which a text's features have twice the variance of a long text's.
NOISY_WORDS = 40


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over the full ``text``, all 0 if it is null or empty. Words are split on ASCII whitespace.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words covered by a repeated 5-gram), ``n_capitals`` and
    ``n_non_letters`` (non-letter characters in words).
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    texts = pack_original_columns(documents, null_to_empty(text).alias("text"))
    tokenized = with_pushdown_barrier(
        texts.withColumns({"words": split_words(text), "lines": non_blank_lines})
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
    }
    return unpack_with_results(
        tokenized, **{name: count.cast("long") for name, count in counts.items()}
    )


def evaluate_quality(
    statistics: DataFrame, alpha: float = 1e-6, min_group_size: int = 25
) -> DataFrame:
    """Evaluate the quality of rows with ``lang``, ``source`` and the counts from :func:`with_text_statistics`.

    Adds ``base_failed`` (fewer than 10 words, or over 20% in repeats), the Mahalanobis ``distance``, and ``kept``
    (passes both checks). ``alpha`` is the fraction of normally distributed texts that would be flagged as outliers.
    All columns are materialized once, so drop the text column unless it is needed.

    Models are fitted on all texts that pass the base rules, with duplicates counted once. A source with fewer than
    ``min_group_size`` such texts in a language falls back to the language-level model. If that group is also too
    small, ``distance`` is null and only the base rules apply. A null language or source is treated as a regular
    value. Null and empty texts fail the base rules, identical rows get identical results, and empty input returns
    an empty DataFrame.
    """
    n_words = col("n_words")
    estimator = RobustFit(STDDEV_FLOORS)
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    language_key = xxhash64(isnull("lang"), "lang")
    keys = [
        language_key.alias("language"),
        xxhash64(language_key, isnull("source"), "source").alias("origin"),
    ]
    row_id = monotonically_increasing_id().alias("serial")
    df = store(
        pack_original_columns(
            statistics,
            row_id,
            n_words,
            base_failed.alias("base_failed"),
            *keys,
            *_quality_features()
        )
    )

    with scratch_tables(statistics.sparkSession) as materialize:
        points = materialize(
            df.filter(~col("base_failed"))
            .select("language", "origin", *STDDEV_FLOORS)
            .distinct()
        )
        groups = materialize(_assign_model_groups(df, points, min_group_size))
        used_groups = Dimension(
            groups.select("group", lit(True).alias("needed")).distinct(), ["group"]
        )
        members = points.select(
            explode(array("language", "origin")).alias("group"), *STDDEV_FLOORS
        )
        models = estimator.fit(
            materialize(
                used_groups.attach_to(members, list(STDDEV_FLOORS)).filter("needed")
            ),
            materialize,
        )
        models = store(
            groups.join(models, "group").select("origin", "center", "precision")
        )

    with_models = Dimension(models, ["origin"]).attach_to(df, ["serial"])
    distance = sqrt(estimator.squared_distance * n_words / (n_words + NOISY_WORDS))
    is_outlier = col("distance") ** 2 > chi_square_quantile(
        1 - alpha, len(STDDEV_FLOORS)
    )
    passed = ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    return unpack_with_results(
        with_models.withColumn("distance", distance),
        "base_failed",
        kept=passed,
        distance=col("distance"),
    )


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that pass :func:`evaluate_quality`, unchanged."""
    statistics = with_text_statistics(
        pack_original_columns(documents, "text", "lang", "source")
    ).drop("text")
    return unpack_with_results(evaluate_quality(statistics).filter("kept"))


def _assign_model_groups(
    df: DataFrame, points: DataFrame, min_group_size: int
) -> DataFrame:
    """Map each ``origin`` (a language and source pair) to the ``group`` whose model scores it, if any."""
    unit_counts = points.select("language", "origin", lit(1).alias("points"))
    by_origin = unit_counts.union(df.select("language", "origin", lit(0))).groupBy(
        "language", "origin"
    )
    origin_counts = by_origin.agg(F.sum("points").alias("points"))
    language_counts = points.groupBy("language").agg(
        F.count("*").alias("language_points")
    )
    joined = Dimension(language_counts, ["language"]).attach_to(
        origin_counts, ["origin"]
    )
    group = when(col("points") >= min_group_size, col("origin")).otherwise(
        col("language")
    )
    return joined.filter(col("language_points") >= min_group_size).select(
        "origin", group.alias("group")
    )


def _quality_features() -> list[Column]:
    """Build approximately normal features: a log transform for word length and arcsine square roots for ratios."""

    def arcsine_ratio(numerator: str, denominator: Column) -> Column:
        return asin(sqrt(col(numerator) / (denominator + 1)))

    word_chars = col("word_chars")
    features = {
        "word_length": log((word_chars + 1) / (col("n_words") + 1)),
        "symbols": arcsine_ratio("n_symbols", word_chars),
        "capitals": arcsine_ratio("n_capitals", word_chars),
        "non_letters": arcsine_ratio("n_non_letters", word_chars),
        "duplicate_lines": arcsine_ratio("n_dup_lines", col("n_words")),
    }
    return [features[name].alias(name) for name in STDDEV_FLOORS]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are compared by their 64-bit hashes."""

    def hash_ngrams(bound_words: Column) -> Column:
        starts = sequence(lit(1), size(bound_words) - REPEAT_WORDS + 1)
        return transform(
            starts, lambda start: xxhash64(F.slice(bound_words, start, REPEAT_WORDS))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(let(sort_array(ngrams), find_repeat_starts), count_covered_words)
        )

    return when(
        size(words) > REPEAT_WORDS, let(let(words, hash_ngrams), count_from_hashes)
    ).otherwise(0)
