"""Schema drift detection: compare the fields in raw JSON lines with the declared event schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    map_keys,
    schema_of_variant,
    substring_index,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
)

from vitrine.functions.text import is_finished_file
from vitrine.operators.json_lines import parse_events
from vitrine.operators.reuse import with_pushdown_barrier
from vitrine.schema import EVENT_FIELDS
from vitrine.session import session_settings
from vitrine.sources.dataset import read_table
from vitrine.storage import materialize

NUMERIC_FIELDS = [
    name for name, data_type in EVENT_FIELDS.items() if data_type != "string"
]
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def count_fields(lines: DataFrame) -> DataFrame:
    """Count parseable lines and ``dropped`` values per ``dt``, top-level ``field`` and ``json_type``.

    A schema field absent from a line gets the type ``missing``. A value is dropped if its field is not ``declared``,
    or if it fails to parse as the field's numeric type. ``share`` is ``line_count`` over the day's parseable lines.
    """
    with session_settings(lines.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        counts = materialize(_field_counts(lines))
    # Every line is counted exactly once per schema field, so the event_id counts add up to the daily total.
    daily_totals = (
        counts.filter(col("field") == "event_id")
        .groupBy("dt")
        .agg(F.sum("line_count").alias("objects"))
    )
    share = (col("line_count") / col("objects")).alias("share")
    return counts.join(daily_totals, "dt").select(
        "dt", "field", "json_type", "declared", "line_count", share, "dropped"
    )


def _field_counts(lines: DataFrame) -> DataFrame:
    parsed = parse_events(
        lines.select("dt", "line", col("line").alias("json")), "json", NUMERIC_FIELDS
    )
    null_fields = array_compact(
        array(*(when(isnull(name), name) for name in NUMERIC_FIELDS))
    )
    values = try_parse_json("line").cast("map<string, variant>")
    types = transform_values(values, lambda _, value: _json_type(value))
    field = col("field")
    json_type = col("json_type")
    is_declared = field.isin(*EVENT_FIELDS)
    is_dropped = ~json_type.isin("missing", "null") & (
        ~is_declared | array_contains("unread", field)
    )
    return (
        with_pushdown_barrier(
            parsed.filter("readable").select(
                "dt", null_fields.alias("unread"), types.alias("types")
            )
        )
        .withColumn(
            "field", explode(array_union(map_keys("types"), lit(list(EVENT_FIELDS))))
        )
        .withColumn(
            "json_type", coalesce(try_element_at("types", field), lit("missing"))
        )
        .groupBy("dt", field, json_type)
        .agg(
            is_declared.alias("declared"),
            count("*").alias("line_count"),
            count_if(is_dropped).alias("dropped"),
        )
    )


def _json_type(value: Column) -> Column:
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    is_json_type_name = variant_type.isin("string", "boolean", "object", "array")
    return (
        when(is_json_type_name, variant_type)
        .when(variant_type != "void", "number")
        .otherwise("null")
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the finished files of ``raw_lines`` to detect producer schema changes."""
    return count_fields(
        read_table(spark, data_dir, "raw_lines").filter(is_finished_file())
    )
