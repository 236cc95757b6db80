"""Helpers for reading corpus tables and preserving the caller's columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from vitrine.sources.dataset import get_table_path

TEXT_KEY = ["text_id", "text_check"]
MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels``, ``benchmark`` or ``conversations`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def text_key() -> list[Column]:
    """Return a non-null document join key that distinguishes different texts with the same ``doc_id``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("text_id"),
        xxhash64(isnull("doc_id"), "text").alias("text_check"),
    ]


def pack_original_columns(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all original columns into a ``row`` struct to avoid name collisions, and select ``working_cols``."""
    return rows.select(struct("*").alias("row"), *working_cols)


def hashable_row() -> Column:
    """Cast the packed ``row`` struct to a hashable string that distinguishes rows with the same text or URL."""
    return col("row").cast("string")


def unpack_with_results(rows: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Reverse :func:`pack_original_columns` and append the result columns, replacing any of the same name."""
    results = {name: col(name) for name in names} | results
    result_names = {name.lower() for name in results}
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    columns = {name: col("row")[name] for name in passthrough_names} | results
    return rows.select(*(column.alias(name) for name, column in columns.items()))
