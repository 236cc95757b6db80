"""Helpers for building and checking small test corpora. All text is synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, assert_same_rows, collect_rows
from vitrine.definitions import load_sql_definition

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "start",
    "end",
    "group",
    "weight",
    "content",
    "copies",
    "salt",
    "text_id",
    "_row",
    "a.b c",
)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return their directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
            row_group_size=50,
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that test for name collisions, each holding its own name as a literal."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_preserves_clashing_columns(result: DataFrame) -> None:
    rows = result.collect()
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)
    assert len(set(result.columns)) == len(result.columns)


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a result's rows and column names match its SQL definition run in DuckDB."""
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = connection.sql(load_sql_definition(name))
        assert result.columns == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text of mostly unique words, split into sentences and lines."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pé ri so tu vä".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [12, 1, 0.5])[0] for word in words
    ).strip()


def edge_case_documents() -> list[tuple]:
    """Return document rows that cover edge cases.

    Includes duplicate texts, ids and rows, shared passages at the length thresholds,
    periodic and very long texts, and nulls.
    """
    passage = generate_text(90, 1).split()
    long_text = generate_text(30_000, 2)
    texts = [generate_text(20 + 7 * seed, seed) for seed in range(100, 140)]
    texts += [
        texts[30],
        texts[30].upper(),
        texts[31].replace(" ", " \t", 40),
        texts[32] + " and more",
    ]
    texts += [
        f"{generate_text(30, 200 + n)} {' '.join(passage[:n])} {generate_text(5, 300 + n)}"
        for n in (49, 50, 51, 90)
    ]
    texts += [
        None,
        "",
        " \n\t",
        "one",
        "two Words",
        "a\u00a0b\x00c\x1fd \U0001f600",
        "x" * 399,
        "y" * 400,
        "z" * 401,
    ]
    texts += [
        "la " * 300,
        "la " * 70,
        "é" * 500,
        "dup\ndup\n \n \ndup \n#*|",
        long_text,
        long_text[9000:21000],
    ]
    rows = [
        (3 * index - 20, text, "xx", f"s{index % 2}", len(text or ""))
        for index, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[20],
        rows[20],
        (rows[21][0], texts[22]),
        (None, texts[23]),
        (None, None),
        (None, None),
    ]


def edge_case_benchmark() -> list[tuple]:
    passage = generate_text(90, 1)
    items = [
        passage,
        passage[40:300].upper(),
        "two, words!",
        None,
        "",
        "?!",
        "la " * 12,
        generate_text(40, 9),
    ]
    return [
        *enumerate(items, 7),
        (7, passage),
        (7, "one"),
        (None, generate_text(20 + 7 * 110, 110)[:200]),
    ]


def _to_arrow_table(name: str, rows: Iterable[Sequence]):
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    return arrow_table(SCHEMAS[name], (dict(zip(columns, row)) for row in rows))
