"""Helpers for building small inputs and comparing results."""

import contextlib
import io
import itertools
import json
import math
import os
import re
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vitrine.definitions import load_sql_definition
from vitrine.schema import EVENT_FIELDS
from vitrine.sources.dataset import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2025, 5, 5, 10, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

DATASETS = ("sample", "awkward", "empty")

# Streaming queries checkpoint every state partition in each micro-batch, which dominates runtime on small data.
FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "3"}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_id_counter = itertools.count(1)


def sample_data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds: float) -> datetime:
    """Return the naive UTC datetime ``seconds`` after ``START``."""
    return (START + timedelta(seconds=seconds)).replace(tzinfo=None)


def make_event(event_type: str | None, seconds: float = 0, **fields) -> dict:
    """Build an event ``seconds`` after ``START``, with a unique ID and its event date as the ingestion date."""
    defaults = {
        "event_id": f"e{next(_id_counter):06d}",
        "event_type": event_type,
        "event_time": START_MS + round(seconds * 1000),
        "dt": at(seconds).date().isoformat(),
    }
    return {**defaults, **fields}


def line(row: dict) -> str:
    """Serialize an event as a JSON log line."""
    return json.dumps(
        {name: row.get(name) for name in EVENT_FIELDS}, ensure_ascii=False
    )


def arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema; missing values are null."""
    fields = [field.split() for field in schema.split(",")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the event fields and ``dt``."""
    return spark.createDataFrame(arrow_table(TABLE_SCHEMAS["shop_events"], events))


def messages(payloads: Iterable[dict | str | None], partition: int = 0) -> list[dict]:
    """Wrap events or raw strings in topic messages with consecutive offsets."""
    return [
        {
            "partition_no": partition,
            "offset_no": offset,
            "appended_at": START + timedelta(seconds=offset),
            "payload": line(payload) if isinstance(payload, dict) else payload,
        }
        for payload, offset in zip(payloads, _id_counter)
    ]


def add_parquet_file(folder: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a table directory, so a running stream never reads a partial file."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(
        arrow_table(TABLE_SCHEMAS[table_name], rows), Path(folder, f".{name}")
    )
    Path(folder, f".{name}").rename(Path(folder, name))


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet dataset and return its path; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a dataset directory and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(statement)
        return list(result.columns), [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``DataFrame.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def shuffle_row_counts(df: DataFrame) -> list[float]:
    """Run a query and return each shuffle's row count, to three significant digits, in execution order."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explain_plan(df, "formatted")
    )
    return [float(count) for count in reversed(counts)]


def wait_until(condition: Callable[[], bool], seconds: float = 60) -> None:
    """Poll until ``condition`` is true, e.g. while a stream runs, and time out after ``seconds``."""
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, within a small floating-point tolerance."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of its SQL definition."""
    columns, expected = run_sql(data_dir, load_sql_definition(name))
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)
