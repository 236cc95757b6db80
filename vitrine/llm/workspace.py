"""Materialize intermediate tables and distribute task code through the work directory shared by all executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import session_settings
from vitrine.storage import (
    escape_glob,
    qualify_path,
    create_work_dir,
    scratch_folder,
    write_file,
)

Materializer = Callable[[DataFrame], DataFrame]

TASK_CODE_ARCHIVE = "vitrine-llm.zip"
MATERIALIZE_SPARK_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def store(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a table that survives executor loss and lasts until the application exits.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    return write_table(rows, f"{create_work_dir(rows.sparkSession)}/rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows: write_table(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new directory as Parquet and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    with session_settings(spark, MATERIALIZE_SPARK_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def distribute_task_code(spark: SparkSession) -> None:
    """Ship the package source to executors so that tasks can import it even where it is not installed."""
    sc = spark.sparkContext
    if any(name.endswith(TASK_CODE_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from a --py-files archive, which the executors already have.
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_work_dir(spark)}/{uuid.uuid4().hex}-{TASK_CODE_ARCHIVE}"
    write_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(qualify_path(spark, path))
