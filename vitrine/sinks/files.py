"""File sinks whose output can be read without a transaction log."""

import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from vitrine import storage

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
MAX_FILES_PER_TASK = 16
# Readers strip a text file's leading BOM, so an extra one is prepended if the first line starts with a BOM.
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier that is stable across retries.

    ``once_done`` callbacks run when the batch ends; ``once_committed`` callbacks run when the next one starts.
    """

    query_id: str
    number: int
    once_done: ExitStack = field(default_factory=ExitStack, compare=False)
    once_committed: ExitStack = field(default_factory=ExitStack, compare=False)

    def previous(self) -> "MicroBatch":
        """Return the identifier of the previous batch."""
        return MicroBatch(self.query_id, self.number - 1)

    def cached(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df`` until the batch ends. This forces every task to run and commit its state."""
        self.once_done.callback(df.persist().unpersist)
        df.count()
        return df


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % 2**33


def append_once(
    df: DataFrame,
    output_dir: str,
    batch: MicroBatch,
    file_format: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Append a micro-batch to ``output_dir`` exactly once, without exposing partial files to readers.

    The batch is written to a hidden staging directory, and its files are then moved into place. A retry
    that finds a completed attempt only moves the remaining staged files.
    """
    spark = df.sparkSession
    staging_dir = f"{output_dir}/_staging/{batch.query_id}/{batch.number}"
    if not storage.exists(spark, staging_dir):
        batch.once_committed.callback(storage.remove_own, spark, staging_dir)
    success_markers = storage.list_matches(spark, staging_dir, f"*/{SUCCESS_MARKER}")
    if success_markers:
        attempt_dir = f"{staging_dir}/{success_markers[0].split('/')[0]}"
    else:
        attempt_dir = f"{staging_dir}/{uuid.uuid4().hex}"
        df.write.format(file_format).options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_by
        ).save(attempt_dir)
    for name in storage.list_matches(
        spark, attempt_dir, "*=*/" * len(partition_by) + "part-*"
    ):
        staged_path = f"{attempt_dir}/{name}"
        target_path = f"{output_dir}/{name}"
        bom = BYTE_ORDER_MARK.encode()
        if file_format != "text" or not storage.starts_with(spark, staged_path, bom):
            storage.move(spark, staged_path, target_path)
        elif not storage.exists(spark, target_path):
            storage.write_file(spark, target_path, bom, followed_by=staged_path)


def get_batch_path(output_dir: str, batch: MicroBatch) -> str:
    """Return the path that :func:`append_batch_atomically` writes a micro-batch to."""
    return f"{output_dir}/{batch.query_id}-{batch.number}"


def append_batch_atomically(df: DataFrame, output_dir: str, batch: MicroBatch) -> bool:
    """Atomically append a micro-batch as a Parquet subdirectory of ``output_dir``; return False if it already exists.

    Requires a filesystem with atomic directory renames, such as HDFS or a local disk.
    """
    spark = df.sparkSession
    target_dir = get_batch_path(output_dir, batch)
    if storage.exists(spark, target_dir):
        return False
    attempt_dir = f"{output_dir}/_staging/{uuid.uuid4().hex}"
    df.write.parquet(attempt_dir)
    storage.move(spark, attempt_dir, target_dir)
    return True


def partition_for_daily_write(
    df: DataFrame, partition_col: str, day_count: int
) -> DataFrame:
    """Rebalance ``df`` by ``partition_col`` if the write spans many daily partitions.

    Each task writes one file per day it holds. Only a long backfill produces enough small files
    to justify the extra shuffle.
    """
    return df.hint("rebalance", partition_col) if day_count > MAX_FILES_PER_TASK else df


def prepare_text_output(lines: DataFrame, *partition_cols: str) -> DataFrame:
    """Select ``line`` and ``partition_cols``, sorted within partitions for writing.

    Lines that start with a BOM sort last, because readers strip a BOM at the start of a file.
    """
    return lines.select("line", *partition_cols).sortWithinPartitions(
        *partition_cols, col("line").startswith(BYTE_ORDER_MARK)
    )


def overwrite_day_partitions(lines: DataFrame, output_dir: str) -> None:
    """Write ``line`` as UTF-8 text partitioned by ``dt``, replacing a day's files only after the write succeeds.

    Each partition of ``lines`` must hold a single day, and becomes one file.
    """
    line = col("line")
    has_leading_bom = (col("place") == 0) & line.startswith(BYTE_ORDER_MARK)
    escaped_line = when(has_leading_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    sorted_df = lines.withColumn(
        "place", row_index_in_partition()
    ).sortWithinPartitions("dt", "place")
    writer = sorted_df.select(escaped_line.alias("line"), "dt").write.partitionBy("dt")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
        output_dir
    )
