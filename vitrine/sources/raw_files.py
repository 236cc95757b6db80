"""The raw layer: text files of log lines, partitioned by arrival day (``dt=yyyy-MM-dd``)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from vitrine import storage
from vitrine.functions.text import file_state, is_blank, is_finished_file
from vitrine.operators.json_lines import parse_events
from vitrine.operators.running import with_row_number
from vitrine.schema import EVENT_FIELDS

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class RawFiles:
    """A reader for the daily partitions under ``path``. Files whose name starts with ``_`` or ``.`` are not read.

    ``compacted_path`` optionally points to a directory with compacted copies of some partitions.
    """

    spark: SparkSession
    path: str
    compacted_path: str | None = None

    def days(self) -> list[str]:
        """List the days that have a partition directory."""
        return [
            name.removeprefix("dt=")
            for name in storage.list_matches(self.spark, self.path, "dt=*")
        ]

    def files(self, days: Sequence[str]) -> DataFrame:
        """List ``dt``, ``file_name`` and ``bytes`` for the completed files of ``days``, without opening them."""
        files_df = self._read(days, "binaryFile", BINARY_FILE_SCHEMA)
        return files_df.select(
            "dt", "_metadata.file_name", col("length").alias("bytes")
        )

    def inventory(self, days: Sequence[str]) -> DataFrame:
        """Count ``files`` and sum ``bytes`` per day and file ``state``, including hidden files that Spark skips."""
        hidden_sizes = (
            (day, storage.list_file_sizes(self.spark, f"{self.path}/dt={day}", "[_.]*"))
            for day in days
        )
        hidden_files = [
            (day, *file) for day, files in hidden_sizes for file in files.items()
        ]
        files_df = self.files(days).union(
            self.spark.createDataFrame(
                hidden_files, "dt string, file_name string, bytes long"
            )
        )
        aggregates = [count("*").alias("files"), F.sum("bytes").alias("bytes")]
        return files_df.groupBy("dt", file_state().alias("state")).agg(*aggregates)

    def lines_in_bulk(self, days: Sequence[str]) -> DataFrame:
        """Read ``dt`` and ``line`` for ``days``, using compacted partitions whose size still matches the raw data."""
        compacted = RawFiles(self.spark, self.compacted_path or self.path)
        compacted_days = (
            sorted(set(days).intersection(compacted.days()))
            if self.compacted_path
            else []
        )
        if compacted_days:
            partition_sizes = (
                source.files(compacted_days).groupBy("dt").sum("bytes")
                for source in (self, compacted)
            )
            compacted_days = [
                row.dt for row in DataFrame.intersect(*partition_sizes).collect()
            ]
        lines = self.lines([day for day in days if day not in compacted_days])
        return (
            lines.union(compacted.lines(compacted_days)) if compacted_days else lines
        ).drop("file_name")

    def lines(self, days: Sequence[str]) -> DataFrame:
        """Read ``dt``, ``file_name`` and ``line`` for ``days``, without listing other partitions.

        A missing partition raises an error, so that a wrong path is not mistaken for a day with no traffic.
        """
        return self._read(days).select(
            "dt", "_metadata.file_name", col("value").alias("line")
        )

    def numbered_lines(self, days: Sequence[str]) -> DataFrame:
        """Return :meth:`lines` with ``line_no``, the one-based line number in each file. Requires a shuffle."""
        lines = self._read(days).select(
            "dt",
            "_metadata.file_name",
            col("value").alias("line"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("read_order"),
        )
        numbered_df = with_row_number(
            lines, "line_no", ["dt", "file_name"], ["split", "read_order"]
        )
        return numbered_df.select("dt", "file_name", "line_no", "line")

    def events(self, days: Sequence[str]) -> DataFrame:
        """Read and parse the events for ``days``; see :func:`parse_raw_events`."""
        return parse_raw_events(self.lines(days))

    def _read(
        self,
        days: Sequence[str],
        file_format: str = "text",
        schema: str = "value string",
    ) -> DataFrame:
        paths = [
            storage.escape_glob(f"{self.path}/dt={day}") for day in dict.fromkeys(days)
        ]
        if not paths:
            return self.spark.read.load([], file_format, schema).withColumn(
                "dt", lit(None).cast("string")
            )
        df = self.spark.read.load(
            paths, file_format, f"{schema}, dt string", basePath=self.path, lineSep="\n"
        )
        return df.filter(is_finished_file("_metadata.file_name"))


def parse_raw_events(
    lines: DataFrame, fields: Iterable[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse each non-blank line into event ``fields`` and ``dt``. Malformed lines yield nulls except for ``dt``."""
    fields = list(fields)
    return parse_events(
        lines.filter(~is_blank("line")).select("dt", "line"), "line", fields
    ).select(*fields, "dt")
