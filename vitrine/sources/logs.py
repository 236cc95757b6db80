"""Read the shop's logs as rows of ``log_file``, ``byte_offset``, ``received_at`` and ``line``."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from vitrine import storage
from vitrine.schema import LOG_LINE_SCHEMA
from vitrine.sources.log_follower import RANGE_BYTES, LogTailDataSource


@dataclass(frozen=True)
class ParquetLogSource:
    """A source of log lines written to Parquet files by a log collector."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all lines collected so far."""
        return self.spark.read.schema(LOG_LINE_SCHEMA).parquet(
            storage.escape_glob(self.path)
        )

    def stream(self) -> DataFrame:
        """Stream lines from new files as they arrive."""
        return self.spark.readStream.schema(LOG_LINE_SCHEMA).parquet(
            storage.to_stream_glob(self.path)
        )


@dataclass(frozen=True)
class TextLogSource:
    """A source that tails the shop's text logs matching ``pattern`` under a shared ``folder``.

    Rotated logs are included. ``received_at`` is the time a line is read, or ``now`` if given.
    """

    spark: SparkSession
    folder: str
    pattern: str = "*.log"
    range_bytes: int = RANGE_BYTES
    now: datetime | None = None

    def read(self) -> DataFrame:
        """Read all complete lines written so far."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream each line as soon as it is complete."""
        return self._load(self.spark.readStream)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        self.spark.dataSource.register(LogTailDataSource)
        clock_options = (
            {"nowMicros": round(self.now.timestamp() * 10**6)} if self.now else {}
        )
        return reader.load(
            self.folder,
            LogTailDataSource.name(),
            pattern=self.pattern,
            rangeBytes=self.range_bytes,
            **clock_options
        )


LogSource = ParquetLogSource | TextLogSource
